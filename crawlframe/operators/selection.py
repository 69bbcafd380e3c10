"""Select the captures to fetch from the URL index."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    inline,
    lit,
    lower,
    struct,
    substring_index,
    when,
)

from crawlframe import schemas
from crawlframe.functions.expressions import sum_or_zero
from crawlframe.operators.ranking import top_k
from crawlframe.operators.sampling import DEFAULT_SEED, cap_rows, sample_fraction


@dataclass(frozen=True)
class Selection:
    """Filter and sampling options for index rows. An empty list, 0 or False disables the restriction.

    ``min_length`` applies to the stored record, because that is the only size known before fetching.
    """

    crawls: Sequence[str] = ()
    tlds: Sequence[str] = ()
    content_types: Sequence[str] = ()
    statuses: Sequence[int] = ()
    https_only: bool = False
    min_length: int = 0
    exclude_query_strings: bool = False
    sample_fraction: float = 0
    max_records: int = 0
    seed: int = DEFAULT_SEED

    def tests(self) -> dict[str, Column]:
        """Return the active filter predicates by name, in funnel order. A null result rejects the row."""
        predicates = {}
        if self.crawls:
            predicates["crawl"] = col("crawl").isin(list(self.crawls))
        if self.tlds:
            predicates["tld"] = col("url_host_tld").isin(
                [tld.lower() for tld in self.tlds]
            )
        if self.content_types:
            predicates["mime"] = reduce(
                or_,
                (
                    _starts_with_ignore_case("content_mime_detected", content_type)
                    for content_type in self.content_types
                ),
            )
        if self.statuses:
            predicates["status"] = col("fetch_status").isin(list(self.statuses))
        if self.https_only:
            predicates["https"] = _starts_with_ignore_case("url", "https://")
        if self.min_length:
            predicates["min_length"] = col("warc_record_length") >= self.min_length
        if self.exclude_query_strings:
            predicates["no_query"] = ~substring_index("url", "#", 1).contains("?")
        return predicates


def filter_captures(index: DataFrame, selection: Selection) -> DataFrame:
    """Return the index rows that pass every filter."""
    return index.filter(reduce(and_, selection.tests().values(), lit(True)))


def to_offsets(index: DataFrame, *extra_cols: str) -> DataFrame:
    """Project index rows to the offsets schema, using the registered domain as ``domain``."""
    renamed = index.withColumnsRenamed(
        {"url_host_registered_domain": "domain", "url_host_tld": "tld"}
    )
    return renamed.select(*schemas.INDEX_OFFSETS.names, *extra_cols)


def select_captures(index: DataFrame, selection: Selection) -> DataFrame:
    """Build the offsets table for a selection: filter, sample, then apply the row limit."""
    eligible = to_offsets(filter_captures(index, selection))
    sampled = sample_fraction(eligible, selection.sample_fraction, selection.seed)
    return cap_rows(sampled, selection.max_records, selection.seed)


def selection_funnel(index: DataFrame, selection: Selection) -> DataFrame:
    """Count the captures, domains and bytes remaining after each filter, in a single scan of the index."""
    predicates = selection.tests()
    stages = ["all", *predicates]
    failure_stages = [
        when(~predicate.eqNullSafe(True), stage)
        for stage, predicate in enumerate(predicates.values())
    ]
    stage_reached = col("reached")

    per_domain = (
        index.withColumn("reached", coalesce(*failure_stages, lit(len(predicates))))
        .groupBy(col("url_host_registered_domain").alias("site"))
        .agg(
            *(
                count_if(stage_reached >= stage).alias(f"captures_{stage}")
                for stage in range(len(stages))
            ),
            *(
                F.sum(when(stage_reached >= stage, col("warc_record_length"))).alias(
                    f"bytes_{stage}"
                )
                for stage in range(len(stages))
            ),
        )
    )

    def aggregate_stage(stage: int, name: str) -> Column:
        captures = sum_or_zero(f"captures_{stage}")
        return struct(
            lit(stage).alias("stage"),
            lit(name).alias("name"),
            captures.alias("captures"),
            (sum_or_zero(f"captures_{max(stage - 1, 0)}") - captures).alias("removed"),
            count(when(col(f"captures_{stage}") > 0, col("site"))).alias("domains"),
            sum_or_zero(f"bytes_{stage}").alias("record_bytes"),
        )

    funnel = per_domain.agg(
        array(
            *(aggregate_stage(stage, name) for stage, name in enumerate(stages))
        ).alias("stages")
    )
    return funnel.select(inline("stages"))


def top_tld_captures(index: DataFrame, k: int = 5) -> DataFrame:
    """Return offsets for all captures in the top ``k`` TLDs by capture count, with each TLD's ``tld_rank``."""
    tld_counts = index.filter(col("url_host_tld") != "").groupBy("url_host_tld").count()
    top_tlds = top_k(tld_counts, k, desc("count"), "url_host_tld", rank="tld_rank")
    return to_offsets(index.join(broadcast(top_tlds), "url_host_tld"), "tld_rank")


def _starts_with_ignore_case(column: str, prefix: str) -> Column:
    return lower(column).startswith(prefix.lower())
