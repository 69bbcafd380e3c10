"""Streaming jobs that incrementally maintain keyed summary tables.

Late data is always counted, so keys could never be evicted from a state store. The output table is
therefore the only state: each micro-batch is aggregated by key and merged into it along with its batch ID,
which is used to skip batches replayed after a restart.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    count,
    flatten,
    lpad,
    size,
    sort_array,
)
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from crawlframe import schemas
from crawlframe.functions.timestamps import valid_timestamp
from crawlframe.operators.links import domain_links, sum_edges
from crawlframe.operators.quality import SUCCESS_TARGET, page_counts
from crawlframe.sources.merged_table import MergeOnReadTable
from crawlframe.streaming.runs import FileStreamSource

_PAGE_COUNTS = ("pages", "ok_pages", "failed_pages")


@dataclass(frozen=True)
class IncrementalAggregation:
    """An aggregation over files with a given ``schema``, defined by a per-batch aggregate and a combine function.

    Spark does not push column pruning through ``foreachBatch``, so the ``columns`` to read are listed explicitly.
    """

    schema: StructType
    columns: Sequence[str]
    contribution: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]

    def stream(
        self, spark: SparkSession, inbox: FileStreamSource, out: str
    ) -> StreamingQuery:
        """Start a query that aggregates incoming files and merges the results into the table at ``out``."""
        table = MergeOnReadTable(spark, out, self.combine)

        def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id > table.progress.get("batch", -1):
                table.merge(self.contribution(batch_df), batch=batch_id)

        stream_df = inbox.read_parquet(spark, self.schema).select(*self.columns)
        return inbox.start(stream_df.writeStream.foreachBatch(merge_batch), out)

    def read(self, spark: SparkSession, out: str) -> DataFrame:
        """Read the table at ``out`` as of its last committed batch."""
        return MergeOnReadTable(spark, out, self.combine).read()


def _count_pages_by_hour(pages: DataFrame) -> DataFrame:
    return page_counts(
        pages,
        [valid_timestamp(col("timestamp")).substr(1, 10).alias("capture_hour")],
        *_PAGE_COUNTS
    )


def _merge_hourly_counts(hours: DataFrame) -> DataFrame:
    totals = hours.groupBy("capture_hour").agg(
        *(F.sum(col_name).alias(col_name) for col_name in _PAGE_COUNTS)
    )
    success_rate = col("ok_pages") / col("pages")
    return totals.withColumns(
        {"success_rate": success_rate, "below_target": success_rate < SUCCESS_TARGET}
    )


def _aggregate_domain_lifetimes(index: DataFrame) -> DataFrame:
    domain = col("url_host_registered_domain")
    capture_ts = valid_timestamp(col("timestamp")).cast("bigint")
    # Numeric timestamps allow hash aggregation; strings would force a sort-based aggregation.
    first_seen, last_seen = (
        lpad(agg_fn(capture_ts).cast("string"), 14, "0") for agg_fn in (F.min, F.max)
    )
    per_crawl = (
        index.filter(domain.isNotNull())
        .groupBy(domain.alias("domain"), "crawl")
        .agg(
            count("*").alias("captures"),
            first_seen.alias("first_seen"),
            last_seen.alias("last_seen"),
        )
    )
    return per_crawl.withColumn("crawl_names", array("crawl")).drop("crawl")


def _merge_domain_lifetimes(sightings: DataFrame) -> DataFrame:
    # Each domain has one row per crawl and stored table part, so the collected arrays stay small.
    crawl_names = sort_array(array_distinct(flatten(collect_set("crawl_names"))))
    return sightings.groupBy("domain").agg(
        F.sum("captures").alias("captures"),
        size(crawl_names).alias("crawls"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        crawl_names.alias("crawl_names"),
    )


DOMAIN_EDGES = IncrementalAggregation(
    schemas.CURATED, ["domain", "outlinks"], domain_links, sum_edges
)
PARSE_HEALTH = IncrementalAggregation(
    schemas.CURATED,
    ["timestamp", "digest", "parse_errors"],
    _count_pages_by_hour,
    _merge_hourly_counts,
)
DOMAIN_LIFETIMES = IncrementalAggregation(
    schemas.INDEX,
    ["url_host_registered_domain", "crawl", "timestamp"],
    _aggregate_domain_lifetimes,
    _merge_domain_lifetimes,
)


def stream_domain_edges(
    spark: SparkSession, inbox: FileStreamSource, out: str
) -> StreamingQuery:
    """Incrementally update the weighted link graph as curated pages arrive."""
    return DOMAIN_EDGES.stream(spark, inbox, out)


def stream_parse_health(
    spark: SparkSession, inbox: FileStreamSource, out: str
) -> StreamingQuery:
    """Incrementally update the parse success rate per capture hour as curated pages arrive."""
    return PARSE_HEALTH.stream(spark, inbox, out)


def stream_domain_lifetimes(
    spark: SparkSession, inbox: FileStreamSource, out: str
) -> StreamingQuery:
    """Incrementally update each domain's first-seen and last-seen timestamps as index files arrive."""
    return DOMAIN_LIFETIMES.stream(spark, inbox, out)
