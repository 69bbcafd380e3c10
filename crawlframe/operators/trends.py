"""Changes between crawls in domains, URLs, page content, terms and scores."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    lit,
    pmod,
    posexplode,
    sha2,
    struct,
    unhex,
    when,
)

from crawlframe.functions.expressions import change_state, sum_or_zero
from crawlframe.functions.timestamps import valid_timestamp
from crawlframe.operators.features import fit_vocabulary
from crawlframe.operators.quality import is_ok
from crawlframe.operators.ranking import crawl_array, crawl_names, crawl_position
from crawlframe.runtime import repartition_to_cores

_WORD_BITS = 64


def domain_dynamics(index: DataFrame, before: str, after: str) -> DataFrame:
    """Return each domain's capture counts in two crawls, the ``change``, and whether it is new, retained or gone."""
    crawl = col("crawl")
    domain = col("url_host_registered_domain")
    count_before = count_if(crawl == before)
    count_after = count_if(crawl == after)
    return (
        index.filter(crawl.isin(before, after) & domain.isNotNull())
        .groupBy(domain.alias("domain"))
        .agg(
            count_before.alias("pages_before"),
            count_after.alias("pages_after"),
            (count_after - count_before).alias("change"),
            change_state(count_before, count_after).alias("state"),
        )
    )


def url_churn(index: DataFrame) -> DataFrame:
    """Count the retained, first-seen, returning and dropped URLs in each crawl.

    URLs are shuffled once to build a bitset of the crawls containing each URL. All metrics are then
    computed from the URL counts per bitset.
    """
    crawls = crawl_names(index)
    crawl_pos = col("at")

    def bitset_word(word_index: int) -> Column:
        bit = call_function("shiftleft", lit(1).cast("bigint"), crawl_pos % _WORD_BITS)
        return bit_or(
            when(floor(crawl_pos / _WORD_BITS) == word_index, bit).otherwise(0)
        )

    def is_seen_at(position: Column) -> Column:
        bits = get("seen", floor(position / _WORD_BITS).cast("int"))
        return bit_get(bits, pmod(position, lit(_WORD_BITS))).eqNullSafe(1)

    def count_urls(condition: Column) -> Column:
        return sum_or_zero(when(condition, col("urls")))

    bitset = array(*map(bitset_word, range(len(crawls) // _WORD_BITS + 1)))
    per_url = (
        index.withColumn("at", crawl_position(crawls))
        .groupBy("url")
        .agg(bitset.alias("seen"), F.min(crawl_pos).alias("first"))
    )
    bitset_counts = per_url.groupBy("seen", "first").agg(count("url").alias("urls"))
    in_current = is_seen_at(crawl_pos)
    in_previous = is_seen_at(crawl_pos - 1)
    return (
        bitset_counts.select("*", posexplode(crawl_array(crawls)).alias("at", "crawl"))
        .groupBy(
            "crawl", get(crawl_array(crawls), crawl_pos - 1).alias("previous_crawl")
        )
        .agg(
            count_urls(in_current).alias("urls"),
            count_urls(in_current & in_previous).alias("retained"),
            count_urls(col("first") == crawl_pos).alias("first_seen"),
            count_urls(in_current & ~in_previous & (col("first") < crawl_pos)).alias(
                "returned"
            ),
            count_urls(in_previous & ~in_current).alias("gone"),
        )
    )


def content_changes(pages: DataFrame, before: str, after: str) -> DataFrame:
    """Flag body and text changes for each URL with ok captures in both crawls.

    Content counts as changed if no version appears in both. Text is compared by SHA-256 to avoid shuffling it.
    """
    crawl = col("crawl")
    ok_pages = pages.filter(
        crawl.isin(before, after) & is_ok() & col("url").isNotNull()
    )
    hashes = array(
        col("digest").cast("binary"), unhex(sha2(coalesce("text", lit("")), 256))
    )
    versions = (
        repartition_to_cores(ok_pages)
        .select("url", "crawl", posexplode(hashes).alias("facet", "version"))
        .groupBy("url", "facet", "version")
        .agg(
            bool_or(crawl == before).alias("before"),
            bool_or(crawl == after).alias("after"),
        )
    )

    def changed(facet: int) -> Column:
        return ~bool_or((col("facet") == facet) & col("before") & col("after"))

    in_both = (bool_or("before") & bool_or("after")).alias("in_both")
    per_url = versions.groupBy("url").agg(
        changed(0).alias("body_changed"), changed(1).alias("text_changed"), in_both
    )
    return per_url.filter("in_both").drop("in_both")


def term_trends(docs: DataFrame, before: str, after: str) -> DataFrame:
    """Return each term's document frequency in two crawls, and the smoothed ratio of its shares as ``lift``.

    The vocabulary is fitted on all crawls in the same pass.
    """
    in_crawl = {
        "docs_before": col("crawl") == before,
        "docs_after": col("crawl") == after,
    }
    total_before, total_after = docs.agg(*map(count_if, in_crawl.values())).first()
    lift = ((col("docs_after") + 1) / (total_after + 1)) / (
        (col("docs_before") + 1) / (total_before + 1)
    )
    return fit_vocabulary(docs, **in_crawl).select(
        "term", *in_crawl, lift.alias("lift")
    )


def with_previous_score(
    scores: DataFrame, crawls: Sequence[str], key_col: str, score_col: str
) -> DataFrame:
    """Add ``previous_<score_col>``: the key's score in the immediately preceding crawl, or null if absent."""
    previous_crawl_window = (
        Window.partitionBy(key_col).orderBy(crawl_position(crawls)).rangeBetween(-1, -1)
    )
    return scores.withColumn(
        f"previous_{score_col}", F.max(score_col).over(previous_crawl_window)
    )


def filter_valid_captures(pages: DataFrame) -> DataFrame:
    """Keep the ok captures that have a non-null URL and a valid timestamp."""
    valid_pages = pages.filter(
        is_ok() & col("url").isNotNull() & valid_timestamp(col("timestamp")).isNotNull()
    )
    return valid_pages.select(
        "url",
        "crawl",
        "timestamp",
        "warc_filename",
        "offset",
        "digest",
        "lang",
        "title",
    )


def latest_captures(captures: DataFrame) -> DataFrame:
    """Return the latest capture for each URL. The remaining columns break ties, so the result is deterministic."""
    sort_key = struct(
        "timestamp", "warc_filename", "offset", "crawl", "digest", "lang", "title"
    )
    latest = captures.groupBy("url").agg(F.max(sort_key).alias("latest"))
    return latest.select("url", "latest.*").select(captures.columns)
