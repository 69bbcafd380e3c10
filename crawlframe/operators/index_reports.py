"""Reports on the URL index and on work lists, for planning a run before anything is fetched."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    desc,
    least,
    lit,
    when,
)

from crawlframe import schemas
from crawlframe.functions.expressions import sum_or_zero
from crawlframe.functions.timestamps import capture_day
from crawlframe.functions.urls import canonical_url
from crawlframe.operators.ranking import top_k


def tier_stats(tiers: DataFrame) -> DataFrame:
    """Count captures, domains, archive files and bytes per tier and TLD."""
    return tiers.groupBy("tier", "tld").agg(
        count("*").alias("captures"),
        count_distinct("domain").alias("domains"),
        count_distinct("warc_filename").alias("files"),
        sum_or_zero("warc_record_length").alias("record_bytes"),
    )


def hot_archives(offsets: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` archive files by requested records, and the share of the work list staging them covers."""
    pointers = offsets.dropna(subset=schemas.POINTER.names)
    file_stats = pointers.groupBy("warc_filename").agg(
        count("*").alias("records"), F.sum("warc_record_length").alias("record_bytes")
    )
    top_files = top_k(
        file_stats, k, desc("records"), desc("record_bytes"), "warc_filename"
    )
    coverage = F.sum("records").over(Window.orderBy("rank")) / max(pointers.count(), 1)
    return top_files.select(
        "rank",
        "warc_filename",
        "records",
        "record_bytes",
        coverage.alias("cumulative_share"),
    )


def capture_timeline(index: DataFrame) -> DataFrame:
    """Count captures, distinct URLs and bytes per crawl, TLD and UTC day. Invalid timestamps give a null day."""
    day = capture_day(col("timestamp")).alias("capture_day")
    return index.groupBy("crawl", col("url_host_tld").alias("tld"), day).agg(
        count("*").alias("captures"),
        count_distinct("url").alias("urls"),
        sum_or_zero("warc_record_length").alias("record_bytes"),
    )


def canonical_urls(index: DataFrame) -> DataFrame:
    """Return each distinct URL with its canonical form and capture count."""
    counts = (
        index.filter(col("url").isNotNull())
        .groupBy("url")
        .agg(count("*").alias("captures"))
    )
    return counts.select(
        "url", canonical_url(col("url")).alias("canonical_url"), "captures"
    )


def reconcile(index: DataFrame, cdx_offsets: DataFrame) -> DataFrame:
    """Return the captures that appear in only one source, or whose URL, length or status differs between the two.

    Rows are counted per version of a capture, and the sources match if both contain every version. Versions
    are never collected into an in-memory set.
    """
    capture_key = ["warc_filename", "warc_record_offset"]
    version_key = [*capture_key, "url", "warc_record_length", "status"]
    index_records = index.withColumn(
        "status", col("fetch_status").cast("string")
    ).select(*version_key, lit(True).alias("indexed"))
    combined = index_records.union(cdx_offsets.select(*version_key, lit(False))).dropna(
        subset=capture_key
    )
    versions = combined.groupBy(version_key).agg(
        count_if("indexed").alias("in_index"), count_if(~col("indexed")).alias("in_cdx")
    )

    index_rows = F.sum("in_index")
    cdx_rows = F.sum("in_cdx")
    finding = (
        when(cdx_rows == 0, "index_only")
        .when(index_rows == 0, "cdx_only")
        .when(F.min(least("in_index", "in_cdx")) == 0, "differs")
    )
    captures = versions.groupBy(capture_key).agg(
        finding.alias("finding"),
        index_rows.alias("index_rows"),
        cdx_rows.alias("cdx_rows"),
    )
    return captures.filter(col("finding").isNotNull())
