"""Queries that replay a full table through each streaming job in micro-batches, with a restart partway through."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from crawlframe import schemas
from crawlframe.operators.quality import is_failed
from crawlframe.queries.cdx import CDX_TO_OFFSETS_SQL
from crawlframe.queries.graph import DOMAIN_EDGES_SQL
from crawlframe.queries.inputs import CDX_CRAWL, Tables
from crawlframe.queries.sql_terms import IS_OK, VALID_TIMESTAMP
from crawlframe.runtime import new_folder
from crawlframe.sources.cdx import write_cdx_lines
from crawlframe.sources.datasets import read_curated, read_dataset
from crawlframe.streaming import ingest, summaries
from crawlframe.streaming.runs import backfill


def stream_cdx_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest a stream of CDX files and return the deduplicated offsets."""
    lines = Tables(spark, sf_dir)["cdx_lines"]
    out_dir = new_folder(spark, "offsets")
    backfill(
        lines,
        lambda in_dir: ingest.stream_cdx_offsets(spark, CDX_CRAWL, in_dir, out_dir),
        write_cdx_lines,
    )
    return read_dataset(spark, out_dir, schemas.CDX_OFFSETS)


STREAM_CDX_OFFSETS_SQL = (
    f"SELECT DISTINCT * REPLACE (nullif(tld, '') AS tld) FROM ({CDX_TO_OFFSETS_SQL})"
)


def stream_parse_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Curate pages from a stream of offsets files and return them with their text length and link count."""
    tables = Tables(spark, sf_dir)
    out_dir = new_folder(spark, "curated")
    paths = tables.paths(with_archives=True)
    backfill(
        tables["capture_offsets"],
        lambda in_dir: ingest.stream_parse_archives(spark, paths, in_dir, out_dir),
    )
    page_cols = [
        "url",
        "crawl",
        "warc_filename",
        "offset",
        "length",
        "status",
        "lang",
        "title",
        "digest",
    ]
    size_cols = [length("text").alias("text_chars"), size("outlinks").alias("links")]
    return read_curated(spark, out_dir).select(
        *page_cols, is_failed().alias("failed"), *size_cols
    )


def stream_domain_edges(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally build the weighted link graph from a stream of curated pages."""
    return _run_streaming_summary(
        Tables(spark, sf_dir)["curated_pages"], summaries.DOMAIN_EDGES
    )


STREAM_DOMAIN_EDGES_SQL = DOMAIN_EDGES_SQL


def stream_parse_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally compute the parse success rate per capture hour from a stream of curated pages."""
    return _run_streaming_summary(
        Tables(spark, sf_dir)["curated_pages"], summaries.PARSE_HEALTH
    )


STREAM_PARSE_HEALTH_SQL = f"""
SELECT left({VALID_TIMESTAMP}, 10) AS capture_hour, count(*) AS pages, count(*) FILTER {IS_OK} AS ok_pages,
    count(parse_errors) AS failed_pages, ok_pages / pages AS success_rate, 5 * ok_pages < 4 * pages AS below_target
FROM curated_pages GROUP BY 1"""


def stream_domain_lifetimes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Incrementally track each domain's first and last capture timestamps from a stream of index files."""
    return _run_streaming_summary(
        Tables(spark, sf_dir)["crawl_index"], summaries.DOMAIN_LIFETIMES
    ).drop("crawl_names")


STREAM_DOMAIN_LIFETIMES_SQL = f"""
SELECT url_host_registered_domain AS domain, count(*) AS captures, count(DISTINCT crawl)::INT AS crawls,
    min({VALID_TIMESTAMP}) AS first_seen, max({VALID_TIMESTAMP}) AS last_seen
FROM crawl_index WHERE url_host_registered_domain IS NOT NULL GROUP BY 1"""


def _run_streaming_summary(
    df: DataFrame, aggregation: summaries.IncrementalAggregation
) -> DataFrame:
    spark = df.sparkSession
    out_dir = new_folder(spark, "summary")
    backfill(df, lambda in_dir: aggregation.stream(spark, in_dir, out_dir))
    return aggregation.read(spark, out_dir)
