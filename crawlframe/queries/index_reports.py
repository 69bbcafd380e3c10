"""Exact and approximate statistics for the URL index and capture offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crawlframe.functions.urls import host_tld, url_host
from crawlframe.operators import estimates, index_reports
from crawlframe.queries.inputs import Tables
from crawlframe.queries.sql_terms import VALID_TIMESTAMP, host_sql


def url_domain(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each captured URL with its host, or ``''`` if it has none."""
    return Tables(spark, sf_dir)["crawl_index"].select(
        "url", url_host(col("url")).alias("domain")
    )


URL_DOMAIN_SQL = f"SELECT url, {host_sql('url')} AS domain FROM crawl_index"


def url_tld(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each captured URL with its TLD, or ``''`` if the last host label is not a TLD."""
    return url_domain(spark, sf_dir).select("url", host_tld(col("domain")).alias("tld"))


URL_TLD_SQL = f"SELECT url, regexp_extract(domain, '[.]([a-z0-9-]{{2,}})$', 1) AS tld FROM ({URL_DOMAIN_SQL})"


def canonical_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Canonicalize each captured URL so that equivalent URLs can be matched."""
    return index_reports.canonical_urls(Tables(spark, sf_dir)["crawl_index"])


CANONICAL_URLS_SQL = rf"""
WITH parts AS (
    SELECT url, count(*) AS captures, lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*)://', 1)) AS scheme,
        regexp_extract(url, '://([^/?#]*@)?(\[[^\]]*\]|[^:/?#]*)([^/?#]*)([^?#]*)([^#]*)',
            ['login', 'host', 'port', 'path', 'query']) AS part
    FROM crawl_index WHERE url IS NOT NULL GROUP BY url
)
SELECT url, CASE WHEN scheme <> '' AND {host_sql("url")} <> '' THEN
        scheme || '://' || part.login || lower(part.host)
        || CASE WHEN scheme || part.port IN ('http:80', 'https:443') THEN '' ELSE part.port END
        || CASE WHEN part.path = '' THEN '/' ELSE part.path END || part.query
    END AS canonical_url, captures
FROM parts"""


def capture_timeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate capture volume by crawl, TLD and day."""
    return index_reports.capture_timeline(Tables(spark, sf_dir)["crawl_index"])


CAPTURE_TIMELINE_SQL = f"""
SELECT crawl, url_host_tld AS tld, strptime({VALID_TIMESTAMP}, '%Y%m%d%H%M%S')::DATE AS capture_day,
    count(*) AS captures, count(DISTINCT url) AS urls, coalesce(sum(warc_record_length), 0)::BIGINT AS record_bytes
FROM crawl_index GROUP BY ALL"""


def hot_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten archive files with the most capture offsets, as candidates for staging."""
    return index_reports.hot_archives(Tables(spark, sf_dir)["capture_offsets"], 10)


HOT_ARCHIVES_SQL = """
SELECT (row_number() OVER best)::INT AS rank, *, sum(records) OVER best / sum(records) OVER () AS cumulative_share
FROM (
    SELECT warc_filename, count(*) AS records, sum(warc_record_length)::BIGINT AS record_bytes FROM capture_offsets
    WHERE warc_filename IS NOT NULL AND warc_record_offset IS NOT NULL AND warc_record_length IS NOT NULL GROUP BY ALL
)
WINDOW best AS (ORDER BY records DESC, record_bytes DESC, warc_filename) QUALIFY rank <= 10"""


def approx_distinct_urls(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct URL and domain counts per crawl and TLD, for sizing a selection."""
    return estimates.estimate_distinct_counts(Tables(spark, sf_dir)["crawl_index"])


def approx_record_sizes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate record size quantiles per crawl and content type, to plan fetch volume and the size filter."""
    return estimates.summarize_record_sizes(Tables(spark, sf_dir)["crawl_index"])


def approx_crawl_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the URL overlap of each pair of crawls, to check whether a page-level comparison is feasible."""
    return estimates.estimate_crawl_overlap(Tables(spark, sf_dir)["crawl_index"])
