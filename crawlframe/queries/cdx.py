"""Queries that build capture offsets from a CDX download, as a fallback when the columnar index is unavailable."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crawlframe import schemas
from crawlframe.config import parse_tiers
from crawlframe.operators.index_reports import reconcile
from crawlframe.operators.sampling import sample_tiers_by_size
from crawlframe.plans.offsets import generate_tiers, quarantine_lines
from crawlframe.queries.inputs import CDX_CRAWL, Tables, read_tiers
from crawlframe.queries.sql_terms import host_sql
from crawlframe.runtime import new_folder
from crawlframe.sources.cdx import cdx_offsets, parse_cdx, read_cdx_lines

TIERS = ("10k=10000", "50k=50000", "200k=200000")

_PARSED_LINES = """(
    WITH objects AS (
        SELECT line_id, line,
            CASE WHEN json_valid(line) THEN CASE WHEN json_type(line) = 'OBJECT' THEN line END END AS object
        FROM cdx_lines
    ), fields AS (
        SELECT *, object ->> 'url' AS url, object ->> 'filename' AS filename, object ->> 'timestamp' AS "timestamp",
            object ->> 'status' AS status, object ->> 'offset' AS offset_text, object ->> 'length' AS length_text
        FROM objects
    )
    SELECT *,
        CASE WHEN regexp_full_match(offset_text, '-?[0-9]+') THEN try_cast(offset_text AS BIGINT) END AS "offset",
        CASE WHEN regexp_full_match(length_text, '-?[0-9]+') THEN try_cast(length_text AS BIGINT) END AS "length",
        CASE WHEN regexp_full_match(line, '[ \\t]*') THEN 'blank'
            WHEN object IS NULL THEN 'malformed'
            WHEN offset_text IS NULL OR length_text IS NULL THEN 'missing_pointer'
            WHEN "offset" IS NULL OR "length" IS NULL THEN 'bad_pointer' END AS reason
    FROM fields
)"""


def cdx_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Parse every CDX line into the declared fields, with a rejection reason for invalid lines."""
    return parse_cdx(read_cdx_lines(spark, Tables(spark, sf_dir).cdx_download)).drop(
        "line"
    )


CDX_SCAN_SQL = f'SELECT url, filename, "offset", "length", "timestamp", status, reason FROM {_PARSED_LINES}'


def cdx_to_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Convert the full CDX download to typed offsets, adding each URL's host and TLD."""
    return cdx_offsets(
        read_cdx_lines(spark, Tables(spark, sf_dir).cdx_download), CDX_CRAWL
    )


CDX_TO_OFFSETS_SQL = f"""
SELECT url, {host_sql("url")} AS domain, regexp_extract(domain, '[.]([a-z0-9-]{{2,}})$', 1) AS tld,
    '{CDX_CRAWL}' AS crawl, "timestamp", filename AS warc_filename,
    "offset" AS warc_record_offset, "length" AS warc_record_length, status
FROM {_PARSED_LINES} WHERE reason IS NULL"""


def cdx_rejects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quarantine invalid CDX lines with their rejection reasons and read them back."""
    rejects = quarantine_lines(
        Tables(spark, sf_dir)["cdx_lines"], new_folder(spark, "quarantine")
    )
    return rejects.select("line_id", "reason", "line")


CDX_REJECTS_SQL = (
    f"SELECT line_id, reason, line FROM {_PARSED_LINES} WHERE reason IS NOT NULL"
)


def sample_tiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return nested random samples of exactly 100, 1,000 and 10,000 offsets from the CDX download."""
    offsets = cdx_offsets(Tables(spark, sf_dir)["cdx_lines"], CDX_CRAWL)
    tiers = sample_tiers_by_size(offsets, {"100": 100, "1k": 1_000, "10k": 10_000})
    return reduce(
        DataFrame.union,
        (df.select(lit(name).alias("tier"), "*") for name, df in tiers.items()),
    )


def generate_tiers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate tiers of 10,000, 50,000 and 200,000 captures from the CDX download and read them back."""
    cdx_path = Tables(spark, sf_dir).cdx_download
    out = new_folder(spark, "tiers")
    return read_tiers(
        spark,
        generate_tiers(spark, CDX_CRAWL, cdx_path, out, parse_tiers(TIERS)),
        schemas.CDX_OFFSETS,
    )


def index_cdx_reconcile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report mismatches between a crawl's CDX download and its index, to check that they are interchangeable."""
    tables = Tables(spark, sf_dir)
    return reconcile(
        tables["crawl_index"].filter(col("crawl") == CDX_CRAWL),
        cdx_offsets(tables["cdx_lines"], CDX_CRAWL),
    )


INDEX_CDX_RECONCILE_SQL = f"""
WITH indexed AS (
    SELECT warc_filename, warc_record_offset, count(*) AS n,
        list_sort(list(DISTINCT json_array(url, warc_record_length, fetch_status::VARCHAR)::VARCHAR)) AS versions
    FROM crawl_index WHERE crawl = '{CDX_CRAWL}' GROUP BY 1, 2
), downloaded AS (
    SELECT warc_filename, warc_record_offset, count(*) AS n,
        list_sort(list(DISTINCT json_array(url, warc_record_length, status)::VARCHAR)) AS versions
    FROM ({CDX_TO_OFFSETS_SQL}) GROUP BY 1, 2
)
SELECT warc_filename, warc_record_offset,
    CASE WHEN d.n IS NULL THEN 'index_only' WHEN i.n IS NULL THEN 'cdx_only' ELSE 'differs' END AS finding,
    coalesce(i.n, 0) AS index_rows, coalesce(d.n, 0) AS cdx_rows
FROM indexed i FULL JOIN downloaded d USING (warc_filename, warc_record_offset)
WHERE i.versions IS DISTINCT FROM d.versions AND warc_filename IS NOT NULL AND warc_record_offset IS NOT NULL"""
