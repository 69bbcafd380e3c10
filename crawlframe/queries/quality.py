"""Data quality checks for the curated dataset."""

from pyspark.sql import DataFrame, SparkSession

from crawlframe import schemas
from crawlframe.operators import quality
from crawlframe.plans.validation import check_schema, snapshot_schema, validate_curated
from crawlframe.queries.inputs import Tables
from crawlframe.queries.sql_terms import IS_OK
from crawlframe.runtime import new_folder


def row_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the curated rows, including failures."""
    return quality.page_counts(Tables(spark, sf_dir)["curated_pages"], [], "pages")


ROW_COUNT_SQL = "SELECT count(*) AS pages FROM curated_pages"


def status_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent HTTP statuses."""
    return quality.most_frequent(Tables(spark, sf_dir)["curated_pages"], "status")


STATUS_COUNTS_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, status NULLS LAST))::INT AS rank, status, count(*) AS pages
FROM curated_pages GROUP BY status QUALIFY rank <= 10"""


def language_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent languages."""
    return quality.most_frequent(Tables(spark, sf_dir)["curated_pages"], "lang")


LANGUAGE_COUNTS_SQL = """
SELECT (row_number() OVER (ORDER BY count(*) DESC, lang NULLS LAST))::INT AS rank, lang, count(*) AS pages
FROM curated_pages GROUP BY lang QUALIFY rank <= 10"""


def preview_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sample five rows from the full dataset."""
    return quality.preview(Tables(spark, sf_dir)["curated_pages"])


def validate_curated_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the validation job, which prints a report, and return its counts."""
    return validate_curated(spark, Tables(spark, sf_dir).path("curated_pages"))


VALIDATE_CURATED_JOB_SQL = """
SELECT section, (row_number() OVER (PARTITION BY section ORDER BY pages DESC, value NULLS LAST))::INT AS rank,
    value, pages
FROM (
    SELECT 'total' AS section, NULL::VARCHAR AS value, count(*) AS pages FROM curated_pages
    UNION ALL SELECT 'status', status::VARCHAR, count(*) FROM curated_pages GROUP BY status
    UNION ALL SELECT 'lang', lang, count(*) FROM curated_pages GROUP BY lang
) QUALIFY rank <= 10"""


def curated_schema_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save a JSON snapshot of column types and completeness, validate the dataset against it, and return the stats."""
    curated_path = Tables(spark, sf_dir).path("curated_pages")
    snapshot_path = f"{new_folder(spark, 'schema')}/curated.json"
    column_stats = snapshot_schema(spark, curated_path, snapshot_path)
    check_schema(spark, curated_path, snapshot_path)
    return column_stats


CURATED_SCHEMA_SNAPSHOT_SQL = " UNION ALL ".join(
    f"""SELECT '{field.name}' AS column_name, '{field.dataType.simpleString()}' AS data_type, count(*) AS row_count,
        count(*) - count("{field.name}") AS null_count,
        count(*) FILTER (to_json("{field.name}")::VARCHAR IN ('""', '[]')) AS empty_count
    FROM curated_pages"""
    for field in schemas.CURATED
)


def parse_success(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the parse success rate per crawl and TLD and check it against the 80% target."""
    return quality.parse_success(
        Tables(spark, sf_dir)["curated_pages"], ["crawl", "tld"]
    )


PARSE_SUCCESS_SQL = f"""
SELECT crawl, tld, count(*) AS pages, count(*) FILTER {IS_OK} AS ok_pages,
    count(*) FILTER (parse_errors IS NULL AND digest IS NULL) AS empty_pages, count(parse_errors) AS failed_pages,
    ok_pages / pages AS success_rate, 5 * ok_pages >= 4 * pages AS meets_target
FROM curated_pages GROUP BY crawl, tld"""


def parse_error_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize parse errors by crawl and error type, to identify retryable failures."""
    return quality.error_summary(Tables(spark, sf_dir)["curated_pages"])


PARSE_ERROR_SUMMARY_SQL = r"""
SELECT *, pages / sum(pages) OVER (PARTITION BY crawl) AS share
FROM (
    SELECT crawl, trim(regexp_extract(parse_errors, '^[^:\n]*'), ' ') AS error_kind, count(*) AS pages,
        count(DISTINCT warc_filename) AS files, count(DISTINCT domain) AS domains
    FROM curated_pages WHERE parse_errors IS NOT NULL GROUP BY ALL
)"""


def language_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the language distribution of pages per crawl and TLD."""
    return quality.language_mix(
        Tables(spark, sf_dir)["curated_pages"], ["crawl", "tld"]
    )


LANGUAGE_MIX_SQL = """
SELECT crawl, tld, lang, count(*) AS pages, count(*) / sum(count(*)) OVER (PARTITION BY crawl, tld) AS share
FROM curated_pages GROUP BY crawl, tld, lang"""


def parse_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how many indexed captures are curated and how many are still pending, per crawl and TLD."""
    tables = Tables(spark, sf_dir)
    return quality.parse_coverage(tables["crawl_index"], tables["curated_pages"])


PARSE_COVERAGE_SQL = f"""
SELECT crawl, tld, count(*) AS captures, count(*) FILTER (ok) AS parsed, count(*) FILTER (NOT ok) AS tried,
    count(*) FILTER (ok IS NULL) AS pending, parsed / captures AS coverage
FROM (
    SELECT crawl, tld, (
        SELECT bool_or({IS_OK}) FROM curated_pages p WHERE p.warc_filename = i.warc_filename AND p."offset" = i.position
    ) AS ok
    FROM (SELECT DISTINCT crawl, url_host_tld AS tld, warc_filename, warc_record_offset AS position FROM crawl_index) i
    WHERE warc_filename IS NOT NULL AND i.position IS NOT NULL
) GROUP BY crawl, tld"""
