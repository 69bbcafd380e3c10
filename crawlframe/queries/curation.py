"""Queries that run the jobs to write, resume, repair and refresh a curated dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from crawlframe import schemas
from crawlframe.operators.quality import is_failed, page_counts, parse_success
from crawlframe.operators.ranking import crawl_names
from crawlframe.operators.sampling import fraction_tiers
from crawlframe.plans import curation, incremental, languages, tiers
from crawlframe.plans.end_to_end import cdx_to_curated
from crawlframe.queries.inputs import CDX_CRAWL, LATEST_CRAWL, NESTED_TIERS, Tables
from crawlframe.queries.sql_terms import IS_OK, VALID_TIMESTAMP
from crawlframe.runtime import new_folder
from crawlframe.sources.datasets import (
    read_curated,
    read_dataset,
    write_curated,
    write_dataset,
)

TRIAL_TIERS = {"fifth": 0.2, "half": 0.5, "whole": 1.0}


def parse_archives_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the parse job on the capture offsets and read back the curated pages with a ``failed`` flag."""
    tables = Tables(spark, sf_dir)
    out = new_folder(spark, "curated")
    curation.parse_archives(
        spark, tables.paths(with_archives=True), tables.path("capture_offsets"), out
    )
    return read_curated(spark, out).withColumn("failed", is_failed())


def parse_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stop the parse job after the first of two batches, resume it, and count pages per WARC file."""
    tables = Tables(spark, sf_dir)
    out = new_folder(spark, "parse")
    paths = tables.paths(with_archives=True)
    offsets_path = tables.path("capture_offsets")
    curation.parse_in_batches(spark, paths, offsets_path, out, batches=2, max_batches=1)
    curation.parse_in_batches(spark, paths, offsets_path, out, batches=2)
    metrics = ["pages", "ok_pages", "empty_pages", "failed_pages", "digests", "links"]
    return page_counts(
        read_curated(spark, f"{out}/curated"), ["warc_filename"], *metrics
    )


def tier_parse_success(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compare parse success rates for nested 20%, 50% and 100% tiers to check that a trial run is representative.

    Each capture is parsed once, even if it belongs to several tiers. Captures with no filename or offset
    appear only in the 100% tier.
    """
    tables = Tables(spark, sf_dir)
    pages = curation.curate(tables["capture_offsets"], tables.paths(with_archives=True))
    tiered_pages = fraction_tiers(
        pages.withColumnRenamed("offset", "warc_record_offset"), TRIAL_TIERS
    )
    return parse_success(tiered_pages, ["tier"])


def parse_tiers_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Curate each nested tier of captures as a separate dataset and compare outcomes, statuses and languages."""
    tables = Tables(spark, sf_dir)
    out = new_folder(spark, "curated-tiers")
    return tiers.parse_tiers(
        spark,
        tables.paths(with_archives=True),
        tables.path("capture_offsets"),
        out,
        NESTED_TIERS,
    )


def stage_and_parse_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stage the ten most referenced WARC files, fetch other captures by byte range, and read the pages back."""
    tables = Tables(spark, sf_dir)
    staging_dir = new_folder(spark, "staging")
    out = new_folder(spark, "curated")
    staged_files = curation.stage_and_parse(
        spark,
        sf_dir,
        staging_dir,
        tables.path("capture_offsets"),
        out,
        paths=tables.paths(),
        recorded=True,
    )
    return read_curated(spark, out).select(
        *("url", "crawl", "warc_filename", "offset", "length"),
        col("warc_filename")
        .isin(sorted(staged_files))
        .eqNullSafe(True)
        .alias("staged"),
        *("status", "lang", "title", "digest"),
        is_failed().alias("failed"),
        length("text").alias("text_chars"),
        size("outlinks").alias("links"),
    )


def relabel_languages_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a language detector on the curated pages, save it, and use it to relabel newly parsed pages."""
    tables = Tables(spark, sf_dir)
    out = new_folder(spark, "relabel")
    languages.train_languages(spark, tables.path("curated_pages"), f"{out}/detector")
    curation.parse_archives(
        spark,
        tables.paths(with_archives=True),
        tables.path("capture_offsets"),
        f"{out}/parsed",
    )
    languages.relabel_languages(
        spark, f"{out}/detector", f"{out}/parsed", f"{out}/relabelled"
    )
    columns = [
        "url",
        "crawl",
        "warc_filename",
        "offset",
        "length",
        "title",
        "text",
        "digest",
        "previous_lang",
        "lang",
    ]
    return read_dataset(spark, f"{out}/relabelled", schemas.RELABELLED).select(columns)


def cdx_to_curated_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build validated curated pages from the CDX download and aggregate them by TLD, status and language."""
    tables = Tables(spark, sf_dir)
    out = new_folder(spark, "cdx-to-curated")
    cdx_to_curated(
        spark, tables.paths(with_archives=True), CDX_CRAWL, tables.cdx_download, out
    )
    metrics = ["pages", "failed_pages", "links", "text_chars"]
    return page_counts(
        read_curated(spark, f"{out}/curated"), ["tld", "status", "lang"], *metrics
    )


def retry_failed_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the curated pages, refetch the failed ones, and read the repaired dataset back."""
    tables = Tables(spark, sf_dir)
    curated_path = _write_curated_pages(spark, tables)
    curation.retry_failed_pages(spark, tables.paths(with_archives=True), curated_path)
    columns = [
        "url",
        "crawl",
        "warc_filename",
        "offset",
        "status",
        "lang",
        "title",
        "digest",
        "parse_errors",
    ]
    return read_curated(spark, curated_path).select(columns)


def replace_crawl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the curated pages, reparse and overwrite the latest crawl, and count pages per partition."""
    tables = Tables(spark, sf_dir)
    curated_path = _write_curated_pages(spark, tables)
    curation.replace_crawl(
        spark,
        tables.paths(with_archives=True),
        tables.path("capture_offsets"),
        LATEST_CRAWL,
        curated_path,
    )
    return page_counts(
        read_curated(spark, curated_path),
        ["crawl", "tld", "lang"],
        "pages",
        "failed_pages",
        "digests",
    )


def upsert_latest_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert one crawl at a time into a table of the latest successful capture per URL and read it back."""
    tables = Tables(spark, sf_dir)
    table_path = new_folder(spark, "latest-pages")
    for crawl in crawl_names(tables["curated_pages"]) or [LATEST_CRAWL]:
        incremental.upsert_latest_pages(
            spark, tables.path("curated_pages"), [crawl], table_path
        )
    return incremental.latest_pages_table(spark, table_path).read()


UPSERT_LATEST_PAGES_SQL = f"""
SELECT url, crawl, "timestamp", warc_filename, "offset", digest, lang, title FROM curated_pages
WHERE url IS NOT NULL AND {IS_OK} AND {VALID_TIMESTAMP} IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY url ORDER BY "timestamp" DESC, warc_filename DESC NULLS LAST, "offset" DESC NULLS LAST, crawl DESC,
        digest DESC, lang DESC NULLS LAST, title DESC NULLS LAST
) = 1"""


def curated_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the curated pages partitioned by crawl, TLD and language, and read them back."""
    return read_curated(spark, _write_curated_pages(spark, Tables(spark, sf_dir)))


CURATED_SINK_SQL = """
SELECT * REPLACE (nullif(crawl, '') AS crawl, nullif(tld, '') AS tld, nullif(lang, '') AS lang) FROM curated_pages"""


def stage_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write pages partitioned by crawl and read them back with the declared schema, as a downstream job would."""
    out = new_folder(spark, "by-crawl")
    write_dataset(Tables(spark, sf_dir)["curated_pages"], out, ["crawl"])
    return read_curated(spark, out)


STAGE_SCAN_SQL = "SELECT * REPLACE (nullif(crawl, '') AS crawl) FROM curated_pages"


def _write_curated_pages(spark: SparkSession, tables: Tables) -> str:
    out = new_folder(spark, "curated")
    write_curated(tables["curated_pages"], out)
    return out
