"""Queries that select and sample captures from the URL index."""

from dataclasses import replace
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from crawlframe import schemas
from crawlframe.config import load_selection
from crawlframe.operators import index_reports, sampling, selection
from crawlframe.operators.selection import Selection, to_offsets, filter_captures
from crawlframe.plans.offsets import filter_index, generate_fraction_tiers
from crawlframe.queries.inputs import LATEST_CRAWL, PREVIOUS_CRAWL, Tables, read_tiers
from crawlframe.runtime import new_folder
from crawlframe.sources.datasets import (
    read_dataset,
    read_index,
    read_offsets,
    write_offsets,
    write_tier,
)

EDU_GOV_HTML = Selection(
    crawls=(PREVIOUS_CRAWL, LATEST_CRAWL),
    tlds=("edu", "gov"),
    content_types=("text/html",),
    statuses=(200,),
)
LATEST_EDU_GOV_HTTPS = replace(EDU_GOV_HTML, crawls=(LATEST_CRAWL,), https_only=True)
EVERY_FILTER = replace(
    EDU_GOV_HTML, https_only=True, min_length=1000, exclude_query_strings=True
)

TIER_FRACTIONS = {"small": 0.002, "medium": 0.005, "large": 0.01}

_OFFSETS_COLUMNS = """url, url_host_registered_domain AS domain, url_host_tld AS tld, crawl, "timestamp",
    warc_filename, warc_record_offset, warc_record_length"""
_IN_LAST_TWO_CRAWLS = f"crawl IN ('{PREVIOUS_CRAWL}', '{LATEST_CRAWL}')"
_TESTS = {
    "all": "true",
    "crawl": f"crawl = '{LATEST_CRAWL}'",
    "tld": "url_host_tld IN ('edu', 'gov')",
    "mime": "lower(content_mime_detected) LIKE 'text/html%'",
    "status": "fetch_status = 200",
    "https": "lower(url) LIKE 'https://%'",
    "min_length": "warc_record_length >= 1000",
    "no_query": "NOT regexp_matches(url, '^[^#]*[?]')",
}
_IS_EDU_GOV_HTML = " AND ".join(
    [_IN_LAST_TWO_CRAWLS, _TESTS["tld"], _TESTS["mime"], _TESTS["status"]]
)


def edu_gov_sample() -> Selection:
    """Load the selection from the packaged crawl config."""
    with resources.as_file(
        resources.files(__package__) / "edu_gov_sample.yaml"
    ) as config_file:
        return load_selection(config_file)


def index_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the columnar URL index with its declared schema."""
    return read_index(spark, Tables(spark, sf_dir).path("crawl_index"))


INDEX_SCAN_SQL = "SELECT * FROM crawl_index"


def filter_crawl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return captures from the latest crawl."""
    return filter_captures(index_scan(spark, sf_dir), Selection(crawls=[LATEST_CRAWL]))


FILTER_CRAWL_SQL = f"{INDEX_SCAN_SQL} WHERE {_TESTS['crawl']}"


def filter_tld(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return captures in the .edu and .gov TLDs."""
    return filter_captures(index_scan(spark, sf_dir), Selection(tlds=["edu", "gov"]))


FILTER_TLD_SQL = f"{INDEX_SCAN_SQL} WHERE {_TESTS['tld']}"


def filter_mime(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return captures whose content type starts with ``text/html`` (case-insensitive)."""
    return filter_captures(
        index_scan(spark, sf_dir), Selection(content_types=["text/html"])
    )


FILTER_MIME_SQL = f"{INDEX_SCAN_SQL} WHERE {_TESTS['mime']}"


def filter_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return captures with HTTP status 200."""
    return filter_captures(index_scan(spark, sf_dir), Selection(statuses=[200]))


FILTER_STATUS_SQL = f"{INDEX_SCAN_SQL} WHERE {_TESTS['status']}"


def filter_https(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return captures with an HTTPS URL."""
    return filter_captures(index_scan(spark, sf_dir), Selection(https_only=True))


FILTER_HTTPS_SQL = f"{INDEX_SCAN_SQL} WHERE {_TESTS['https']}"


def filter_min_length(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return captures whose WARC record is at least 1,000 bytes long."""
    return filter_captures(index_scan(spark, sf_dir), Selection(min_length=1000))


FILTER_MIN_LENGTH_SQL = f"{INDEX_SCAN_SQL} WHERE {_TESTS['min_length']}"


def filter_querystrings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return captures whose URL has no query string."""
    return filter_captures(
        index_scan(spark, sf_dir), Selection(exclude_query_strings=True)
    )


FILTER_QUERYSTRINGS_SQL = f"{INDEX_SCAN_SQL} WHERE {_TESTS['no_query']}"


def project_offsets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project the full index onto the offsets columns."""
    return to_offsets(index_scan(spark, sf_dir))


PROJECT_OFFSETS_SQL = (
    f"SELECT {_OFFSETS_COLUMNS}, content_mime_detected FROM crawl_index"
)


def eligible_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return captures from the last two crawls that pass every filter, without sampling."""
    return selection.select_captures(index_scan(spark, sf_dir), EVERY_FILTER)


ELIGIBLE_CAPTURES_SQL = f"""{PROJECT_OFFSETS_SQL}
WHERE {_IS_EDU_GOV_HTML} AND {_TESTS["https"]} AND {_TESTS["min_length"]} AND {_TESTS["no_query"]}"""


def selection_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the latest crawl's captures, domains and bytes remaining after each filter, for sizing a run."""
    return selection.selection_funnel(
        index_scan(spark, sf_dir), replace(EVERY_FILTER, crawls=[LATEST_CRAWL])
    )


_FUNNEL_STAGES = " UNION ALL ".join(
    f"""SELECT {stage} AS stage, '{name}' AS name, count(*) AS captures,
        count(DISTINCT url_host_registered_domain) AS domains,
        coalesce(sum(warc_record_length), 0)::BIGINT AS record_bytes
    FROM crawl_index WHERE {" AND ".join(list(_TESTS.values())[: stage + 1])}"""
    for stage, name in enumerate(_TESTS)
)
SELECTION_FUNNEL_SQL = f"""
SELECT stage, name, captures, coalesce(lag(captures) OVER (ORDER BY stage) - captures, 0) AS removed,
    domains, record_bytes
FROM ({_FUNNEL_STAGES})"""


def top_tld_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all captures in the five largest TLDs, to extend an analysis beyond .edu and .gov."""
    return selection.top_tld_captures(index_scan(spark, sf_dir), 5).drop(
        "content_mime_detected"
    )


TOP_TLD_CAPTURES_SQL = f"""
SELECT {_OFFSETS_COLUMNS}, tld_rank
FROM crawl_index JOIN (
    SELECT url_host_tld, (row_number() OVER (ORDER BY count(*) DESC, url_host_tld))::INT AS tld_rank
    FROM crawl_index WHERE url_host_tld <> '' GROUP BY url_host_tld
) USING (url_host_tld)
WHERE tld_rank <= 5"""


def sample_fraction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic 2% sample of the index."""
    return sampling.sample_fraction(project_offsets(spark, sf_dir), 0.02)


def cap_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of exactly 5,000 captures, or all captures if there are fewer."""
    return sampling.cap_rows(project_offsets(spark, sf_dir), 5_000)


def select_captures(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Filter, sample and cap the index using the packaged crawl config, and return the offsets."""
    return selection.select_captures(index_scan(spark, sf_dir), edu_gov_sample())


def filter_index_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the index job with the packaged crawl config, and read its offsets back."""
    out_dir = new_folder(spark, "offsets")
    filter_index(spark, Tables(spark, sf_dir).paths(), edu_gov_sample(), out_dir)
    return read_dataset(spark, out_dir, schemas.INDEX_OFFSETS)


def fraction_tiers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write nested 0.2%, 0.5% and 1% samples of the .edu and .gov pages, and read them back."""
    paths = Tables(spark, sf_dir).paths()
    out_dir = new_folder(spark, "tiers")
    return read_tiers(
        spark,
        generate_fraction_tiers(spark, paths, EDU_GOV_HTML, out_dir, TIER_FRACTIONS),
        schemas.OFFSETS,
    )


FRACTION_TIERS_SQL = f"""
SELECT tier, {_OFFSETS_COLUMNS}
FROM crawl_index JOIN (VALUES ('small', 0.002), ('medium', 0.005), ('large', 0.01)) tiers(tier, fraction)
    ON ('0x' || md5('42:' || warc_filename || ':' || warc_record_offset)[:8])::BIGINT / 4294967296 < fraction
WHERE {_IS_EDU_GOV_HTML}"""


def tier_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the captures, domains, archive files and bytes to fetch per fraction tier and TLD."""
    eligible = selection.select_captures(index_scan(spark, sf_dir), EDU_GOV_HTML)
    return index_reports.tier_stats(sampling.fraction_tiers(eligible, TIER_FRACTIONS))


TIER_STATS_SQL = f"""
SELECT tier, tld, count(*) AS captures, count(DISTINCT domain) AS domains, count(DISTINCT warc_filename) AS files,
    coalesce(sum(warc_record_length), 0)::BIGINT AS record_bytes
FROM ({FRACTION_TIERS_SQL}) GROUP BY ALL"""


def offsets_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the capture offsets partitioned by TLD, and read them back."""
    out_dir = new_folder(spark, "offsets")
    write_offsets(Tables(spark, sf_dir)["capture_offsets"], out_dir)
    return read_offsets(spark, out_dir)


OFFSETS_SINK_SQL = "SELECT * REPLACE (nullif(tld, '') AS tld) FROM capture_offsets"


def tier_sink(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the capture offsets partitioned by TLD and clustered by archive file, and read them back."""
    out_dir = new_folder(spark, "tier")
    write_tier(Tables(spark, sf_dir)["capture_offsets"], out_dir)
    return read_offsets(spark, out_dir)


TIER_SINK_SQL = OFFSETS_SINK_SQL
