"""Queries for the individual page curation steps: records, responses, titles, main text, links and language."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode_outer

from crawlframe import schemas
from crawlframe.functions.boilerplate import BoilerplateRules
from crawlframe.functions.text import get_distinct_words
from crawlframe.operators import pages, records
from crawlframe.queries.inputs import Tables
from crawlframe.runtime import repartition_to_cores
from crawlframe.sources.archives import RecordedArchive

CAPTURE = ("url", *schemas.POINTER.names)


def fetch_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fetch the raw WARC record for each capture, reporting any failure reason in ``outcome``."""
    tables = Tables(spark, sf_dir)
    return records.fetch_records(_read_captures(tables), tables.archive).select(
        *CAPTURE, "outcome", "record"
    )


FETCH_RECORDS_SQL = """
SELECT url, warc_filename, warc_record_offset, warc_record_length,
    CASE WHEN warc_record_offset IS NULL OR warc_record_length IS NULL THEN 'missing_pointer'
        WHEN content IS NULL THEN 'missing_file'
        WHEN warc_record_offset < 0 OR warc_record_length < 1
            OR warc_record_offset::HUGEINT + warc_record_length > octet_length(content) THEN 'bad_range'
        ELSE 'ok' END AS outcome,
    CASE WHEN outcome = 'ok'
        THEN content[warc_record_offset + 1 : warc_record_offset + warc_record_length] END AS record
FROM capture_offsets LEFT JOIN archive_files USING (warc_filename)"""


def fetch_remote_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fetch each record by replaying the remote archive's recorded range responses, with validation and retries."""
    tables = Tables(spark, sf_dir)
    captures_with_replies = records.with_replies(
        _read_captures(tables), tables["range_replies"]
    )
    return records.fetch_records(captures_with_replies, RecordedArchive()).select(
        *CAPTURE, "outcome", "record"
    )


FETCH_REMOTE_RECORDS_SQL = """
WITH judged AS (
    SELECT *, warc_record_offset::HUGEINT + warc_record_length AS stop,
        CASE WHEN status IS NULL OR status IN (408, 425, 429) OR status BETWEEN 500 AND 599 THEN NULL
            WHEN status IN (404, 410) THEN 'missing_file' WHEN status = 416 THEN 'bad_range'
            WHEN status <> 206 OR content_range IS NULL THEN 'bad_reply'
            WHEN split_part(content_range, '/', 1) <> concat('bytes ', warc_record_offset, '-', stop - 1)
                THEN if(try_cast(split_part(content_range, '/', 2) AS HUGEINT) < stop, 'bad_range', 'bad_reply')
            WHEN octet_length(body) = warc_record_length THEN 'ok' END AS verdict
    FROM range_replies WHERE attempt BETWEEN 1 AND 4
    QUALIFY reply_id = min(reply_id) OVER (PARTITION BY warc_filename, warc_record_offset, warc_record_length, attempt)
), decisive AS (
    SELECT * FROM judged WHERE verdict IS NOT NULL
    QUALIFY attempt = min(attempt) OVER (PARTITION BY warc_filename, warc_record_offset, warc_record_length)
)
SELECT url, warc_filename, warc_record_offset, warc_record_length,
    CASE WHEN warc_record_offset IS NULL OR warc_record_length IS NULL THEN 'missing_pointer'
        WHEN warc_filename IS NULL OR regexp_matches(warc_filename, '(^|/)[.]{0,2}(/|$)|[^/]{256}') THEN 'missing_file'
        WHEN warc_record_offset < 0 OR warc_record_length < 1 THEN 'bad_range'
        ELSE coalesce(verdict, 'unreachable') END AS outcome,
    CASE WHEN outcome = 'ok' THEN body END AS record
FROM capture_offsets LEFT JOIN decisive USING (warc_filename, warc_record_offset, warc_record_length)"""


def decode_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the status, target URI, content type, body size and digest of each capture's HTTP response."""
    failed = col("error").isNotNull().alias("failed")
    return _read_responses(spark, sf_dir).select(
        *CAPTURE, "status", "target_uri", "content_type", "body_bytes", "digest", failed
    )


def payload_digest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hex SHA-1 of each capture's decoded body, or null if it has none."""
    return _read_responses(spark, sf_dir).select(*CAPTURE, "digest")


def capture_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the read outcome of every capture, with the error message for failed reads."""
    return _read_responses(spark, sf_dir).select(
        *CAPTURE, "outcome", col("error").alias("parse_errors")
    )


def pointer_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find WARC pointers that don't resolve to the expected page, to avoid curating pages under the wrong URL."""
    tables = Tables(spark, sf_dir)
    return records.audit_pointers(_read_captures(tables), tables.archive)


def page_titles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the title of each archived page, decoded using the page's charset."""
    tables = Tables(spark, sf_dir)
    return pages.read_archived_pages(
        _read_captures(tables), tables.archive, ["title"]
    ).select(*CAPTURE, "title")


def page_outlinks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row per outlink of each archived page, with its absolute URL and position in the page."""
    tables = Tables(spark, sf_dir)
    pages_df = pages.with_outlinks(
        pages.read_archived_pages(_read_captures(tables), tables.archive, ["hrefs"])
    )
    # Use an outer explode so Spark doesn't resolve every link a second time just to filter out pages with no links.
    links = pages_df.select(
        *CAPTURE, posexplode_outer("outlinks").alias("position", "outlink")
    )
    return links.filter(col("position").isNotNull())


def parse_multilingual(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each archived page's main text and language, using stop words from all languages to detect prose."""
    tables = Tables(spark, sf_dir)
    parsed_pages = pages.read_archived_pages(
        _read_captures(tables), tables.archive, ["blocks"]
    )
    texts = pages.with_main_text(
        parsed_pages, BoilerplateRules(get_distinct_words(tables.stop_words))
    )
    return pages.with_language(texts, tables.stop_words).select(
        *CAPTURE, "lang", "text"
    )


def curate_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build one curated row per capture in ``capture_offsets`` without writing the result."""
    tables = Tables(spark, sf_dir)
    return pages.curate_pages(
        tables["capture_offsets"], tables.archive, tables.stop_words
    )


def page_title(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the title of each raw page in the ``pages`` table."""
    return _outline_raw_pages(Tables(spark, sf_dir), "title").select("page_id", "title")


def page_text_blocks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the classified text blocks of each raw page, for inspecting and tuning main text extraction."""
    tables = Tables(spark, sf_dir)
    return pages.explode_blocks(
        _outline_raw_pages(tables, "blocks"), _english_rules(tables), "page_id"
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each raw page, removing boilerplate."""
    tables = Tables(spark, sf_dir)
    texts = pages.with_main_text(
        _outline_raw_pages(tables, "blocks"), _english_rules(tables)
    )
    return texts.select("page_id", "text", "kept_blocks")


def page_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect each document's language from stop word matches and return it with the match count."""
    tables = Tables(spark, sf_dir)
    return pages.with_language(
        repartition_to_cores(tables["documents"]), tables.stop_words
    ).select("doc_id", "lang", "hits")


PAGE_LANGUAGE_SQL = r"""
WITH best AS (
    SELECT doc_id, lang, count(*)::INT AS hits
    FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '\p{L}+')) AS word FROM documents)
        JOIN (SELECT DISTINCT lang, lower(word) AS word FROM stop_words) USING (word)
    GROUP BY doc_id, lang QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY hits DESC, lang) = 1
)
SELECT doc_id, coalesce(best.lang, 'und') AS lang, coalesce(hits, 0) AS hits
FROM documents LEFT JOIN best USING (doc_id)"""


def _read_captures(tables: Tables) -> DataFrame:
    return tables["capture_offsets"].select(*CAPTURE)


def _read_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    tables = Tables(spark, sf_dir)
    return records.decode_responses(_read_captures(tables), tables.archive)


def _outline_raw_pages(tables: Tables, part: str) -> DataFrame:
    return pages.parse_html(tables["pages"].select("page_id", "html"), parts=[part])


def _english_rules(tables: Tables) -> BoilerplateRules:
    return BoilerplateRules(tables.stop_words.get("en", ()))
