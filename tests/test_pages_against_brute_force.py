"""Compare fetching, decoding and parsing against a single-process reference implementation."""

from collections import Counter
from hashlib import sha1
from urllib.parse import urlsplit

import pytest

from crawlframe.queries import (
    cdx,
    curation,
    graph,
    index_reports,
    pages,
    selection,
    streams,
)
from crawlframe.queries.inputs import LATEST_CRAWL, NESTED_TIERS
from tests import brute_force
from tests.brute_force import parse_work_list
from tests.odd_tables import TRICKY_PAGES, write_malformed_page_tables
from tests.support import assert_same_rows, run_sql, read_table_rows


@pytest.mark.parametrize(
    "query",
    [pages.decode_responses, pages.payload_digest, streams.stream_parse_archives],
)
def test_one_row_per_capture(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), parse_work_list(data_dir))


def test_parse_job(spark, data_dir):
    curated_df = curation.parse_archives_job(spark, data_dir)
    assert_same_rows(curated_df.drop("parse_errors"), parse_work_list(data_dir))
    for row in curated_df.filter("failed").collect():
        assert 1 <= len(row.parse_errors) <= 500
        assert (row.parse_errors == "missing offset/length") == (
            row.offset is None or row.length is None
        )


def test_empty_tld_is_preserved_before_write(spark, data_dir):
    expected = [
        page | {"tld": row["tld"]}
        for page, row in zip(
            parse_work_list(data_dir), read_table_rows(data_dir, "capture_offsets")
        )
    ]
    assert_same_rows(pages.curate_pages(spark, data_dir).drop("parse_errors"), expected)


def test_parse_errors_is_set_iff_capture_failed(spark, data_dir):
    errors_df = pages.capture_errors(spark, data_dir)
    flagged_df = errors_df.withColumn(
        "failed", errors_df["parse_errors"].isNotNull()
    ).drop("parse_errors")
    assert_same_rows(flagged_df, parse_work_list(data_dir))


def test_titles(spark, data_dir):
    assert_same_rows(
        pages.page_titles(spark, data_dir),
        [page for page in parse_work_list(data_dir) if page["body"]],
    )


def test_outlinks(spark, data_dir):
    parsed = parse_work_list(data_dir)
    links = [
        page | {"position": i, "outlink": link}
        for page in parsed
        for i, link in enumerate(page["outlinks"])
    ]
    assert_same_rows(pages.page_outlinks(spark, data_dir), links)


def test_multilingual_parse_keeps_other_languages(spark, data_dir):
    parsed = [
        page
        for page in brute_force.parse_captures(
            data_dir, read_table_rows(data_dir, "capture_offsets"), multilingual=True
        )
        if page["body"]
    ]
    assert "de" in {page["lang"] for page in parsed}
    assert_same_rows(pages.parse_multilingual(spark, data_dir), parsed)


def test_pointer_audit(spark, data_dir):
    def classify_problem(page: dict) -> str | None:
        if page["failed"]:
            return page["outcome"]
        if page["status"] is None:
            return "no_response"
        return (
            "wrong_url"
            if page["url"] is None or page["url"] != page["target_uri"]
            else None
        )

    counts = Counter(
        (*(page[name] for name in pages.CAPTURE), classify_problem(page))
        for page in parse_work_list(data_dir)
    )
    expected = [
        dict(zip([*pages.CAPTURE, "problem"], key), copies=count)
        for key, count in counts.items()
        if key[-1]
    ]
    assert_same_rows(pages.pointer_audit(spark, data_dir), expected)


def test_raw_pages(spark, data_dir):
    stop_words = brute_force.load_stop_words(data_dir)["en"]
    blocks, texts = [], []
    for row in read_table_rows(data_dir, "pages"):
        page = brute_force.Page(row["html"] or "")
        main_blocks = brute_force.extract_main_text(page.blocks(stop_words))
        blocks += [row | block for block in page.blocks(stop_words)]
        texts.append(
            row
            | {
                "text": "\n".join(main_blocks),
                "kept_blocks": len(main_blocks),
                "title": [*page.titles, ""][0].strip(),
            }
        )
    assert_same_rows(pages.page_text_blocks(spark, data_dir), blocks)
    assert_same_rows(pages.page_main_text(spark, data_dir), texts)
    assert_same_rows(pages.page_title(spark, data_dir), texts)


def test_resumed_parse(spark, data_dir):
    assert_same_rows(
        curation.parse_resume(spark, data_dir),
        brute_force.page_counts(parse_work_list(data_dir), "warc_filename"),
    )


def test_success_per_tier(spark, data_dir):
    tiered_pages = brute_force.assign_tiers(
        parse_work_list(data_dir), curation.TRIAL_TIERS
    )
    assert sum(page["tier"] == "whole" for page in tiered_pages) == len(
        read_table_rows(data_dir, "capture_offsets")
    )
    counts_df = curation.tier_parse_success(spark, data_dir).drop(
        "success_rate", "meets_target"
    )
    assert_same_rows(counts_df, brute_force.page_counts(tiered_pages, "tier"))


def test_parse_tiers_report(spark, data_dir):
    counts, sizes = Counter(), Counter()
    for page in brute_force.assign_tiers(parse_work_list(data_dir), NESTED_TIERS):
        outcome = "failed" if page["failed"] else "ok" if page["digest"] else "empty"
        values = {
            "outcome": outcome,
            "status": page["status"] and str(page["status"]),
            "lang": page["lang"],
        }
        counts.update((page["tier"], *entry) for entry in values.items())
        sizes[page["tier"]] += 1
    expected = [
        {
            "tier": tier,
            "section": section,
            "value": value,
            "pages": count,
            "share": count / sizes[tier],
        }
        for (tier, section, value), count in counts.items()
    ]
    assert_same_rows(curation.parse_tiers_job(spark, data_dir), expected)


def test_hot_archives_are_staged_and_others_use_range_requests(spark, data_dir):
    hot_archives = run_sql(
        data_dir,
        f"FROM ({index_reports.HOT_ARCHIVES_SQL}) SEMI JOIN archive_files USING (warc_filename)",
    )
    hot_filenames = {row["warc_filename"] for row in hot_archives}
    captures = [
        row | {"tld": None, "staged": is_staged}
        for is_staged, statement in {
            True: pages.FETCH_RECORDS_SQL,
            False: pages.FETCH_REMOTE_RECORDS_SQL,
        }.items()
        for row in run_sql(data_dir, statement)
        if (row["warc_filename"] in hot_filenames) == is_staged
    ]
    assert_same_rows(
        curation.stage_and_parse_job(spark, data_dir).drop("crawl"),
        brute_force.parse_captures(data_dir, captures),
    )


def test_malformed_pages_and_content_encodings_match_expected_rows(spark, tmp_path):
    input_dir = write_malformed_page_tables(tmp_path)
    titles, blocks, hrefs = zip(*TRICKY_PAGES.values())
    assert sorted(pages.page_title(spark, input_dir).collect()) == list(
        enumerate(titles)
    )
    actual_blocks = sorted(
        pages.page_text_blocks(spark, input_dir)
        .select("page_id", "position", "text")
        .collect()
    )
    assert actual_blocks == [
        (n, *block)
        for n, page_blocks in enumerate(blocks)
        for block in enumerate(page_blocks)
    ]

    *plain, multi_member, brotli = sorted(
        pages.curate_pages(spark, input_dir).collect(), key=lambda page: page.url
    )
    assert [(page.title, page.outlinks, page.parse_errors) for page in plain] == [
        (titles[n], [f"https://{n}.test{href}" for href in page_hrefs], None)
        for n, page_hrefs in enumerate(hrefs)
    ]
    assert (multi_member.title, multi_member.digest) == (
        "first second",
        sha1(b"<title>first second</title>").hexdigest(),
    )
    assert (brotli.digest, brotli.parse_errors) == (
        None,
        "undecodable record: the coding br can't be undone",
    )


def test_cdx_to_curated_report(spark, data_dir):
    staged = run_sql(
        data_dir,
        f"FROM ({cdx.CDX_TO_OFFSETS_SQL}) SEMI JOIN archive_files USING (warc_filename)",
    )
    expected = brute_force.page_counts(
        brute_force.parse_captures(data_dir, staged), "tld", "status", "lang"
    )
    assert_same_rows(curation.cdx_to_curated_report(spark, data_dir), expected)


def test_index_to_edges(spark, data_dir):
    staged = run_sql(
        data_dir,
        f"""FROM ({selection.PROJECT_OFFSETS_SQL} WHERE fetch_status = 200)
            SEMI JOIN archive_files USING (warc_filename)
        WHERE crawl = '{LATEST_CRAWL}' AND tld IN ('edu', 'gov') AND content_mime_detected ILIKE 'text/html%'
            AND url ILIKE 'https://%'""",
    )
    link_counts = Counter(
        (page["domain"], urlsplit(link).hostname)
        for page in brute_force.parse_captures(data_dir, staged)
        for link in page["outlinks"]
    )
    expected = [
        {"domain": source, "dst_domain": host, "weight": weight}
        for (source, host), weight in link_counts.items()
        if host
    ]
    assert expected
    assert_same_rows(graph.index_to_domain_edges(spark, data_dir), expected)


def test_retry(spark, data_dir):
    existing = read_table_rows(data_dir, "curated_pages")
    failed = [row for row in existing if row["parse_errors"] is not None]
    captures = [
        row | {"warc_record_offset": row["offset"], "warc_record_length": row["length"]}
        for row in failed
    ]
    attempts = brute_force.parse_captures(data_dir, captures)
    assert {attempt["failed"] for attempt in attempts} == {True, False}
    retried = [
        old if new["failed"] else new | {"parse_errors": None}
        for old, new in zip(failed, attempts)
    ]
    assert_same_rows(
        curation.retry_failed_pages(spark, data_dir),
        retried + [row for row in existing if row["parse_errors"] is None],
    )


def test_replace_crawl(spark, data_dir):
    other_crawl_rows = [
        row
        for row in read_table_rows(data_dir, "curated_pages")
        if row["crawl"] != LATEST_CRAWL
    ]
    expected = [
        row | {"tld": row["tld"] or None, "failed": row["parse_errors"] is not None}
        for row in other_crawl_rows
    ]
    expected += [
        page for page in parse_work_list(data_dir) if page["crawl"] == LATEST_CRAWL
    ]
    assert_same_rows(
        curation.replace_crawl(spark, data_dir),
        brute_force.page_counts(expected, "crawl", "tld", "lang"),
    )
