"""Streaming jobs produce the same tables regardless of arrival order or restarts."""

import json
from pathlib import Path

import pytest

from crawlframe import schemas
from crawlframe.config import Paths
from crawlframe.plans.curation import replace_crawl, retry_failed_pages
from crawlframe.queries.inputs import Tables
from crawlframe.sources.datasets import read_curated, read_dataset
from crawlframe.streaming import summaries
from crawlframe.streaming.ingest import stream_cdx_offsets, stream_parse_archives
from crawlframe.streaming.runs import FileStreamSource, backfill
from tests.brute_force import parse_work_list
from tests.support import assert_same_rows, create_df, crash_before_commit


def delete_checkpoint_commit(output_dir: Path, batch_id: int) -> None:
    """Delete a batch's commit marker to simulate a crash between the write and the checkpoint commit."""
    for marker in (output_dir / "_checkpoint" / "commits").iterdir():
        if marker.name in (str(batch_id), f".{batch_id}.crc"):
            marker.unlink()


def test_batch_is_merged_exactly_once_across_crashes(spark, tmp_path):
    source = FileStreamSource(str(tmp_path / "inbox"))
    output_dir = tmp_path / "edges"

    def append_input() -> None:
        create_df(
            spark, [{"outlinks": ["//b", "//B/x", "c"]}], schemas.CURATED
        ).write.mode("append").parquet(source.folder)

    def run_stream() -> list:
        summaries.stream_domain_edges(spark, source, str(output_dir)).awaitTermination()
        return summaries.DOMAIN_EDGES.read(spark, str(output_dir)).collect()

    append_input()
    assert run_stream() == [(None, "b", 2)]
    append_input()
    with crash_before_commit():
        run_stream()
    assert summaries.DOMAIN_EDGES.read(spark, str(output_dir)).collect() == [
        (None, "b", 2)
    ]
    assert run_stream() == [(None, "b", 4)]
    delete_checkpoint_commit(output_dir, 1)
    assert run_stream() == run_stream() == [(None, "b", 4)]


def test_late_row_updates_its_capture_hour(spark, tmp_path):
    source = FileStreamSource(str(tmp_path / "inbox"))
    output_dir = str(tmp_path / "health")
    old_page = {"timestamp": "20200101050000"}
    recent_page = {"timestamp": "20250101000000", "digest": "d"}
    for pages, below_target in [
        ([old_page | {"digest": "d"}] * 4 + [old_page, recent_page], False),
        ([old_page | {"parse_errors": "x"}], True),
    ]:
        create_df(spark, pages, schemas.CURATED).write.mode("append").parquet(
            source.folder
        )
        summaries.stream_parse_health(spark, source, output_dir).awaitTermination()
        flags_df = summaries.PARSE_HEALTH.read(spark, output_dir).select(
            "capture_hour", "below_target"
        )
        assert dict(flags_df.collect()) == {
            "2020010105": below_target,
            "2025010100": False,
        }


def test_running_stream_backdates_first_seen_timestamp(spark, tmp_path):
    source = FileStreamSource(str(tmp_path / "inbox"), interval="0 seconds")
    output_dir = str(tmp_path / "lifetimes")
    Path(source.folder).mkdir()
    query = summaries.stream_domain_lifetimes(spark, source, output_dir)
    for crawl, timestamp in [
        ("B", "20250101000000"),
        ("B", "19990231000000"),
        ("A", "09990101000000"),
    ]:
        capture = {
            "url_host_registered_domain": "a.edu",
            "crawl": crawl,
            "timestamp": timestamp,
        }
        create_df(spark, [capture], schemas.INDEX).write.mode("append").parquet(
            source.folder
        )
        query.processAllAvailable()
    query.stop()
    assert summaries.DOMAIN_LIFETIMES.read(spark, output_dir).collect() == [
        ("a.edu", 3, 2, "09990101000000", "20250101000000", ["A", "B"])
    ]


def test_deduplicates_lines_redelivered_after_crash(spark, tmp_path):
    source = FileStreamSource(str(tmp_path / "inbox"), files_per_batch=1)
    output_dir = tmp_path / "offsets"
    Path(source.folder).mkdir()

    def write_and_ingest(filename: str, *offsets: int | str) -> list[int]:
        Path(source.folder, filename).write_text(
            "\n".join(json.dumps({"offset": offset, "length": 1}) for offset in offsets)
        )
        stream_cdx_offsets(spark, "C", source, str(output_dir)).awaitTermination()
        return sorted(
            row.warc_record_offset
            for row in read_dataset(
                spark, str(output_dir), schemas.CDX_OFFSETS
            ).collect()
        )

    original_conf = spark.conf.getAll
    assert write_and_ingest("first.jsonl", 1, 2, 2) == [1, 2]
    assert spark.conf.getAll == original_conf and any(output_dir.rglob("*.sst"))
    delete_checkpoint_commit(output_dir, 0)
    assert write_and_ingest("second.jsonl", "1", 3, "n/a") == [1, 2, 3]


def test_rejects_in_place_updates_to_stream_output(spark, tmp_path):
    source = FileStreamSource(str(tmp_path / "inbox"))
    output_dir = str(tmp_path / "curated")
    paths = Paths(archive_base=str(tmp_path))
    create_df(spark, [{"crawl": "C"}], schemas.OFFSETS).write.parquet(source.folder)
    stream_parse_archives(spark, paths, source, output_dir).awaitTermination()
    with pytest.raises(ValueError, match="written by a stream"):
        retry_failed_pages(spark, paths, output_dir)
    with pytest.raises(ValueError, match="written by a stream"):
        replace_crawl(spark, paths, source.folder, "C", output_dir)


@pytest.mark.parametrize("partitions", [1, 2, 4, 8])
def test_backfill_splits_rows_across_both_runs(spark, tmp_path, partitions):
    def start_noop_stream(source: FileStreamSource):
        queries.append(
            source.start(
                source.read_parquet(spark, input_df.schema).writeStream.format("noop"),
                str(tmp_path),
            )
        )
        return queries[-1]

    input_df = spark.range(0, 240, 1, partitions)
    queries = []
    backfill(input_df, start_noop_stream)
    first_count, second_count = (
        sum(progress["numInputRows"] for progress in query.recentProgress)
        for query in queries
    )
    assert first_count > 0 < second_count and first_count + second_count == 240


def test_parse_stream_writes_each_page_exactly_once_across_crashes(
    spark, odd_dir, tmp_path
):
    tables = Tables(spark, odd_dir)
    source = FileStreamSource(str(tmp_path / "inbox"))
    output_dir = tmp_path / "curated"
    for batch_id, predicate in enumerate(["tld <=> 'edu'", "NOT tld <=> 'edu'"]):
        tables["capture_offsets"].filter(predicate).write.mode("append").parquet(
            source.folder
        )
        stream_parse_archives(
            spark, tables.paths(with_archives=True), source, str(output_dir)
        ).awaitTermination()
        delete_checkpoint_commit(output_dir, batch_id)
    assert_same_rows(
        read_curated(spark, str(output_dir)).drop("parse_errors"),
        parse_work_list(odd_dir),
    )
