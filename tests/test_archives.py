"""Tests for range reads from staged files and from a mock HTTP transport that opens no port."""

import io
import threading
from types import SimpleNamespace

import pytest
import requests
from pyarrow import fs

from crawlframe import schemas
from crawlframe.operators import arrow_stage
from crawlframe.operators.records import fetch_records
from crawlframe.sources import archives
from crawlframe.sources.archives import (
    Pointer,
    RemoteArchive,
    StagedArchive,
    open_archive,
)
from crawlframe.sources.staging import download_files, stage_archives
from tests.support import create_df

POINTER = Pointer("dir/a b.warc", 10, 4)
SUCCESS_RESPONSE = (206, b"data", {"Content-Range": "bytes 10-13/99"})


class ScriptedTransport(requests.adapters.BaseAdapter):
    """Mock HTTP adapter. ``script`` maps each request to (status, body, headers) or an exception to raise."""

    def __init__(self, script):
        self.script, self.requests = script, []

    def send(self, request, **_):
        self.requests.append(request)
        result = self.script(request)
        if isinstance(result, Exception):
            raise result
        response = requests.Response()
        response.status_code, response.raw, response.url = (
            result[0],
            io.BytesIO(result[1]),
            request.url,
        )
        response.headers.update(result[2])
        return response

    def close(self):
        pass


def fetch_with_responses(*responses, pointer=POINTER):
    response_iter = iter(responses)
    transport = ScriptedTransport(lambda _: next(response_iter))
    archive = RemoteArchive(
        "https://archive.invalid/", first_wait_seconds=0, transport=lambda: transport
    )
    [result] = archive.read([pointer])
    return result, transport.requests


def test_range_header_is_inclusive():
    result, [request] = fetch_with_responses(SUCCESS_RESPONSE)
    assert result == ("ok", b"data", None)
    assert (request.url, request.headers["Range"]) == (
        "https://archive.invalid/dir/a%20b.warc",
        "bytes=10-13",
    )


@pytest.mark.parametrize(
    "failure",
    [
        (503, b"", {}),
        (429, b"", {}),
        requests.Timeout(),
        (206, b"da", SUCCESS_RESPONSE[2]),
        (206, b"data+", SUCCESS_RESPONSE[2]),
    ],
)
def test_retries_transient_failures_up_to_limit(failure):
    assert fetch_with_responses(failure, failure, SUCCESS_RESPONSE)[0].record == b"data"
    result, sent_requests = fetch_with_responses(*[failure] * 9)
    assert (result.outcome, result.record, len(sent_requests)) == (
        "unreachable",
        None,
        4,
    )


@pytest.mark.parametrize(
    ("reply", "outcome"),
    [
        ((200, b"data", {}), "bad_reply"),
        ((403, b"", {}), "bad_reply"),
        ((206, b"data", {}), "bad_reply"),
        ((206, b"data", {"Content-Range": "bytes 0-3/99"}), "bad_reply"),
        ((206, b"da", {"Content-Range": "bytes 10-11/12"}), "bad_range"),
        ((416, b"", {}), "bad_range"),
        ((404, b"", {}), "missing_file"),
    ],
)
def test_does_not_retry_permanent_failures(reply, outcome):
    result, sent_requests = fetch_with_responses(reply)
    assert (result.outcome, result.record, len(sent_requests)) == (outcome, None, 1)


def test_honors_retry_after_up_to_max_delay(monkeypatch):
    delays = []
    monkeypatch.setattr(archives.time, "sleep", delays.append)
    fetch_with_responses(
        (503, b"", {"Retry-After": "7"}),
        (503, b"", {"Retry-After": "9999"}),
        SUCCESS_RESPONSE,
    )
    assert [delay for delay in delays if delay] == [7, 60]


@pytest.mark.parametrize(
    "pointer",
    [
        ("a", None, 1),
        ("a", -1, 1),
        ("a", 0, 0),
        (None, 0, 1),
        ("../a", 0, 1),
        ("/a", 0, 1),
    ],
)
def test_invalid_pointers_send_no_request(pointer):
    result, sent_requests = fetch_with_responses(pointer=Pointer(*pointer))
    assert result.error and not sent_requests


def test_concurrent_remote_reads_preserve_order(spark):
    def echo_offset(request):
        byte_range = request.headers["Range"].removeprefix("bytes=")
        return 206, byte_range[:4].encode(), {"Content-Range": f"bytes {byte_range}/*"}

    archive = RemoteArchive(
        "https://archive.invalid", transport=lambda: ScriptedTransport(echo_offset)
    )
    offsets = range(1_000, 1_200)
    results = archive.read(Pointer("a", offset, 4) for offset in offsets)
    assert [int(result.record) for result in results] == list(offsets)


def test_concurrent_staged_reads_preserve_order(tmp_path, monkeypatch):
    (tmp_path / "a").write_bytes(bytes(range(200)))
    fake_remote_fs = fs.SubTreeFileSystem(str(tmp_path.parent), fs.LocalFileSystem())
    monkeypatch.setattr(
        StagedArchive, "connect", lambda _: (fake_remote_fs, tmp_path.name)
    )
    results = StagedArchive("s3a://made-up").read(
        Pointer("a", offset, 1) for offset in range(201)
    )
    assert [result.record for result in results] == [
        bytes([offset]) for offset in range(200)
    ] + [None]


def test_file_metadata_lookups_run_concurrently(tmp_path, monkeypatch):
    def get_file_info_after_barrier(path: str) -> fs.FileInfo:
        barrier.wait(timeout=20)
        return local_fs.get_file_info(path)

    for file_id in range(8):
        (tmp_path / str(file_id)).write_bytes(bytes([file_id]))
    local_fs = fs.LocalFileSystem()
    barrier = threading.Barrier(4)
    blocking_fs = SimpleNamespace(
        get_file_info=get_file_info_after_barrier,
        open_input_file=local_fs.open_input_file,
    )
    monkeypatch.setattr(
        StagedArchive, "connect", lambda _: (blocking_fs, str(tmp_path))
    )
    results = StagedArchive("s3a://made-up").read(
        Pointer(str(file_id), 0, 1) for file_id in range(8)
    )
    assert b"".join(result.record for result in results) == bytes(range(8))


def test_range_requests_have_no_length_limit():
    result, sent_requests = fetch_with_responses(
        (404, b"", {}), pointer=Pointer("a", 0, 3 << 29)
    )
    assert (result.outcome, len(sent_requests)) == ("missing_file", 1)


def test_download_skips_staged_files_and_leaves_no_partial_files(spark, tmp_path):
    for path, content in {
        "source/a": b"new",
        "source/b": b"new",
        "staged/b": b"old",
    }.items():
        (tmp_path / path).parent.mkdir(exist_ok=True)
        (tmp_path / path).write_bytes(content)
    source, staged = (
        open_archive(spark, str(tmp_path / name)) for name in ("source", "staged")
    )
    results = download_files(
        create_df(spark, zip("abc"), "warc_filename string"), source, staged
    ).collect()
    assert [name for name, error in results if error] == ["c"]
    assert {
        path.name: path.read_bytes() for path in (tmp_path / "staged").iterdir()
    } == {"a": b"new", "b": b"old"}


def test_full_download_requires_status_200():
    responses = iter([(200, b"whole", {}), (404, b"not found", {})])
    archive = RemoteArchive(
        "https://archive.invalid",
        transport=lambda: ScriptedTransport(lambda _: next(responses)),
    )
    assert b"".join(archive.download("a")) == b"whole"
    with pytest.raises(ConnectionError, match="404"):
        next(archive.download("a"))


def test_open_archive_selects_type_from_base_uri(spark, tmp_path):
    assert open_archive(spark, "https://archive.invalid/") == RemoteArchive(
        "https://archive.invalid/"
    )
    assert open_archive(spark, str(tmp_path)) == StagedArchive(f"file:{tmp_path}")


@pytest.mark.parametrize("long_list", [0, 10_000], ids=["in ranges", "in turn"])
def test_hot_file_reads_are_balanced_across_tasks_with_small_batches(
    spark, tmp_path, monkeypatch, long_list
):
    monkeypatch.setattr("crawlframe.operators.records.LONG_LIST_POINTERS", long_list)
    monkeypatch.setattr(arrow_stage, "BATCH_BYTES", 10)
    content = bytes(range(256)) * 4
    archive = stage_archives(
        create_df(spark, [("hot.warc.gz", content)], schemas.ARCHIVE_FILES),
        str(tmp_path),
    )
    pointers = [("hot.warc.gz", str(offset), "3") for offset in range(1_000)] + [
        ("hot.warc.gz", "n/a", "3")
    ]
    input_df = create_df(
        spark,
        pointers,
        "warc_filename string, warc_record_offset string, warc_record_length string",
    )
    rows = (
        fetch_records(input_df, archive, partitions=4)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert {row.warc_record_offset: row.record for row in rows} == {None: None} | {
        n: content[n : n + 3] for n in range(1_000)
    }
    assert all(150 < sum(row.task == task for row in rows) < 350 for task in range(4))


def test_staging_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="not a plain relative path"):
        stage_archives(
            create_df(spark, [("../outside", b"x")], schemas.ARCHIVE_FILES),
            str(tmp_path / "base"),
        )
    assert not (tmp_path / "outside").exists()
