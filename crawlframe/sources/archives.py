"""Byte-range readers for archive files on a shared file system, over HTTP(S) or from recorded responses.

An archive object only describes where the files are. It is serialized to the executors, where each task
opens its own file handles or connections.
"""

import io
import random
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from typing import ClassVar, NamedTuple

import pyarrow as pa
import requests
import urllib3
from pyarrow import fs
from pyspark.sql import SparkSession

from crawlframe.sources import files

TRANSFER_ERRORS = (OSError, urllib3.exceptions.HTTPError)

_MAX_NAME_BYTES = 255
_RETRYABLE_STATUSES = frozenset({408, 425, 429, *range(500, 600)})
_OUTCOME_BY_STATUS = {404: "missing_file", 410: "missing_file", 416: "bad_range"}
_MAX_BACKOFF_SECONDS = 60
_DOWNLOAD_CHUNK_BYTES = 8 << 20


class Pointer(NamedTuple):
    """The location of a record, plus its recorded responses when reading from a ``RecordedArchive``."""

    filename: str | None
    offset: int | None
    length: int | None
    replies: Sequence[dict] | None = None


class FetchResult(NamedTuple):
    """The result of a range read: the record bytes if the outcome is ``ok``, otherwise an error message."""

    outcome: str
    record: bytes | None = None
    error: str | None = None


_MISSING_POINTER = FetchResult("missing_pointer", error="missing offset/length")


def _failure(outcome: str, detail: object) -> FetchResult:
    return FetchResult(outcome, error=f"{outcome.replace('_', ' ')}: {detail}")


def is_safe_relative_path(path: str | None) -> bool:
    """Check for a valid relative path. File names come from untrusted crawl data and must not allow path traversal."""
    parts = (path or "").encode().split(b"/")
    return all(
        part not in (b"", b".", b"..")
        and b"\0" not in part
        and len(part) <= _MAX_NAME_BYTES
        for part in parts
    )


def _validate_pointer(pointer: Pointer, file_size: float | None) -> FetchResult | None:
    """Return a failure if the pointer is invalid, otherwise None. ``file_size`` is None for a missing file."""
    filename, offset, length, _ = pointer
    if offset is None or length is None:
        return _MISSING_POINTER
    if file_size is None:
        return _failure("missing_file", filename)
    if offset < 0 or length < 1 or offset + length > file_size:
        return _failure("bad_range", f"{length} bytes at {offset} of {filename}")
    return None


def _prefetch(
    pool: ThreadPoolExecutor, depth: int, reads: Iterable[Callable[[], FetchResult]]
) -> Iterator[FetchResult]:
    """Run reads concurrently and yield results in input order, buffering at most ``depth`` records."""
    in_flight = deque()
    for read in reads:
        in_flight.append(pool.submit(read))
        if len(in_flight) >= depth:
            yield in_flight.popleft().result()
    while in_flight:
        yield in_flight.popleft().result()


class _RangeResponse(NamedTuple):
    status: int
    content_range: str | None
    read_body: Callable[[int], bytes]
    retry_after: str = ""


def _request_range(
    request: Callable[[Pointer, int], AbstractContextManager[_RangeResponse]],
    pointer: Pointer,
    attempts: int,
    first_wait: float,
) -> FetchResult:
    """Request a byte range up to ``attempts`` times, using exponential backoff with jitter.

    Timeouts, truncated responses and transient HTTP errors are retried.
    """
    if failure := _validate_pointer(
        pointer, float("inf") if is_safe_relative_path(pointer.filename) else None
    ):
        return failure
    last_error, backoff = "no attempt allowed", 0.0
    for attempt in range(attempts):
        time.sleep(min(backoff, _MAX_BACKOFF_SECONDS))
        backoff = first_wait * 2**attempt * random.uniform(0.5, 1.5)
        try:
            with request(pointer, attempt + 1) as response:
                if response.status not in _RETRYABLE_STATUSES:
                    return _validate_response(response, pointer)
                last_error = f"status {response.status}"
                backoff = max(
                    backoff,
                    (
                        int(response.retry_after)
                        if response.retry_after.isdecimal()
                        else 0
                    ),
                )
        except TRANSFER_ERRORS as error:
            last_error = repr(error)
    return _failure(
        "unreachable", f"{last_error} after {attempts} attempts at {pointer.filename}"
    )


def _validate_response(response: _RangeResponse, pointer: Pointer) -> FetchResult:
    """Accept only a 206 response for the exact requested range. The body is read last, as it may be a whole archive."""
    if response.status != 206:
        outcome = _OUTCOME_BY_STATUS.get(response.status, "bad_reply")
        return _failure(outcome, f"status {response.status} for {pointer.filename}")
    actual_range, _, file_size = (
        (response.content_range or "none").removeprefix("bytes ").partition("/")
    )
    if actual_range != _format_byte_range(pointer):
        outcome = (
            "bad_range"
            if file_size.isdecimal() and _validate_pointer(pointer, int(file_size))
            else "bad_reply"
        )
        return _failure(
            outcome,
            f"got bytes {actual_range} for {_format_byte_range(pointer)} of {pointer.filename}",
        )
    record = response.read_body(pointer.length + 1)
    if len(record) != pointer.length:
        raise ConnectionError(f"got {len(record)} of {pointer.length} bytes")
    return FetchResult("ok", record)


def _format_byte_range(pointer: Pointer) -> str:
    return f"{pointer.offset}-{pointer.offset + pointer.length - 1}"


class Archive:
    """Base class for archive readers. ``extra_columns`` lists columns required beyond the three pointer columns."""

    extra_columns: ClassVar[tuple[str, ...]] = ()

    def read(self, pointers: Iterable[Pointer]) -> Iterator[FetchResult]:
        """Yield one result per pointer, in input order."""
        raise NotImplementedError


@dataclass(frozen=True)
class StagedArchive(Archive):
    """Reader for archive files under a fully qualified URI on a mounted disk, HDFS or an object store.

    On remote file systems, each task runs up to ``connections`` concurrent reads across files.
    Consecutive pointers into the same file share one handle, which is released after their last read.
    """

    base: str
    connections: int = 8

    def read(self, pointers: Iterable[Pointer]) -> Iterator[FetchResult]:
        file_system, root = self.connect()

        def open_file(filename: str | None) -> pa.NativeFile | None:
            is_file = (
                is_safe_relative_path(filename)
                and file_system.get_file_info(f"{root}/{filename}").is_file
            )
            return (
                file_system.open_input_file(f"{root}/{filename}") if is_file else None
            )

        def iter_reads() -> Iterator[Callable[[], FetchResult]]:
            for filename, group in groupby(
                pointers, key=lambda pointer: pointer.filename
            ):
                file_future = pool.submit(open_file, filename)
                yield from (
                    partial(self._read_range, file_future, pointer) for pointer in group
                )

        with ThreadPoolExecutor(self.connections) as pool:
            is_local = isinstance(file_system, fs.LocalFileSystem)
            yield from (
                (read() for read in iter_reads())
                if is_local
                else _prefetch(pool, 2 * self.connections, iter_reads())
            )

    def connect(self) -> tuple[fs.FileSystem, str]:
        """Resolve ``base`` to an Arrow file system and a root path."""
        scheme, _, location = self.base.rstrip("/").partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), "/" + location.lstrip("/")
        return fs.FileSystem.from_uri(
            f"{'s3' if scheme in ('s3a', 's3n') else scheme}:{location}"
        )

    def download(self, filename: str) -> Iterator[bytes]:
        """Stream an entire file in chunks."""
        file_system, root = self.connect()
        with file_system.open_input_file(f"{root}/{filename}") as file:
            yield from iter(partial(file.read, _DOWNLOAD_CHUNK_BYTES), b"")

    @staticmethod
    def _read_range(file_future: Future, pointer: Pointer) -> FetchResult:
        try:
            file = file_future.result()
            if failure := _validate_pointer(
                pointer, None if file is None else file.size()
            ):
                return failure
            record = file.read_at(pointer.length, pointer.offset)
        except OSError as error:
            return _failure("unreachable", error)
        return _validate_pointer(pointer, pointer.offset + len(record)) or FetchResult(
            "ok", record
        )


@dataclass(frozen=True)
class RemoteArchive(Archive):
    """Reader for archive files on an HTTP server that supports range requests.

    Each task runs up to ``connections`` concurrent requests, validates every response and retries transient failures.
    ``transport`` is an optional adapter factory, for proxies or signed requests.
    """

    base: str
    timeout_seconds: float = 60
    attempts: int = 4
    first_wait_seconds: float = 0.5
    connections: int = 8
    transport: Callable[[], requests.adapters.BaseAdapter] | None = None

    def read(self, pointers: Iterable[Pointer]) -> Iterator[FetchResult]:
        @contextmanager
        def send_request(pointer: Pointer, _attempt: int) -> Iterator[_RangeResponse]:
            with self._get(
                session, pointer.filename, Range=f"bytes={_format_byte_range(pointer)}"
            ) as response:
                header = response.headers.get
                yield _RangeResponse(
                    response.status_code,
                    header("Content-Range"),
                    response.raw.read,
                    header("Retry-After", ""),
                )

        fetch = partial(
            _request_range,
            send_request,
            attempts=self.attempts,
            first_wait=self.first_wait_seconds,
        )
        with self._session() as session, ThreadPoolExecutor(self.connections) as pool:
            yield from _prefetch(
                pool,
                2 * self.connections,
                (partial(fetch, pointer) for pointer in pointers),
            )

    def download(self, filename: str) -> Iterator[bytes]:
        """Stream an entire file in chunks, raising if the body is shorter than its Content-Length."""
        with self._session() as session, self._get(session, filename) as response:
            if response.status_code != 200:
                raise ConnectionError(
                    f"status {response.status_code} from {response.url}"
                )
            yield from iter(partial(response.raw.read, _DOWNLOAD_CHUNK_BYTES), b"")

    def _session(self) -> requests.Session:
        session = requests.Session()
        default_adapter = requests.adapters.HTTPAdapter(pool_maxsize=self.connections)
        session.mount(
            self.base, self.transport() if self.transport else default_adapter
        )
        # Read proxy and certificate settings from the environment once instead of on every request.
        env_settings = session.merge_environment_settings(
            self.base, {}, None, None, None
        )
        session.proxies, session.verify, session.trust_env = (
            env_settings["proxies"],
            env_settings["verify"],
            False,
        )
        return session

    def _get(
        self, session: requests.Session, filename: str, **headers: str
    ) -> requests.Response:
        url = f"{self.base.rstrip('/')}/{requests.utils.quote(filename)}"
        headers["Accept-Encoding"] = "identity"
        return session.get(
            url, headers=headers, timeout=self.timeout_seconds, stream=True
        )


@dataclass(frozen=True)
class RecordedArchive(Archive):
    """Reader that replays recorded responses offline, with the same validation and retries as live requests.

    Each pointer carries its ``replies``, added by ``records.with_replies``. An attempt with no response times out.
    """

    attempts: int = RemoteArchive.attempts
    extra_columns = ("replies",)

    def read(self, pointers: Iterable[Pointer]) -> Iterator[FetchResult]:
        @contextmanager
        def replay(pointer: Pointer, attempt: int) -> Iterator[_RangeResponse]:
            response = next(
                (
                    response
                    for response in pointer.replies or ()
                    if response["attempt"] == attempt
                ),
                None,
            )
            if response is None or response["status"] is None:
                raise TimeoutError("no answer")
            yield _RangeResponse(
                response["status"],
                response["content_range"],
                io.BytesIO(response["body"] or b"").read,
            )

        return (
            _request_range(replay, pointer, self.attempts, first_wait=0)
            for pointer in pointers
        )


@dataclass(frozen=True)
class PartlyStagedArchive(Archive):
    """Reader that uses ``staged`` for the files in ``names`` and ``remote`` for all others."""

    staged: StagedArchive
    names: frozenset[str]
    remote: Archive

    @property
    def extra_columns(self) -> tuple[str, ...]:
        return self.remote.extra_columns

    def read(self, pointers: Iterable[Pointer]) -> Iterator[FetchResult]:
        for is_staged, group in groupby(
            pointers, key=lambda pointer: pointer.filename in self.names
        ):
            yield from (self.staged if is_staged else self.remote).read(group)


def open_archive(spark: SparkSession, base: str) -> StagedArchive | RemoteArchive:
    """Return the archive reader for an HTTP(S) URL or a directory path."""
    if base.lower().startswith(("https://", "http://")):
        return RemoteArchive(base)
    return StagedArchive(files.qualify_path(spark, base))
