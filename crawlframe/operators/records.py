"""Fetch the WARC records and decode the HTTP responses referenced by a table of pointers.

Operators return one row per pointer. A bad pointer is reported in its row and never fails the task.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    left,
    lit,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from crawlframe import schemas
from crawlframe.functions.warc import Response, parse_first_response
from crawlframe.operators.arrow_stage import SizedRow, add_columns
from crawlframe.runtime import materialize, task_count
from crawlframe.schemas import BINARY, INT, LONG, STRING
from crawlframe.sources.archives import Archive, FetchResult, Pointer, RecordedArchive

POINTERS_PER_TASK = 20_000
LONG_LIST_POINTERS = 1_000_000
MAX_ERROR_CHARS = 500

_RECORD = schemas.struct(outcome=STRING, record=BINARY, error=STRING)
_RESPONSE = schemas.struct(
    outcome=STRING,
    error=STRING,
    status=INT,
    target_uri=STRING,
    content_type=STRING,
    body_bytes=LONG,
    digest=STRING,
)


def fetch_records(
    offsets: DataFrame, archive: Archive, partitions: int | None = None
) -> DataFrame:
    """Add each pointer's fetch ``outcome``, with the ``record`` bytes if it is ``ok`` or an ``error`` otherwise."""
    return _fetch_and_convert(
        offsets,
        archive,
        _RECORD,
        lambda result: (len(result.record or b""), result),
        partitions,
    )


def decode_responses(
    offsets: DataFrame,
    archive: Archive,
    partitions: int | None = None,
    body_schema: StructType = StructType(),
    parse_body: Callable[[Response], tuple] = lambda response: (),
) -> DataFrame:
    """Add the ``status``, ``target_uri``, ``content_type``, ``body_bytes`` and SHA-1 ``digest`` of each response.

    These are null if the byte range contains no response, or if ``error`` reports a fetch or decode
    failure. Bodies never leave the task that read them: ``parse_body`` converts each non-empty body to
    the columns in ``body_schema``, which are null for all other rows.
    """
    null_body_fields = (None,) * len(body_schema)
    null_response_fields = (None,) * (len(_RESPONSE) - 2) + null_body_fields

    def decode(result: FetchResult) -> SizedRow:
        try:
            response = parse_first_response(result.record) if result.record else None
        except ValueError as error:
            return 0, (
                "undecodable",
                f"undecodable record: {error}",
                *null_response_fields,
            )
        if response is None:
            return 0, (result.outcome, result.error, *null_response_fields)
        status, target_uri, content_type, body = response
        content_fields = (
            (hashlib.sha1(body).hexdigest(), *parse_body(response))
            if body
            else (None, *null_body_fields)
        )
        return len(body), (
            result.outcome,
            None,
            status,
            target_uri,
            content_type,
            len(body),
            *content_fields,
        )

    return _fetch_and_convert(
        offsets, archive, schemas.struct(_RESPONSE, body_schema), decode, partitions
    )


def audit_pointers(offsets: DataFrame, archive: Archive) -> DataFrame:
    """Return distinct pointers that don't resolve to their URL, with the ``problem`` and row count (``copies``)."""
    key_cols = ["url", *schemas.POINTER.names]
    distinct_pointers = offsets.groupBy(key_cols).agg(F.count("*").alias("copies"))
    problem = (
        when(col("outcome") != "ok", col("outcome"))
        .when(col("status").isNull(), "no_response")
        .when(~(col("url") == col("target_uri")).eqNullSafe(True), "wrong_url")
    )
    responses = decode_responses(distinct_pointers, archive)
    return responses.select(*key_cols, problem.alias("problem"), "copies").filter(
        col("problem").isNotNull()
    )


def with_replies(
    offsets: DataFrame, replies: DataFrame, archive: RecordedArchive = RecordedArchive()
) -> DataFrame:
    """Add the recorded ``replies`` that ``archive`` needs, keeping the earliest per pointer and attempt."""
    pointer_cols = schemas.POINTER.names
    first_reply = F.min(
        struct("reply_id", "attempt", "status", "content_range", "body")
    ).alias("reply")
    per_attempt = (
        replies.filter(col("attempt").between(1, archive.attempts))
        .groupBy(*pointer_cols, "attempt")
        .agg(first_reply)
    )
    # Materialize so both join sides are plain shuffles, which lets Spark split partitions skewed by a hot pointer.
    per_pointer = materialize(
        per_attempt.groupBy(pointer_cols).agg(collect_list("reply").alias("replies"))
    )
    return offsets.join(per_pointer, pointer_cols, "left").select(
        *offsets.columns, "replies"
    )


def _fetch_and_convert(
    offsets: DataFrame,
    archive: Archive,
    added_schema: StructType,
    convert: Callable[[FetchResult], SizedRow],
    partitions: int | None,
) -> DataFrame:
    def fetch_rows(pointers: Iterable[tuple]) -> Iterator[SizedRow]:
        # Duplicate pointers are adjacent, so each run is fetched and decoded only once.
        pointer_counts = [
            (Pointer(*pointer), len(list(duplicates)))
            for pointer, duplicates in groupby(pointers)
        ]
        for result, (_, count) in zip(
            archive.read(pointer for pointer, _ in pointer_counts), pointer_counts
        ):
            yield from repeat(convert(result), count)

    input_cols = [*schemas.POINTER.names, *archive.extra_columns]
    sort_by = schemas.POINTER.names if offsets.isStreaming else ()
    fetched = add_columns(
        _repartition_by_file_offset(offsets, partitions),
        input_cols,
        added_schema,
        fetch_rows,
        archive.extra_columns,
        sort_by,
    )
    return fetched.withColumn("error", left("error", lit(MAX_ERROR_CHARS)))


def _repartition_by_file_offset(
    offsets: DataFrame, partitions: int | None
) -> DataFrame:
    """Repartition pointers evenly and, for batch input, sort each partition by file and offset.

    Pointers are small but expensive to process, so partitions are sized by row count rather than bytes.
    A round-robin repartition first balances the input regardless of skew. Large inputs are then range
    partitioned so that few tasks open each file. Ranges can split a file with a large share of the
    pointers, and the round-robin partition ID breaks ties, so heavily duplicated pointers are split too.
    """
    numeric_cols = {
        name: col(name).try_cast("bigint")
        for name in ("warc_record_offset", "warc_record_length")
    }
    pointers = offsets.withColumns(numeric_cols)
    spark = offsets.sparkSession
    if offsets.isStreaming:
        return pointers.repartition(partitions or spark.sparkContext.defaultParallelism)

    pointer_count = offsets.count()
    num_partitions = partitions or task_count(spark, pointer_count, POINTERS_PER_TASK)
    repartitioned = pointers.repartition(num_partitions)
    if pointer_count >= LONG_LIST_POINTERS:
        repartitioned = repartitioned.repartitionByRange(
            num_partitions, *schemas.POINTER.names, spark_partition_id()
        )
    return repartitioned.sortWithinPartitions(schemas.POINTER.names)
