"""Remove long byte strings that occur more than once, using suffix sorting (Lee et al., 2022).

A *window* is the first ``min_bytes`` of a suffix, and its *anchor* is its fixed-length substring with the lowest
hash. Equal windows have equal anchors, so suffixes are bucketed by anchor and each bucket is sorted independently.
Consecutive suffixes usually share an anchor, so they are shuffled together as one *piece* of text, and only if the
anchor occurs more than once. Hashes only select candidates; removal is decided by comparing bytes.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    explode,
    greatest,
    least,
    length,
    lit,
    sequence,
    sha2,
    size,
    substring,
    transform,
    unhex,
    xxhash64,
)

from crawlframe.llm.batches import (
    SLICE_SIZE,
    Columns,
    as_bytes,
    lengths_to_offsets,
    map_slices,
    is_run_start,
    concat_ranges,
)
from crawlframe.llm.difference_cover import PERIOD, SuffixSorter
from crawlframe.llm.documents import (
    KEY,
    KEY_SCHEMA,
    covered_length,
    select_keyed_texts,
    merge_spans,
    array_or_empty,
    text_or_empty,
    join_results,
    join_texts,
    remove_spans,
)
from crawlframe.llm.words import RangeHashes
from crawlframe.operators.skew import HotKeys
from crawlframe.runtime import materialize, shuffle_partitions, materialized

_POSITION_BITS = np.uint64(2**24 - 1)
_BUCKET_SPLIT_FACTOR = 8


def dedup_byte_strings(
    documents: DataFrame, min_bytes: int = 400, max_bucket_pieces: int = 4_096
) -> DataFrame:
    """Remove every UTF-8 byte covered by a substring of ``min_bytes`` that also occurs at another position.

    All occurrences are removed, including overlapping ones and those in the same document. A substring never crosses
    a document boundary. Adds ``n_bytes``, ``spans`` (the maximal removed byte ranges), ``n_removed`` (their total
    length) and ``kept`` (the remaining bytes, which may be cut in the middle of a character).
    Null text is treated as empty, duplicate rows count as one document, and other columns pass through.
    ``max_bucket_pieces`` limits how much a task sorts at once and does not affect the result.
    Long texts are not truncated, and empty input produces empty output.
    """
    if min_bytes < 2:
        raise ValueError("min_bytes must be at least 2")
    content = text_or_empty().cast("binary")
    spans = array_or_empty("spans")
    return join_results(
        documents, _find_repeated_spans(documents, min_bytes, max_bucket_pieces)
    ).withColumns(
        {
            "spans": spans,
            "n_bytes": length(content).cast("bigint"),
            "n_removed": covered_length(spans),
            "kept": remove_spans(content, spans).cast("binary"),
        }
    )


@materialized
def _find_repeated_spans(
    documents: DataFrame, min_bytes: int, max_bucket_pieces: int
) -> DataFrame:
    # Number of candidate anchor offsets: a power of two that keeps the anchor at least a third of the window length.
    width = 1 << ((2 * min_bytes // 3).bit_length() - 1)
    pieces = _extract_pieces(
        _find_shared_anchors(documents, min_bytes, width), documents, min_bytes, width
    )
    pieces = _assign_buckets(pieces, min_bytes, width, max_bucket_pieces)

    spans = pieces.join(
        materialize(_find_piece_repeats(pieces, min_bytes)), "piece"
    ).withColumn("origin", explode("origins"))
    spans = spans.select(
        *KEY, *((col("origin") + col(name)).alias(name) for name in ("start", "end"))
    )
    return spans.groupBy(KEY).agg(merge_spans().alias("spans"))


def _iter_anchor_runs(
    text: bytes, min_bytes: int, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield arrays describing the runs of consecutive windows that share an anchor.

    The arrays hold each run's anchor hash, start offset, window count and anchor offset within the first window.
    """
    anchor_bytes = min_bytes - width + 1
    for slice_start in range(0, len(text) - min_bytes + 1, SLICE_SIZE):
        symbols = np.frombuffer(text, np.uint8)[
            slice_start : slice_start + SLICE_SIZE + min_bytes - 1
        ]
        hashes = RangeHashes(symbols).between(
            slice(len(symbols) - anchor_bytes + 1), slice(anchor_bytes, None)
        )
        minimizers = (hashes & ~_POSITION_BITS) | np.arange(
            len(hashes), dtype=np.uint64
        )
        for bit in range(width.bit_length() - 1):
            minimizers = np.minimum(minimizers[: -(1 << bit)], minimizers[1 << bit :])
        run_starts = np.flatnonzero(is_run_start(minimizers))
        anchor_positions = (minimizers[run_starts] & _POSITION_BITS).astype(np.int64)
        run_lengths = np.concatenate((run_starts[1:], [len(minimizers)])) - run_starts
        yield hashes[anchor_positions].view(
            np.int64
        ), slice_start + run_starts, run_lengths, anchor_positions - run_starts


@materialized
def _find_shared_anchors(documents: DataFrame, min_bytes: int, width: int) -> DataFrame:
    """Collect, per document, the hashes of the ``anchors`` that occur more than once in the corpus."""

    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            anchor_counts = [
                (row, *np.unique(runs[0], return_counts=True))
                for row, text in enumerate(as_bytes(batch["text"]))
                for runs in _iter_anchor_runs(text, min_bytes, width)
            ]
            if anchor_counts:
                rows, anchors, counts = zip(*anchor_counts)
                keys = (
                    batch.select(KEY)
                    .take(np.repeat(rows, list(map(len, anchors))))
                    .columns
                )
                yield [*keys, np.concatenate(anchors), np.concatenate(counts)]

    schema = f"{KEY_SCHEMA}, anchor bigint, uses int"
    anchors = materialize(
        map_slices(select_keyed_texts(documents), "text", count_anchors, schema)
    )
    shared = materialize(
        anchors.groupBy("anchor").agg(F.sum("uses").alias("uses")).filter("uses > 1")
    )
    matched_anchors = HotKeys.among(shared).join(
        anchors, shared.select("anchor"), ["anchor"], "doc", "left_semi"
    )
    return matched_anchors.groupBy(KEY).agg(collect_list("anchor").alias("anchors"))


def _extract_pieces(
    shared_anchors: DataFrame, documents: DataFrame, min_bytes: int, width: int
) -> DataFrame:
    """Extract each document's distinct pieces with ``content``, anchor offset (``lead``) and start offsets (``origins``)."""

    def index_pieces(
        text: bytes, anchors: set[int]
    ) -> dict[tuple[bytes, int], list[int]]:
        offsets_by_piece = defaultdict(list)
        for runs in _iter_anchor_runs(text, min_bytes, width):
            for anchor, start, count, anchor_offset in zip(
                *(values.tolist() for values in runs)
            ):
                if anchor in anchors:
                    offsets_by_piece[
                        text[start : start + count + min_bytes - 1], anchor_offset
                    ].append(start)
        return offsets_by_piece

    def generate_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            pieces = [
                (row, content, anchor_offset, offsets)
                for row, (text, anchors) in enumerate(
                    zip(as_bytes(batch["text"]), batch["anchors"].to_pylist())
                )
                for (content, anchor_offset), offsets in index_pieces(
                    text, set(anchors)
                ).items()
            ]
            rows, *columns = map(list, zip(*pieces))
            yield [*batch.select(KEY).take(rows).columns, *columns]

    schema = f"{KEY_SCHEMA}, content binary, lead int, origins array<int>"
    return map_slices(
        join_texts(shared_anchors, documents), "text", generate_pieces, schema
    )


def _assign_buckets(
    pieces: DataFrame, min_bytes: int, width: int, max_bucket_pieces: int
) -> DataFrame:
    """Add a content hash (``piece``) and a ``bucket``, splitting buckets with over ``max_bucket_pieces`` distinct pieces.

    Windows whose anchor lies in the same band of ``width`` offsets share all but ``width - 1`` bytes, and the hash of
    those shared bytes is the bucket key. Pieces in an oversized bucket are split using a smaller width, so the key
    covers more of their bytes. At width 1, a bucket contains only identical windows.
    """
    assigned_dfs = []
    while True:
        shared_bytes = substring(
            "content", col("lead") % width + 1, min_bytes - width + 1
        )
        pieces = materialize(
            pieces.withColumns(
                {"piece": unhex(sha2("content", 256)), "bucket": xxhash64(shared_bytes)}
            )
        )
        bucket_sizes = pieces.groupBy("bucket").agg(
            count_distinct("piece").alias("size")
        )
        oversized = materialize(
            bucket_sizes.filter(col("size") > max_bucket_pieces).select("bucket")
        )
        if width == 1 or oversized.isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs, pieces)
        assigned_dfs.append(pieces.join(oversized, "bucket", "left_anti"))
        width = max(width // _BUCKET_SPLIT_FACTOR, 1)
        pieces = _narrow_pieces(
            pieces.join(oversized, "bucket", "left_semi"), min_bytes, width
        )


def _narrow_pieces(pieces: DataFrame, min_bytes: int, width: int) -> DataFrame:
    anchor_offset, band = col("lead"), col("band")
    last_offset = anchor_offset - (length("content") - min_bytes)
    banded = pieces.withColumn(
        "band",
        explode(sequence(last_offset - last_offset % width, anchor_offset, lit(width))),
    )
    high = least(anchor_offset, band + width - 1)
    low = greatest(last_offset, band)
    return banded.withColumn("skipped", anchor_offset - high).select(
        *KEY,
        substring("content", col("skipped") + 1, high - low + min_bytes).alias(
            "content"
        ),
        high.alias("lead"),
        transform("origins", lambda offset: offset + col("skipped")).alias("origins"),
    )


def _find_piece_repeats(pieces: DataFrame, min_bytes: int) -> DataFrame:
    """Find the spans (``start``, ``end``) within each ``piece`` that are covered by repeated windows.

    Identical pieces are deduplicated before sorting.
    """
    distinct = pieces.groupBy("bucket", "piece", "content").agg(
        (F.sum(size("origins")) > 1).alias("has_copy")
    )
    by_bucket = distinct.repartition(
        shuffle_partitions(pieces.sparkSession), "bucket"
    ).sortWithinPartitions("bucket")

    def search_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in _align_batches_to_buckets(batches):
            duplicates = batch.filter(batch["has_copy"])
            yield [
                duplicates["piece"],
                np.zeros(len(duplicates), np.int32),
                pc.binary_length(duplicates["content"]).to_numpy(),
            ]
            is_bucket_start = is_run_start(batch["bucket"].to_numpy())
            candidates = batch.filter(~(is_bucket_start & np.roll(is_bucket_start, -1)))
            if len(candidates):
                rows, starts, ends = _find_repeated_windows(
                    candidates["content"].to_pylist(), min_bytes
                )
                yield [candidates["piece"].take(rows), starts, ends]

    return map_slices(
        by_bucket, "content", search_buckets, "piece binary, start int, end int"
    )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows that are sorted by bucket so that no bucket is split across batches."""
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        last_bucket_start = np.flatnonzero(is_run_start(combined["bucket"].to_numpy()))[
            -1
        ]
        pending = [combined.slice(last_bucket_start)]
        if last_bucket_start:
            yield combined.slice(0, last_bucket_start)
    yield from pending


def _find_repeated_windows(
    pieces: list[bytes], min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the piece index, start and end of each run of windows that equal a neighbour in the suffix array."""
    text = b"".join(pieces)
    bounds = lengths_to_offsets(list(map(len, pieces)))
    windows = sliding_window_view(np.frombuffer(text, np.uint8), min_bytes)
    is_repeated = np.zeros(len(text), bool)
    for order, is_tied in SuffixSorter(text).buckets(
        concat_ranges(bounds[:-1], np.diff(bounds) - min_bytes + 1)
    ):
        ranks = (
            np.flatnonzero(is_tied) if min_bytes >= PERIOD else np.arange(1, len(order))
        )
        ranks = ranks[(windows[order[ranks]] == windows[order[ranks - 1]]).all(axis=1)]
        is_repeated[order[ranks]] = is_repeated[order[ranks - 1]] = True

    starts, stops = (
        np.flatnonzero(np.diff(is_repeated, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    rows = np.searchsorted(bounds, starts, "right") - 1
    return rows, starts - bounds[rows], stops - bounds[rows] + min_bytes - 1
