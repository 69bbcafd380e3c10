"""Remove passages that are near duplicates of a passage in an earlier document."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bit_xor,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    inline,
    lit,
    mode,
    nullif,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from crawlframe.llm.batches import (
    Columns,
    as_strings,
    lengths_to_offsets,
    map_slices,
    is_run_start,
    concat_ranges,
)
from crawlframe.llm.compact_windows import build_compact_windows, find_overlap_regions
from crawlframe.llm.documents import (
    KEY,
    KEY_SCHEMA,
    NULL_ID_SENTINEL,
    covered_length,
    select_keyed_texts,
    merge_spans,
    array_or_empty,
    text_or_empty,
    join_results,
    join_texts,
    remove_spans,
)
from crawlframe.llm.similar_ranges import (
    RunLengthShingles,
    SimilarRange,
    find_candidate_ranges,
    find_similar_ranges,
    mark_probe_shingles,
)
from crawlframe.llm.words import Words, mix_hash
from crawlframe.operators.skew import MIN_HOT_ROWS, HotKeys
from crawlframe.runtime import (
    materialize,
    release,
    shuffle_partitions,
    materialized,
    replace_materialized,
    task_count,
)

_RANGE = [*KEY, "first", "stop"]
_SOURCE_RANGE = [f"source_{name}" for name in _RANGE]
_SOURCE_KEY = _SOURCE_RANGE[:2]
_RANGE_SCHEMA = f"{KEY_SCHEMA}, first int, stop int"
_PAIR_SCHEMA = f"{KEY_SCHEMA}, source_doc bigint, source_version int"

# The candidate batch per shingle grows by this factor each round. If few comparisons remain, they run in one batch.
_BATCH_GROWTH = 16
_FEW_MEETINGS = 100_000

# A shelf is a bucket with one excerpt per bit of a 64-bit mask, and a visit is a query of one excerpt against it.
# A bucket's texts are shuffled once per shard of queries.
_SHELF_SIZE = 64
_VISITS_PER_SHARD = 64
_VISITS_PER_TASK = 2_000
_NUMBERED_TOGETHER = 512


@dataclass(frozen=True)
class PassageRules:
    """Passages of ``min_words`` or more are near duplicates if their shingle sets reach the Jaccard ``similarity``."""

    min_words: int = 50
    shingle_words: int = 5
    similarity: float = 0.8
    hashes: int = 6
    min_collisions: int = 3
    """Matching min-hashes required to compare two passages. Recall is 98% at similarity 0.8 and 100% for exact copies."""

    @property
    def min_shingles(self) -> int:
        return self.min_words - self.shingle_words + 1


def dedup_passages(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove the passages found by ``find_repeated_passages`` from each ``text``, keeping their first occurrence.

    Adds ``spans`` (the removed ranges, in code points of the input), ``n_removed`` (their total length),
    ``source_ids`` (the documents they duplicate), ``n_reused`` (the number of passages that later documents copy
    from this one) and ``has_repeats`` (whether the document is on either side of a match).
    Null text becomes empty, duplicate rows count as one document, and other columns pass through.
    Long texts are not truncated, and empty input produces empty output.
    """
    passages = find_repeated_passages(documents, rules)
    source_ids = sort_array(collect_set(nullif("source_doc", lit(NULL_ID_SENTINEL))))
    removals = passages.groupBy(KEY).agg(
        merge_spans().alias("spans"), source_ids.alias("source_ids")
    )
    reuse_counts = passages.groupBy(_SOURCE_KEY).count().toDF(*KEY, "n_reused")
    spans = array_or_empty("spans")
    return join_results(
        documents, materialize(removals.join(reuse_counts, KEY, "full"))
    ).withColumns(
        {
            "text": remove_spans(text_or_empty(), spans),
            "spans": spans,
            "source_ids": array_or_empty("source_ids"),
            "n_reused": coalesce("n_reused", lit(0)),
            "n_removed": covered_length(spans),
            "has_repeats": col("spans").isNotNull() | col("n_reused").isNotNull(),
        }
    )


@materialized
def find_repeated_passages(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return each duplicate passage (``KEY``, ``start``, ``end``) with an earlier source and verified ``similarity``.

    Words are case-insensitive runs of letters and digits. The first pass compares each window only with the earliest
    one that has the same min-hash, so comparisons grow linearly rather than quadratically with the number of copies.
    Unresolved passages are then matched against all others that share their min-hashes, exactly and then by similarity.
    No exact duplicate is missed, barring a hash collision; a near duplicate can be missed if too few hashes match.
    """
    collisions = _find_collisions(documents, rules)
    candidates = materialize(_find_candidate_pairs(collisions, rules))
    candidate_ranges = (
        candidates.select(_RANGE).union(candidates.select(_SOURCE_RANGE)).distinct()
    )
    excerpts = materialize(_extract_excerpts(candidate_ranges, documents))
    verified = materialize(_verified(_join_pair_texts(candidates, excerpts), rules))
    release(candidates, excerpts)

    unresolved_ranges = _find_unresolved_ranges(collisions, verified, rules)
    release(collisions)
    excerpts = materialize(_extract_excerpts(unresolved_ranges, documents))
    passages = verified.drop("first", "stop")
    passages = materialize(
        passages.unionByName(
            _exclude_known_passages(_find_exact_duplicates(excerpts, rules), passages)
        )
    )
    return _add_near_duplicates(
        passages, _with_recurring_shingles(excerpts, rules), rules
    )


def _build_windows(documents: DataFrame, rules: PassageRules) -> DataFrame:
    """Return one row per compact window, with its min-hash ``signature`` and ``centre`` word position.

    A window represents ``count`` minimum-length passages, the first of which starts ``lead`` words before the centre.
    """
    width = rules.min_shingles

    def generate_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = Words(as_strings(batch["text"]))
            shingles = words.shingles(rules.shingle_words)
            positions = np.arange(len(shingles)) - words.bounds[words.owners]
            extents = words.bounds[:-1], words.bounds[1:] - rules.shingle_words + 1
            for seed in range(rules.hashes):
                hashes = mix_hash(shingles, seed)
                windows = build_compact_windows(hashes, positions, *extents, width)
                left, centre, right = windows[:, np.argsort(windows[1])]
                first = np.maximum(left, centre - width + 1)
                last = np.minimum(centre, right - width)
                keys = batch.select(KEY).take(words.owners[centre]).columns
                yield [
                    hashes[centre].view(np.int64),
                    *keys,
                    positions[centre],
                    centre - first,
                    last - first + 1,
                ]

    schema = f"signature bigint, {KEY_SCHEMA}, centre int, lead int, count int"
    return map_slices(select_keyed_texts(documents), "text", generate_windows, schema)


@materialized
def _find_collisions(documents: DataFrame, rules: PassageRules) -> DataFrame:
    """Collect each document's windows with a repeated signature, plus the earliest source and the ``shift`` to it."""
    windows = materialize(_build_windows(documents, rules))
    shared = materialize(
        windows.groupBy("signature")
        .agg(F.count("*").alias("windows"))
        .where("windows > 1")
    )
    hot_keys = HotKeys.among(shared)
    windows = materialize(
        hot_keys.join(
            windows, shared.select("signature"), ["signature"], "doc", "left_semi"
        )
    )
    earliest = windows.groupBy("signature").agg(
        F.min(struct(*KEY, "centre")).alias("source")
    )
    is_later = (col("doc") != col("source.doc")) | (
        col("version") != col("source.version")
    )
    collision = struct(
        col("source.doc").alias("source_doc"),
        col("source.version").alias("source_version"),
        (col("source.centre") - col("centre")).alias("shift"),
        (col("centre") - col("lead")).alias("first"),
        "count",
        "signature",
        is_later.alias("is_later"),
    )
    with_source = hot_keys.join(windows, earliest, ["signature"], "doc")
    # A document's windows are spread across partitions here, so map-side aggregation would not shrink the shuffle.
    return (
        with_source.repartition(*KEY)
        .groupBy(KEY)
        .agg(collect_set(collision).alias("collisions"))
    )


def _find_candidate_pairs(collisions: DataFrame, rules: PassageRules) -> DataFrame:
    """Use an interval join to find word ranges where enough min-hashes match the same location in the same source."""
    margin = rules.min_words // 2

    def join_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            flat = batch["collisions"].flatten()
            fields = [
                flat.field(name).to_numpy()
                for name in (*_SOURCE_KEY, "shift", "first", "count")
            ]
            fields = np.stack(
                [pc.list_parent_indices(batch["collisions"]).to_numpy(), *fields]
            )
            row, source, version, shift, first, count = fields[
                :, np.lexsort(fields[::-1])
            ]

            # Insertions and deletions change the shift slightly. A large jump indicates a different source location.
            is_group_start = (
                is_run_start(row)
                | is_run_start(source)
                | is_run_start(version)
                | (np.diff(shift, prepend=0) > margin)
            )
            group_firsts = np.flatnonzero(is_group_start)
            group_lasts = np.flatnonzero(np.roll(is_group_start, -1))
            starts = ((np.cumsum(is_group_start) - 1) << 32) + first
            weights = _compute_collision_weights((row << 32) + first, count, rules)
            starts, ends = starts.repeat(weights), (starts + count).repeat(weights)
            starts, ends = find_overlap_regions(
                starts, ends, rules.min_collisions, rules.min_words + 2 * margin
            )

            group_ids, firsts = np.divmod(starts, 1 << 32)
            firsts, stops = (
                firsts - margin,
                firsts + (ends - starts - 1) + rules.min_words + margin,
            )
            low = group_firsts[group_ids]
            high = group_lasts[group_ids]
            yield [
                *batch.select(KEY).take(row[low]).columns,
                *(source[low], version[low], np.maximum(firsts, 0), stops),
                *(np.maximum(firsts + shift[low], 0), stops + shift[high]),
            ]

    schema = f"{_PAIR_SCHEMA}, first int, stop int, source_first int, source_stop int"
    later_collisions = collisions.withColumn(
        "collisions", F.filter("collisions", lambda collision: collision.is_later)
    )
    return map_slices(
        later_collisions.where(size("collisions") > 0),
        "collisions",
        join_intervals,
        schema,
    )


def _compute_collision_weights(
    starts: np.ndarray, counts: np.ndarray, rules: PassageRules
) -> np.ndarray:
    """Return the number of collisions each window counts as. A document's windows must be sorted by source.

    A window references only the earliest document with its min-hash, so a partial quotation takes collisions away
    from a later source with the full passage. Where nearly all hashes have a source, the latest source may contain
    them all, so it is weighted to reach ``min_collisions``.
    """
    points = np.unique(starts)
    firsts = np.searchsorted(points, starts)
    lengths = np.searchsorted(points, starts + counts) - firsts
    covered = concat_ranges(firsts, lengths)
    latest = np.zeros(len(points), np.int64)
    np.maximum.at(latest, covered, np.repeat(np.arange(len(starts)), lengths))
    weights = np.ones(len(starts), np.int64)
    weights[
        latest[np.bincount(covered) >= max(rules.hashes - 1, rules.min_collisions)]
    ] = rules.min_collisions
    return weights


def _extract_excerpts(word_ranges: DataFrame, documents: DataFrame) -> DataFrame:
    """Extract the ``text`` of each word range and its ``offset`` in the document."""

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts = as_strings(batch["text"])
            words = Words(texts)
            rows = pc.list_parent_indices(batch["ranges"]).to_numpy()
            firsts, stops = (
                field.to_numpy() for field in batch["ranges"].flatten().flatten()
            )
            word_offsets = words.bounds[rows]
            lasts = words.counts[rows] - 1
            starts = words.starts[word_offsets + np.minimum(firsts, lasts)]
            ends = words.ends[word_offsets + np.minimum(stops - 1, lasts)]
            excerpts = [
                texts[row][start:end] for row, start, end in zip(rows, starts, ends)
            ]
            yield [
                *batch.select(KEY).take(rows).columns,
                firsts,
                stops,
                starts,
                excerpts,
            ]

    per_document = word_ranges.groupBy(KEY).agg(
        collect_list(struct("first", "stop")).alias("ranges")
    )
    schema = f"{KEY_SCHEMA}, first int, stop int, offset int, text string"
    return map_slices(join_texts(per_document, documents), "text", slice_texts, schema)


def _join_pair_texts(pairs: DataFrame, excerpts: DataFrame) -> DataFrame:
    sources = excerpts.drop("offset").toDF(*_SOURCE_RANGE, "source_text")
    return pairs.join(excerpts, _RANGE).join(sources, _SOURCE_RANGE)


def _verified(pairs: DataFrame, rules: PassageRules) -> DataFrame:
    """Verify excerpt pairs and return their similar ranges. Each distinct text is tokenized once per batch."""
    shingle_overlap = rules.shingle_words - 1

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts = pa.concat_arrays(
                [batch["text"], pc.coalesce(batch["source_text"], batch["text"])]
            ).dictionary_encode()
            query_indices, source_indices = np.split(texts.indices.to_numpy(), 2)
            words = Words(as_strings(texts.dictionary))
            hashes = words.shingles(rules.shingle_words)
            shingles = [
                hashes[first : max(stop - shingle_overlap, first)]
                for first, stop in zip(words.bounds, words.bounds[1:])
            ]
            bounds = words.bounds[query_indices]
            matches = [
                (
                    row,
                    bounds[row] + first,
                    bounds[row] + last + shingle_overlap,
                    similarity,
                )
                for row in range(len(batch))
                for first, last, similarity in _find_repeated_ranges(
                    shingles[query_indices[row]], shingles[source_indices[row]], rules
                )
            ]
            if matches:
                rows, firsts, lasts, similarities = map(np.array, zip(*matches))
                offsets = batch["offset"].to_numpy()[rows]
                keys = batch.select(KEY + _SOURCE_KEY).take(rows).columns
                starts = offsets + words.starts[firsts]
                ends = offsets + words.ends[lasts]
                word_offsets = batch["first"].to_numpy()[rows] - bounds[rows]
                yield [
                    *keys,
                    starts,
                    ends,
                    similarities,
                    word_offsets + firsts,
                    word_offsets + lasts + 1,
                ]

    schema = (
        f"{_PAIR_SCHEMA}, start int, end int, similarity double, first int, stop int"
    )
    pairs = pairs.withColumn("source_text", nullif("source_text", "text"))
    return map_slices(pairs, ["text", "source_text"], verify_pairs, schema)


@materialized
def _find_unresolved_ranges(
    collisions: DataFrame, verified: DataFrame, rules: PassageRules
) -> DataFrame:
    """Find word ranges that may contain either side of a duplicate pair missing from ``verified``.

    The later side is an unresolved passage, so both sides have at least ``min_collisions`` of its signatures.
    """
    margin = rules.min_words // 2

    def join_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            first, count = (
                field.to_numpy() for field in batch["windows"].flatten().flatten()
            )
            starts = (pc.list_parent_indices(batch["windows"]).to_numpy() << 32) + first
            starts, ends = find_overlap_regions(
                starts,
                starts + count,
                rules.min_collisions,
                rules.min_words + 2 * margin,
            )
            rows, firsts = np.divmod(starts, 1 << 32)
            stops = firsts + (ends - starts - 1) + rules.min_words + margin
            yield [
                *batch.select(KEY).take(rows).columns,
                np.maximum(firsts - margin, 0),
                stops,
            ]

    word_spans = verified.select(*_RANGE).toDF(*KEY, "start", "end")
    signatures = materialize(
        _find_unresolved_signatures(
            _with_removed_spans(collisions, word_spans), rules
        ).distinct()
    )
    windows = collisions.select(*KEY, inline("collisions"))
    matched_windows = HotKeys.find(windows, "signature").join(
        windows, signatures, ["signature"], "doc", "left_semi"
    )
    per_document = matched_windows.groupBy(KEY).agg(
        collect_list(struct("first", "count")).alias("windows")
    )
    per_document = per_document.where(size("windows") >= rules.min_collisions)
    return map_slices(per_document, "windows", join_intervals, _RANGE_SCHEMA)


def _with_removed_spans(df: DataFrame, passages: DataFrame) -> DataFrame:
    """Add ``removed``, the merged spans of ``passages`` for each row's document, or null if there are none."""
    return df.join(
        passages.groupBy(KEY).agg(merge_spans().alias("removed")), KEY, "left"
    )


def _get_removed_span_ends(removed: pa.ListArray, positions: np.ndarray) -> np.ndarray:
    """Return the end of the last span that starts at or before each position.

    Both the positions and the returned ends pack their row index into the upper 32 bits.
    """
    row_offsets = pc.list_parent_indices(removed).to_numpy() << 32
    starts, ends = (
        np.append(-1, row_offsets + field.to_numpy())
        for field in removed.flatten().flatten()
    )
    return ends[np.searchsorted(starts, positions, "right") - 1]


def _find_unresolved_signatures(
    collisions: DataFrame, rules: PassageRules
) -> DataFrame:
    """Return each ``signature`` of passages that have enough collisions with earlier documents but aren't ``removed``."""

    def sweep_intervals(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            flat = batch["collisions"].flatten()
            later_indices = np.flatnonzero(
                flat.field("is_later").to_numpy(zero_copy_only=False)
            )
            first, count, signature = (
                flat.field(name).to_numpy()[later_indices]
                for name in ("first", "count", "signature")
            )
            starts = (
                pc.list_parent_indices(batch["collisions"]).to_numpy()[later_indices]
                << 32
            ) + first
            endpoints, endpoint_indices = np.unique(
                np.concatenate((starts, starts + count)), return_inverse=True
            )
            lows, highs = np.split(endpoint_indices, 2)
            depths = np.cumsum(
                np.bincount(lows, minlength=len(endpoints))
                - np.bincount(highs, minlength=len(endpoints))
            )
            is_removed = (
                _get_removed_span_ends(batch["removed"], endpoints[:-1])
                >= endpoints[1:] - 1 + rules.min_words
            )
            unresolved_cumsum = lengths_to_offsets(
                (depths[:-1] >= rules.min_collisions) & ~is_removed
            )
            yield [signature[unresolved_cumsum[highs] > unresolved_cumsum[lows]]]

    return map_slices(collisions, "collisions", sweep_intervals, "signature bigint")


@materialized
def _with_recurring_shingles(excerpts: DataFrame, rules: PassageRules) -> DataFrame:
    """Return excerpts that share a shingle with another, keeping identical ones only from the earliest document.

    ``recurring`` has one entry per shared shingle: its first word position (``at``), the number of excerpts containing
    it (``uses``) and whether an earlier document has it (``is_later``). Shingles found in the same set of excerpts
    yield the same candidate sources, so ``shingle`` is a hash of that set.
    ``family`` is the most common earliest source of an excerpt's shared shingles; near duplicates usually share it.
    """

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = Words(as_strings(batch["text"]))
            hashes = words.shingles(rules.shingle_words)
            positions, first_occurrences = _find_first_occurrences(words, hashes, rules)
            firsts = positions[positions == first_occurrences]
            rows = words.owners[firsts]
            keys = batch.select(["excerpt", *KEY]).take(rows).columns
            yield [hashes[firsts].view(np.int64), firsts - words.bounds[rows], *keys]

    excerpts = excerpts.withColumns(
        {"excerpt": xxhash64(*_RANGE), "content": xxhash64("text")}
    )
    earliest = F.min(struct(*KEY)).alias("source")
    originals = excerpts.groupBy("content").agg(earliest).select("content", "source.*")
    excerpts = materialize(
        excerpts.join(originals, [*KEY, "content"], "left_semi").drop("content")
    )
    shingles = materialize(
        map_slices(
            excerpts,
            "text",
            extract_shingles,
            f"hash bigint, at int, excerpt bigint, {KEY_SCHEMA}",
        )
    )
    shingle_stats = shingles.groupBy("hash").agg(
        F.count("*").alias("uses"), earliest, bit_xor("excerpt").alias("shingle")
    )
    shared = materialize(shingle_stats.where("uses > 1"))
    with_source = HotKeys.among(shared.select("hash", "uses")).join(
        shingles, shared, ["hash"], "excerpt"
    )
    occurrence = struct(
        "at", "shingle", "uses", (struct(*KEY) != col("source")).alias("is_later")
    )
    grouped = (
        with_source.select("excerpt", occurrence.alias("use"), "source.doc")
        .repartition("excerpt")
        .groupBy("excerpt")
    )
    per_excerpt = grouped.agg(
        collect_list("use").alias("recurring"),
        mode("doc", deterministic=True).alias("family"),
    )
    return excerpts.join(per_excerpt, "excerpt").drop("excerpt")


def _find_first_occurrences(
    words: Words, shingles: np.ndarray, rules: PassageRules
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's word position and the position of its first occurrence in the same text."""
    positions = concat_ranges(
        words.bounds[:-1], np.maximum(words.counts - rules.shingle_words + 1, 0)
    )
    codes, _ = pd.factorize(
        shingles[positions] + mix_hash(words.owners[positions].astype(np.uint64))
    )
    return positions, positions[is_run_start(np.maximum.accumulate(codes))][codes]


def _exclude_known_passages(matches: DataFrame, known: DataFrame) -> DataFrame:
    """Drop the ``matches`` that are fully contained in a ``known`` passage."""
    is_known = [
        *(col(f"found.{name}") == col(f"known.{name}") for name in KEY),
        col("found.start") >= col("known.start"),
        col("found.end") <= col("known.end"),
    ]
    return matches.alias("found").join(known.alias("known"), is_known, "left_anti")


def _add_near_duplicates(
    passages: DataFrame, excerpts: DataFrame, rules: PassageRules
) -> DataFrame:
    """Extend ``passages`` with the remaining near-duplicate matches against excerpts of earlier documents.

    Each excerpt is compared once with each candidate that contains one of its probe shingles, in growing batches,
    until no candidates remain or nothing more can be removed. A large cluster of near duplicates is therefore resolved
    by a few of its members. Candidates are grouped by bucket (``shelf``) and encoded in the ``members`` bitmask,
    which avoids shuffling a shared shingle or a text for every pair.
    """
    excerpts = replace_materialized(excerpts, _assign_buckets(excerpts))
    shingle_index = excerpts.select(
        "doc", "shelf", "members", "draw", inline("recurring")
    )
    member_mask = bit_or("members").alias("members")
    source = F.min(struct(*_SOURCE_KEY, "similarity")).alias("source")

    pending = excerpts
    batch_size = _BATCH_GROWTH
    compared = None
    while True:
        probes = materialize(
            _select_probe_shingles(_with_removed_spans(pending, passages), rules)
        )
        max_frequency, n_comparisons = probes.agg(F.max("uses"), F.sum("uses")).first()
        if not n_comparisons:
            return passages
        batch_size = max_frequency if n_comparisons <= _FEW_MEETINGS else batch_size
        # Removing spans can change an excerpt's probes, so each batch also includes all previous batches.
        candidates = shingle_index.where(
            col("draw") * col("uses") < batch_size
        ).groupBy("shingle", "shelf")
        candidates = candidates.agg(member_mask, F.min("doc").alias("earliest"))
        hot_keys = (
            HotKeys.find(probes, "shingle")
            if max_frequency >= MIN_HOT_ROWS
            else HotKeys()
        )
        visits = hot_keys.join(probes, candidates, ["shingle"], "doc").where(
            col("earliest") <= col("doc")
        )
        visits = visits.select(
            *_RANGE, "shelf", "members", lit(0).cast("bigint").alias("met")
        )
        visits = (visits if compared is None else visits.unionByName(compared)).groupBy(
            *_RANGE, "shelf"
        )
        uncompared_mask = member_mask.bitwiseAND(bitwise_not(bit_or("met"))).alias(
            "members"
        )
        visits = materialize(visits.agg(uncompared_mask).where("members != 0"))
        newly_compared = visits.withColumn("met", col("members"))
        compared = (
            newly_compared if compared is None else compared.union(newly_compared)
        )
        matches = (
            _verified_visits(visits, excerpts, passages, rules)
            .groupBy(*KEY, "start", "end")
            .agg(source)
        )
        matches = _exclude_known_passages(
            matches.select(*KEY, "start", "end", "source.*"), passages
        )
        passages = replace_materialized(passages, passages.unionByName(matches))
        if batch_size >= max_frequency:
            return passages
        pending = excerpts.join(
            probes.where(col("uses") > batch_size).select(_RANGE).distinct(),
            _RANGE,
            "left_semi",
        )
        batch_size *= _BATCH_GROWTH


def _assign_buckets(excerpts: DataFrame) -> DataFrame:
    """Assign each excerpt to a bucket (``shelf``) within its ``family`` and a bit in the ``members`` mask.

    Buckets are filled in order of ``draw``, an added hash-based sampling key in [0, 1).
    """
    keyed = excerpts.select(
        *_RANGE, "family", (pmod(xxhash64(*_RANGE), 1 << 32) / (1 << 32)).alias("draw")
    )
    family_sizes = keyed.groupBy("family").count()
    keyed = HotKeys.among(family_sizes).join(keyed, family_sizes, ["family"], "doc")
    keyed = keyed.withColumn(
        "part", floor(col("draw") * col("count") / _NUMBERED_TOGETHER)
    )
    row_index = (
        row_number().over(Window.partitionBy("family", "part").orderBy("draw", *_RANGE))
        - 1
    )
    bucket_id = xxhash64("family", "part", floor(col("place") / _SHELF_SIZE)).alias(
        "shelf"
    )
    member_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), col("place") % _SHELF_SIZE
    ).alias("members")
    assignments = keyed.withColumn("place", row_index).select(
        *_RANGE, "draw", bucket_id, member_bit
    )
    return (
        excerpts.drop("family")
        .join(assignments, _RANGE)
        .repartition(shuffle_partitions(excerpts.sparkSession), "shelf")
    )


def _verified_visits(
    visits: DataFrame, excerpts: DataFrame, passages: DataFrame, rules: PassageRules
) -> DataFrame:
    """Verify each query excerpt against the selected bucket ``members`` from earlier documents and return the matches.

    Matches already contained in ``passages`` may be omitted.
    """
    shingle_overlap = rules.shingle_words - 1

    def iter_matches(
        query: RunLengthShingles,
        starts: np.ndarray,
        ends: np.ndarray,
        known_spans: list,
        sources: list,
    ) -> Iterator[tuple]:
        candidates = find_candidate_ranges(
            query,
            [source for _, source in sources],
            rules.min_shingles,
            rules.similarity,
        )
        if candidates.size and known_spans:
            candidates = candidates[
                :,
                _get_known_span_ends(known_spans, starts[candidates[1]])
                < ends[candidates[2]],
            ]
        for source_index, low, high in candidates.T.tolist():
            source_key, source = sources[source_index]
            for first, last, similarity in _find_repeated_ranges(
                query.shingles[low : high + 1], source.shingles, rules
            ):
                yield *source_key, starts[low + first], ends[low + last], similarity

    def verify_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        bucket = {}
        for batch in batches:
            words = Words(as_strings(batch["text"]))
            matches = []
            hashes = words.shingles(rules.shingle_words)
            for row, start, stop in zip(
                batch.drop_columns("text").to_pylist(), words.bounds, words.bounds[1:]
            ):
                key, shingles = [row[name] for name in KEY], RunLengthShingles(
                    hashes[start : max(stop - shingle_overlap, start)].copy()
                )
                if row["is_visit"]:
                    sources = [
                        source
                        for bit, source in bucket.items()
                        if bit & row["members"] and source[0] < key
                    ]
                    char_bounds = (
                        words.starts[start:stop] + row["offset"],
                        words.ends[start + shingle_overlap : stop] + row["offset"],
                    )
                    matches += [
                        (*key, *match)
                        for match in iter_matches(
                            shingles, *char_bounds, row["known"], sources
                        )
                    ]
                else:
                    bucket[row["members"]] = key, shingles
            if matches:
                yield list(map(list, zip(*matches)))

    schema = f"{_PAIR_SCHEMA}, start int, end int, similarity double"
    return map_slices(
        _gather_texts_by_bucket(visits, excerpts, passages),
        "text",
        verify_queries,
        schema,
    )


def _gather_texts_by_bucket(
    visits: DataFrame, excerpts: DataFrame, passages: DataFrame
) -> DataFrame:
    """Partition texts by bucket and shard, sorting the requested bucket members before the query excerpts."""
    n_tasks = task_count(visits.sparkSession, visits.count(), _VISITS_PER_TASK)
    n_shards = ceil(F.count("*") / _VISITS_PER_SHARD).cast("int").alias("shards")
    buckets = materialize(
        visits.groupBy("shelf").agg(bit_or("members").alias("wanted"), n_shards)
    )
    texts = excerpts.select(*KEY, "shelf", "members", "text").join(buckets, "shelf")
    texts = texts.where(col("members").bitwiseAND(col("wanted")) != 0)
    all_shards = explode(sequence(lit(0), col("shards") - 1)).alias("shard")
    texts = texts.select(
        *KEY, "shelf", "members", "text", all_shards, lit(False).alias("is_visit")
    )

    hot_keys = HotKeys.among(
        buckets.select("shelf", col("shards").cast("bigint") * _VISITS_PER_SHARD)
    )
    visits = hot_keys.join(visits, buckets.drop("wanted"), ["shelf"], "doc")
    known_spans = passages.groupBy(KEY).agg(
        sort_array(collect_set(array("start", "end"))).alias("known")
    )
    visits = visits.join(known_spans, KEY, "left").join(
        excerpts.select(*_RANGE, "offset", "text"), _RANGE
    )
    shard = pmod(F.hash(*_RANGE), col("shards")).alias("shard")
    visits = visits.select(
        *KEY,
        "shelf",
        "members",
        "text",
        "offset",
        "known",
        shard,
        lit(True).alias("is_visit"),
    )
    combined = texts.unionByName(visits, allowMissingColumns=True)
    # Repetitive texts have a small shuffle size but are slow to verify, so partitions must not be coalesced by size.
    combined = combined.repartition(n_tasks, "shelf", "shard")
    return combined.sortWithinPartitions("shelf", "shard", "is_visit")


def _get_known_span_ends(
    known_spans: list[list[int]], positions: np.ndarray
) -> np.ndarray:
    """Return the maximum end of the spans that start at or before each position. The spans must be sorted."""
    starts, ends = np.array([[-1, -1], *known_spans]).T
    return np.maximum.accumulate(ends)[starts.searchsorted(positions, "right") - 1]


def _select_probe_shingles(excerpts: DataFrame, rules: PassageRules) -> DataFrame:
    """Select each excerpt's probe shingles. A source must contain at least one to add to the ``removed`` spans."""
    shingle_overlap = rules.shingle_words - 1

    def select_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = Words(as_strings(batch["text"]))
            shingles = words.shingles(rules.shingle_words)
            flat = batch["recurring"].flatten()
            rows = pc.list_parent_indices(batch["recurring"]).to_numpy()
            shingle_ids, frequencies = shingle_stats = np.zeros(
                (2, len(shingles)), np.int64
            )
            later_frequencies = pc.if_else(
                flat.field("is_later"), flat.field("uses"), 0
            ).to_numpy()
            shingle_stats[:, words.bounds[rows] + flat.field("at").to_numpy()] = (
                flat.field("shingle").to_numpy(),
                later_frequencies,
            )
            positions, first_occurrences = _find_first_occurrences(
                words, shingles, rules
            )
            shingle_stats[:, positions] = shingle_stats[:, first_occurrences]

            # For each word inside a removed span, find the first shingle that extends past the end of that span.
            packed_offsets = (words.owners << 32) + batch["offset"].to_numpy()[
                words.owners
            ]
            span_ends = _get_removed_span_ends(
                batch["removed"], packed_offsets + words.starts
            )
            min_ends = (
                np.searchsorted(packed_offsets + words.ends, span_ends, "right")
                - shingle_overlap
            )
            min_ends = np.maximum(
                min_ends, np.arange(len(shingles)) + rules.min_shingles - 1
            )

            is_probe = np.zeros(len(shingles), bool)
            for first, stop in zip(words.bounds, words.bounds[1:]):
                row_slice = slice(first, stop)
                is_probe[row_slice] = mark_probe_shingles(
                    shingles[row_slice],
                    frequencies[row_slice],
                    min_ends[row_slice] - first,
                    rules.similarity,
                )
            rows, *probes = np.unique(
                np.vstack((words.owners, shingle_ids, frequencies))[:, is_probe], axis=1
            )
            yield [*batch.select(_RANGE).take(rows).columns, *probes]

    return map_slices(
        excerpts, "text", select_probes, f"{_RANGE_SCHEMA}, shingle bigint, uses bigint"
    )


@materialized
def _find_exact_duplicates(excerpts: DataFrame, rules: PassageRules) -> DataFrame:
    """Find passages in ``excerpts`` whose exact word sequence appears in an excerpt of an earlier document."""

    def hash_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = Words(as_strings(batch["text"]))
            firsts = concat_ranges(
                words.bounds[:-1], np.maximum(words.counts - rules.min_words + 1, 0)
            )
            rows = words.owners[firsts]
            content_hashes = words.shingles(rules.min_words)[firsts]
            offsets = batch["offset"].to_numpy()[rows]
            starts = offsets + words.starts[firsts]
            ends = offsets + words.ends[firsts + rules.min_words - 1]
            yield [
                content_hashes.view(np.int64),
                *batch.select(KEY).take(rows).columns,
                starts,
                ends,
            ]

    passages = materialize(
        map_slices(
            excerpts,
            "text",
            hash_passages,
            f"content bigint, {KEY_SCHEMA}, start int, end int",
        )
    )
    content_stats = passages.groupBy("content").agg(
        F.count("*").alias("uses"), F.min(struct(*KEY)).alias("source")
    )
    shared = materialize(content_stats.where("uses > 1"))
    duplicates = HotKeys.among(shared.drop("source")).join(
        passages, shared, ["content"], spread_by="doc"
    )
    merged = (
        duplicates.where(struct(*KEY) != col("source"))
        .groupBy(*KEY, "source")
        .agg(merge_spans().alias("spans"))
    )
    matches = merged.select(*KEY, "source.*", inline("spans"), lit(1.0))
    return matches.toDF(*KEY, *_SOURCE_KEY, "start", "end", "similarity")


def _find_repeated_ranges(
    query: np.ndarray, source: np.ndarray, rules: PassageRules
) -> list[SimilarRange]:
    """Return the union of the ``query`` passages that match a ``source`` passage.

    Runs of new text at least as long as a passage are excluded from the ranges, so they are not removed.
    """
    return find_similar_ranges(
        query, source, rules.min_shingles, rules.min_words, rules.similarity
    )
