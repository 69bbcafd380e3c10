"""Near-duplicate detection using SimHash (Charikar, 2002), with exact tile-by-tile comparison of fingerprints."""

import math
from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from crawlframe.llm.batches import Columns, append_columns, as_bytes, map_slices
from crawlframe.llm.documents import KEY, apply_preserving_schema, key_columns
from crawlframe.operators.skew import HotKeys
from crawlframe.operators.traversal import connected_components
from crawlframe.runtime import materialize, shuffle_partitions

SEED = 42
_BITS = 64
_MAX_FIELDS = 16
_SHINGLES_PER_STEP = 1 << 16


def simhash_groups(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 1024
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its component).

    Text is split on ASCII whitespace, and only A to Z are lowercased. A fingerprint bit is set if it is set in the
    XXH64 hash of more than half the shingles, so ties give 0. Text shorter than a shingle is treated as one shingle.
    Null or blank text has fingerprint zero, which is matched like any other fingerprint.

    Fingerprints within Hamming distance ``radius`` are grouped into connected components. Duplicate rows get the same
    result, a component with only null ids has a null ``component_id``, and all other columns are dropped.
    Long texts are not truncated, and empty input produces empty output.
    """
    return _assign_components(documents, shingle_words, radius, tile_size).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, radius: int = 2, tile_size: int = 1024
) -> DataFrame:
    """Keep exactly one row per ``simhash_groups`` component, choosing the smallest id and preserving all columns."""
    groups = _assign_components(documents, shingle_words, radius, tile_size)
    min_keys = (
        groups.groupBy("component")
        .agg(F.min(struct(*KEY)).alias("first"))
        .select("first.*")
    )
    keys_to_keep = materialize(min_keys)
    return apply_preserving_schema(
        documents,
        lambda df: df.select("*", *key_columns())
        .join(keys_to_keep, KEY, "left_semi")
        .dropDuplicates(KEY),
    )


def _assign_components(
    documents: DataFrame, shingle_words: int, radius: int, tile_size: int
) -> DataFrame:
    """Assign each row a fingerprint and component, comparing only distinct fingerprints to avoid redundant work."""

    def compute_fingerprints(texts: pa.Array) -> Columns:
        return [[_compute_fingerprint(text, shingle_words) for text in as_bytes(texts)]]

    texts = documents.select("doc_id", *key_columns(), "text")
    hashed = materialize(
        append_columns(
            texts, "text", lambda: compute_fingerprints, "fingerprint bigint"
        ).drop("text")
    )
    distinct = materialize(
        hashed.groupBy("fingerprint").agg(
            count("*").alias("rows"), F.min("doc_id").alias("first")
        )
    )

    components = connected_components(
        _find_near_duplicate_edges(distinct, radius, tile_size), "fingerprint"
    )
    members = materialize(components.join(distinct, "fingerprint"))
    stats = materialize(
        members.groupBy("component").agg(
            count("*").alias("size"), F.min("first").alias("name")
        )
    )
    labeled = HotKeys.among(stats.drop("name")).join(
        members, stats, ["component"], spread_by="fingerprint"
    )
    assignments = distinct.join(
        labeled.select("fingerprint", "component", "name"), "fingerprint", "left"
    ).select(
        "fingerprint",
        coalesce("component", "fingerprint").alias("component"),
        coalesce("name", "first").alias("component_id"),
    )
    return HotKeys.among(distinct.drop("first")).join(
        hashed, assignments, ["fingerprint"], spread_by="doc"
    )


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _find_near_duplicate_edges(
    fingerprints: DataFrame, radius: int, tile_size: int
) -> DataFrame:
    """Return edges with the same connected components as the graph of all fingerprint pairs within ``radius``.

    Fingerprints in a tile have the same population count in each of a few bit fields. A differing bit changes
    one count by one, so the join never generates tile pairs whose counts differ by more than the radius in total.
    The number of fields grows with the number of fingerprints to keep the number of neighbours per tile small.
    """
    widths = _choose_field_widths(fingerprints.count(), tile_size)
    base = max(widths) + radius + 1
    keyed = fingerprints.select(
        "fingerprint", _population_counts(widths, base).alias("counts")
    )
    shard_counts = materialize(
        keyed.groupBy("counts").agg(ceil(count("*") / tile_size).alias("shards"))
    )
    tiles = materialize(
        keyed.join(shard_counts, "counts")
        .groupBy("counts", pmod(xxhash64("fingerprint"), "shards").alias("shard"))
        .agg(collect_list("fingerprint").alias("tile"))
    )

    probes = tiles.withColumn(
        "step",
        explode(
            lit(_get_neighbour_offsets(len(widths), base, radius)).cast("array<bigint>")
        ),
    )
    other_tiles = tiles.toDF("other_counts", "other_shard", "other_tile")
    is_neighbour = col("counts") + col("step") == col("other_counts")
    is_canonical_order = (col("step") > 0) | (col("shard") <= col("other_shard"))
    pairs = probes.join(other_tiles, is_neighbour & is_canonical_order).repartition(
        shuffle_partitions(fingerprints.sparkSession), "counts", "shard", "other_shard"
    )

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            tile_pairs = zip(batch["tile"], batch["other_tile"])
            matches = [
                _find_pairs_within_radius(
                    left.values.to_numpy(), right.values.to_numpy(), radius
                )
                for left, right in tile_pairs
            ]
            yield _build_spanning_edges(np.concatenate(matches, axis=1))

    schema = "fingerprint bigint, dst_fingerprint bigint"
    return map_slices(
        pairs.select("tile", "other_tile"),
        "tile",
        compare_tiles,
        schema,
        size=16 * tile_size,
    )


def _choose_field_widths(num_fingerprints: int, tile_size: int) -> list[int]:
    """Return the widths of the fewest bit fields for which random fingerprints with equal counts fit in one tile."""
    for num_fields in range(1, _MAX_FIELDS + 1):
        widths = [(_BITS + field) // num_fields for field in range(num_fields)]
        if (
            num_fingerprints
            * math.prod(math.comb(2 * width, width) / 4**width for width in widths)
            <= tile_size
        ):
            break
    return widths


def _population_counts(widths: list[int], base: int) -> Column:
    """Encode the population count of each bit field as one digit of a join key in the given ``base``."""
    counts = lit(0).cast("bigint")
    for field, width in enumerate(widths):
        bits = shiftrightunsigned(
            shiftleft("fingerprint", sum(widths[:field])), _BITS - width
        )
        counts = counts * base + bit_count(bits)
    return counts


def _get_neighbour_offsets(num_fields: int, base: int, radius: int) -> list[int]:
    """Return the non-negative offsets that up to ``radius`` bit flips can add to a ``_population_counts`` key."""
    offsets = {0}
    for _ in range(radius):
        offsets |= {
            offset + sign * base**field
            for offset in offsets
            for field in range(num_fields)
            for sign in (1, -1)
        }
    return sorted(offset for offset in offsets if offset >= 0)


def _find_pairs_within_radius(
    left_tile: np.ndarray, right_tile: np.ndarray, radius: int
) -> np.ndarray:
    distances = np.bitwise_count((left_tile[:, None] ^ right_tile).view(np.uint64))
    rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right_tile))
    return np.stack((left_tile[rows], right_tile[columns]))


def _build_spanning_edges(pairs: np.ndarray) -> Columns:
    """Reduce ``pairs`` to a spanning forest, with one edge from each non-root vertex to its component's minimum."""
    vertices, endpoints = np.unique(pairs, return_inverse=True)
    roots = np.arange(len(vertices))
    while (
        endpoints := roots[endpoints][:, roots[endpoints[0]] != roots[endpoints[1]]]
    ).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_non_root = roots != np.arange(len(vertices))
    return [vertices[is_non_root], vertices[roots[is_non_root]]]
