"""Deterministic, hash-based sampling that is independent of row order and partitioning.

A task retried after executor loss therefore selects the same rows.
"""

from bisect import bisect_right
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    conv,
    explode,
    floor,
    least,
    lit,
    log1p,
    md5,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from crawlframe.runtime import materialize

DEFAULT_SEED = 42
COPY = "_copy"

_COPIES_PER_TASK = 100_000

# This many hashes use under 100 MB per task. Larger samples use a shuffle join instead of a broadcast.
MAX_BROADCAST_HASHES = 1_000_000

# Sample keys are counted in log-scale histogram buckets. There are at most 256 * ln(2^63), about
# 11,200, and each holds about 0.4% as many rows as all lower buckets combined.
_BANDS_PER_E_FOLD = 256


def sample_fraction(
    df: DataFrame, fraction: float | None, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Keep each distinct row, along with its duplicates, with probability ``fraction``. 0, 1 or None keeps all."""
    if not fraction or fraction == 1:
        return df
    if not 0 < fraction < 1:
        raise ValueError(f"a sample fraction lies between 0 and 1, not at {fraction}")
    return df.filter(_draw(seed, *df.columns) < int(fraction * 2**63))


def cap_rows(df: DataFrame, limit: int | None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Keep at most ``limit`` rows, sampled uniformly. 0 or None keeps all."""
    # Offset the seed so that the cap is independent of any preceding sample.
    return sample_tiers_by_size(df, {"kept": limit}, seed + 1)["kept"] if limit else df


def sample_tiers_by_size(
    df: DataFrame, sizes: Mapping[str, int], seed: int = DEFAULT_SEED
) -> dict[str, DataFrame]:
    """Return an exact-size sample per tier. Tiers are prefixes of one random ordering, so they are nested.

    Sampling runs on row hashes, and a second scan selects the largest tier, so other rows are not shuffled.
    There is no global sort. A histogram of the sample keys locates the bucket in which each tier ends;
    rows in lower buckets are kept without sorting, and only the boundary bucket is ranked.
    """
    if min(sizes.values(), default=-1) < 0:
        raise ValueError(
            f"expected one or more tiers with sizes from 0 up, not {dict(sizes)}"
        )
    # Spark's hash functions skip nulls, so also hash a null indicator for each column.
    hash_inputs = [*df.columns, *(col(name).isNull() for name in df.columns)]
    hash_cols = ["_hash", "_check"]
    bucket = col("_band")
    hashed = df.withColumns(
        {"_hash": xxhash64(*hash_inputs), "_check": F.hash(*hash_inputs)}
    )
    sample_keys = number_duplicates(hashed.select(hash_cols)).select(
        *hash_cols, _draw(seed, COPY, *hash_cols).alias("_draw")
    )
    sample_keys = materialize(
        sample_keys.withColumn("_band", floor(log1p("_draw") * _BANDS_PER_E_FOLD))
    )
    histogram = sorted(sample_keys.groupBy(bucket).count().collect())
    cumulative_counts = [0, *accumulate(count for _, count in histogram)]
    if min(sizes.values()) >= cumulative_counts[-1]:
        return dict.fromkeys(sizes, df)

    def find_boundary(size: int) -> tuple[int, int]:
        """Return the bucket in which a tier ends and the number of rows to take from it."""
        index = bisect_right(cumulative_counts, size) - 1
        return histogram[index][0], size - cumulative_counts[index]

    max_size = min(max(sizes.values()), cumulative_counts[-1])
    sample_keys = (
        sample_keys
        if max_size == cumulative_counts[-1]
        else sample_keys.filter(bucket <= find_boundary(max_size)[0])
    )
    candidate_hashes = (
        broadcast(sample_keys.select(hash_cols))
        if max_size <= MAX_BROADCAST_HASHES
        else sample_keys.select(hash_cols)
    )
    candidates = materialize(
        hashed.join(candidate_hashes, hash_cols, "left_semi")
        .dropDuplicates(hash_cols)
        .join(sample_keys, hash_cols)
    )

    def take_sample(size: int) -> DataFrame:
        if size >= cumulative_counts[-1]:
            return candidates
        boundary_bucket, remainder = find_boundary(size)
        boundary_rows = (
            candidates.filter(bucket == boundary_bucket)
            .orderBy("_draw", *hash_cols)
            .limit(remainder)
        )
        return candidates.filter(bucket < boundary_bucket).union(boundary_rows)

    return {name: take_sample(size).select(df.columns) for name, size in sizes.items()}


def fraction_tiers(
    offsets: DataFrame, fractions: Mapping[str, float], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return one row per capture and ``tier`` it belongs to, as determined by ``in_tier``."""
    tiers = array_compact(
        array(
            *(
                when(in_tier(fraction, seed), name)
                for name, fraction in fractions.items()
            )
        )
    )
    sampled = offsets.filter(in_tier(max(fractions.values()), seed))
    return sampled.select(explode(tiers).alias("tier"), *offsets.columns)


def in_tier(
    fraction: float, seed: int = DEFAULT_SEED, offset: str = "warc_record_offset"
) -> Column:
    """Return whether a capture belongs to a nested sample that can be reproduced outside Spark.

    The sample key is the first 32 bits of ``md5("<seed>:<warc_filename>:<offset>")`` divided by 2^32. A row
    with a null filename or offset has no sample key and belongs only to tiers with fraction 1.
    """
    if fraction >= 1:
        return lit(True)
    hash_input = concat(
        lit(f"{seed}:"), "warc_filename", lit(":"), col(offset).cast("string")
    )
    return conv(md5(hash_input).substr(1, 8), 16, 10).cast("bigint") / 2**32 < fraction


def number_duplicates(df: DataFrame) -> DataFrame:
    """Number duplicate rows in the ``COPY`` column so that each can be hashed separately.

    Duplicates are counted and then expanded in chunks, so a heavily duplicated row cannot overload one task.
    """
    counts = df.groupBy(df.columns).agg(F.count("*").alias("_copies"))
    chunks = counts.withColumn(
        "_first", explode(sequence(lit(1), "_copies", lit(_COPIES_PER_TASK)))
    )
    repartitioned = chunks.filter("_first = 1").unionByName(
        chunks.filter("_first > 1").repartition("_first")
    )
    chunk_end = least(col("_first") + (_COPIES_PER_TASK - 1), "_copies")
    return repartitioned.select(
        *df.columns, explode(sequence("_first", chunk_end)).alias(COPY)
    )


def _draw(seed: int, *columns: str) -> Column:
    """Hash the seed and column values to a deterministic sample key, uniform over [0, 2^63)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 1)
