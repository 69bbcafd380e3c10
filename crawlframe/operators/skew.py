"""Mitigate data skew by salting hot keys, those with more rows than an average partition."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, pmod, sequence, when

from crawlframe.runtime import shuffle_partitions

# Keys with fewer rows are not worth salting, regardless of their share of the data.
MIN_HOT_ROWS = 20_000

# A key outside the top 1,000 holds under 0.1% of all rows, so it needs no salting.
MAX_HOT_KEYS = 1_000

# Shards are hash partitioned, so they must be smaller than an average partition to distribute evenly.
_SHARDS_PER_SHARE = 8
_MAX_SHARDS = 4_096

_SHARD = "_shard"


@dataclass(frozen=True)
class HotKeys:
    """Hot key values to salt across ``shards`` groups. If there are none, query plans are unchanged."""

    values: tuple = ()
    shards: int = 1

    @classmethod
    def find(
        cls, df: DataFrame, *columns: str, num_partitions: int | None = None
    ) -> Self:
        """Detect hot keys by counting the values pooled from all of ``columns``."""
        return cls.among(
            df.select(explode(array(*columns)).alias("key")).groupBy("key").count(),
            num_partitions,
        )

    @classmethod
    def among(cls, counts: DataFrame, num_partitions: int | None = None) -> Self:
        """Detect hot keys from per-key row counts. ``num_partitions`` defaults to the shuffle partition count."""
        counts = counts.toDF("key", "rows")
        candidates = (
            counts.filter(col("rows") >= MIN_HOT_ROWS)
            .orderBy(desc("rows"))
            .limit(MAX_HOT_KEYS)
            .collect()
        )
        if not candidates:
            return cls()
        rows_per_partition = counts.agg(F.sum("rows")).first()[0] / (
            num_partitions or shuffle_partitions(counts.sparkSession)
        )
        shards = min(
            math.ceil(_SHARDS_PER_SHARE * candidates[0].rows / rows_per_partition),
            _MAX_SHARDS,
        )
        return cls(
            tuple(
                key for key, row_count in candidates if row_count > rows_per_partition
            ),
            shards,
        )

    def shard(self, key: str, spread_by: Column | str) -> Column:
        """Return the salt: a shard number hashed from ``spread_by`` for hot keys, and 0 for all others."""
        return pmod(F.hash(spread_by), self._shards_of(key)) if self.values else lit(0)

    def spread(self, skewed_df: DataFrame, key: str, spread_by: str) -> DataFrame:
        """Salt the side of a join that has many rows per key."""
        return (
            skewed_df.withColumn(_SHARD, self.shard(key, spread_by))
            if self.values
            else skewed_df
        )

    def copy(self, lookup_df: DataFrame, key: str) -> DataFrame:
        """Replicate hot-key rows to every shard, for the side of a join that has one row per key."""
        if not self.values:
            return lookup_df
        return lookup_df.withColumn(
            _SHARD, explode(sequence(lit(0), self._shards_of(key) - 1))
        )

    def join_columns(self, *keys: str) -> list[str]:
        """Return the join keys, plus the salt column if there are hot keys."""
        return [*keys, _SHARD] if self.values else list(keys)

    def join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        spread_by: str,
        how: str = "inner",
    ) -> DataFrame:
        """Perform a salted many-to-one join on ``keys``. Only the last key is salted."""
        salted = self.spread(skewed_df, keys[-1], spread_by)
        replicated = self.copy(lookup_df, keys[-1])
        return salted.join(replicated, self.join_columns(*keys), how).drop(_SHARD)

    def _shards_of(self, key: str) -> Column:
        is_hot = col(key).isin(list(self.values)) | (
            col(key).isNull() & lit(None in self.values)
        )
        return when(is_hot, self.shards).otherwise(1)
