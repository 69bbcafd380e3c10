"""A keyed merge-on-read Parquet table that applies each batch of changes exactly once."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from crawlframe.sources import files
from crawlframe.sources.datasets import write_dataset
from crawlframe.sources.journal import CommitLog


class MergeOnReadTable:
    """A table stored as one base part plus subsequent delta parts, all tracked in a commit log.

    ``combine`` aggregates to one row per key and must give the same result regardless of batching,
    as sum, min and max do. A merge normally writes only a delta. It compacts into a new base once the
    deltas reach the size of the current base or the part count reaches ``max_parts``, so the cost of a small
    batch does not grow with the table. Parts are immutable, and an interrupted merge is invisible to readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_dir: str,
        combine: Callable[[DataFrame], DataFrame],
        max_parts: int = 64,
    ):
        self._spark = spark
        self._folder = table_dir
        self._combine = combine
        self._max_parts = max_parts
        self._journal = CommitLog(spark, f"{table_dir}/_journal")

    @property
    def progress(self) -> dict:
        """The progress metadata committed by the latest merge."""
        return self._journal.latest.get("progress", {})

    def read(self) -> DataFrame:
        """Return the current snapshot, with one row per key."""
        if not self._parts:
            raise FileNotFoundError(f"nothing has been merged into {self._folder}")
        return (
            self._stored() if len(self._parts) == 1 else self._combine(self._stored())
        )

    def merge(self, changes_df: DataFrame, **progress) -> None:
        """Merge ``changes_df`` into the table and save ``progress`` in one atomic commit."""
        parts = self._parts
        sizes = list(self._parts.values())
        if parts and (len(parts) >= self._max_parts or sum(sizes[1:]) >= sizes[0]):
            changes_df = changes_df.unionByName(
                self._stored().select(changes_df.columns)
            )
            parts = {}
        combined_df = self._combine(changes_df)
        part_name = f"part-{self._journal.notes + 1:010d}"
        write_dataset(combined_df, f"{self._folder}/{part_name}")
        size = files.total_bytes(self._spark, f"{self._folder}/{part_name}")
        self._journal.record(
            parts=parts | {part_name: size},
            schema=combined_df.schema.json(),
            progress=progress,
        )

    def stale_parts(self) -> list[str]:
        """Return the part directories superseded by compaction, for a retention job to delete."""
        base_part = min(self._parts, default="")
        names = files.list_names(self._spark, self._folder)
        return [
            f"{self._folder}/{name}"
            for name in names
            if name.startswith("part-") and name < base_part
        ]

    @property
    def _parts(self) -> dict[str, int]:
        return self._journal.latest.get("parts", {})

    def _stored(self) -> DataFrame:
        schema = StructType.fromJson(json.loads(self._journal.latest["schema"]))
        return self._spark.read.schema(schema).parquet(
            *(f"{self._folder}/{name}" for name in self._parts)
        )
