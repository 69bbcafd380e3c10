"""Helpers for starting streaming jobs and backfilling them from a stored table."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from crawlframe.runtime import new_folder, repartition_to_cores
from crawlframe.sources import files
from crawlframe.sources.datasets import write_dataset

_BACKFILL_BATCHES = 3

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class FileStreamSource:
    """The input directory of a streaming job, with its rate limit and trigger settings.

    With an ``interval`` such as ``"1 minute"``, the job keeps polling for new files. Without one, it
    processes the available files and stops, and can be restarted later.
    """

    folder: str
    files_per_batch: int = 1_000
    interval: str | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader limited to ``files_per_batch`` files per trigger."""
        return spark.readStream.option("maxFilesPerTrigger", self.files_per_batch)

    def read_parquet(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read incoming Parquet files as a streaming DataFrame."""
        return self.reader(spark).schema(schema).parquet(self.folder)

    def start(self, writer: DataStreamWriter, output_dir: str) -> StreamingQuery:
        """Start the query, storing its checkpoint in the output directory so the two stay in sync."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{output_dir}/_checkpoint")
            .trigger(**trigger)
            .start()
        )


@contextmanager
def use_rocksdb_state_store(spark: SparkSession, partitions: int) -> Iterator[None]:
    """Use the RocksDB state store and the given partition count for streams started in this context.

    A stream reads both settings from the session on its first start and keeps them across restarts.
    A state store provider already configured on the session is not overridden.
    """
    overrides = {
        _STATE_STORE: spark.conf.get(_STATE_STORE, None) or _ROCKSDB,
        "spark.sql.shuffle.partitions": partitions,
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def backfill(
    df: DataFrame,
    start_query: Callable[[FileStreamSource], StreamingQuery],
    write: Callable[[DataFrame, str], None] = write_dataset,
) -> None:
    """Replay every row of a stored table through a streaming job, as input files split over two runs.

    The second run resumes from the first run's checkpoint and processes the remaining third of the files.
    """
    spark = df.sparkSession
    staging_dir = new_folder(spark, "backfill")
    write(repartition_to_cores(df), f"{staging_dir}/outbox")
    if len(files.list_names(spark, f"{staging_dir}/outbox")) < _BACKFILL_BATCHES:
        write(df.repartition(_BACKFILL_BATCHES), f"{staging_dir}/outbox")
    filenames = files.list_names(spark, f"{staging_dir}/outbox")
    split_index = len(filenames) - min(
        math.ceil(len(filenames) / _BACKFILL_BATCHES), len(filenames) - 1
    )
    source = FileStreamSource(
        f"{staging_dir}/inbox", math.ceil(split_index / (_BACKFILL_BATCHES - 1))
    )
    for run_files in (filenames[:split_index], filenames[split_index:]):
        for filename in run_files:
            files.move(
                spark, f"{staging_dir}/outbox/{filename}", f"{source.folder}/{filename}"
            )
        start_query(source).awaitTermination()
    files.remove_on_exit(spark, staging_dir)
