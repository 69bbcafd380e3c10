"""Inspect the schema of every file in a Parquet dataset, since Spark's schema inference reads only one footer."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import from_arrow_type

from crawlframe.runtime import collect_bounded
from crawlframe.sources import files
from crawlframe.sources.archives import StagedArchive

MAX_COLUMN_TYPES = 100_000

_CONCURRENT_READS = 8
_COLUMN_STRUCT = pa.struct({"name": pa.string(), "type": pa.string()})
_ALL_FILES = (None, None)


class StoredColumns(NamedTuple):
    """A dataset's total file count, and its file counts by column name and data type."""

    files: int
    types: dict[str, dict[str, int]]


def read_stored_columns(spark: SparkSession, dataset_path: str) -> StoredColumns:
    """Read every footer on the executors and count files by column and type. Partition columns count as strings."""
    storage = StagedArchive(files.qualify_path(spark, dataset_path))

    def list_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = storage.connect()

        def read_file_columns(path: str) -> set[tuple]:
            relative_path = path.removeprefix(storage.base)
            partition_cols = {
                name.partition("=")[0]: "string"
                for name in relative_path.split("/")[:-1]
                if "=" in name
            }
            schema = pq.read_schema(root + relative_path, filesystem=file_system)
            data_cols = {
                field.name: from_arrow_type(field.type).simpleString()
                for field in schema
            }
            return {_ALL_FILES, *(data_cols | partition_cols).items()}

        with ThreadPoolExecutor(_CONCURRENT_READS) as pool:
            for batch in batches:
                columns = chain.from_iterable(
                    pool.map(read_file_columns, batch["path"].to_pylist())
                )
                yield pa.RecordBatch.from_struct_array(
                    pa.array(columns, _COLUMN_STRUCT)
                )

    paths_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(dataset_path)
        .select("path")
    )
    counts_df = (
        paths_df.mapInArrow(list_columns, "name string, type string")
        .groupBy("name", "type")
        .count()
    )
    type_counts = {}
    for name, data_type, count in collect_bounded(
        counts_df, MAX_COLUMN_TYPES, "columns"
    ):
        type_counts.setdefault(name, {})[data_type] = count
    return StoredColumns(type_counts.pop(None, {None: 0})[None], type_counts)
