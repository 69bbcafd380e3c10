"""Session utilities for operators: shared storage, checkpointing and bounded collects to the driver."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlframe.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_PARTIAL_RESULTS_PER_CORE = 4
_CHEAP_SHUFFLE_BYTES = 32 << 20
_LARGE_ROW_GROUP_BYTES = 512 << 20
_CONCURRENT_JOBS = 4

_MATERIALIZED_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_INTERMEDIATES: ContextVar[list[DataFrame]] = ContextVar("intermediates")


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    A single-machine session without the setting gets a temporary folder until it ends. A cluster must name one.
    """
    sc = spark.sparkContext
    directory = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not directory:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        directory = tempfile.mkdtemp(prefix="crawlframe-")
        files.remove_on_exit(spark, directory)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(directory)
    return directory.rstrip("/")


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex[:16]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table, deleted on application exit, and read it back.

    A checkpoint inherits the size estimate of its plan, which repeated self-joins inflate without bound.
    A Parquet table gives Spark an accurate size for join planning and supports column pruning. Upstream shuffle
    files are cleaned up as soon as the write completes.
    """
    spark = df.sparkSession
    path = new_folder(spark, "table")
    with _shuffle_cleanup(spark):
        df.write.parquet(path)
    files.remove_on_exit(spark, path)
    materialized_df = spark.read.schema(df.schema).parquet(path)
    _MATERIALIZED_TABLES[materialized_df] = path
    _INTERMEDIATES.get([]).append(materialized_df)
    return materialized_df


def release(*dfs: DataFrame) -> None:
    """Delete the files backing ``materialize`` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _MATERIALIZED_TABLES.pop(df, None):
            files.remove_now(df.sparkSession, path)


def replace_materialized(previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
    """Materialize the next iteration's DataFrame, then release the previous one it was derived from."""
    materialized_df = materialize(next_df)
    release(previous_df)
    return materialized_df


def materialized(compute: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a function to ``materialize`` its result and then ``release`` its intermediate tables."""

    @wraps(compute)
    def wrapper(*args, **kwargs) -> DataFrame:
        token = _INTERMEDIATES.set(intermediates := [])
        try:
            df = compute(*args, **kwargs)
        finally:
            _INTERMEDIATES.reset(token)
        materialized_df = materialize(df)
        release(*intermediates)
        return materialized_df

    return wrapper


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files, which otherwise remain until the next garbage collection.

    The setting is session-wide, so this is a no-op if it is already configured or when called off the main thread.
    """
    is_worker_thread = threading.current_thread() is not threading.main_thread()
    if is_worker_thread or spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"expected at most {limit:,} {description}")
    return rows


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows via Arrow, so that reading it needs no Python worker."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_to_cores(df: DataFrame) -> DataFrame:
    """Repartition a file scan across all cores before expensive per-row work, if most would otherwise be idle.

    This happens when the input is a few files with few or skewed row groups. Other plans are returned unchanged.
    """
    if df.isStreaming:
        return df
    plan = df._jdf.queryExecution().analyzed()
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    if plan.nodeName() != "LogicalRelation":
        return df

    num_cores = df.sparkSession.sparkContext.defaultParallelism
    source_bytes = plan.relation().sizeInBytes()
    if (
        source_bytes > num_cores * _LARGE_ROW_GROUP_BYTES
        or not 0 < len(df.inputFiles()) <= num_cores // 2
    ):
        return df
    if source_bytes > _CHEAP_SHUFFLE_BYTES:
        partition_counts_df = (
            df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        if partition_counts_df.agg(
            F.max("count") * num_cores < 2 * F.sum("count")
        ).first()[0]:
            return df
    return df.repartition(num_cores)


def task_count(spark: SparkSession, num_rows: int, rows_per_task: int) -> int:
    """Return a task count large enough for ``num_rows``, as a multiple of the core count."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * (num_rows // (num_cores * rows_per_task) + 1)


def coalesce_for_aggregation(df: DataFrame) -> DataFrame:
    """Coalesce a large input before an aggregation that produces large partial results.

    A single task merges all partial results for a group, so their count should scale with cluster size, not data size.
    """
    spark = df.sparkSession
    parallelism = max(spark.sparkContext.defaultParallelism, shuffle_partitions(spark))
    return df.coalesce(_PARTIAL_RESULTS_PER_CORE * parallelism)


def map_concurrently(spark: SparkSession, job: Callable, items: Iterable) -> list:
    """Run independent Spark jobs concurrently so that straggler tasks don't leave the cluster idle."""
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]
