"""Helpers for building small inputs and comparing results."""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from crawlframe.queries.inputs import TABLE_SCHEMAS
from crawlframe.runtime import create_local_df
from crawlframe.sources.journal import CommitLog


def create_df(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from tuples or dicts, filling missing dict keys with null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return create_local_df(
        spark,
        [
            tuple(map(row.get, schema.names)) if isinstance(row, dict) else row
            for row in rows
        ],
        schema,
    )


def evaluate_expression(
    spark: SparkSession, expression: Callable[[Column], Column], values: Iterable
) -> list:
    """Evaluate a column expression on each input string and return the results."""
    df = create_df(spark, [(value,) for value in values], "value string")
    return [row[0] for row in df.select(expression(df["value"])).collect()]


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a Parquet table from a data directory as a list of dicts."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts."""
    return [row.asDict() for row in df.collect()]


def run_sql(data_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query against the tables in a data directory and return the rows as dicts."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def assert_same_rows(actual: DataFrame, expected: Iterable[dict]) -> None:
    """Assert unordered row equality on the columns of ``actual``, counting duplicates and allowing float rounding."""

    def sort_key(row: tuple) -> tuple:
        return repr([value for value in row if not isinstance(value, float)]), [
            v for v in row if isinstance(v, float)
        ]

    columns = actual.columns
    actual_rows = sorted(map(tuple, actual.collect()), key=sort_key)
    expected_rows = sorted(
        (tuple(row[column] for column in columns) for row in expected), key=sort_key
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        for column, got, want in zip(columns, actual_row, expected_row):
            is_close = (
                isinstance(got, float)
                and want is not None
                and math.isclose(got, want, rel_tol=1e-9, abs_tol=1e-12)
            )
            assert (
                is_close or got == want
            ), f"{column} is {got!r}, not {want!r}, in {actual_row!r}"
    assert len(actual_rows) == len(expected_rows)


def list_data_files(root: Path | str) -> dict[str, int]:
    """Map the relative path of each Parquet file visible to readers of ``root`` to its modification time."""
    files = {path.relative_to(root): path for path in Path(root).rglob("*.parquet")}
    return {
        str(name): path.stat().st_mtime_ns
        for name, path in files.items()
        if not str(name).startswith(("_", "."))
    }


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def override_conf(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    original_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, original_value)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_, **__) -> None:
    """Raise ``SimulatedCrash``. Patch this over the step where the job should fail."""
    raise SimulatedCrash("stopped on purpose")


@contextmanager
def crash_before_commit(**marks) -> Iterator[None]:
    """Crash a job at the first commit matching ``marks``, after the output is written but before it is logged."""
    record = CommitLog.record

    def record_or_crash(log: CommitLog, **changes) -> None:
        (
            stop
            if all(changes.get(key, ...) == value for key, value in marks.items())
            else record
        )(log, **changes)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(CommitLog, "record", record_or_crash)
        yield
