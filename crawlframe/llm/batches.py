"""Helpers for processing rows with NumPy in size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Sized so that arrays with one value per character of a slice fit in the CPU cache.
SLICE_SIZE = 256 << 10

Columns = Sequence[pa.Array | np.ndarray | list]


def map_slices(
    df: DataFrame,
    size_cols: str | list[str],
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Apply ``func`` to each partition's slices and build a DataFrame from the columns it yields.

    Each slice holds about ``size`` bytes or elements, measured over ``size_cols``. Rows are never split.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(
            batch_slice
            for batch in batches
            for batch_slice in _iter_slices(batch, size_cols, size)
        ):
            arrays = [
                values if isinstance(values, pa.Array) else pa.array(values, arrow_type)
                for values, arrow_type in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, arrow_schema.names)

    return df.mapInArrow(process_partition, schema)


def append_columns(
    df: DataFrame,
    input_col: str,
    func_factory: Callable[[], Callable[[pa.Array], Columns]],
    new_fields: str,
    size: int = SLICE_SIZE,
) -> DataFrame:
    """Append the columns declared in the DDL string ``new_fields``.

    Each task calls ``func_factory`` to create the function that computes them from ``input_col``.
    """
    new_fields = StructType.fromDDL(new_fields)
    names = df.drop(*new_fields.names).columns
    # Use positional names, since an Arrow stage can't handle column names that are duplicated or need quoting.
    df = df.drop(*new_fields.names).toDF(
        *(name if name == input_col else f"_{idx}" for idx, name in enumerate(names))
    )

    def append_to_slices(slices: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        func = None
        for batch_slice in slices:
            func = func or func_factory()
            yield [*batch_slice.columns, *func(batch_slice[input_col])]

    schema = StructType(df.schema.fields + new_fields.fields)
    return map_slices(df, input_col, append_to_slices, schema, size).toDF(
        *names, *new_fields.names
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert an Arrow text array to UTF-8 bytes, treating nulls as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_strings(texts: pa.Array) -> list[str]:
    """Convert an Arrow text array to strings, treating nulls as empty and replacing invalid UTF-8."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and for each value that differs from the previous one."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def build_list_array(
    list_ids: np.ndarray, num_lists: int, **fields: np.ndarray
) -> pa.ListArray:
    """Build ``num_lists`` lists of structs from ``fields``.

    ``list_ids`` holds the index of the list each struct belongs to and must be sorted in ascending order.
    """
    structs = pa.StructArray.from_arrays(
        [pa.array(values) for values in fields.values()], list(fields)
    )
    return pa.ListArray.from_arrays(
        np.searchsorted(list_ids, np.arange(num_lists + 1)).astype(np.int32), structs
    )


def _iter_slices(
    batch: pa.RecordBatch, size_cols: str | list[str], size: int
) -> Iterator[pa.RecordBatch]:
    row_sizes = np.zeros(len(batch), np.int64)
    for column in batch.select(
        [size_cols] if isinstance(size_cols, str) else size_cols
    ).columns:
        lengths = (
            pc.list_value_length(column)
            if pa.types.is_list(column.type)
            else pc.binary_length(column)
        )
        row_sizes += lengths.fill_null(0).to_numpy()
    starts = np.flatnonzero(is_run_start(lengths_to_offsets(row_sizes)[:-1] // size))
    for start, stop in zip(starts, [*starts[1:], len(batch)]):
        yield batch.slice(start, stop - start)
