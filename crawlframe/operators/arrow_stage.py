"""The single entry point for processing rows in Python, using Arrow batches with a bounded output size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 8 << 20

SizedRow = tuple[int, tuple]
"""The approximate size in bytes of a row's new values, paired with those values."""


def add_columns(
    df: DataFrame,
    input_cols: Sequence[str],
    added_schema: StructType,
    compute: Callable[[Iterable[tuple]], Iterable[SizedRow]],
    drop: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> DataFrame:
    """Append the columns in ``added_schema``, whose values ``compute`` yields row by row from ``input_cols``.

    A batch of small pointers can expand to gigabytes of pages, so the output is split into batches by size.
    ``sort_by`` sorts each input batch first, which unlike Spark's sort also works on streaming DataFrames.
    """
    retained_fields = [
        field for field in df.schema if field.name not in (*drop, *added_schema.names)
    ]
    output_schema = StructType(retained_fields + added_schema.fields)
    retained_cols = [field.name for field in retained_fields]
    output_cols = output_schema.names
    added_types = to_arrow_schema(added_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch, offset = (
                batch.sort_by([(name, "ascending") for name in sort_by])
                if sort_by
                else batch
            ), 0
            for chunk in _chunk_by_size(
                compute(zip(*(batch[name].to_pylist() for name in input_cols)))
            ):
                retained_arrays = (
                    batch.select(retained_cols).slice(offset, len(chunk)).columns
                )
                added_arrays = [
                    pa.array(values, arrow_type)
                    for values, arrow_type in zip(zip(*chunk), added_types)
                ]
                yield pa.RecordBatch.from_arrays(
                    retained_arrays + added_arrays, output_cols
                )
                offset += len(chunk)

    return df.mapInArrow(process_batches, output_schema)


def _chunk_by_size(sized_rows: Iterable[SizedRow]) -> Iterator[list[tuple]]:
    chunk, chunk_bytes = [], 0
    for row_bytes, values in sized_rows:
        chunk.append(values)
        chunk_bytes += row_bytes
        if chunk_bytes >= BATCH_BYTES:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk
