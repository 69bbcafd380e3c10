"""Randomised SVD (Halko, Martinsson and Tropp, 2011) of a tall sparse matrix stored as DataFrame rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from crawlframe.llm.batches import Columns, map_slices
from crawlframe.runtime import coalesce_for_aggregation

_OVERSAMPLING = 8
_ENTRIES_PER_SLICE = 4_096
_ROWS_PER_BLOCK = 256


def right_singular_vectors(
    rows: DataFrame, n_cols: int, rank: int, power_iterations: int = 2, seed: int = 42
) -> np.ndarray:
    """Return up to ``rank`` leading right singular vectors as matrix columns.

    Each row has ``columns`` (indices below ``n_cols``) and ``values``; values at duplicate indices are summed.
    Rows are never shuffled or collected. Each pass multiplies them by a thin basis and collects only the product.
    """
    basis = np.random.default_rng(seed).standard_normal(
        (n_cols, min(rank + _OVERSAMPLING, n_cols))
    )
    for _ in range(power_iterations):
        basis = np.linalg.qr(_gram_product(rows, basis)).Q
    _, eigenvectors = np.linalg.eigh(basis.T @ _gram_product(rows, basis))
    return basis @ eigenvectors[:, ::-1][:, :rank]


def _gram_product(rows: DataFrame, basis: np.ndarray) -> np.ndarray:
    """Compute ``A.T @ A @ basis``. Partial sums are grouped by block to distribute the reduction across tasks."""
    broadcast_basis = rows.sparkSession.sparkContext.broadcast(basis)

    def multiply_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partial_sum = np.zeros_like(broadcast_basis.value)
        for batch in batches:
            active_cols, col_idx = np.unique(
                batch["columns"].flatten().to_numpy(), return_inverse=True
            )
            dense = np.zeros((len(batch), len(active_cols)))
            row_idx = pc.list_parent_indices(batch["columns"]).to_numpy()
            np.add.at(dense, (row_idx, col_idx), batch["values"].flatten().to_numpy())
            partial_sum[active_cols] += dense.T @ (
                dense @ broadcast_basis.value[active_cols]
            )
        for start in range(0, len(partial_sum), _ROWS_PER_BLOCK):
            if (block := partial_sum[start : start + _ROWS_PER_BLOCK]).any():
                yield [[start], [block.ravel()]]

    schema = "first int, block array<double>"
    partial_sums = map_slices(
        coalesce_for_aggregation(rows),
        "columns",
        multiply_partition,
        schema,
        _ENTRIES_PER_SLICE,
    )
    sums = (
        partial_sums.groupBy("first")
        .agg(vector_to_array(Summarizer.sum(array_to_vector("block"))))
        .toArrow()
    )
    broadcast_basis.destroy()

    product = np.zeros_like(basis)
    for start, block in zip(sums[0].to_pylist(), sums[1]):
        product[start : start + _ROWS_PER_BLOCK] = block.values.to_numpy().reshape(
            -1, basis.shape[1]
        )
    return product
