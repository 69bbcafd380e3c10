"""Compute the evidence lower bound (ELBO) on a corpus's log-likelihood (Hoffman et al., 2010).

The result matches ``LDAModel.logLikelihood``. That method takes tens of milliseconds per document with a
50,000-term vocabulary, so here each task processes whole blocks of documents with NumPy.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import LocalLDAModel
from pyspark.sql import DataFrame

from crawlframe.functions.expressions import sum_or_zero
from crawlframe.operators.features import vector_indices, vector_values
from crawlframe.operators.topic_inference import (
    MAX_UPDATES,
    SETTLED_CHANGE,
    TINY,
    dirichlet_expectation,
)

_TERMS_PER_BLOCK = 16_384

# Stirling's series for log-gamma is accurate to about 1e-9 for arguments at or above this value.
_SERIES_START = 6


def log_likelihood(lda: LocalLDAModel, vectors: DataFrame) -> float:
    """Return the ELBO of the ``features`` column, assuming MLlib's default topic prior of 1/k."""
    topics = lda.topicsMatrix().toArray().T
    prior = lda.estimatedDocConcentration().toArray()
    broadcast_weights = vectors.sparkSession.sparkContext.broadcast(
        np.exp(dirichlet_expectation(topics)).T.copy()
    )

    def compute_partial_bounds(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = [
                _documents_elbo(broadcast_weights.value[terms], counts, prior)
                for terms, counts in _padded_blocks(batch)
            ]
            yield pa.record_batch({"bound": pa.array(bounds, pa.float64())})

    documents = vectors.select(
        vector_indices("features").alias("terms"),
        vector_values("features").alias("counts"),
    )
    (documents_bound,) = (
        documents.mapInArrow(compute_partial_bounds, "bound double")
        .agg(sum_or_zero("bound"))
        .first()
    )
    broadcast_weights.destroy()
    return documents_bound - _dirichlet_kl_divergence(
        topics, np.full(topics.shape[1], 1 / len(topics))
    )


def _padded_blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield term and count matrices for blocks of similar-length documents, padded with zero counts."""
    terms, counts = (batch[name].flatten().to_numpy() for name in ("terms", "counts"))
    lengths = batch["terms"].value_lengths().to_numpy()
    offsets = np.cumsum(lengths) - lengths
    pending = np.argsort(-lengths)[: np.count_nonzero(lengths)]
    while len(pending):
        columns = np.arange(lengths[pending[0]])
        block, pending = np.split(pending, [max(_TERMS_PER_BLOCK // len(columns), 1)])
        is_term = columns < lengths[block, None]
        positions = np.where(is_term, offsets[block, None] + columns, 0)
        yield terms[positions], counts[positions] * is_term


def _documents_elbo(
    weights: np.ndarray, counts: np.ndarray, prior: np.ndarray
) -> float:
    """Infer each document's mixture from its per-topic term ``weights`` and return the sum of the document ELBOs."""
    posterior = np.ones((len(counts), len(prior)))
    active_docs = np.arange(len(counts))
    active_weights = weights
    active_counts = counts
    for _ in range(MAX_UPDATES):
        mixture = np.exp(dirichlet_expectation(posterior[active_docs]))
        scaled_counts = active_counts / _term_likelihoods(active_weights, mixture)
        updated = prior + mixture * (scaled_counts[:, None, :] @ active_weights)[:, 0]
        is_active = (
            np.abs(updated - posterior[active_docs]).mean(axis=1) > SETTLED_CHANGE
        )
        posterior[active_docs] = updated
        if not is_active.any():
            break
        if is_active.mean() < 0.5:
            active_docs = active_docs[is_active]
            active_weights = active_weights[is_active]
            active_counts = active_counts[is_active]
    else:
        raise ArithmeticError(
            f"a document's mixture has not settled after {MAX_UPDATES:,} updates"
        )
    term_log_likelihoods = counts * np.log(
        _term_likelihoods(weights, np.exp(dirichlet_expectation(posterior)))
    )
    return float(term_log_likelihoods.sum()) - _dirichlet_kl_divergence(
        posterior, prior
    )


def _term_likelihoods(weights: np.ndarray, mixture: np.ndarray) -> np.ndarray:
    return (weights @ mixture[:, :, None])[:, :, 0] + TINY


def _dirichlet_kl_divergence(posteriors: np.ndarray, prior: np.ndarray) -> float:
    """Sum the Kullback-Leibler divergences of Dirichlet posteriors, one per row, from their prior."""

    def log_normaliser(concentration: np.ndarray) -> np.ndarray:
        return _log_gamma(concentration).sum(axis=-1) - _log_gamma(
            concentration.sum(axis=-1)
        )

    expectation_term = ((posteriors - prior) * dirichlet_expectation(posteriors)).sum(
        axis=1
    )
    return float(
        (expectation_term + log_normaliser(prior) - log_normaliser(posteriors)).sum()
    )


def _log_gamma(x: np.ndarray) -> np.ndarray:
    z = x + _SERIES_START
    r = 1 / (z * z)
    series = (
        (z - 0.5) * np.log(z)
        - z
        + 0.5 * np.log(2 * np.pi)
        + (1 / 12 - r * (1 / 360 - r / 1260)) / z
    )
    return series - sum(np.log(x + step) for step in range(_SERIES_START))
