"""Fit latent Dirichlet allocation (LDA) with online variational Bayes (Hoffman et al., 2010).

Produces the same model as ``LDA.fit``, using the same random draws. MLlib runs inference one document at a time and
repeats it each time a document is sampled. Here each task deduplicates its sample and infers whole blocks with NumPy.
"""

import math
from collections.abc import Collection, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, monotonically_increasing_id

from crawlframe.operators.features import vector_indices, vector_values
from crawlframe.operators.topic_inference import (
    exp_digamma,
    dirichlet_expectation,
    infer,
)

_START_SHAPE = 100.0

# Tasks emit partial sums in blocks. If there are too many cells to collect to the driver, executors reduce them first.
_SUMS = "first int, cells binary"
_CELLS_PER_SUM = 1 << 15
_MAX_GATHERED_CELLS = 1 << 22


@contextmanager
def cached_documents(vectors: DataFrame) -> Iterator[DataFrame]:
    """Cache ``features`` in the format that ``fit_online`` reads on every iteration, and unpersist on exit."""
    terms = vector_indices("features").alias("terms")
    counts = vector_values("features").alias("counts")
    documents = vectors.select(
        monotonically_increasing_id().alias("document"), terms, counts
    ).persist()
    try:
        yield documents
    finally:
        documents.unpersist()


def fit_online(
    settings: LDA,
    documents: DataFrame,
    num_docs: int,
    vocabulary_size: int,
    iterations: Collection[int],
) -> dict[int, LocalLDAModel]:
    """Train once on ``num_docs`` documents and return a model snapshot for each iteration count in ``iterations``.

    Both priors are initialised to 1/k, and the document-topic prior is optimised during training.
    """
    spark = documents.sparkSession
    k = settings.getK()
    subsampling_rate = settings.getSubsamplingRate()
    # Transfer the params to the JVM so that MLlib rejects out-of-range values.
    settings.copy({settings.maxIter: min(iterations)})._transfer_params_to_java()
    rng = spark._jvm.java.util.Random(settings.getSeed())
    num_partitions = documents.rdd.getNumPartitions()
    (topics,) = _random_init_matrices(spark, [rng.nextLong()], k, vocabulary_size)
    prior = np.full(k, 1 / k)
    num_updates = 0
    sample_seed = rng.nextLong()
    models = {}

    for iteration in range(max(iterations)):
        if iteration in iterations:
            models[iteration] = _build_lda_model(
                spark, settings, iteration, topics, prior
            )
        init_seed = rng.nextLong()
        initial_posteriors = np.vstack(
            _random_init_matrices(
                spark, range(init_seed, init_seed + num_partitions), 1, k
            )
        )
        batch = documents.sample(True, subsampling_rate, sample_seed)
        term_counts, log_mixture_sum, num_sampled, num_nonempty = _expectations(
            batch, topics, prior, initial_posteriors
        )
        if not num_sampled:
            sample_seed = init_seed
            continue
        num_updates = num_updates + 1
        sample_seed = rng.nextLong()
        if num_nonempty:
            step_size = (
                settings.getLearningOffset() + num_updates
            ) ** -settings.getLearningDecay()
            topics = (1 - step_size) * topics + step_size * (
                term_counts * (num_docs / math.ceil(subsampling_rate * num_docs))
                + 1 / k
            )
            prior = _update_prior(prior, log_mixture_sum / num_nonempty, step_size)
    return models | {
        max(iterations): _build_lda_model(
            spark, settings, max(iterations), topics, prior
        )
    }


def infer_topic_distribution(spark: SparkSession, lda: LocalLDAModel) -> Column:
    """Return the topic distribution of ``features``, matching ``lda.transform`` but using blockwise inference."""
    topics = lda.topicsMatrix().toArray().T
    prior = lda.estimatedDocConcentration().toArray()
    ((initial_posterior,),) = _random_init_matrices(
        spark, [lda._java_obj.oldLocalModel().seed()], 1, len(prior)
    )
    broadcast_weights = spark.sparkContext.broadcast(_term_weights(topics))

    @arrow_udf("array<double>")
    def infer_mixtures(terms: pa.Array, counts: pa.Array) -> pa.Array:
        values = counts.flatten().to_numpy()
        doc_indices = counts.value_parent_indices().to_numpy()
        is_nonzero = values != 0
        lengths = np.bincount(doc_indices[is_nonzero], minlength=len(counts))
        mixtures = np.zeros((len(counts), len(prior)))
        nonempty_docs = (
            terms.flatten().to_numpy().astype(np.intp)[is_nonzero],
            values[is_nonzero],
            lengths[lengths > 0],
        )
        posteriors, _ = infer(
            broadcast_weights.value, *nonempty_docs, prior, initial_posterior
        )
        mixtures[lengths > 0] = posteriors / posteriors.sum(axis=1, keepdims=True)
        return pa.ListArray.from_arrays(
            np.arange(0, mixtures.size + 1, len(prior), np.int32), mixtures.ravel()
        )

    return array_to_vector(
        infer_mixtures(vector_indices("features"), vector_values("features"))
    )


def _term_weights(topics: np.ndarray) -> np.ndarray:
    return np.stack([np.exp(dirichlet_expectation(row)) for row in topics], axis=1)


def _expectations(
    batch: DataFrame, topics: np.ndarray, prior: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float, float]:
    """Run the E-step on a mini-batch.

    Returns the term counts per topic, the summed expected log mixtures, and the total and non-empty document counts.
    """
    k, vocabulary_size = topics.shape
    num_cells = topics.size + k + 2
    broadcast_weights = batch.sparkSession.sparkContext.broadcast(_term_weights(topics))

    def compute_partial_sums(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        initial_posterior = starts[TaskContext.get().partitionId()]
        sums = np.zeros(num_cells)
        term_stats, log_mixture_sum, doc_counts = np.split(
            sums, [k * vocabulary_size, num_cells - 2]
        )
        for records in record_batches:
            _, unique_indices, sample_counts = np.unique(
                records["document"].to_numpy(), return_index=True, return_counts=True
            )
            records = records.take(unique_indices)
            terms = records["terms"].flatten().to_numpy().astype(np.intp)
            counts = records["counts"].flatten().to_numpy()
            lengths = records["terms"].value_lengths().to_numpy()
            doc_weights = sample_counts * np.logical_or.reduceat(
                counts != 0, np.cumsum(lengths) - lengths
            )
            posteriors, scaled_counts = infer(
                broadcast_weights.value,
                terms,
                counts,
                lengths,
                prior,
                initial_posterior,
            )
            for row, topic_weights in zip(
                term_stats.reshape(k, vocabulary_size),
                exp_digamma(posteriors).T * doc_weights,
            ):
                row += np.bincount(
                    terms,
                    topic_weights.repeat(lengths) * scaled_counts,
                    vocabulary_size,
                )
            log_mixture_sum += doc_weights @ dirichlet_expectation(posteriors)
            doc_counts += sample_counts.sum(), doc_weights.sum()
        for offset in range(0, num_cells, _CELLS_PER_SUM):
            if (block := sums[offset : offset + _CELLS_PER_SUM]).any():
                yield _partial_sum_batch(offset, block)

    blocks = batch.mapInArrow(compute_partial_sums, _SUMS)
    if len(starts) * num_cells > _MAX_GATHERED_CELLS:
        blocks = blocks.groupBy("first").applyInArrow(_sum_blocks, _SUMS)
    total = np.zeros(num_cells)
    for offset, block in blocks.collect():
        total[offset : offset + _CELLS_PER_SUM] += np.frombuffer(block)
    term_counts = (
        total[: k * vocabulary_size].reshape(k, vocabulary_size)
        * broadcast_weights.value.T
    )
    broadcast_weights.destroy()
    return term_counts, total[k * vocabulary_size : -2], *total[-2:]


def _partial_sum_batch(first: int, cells: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"first": pa.array([first], pa.int32()), "cells": [cells.tobytes()]}
    )


def _sum_blocks(blocks: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(cells.as_py()) for cells in blocks["cells"])
    return pa.Table.from_batches(
        [_partial_sum_batch(blocks["first"][0].as_py(), total)]
    )


def _update_prior(
    prior: np.ndarray, mean_log_mixture: np.ndarray, step_size: float
) -> np.ndarray:
    """Take a Newton step towards the maximum-likelihood document-topic prior (Huang, 2005), if it stays positive."""
    gradient = mean_log_mixture - dirichlet_expectation(prior)
    hessian_diag = -_trigamma(prior)
    offset = (gradient / hessian_diag).sum() / (
        1 / _trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    updated_prior = prior - step_size * (gradient - offset) / hessian_diag
    return updated_prior if (updated_prior > 0).all() else prior


def _trigamma(x: np.ndarray) -> np.ndarray:
    z = x + 12
    r = 1 / (z * z)
    series = (1 + 0.5 / z + r * (1 / 6 - r * (1 / 30 - r * (1 / 42 - r / 30)))) / z
    return series + sum(1 / (x + step) ** 2 for step in range(12))


def _random_init_matrices(
    spark: SparkSession, seeds: Collection[int], rows: int, columns: int
) -> list[np.ndarray]:
    """Sample one matrix of gamma-distributed values near 1 per seed, with the RNG that MLlib uses to initialise LDA."""
    distributions, twister = (
        spark._jvm.breeze.stats.distributions,
        spark._jvm.org.apache.commons.math3.random,
    )
    gamma, basis, twister = (
        distributions.Gamma,
        distributions.RandBasis,
        twister.MersenneTwister,
    )
    samplers = (
        gamma(_START_SHAPE, 1 / _START_SHAPE, basis(twister(_long_seed(spark, seed))))
        for seed in seeds
    )
    return [
        np.stack(
            [
                np.fromstring(sampler.sample(columns).mkString(" "), sep=" ")
                for _ in range(rows)
            ]
        )
        for sampler in samplers
    ]


def _long_seed(spark: SparkSession, seed: int) -> object:
    """Encode ``seed`` so that it initialises the RNG as a Java ``long`` would.

    Py4J passes small values as ``int``, which seeds the RNG differently, so these are split into two 32-bit halves.
    """
    if not -(2**31) <= seed < 2**31:
        return seed
    seed_array = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    seed_array[0], seed_array[1] = seed >> 32, seed
    return seed_array


def _build_lda_model(
    spark: SparkSession,
    settings: LDA,
    iterations: int,
    topics: np.ndarray,
    prior: np.ndarray,
) -> LocalLDAModel:
    """Build an MLlib model from fitted weights through the JVM, as PySpark has no constructor for this."""
    (k, vocabulary_size), spark_package = topics.shape, spark._jvm.org.apache.spark
    model_args = (
        DenseMatrix(vocabulary_size, k, topics.ravel()),
        DenseVector(prior),
        1 / k,
        _START_SHAPE,
    )
    java_model = callJavaFunc(
        spark.sparkContext, spark_package.mllib.clustering.LocalLDAModel, *model_args
    )
    model = LocalLDAModel(
        spark_package.ml.clustering.LocalLDAModel(
            settings.uid, vocabulary_size, java_model, spark._jsparkSession
        )
    )
    settings._copyValues(
        model, {settings.maxIter: iterations}
    )._transfer_params_to_java()
    return model
