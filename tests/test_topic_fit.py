"""Blockwise LDA fitting produces the same model as MLlib."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.linalg import SparseVector

from crawlframe.operators import topic_fit, topic_inference, topics
from crawlframe.operators.topics import Corpus, TopicModel

VOCAB_SIZE = 90


def generate_topic_vectors(count: int) -> list[SparseVector]:
    rng = random.Random(count)
    documents = (
        [n % 3 * 25 + rng.randrange(40) for _ in range(rng.randrange(80))]
        for n in range(count)
    )
    return [SparseVector(VOCAB_SIZE, dict(Counter(term_ids))) for term_ids in documents]


def create_features_df(spark, vectors: list[SparseVector]):
    return (
        spark.createDataFrame(list(enumerate(vectors)), ["number", "features"])
        .coalesce(1)
        .localCheckpoint()
    )


def parameters(model: TopicModel) -> np.ndarray:
    return np.append(
        model.lda.topicsMatrix().toArray(), model.lda.estimatedDocConcentration()
    )


def fit_mllib_lda(
    spark, corpus: Corpus, k: int, max_iter: int, subsampling_rate: float
) -> TopicModel:
    lda = LDA(
        k=k,
        maxIter=max_iter,
        seed=42,
        subsamplingRate=subsampling_rate,
        learningOffset=topics.LEARNING_OFFSET,
    )
    return TopicModel(spark, k, lda.fit(corpus.training_vectors))


def test_blockwise_fit_matches_mllib_on_large_corpus(spark, monkeypatch, tmp_path):
    features_df = create_features_df(
        spark, generate_topic_vectors(2_100) + generate_topic_vectors(5) * 20
    )
    corpus = Corpus(features_df, 3)
    expected = fit_mllib_lda(spark, corpus, 4, 3, 1.0)
    monkeypatch.setattr(LDA, "fit", None)
    corpus.fit(4, 3, 42).save(str(tmp_path))
    actual = TopicModel.load(spark, str(tmp_path))
    assert parameters(actual) == pytest.approx(parameters(expected), rel=1e-6)
    mixtures = [
        [row[-1] for row in model.lda.transform(features_df).take(20)]
        for model in (actual, expected)
    ]
    assert np.array(mixtures[0]) == pytest.approx(np.array(mixtures[1]), abs=1e-6)


def test_fit_matches_mllib_with_empty_minibatches_and_zero_weight_documents(
    spark, monkeypatch
):
    monkeypatch.setattr(topics, "_MIN_BLOCKWISE_DOCUMENTS", 0)
    monkeypatch.setattr(topic_fit, "_MAX_GATHERED_CELLS", 0)
    monkeypatch.setattr(topic_fit, "_CELLS_PER_SUM", 100)
    vectors = [
        SparseVector(VOCAB_SIZE, weights)
        for weights in ({1: 0.4, 7: 2.5}, {3: 0.0}, {})
    ]
    corpus = Corpus(create_features_df(spark, vectors), 3)
    expected = fit_mllib_lda(spark, corpus, 3, 8, 0.5)
    assert parameters(corpus.fit(3, 8, 42, 0.5)) == pytest.approx(
        parameters(expected), rel=1e-6
    )


def test_diagnostics_reuse_iterations_across_fits_with_same_topic_count(
    spark, monkeypatch
):
    corpus = Corpus(create_features_df(spark, generate_topic_vectors(60)), 2)
    settings = [(3, 1), (3, 2), (2, 1)]
    expected = corpus.diagnostics(settings).collect()
    e_step_calls = []
    original_expectations = topic_fit._expectations
    monkeypatch.setattr(topics, "_MIN_BLOCKWISE_DOCUMENTS", 0)
    monkeypatch.setattr(
        topic_fit,
        "_expectations",
        lambda *args: e_step_calls.append(1) or original_expectations(*args),
    )
    assert np.array(corpus.diagnostics(settings).collect()) == pytest.approx(
        np.array(expected), rel=1e-6
    )
    assert len(e_step_calls) == 3


def infer_reference_posterior(
    weights: np.ndarray, counts: np.ndarray, prior: np.ndarray, posterior: np.ndarray
) -> tuple:
    """Return one document's converged posterior and iteration count, updating all topics in every iteration."""
    for iteration in range(1, 10_000):
        mixture = topic_inference.exp_digamma(posterior)
        previous_posterior = posterior
        posterior = prior + mixture * (counts / (weights @ mixture) @ weights)
        if (
            np.abs(posterior - previous_posterior).mean()
            <= topic_inference.SETTLED_CHANGE
        ):
            return posterior, iteration


def test_pruning_negligible_topics_saves_updates_without_changing_posteriors(
    monkeypatch,
):
    rng = np.random.default_rng(1)
    k = 50
    lengths = np.arange(100) % 30 + 40
    weights = rng.gamma(100, 0.01, (VOCAB_SIZE, k))
    prior = np.full(k, 1 / k)
    initial_posterior = rng.gamma(100, 0.01, k)
    documents = [
        (rng.permutation(VOCAB_SIZE)[:length], rng.integers(1, 4, length) * 1.0)
        for length in lengths
    ]
    expected, iterations = zip(
        *(
            infer_reference_posterior(
                weights[term_ids], counts, prior, initial_posterior
            )
            for term_ids, counts in documents
        )
    )
    input_sizes = []
    original_exp_digamma = topic_inference.exp_digamma
    monkeypatch.setattr(
        topic_inference,
        "exp_digamma",
        lambda x: input_sizes.append(x.size) or original_exp_digamma(x),
    )
    actual, _ = topic_inference.infer(
        weights,
        *map(np.concatenate, zip(*documents)),
        lengths,
        prior,
        initial_posterior,
    )
    assert actual == pytest.approx(np.array(expected), rel=1e-8)
    assert sum(input_sizes) < k * sum(iterations) / 2


def test_prematurely_pruned_topic_is_restored(monkeypatch):
    monkeypatch.setattr(topic_inference, "_FADED_SHARE", 1e9)
    rng = np.random.default_rng(2)
    prior = np.full(20, 0.05)
    counts = np.full(VOCAB_SIZE, 3.0)
    weights = rng.gamma(0.3, 1, (VOCAB_SIZE, 20))
    initial_posterior = np.ones(20)
    expected, iterations = infer_reference_posterior(
        weights, counts, prior, initial_posterior
    )
    (actual,), _ = topic_inference.infer(
        weights,
        np.arange(VOCAB_SIZE),
        counts,
        np.array([VOCAB_SIZE]),
        prior,
        initial_posterior,
    )
    assert iterations > 10 and actual == pytest.approx(expected, rel=1e-8)


def test_blockwise_inference_matches_mllib_on_large_corpus(
    spark, monkeypatch, tmp_path
):
    features_df = create_features_df(
        spark,
        [
            *generate_topic_vectors(2_100),
            SparseVector(VOCAB_SIZE, {3: 0.0}),
            SparseVector(VOCAB_SIZE, {3: 0.0, 5: 0.7}),
        ],
    )
    fitted_model = Corpus(
        create_features_df(spark, generate_topic_vectors(100)), 2
    ).fit(20, 2)
    fitted_model.save(str(tmp_path))
    expected = np.array(
        [
            row[-1]
            for row in fitted_model.lda.transform(features_df)
            .orderBy("number")
            .collect()
        ]
    )
    monkeypatch.setattr(LocalLDAModel, "transform", None)
    for model in fitted_model, TopicModel.load(spark, str(tmp_path)):
        actual = np.array(
            [
                row.topicDistribution
                for row in sorted(model.mixtures(features_df).collect())
            ]
        )
        np.testing.assert_allclose(actual, expected, rtol=1e-6)
