"""Topic models: online latent Dirichlet allocation (Hoffman et al., 2010) over term vectors."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_repeat,
    coalesce,
    count,
    count_if,
    lit,
    size,
    unwrap_udt,
    when,
    xxhash64,
)

from crawlframe import schemas
from crawlframe.functions.expressions import array_argmax, sum_or_zero
from crawlframe.operators.features import token_count, vector_size, vector_values
from crawlframe.operators.sampling import COPY, DEFAULT_SEED, number_duplicates
from crawlframe.operators.topic_fit import (
    cached_documents,
    fit_online,
    infer_topic_distribution,
)
from crawlframe.operators.topic_likelihood import log_likelihood
from crawlframe.runtime import create_local_df, map_concurrently, task_count
from crawlframe.schemas import BOOLEAN, DOUBLE, INT, LONG
from crawlframe.sources.datasets import read_dataset, write_dataset

TOP_TERMS = 10

# Fraction of the corpus sampled, with replacement, in each iteration. After 20 iterations at a rate of 1.0, the
# probability that a given document was never sampled is about 2e-9.
SUBSAMPLING_RATE = 1.0

# MLlib's default of 1024 is meant for thousands of iterations. After 20, the random initialisation would
# still account for over half of each topic.
LEARNING_OFFSET = 8.0

# Caps the dense topic-term matrix at 160 MB, since it is broadcast and every task returns one in every iteration.
MAX_MODEL_CELLS = 20_000_000

_INFERRED_PER_TASK = 200_000

# Below this size, the per-iteration overhead of Python tasks outweighs the speedup. Both paths give the same model.
_MIN_BLOCKWISE_DOCUMENTS = 2_000

_HEADER = schemas.struct(k=INT, fitted=BOOLEAN)
_DIAGNOSTICS = schemas.struct(
    k=INT,
    max_iter=INT,
    documents=LONG,
    vocabulary_size=INT,
    tokens=LONG,
    log_likelihood=DOUBLE,
    log_perplexity=DOUBLE,
)


@dataclass(frozen=True)
class TopicModel:
    """A fitted model with ``k`` topics. If the corpus had no terms, ``lda`` is None and the model is empty."""

    spark: SparkSession
    k: int
    lda: LocalLDAModel | None

    def mixtures(self, vectors: DataFrame) -> DataFrame:
        """Add ``topicDistribution``, which sums to 1, or is all zero for a document without terms.

        Inference costs far more than shuffling a vector, so the input is repartitioned by row count, not byte size.
        """
        if self.lda is None:
            return vectors.withColumn(
                "topicDistribution", array_to_vector(array_repeat(lit(0.0), self.k))
            )
        num_docs = vectors.count()
        repartitioned = vectors.repartition(
            task_count(self.spark, num_docs, _INFERRED_PER_TASK)
        )
        if num_docs < _MIN_BLOCKWISE_DOCUMENTS:
            return self.lda.transform(repartitioned)
        return repartitioned.withColumn(
            "topicDistribution", infer_topic_distribution(self.spark, self.lda)
        )

    def describe(self, terms: int = TOP_TERMS) -> DataFrame:
        """Return each ``topic`` with the ``termIndices`` and ``termWeights`` of its most probable terms."""
        return (
            self.lda.describeTopics(terms)
            if self.lda
            else create_local_df(self.spark, [], schemas.MODEL_TOPICS)
        )

    def save(self, folder: str) -> None:
        """Save the model to ``folder``, overwriting any existing model."""
        if self.lda:
            self.lda.write().overwrite().save(f"{folder}/lda")
        write_dataset(
            create_local_df(self.spark, [(self.k, bool(self.lda))], _HEADER),
            f"{folder}/header",
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the model saved in ``folder``."""
        k, is_fitted = read_dataset(spark, f"{folder}/header", _HEADER).first()
        return cls(spark, k, LocalLDAModel.load(f"{folder}/lda") if is_fitted else None)


class Corpus:
    """Materialized sparse ``features``, partitioned for training, with corpus statistics computed once.

    Documents are partitioned and sorted by a hash of their content and duplicate number, so a seeded fit is
    reproducible regardless of input order, input partitioning or executor loss. Training runs in ``partitions``
    tasks, one per core by default; changing that number changes the sampled mini-batches.
    """

    def __init__(self, vectors: DataFrame, partitions: int | None = None):
        self._spark = vectors.sparkSession
        self._stored = vectors
        has_terms = size(vector_values("features")) > 0
        self.documents, self._usable, self.vocabulary_size, self.tokens = vectors.agg(
            count("*"),
            count_if(has_terms),
            coalesce(F.max(vector_size("features")), lit(0)),
            sum_or_zero(token_count("features")),
        ).first()
        num_partitions = partitions or self._spark.sparkContext.defaultParallelism
        numbered = number_duplicates(vectors.filter(has_terms).select("features"))
        hashed = numbered.withColumn("place", xxhash64(unwrap_udt("features"), COPY))
        self.training_vectors = (
            hashed.repartition(num_partitions, "place")
            .sortWithinPartitions("place")
            .select("features")
        )

    def fit(
        self,
        k: int,
        max_iter: int,
        seed: int = DEFAULT_SEED,
        subsampling_rate: float = SUBSAMPLING_RATE,
    ) -> TopicModel:
        """Fit ``k`` topics in ``max_iter`` iterations. Raises ``ValueError`` if the model is too large for a task."""
        with cached_documents(self.training_vectors) as documents:
            return self._models(documents, k, [max_iter], seed, subsampling_rate)[
                max_iter
            ]

    def bounds(self, model: TopicModel) -> tuple[float | None, float | None]:
        """Return the log-likelihood and log-perplexity bounds for a model fitted to this corpus."""
        if model.lda is None or not self.tokens:
            return None, None
        elbo = log_likelihood(model.lda, self._stored)
        return elbo, -elbo / self.tokens

    def diagnostics(
        self, param_grid: Iterable[tuple[int, int]], seed: int = DEFAULT_SEED
    ) -> DataFrame:
        """Return the full-corpus log-likelihood and log-perplexity bounds for each ``(k, max_iter)``.

        A shorter fit is a prefix of a longer one with the same ``k``, so they share those iterations.
        """
        param_grid = list(param_grid)

        def compute_bounds(k: int) -> dict[int, tuple]:
            iterations = {
                max_iter for num_topics, max_iter in param_grid if num_topics == k
            }
            models = self._models(documents, k, iterations, seed, SUBSAMPLING_RATE)
            return {max_iter: self.bounds(model) for max_iter, model in models.items()}

        topic_counts = sorted({k for k, _ in param_grid}, reverse=True)
        with cached_documents(self.training_vectors) as documents:
            bounds = dict(
                zip(
                    topic_counts,
                    map_concurrently(self._spark, compute_bounds, topic_counts),
                )
            )
        corpus_stats = self.documents, self.vocabulary_size, self.tokens
        rows = [
            (k, max_iter, *corpus_stats, *bounds[k][max_iter])
            for k, max_iter in param_grid
        ]
        return create_local_df(self._spark, rows, _DIAGNOSTICS)

    def _models(
        self,
        documents: DataFrame,
        k: int,
        iterations: Collection[int],
        seed: int,
        subsampling_rate: float,
    ) -> dict[int, TopicModel]:
        if k * self.vocabulary_size > MAX_MODEL_CELLS:
            raise ValueError(
                f"{k} topics of {self.vocabulary_size:,} terms are over {MAX_MODEL_CELLS:,} weights"
            )
        if not self._usable:
            return dict.fromkeys(iterations, TopicModel(self._spark, k, None))
        estimator = LDA(
            k=k,
            seed=seed,
            subsamplingRate=subsampling_rate,
            learningOffset=LEARNING_OFFSET,
        )
        if self._usable < _MIN_BLOCKWISE_DOCUMENTS:
            lda_models = {
                max_iter: estimator.setMaxIter(max_iter).fit(self.training_vectors)
                for max_iter in iterations
            }
        else:
            lda_models = fit_online(
                estimator, documents, self._usable, self.vocabulary_size, iterations
            )
        return {
            max_iter: TopicModel(self._spark, k, lda)
            for max_iter, lda in lda_models.items()
        }


def fit_topics(
    vectors: DataFrame, k: int = 50, max_iter: int = 20, seed: int = DEFAULT_SEED
) -> TopicModel:
    """Fit a topic model to the ``features`` column. The input is scanned twice, so it should be materialized."""
    return Corpus(vectors).fit(k, max_iter, seed)


def format_doc_topics(doc_topics: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` along with each document's ``tokens``, ``topic_distribution`` array and ``top_topic``."""
    mixture = vector_values("topicDistribution")
    return doc_topics.select(
        *columns,
        token_count("features").alias("tokens"),
        mixture.alias("topic_distribution"),
        when(array_max(mixture) > 0, array_argmax(mixture)).alias("top_topic"),
    )
