"""Jobs that build term vectors and topic models from curated pages.

A features directory contains the vectors, with their vocabulary under ``_vocabulary`` so that it is ignored
when the vectors are read. A topics directory contains ``doc_topics``, ``model_topics`` and ``model``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size
from pyspark.sql.types import StructType

from crawlframe import schemas
from crawlframe.config import Paths
from crawlframe.operators import features as vectors
from crawlframe.operators.sampling import DEFAULT_SEED
from crawlframe.operators.topic_reports import topic_sizes, topic_summaries, topic_terms
from crawlframe.operators.topics import SUBSAMPLING_RATE, Corpus, TopicModel
from crawlframe.runtime import map_concurrently
from crawlframe.sources.datasets import (
    read_curated,
    read_dataset,
    write_and_read,
    write_dataset,
)
from crawlframe.sources.word_lists import read_stop_words


def read_documents(
    spark: SparkSession,
    curated: str,
    paths: Paths = Paths(),
    lang: str = "en",
    crawls: Sequence[str] = (),
    skip_crawls: Sequence[str] = (),
) -> DataFrame:
    """Read and tokenize curated pages in ``lang`` from ``crawls`` (default: all), excluding ``skip_crawls``."""
    pages = read_curated(spark, curated)
    if crawls:
        pages = pages.filter(col("crawl").isin(list(crawls)))
    for crawl in skip_crawls:
        pages = pages.filter(~col("crawl").eqNullSafe(crawl))
    return vectors.with_tokens(
        vectors.documents(pages, lang),
        read_stop_words(spark, paths.stop_words).get(lang, ()),
    )


def build_features(
    spark: SparkSession,
    curated: str,
    out: str,
    paths: Paths = Paths(),
    lang: str = "en",
    min_df: int = vectors.MIN_DOCUMENTS,
    vocab_size: int = vectors.VOCABULARY_SIZE,
    skip_crawls: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> None:
    """Fit a vocabulary on pages in ``lang`` and overwrite ``out`` with the vocabulary and count vectors.

    ``keep`` lists additional curated columns to write with each vector.
    """
    docs = read_documents(spark, curated, paths, lang, skip_crawls=skip_crawls)
    features_df, vocabulary = vectors.build_text_features(docs, min_df, vocab_size)
    write_dataset(features_df.select(*schemas.FEATURES.names, *keep), out)
    write_vocabulary(vocabulary, out)


def vectorize_crawl(
    spark: SparkSession,
    curated: str,
    crawl: str,
    features: str,
    paths: Paths = Paths(),
    lang: str = "en",
) -> DataFrame:
    """Return count vectors for one crawl using the vocabulary saved in ``features``.

    ``unknown_tokens`` is the number of out-of-vocabulary tokens in each page.
    """
    features_df = vectors.count_vectors(
        read_documents(spark, curated, paths, lang, [crawl]),
        read_vocabulary(spark, features),
    )
    return features_df.select(
        *schemas.FEATURES.names,
        (size("tokens") - vectors.token_count("features")).alias("unknown_tokens"),
    )


def build_tfidf_features(
    spark: SparkSession, features: str, out: str, keep: Sequence[str] = ()
) -> None:
    """Overwrite ``out`` with a TF-IDF features directory, keeping the raw count vectors in ``counts``."""
    write_weighted_features(
        vectors.with_tf_idf(read_features(spark, features, keep)),
        read_vocabulary(spark, features),
        out,
    )


def run_topics(
    spark: SparkSession,
    features: str,
    out: str,
    k: int = 50,
    max_iter: int = 20,
    seed: int = DEFAULT_SEED,
    keep: Sequence[str] = (),
    subsampling_rate: float = SUBSAMPLING_RATE,
    partitions: int | None = None,
) -> None:
    """Fit a topic model on saved vectors and overwrite ``out`` with the model, top terms and topic distributions.

    Each iteration samples a ``subsampling_rate`` fraction of the documents and runs in ``partitions`` tasks
    (default: one per core).
    """
    features_df = read_features(spark, features, keep)
    write_topics(
        Corpus(features_df, partitions).fit(k, max_iter, seed, subsampling_rate),
        features_df,
        out,
    )


def score_crawl(
    spark: SparkSession,
    curated: str,
    crawl: str,
    features: str,
    topics: str,
    out: str,
    paths: Paths = Paths(),
    lang: str = "en",
) -> None:
    """Infer a crawl's topic distributions with a saved vocabulary and model, overwriting ``<out>/doc_topics``."""
    features_df = vectorize_crawl(spark, curated, crawl, features, paths, lang).select(
        schemas.FEATURES.names
    )
    write_dataset(
        TopicModel.load(spark, f"{topics}/model").mixtures(features_df),
        f"{out}/doc_topics",
    )


def list_topics(spark: SparkSession, features: str, topics: str) -> DataFrame:
    """Return each saved topic's top terms and weights, with term indices resolved to words."""
    terms = topic_terms(
        read_model_topics(spark, topics), read_vocabulary(spark, features)
    )
    return terms.select("topic", "rank", "term_index", "term", "weight")


def report_topics(
    spark: SparkSession, features: str, topics: str, before: str, after: str, out: str
) -> DataFrame:
    """Overwrite ``out`` with each saved topic's terms, coherence, size and drift between two crawls.

    Does not refit the model. Returns the report read back from ``out``.
    """
    summaries = topic_summaries(
        read_model_topics(spark, topics),
        read_features(spark, features),
        read_vocabulary(spark, features),
    )
    return write_and_read(
        summaries.join(
            topic_sizes(read_doc_topics(spark, topics), before, after), "topic"
        ),
        out,
    )


def write_weighted_features(
    weighted_df: DataFrame, vocabulary: DataFrame, features: str
) -> None:
    """Overwrite a features directory, renaming ``features`` to ``counts`` and ``weights`` to ``features``."""
    write_dataset(
        weighted_df.withColumnRenamed("features", "counts").withColumnRenamed(
            "weights", "features"
        ),
        features,
    )
    write_vocabulary(vocabulary, features)


def write_topics(model: TopicModel, features_df: DataFrame, topics: str) -> None:
    """Overwrite a topics directory with the model, its top terms and the topic distributions of ``features_df``."""
    writers = [
        lambda: write_dataset(model.mixtures(features_df), f"{topics}/doc_topics"),
        lambda: write_model_topics(model, topics),
        lambda: model.save(f"{topics}/model"),
    ]
    map_concurrently(model.spark, lambda write: write(), writers)


def write_model_topics(model: TopicModel, topics: str) -> None:
    """Overwrite the top term indices and weights in a topics directory."""
    write_dataset(model.describe().coalesce(1), f"{topics}/model_topics")


def write_vocabulary(vocabulary: DataFrame, features: str) -> None:
    """Overwrite the vocabulary in a features directory."""
    write_dataset(vocabulary, f"{features}/_vocabulary/terms")


def read_vocabulary(spark: SparkSession, features: str) -> DataFrame:
    """Read the vocabulary from a features directory."""
    return read_dataset(spark, f"{features}/_vocabulary/terms", schemas.VOCABULARY)


def read_features(
    spark: SparkSession, features: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read the vectors from a features directory, plus the curated columns listed in ``keep``."""
    return read_dataset(spark, features, _with_curated_columns(schemas.FEATURES, keep))


def read_doc_topics(
    spark: SparkSession, topics: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Read per-page topic distributions from a topics directory, plus the curated columns listed in ``keep``."""
    return read_dataset(
        spark, f"{topics}/doc_topics", _with_curated_columns(schemas.DOC_TOPICS, keep)
    )


def read_model_topics(spark: SparkSession, topics: str) -> DataFrame:
    """Read the top term indices and weights from a topics directory."""
    return read_dataset(spark, f"{topics}/model_topics", schemas.MODEL_TOPICS)


def _with_curated_columns(schema: StructType, keep: Sequence[str]) -> StructType:
    return StructType([*schema, *(schemas.CURATED[name] for name in keep)])
