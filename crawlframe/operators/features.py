"""Text feature extraction: tokenisation, vocabulary fitting, count vectors, feature hashing and TF-IDF."""

from collections.abc import Collection

from pyspark.ml.feature import IDF, CountVectorizerModel, HashingTF
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    explode_outer,
    floor,
    lit,
    log,
    log2,
    posexplode,
    transform,
    unwrap_udt,
)

from crawlframe import schemas
from crawlframe.functions.expressions import desc_rounded
from crawlframe.functions.text import tokenize, remove_words
from crawlframe.operators.ranking import top_k
from crawlframe.runtime import (
    checkpoint,
    collect_bounded,
    materialize,
    shuffle_partitions,
    repartition_to_cores,
)

MIN_DOCUMENTS = 5
VOCABULARY_SIZE = 50_000
HASH_BUCKETS = 1 << 18

# Every task holds the vocabulary in memory. Use ``with_hashed_features`` for larger vocabularies.
MAX_VOCABULARY_SIZE = 2_000_000

# The top terms of all partitions are merged in a single task. Above this limit, rare terms are pruned first.
MAX_RANKED_TERMS = 10_000_000

# Round scores for ranking: mathematically equal products of logarithms can differ by floating-point error.
KEYWORD_DECIMALS = 9


def documents(pages: DataFrame, lang: str = "en") -> DataFrame:
    """Return the pages in ``lang`` with non-null text, including empty strings."""
    return pages.filter((col("lang") == lang) & col("text").isNotNull())


def with_tokens(docs: DataFrame, stop_words: Collection[str]) -> DataFrame:
    """Add ``tokens``: the tokens of ``text`` in order, with stop words removed."""
    return repartition_to_cores(docs).withColumn(
        "tokens", remove_words(tokenize(col("text")), stop_words)
    )


def fit_vocabulary(
    docs: DataFrame,
    min_documents: int = MIN_DOCUMENTS,
    size: int = VOCABULARY_SIZE,
    **subsets: Column,
) -> DataFrame:
    """Return the ``size`` most frequent terms that occur in at least ``min_documents`` documents, indexed from 0.

    Each of ``subsets`` is a predicate on documents, and adds a column with the term's document frequency in that
    subset. Ties are broken by term, so indices don't depend on how the corpus is partitioned. All counts come
    from one pass and one shuffle: each document emits both its tokens and its distinct tokens.
    """
    token_lists = docs.select(
        *(condition.alias(name) for name, condition in subsets.items()),
        posexplode(array("tokens", array_distinct("tokens"))).alias("list", "terms"),
    )
    is_distinct = col("list") == 1
    counts = (
        token_lists.withColumn("term", explode("terms"))
        .groupBy("term")
        .agg(
            count_if(~is_distinct).alias("occurrences"),
            count_if(is_distinct).alias("documents"),
            *(count_if(is_distinct & col(name)).alias(name) for name in subsets),
        )
    )
    candidates = counts.filter(col("documents") >= min_documents)
    if size * shuffle_partitions(docs.sparkSession) > MAX_RANKED_TERMS:
        candidates = _prune_rare_terms(materialize(candidates), size)
    ranked = top_k(candidates, size, desc("occurrences"), "term")
    return ranked.withColumn("term_index", col("rank") - 1).select(
        *schemas.VOCABULARY.names, *subsets
    )


def _prune_rare_terms(counts: DataFrame, size: int) -> DataFrame:
    """Use a log2 histogram of occurrences to drop terms that cannot be among the ``size`` most frequent."""
    log_bucket = floor(log2("occurrences"))
    cumulative_terms = 0
    for bucket, count in sorted(
        counts.groupBy(log_bucket).count().collect(), reverse=True
    ):
        cumulative_terms += count
        if cumulative_terms >= size:
            return counts.filter(log_bucket >= bucket)
    return counts


def count_vectors(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add ``features``, a sparse vector of each document's vocabulary term counts, without a shuffle."""
    entries = collect_bounded(
        vocabulary.select("term_index", "term"), MAX_VOCABULARY_SIZE, "vocabulary terms"
    )
    if not entries:
        return docs.withColumn(
            "features", array_to_vector(array().cast("array<double>"))
        )
    terms = " ".join(term for _, term in sorted(entries))
    # ``CountVectorizerModel.from_vocabulary`` makes one JVM call per term, which takes seconds.
    jvm = docs.sparkSession._jvm
    java_model = jvm.org.apache.spark.ml.feature.CountVectorizerModel(
        jvm.org.apache.commons.lang3.StringUtils.split(terms)
    )
    return (
        CountVectorizerModel(java_model)
        .setInputCol("tokens")
        .setOutputCol("features")
        .transform(docs)
    )


def build_text_features(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, size: int = VOCABULARY_SIZE
) -> tuple[DataFrame, DataFrame]:
    """Return the documents with their count vectors, and the vocabulary fitted on them."""
    vocabulary = checkpoint(fit_vocabulary(docs, min_documents, size))
    return count_vectors(docs, vocabulary), vocabulary


def with_hashed_features(docs: DataFrame, num_buckets: int = HASH_BUCKETS) -> DataFrame:
    """Add ``features``, a sparse vector of token counts per hash bucket. No fitting pass over the corpus is needed."""
    return HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=num_buckets
    ).transform(docs)


def with_tf_idf(vectors: DataFrame) -> DataFrame:
    """Add ``weights``: each count in ``features`` times ``ln((N + 1) / (df + 1))``, not normalised."""
    first_row = vectors.select(vector_size("features")).first()
    if not first_row or not first_row[0]:
        return vectors.withColumn("weights", col("features"))
    return IDF(inputCol="features", outputCol="weights").fit(vectors).transform(vectors)


def with_idf(vocabulary: DataFrame, document_count: int) -> DataFrame:
    """Add each term's ``idf``, given the number of documents that the vocabulary was fitted on."""
    return vocabulary.withColumn(
        "idf", log((document_count + 1) / (col("documents") + 1))
    )


def domain_keywords(
    docs: DataFrame, weighted_vocabulary: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` terms per domain by ``score``: occurrences in the domain times the term's ``idf``."""
    # With a plain explode, Spark would tokenise a second time just to filter out documents without tokens.
    terms = docs.filter(col("domain").isNotNull()).select(
        "domain", explode_outer("tokens").alias("term")
    )
    terms_with_idf = join_vocabulary(
        terms, weighted_vocabulary.select("term", "idf"), "term"
    )
    scored = terms_with_idf.groupBy("domain", "term").agg(
        F.count("*").alias("occurrences"), (F.count("*") * F.max("idf")).alias("score")
    )
    top_terms = top_k(
        scored, k, desc_rounded("score", KEYWORD_DECIMALS), "term", per=["domain"]
    )
    return top_terms.select("domain", "rank", "term", "occurrences", "score")


def join_vocabulary(
    df: DataFrame, vocabulary: DataFrame, on: str = "term_index"
) -> DataFrame:
    """Join ``df`` to a vocabulary. Term frequencies are highly skewed, so it is broadcast if it fits in memory."""
    fits_in_memory = vocabulary.count() <= MAX_VOCABULARY_SIZE
    return df.join(broadcast(vocabulary) if fits_in_memory else vocabulary, on)


def vector_size(column: str) -> Column:
    """Return the dimension of a vector."""
    return coalesce(unwrap_udt(col(column))["size"], F.size(vector_values(column)))


def vector_indices(column: str) -> Column:
    """Return the indices of a vector's stored values, in ascending order."""
    return coalesce(
        unwrap_udt(col(column))["indices"],
        transform(vector_values(column), lambda _, i: i),
    )


def vector_values(column: str) -> Column:
    """Return the stored values of a sparse vector, or all values of a dense vector."""
    return unwrap_udt(col(column))["values"]


def vector_counts(column: str) -> Column:
    """Return the stored values of a count vector as integers."""
    return vector_values(column).cast("array<int>")


def token_count(column: str) -> Column:
    """Return the sum of a count vector."""
    return aggregate(
        vector_values(column), lit(0.0), lambda total, count: total + count
    ).cast("bigint")
