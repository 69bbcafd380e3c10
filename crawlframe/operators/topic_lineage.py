"""Fit a topic model per crawl and track topic lineage across consecutive crawls."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    collect_list,
    count,
    get,
    least,
    lit,
    posexplode,
    sort_array,
    sqrt,
    struct,
    when,
)

from crawlframe import schemas
from crawlframe.functions.expressions import evaluate_once
from crawlframe.operators.ranking import crawl_array, crawl_position
from crawlframe.operators.sampling import DEFAULT_SEED
from crawlframe.operators.topic_reports import topic_profiles
from crawlframe.operators.topics import Corpus
from crawlframe.runtime import create_local_df, map_concurrently, materialize
from crawlframe.schemas import DOUBLE, STRING

TERMS_PER_LABEL = 5

# LDA leaves unused topics nearly empty, and these look similar to each other. Flag topics whose prevalence is below
# this fraction of the uniform share, 1/k.
MIN_RELATIVE_PREVALENCE = 0.1

_CRAWL_TOPICS = schemas.struct(schemas.MODEL_TOPICS, crawl=STRING, prevalence=DOUBLE)


def fit_topics_per_crawl(
    vectors: DataFrame,
    crawls: Sequence[str],
    k: int,
    max_iter: int,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit ``k`` topics per ``crawl`` and return each with its ``prevalence`` and all term weights in descending order.

    The vectors must share one vocabulary so that topics from different models are comparable.
    """

    def fit_crawl(crawl: str) -> DataFrame:
        crawl_vectors = vectors.filter(col("crawl") == crawl)
        corpus = Corpus(crawl_vectors)
        model = corpus.fit(k, max_iter, seed)
        profile = topic_profiles(model.mixtures(crawl_vectors), k, ["crawl"])
        prevalences = profile.select(
            "crawl", posexplode("profile").alias("topic", "prevalence")
        )
        return materialize(
            model.describe(corpus.vocabulary_size).join(prevalences, "topic")
        )

    spark = vectors.sparkSession
    return reduce(
        DataFrame.unionByName,
        map_concurrently(spark, fit_crawl, crawls),
        create_local_df(spark, [], _CRAWL_TOPICS),
    )


def trace_lineage(
    topics: DataFrame,
    vocabulary: DataFrame,
    crawls: Sequence[str],
    min_similarity: float = 0.5,
) -> DataFrame:
    """Return one row per lineage ``event`` between the topics of a ``previous_crawl`` and the next ``crawl``.

    Two topics are linked if the cosine ``similarity`` of their term weights is at least ``min_similarity``. A
    link is a ``split`` if the earlier topic has multiple links, a ``merge`` if the later one does, a ``regroup``
    if both do, and ``continue`` otherwise. Topics with no predecessor, including all topics of the first crawl,
    are labelled ``appear``. Topics with no successor in the next crawl are labelled ``fade``. Every topic occurs
    in at least one row. ``near_empty`` flags low-prevalence topics, whose links are unreliable.
    """
    topic_counts = topics.groupBy("crawl").agg(count("*").alias("k"))
    topics = topics.join(topic_counts, "crawl").withColumn("at", crawl_position(crawls))
    norm = sqrt(
        aggregate("termWeights", lit(0.0), lambda acc, weight: acc + weight * weight)
    )
    topics = topics.withColumn(
        "near_empty", col("prevalence") * col("k") < MIN_RELATIVE_PREVALENCE
    )
    exploded_weights = posexplode(arrays_zip("termIndices", "termWeights")).alias(
        "position", "entry"
    )
    normalised_weights = materialize(
        topics.withColumn("norm", evaluate_once(norm))
        .select("at", "topic", "prevalence", "near_empty", "norm", exploded_weights)
        .withColumns(
            {
                "term_index": col("entry.termIndices"),
                "unit": col("entry.termWeights") / col("norm"),
            }
        )
        .drop("entry", "norm")
    )

    def shift_to_next_crawl(df: DataFrame, *join_keys: str) -> DataFrame:
        column_mapping = {
            name: f"previous_{name}"
            for name in df.columns
            if name not in ("at", *join_keys)
        }
        return (
            df.withColumnsRenamed(column_mapping)
            .withColumn("at", col("at") + 1)
            .filter(col("at") < len(crawls))
        )

    links = (
        normalised_weights.join(
            shift_to_next_crawl(normalised_weights, "term_index"), ["at", "term_index"]
        )
        .groupBy("at", "previous_topic", "topic")
        .agg(
            least(F.sum(col("unit") * col("previous_unit")), lit(1.0)).alias(
                "similarity"
            )
        )
        .filter(col("similarity") >= min_similarity)
    )
    topic_labels = (
        normalised_weights.filter(col("position") < TERMS_PER_LABEL)
        .join(vocabulary, "term_index")
        .groupBy("at", "topic", "prevalence", "near_empty")
        .agg(
            sort_array(collect_list(struct("position", "term")))["term"].alias("terms")
        )
    )
    events = links.join(topic_labels, ["at", "topic"], "full").join(
        shift_to_next_crawl(topic_labels), ["at", "previous_topic"], "full"
    )

    is_split, is_merge = (
        count("similarity").over(Window.partitionBy("at", topic_col)) > 1
        for topic_col in ("previous_topic", "topic")
    )
    event = (
        when(col("previous_topic").isNull(), "appear")
        .when(col("topic").isNull(), "fade")
        .when(is_split & is_merge, "regroup")
        .when(is_split, "split")
        .when(is_merge, "merge")
        .otherwise("continue")
    )
    return events.select(
        get(crawl_array(crawls), col("at") - 1).alias("previous_crawl"),
        "previous_topic",
        get(crawl_array(crawls), col("at")).alias("crawl"),
        "topic",
        event.alias("event"),
        "similarity",
        "previous_prevalence",
        "prevalence",
        "previous_near_empty",
        "near_empty",
        "previous_terms",
        "terms",
    )
