"""Build reports from a topic model's stored tables, without loading or refitting the model."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_intersect,
    array_max,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    desc,
    explode,
    lag,
    lit,
    log,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from crawlframe.functions.expressions import evaluate_once, array_argmax, sum_or_zero
from crawlframe.operators.features import vector_indices, vector_values
from crawlframe.operators.ranking import top_k
from crawlframe.runtime import collect_bounded

# Well above the topic count of any model whose dense topic matrix fits in a task's memory.
MAX_TOPICS = 10_000

_URL_BUCKETS_PER_RANK = 64


def topic_terms(model_topics: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per ``topic`` and ``rank`` with the term's ``weight`` and its vocabulary entry."""
    weighted_terms = arrays_zip("termIndices", "termWeights")
    exploded_terms = model_topics.select(
        "topic", posexplode(weighted_terms).alias("at", "entry")
    )
    ranked_terms = exploded_terms.select("topic", col("at") + 1, "entry.*").toDF(
        "topic", "rank", "term_index", "weight"
    )
    return ranked_terms.join(vocabulary, "term_index")


def topic_coherence(
    model_topics: DataFrame, vectors: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return each topic's top ``terms`` and their UMass ``coherence`` (Mimno et al., 2011).

    To avoid exploding documents into term pairs, each document emits the subset of a topic's terms that it
    contains. The subsets are counted (at most 1,023 for ten terms), and document frequencies and co-occurrence
    counts are derived from that aggregate.
    """
    topics = collect_bounded(
        model_topics.select("topic", "termIndices"), MAX_TOPICS, "topics"
    )
    all_terms = sorted({term for _, terms in topics for term in terms})
    matched_terms = F.filter(
        vector_indices("features"), lambda term: term.isin(all_terms)
    )
    map_args = [
        expr
        for topic, terms in topics
        for expr in (lit(topic), array_intersect(lit(terms), "held"))
    ]
    subset_counts = (
        vectors.select(evaluate_once(matched_terms).alias("held"))
        .select(
            explode(create_map(map_args).cast("map<int, array<int>>")).alias(
                "topic", "subset"
            )
        )
        .filter(size("subset") > 0)
        .groupBy("topic", "subset")
        .count()
    )

    exploded_terms = model_topics.select(
        "topic", "termIndices", posexplode("termIndices").alias("position", "later")
    )
    term_pairs = exploded_terms.select(
        "topic",
        "later",
        explode(F.slice("termIndices", 1, col("position"))).alias("earlier"),
    )
    cooccurrence_count = sum_or_zero(
        when(array_contains("subset", col("later")), col("count"))
    )
    coherence = (
        term_pairs.join(subset_counts, "topic")
        .filter(array_contains("subset", col("earlier")))
        .groupBy("topic", "earlier", "later")
        .agg(log((cooccurrence_count + 1) / F.sum("count")).alias("score"))
        .groupBy("topic")
        .agg(F.sum("score").alias("coherence"))
    )
    sorted_terms = sort_array(collect_list(struct("rank", "term")))["term"]
    top_terms = (
        topic_terms(model_topics, vocabulary)
        .groupBy("topic")
        .agg(sorted_terms.alias("terms"))
    )
    return top_terms.join(coherence, "topic", "left").fillna({"coherence": 0.0})


def topic_drift(doc_topics: DataFrame) -> DataFrame:
    """Return each topic's ``mean_weight`` per crawl and its ``change`` from the previous crawl, overall and per TLD."""
    weights = _with_mixture(doc_topics).select(
        "tld", "crawl", posexplode("mixture").alias("topic", "weight")
    )
    tld_totals = weights.groupBy("tld", "crawl", "topic").agg(
        count("*").alias("documents"), F.sum("weight").alias("weight")
    )
    is_tld_scope = col("scope") == "tld"
    mean_weights = (
        tld_totals.withColumn("scope", explode(lit(["all", "tld"])))
        .filter(~is_tld_scope | col("tld").isNotNull())
        .groupBy("scope", when(is_tld_scope, col("tld")).alias("tld"), "crawl", "topic")
        .agg(
            F.sum("documents").alias("documents"),
            (F.sum("weight") / F.sum("documents")).alias("mean_weight"),
        )
    )
    crawl_window = Window.partitionBy("scope", "tld", "topic").orderBy("crawl")
    return mean_weights.select(
        "scope",
        "tld",
        "crawl",
        "topic",
        "documents",
        lag("crawl").over(crawl_window).alias("previous_crawl"),
        "mean_weight",
        (col("mean_weight") - lag("mean_weight").over(crawl_window)).alias("change"),
    )


def topic_summaries(
    model_topics: DataFrame, vectors: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Return each ``topic`` with its top ``terms``, their ``weights`` and their ``coherence`` in ``vectors``."""
    scored_topics = topic_coherence(model_topics, vectors, vocabulary).join(
        model_topics, "topic"
    )
    return scored_topics.select(
        "topic", "terms", col("termWeights").alias("weights"), "coherence"
    )


def topic_sizes(doc_topics: DataFrame, before: str, after: str) -> DataFrame:
    """Return each topic's page count, its mean weight in the ``before`` and ``after`` crawls, and the ``change``.

    ``pages`` counts the documents, across all crawls, in which the topic is dominant.
    """
    documents = _with_mixture(doc_topics).withColumn(
        "top_topic", array_argmax(col("mixture"))
    )
    weights = documents.select(
        "crawl", "top_topic", posexplode("mixture").alias("topic", "weight")
    )
    crawl_filters = {"before": col("crawl") == before, "after": col("crawl") == after}
    sizes = weights.groupBy("topic").agg(
        count_if(col("topic") == col("top_topic")).alias("pages"),
        *(
            count_if(condition).alias(f"documents_{suffix}")
            for suffix, condition in crawl_filters.items()
        ),
        *(
            avg(when(condition, col("weight"))).alias(f"mean_{suffix}")
            for suffix, condition in crawl_filters.items()
        ),
    )
    return sizes.withColumn("change", col("mean_after") - col("mean_before"))


def topic_profiles(
    doc_topics: DataFrame, k: int, by: Sequence[str] = ("domain",)
) -> DataFrame:
    """Return each group's ``documents`` count, mean mixture over the ``k`` topics (``profile``) and ``top_topic``."""
    profile = array(*(avg(col("mixture")[topic]) for topic in range(k)))
    groups = _with_mixture(doc_topics).dropna(subset=list(by)).groupBy(*by)
    profiles = groups.agg(count("*").alias("documents"), profile.alias("profile"))
    return profiles.withColumn("top_topic", array_argmax(col("profile")))


def topic_top_pages(doc_topics: DataFrame, n: int = 5) -> DataFrame:
    """Return each topic's top ``n`` URLs by ``weight``, with the ``title`` of each URL's highest-weighted capture.

    A first pass computes the maximum weight per URL hash bucket. These maxima come from distinct URLs, so
    the ``n``-th largest is a lower bound on the top ``n`` weights. Only documents that meet this threshold
    are shuffled.
    """
    documents = _with_mixture(doc_topics).filter(col("url").isNotNull())
    bucketed = documents.withColumn(
        "bucket", pmod(F.hash("url"), lit(n * _URL_BUCKETS_PER_RANK))
    )
    weights = bucketed.select(
        "url", "title", "bucket", posexplode("mixture").alias("topic", "weight")
    )

    bucket_maxima = weights.groupBy("topic", "bucket").agg(
        F.max("weight").alias("floor")
    )
    thresholds = (
        top_k(bucket_maxima, n, desc("floor"), per=["topic"])
        .filter(col("rank") == n)
        .select("topic", "floor")
    )
    candidates = weights.join(broadcast(thresholds), "topic", "left").filter(
        col("weight") >= coalesce("floor", lit(0.0))
    )

    best_per_url = candidates.groupBy("topic", "url").agg(
        F.max(struct("weight", "title")).alias("best")
    )
    top_pages = top_k(
        best_per_url.select("topic", "url", "best.*"),
        n,
        desc("weight"),
        "url",
        per=["topic"],
    )
    return top_pages.select("topic", "rank", "url", "title", "weight")


def _with_mixture(doc_topics: DataFrame) -> DataFrame:
    """Add the topic weights as the array column ``mixture`` and drop documents with no vocabulary terms.

    If the mixtures aren't materialized yet, filters on them must not be pushed down, as that would repeat inference.
    """
    with_weights = doc_topics.withColumn(
        "mixture", evaluate_once(vector_values("topicDistribution"))
    )
    return with_weights.filter(array_max("mixture") > 0)
