"""Topic modeling queries over the English pages, with reports by page, domain and crawl."""

from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, posexplode

from crawlframe import schemas
from crawlframe.operators import features, topic_reports, topics
from crawlframe.operators.ranking import crawl_names
from crawlframe.operators.topic_lineage import fit_topics_per_crawl, trace_lineage
from crawlframe.plans import end_to_end, tiers
from crawlframe.plans import topics as jobs
from crawlframe.queries.features import build_features_dir
from crawlframe.queries.inputs import LATEST_CRAWL, NESTED_TIERS, PREVIOUS_CRAWL, Tables
from crawlframe.runtime import materialize, new_folder
from crawlframe.sources.datasets import write_dataset

TOPICS = 20
ITERATIONS = 20


def run_topics_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the features job, then the topics job with 50 topics, and read back each page's topic distribution."""
    out_dir = new_folder(spark, "topics")
    jobs.run_topics(
        spark, build_features_dir(spark, sf_dir), out_dir, k=50, max_iter=ITERATIONS
    )
    return topics.format_doc_topics(
        jobs.read_doc_topics(spark, out_dir), *schemas.PAGE_LABELS.names
    )


def topic_report_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the features and topics jobs, and report each topic's terms, size and drift from their output."""
    features_dir = build_features_dir(spark, sf_dir)
    out_dir = new_folder(spark, "topics")
    jobs.run_topics(spark, features_dir, out_dir, k=50, max_iter=ITERATIONS)
    return jobs.report_topics(
        spark,
        features_dir,
        out_dir,
        PREVIOUS_CRAWL,
        LATEST_CRAWL,
        new_folder(spark, "topic-report"),
    )


def tier_topics_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit topics on each nested tier's TF-IDF vectors and score their coherence, to compare sample sizes."""
    tables = Tables(spark, sf_dir)
    out_dir = new_folder(spark, "tier-topics")
    return tiers.fit_tier_topics(
        spark,
        tables.path("curated_pages"),
        out_dir,
        NESTED_TIERS,
        tables.paths(),
        TOPICS,
        ITERATIONS,
    )


def fit_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a topic model and return each topic's ``prevalence``, its mean weight across pages."""
    profile = topic_reports.topic_profiles(
        _fit_doc_topics(spark, sf_dir), TOPICS, by=[]
    )
    return profile.select(
        posexplode("profile").alias("topic", "prevalence"), "documents"
    )


def doc_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the topic distribution of each English page."""
    return topics.format_doc_topics(
        _fit_doc_topics(spark, sf_dir), *schemas.PAGE_LABELS.names
    )


def describe_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the indices and weights of each topic's top ten terms."""
    vectors, _ = _build_vectors(spark, sf_dir)
    return topics.fit_topics(vectors, TOPICS, ITERATIONS).describe()


def topic_terms(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the topics and vocabulary, and read back each topic's top ten terms as words."""
    (vectors, vocabulary), out_dir = _build_vectors(spark, sf_dir), new_folder(
        spark, "topics"
    )
    jobs.write_vocabulary(vocabulary, out_dir)
    jobs.write_model_topics(topics.fit_topics(vectors, TOPICS, ITERATIONS), out_dir)
    return jobs.list_topics(spark, out_dir, out_dir)


def archives_to_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the end-to-end pipeline from capture offsets and archives to topic terms."""
    tables = Tables(spark, sf_dir)
    out_dir = new_folder(spark, "archives-to-topics")
    end_to_end.archives_to_topics(
        spark,
        tables.paths(with_archives=True),
        tables.path("capture_offsets"),
        out_dir,
        TOPICS,
        ITERATIONS,
    )
    features_dir = f"{out_dir}/features"
    size_cols = {
        "documents": lit(jobs.read_features(spark, features_dir).count()).cast(
            "bigint"
        ),
        "vocabulary_size": lit(jobs.read_vocabulary(spark, features_dir).count()),
    }
    return (
        jobs.list_topics(spark, features_dir, f"{out_dir}/topics")
        .drop("term_index")
        .withColumns(size_cols)
    )


def topic_diagnostics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Evaluate model fit over a grid of 20, 30 and 40 topics and 10 and 20 iterations."""
    vectors, _ = _build_vectors(spark, sf_dir)
    return topics.Corpus(vectors).diagnostics(product((20, 30, 40), (10, 20)))


def topic_coherence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each topic's coherence from the page-level co-occurrence of its top terms."""
    vectors, vocabulary = _build_vectors(spark, sf_dir)
    return topic_reports.topic_coherence(
        topics.fit_topics(vectors, TOPICS, ITERATIONS).describe(), vectors, vocabulary
    )


def topic_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Track each topic's prevalence across crawls using a single model, overall and per TLD."""
    return topic_reports.topic_drift(_fit_doc_topics(spark, sf_dir))


def domain_topic_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the mean topic distribution per domain."""
    return topic_reports.topic_profiles(_fit_doc_topics(spark, sf_dir), TOPICS)


def topic_top_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all topic distributions and list five example pages per topic, for manual labeling."""
    (vectors, _), out_dir = _build_vectors(spark, sf_dir, "title"), new_folder(
        spark, "topics"
    )
    write_dataset(
        topics.fit_topics(vectors, TOPICS, ITERATIONS).mixtures(vectors),
        f"{out_dir}/doc_topics",
    )
    return topic_reports.topic_top_pages(
        jobs.read_doc_topics(spark, out_dir, keep=["title"])
    )


def score_new_crawl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit and save a vocabulary and model on the other crawls, then infer topic distributions for the latest crawl."""
    tables = Tables(spark, sf_dir)
    topics_dir = new_folder(spark, "topics")
    out_dir = new_folder(spark, "scored")
    train_dir = build_features_dir(spark, sf_dir, skip_crawls=[LATEST_CRAWL])
    topics.fit_topics(jobs.read_features(spark, train_dir), TOPICS, ITERATIONS).save(
        f"{topics_dir}/model"
    )
    jobs.score_crawl(
        spark,
        tables.path("curated_pages"),
        LATEST_CRAWL,
        train_dir,
        topics_dir,
        out_dir,
        tables.paths(),
    )
    return topics.format_doc_topics(
        jobs.read_doc_topics(spark, out_dir), "url", "domain"
    )


def tf_idf_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit topics on TF-IDF vectors, which downweight terms common to all pages, and return the top terms."""
    vectors, vocabulary = _build_vectors(spark, sf_dir)
    tf_idf_vectors = features.with_tf_idf(vectors).withColumn(
        "features", col("weights")
    )
    topics_df = topics.fit_topics(tf_idf_vectors, TOPICS, ITERATIONS).describe()
    terms = topic_reports.topic_terms(
        topics_df, features.with_idf(vocabulary, vectors.count())
    )
    return terms.select("topic", "rank", "term", "weight", "idf")


def topic_lineage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a separate model per crawl and trace which topics continue, split, merge, appear or disappear."""
    vectors, vocabulary = _build_vectors(spark, sf_dir)
    crawls = crawl_names(vectors)
    return trace_lineage(
        fit_topics_per_crawl(vectors, crawls, TOPICS, ITERATIONS), vocabulary, crawls
    )


def _build_vectors(
    spark: SparkSession, sf_dir: str, *keep: str
) -> tuple[DataFrame, DataFrame]:
    count_vectors, vocabulary = features.build_text_features(
        Tables(spark, sf_dir).english_documents
    )
    return materialize(count_vectors.select(*schemas.FEATURES.names, *keep)), vocabulary


def _fit_doc_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    vectors, _ = _build_vectors(spark, sf_dir)
    return topics.fit_topics(vectors, TOPICS, ITERATIONS).mixtures(vectors)
