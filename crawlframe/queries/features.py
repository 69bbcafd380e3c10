"""Queries for tokenizing and vectorizing English pages, and for training a language detector."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_distinct, arrays_zip, col, inline, length, size

from crawlframe import schemas
from crawlframe.functions import text
from crawlframe.operators import features
from crawlframe.operators.features import (
    vector_counts,
    vector_indices,
    vector_size,
    vector_values,
)
from crawlframe.operators.language_model import (
    filter_labelled_pages,
    train_language_model,
)
from crawlframe.plans import topics as jobs
from crawlframe.queries.inputs import LATEST_CRAWL, Tables
from crawlframe.runtime import checkpoint, new_folder, repartition_to_cores
from crawlframe.sources.datasets import read_dataset

_DOCUMENTS = "(SELECT row_number() OVER () AS doc, * FROM curated_pages WHERE lang = 'en' AND text IS NOT NULL)"
_ALL_TOKENS = "regexp_extract_all(lower(text), '[a-z0-9_]{2,}')"


def corpus_sql(fit_predicate: str = "true") -> str:
    """Build CTEs for ``docs``, term ``counts``, ``vocabulary`` and ``vectors``.

    The vocabulary is fitted only on documents matching ``fit_predicate``.
    """
    return f"""
    WITH docs AS MATERIALIZED {_DOCUMENTS}, counts AS MATERIALIZED (
        SELECT doc, crawl, domain, term, count(*)::INT AS tf FROM (SELECT *, unnest({_ALL_TOKENS}) AS term FROM docs)
        WHERE term NOT IN (SELECT lower(word) FROM stop_words WHERE lang = 'en') GROUP BY ALL
    ), vocabulary AS MATERIALIZED (
        SELECT (row_number() OVER (ORDER BY sum(tf) DESC, term) - 1)::INT AS term_index, term,
            sum(tf)::BIGINT AS occurrences, count(*) AS documents,
            ln(((SELECT count(*) FROM docs) + 1) / (count(*) + 1)) AS idf
        FROM counts WHERE {fit_predicate} GROUP BY term HAVING count(*) >= 5 QUALIFY term_index < 50000
    ), vectors AS (
        SELECT doc, list(term_index ORDER BY term_index) AS indices, list(tf ORDER BY term_index) AS tfs
        FROM counts JOIN vocabulary USING (term) GROUP BY doc
    )"""


def build_features_dir(spark: SparkSession, sf_dir: str, **options) -> str:
    """Run the features job on the curated pages and return its output directory."""
    tables = Tables(spark, sf_dir)
    out = new_folder(spark, "features")
    jobs.build_features(
        spark, tables.path("curated_pages"), out, tables.paths(), **options
    )
    return out


def filter_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return English pages with non-null text."""
    return features.documents(Tables(spark, sf_dir)["curated_pages"]).select(
        *schemas.PAGE_LABELS.names, "text"
    )


FILTER_LANGUAGE_SQL = f"SELECT url, domain, tld, crawl, text FROM {_DOCUMENTS}"


def tokenize(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Tokenize each English page, preserving token order."""
    docs = repartition_to_cores(filter_language(spark, sf_dir))
    return docs.select("url", "crawl", text.tokenize(col("text")).alias("tokens"))


TOKENIZE_SQL = f"SELECT url, crawl, {_ALL_TOKENS} AS tokens FROM {_DOCUMENTS}"


def remove_stopwords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each English page's tokens with stop words removed, preserving token order."""
    return Tables(spark, sf_dir).english_documents.select("url", "crawl", "tokens")


REMOVE_STOPWORDS_SQL = f"""
SELECT url, crawl, list_filter(tokens, lambda token: NOT list_contains(words, token)) AS tokens
FROM (
    SELECT *, (SELECT coalesce(list(lower(word)), []) FROM stop_words WHERE lang = 'en') AS words FROM ({TOKENIZE_SQL})
)"""


def fit_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the English vocabulary and return each term's index, total count and document frequency."""
    return features.fit_vocabulary(Tables(spark, sf_dir).english_documents)


FIT_VOCABULARY_SQL = f"{corpus_sql()} SELECT * EXCLUDE (idf) FROM vocabulary"


def text_features(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit a vocabulary and compute each English page's count vector without writing the result."""
    features_df, _ = features.build_text_features(
        Tables(spark, sf_dir).english_documents
    )
    return _format_vectors(features_df)


TEXT_FEATURES_SQL = f"""{corpus_sql()}
SELECT url, domain, tld, crawl, (SELECT count(*)::INT FROM vocabulary) AS vocabulary_size,
    coalesce(indices, []) AS term_indices, coalesce(tfs, []) AS term_counts
FROM docs LEFT JOIN vectors USING (doc)"""


def count_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Explode the count vectors into one row per page and vocabulary term."""
    entries = inline(arrays_zip("term_indices", "term_counts")).alias(
        "term_index", "tf"
    )
    return text_features(spark, sf_dir).select("url", "crawl", entries)


COUNT_VECTORS_SQL = f"""{corpus_sql()}
SELECT url, docs.crawl, term_index, tf FROM docs JOIN counts USING (doc) JOIN vocabulary USING (term)"""


def build_features_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the features job and read its count vectors back."""
    return _format_vectors(jobs.read_features(spark, build_features_dir(spark, sf_dir)))


BUILD_FEATURES_JOB_SQL = TEXT_FEATURES_SQL


def hashing_tf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each English page's term frequencies over 262,144 hash buckets, without fitting a vocabulary."""
    return features.with_hashed_features(
        Tables(spark, sf_dir).english_documents
    ).select(
        "url",
        "crawl",
        size("tokens").cast("bigint").alias("tokens"),
        size(array_distinct("tokens")).alias("terms"),
        vector_indices("features").alias("buckets"),
        vector_counts("features").alias("counts"),
    )


def tf_idf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write TF-IDF vectors and read them back as one row per page and vocabulary term."""
    warc_columns = ["warc_filename", "offset"]
    out = new_folder(spark, "tf-idf")
    jobs.build_tfidf_features(
        spark,
        build_features_dir(spark, sf_dir, keep=warc_columns),
        out,
        keep=warc_columns,
    )
    tfidf_df = read_dataset(
        spark,
        out,
        schemas.struct(
            schemas.WEIGHTED_FEATURES, warc_filename=schemas.STRING, offset=schemas.LONG
        ),
    )
    entries = arrays_zip(
        vector_indices("counts"), vector_counts("counts"), vector_values("features")
    )
    terms = tfidf_df.select(
        "url",
        "crawl",
        *warc_columns,
        inline(entries).alias("term_index", "tf", "tf_idf"),
    )
    return features.join_vocabulary(terms, jobs.read_vocabulary(spark, out)).select(
        "url", "crawl", *warc_columns, "term", "tf", "tf_idf"
    )


TF_IDF_SQL = f"""{corpus_sql()}
SELECT url, docs.crawl, warc_filename, "offset", term, tf, tf * idf AS tf_idf
FROM docs JOIN counts USING (doc) JOIN vocabulary USING (term)"""


def domain_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top ten terms per domain by TF-IDF score."""
    docs = Tables(spark, sf_dir).english_documents
    return features.domain_keywords(
        docs, features.with_idf(checkpoint(features.fit_vocabulary(docs)), docs.count())
    )


DOMAIN_KEYWORDS_SQL = f"""{corpus_sql()}
SELECT domain, (row_number() OVER (PARTITION BY domain ORDER BY round(score, 9) DESC, term))::INT AS rank,
    term, occurrences, score
FROM (
    SELECT domain, term, sum(tf)::BIGINT AS occurrences, sum(tf) * any_value(idf) AS score
    FROM counts JOIN vocabulary USING (term) WHERE domain IS NOT NULL GROUP BY domain, term
) QUALIFY rank <= 10"""


def vectorize_new_crawl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute count vectors for the latest crawl using a saved vocabulary fitted on the other crawls."""
    tables = Tables(spark, sf_dir)
    features_dir = new_folder(spark, "features")
    curated_path = tables.path("curated_pages")
    paths = tables.paths()
    training_docs = jobs.read_documents(
        spark, curated_path, paths, skip_crawls=[LATEST_CRAWL]
    )
    jobs.write_vocabulary(features.fit_vocabulary(training_docs), features_dir)
    features_df = jobs.vectorize_crawl(
        spark, curated_path, LATEST_CRAWL, features_dir, paths
    )
    indices = vector_indices("features").alias("term_indices")
    counts = vector_counts("features").alias("term_counts")
    return features_df.select("url", "domain", indices, counts, "unknown_tokens")


VECTORIZE_NEW_CRAWL_SQL = f"""{corpus_sql(f"crawl <> '{LATEST_CRAWL}'")}
SELECT url, domain, coalesce(indices, []) AS term_indices, coalesce(tfs, []) AS term_counts,
    coalesce(unknown, 0)::BIGINT AS unknown_tokens
FROM docs LEFT JOIN vectors USING (doc)
    LEFT JOIN (SELECT doc, sum(tf) AS unknown FROM counts ANTI JOIN vocabulary USING (term) GROUP BY doc) USING (doc)
WHERE crawl = '{LATEST_CRAWL}'"""


def language_classifier(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict page languages for the latest crawl using a detector trained on the other crawls."""
    pages = filter_labelled_pages(Tables(spark, sf_dir)["curated_pages"]).select(
        "url", "crawl", "lang", "text"
    )
    is_latest = col("crawl") == LATEST_CRAWL
    predictions = train_language_model(pages.filter(~is_latest)).predict(
        pages.filter(is_latest)
    )
    return predictions.select(
        "url", "lang", length("text").alias("text_chars"), "predicted_lang"
    )


def _format_vectors(features_df: DataFrame) -> DataFrame:
    return features_df.select(
        *schemas.PAGE_LABELS.names,
        vector_size("features").alias("vocabulary_size"),
        vector_indices("features").alias("term_indices"),
        vector_counts("features").alias("term_counts"),
    )
