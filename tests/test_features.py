"""Edge-case tests for vocabularies and feature vectors."""

import pytest

from crawlframe import schemas
from crawlframe.operators import features
from crawlframe.operators.topics import format_doc_topics
from crawlframe.plans import topics as jobs
from crawlframe.queries.features import FIT_VOCABULARY_SQL
from crawlframe.queries.inputs import Tables
from crawlframe.sources.datasets import write_dataset
from tests.support import assert_same_rows, create_df, run_sql


@pytest.mark.parametrize(
    "max_ranked",
    [0, features.MAX_RANKED_TERMS],
    ids=["thinned first", "ranked at once"],
)
@pytest.mark.parametrize("size", [1, 1_000, 50_000])
def test_vocabulary_keeps_top_terms_by_count_then_term(
    spark, sample_dir, monkeypatch, max_ranked, size
):
    monkeypatch.setattr(features, "MAX_RANKED_TERMS", max_ranked)
    vocabulary_df = features.fit_vocabulary(
        Tables(spark, sample_dir).english_documents, size=size
    )
    assert_same_rows(
        vocabulary_df,
        run_sql(sample_dir, f"{FIT_VOCABULARY_SQL} WHERE term_index < {size}"),
    )


def build_features(spark, base_dir, texts: list[str]) -> None:
    pages = [{"crawl": "A", "lang": "en", "text": text} for text in texts]
    write_dataset(create_df(spark, pages, schemas.CURATED), f"{base_dir}/curated")
    jobs.build_features(spark, f"{base_dir}/curated", f"{base_dir}/features")


def test_empty_vocabulary_yields_all_zero_topic_distributions(spark, tmp_path):
    build_features(spark, tmp_path, ["too few", "documents"])
    jobs.build_tfidf_features(spark, f"{tmp_path}/features", f"{tmp_path}/weighted")
    jobs.run_topics(spark, f"{tmp_path}/weighted", f"{tmp_path}/topics", k=2)
    jobs.score_crawl(
        spark,
        f"{tmp_path}/curated",
        "A",
        f"{tmp_path}/features",
        f"{tmp_path}/topics",
        f"{tmp_path}/new",
    )
    for output_dir in ("topics", "new"):
        doc_topics_df = format_doc_topics(
            jobs.read_doc_topics(spark, f"{tmp_path}/{output_dir}")
        )
        assert doc_topics_df.collect() == [(0, [0.0, 0.0], None)] * 2
    assert jobs.list_topics(
        spark, f"{tmp_path}/weighted", f"{tmp_path}/topics"
    ).isEmpty()


def test_tfidf_retains_terms_in_every_document_with_zero_weight(spark, tmp_path):
    build_features(spark, tmp_path, ["river river delta"] * 5)
    jobs.build_tfidf_features(spark, f"{tmp_path}/features", f"{tmp_path}/weighted")
    weights_df = jobs.read_features(spark, f"{tmp_path}/weighted").select(
        features.vector_values("features")
    )
    assert weights_df.collect() == [([0.0, 0.0],)] * 5
    jobs.run_topics(
        spark, f"{tmp_path}/weighted", f"{tmp_path}/topics", k=2, max_iter=1
    )
    assert (
        jobs.list_topics(spark, f"{tmp_path}/weighted", f"{tmp_path}/topics").count()
        == 4
    )
