"""Topic models recover synthetic themes, and topic reports match brute-force implementations."""

import math
import random
from collections import Counter
from functools import partial
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from crawlframe import schemas
from crawlframe.operators import topic_reports
from crawlframe.operators.topic_likelihood import log_likelihood
from crawlframe.operators.topic_lineage import fit_topics_per_crawl, trace_lineage
from crawlframe.operators.topics import Corpus, TopicModel, fit_topics
from crawlframe.plans import topics as jobs
from crawlframe.sources.datasets import write_dataset
from tests.support import (
    assert_same_rows,
    list_data_files,
    collect_dicts,
    create_df,
    get_physical_plan,
)

NUM_TOPICS = 6
THEMES = ("river", "orbit", "court")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> Path:
    """Write curated pages on three themes with disjoint vocabularies; fit features and topics on all crawls but C."""
    rng = random.Random(5)
    root = tmp_path_factory.mktemp("themes")
    pages = [
        {
            "url": rng.choice(
                [f"https://{theme}.example.edu/{rng.randrange(40)}"] * 9 + [None]
            ),
            "domain": theme,
            "tld": rng.choice(["edu", "gov", None] if crawl != "B" else ["edu"]),
            "crawl": crawl,
            "lang": "en",
            "title": f"Page {rng.random()}",
            "text": " ".join(
                f"{theme}{rng.randrange(15)} the" for _ in range(rng.randrange(10, 60))
            ),
        }
        for crawl in "ABCD"
        for theme in THEMES * 40
    ]
    blank_pages = [
        {"url": "blank", "crawl": crawl, "lang": "en", "text": text}
        for crawl in "AC"
        for text in ("", f"the only{crawl}")
    ]
    write_dataset(
        create_df(spark, pages + pages[:5] + blank_pages, schemas.CURATED),
        f"{root}/curated",
    )
    jobs.build_features(
        spark, f"{root}/curated", f"{root}/features", skip_crawls=["C"], keep=["title"]
    )
    jobs.run_topics(
        spark, f"{root}/features", f"{root}/topics", k=NUM_TOPICS, keep=["title"]
    )
    return root


@pytest.fixture(scope="module")
def doc_topics(spark, folder):
    return jobs.read_doc_topics(spark, f"{folder}/topics", keep=["title"])


@pytest.fixture(scope="module")
def docs(doc_topics) -> list[dict]:
    return [
        doc | {"mixture": doc["topicDistribution"].toArray()}
        for doc in collect_dicts(doc_topics)
        if doc["features"].numNonzeros()
    ]


def test_saved_model_classifies_held_out_crawl_by_theme(spark, folder, docs):
    topic_theme_counts = Counter(
        (doc["mixture"].argmax(), doc["domain"]) for doc in docs
    )
    theme_by_topic = {
        topic: theme for (topic, theme), _ in reversed(topic_theme_counts.most_common())
    }
    jobs.score_crawl(
        spark,
        f"{folder}/curated",
        "C",
        f"{folder}/features",
        f"{folder}/topics",
        f"{folder}/scored",
    )
    scored_pages = jobs.read_doc_topics(spark, f"{folder}/scored").collect()
    assert len(scored_pages) == 122
    for page in scored_pages:
        mixture = page.topicDistribution.toArray()
        assert mixture.sum() == pytest.approx(0 if page.url == "blank" else 1)
        assert page.url == "blank" or theme_by_topic[mixture.argmax()] == page.domain


def test_each_theme_is_recovered_as_distinct_topic(spark, folder):
    terms = jobs.list_topics(spark, f"{folder}/features", f"{folder}/topics").collect()
    themes_by_topic = [
        {row.term[:5] for row in terms if row.topic == topic}
        for topic in range(NUM_TOPICS)
    ]
    assert all({theme} in themes_by_topic for theme in THEMES)


def test_fit_is_independent_of_input_partitioning(spark, folder):
    refitted_model = fit_topics(
        jobs.read_features(spark, f"{folder}/features").repartition(7), NUM_TOPICS
    )
    saved_model = TopicModel.load(spark, f"{folder}/topics/model")
    assert refitted_model.lda.topicsMatrix().toArray() == pytest.approx(
        saved_model.lda.topicsMatrix().toArray(), rel=1e-6
    )


def test_log_likelihood_bound_matches_mllib(spark, folder):
    lda = TopicModel.load(spark, f"{folder}/topics/model").lda
    features_df = jobs.read_features(spark, f"{folder}/features")
    assert log_likelihood(lda, features_df) == pytest.approx(
        lda.logLikelihood(features_df), rel=1e-3
    )


def test_coherence_matches_brute_force(spark, folder, docs):
    vocabulary_df = jobs.read_vocabulary(spark, f"{folder}/features")
    term_by_id = {row.term_index: row.term for row in vocabulary_df.collect()}
    term_ids_by_topic = [list(range(10)), [44, 3, 20], [7]]

    def count_docs_containing(*term_ids: int) -> int:
        return sum(set(term_ids) <= set(doc["features"].indices) for doc in docs)

    expected = [
        {
            "topic": topic,
            "terms": [term_by_id[term_id] for term_id in term_ids],
            "coherence": sum(
                math.log((count_docs_containing(a, b) + 1) / count_docs_containing(a))
                for a, b in combinations(term_ids, 2)
            ),
        }
        for topic, term_ids in enumerate(term_ids_by_topic)
    ]
    topics_df = create_df(
        spark,
        [
            (topic, term_ids, [0.1] * len(term_ids))
            for topic, term_ids in enumerate(term_ids_by_topic)
        ],
        schemas.MODEL_TOPICS,
    )
    assert_same_rows(
        topic_reports.topic_coherence(
            topics_df, jobs.read_features(spark, f"{folder}/features"), vocabulary_df
        ),
        expected,
    )


def test_drift_matches_brute_force(doc_topics, docs):
    expected = []
    for scope, tld in [("all", None), ("tld", "edu"), ("tld", "gov")]:
        previous_crawl, previous_means = None, None
        for crawl in "ABD":
            if mixtures := [
                doc["mixture"]
                for doc in docs
                if doc["crawl"] == crawl and tld in (None, doc["tld"])
            ]:
                means = np.mean(mixtures, axis=0)
                group = {
                    "scope": scope,
                    "tld": tld,
                    "crawl": crawl,
                    "documents": len(mixtures),
                    "previous_crawl": previous_crawl,
                }
                for topic, mean in enumerate(means):
                    expected.append(
                        group
                        | {
                            "topic": topic,
                            "mean_weight": mean,
                            "change": previous_crawl and mean - previous_means[topic],
                        }
                    )
                previous_crawl, previous_means = crawl, means
    assert_same_rows(topic_reports.topic_drift(doc_topics), expected)


def test_profiles_match_brute_force(doc_topics, docs):
    profiles = topic_reports.topic_profiles(doc_topics, NUM_TOPICS).collect()
    assert sorted(row.domain for row in profiles) == sorted(THEMES)
    for domain, doc_count, profile, top_topic in profiles:
        mixtures = [doc["mixture"] for doc in docs if doc["domain"] == domain]
        assert (doc_count, top_topic) == (len(mixtures), np.argmax(profile))
        assert profile == pytest.approx(np.mean(mixtures, axis=0))


@pytest.mark.parametrize("n", [1, 5, 500])
def test_top_pages_match_brute_force(doc_topics, docs, n):
    expected = []
    for topic in range(NUM_TOPICS):
        best_doc_by_url = {
            doc["url"]: doc
            for doc in sorted(
                docs, key=lambda doc: (doc["mixture"][topic], doc["title"])
            )
            if doc["url"]
        }
        top_docs = sorted(
            best_doc_by_url.values(),
            key=lambda doc: (-doc["mixture"][topic], doc["url"]),
        )[:n]
        expected += [
            doc | {"topic": topic, "rank": rank, "weight": doc["mixture"][topic]}
            for rank, doc in enumerate(top_docs, 1)
        ]
    assert_same_rows(topic_reports.topic_top_pages(doc_topics, n), expected)


def test_lineage_classifies_all_event_types(spark):
    topics_by_crawl = {
        "A": [[0], [1, 2], [3], [4], [5], [7, 8], [7]],
        "B": [[0], [1], [2], [3, 4], [6], [7], [8]],
    }
    rows = [
        (topic, term_ids, [0.1] * len(term_ids), crawl, 0.2)
        for crawl in topics_by_crawl
        for topic, term_ids in enumerate(topics_by_crawl[crawl])
    ]
    topics_df = create_df(
        spark,
        rows,
        schemas.struct(
            schemas.MODEL_TOPICS, crawl=schemas.STRING, prevalence=schemas.DOUBLE
        ),
    )
    vocabulary_df = create_df(
        spark, [(n, f"w{n}", 1, 1) for n in range(9)], schemas.VOCABULARY
    )
    events_df = trace_lineage(topics_df, vocabulary_df, ["A", "B"])
    assert (
        events_df.filter("crawl = 'A'").select("previous_crawl", "event").collect()
        == [(None, "appear")] * 7
    )
    second_crawl_df = events_df.filter("crawl = 'B'").select(
        "previous_topic", "topic", "event", F.round("similarity", 2)
    )
    assert set(second_crawl_df.collect()) == {
        (0, 0, "continue", 1.0),
        *[(1, 1, "split", 0.71), (1, 2, "split", 0.71)],
        *[(2, 3, "merge", 0.71), (3, 3, "merge", 0.71)],
        *[(4, None, "fade", None), (None, 4, "appear", None)],
        *[(5, 5, "regroup", 0.71), (5, 6, "split", 0.71), (6, 5, "merge", 1.0)],
    }


def test_lineage_compares_full_term_distributions_of_all_topic_pairs(spark, folder):
    features_df = jobs.read_features(spark, f"{folder}/features")
    vocabulary_df = jobs.read_vocabulary(spark, f"{folder}/features")
    unit_vectors = {}
    for crawl in "AB":
        weights = (
            fit_topics(features_df.filter(col("crawl") == crawl), NUM_TOPICS, 8)
            .lda.topicsMatrix()
            .toArray()
        )
        unit_vectors[crawl] = weights / np.linalg.norm(weights, axis=0)
    events_df = trace_lineage(
        fit_topics_per_crawl(features_df, "AB", NUM_TOPICS, 8),
        vocabulary_df,
        "AB",
        min_similarity=0,
    )
    links = sorted(
        events_df.filter("crawl = 'B'").collect(),
        key=lambda link: (link.previous_topic, link.topic),
    )
    assert [link.similarity for link in links] == pytest.approx(
        (unit_vectors["A"].T @ unit_vectors["B"]).ravel(), rel=1e-5
    )
    assert all(
        link.near_empty == (link.prevalence < 0.1 / NUM_TOPICS) for link in links
    )


@pytest.mark.parametrize(
    "report",
    [topic_reports.topic_drift, partial(topic_reports.topic_profiles, k=NUM_TOPICS)],
)
def test_report_runs_inference_udf_once_after_repartition(spark, folder, report):
    model = TopicModel.load(spark, f"{folder}/topics/model")
    mixtures_df = model.mixtures(jobs.read_features(spark, f"{folder}/features"))
    post_shuffle_plan, pre_shuffle_plan = get_physical_plan(report(mixtures_df)).split(
        "RoundRobinPartitioning"
    )
    assert (post_shuffle_plan.count("UDF("), pre_shuffle_plan.count("UDF(")) == (1, 0)


def test_rejects_oversized_model(spark, folder):
    with pytest.raises(ValueError, match="topics of 45 terms"):
        Corpus(jobs.read_features(spark, f"{folder}/features")).fit(
            k=500_000, max_iter=1
        )


def test_report_summarizes_saved_run_without_modifying_it(
    spark, folder, docs, tmp_path
):
    original_files = list_data_files(folder)
    report_df = jobs.report_topics(
        spark, f"{folder}/features", f"{folder}/topics", "A", "D", str(tmp_path)
    )
    crawls = {"before": "A", "after": "D"}
    mixtures_by_period = {
        period: [doc["mixture"] for doc in docs if doc["crawl"] == crawl]
        for period, crawl in crawls.items()
    }
    terms = sorted(
        jobs.list_topics(spark, f"{folder}/features", f"{folder}/topics").collect()
    )
    expected = []
    for topic in range(NUM_TOPICS):
        row = {
            "topic": topic,
            "pages": sum(doc["mixture"].argmax() == topic for doc in docs),
        }
        row |= {
            f"{column}s": [term[column] for term in terms if term.topic == topic]
            for column in ("term", "weight")
        }
        for period, mixtures in mixtures_by_period.items():
            row |= {
                f"documents_{period}": len(mixtures),
                f"mean_{period}": np.mean(mixtures, axis=0)[topic],
            }
        expected.append(row | {"change": row["mean_after"] - row["mean_before"]})
    assert_same_rows(report_df.drop("coherence"), expected)
    assert list_data_files(folder) == original_files
