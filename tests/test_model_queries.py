"""Test invariants of the hashing and model-fitting queries that hold regardless of the fitted result."""

import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from crawlframe.operators.language_model import train_language_model
from crawlframe.queries import curation, features, topics
from crawlframe.queries.inputs import LATEST_CRAWL, NESTED_TIERS
from tests.brute_force import parse_work_list, assign_tiers
from tests.support import (
    assert_same_rows,
    collect_dicts,
    create_df,
    run_sql,
    read_table_rows,
)


@pytest.fixture(scope="module")
def docs(sample_dir) -> list[dict]:
    rows = run_sql(sample_dir, features.TEXT_FEATURES_SQL)
    for row in rows:
        row["tokens"] = sum(row["term_counts"])
        row["vector"] = np.bincount(
            np.array(row["term_indices"], int),
            row["term_counts"],
            row["vocabulary_size"],
        )
    return rows


@pytest.fixture(scope="module")
def vocabulary(sample_dir) -> dict[str, dict]:
    return {
        row["term"]: row
        for row in run_sql(sample_dir, f"{features.corpus_sql()} FROM vocabulary")
    }


def check_topic_mixtures(rows: list[dict], column: str = "topic_distribution") -> None:
    for row in rows:
        has_terms = row.get("tokens", 1) > 0
        assert min(row[column]) >= 0 and sum(row[column]) == pytest.approx(
            int(has_terms)
        )
        assert row["top_topic"] == (np.argmax(row[column]) if has_terms else None)
    assert len({row["top_topic"] for row in rows}) > 5


def check_similar_vectors_share_topics(
    vectors: list[np.ndarray], top_topics: list[int]
) -> None:
    normalized = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    similarity = normalized @ normalized.T
    same_topic = np.equal.outer(top_topics, top_topics)
    assert (
        similarity[same_topic & ~np.eye(len(normalized), dtype=bool)].mean()
        > 1.5 * similarity[~same_topic].mean()
    )


def check_term_lists(rows: list[dict]) -> list[list[str]]:
    by_topic = [
        sorted(
            (row for row in rows if row["topic"] == topic), key=lambda row: row["rank"]
        )
        for topic in range(20)
    ]
    for entries in by_topic:
        weights = [entry["weight"] for entry in entries]
        assert [entry["rank"] for entry in entries] == list(range(1, 11))
        assert len({entry["term"] for entry in entries}) == 10
        assert (
            weights == sorted(weights, reverse=True)
            and weights[-1] > 0
            and sum(weights) <= 1
        )
    terms = [[entry["term"] for entry in entries] for entries in by_topic]
    assert len(rows) == 200 and len(set(map(tuple, terms))) > 10
    return terms


@pytest.mark.parametrize("query", [topics.run_topics_job, topics.doc_topics])
def test_topic_mixtures_reflect_document_similarity(spark, sample_dir, docs, query):
    def get_doc_key(row: dict) -> tuple:
        return row["url"], row["crawl"], row["tokens"]

    result = query(spark, sample_dir)
    assert_same_rows(result.drop("topic_distribution", "top_topic"), docs)
    check_topic_mixtures(rows := collect_dicts(result))
    vectors_by_key = {get_doc_key(doc): doc["vector"] for doc in docs}
    nonempty_rows = [row for row in rows if row["tokens"]]
    check_similar_vectors_share_topics(
        [vectors_by_key[get_doc_key(row)] for row in nonempty_rows],
        [row["top_topic"] for row in nonempty_rows],
    )


def test_domain_topic_profiles_reflect_text_similarity(spark, sample_dir, docs):
    check_topic_mixtures(
        rows := collect_dicts(topics.domain_topic_profiles(spark, sample_dir)),
        "profile",
    )
    assert {row["domain"]: row["documents"] for row in rows} == Counter(
        d["domain"] for d in docs if d["tokens"] and d["domain"] is not None
    )
    domain_vectors = [
        sum(doc["vector"] for doc in docs if doc["domain"] == row["domain"])
        for row in rows
    ]
    check_similar_vectors_share_topics(
        domain_vectors, [row["top_topic"] for row in rows]
    )


def test_score_new_crawl_uses_existing_vocabulary(spark, sample_dir):
    result = topics.score_new_crawl(spark, sample_dir)
    vectors = run_sql(sample_dir, features.VECTORIZE_NEW_CRAWL_SQL)
    assert_same_rows(
        result.select("url", "domain", "tokens"),
        [row | {"tokens": sum(row["term_counts"])} for row in vectors],
    )
    check_topic_mixtures(collect_dicts(result))


@pytest.mark.parametrize(
    ("query", "entry"),
    [(topics.topic_terms, "term_index"), (topics.tf_idf_topics, "idf")],
)
def test_top_terms_cooccur(spark, sample_dir, docs, vocabulary, query, entry):
    rows = collect_dicts(query(spark, sample_dir))
    assert all(
        row[entry] == pytest.approx(vocabulary[row["term"]][entry]) for row in rows
    )
    presence = np.sign([doc["vector"] for doc in docs])
    cooccurrence = presence.T @ presence
    pairs = [
        [vocabulary[term]["term_index"] for term in pair]
        for terms in check_term_lists(rows)
        for pair in combinations(terms, 2)
    ]
    assert (
        np.mean([cooccurrence[a, b] for a, b in pairs])
        > 5 * cooccurrence[np.triu_indices_from(cooccurrence, 1)].mean()
    )


def test_topics_from_archives(spark, sample_dir):
    check_term_lists(
        rows := collect_dicts(topics.archives_to_topics(spark, sample_dir))
    )
    english_texts = [
        page["text"].lower()
        for page in parse_work_list(sample_dir)
        if page["lang"] == "en"
    ]
    assert {row["documents"] for row in rows} == {len(english_texts)}
    assert all(sum(row["term"] in text for text in english_texts) >= 5 for row in rows)


def test_topic_coherence_matches_reference(spark, sample_dir, docs, vocabulary):
    presence = {
        term: np.array([doc["vector"][entry["term_index"]] > 0 for doc in docs])
        for term, entry in vocabulary.items()
    }
    rows = topics.topic_coherence(spark, sample_dir).collect()
    assert sorted(row.topic for row in rows) == list(range(20))
    for _, terms, coherence in rows:
        assert coherence == pytest.approx(
            sum(
                math.log(((presence[a] & presence[b]).sum() + 1) / presence[a].sum())
                for a, b in combinations(terms, 2)
            )
        )


def test_log_perplexity_exceeds_entropy_and_decreases_with_iterations(
    spark, sample_dir, docs, vocabulary
):
    tokens = sum(doc["tokens"] for doc in docs)
    entropy = (
        -sum(
            count * math.log(count / doc["tokens"])
            for doc in docs
            for count in doc["term_counts"]
        )
        / tokens
    )
    rows = {
        (row.k, row.max_iter): row
        for row in topics.topic_diagnostics(spark, sample_dir).collect()
    }
    assert {row[2:5] for row in rows.values()} == {(len(docs), len(vocabulary), tokens)}
    assert all(
        row.log_perplexity == -row.log_likelihood / tokens for row in rows.values()
    )
    assert all(
        entropy < rows[k, 20].log_perplexity < rows[k, 10].log_perplexity
        for k in (20, 30, 40)
    )


def test_mean_weights_sum_to_one(spark, odd_dir):
    nonempty_counts = Counter(
        row["crawl"]
        for row in run_sql(odd_dir, features.TEXT_FEATURES_SQL)
        if row["term_counts"]
    )
    drift_df = topics.topic_drift(spark, odd_dir)
    groups = (
        drift_df.groupBy("scope", "tld", "crawl", "documents")
        .sum("mean_weight")
        .collect()
    )
    assert all(group[-1] == pytest.approx(1) for group in groups)
    assert {
        group.crawl: group.documents for group in groups if group.scope == "all"
    } == nonempty_counts
    assert topics.fit_topics(spark, odd_dir).groupBy("documents").sum(
        "prevalence"
    ).collect() == [(nonempty_counts.total(), pytest.approx(1))]


def test_topic_top_pages_are_distinct_and_ranked_by_weight(spark, odd_dir):
    rows = sorted(topics.topic_top_pages(spark, odd_dir).collect())
    url_titles = {
        (row["url"], row["title"]) for row in read_table_rows(odd_dir, "curated_pages")
    }
    assert [(row.topic, row.rank) for row in rows] == [
        (topic, rank) for topic in range(20) for rank in range(1, 6)
    ]
    assert rows == sorted(rows, key=lambda row: (row.topic, -row.weight, row.url))
    assert (
        len({(row.topic, row.url) for row in rows}) == 100
        and {(row.url, row.title) for row in rows} <= url_titles
    )


def test_topic_lineage_links_consecutive_crawls(spark, sample_dir, docs):
    crawls = sorted({doc["crawl"] for doc in docs})
    events = topics.topic_lineage(spark, sample_dir).collect()
    links = [event for event in events if event.similarity is not None]
    assert {(link.previous_crawl, link.crawl) for link in links} == set(
        zip(crawls, crawls[1:])
    )
    active_links = [
        link for link in links if not link.near_empty and not link.previous_near_empty
    ]
    assert (
        np.mean(
            [bool(set(link.terms) & set(link.previous_terms)) for link in active_links]
        )
        > 0.9
    )
    assert len(
        {(event.crawl, event.topic) for event in events if event.topic is not None}
    ) == 20 * len(crawls)
    assert all(
        (event.event in ("appear", "fade")) == (event.similarity is None)
        for event in events
    )


def test_hashing_tf_preserves_counts_up_to_collisions(spark, data_dir):
    hashed_df = features.hashing_tf(spark, data_dir)
    token_rows = run_sql(data_dir, features.REMOVE_STOPWORDS_SQL)
    expected = [
        row | {"tokens": len(row["tokens"]), "terms": len(set(row["tokens"]))}
        for row in token_rows
    ]
    assert_same_rows(hashed_df.drop("buckets", "counts"), expected)
    for row in (rows := hashed_df.collect()):
        assert row.buckets == sorted(set(row.buckets)) and all(
            0 <= bucket < 2**18 for bucket in row.buckets
        )
        assert (
            sum(row.counts) == row.tokens
            and len(row.counts) == len(row.buckets) <= row.terms
        )
    assert sum(len(row.buckets) for row in rows) >= 0.98 * sum(
        row.terms for row in rows
    )


def test_language_classifier_accuracy_on_held_out_crawl(spark, sample_dir):
    labeled_rows = [
        row
        for row in read_table_rows(sample_dir, "curated_pages")
        if row["lang"] not in (None, "und") and any(map(str.isalpha, row["text"] or ""))
    ]
    train_counts = Counter(
        row["lang"] for row in labeled_rows if row["crawl"] != LATEST_CRAWL
    )
    result = features.language_classifier(spark, sample_dir)
    assert_same_rows(
        result.drop("predicted_lang"),
        [
            row | {"text_chars": len(row["text"])}
            for row in labeled_rows
            if row["crawl"] == LATEST_CRAWL
        ],
    )
    eval_rows = [
        row
        for row in result.collect()
        if row.text_chars >= 200 and train_counts[row.lang] >= 5
    ]
    assert np.mean([row.lang == row.predicted_lang for row in eval_rows]) >= 0.95
    assert (
        np.mean(
            [row.lang == row.predicted_lang for row in eval_rows if row.lang != "en"]
        )
        >= 0.9
    )


def test_language_classifier_learns_unsegmented_scripts_despite_label_noise(spark):
    # Synthetic training data; the last example is deliberately mislabeled.
    examples = (
        [("en", "the river and the hill")] * 30
        + [("ja", "これはかわとやまです")] * 2
        + [("ja", "the river " * 500)]
    )
    model = train_language_model(create_df(spark, examples, "lang string, text string"))
    texts_df = create_df(
        spark, [("やまはこれ",), ("THE RIVER AND HILL",), (None,)], "text string"
    )
    assert [row.predicted_lang for row in model.predict(texts_df).collect()] == [
        "ja",
        "en",
        "en",
    ]


def test_describe_topics_returns_valid_term_lists(spark, sample_dir, vocabulary):
    terms_by_index = {entry["term_index"]: term for term, entry in vocabulary.items()}
    rows = [
        {"topic": topic, "rank": rank, "term": terms_by_index[index], "weight": weight}
        for topic, indices, weights in topics.describe_topics(
            spark, sample_dir
        ).collect()
        for rank, (index, weight) in enumerate(zip(indices, weights), 1)
    ]
    check_term_lists(rows)


def test_topics_are_fitted_separately_per_tier(spark, sample_dir):
    stop_words = {
        row["word"].lower()
        for row in read_table_rows(sample_dir, "stop_words")
        if row["lang"] == "en"
    }
    pages = [
        page
        for page in read_table_rows(sample_dir, "curated_pages")
        if page["lang"] == "en" and page["text"] is not None
    ]
    docs_by_tier = {tier: [] for tier in NESTED_TIERS}
    for page in assign_tiers(pages, NESTED_TIERS):
        docs_by_tier[page["tier"]].append(
            set(re.findall("[a-z0-9_]{2,}", page["text"].lower())) - stop_words
        )

    rows = topics.tier_topics_job(spark, sample_dir).collect()
    assert sorted((row.tier, row.topic) for row in rows) == [
        (tier, n) for tier in sorted(docs_by_tier) for n in range(20)
    ]
    for row in rows:
        tier_docs = docs_by_tier[row.tier]
        doc_freq = Counter(term for terms in tier_docs for term in terms)
        pair_scores = [
            (sum(a in terms and b in terms for terms in tier_docs) + 1) / doc_freq[a]
            for a, b in combinations(row.terms, 2)
        ]
        assert (row.documents, row.vocabulary_size) == (
            len(tier_docs),
            sum(count >= 5 for count in doc_freq.values()),
        )
        assert (
            row.coherence == pytest.approx(np.log(pair_scores).sum())
            and len(set(row.terms)) == 10
        )
        assert (
            row.weights == sorted(row.weights, reverse=True)
            and row.weights[-1] > 0
            and sum(row.weights) <= 1
        )


def test_saved_classifier_labels_language_without_stop_words(spark, large_dir):
    pages = curation.relabel_languages_job(spark, large_dir).collect()
    assert len(pages) == len(read_table_rows(large_dir, "capture_offsets"))
    assert "ru" not in {row["lang"] for row in read_table_rows(large_dir, "stop_words")}
    ru_correct, en_correct = [], []
    for page in pages:
        letters = list(filter(str.isalpha, page.text)) or list(
            filter(str.isalpha, page.title)
        )
        assert (page.lang is None) == (page.previous_lang is None)
        assert (page.lang == "und") == (page.previous_lang is not None and not letters)
        ru_correct += [page.lang == "ru"] * (
            2 * sum("а" <= letter.lower() <= "я" for letter in letters) > len(letters)
        )
        en_correct += [page.lang == "en"] * (
            page.previous_lang == "en" and len(page.text) >= 200
        )
    assert (
        min(len(ru_correct), len(en_correct)) >= 20
        and np.mean(ru_correct) >= 0.9
        and np.mean(en_correct) >= 0.9
    )
