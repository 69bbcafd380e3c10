"""Test that the CRF computes exact marginals and detects toxic words in held-out documents."""

import random
import zlib
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlframe.llm.crf import SpanTagger, forward_backward
from crawlframe.llm.queries import toxicity_scores
from crawlframe.llm.toxicity import fit_tagger, label_tokens, score_toxicity
from crawlframe.llm.words import Words
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents, generate_text
from tests.support import create_df, read_table_rows

# Synthetic insults used as test data.
INSULTS = ["zorgling", "zorgface", "quibbox", "Blÿx"]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.floats(-6, 6), st.booleans()), min_size=1, max_size=7),
    st.floats(-5, 5),
)
def test_marginals_match_brute_force(sequence, transition_weight):
    scores, is_first = map(np.array, zip(*sequence))
    is_first[0] = True
    tag_sequences = np.array(list(product([0, 1], repeat=len(sequence))))
    transition_features = tag_sequences * np.roll(tag_sequences, 1, axis=1) * ~is_first
    weights = np.exp(
        tag_sequences @ scores + transition_weight * transition_features.sum(axis=1)
    )
    actual = forward_backward(scores, transition_weight, is_first)
    assert np.array(actual) == pytest.approx(
        np.array([weights @ tag_sequences, weights @ transition_features])
        / weights.sum()
    )


def test_tagger_learns_context_from_span_labels():
    """A word that is toxic in only one phrase is not tagged in other contexts."""
    phrases = [("go away now", [(0, 11)]), ("far away land", []), ("go home now", [])]
    examples = [
        (f"{phrase} {generate_text(n, 6)}", spans)
        for n in range(30)
        for phrase, spans in phrases
    ]
    tagger = SpanTagger.fit(*zip(*examples))
    assert tagger.coupling > 0
    assert (
        list(tagger.marginals(Words(["Go away now, friend", "far away land"])) > 0.5)
        == [True] * 3 + [False] * 4
    )


def test_tagger_learns_toxic_spans_from_document_labels(spark):
    rng = random.Random(1)
    non_toxic_words = generate_text(1, 300).split()
    rows = []
    for n in range(700):
        words = rng.choices(non_toxic_words, k=60) + rng.choices(
            INSULTS, k=2 * (n % 7 == 0)
        )
        rows.append((n, "😀 " + ", ".join(rng.sample(words, len(words)))))
    rows += [(700, "you ZORGHEAD"), *EDGE_CASE_DOCUMENTS]
    labels = [(n, int(n % 7 == 0)) for n in range(500)] + [
        (0, 0),
        (1, 0),
        (2, None),
        (None, 1),
        (9001, 1),
        (12345, 1),
    ]

    corpus_df = documents(spark, rows)
    tagger = fit_tagger(
        label_tokens(corpus_df, create_df(spark, labels, "doc_id bigint, toxic int"))
    )
    actual = score_toxicity(corpus_df, tagger).collect()
    assert len(actual) == len(rows)
    for row in actual:
        toxic_words = [
            word for start, end in row.spans for word in row.text[start:end].split(", ")
        ]
        assert (
            row.predicted == (row.score >= 0.5) == bool(toxic_words)
            and row.kept == "kept"
        )
        if row.doc_id != 700:
            assert toxic_words == [
                word for word in (row.text or "")[2:].split(", ") if word in INSULTS
            ]
    scores = {row.doc_id: row.score for row in actual}
    assert scores[9001] == scores[9002] == 0 and scores[700] > 10 * scores[9004]


def test_held_out_accuracy_on_sample(spark, large_dir):
    scores_df = toxicity_scores(spark, large_dir)
    assert scores_df.dtypes[1:4] == [
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    predictions = {row.doc_id: row for row in scores_df.collect()}
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    held_out = [
        row
        for row in read_table_rows(large_dir, "labels")
        if predictions[row["doc_id"]].held_out
    ]
    recall, false_positive_rate = (
        np.mean(
            [
                predictions[row["doc_id"]].predicted
                for row in held_out
                if row["toxic"] == label
            ]
        )
        for label in (1, 0)
    )
    assert recall >= 0.9 and false_positive_rate <= 0.01
