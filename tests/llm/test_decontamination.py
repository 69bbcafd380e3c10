"""Test that latent semantic search finds the same benchmark leaks as a brute-force sliding-window scan."""

import random
import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from crawlframe.llm.decontamination import common_subsequence_length, find_leaks
from crawlframe.llm.queries import read_table
from crawlframe.llm.randomized_svd import right_singular_vectors
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_equal,
    documents,
    generate_text,
    load_sample_documents,
)
from tests.support import create_df, read_table_rows


@given(st.text("abc", max_size=80), st.text("abcd", max_size=30))
def test_bit_parallel_lcs_matches_full_dp_table(left, right):
    lengths = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        lengths[i + 1, j + 1] = max(
            lengths[i, j] + (left[i] == right[j]), lengths[i, j + 1], lengths[i + 1, j]
        )
    assert common_subsequence_length(list(left), list(right)) == lengths[-1, -1]


def test_randomized_svd_finds_top_singular_vectors(spark):
    rng = np.random.default_rng(1)
    matrix = (rng.normal(size=(90, 4)) * [40, 20, 10, 5]) @ rng.normal(
        size=(4, 300)
    ) + rng.normal(size=(90, 300))
    rows = [(list(range(300)), row.tolist()) for row in matrix]
    df = create_df(spark, rows, "columns array<int>, values array<double>")
    actual = right_singular_vectors(df.repartition(3), 300, 4)
    assert np.abs(np.linalg.svd(matrix).Vh[:4] @ actual) == pytest.approx(
        np.eye(4), abs=1e-3
    )


@pytest.mark.parametrize("index_chars", [10**6, 400])
def test_flags_copies_and_paraphrases_as_leaks(spark, index_chars):
    def replace_words(text: str, positions: set[int]) -> str:
        return " ".join(
            "instead" if i % 10 in positions else word
            for i, word in enumerate(text.split())
        )

    question = generate_text(1, 40)
    statement = generate_text(2, 30)
    items = [(1, question, "forty two")] * 2 + [
        (None, statement, None),
        (3, None, None),
        (4, "one", ""),
    ]
    cases = [
        (
            f"{generate_text(10, 333)} {question} {generate_text(11, 50)}",
            [(1, 1.0, False)],
        ),
        (
            f"{statement.upper().replace(' ', ',\n')} {question}",
            [(None, 1.0, True), (1, 1.0, False)],
        ),
        (
            f"{generate_text(12, 21)} {replace_words(question, {1, 4, 7})}",
            [(1, 0.7, False)],
        ),
        (
            f"{replace_words(question, {1, 2, 3, 4})} The answer: Forty-two.",
            [(1, 0.6, True)],
        ),
        (replace_words(question, {1, 2, 3, 4}), []),
        (
            " ".join(
                [generate_text(13, 27), *question.split()[11:24], generate_text(14, 9)]
            ),
            [(1, 13 / 40, False)],
        ),
        (
            " ".join(
                [generate_text(15, 27), *question.split()[11:23], generate_text(16, 9)]
            ),
            [],
        ),
        (" ".join(reversed(question.split())) + " forty two", []),
    ]
    rows = [(n, text) for n, (text, _) in enumerate(cases)] + EDGE_CASE_DOCUMENTS
    benchmark = create_df(spark, items, "item_id bigint, text string, answer string")
    actual = find_leaks(
        documents(spark, rows), benchmark, index_chars=index_chars
    ).collect()
    assert all(
        row.contaminated == bool(row.leaks) and row.score == "score" for row in actual
    )
    assert_rows_equal(
        ((row.doc_id, list(map(tuple, row.leaks))) for row in actual),
        [(n, leaks) for n, (_, leaks) in enumerate(cases)]
        + [(doc_id, []) for doc_id, _ in EDGE_CASE_DOCUMENTS],
    )


@pytest.mark.parametrize("long_items", [[], [(9, generate_text(1, 40), None)]])
def test_short_items_are_matched_exactly(spark, long_items):
    # These questions and answers are synthetic.
    items = [
        (1, "Capital of Veldoria?", "Port Anselm"),
        (2, "小明有三个苹果，吃了一个，还剩几个？", "两个"),
        (3, "この町で一番高い建物は何ですか", None),
        (4, "Good morning", None),
        (5, "?", "one"),
    ]
    cases = [
        (
            f"{generate_text(10, 70)} CAPITAL of\nVeldoria: it is Port-Anselm.",
            [(1, 1.0, True)],
        ),
        ("The capital of Veldoria", []),
        ("Port Anselm", []),
        (f"Capital of Veldoria? {generate_text(11, 33)} Port Anselm", []),
        ("请问小明有三个苹果, 吃了一个, 还剩几个? 答案是两个。", [(2, 1.0, True)]),
        ("小明有三个苹果，吃了一个，还剩几个？", [(2, 1.0, False)]),
        ("小明有三个苹果，还剩两个。", []),
        ("問題この町で一番高い建物は何ですか。", [(3, 1.0, True)]),
        ("Good morning", []),
    ]
    rows = [(n, text) for n, (text, _) in enumerate(cases)] + EDGE_CASE_DOCUMENTS
    benchmark = create_df(
        spark, items + long_items, "item_id bigint, text string, answer string"
    )
    actual = find_leaks(documents(spark, rows), benchmark).collect()
    assert_rows_equal(
        ((row.doc_id, list(map(tuple, row.leaks))) for row in actual),
        [(n, leaks) for n, (_, leaks) in enumerate(cases)]
        + [(doc_id, []) for doc_id, _ in EDGE_CASE_DOCUMENTS],
    )


def test_recall_against_brute_force(spark, sample_dir):
    def tokenize(text: str) -> list[str]:
        return re.findall(r"[^\W_]+", text.lower())

    rng = random.Random(4)
    items = {
        row["item_id"]: tokenize(row["text"])
        for row in read_table_rows(sample_dir, "benchmark")
    }
    rows = load_sample_documents(sample_dir)
    # Synthetic paraphrases: about 20% of an item's words are deleted, replaced or followed by an inserted word.
    for n, (_, text) in enumerate(rows[:200]):
        base_words, offset = tokenize(text), rng.randrange(50)
        item = items[n % len(items)]
        variants = (
            [[word]] * 12
            + [[], [rng.choice(base_words)], [word, rng.choice(base_words)]]
            for word in item
        )
        paraphrase = [word for options in variants for word in rng.choice(options)]
        rows.append(
            (5000 + n, " ".join(base_words[:offset] + paraphrase + base_words[offset:]))
        )

    expected = set()
    for doc_id, text in rows:
        doc_words = tokenize(text)
        unique_words = set(doc_words)
        for item_id, item in items.items():
            if sum(word in unique_words for word in item) >= 0.7 * len(item):
                windows = (
                    doc_words[start : start + len(item) * 3 // 2]
                    for start in range(len(doc_words))
                )
                if any(
                    common_subsequence_length(item, window) >= 0.7 * len(item)
                    for window in windows
                ):
                    expected.add((doc_id, item_id))

    leaks = find_leaks(
        documents(spark, rows), read_table(spark, sample_dir, "benchmark")
    ).select("doc_id", "leaks")
    actual = {
        (doc_id, leak.item_id)
        for doc_id, doc_leaks in leaks.collect()
        for leak in doc_leaks
    }
    assert len(expected) > 200
    assert len(actual & expected) >= 0.98 * len(expected)
    assert {pair for pair in actual if pair[0] < 5000} == {
        pair for pair in expected if pair[0] < 5000
    }
