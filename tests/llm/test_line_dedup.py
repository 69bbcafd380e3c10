"""Test that the edit-distance join finds exactly the same near-duplicate lines as an all-pairs comparison."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import concat

from crawlframe.llm import line_dedup
from crawlframe.llm.edit_distance import is_within_edit_distance
from crawlframe.llm.line_dedup import dedup_lines
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    WORD,
    assert_rows_equal,
    deduplicate_and_sort,
    documents,
    generate_text,
)
from tests.support import create_df


def is_within(left: str, right: str, max_edits: int) -> bool:
    if abs(len(left) - len(right)) > max_edits:
        return False
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
        if min(row) > max_edits:
            return False
    return row[-1] <= max_edits


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    for _ in range(num_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", "a", "b", "😀"])
            + text[position + rng.randrange(2) :]
        )
    return text


def test_banded_edit_distance_matches_full_dp_table(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("ab😀", k=rng.randrange(rng.choice([4, 12, 150]))))
        for _ in range(1_500)
    ]
    pairs = create_df(
        spark,
        [(text, apply_random_edits(rng, text, rng.randrange(7))) for text in texts],
        "one string, other string",
    )
    limits = [0, 1, 2, 4]
    for left, right, *actual in pairs.select(
        "*", *(is_within_edit_distance(pairs.one, pairs.other, n) for n in limits)
    ).collect():
        assert actual == [is_within(left, right, limit) for limit in limits], (
            left,
            right,
        )


@pytest.mark.parametrize("max_edits", [2, 3])
def test_removed_lines_and_link_counts_match_brute_force(spark, max_edits):
    rng = random.Random(max_edits)
    base_lines = [generate_text(n, 20)[: 20 + n] for n in range(45)]
    # The last base line has enough variants to force its buckets to be split.
    lines = [
        apply_random_edits(rng, base, rng.randrange(5))
        for base in base_lines * 6 + base_lines[-1:] * 120
    ] + ["", " ", "hi", "ho"] * 9
    lines += [
        apply_random_edits(rng, generate_text(100 + n, 9)[:n], num_edits)
        for n in range(1, 24)
        for num_edits in range(5)
    ]
    rng.shuffle(lines)
    rows = [(n, "\n".join(lines[n::40])) for n in range(40)]
    rows += [rows[3], (None, rows[5][1])]

    sorted_documents = deduplicate_and_sort(rows)
    first_occurrences = {}
    for document in sorted_documents:
        for position, line in enumerate(document[1].split("\n")):
            first_occurrences.setdefault(line, (document, position))
    similar_pairs = [
        pair
        for pair in combinations(filter(WORD.search, first_occurrences), 2)
        if is_within(*pair, max_edits)
    ]
    near_duplicates = {later_line for _, later_line in similar_pairs}

    def build_expected_row(document: tuple) -> tuple:
        doc_lines = document[1].split("\n")
        keep_mask = [
            not WORD.search(line)
            or (
                first_occurrences[line] == (document, i) and line not in near_duplicates
            )
            for i, line in enumerate(doc_lines)
        ]
        return (
            document[0],
            "\n".join(line for line, keep in zip(doc_lines, keep_mask) if keep),
            sum(bool(WORD.search(line)) for line in doc_lines),
            keep_mask.count(False),
            sum(first_occurrences[line][0] == document for line in near_duplicates),
            sum(
                first_occurrences[line][0] == document
                for pair in similar_pairs
                for line in pair
            ),
        )

    actual = dedup_lines(documents(spark, rows), max_edits)
    assert len(similar_pairs) > 500
    actual = actual.select(
        "doc_id", "text", "n_lines", "n_removed", "n_similar", "n_links"
    )
    assert_rows_equal(actual.collect(), map(build_expected_row, rows))


def test_removes_near_duplicate_short_lines(spark):
    rows = [
        (1, "Read more\nSubscribe to our letter\nOK"),
        (2, "Read more!\nSubscribe to our letters.\nOk\nImprint"),
    ]
    actual = dedup_lines(documents(spark, rows)).select(
        "doc_id", "text", "n_similar", "n_links"
    )
    assert_rows_equal(actual.collect(), [(*rows[0], 0, 3), (2, "Imprint", 3, 3)])


def test_preserves_lines_and_columns_of_edge_case_documents(spark):
    long_line = generate_text(1, 10_000)
    rows = [*EDGE_CASE_DOCUMENTS, (1, long_line), (2, f"X{long_line[1:-1]}Y")]
    actual = dedup_lines(documents(spark, rows)).select(
        "doc_id", "text", "n_removed", concat("line", "doc")
    )
    assert_rows_equal(
        actual.collect(),
        ((n, "" if n == 2 else text or "", int(n == 2), "linedoc") for n, text in rows),
    )


def test_bucket_split_avoids_row_explosion_for_templated_lines(spark, monkeypatch):
    rng = random.Random(8)
    row_counts = []
    original_subdivided = line_dedup._subdivided

    def spy_subdivided(hot_buckets_df, *args):
        split_df = original_subdivided(hot_buckets_df, *args)
        row_counts.extend((hot_buckets_df.count(), split_df.count()))
        return split_df

    monkeypatch.setattr(line_dedup, "_subdivided", spy_subdivided)
    names = ["".join(rng.choices("abcdefghijklmnopqrstuvwx", k=80)) for _ in range(300)]
    rows = [
        (n, f"{generate_text(1, 20)} {name} {generate_text(2, 20)}")
        for n, name in enumerate([*names, f"{names[7]}yz"])
    ]
    actual = (
        dedup_lines(documents(spark, rows))
        .filter("n_links > 0")
        .select("doc_id", "n_similar", "n_links")
    )
    assert_rows_equal(actual.collect(), [(7, 0, 1), (300, 1, 1)])
    count_before, count_after = row_counts
    assert count_before >= 600 and count_after < count_before
