"""Test suffix sorting against a naive sort, and byte-level deduplication against brute-force window counts."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from crawlframe.llm.difference_cover import COVER, PERIOD, SuffixSorter
from crawlframe.llm.queries import repeated_byte_digests
from crawlframe.llm.suffix_dedup import dedup_byte_strings
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_equal,
    deduplicate_and_sort,
    documents,
    generate_text,
    find_runs,
    load_sample_documents,
)

REPEATS = st.tuples(
    st.sampled_from([b"\0", b"a", b"ab", b"\xff\0b"]), st.integers(1, 200)
)


def brute_force_dedup(rows: list[tuple], length: int) -> list[tuple]:
    def hash_windows(content: bytes) -> list[int]:
        return [
            hash(content[start : start + length])
            for start in range(len(content) - length + 1)
        ]

    window_counts = Counter(
        window
        for _, text in deduplicate_and_sort(rows)
        for window in hash_windows(text.encode())
    )
    results = []
    for doc_id, text in rows:
        content = (text or "").encode()
        is_removed = np.zeros(len(content), bool)
        for start, end in find_runs(
            window_counts[window] > 1 for window in hash_windows(content)
        ):
            is_removed[start : end + length - 1] = True
        retained_bytes = np.frombuffer(content, np.uint8)[~is_removed].tobytes()
        results.append(
            (
                doc_id,
                len(content),
                int(is_removed.sum()),
                find_runs(is_removed),
                retained_bytes,
            )
        )
    return results


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None)
@given(st.lists(REPEATS, min_size=1, max_size=6))
def test_concatenated_buckets_match_suffix_array(repeats):
    text = b"".join(pattern * count for pattern, count in repeats) * 2
    buckets = SuffixSorter(text).buckets(np.arange(len(text)), bucket_size=50)
    assert [start for sorted_starts, _ in buckets for start in sorted_starts] == sorted(
        range(len(text)), key=lambda pos: text[pos:]
    )


@pytest.mark.parametrize(
    ("length", "max_bucket_pieces"), [(400, 4_096), (400, 3), (20, 4_096)]
)
def test_removed_bytes_match_brute_force(spark, length, max_bucket_pieces):
    rng = random.Random(length)
    base_text = generate_text(1, 600)
    boundary_text = "".join(rng.choices("ABCDEFGH", k=2 * length))
    texts = [
        f"{generate_text(n, 30)}{base_text[(pos := rng.randrange(3_000)) : pos + rng.randrange(900)]}{n}"
        for n in range(2, 50)
    ]
    texts += [
        f"1{boundary_text[:length]}2",
        f"3{boundary_text[:length]}4",
        f"5{boundary_text[length + 1 :]}6",
        f"7{boundary_text[length + 1 :]}8",
    ]
    texts += [
        "z" * length,
        "y" * (length + 1),
        "xw" * 150_000,
        f"{generate_text(60, 90)} - {generate_text(60, 90)}",
    ]
    texts += [
        generate_text(61, 100),
        generate_text(61, 100)[: length // 2],
        EDGE_CASE_DOCUMENTS[-1][1][230_000:270_000],
    ]
    rows = list(enumerate(texts)) + EDGE_CASE_DOCUMENTS
    actual = dedup_byte_strings(
        documents(spark, rows), length, max_bucket_pieces
    ).collect()
    assert {row.piece for row in actual} == {"piece"}
    assert_rows_equal(
        (
            (
                row.doc_id,
                row.n_bytes,
                row.n_removed,
                list(map(tuple, row.spans)),
                bytes(row.kept),
            )
            for row in actual
        ),
        brute_force_dedup(rows, length),
    )


def test_digests_match_brute_force_on_sample(spark, sample_dir):
    actual_df = repeated_byte_digests(spark, sample_dir)
    assert actual_df.columns == [
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        "kept_sha256",
    ]
    assert [dtype for _, dtype in actual_df.dtypes] == ["bigint"] * 4 + ["string"]
    expected = brute_force_dedup(load_sample_documents(sample_dir), 400)
    expected_digests = (
        (*leading_fields, len(spans), hashlib.sha256(retained_bytes).hexdigest())
        for *leading_fields, spans, retained_bytes in expected
    )
    assert_rows_equal(actual_df.collect(), expected_digests)
