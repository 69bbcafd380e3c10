"""Test that compact windows cover each passage exactly once and that passage deduplication matches brute force."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, coalesce, count, lit

from crawlframe.llm import similar_ranges, substring_dedup
from crawlframe.llm.compact_windows import build_compact_windows, find_overlap_regions
from crawlframe.llm.queries import deduplicated_passages
from crawlframe.llm.similar_ranges import (
    RunLengthShingles,
    find_candidate_ranges,
    mark_probe_shingles,
)
from crawlframe.llm.substring_dedup import (
    PassageRules,
    _find_repeated_ranges,
    dedup_passages,
)
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    assert_rows_equal,
    documents,
    generate_text,
    find_runs,
    load_sample_documents,
)


def hash_shingles(words: list, size: int = 5) -> list[int]:
    return [
        hash(tuple(words[pos : pos + size])) for pos in range(len(words) - size + 1)
    ]


def apply_random_edits(
    rng: random.Random, words: list, n_edits: int, replacement_words: list
) -> list:
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words = (
            words[:pos]
            + rng.choices(replacement_words, k=rng.randrange(3))
            + words[pos + rng.randrange(2) :]
        )
    return words


def find_duplicate_word_positions(
    target_shingles: list[int],
    source_shingles: list[int],
    rules: PassageRules = PassageRules(),
) -> set[int]:
    """Brute-force the word positions in target ranges similar to a source range with the same first and last shingle."""
    matches = [
        (i, j)
        for i, target_hash in enumerate(target_shingles)
        for j, source_hash in enumerate(source_shingles)
        if target_hash == source_hash
    ]
    positions = set()
    for target_first, source_first in matches:
        for target_last, source_last in matches:
            if target_last - target_first + 1 >= rules.min_shingles:
                target_set = set(target_shingles[target_first : target_last + 1])
                source_set = set(source_shingles[source_first : source_last + 1])
                if (
                    len(target_set & source_set) / len(target_set | source_set)
                    >= rules.similarity
                ):
                    positions.update(
                        range(target_first, target_last + rules.shingle_words)
                    )
    return positions


@pytest.fixture
def visited(monkeypatch) -> list:
    """Record the number of ``rows`` sent to verification and the ``pairs`` they encode, per batch of candidate sources."""
    batch_counts = []
    original_verify = substring_dedup._verified_visits

    def spy_verify(candidates_df, *args):
        pair_count = coalesce(F.sum(bit_count("members")), lit(0))
        batch_counts.append(
            candidates_df.agg(
                count("*").alias("rows"), pair_count.alias("pairs")
            ).first()
        )
        return original_verify(candidates_df, *args)

    monkeypatch.setattr(substring_dedup, "_verified_visits", spy_verify)
    return batch_counts


@settings(deadline=None)
@given(st.lists(st.integers(0, 9), min_size=1, max_size=40), st.integers(1, 8))
def test_each_passage_maps_to_one_window_centered_on_its_min_hash(values, width):
    size = len(values)
    hashes = np.array(values * 2, np.uint64) << 40
    positions = np.tile(np.arange(size), 2)
    windows = build_compact_windows(
        hashes, positions, np.array([0, size]), np.array([size, 2 * size]), width
    ).T
    for start in range(size, 2 * size):
        for end in range(start + width, 2 * size + 1):
            [center] = [
                center
                for left, center, right in windows
                if left <= start <= center < end <= right
            ]
            assert hashes[center] == hashes[start:end].min()


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(1, 9)), min_size=1, max_size=12),
    st.integers(1, 3),
)
def test_overlap_regions_match_per_position_counts(intervals, min_depth):
    starts, lengths = np.array(intervals).T
    meets_min_depth = [
        ((starts <= pos) & (pos < starts + lengths)).sum().item() >= min_depth
        for pos in range(40)
    ]
    assert list(
        zip(*find_overlap_regions(starts, starts + lengths, min_depth, bridge=0))
    ) == find_runs(meets_min_depth)


@pytest.mark.parametrize(
    "rules, length, vocabulary",
    [
        (PassageRules(), 130, 10**6),
        (PassageRules(16, 2), 36, 6),
        (PassageRules(16, 1), 30, 25),
    ],
)
def test_verification_matches_brute_force_with_multiple_edits(
    rules, length, vocabulary
):
    rng = random.Random(length)
    for case in range(150):
        source = [rng.randrange(vocabulary) for _ in range(length)]
        target = apply_random_edits(
            rng, source, rng.randrange(2, 8), list(range(-30, -2))
        )
        if case % 3 == 0:
            a, b, c = sorted(rng.sample(range(len(target)), 3))
            target = target[:a] + target[b:c] + target[a:b] + target[c:]
        target_shingles = hash_shingles(target, rules.shingle_words)
        source_shingles = hash_shingles(source, rules.shingle_words)
        repeated_ranges = _find_repeated_ranges(
            np.array(target_shingles), np.array(source_shingles), rules
        )
        actual = {
            pos
            for first, last, _ in repeated_ranges
            for pos in range(first, last + rules.shingle_words)
        }
        assert actual == find_duplicate_word_positions(
            target_shingles, source_shingles, rules
        )


def test_removes_only_injected_duplicate_passages(spark):
    def replace_every_nth_word(passage: str, interval: int) -> str:
        return " ".join(
            "other" if pos % interval == interval // 2 else word
            for pos, word in enumerate(passage.split())
        )

    rows, expected = [], []
    for n in range(120):
        original = generate_text(n, [50, 130, 49, 130][n % 4])
        variant = [
            original.upper(),
            replace_every_nth_word(original, 65),
            original,
            replace_every_nth_word(original, 12),
        ][n % 4]
        prefix = generate_text(1000 + n, n)
        suffix = generate_text(2000 + n, 70)
        is_duplicate = n % 4 < 2
        source = f"{generate_text(3000 + n, 200 - n)}. {original}! {generate_text(4000 + n, n)}"
        rows += [(n, source), (500 + n, f"{prefix}\n{variant}\n{suffix}")]
        expected += [(n, source, [], is_duplicate)]
        expected += [
            (
                500 + n,
                f"{prefix}\n{variant * (not is_duplicate)}\n{suffix}",
                [n] * is_duplicate,
                is_duplicate,
            )
        ]
    rows += (
        [(700 + n, rows[0][1]) for n in range(150)]
        + [(900, "la " * 5_000), (901, "la " * 5_000)]
        + EDGE_CASE_DOCUMENTS
    )
    expected += [(700 + n, "! ", [0], True) for n in range(150)]
    expected += [(900, "la " * 5_000, [], True), (901, " ", [900], True)]
    expected += [
        (doc_id, text or "", [], False) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]

    actual = dedup_passages(documents(spark, rows)).collect()
    assert {row.signature for row in actual} == {"signature"}
    assert_rows_equal(
        ((row.doc_id, row.text, row.source_ids, row.has_repeats) for row in actual),
        expected,
    )


def test_detects_duplicate_despite_earlier_partial_match(spark):
    rows = []
    for n in range(100):
        passage = generate_text(n, 60).split()
        for i, words in enumerate([passage[:40], passage, passage]):
            rows.append(
                (
                    3 * n + i,
                    " ".join(
                        [
                            generate_text(1000 + 3 * n + i, 40),
                            *words,
                            generate_text(2000 + 3 * n + i, 40),
                        ]
                    ),
                )
            )
    modified_df = dedup_passages(documents(spark, rows)).filter("n_removed > 0")
    sources_by_doc = dict(modified_df.select("doc_id", "source_ids").collect())
    assert len(sources_by_doc) == 100
    assert all(
        doc_id % 3 == 2 and source_ids == [doc_id - 1]
        for doc_id, source_ids in sources_by_doc.items()
    )


def test_detects_duplicate_when_earlier_documents_cover_all_shingles(spark):
    rows, expected = [], []
    for n in range(30):
        passage = generate_text(n, 60).split()
        for i, words in enumerate(
            [passage[:35], passage[25:], *[passage] * (2 if n else 60)]
        ):
            doc_id = 100 * n + i
            prefix = generate_text(10_000 + doc_id, 40)
            suffix = generate_text(20_000 + doc_id, 40)
            rows.append((doc_id, " ".join([prefix, *words, suffix])))
            expected.append(
                (doc_id, f"{prefix}  {suffix}", True) if i > 2 else (*rows[-1], False)
            )
    actual = dedup_passages(documents(spark, rows)).collect()
    assert_rows_equal(
        ((row.doc_id, row.text, bool(row.source_ids)) for row in actual), expected
    )
    assert all(
        row.doc_id // 100 * 100 + 2 <= source_id < row.doc_id
        for row in actual
        for source_id in row.source_ids
    )


@pytest.mark.parametrize("in_batches", [False, True])
def test_detects_near_duplicates_when_earlier_documents_cover_all_min_hashes(
    spark, monkeypatch, in_batches
):
    if in_batches:
        monkeypatch.setattr(substring_dedup, "_FEW_MEETINGS", 0)
    rows, expected = [], []
    for n in range(20):
        passage = generate_text(n, 60).split()
        # Some sources share their min-hashes with many documents, and one has many distinct near-duplicates.
        originals = [passage[:35], passage[25:]] * (40 if n < 5 else 1) + [passage]
        near_duplicates = [
            [*passage[:29], f"other{i}", *passage[30:]]
            for i in range(60 if n == 5 else 1)
        ]
        for i, words in enumerate(originals + near_duplicates):
            doc_id = 100 * n + i
            prefix = generate_text(10_000 + doc_id, 40)
            suffix = generate_text(20_000 + doc_id, 40)
            rows.append((doc_id, " ".join([prefix, *words, suffix])))
            expected.append(
                (doc_id, f"{prefix}  {suffix}") if i >= len(originals) else rows[-1]
            )
    actual = dedup_passages(documents(spark, rows)).collect()
    assert_rows_equal(((row.doc_id, row.text) for row in actual), expected)
    assert all(
        row.doc_id // 100 * 100 + 2 <= source_id < row.doc_id
        for row in actual
        for source_id in row.source_ids
    )


def test_shared_repeated_words_do_not_trigger_all_pairs_comparison(
    spark, monkeypatch, visited
):
    pair_counts = []
    original_verify = substring_dedup._verified

    def spy_verify(pairs_df, rules):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, rules)

    monkeypatch.setattr(substring_dedup, "_verified", spy_verify)
    # Synthetic spam in eight groups: each document has a unique word between two short runs of repeated words.
    rows = [
        (n, f"buy{n % 8} " * 40 + f"item{n}" + f" now{n % 8}" * 40) for n in range(400)
    ]
    actual_df = dedup_passages(
        documents(spark, [*rows, (400, rows[9][1])]), PassageRules(min_collisions=1)
    )
    assert actual_df.filter("n_removed > 0").select(
        "doc_id", "text", "source_ids"
    ).collect() == [(400, "", [9])]
    assert sum(pair_counts) + sum(batch.pairs for batch in visited) < 3 * len(rows)


def test_large_near_duplicate_group_does_not_materialize_all_pairs(
    spark, monkeypatch, visited
):
    monkeypatch.setattr(substring_dedup, "_FEW_MEETINGS", 0)
    rng = random.Random(7)
    passage = generate_text(7, 64).split()
    near_duplicates = [
        apply_random_edits(rng, passage, 2, generate_text(1000 + n, 20).split())
        for n in range(140)
    ]
    rows = [(n, " ".join(words)) for n, words in enumerate(near_duplicates)]
    actual_df = dedup_passages(
        documents(spark, rows), PassageRules(min_collisions=1)
    ).select("doc_id", "spans")
    shingles = list(map(hash_shingles, near_duplicates))
    for n, spans in actual_df.collect():
        word_offsets = enumerate(
            word.start() for word in re.finditer(r"\S+", rows[n][1])
        )
        removed_positions = {
            pos
            for pos, offset in word_offsets
            if any(start <= offset < end for start, end in spans)
        }
        assert removed_positions == set().union(
            *(
                find_duplicate_word_positions(shingles[n], source)
                for source in shingles[:n]
            )
        )
    assert (
        0
        < sum(batch.rows for batch in visited)
        <= 6 * len(rows)
        < sum(batch.pairs for batch in visited)
    )


@pytest.mark.parametrize(
    "rules, length, vocabulary",
    [(PassageRules(), 130, 10**6), (PassageRules(16, 2), 12, 6)],
)
def test_candidate_ranges_cover_all_similar_ranges(
    monkeypatch, rules, length, vocabulary
):
    monkeypatch.setattr(similar_ranges, "_BLOCK_CELLS", 500)
    rng, n_ranges = random.Random(length), 0
    for _ in range(60):
        base_words = [
            word
            for _ in range(length)
            for word in [rng.randrange(vocabulary)] * rng.choice([1] * 5 + [9])
        ]
        near_duplicates = (
            apply_random_edits(rng, base_words, rng.randrange(6), list(range(-30, -2)))
            for _ in range(7)
        )
        target, *sources = (
            np.array(hash_shingles(words, rules.shingle_words))
            for words in near_duplicates
        )
        candidate_ranges = find_candidate_ranges(
            RunLengthShingles(target),
            list(map(RunLengthShingles, sources)),
            rules.min_shingles,
            rules.similarity,
        )
        actual = [
            (n, low + first, low + last)
            for n, low, high in candidate_ranges.T
            for first, last, _ in _find_repeated_ranges(
                target[low : high + 1], sources[n], rules
            )
        ]
        expected = enumerate(
            _find_repeated_ranges(target, source, rules) for source in sources
        )
        assert actual == [
            (n, first, last) for n, ranges in expected for first, last, _ in ranges
        ]
        n_ranges += len(actual)
    assert n_ranges > 100


def test_every_source_of_similar_range_contains_probe_shingle():
    rng = random.Random(3)
    width = 12
    n_similar_ranges = 0
    for _ in range(300):
        target = [
            shingle
            for _ in range(16)
            for shingle in [rng.randrange(25)] * rng.choice([1, 1, 1, 6])
        ]
        frequency_by_shingle = [
            rng.choice([0, *[2, 5, 40, 900] * 2]) for _ in range(25)
        ]
        shingles = np.array(target)
        frequencies = np.array(frequency_by_shingle)[target]
        probes = set(
            shingles[
                mark_probe_shingles(
                    shingles, frequencies, np.arange(len(target)) + width - 1, 0.8
                )
            ]
        )
        for first in range(len(target)):
            for last in range(first + width - 1, len(target)):
                range_shingles = set(target[first : last + 1])
                shared_shingles = {
                    shingle
                    for shingle in range_shingles
                    if frequency_by_shingle[shingle]
                }
                n_similar_ranges += len(shared_shingles) >= 0.8 * len(range_shingles)
                assert not (
                    {target[first], target[last]} <= shared_shingles - probes
                    and len(shared_shingles - probes) / len(range_shingles) >= 0.8
                )
    assert n_similar_ranges > 1_000


def test_near_duplicate_recall_against_brute_force(spark):
    rng, rows, expected = random.Random(5), [], set()
    for n in range(80):
        passage = generate_text(n, 120).split()
        near_duplicate = apply_random_edits(
            rng, passage, rng.randrange(2, 6), generate_text(1000 + n, 20).split()
        )
        excerpts = [passage[pos : pos + 30] for pos in range(0, 100, 25)] * (n % 2)
        rows += [
            (10 * n + i, " ".join(words))
            for i, words in enumerate([*excerpts, passage, near_duplicate])
        ]
        expected |= {
            (rows[-1][0], pos)
            for pos in find_duplicate_word_positions(
                hash_shingles(near_duplicate), hash_shingles(passage)
            )
        }
    spans_by_doc = dict(
        dedup_passages(documents(spark, rows)).select("doc_id", "spans").collect()
    )
    actual = {
        (doc_id, pos)
        for doc_id, text in rows
        for pos, word in enumerate(re.finditer(r"\S+", text))
        if any(start <= word.start() < end for start, end in spans_by_doc[doc_id])
    }
    assert len(expected) > 5_000
    assert actual <= expected and len(actual) >= 0.98 * len(expected)


def test_recall_and_precision_on_sample(spark, sample_dir):
    spans_by_doc = {
        row.doc_id: row.spans
        for row in deduplicated_passages(spark, sample_dir).collect()
    }
    first_doc_by_shingle = {}
    counts = np.zeros(4, int)
    for doc_id, text in sorted(load_sample_documents(sample_dir)):
        matches = list(re.finditer(r"[^\W_]+", text))
        words = [match[0].lower() for match in matches]
        spans = spans_by_doc[doc_id]
        is_removed = np.array(
            [
                any(start <= word.start() < end for start, end in spans)
                for word in matches
            ],
            bool,
        )
        is_duplicate = {50: np.zeros(len(words), bool), 5: np.zeros(len(words), bool)}
        for size, mask in is_duplicate.items():
            for start in range(len(words) - size + 1):
                if (
                    first_doc_by_shingle.setdefault(
                        hash(tuple(words[start : start + size])), doc_id
                    )
                    != doc_id
                ):
                    mask[start : start + size] = True
        counts += [
            (is_duplicate[50] & is_removed).sum(),
            is_duplicate[50].sum(),
            (is_duplicate[5] & is_removed).sum(),
            is_removed.sum(),
        ]
    assert counts[1] > 10_000
    assert counts[0] == counts[1] and counts[2] / counts[3] >= 0.98
