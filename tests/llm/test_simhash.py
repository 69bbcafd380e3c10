"""Test SimHash grouping against a brute-force pairwise comparison."""

import random

import pytest
import xxhash

from crawlframe.llm.queries import simhash_components
from crawlframe.llm.simhash import drop_near_duplicates, simhash_groups
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    WORD,
    assert_rows_equal,
    documents,
    generate_text,
    load_sample_documents,
)


def compute_simhash(text: str | None) -> int:
    words = WORD.findall(
        "".join(char.lower() if char.isascii() else char for char in text or "")
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def groups(rows: list[tuple], radius: int) -> list[tuple]:
    fingerprints = [compute_simhash(text) for _, text in rows]
    components = {fingerprint: {fingerprint} for fingerprint in fingerprints}
    for left in components:
        for right in components:
            if (left ^ right).bit_count() <= radius and right not in components[left]:
                components.update(
                    dict.fromkeys(
                        merged := components[left] | components[right], merged
                    )
                )
    doc_fingerprints = [
        (doc_id, fingerprint) for (doc_id, _), fingerprint in zip(rows, fingerprints)
    ]
    return [
        (
            doc_id,
            fingerprint,
            min(
                (
                    other_id
                    for other_id, other in doc_fingerprints
                    if other in components[fingerprint] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, fingerprint in doc_fingerprints
    ]


def generate_near_duplicate_chain(seed: int, count: int) -> list[str]:
    """Generate texts that each differ from the previous one by one word, forming long near-duplicate chains."""
    rng = random.Random(seed)
    words = generate_text(seed, 250).split()
    texts = []
    for _ in range(count):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize(("radius", "tile_size"), [(2, 1024), (3, 2)])
def test_groups_match_brute_force(spark, radius, tile_size):
    texts = (
        generate_near_duplicate_chain(1, 120)
        + generate_near_duplicate_chain(2, 60)
        + ["Two WORDS", "two\twords", "É", "é", "a b c d"]
    )
    random.Random(3).shuffle(texts)
    rows = list(enumerate(texts + texts[:1] * 90)) + EDGE_CASE_DOCUMENTS
    actual = simhash_groups(
        documents(spark, rows), radius=radius, tile_size=tile_size
    ).collect()
    expected = groups(rows, radius)
    assert (
        len({fingerprint for _, fingerprint, _ in expected})
        > len({component_id for _, _, component_id in expected}) + 30
    )
    assert_rows_equal(
        (
            (doc_id, fingerprint % 2**64, component_id)
            for doc_id, fingerprint, component_id in actual
        ),
        expected,
    )


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    input_df = documents(
        spark,
        [
            (2, generate_text(1, 40)),
            (1, generate_text(1, 40)),
            (None, generate_text(1, 40)),
            *EDGE_CASE_DOCUMENTS,
        ],
    )
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.dtypes == input_df.dtypes
    assert_rows_equal(
        deduplicated_df.select("doc_id", "doc").collect(),
        (
            (doc_id, "doc")
            for doc_id in (-5, 1, 9001, 9004, 9005, 9006, 9007, 9007, None)
        ),
    )


def test_components_match_brute_force_on_sample(spark, sample_dir):
    actual_df = simhash_components(spark, sample_dir)
    assert actual_df.dtypes == [
        ("doc_id", "bigint"),
        ("fingerprint", "string"),
        ("component_id", "bigint"),
    ]
    expected = groups(load_sample_documents(sample_dir), 2)
    assert_rows_equal(
        actual_df.collect(),
        (
            (doc_id, f"{fingerprint:016x}", component_id)
            for doc_id, fingerprint, component_id in expected
        ),
    )
