"""Test that samples are correctly sized, unbiased, nested and independent of partitioning."""

import math
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from crawlframe.operators import sampling
from crawlframe.operators.sampling import (
    cap_rows,
    sample_fraction,
    sample_tiers_by_size,
)
from crawlframe.plans.offsets import generate_tiers
from crawlframe.queries import cdx, selection
from crawlframe.queries.inputs import LATEST_CRAWL, Tables
from crawlframe.runtime import materialize
from tests.support import assert_same_rows, collect_dicts, run_sql


def collect_multiset(df) -> Counter:
    return Counter(map(tuple, df.collect()))


@pytest.fixture(scope="module")
def rows(spark):
    """Return 30,000 rows, a third of which are duplicates with a null id."""
    return spark.range(30_000).select(when(col("id") >= 10_000, col("id")).alias("id"))


def test_sample_fraction_is_uniform_and_deterministic(spark):
    df = spark.range(100_000)
    sampled = collect_multiset(sample_fraction(df, 0.02))
    assert abs(sampled.total() - 2_000) < 0.7 * math.sqrt(100_000)
    assert all(
        abs(count - 200) < 75
        for count in Counter(row_id // 10_000 for (row_id,) in sampled).values()
    )
    assert (
        sampled
        == collect_multiset(sample_fraction(df.repartition(7), 0.02))
        != collect_multiset(sample_fraction(df, 0.02, seed=1))
    )


def test_noop_settings_return_input_unchanged(rows):
    assert (
        sample_fraction(rows, 0)
        is sample_fraction(rows, 1)
        is cap_rows(rows, 0)
        is rows
    )


def test_invalid_settings_raise_value_error(rows):
    for sample_fn in (
        lambda: sample_fraction(rows, 2),
        lambda: cap_rows(rows, -1),
        lambda: sample_tiers_by_size(rows, {}),
    ):
        with pytest.raises(ValueError):
            sample_fn()


def test_tiers_are_exact_nested_and_unbiased_with_duplicates(rows, monkeypatch):
    monkeypatch.setattr(sampling, "_COPIES_PER_TASK", 999)
    sizes = {str(size): size for size in (0, 1, 300, 6_000, 29_999, 30_000, 99_999)}
    tiers = [
        collect_multiset(tier) for tier in sample_tiers_by_size(rows, sizes).values()
    ]
    assert [tier.total() for tier in tiers] == [
        min(size, 30_000) for size in sizes.values()
    ]
    assert all(smaller <= larger for smaller, larger in zip(tiers, tiers[1:]))
    assert tiers[-1] == collect_multiset(rows)
    assert abs(tiers[3][None,] - 2_000) < 5 * math.sqrt(2_000)
    assert (
        collect_multiset(
            sample_tiers_by_size(rows.repartition(5), {"again": 6_000})["again"]
        )
        == tiers[3]
    )


def test_filter_index_job_writes_sample_of_eligible_captures(spark, data_dir):
    eligible = run_sql(
        data_dir,
        f"""{selection.PROJECT_OFFSETS_SQL} WHERE crawl = '{LATEST_CRAWL}' AND url_host_tld IN ('edu', 'gov')
        AND fetch_status = 200 AND content_mime_detected ILIKE 'text/html%' AND url ILIKE 'https://%'""",
    )
    eligible = Counter(tuple(row.values()) for row in eligible)
    written = collect_multiset(selection.filter_index_job(spark, data_dir))
    assert written <= eligible
    assert (
        abs(len(written) - 0.02 * len(eligible)) <= 0.7 * math.sqrt(len(eligible)) + 2
    )
    assert written == collect_multiset(selection.select_captures(spark, data_dir))


def test_sample_queries_return_subsets_of_source_tables(spark, sample_dir):
    index = collect_multiset(selection.project_offsets(spark, sample_dir))
    capped = collect_multiset(selection.cap_records(spark, sample_dir))
    sampled = collect_multiset(selection.sample_fraction(spark, sample_dir))
    assert capped <= index and capped.total() == 5_000
    assert sampled <= index and 0.01 < sampled.total() / index.total() < 0.03
    valid_count = len(run_sql(sample_dir, cdx.CDX_TO_OFFSETS_SQL))
    assert Counter(
        row.tier for row in cdx.sample_tiers(spark, sample_dir).collect()
    ) == {"100": 100, "1k": 1_000, "10k": valid_count}


def test_tier_larger_than_input_contains_all_rows(spark, odd_dir):
    offsets = run_sql(odd_dir, cdx.CDX_TO_OFFSETS_SQL)
    expected = [
        row | {"tier": tier, "tld": row["tld"] or None}
        for tier in ("10k", "50k", "200k")
        for row in offsets
    ]
    assert_same_rows(cdx.generate_tiers_job(spark, odd_dir), expected)


def test_tier_colocates_each_archive_in_one_file_per_tld(spark, sample_dir, tmp_path):
    tier_paths = generate_tiers(
        spark,
        "C",
        Tables(spark, sample_dir).cdx_download,
        str(tmp_path),
        {"s": 700},
        partitions=8,
    )
    assert tier_paths == {"s": f"{tmp_path}/C_edu_gov_s"}
    written = collect_dicts(
        spark.read.parquet(tier_paths["s"]).select(
            "tld", "warc_filename", "_metadata.file_path"
        )
    )
    assert len(written) == 700
    assert len({tuple(row.values()) for row in written}) == len(
        {(row["tld"], row["warc_filename"]) for row in written}
    )
    assert (
        len({row["file_path"].rpartition("/")[2].split("-")[1] for row in written}) == 8
    )


def test_only_largest_tier_is_fully_materialized(rows, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        sampling,
        "materialize",
        lambda df: materialized.append(materialize(df)) or materialized[-1],
    )
    sample_tiers_by_size(rows, {"few": 10, "more": 100})
    assert [100 <= df.count() < 110 for df in materialized if "id" in df.columns] == [
        True
    ]


def test_tiers_of_large_input_are_exact_nested_and_uniform(spark, large_dir):
    candidates = [
        row | {"tld": row["tld"] or None}
        for row in run_sql(large_dir, cdx.CDX_TO_OFFSETS_SQL)
    ]
    written = collect_dicts(cdx.generate_tiers_job(spark, large_dir))
    tiers = {
        name: [row for row in written if row["tier"] == name]
        for name in ("10k", "50k", "200k")
    }
    small, medium, large, population = (
        Counter(tuple(row[name] for name in candidates[0]) for row in rows)
        for rows in (*tiers.values(), candidates)
    )
    assert small.total() == 10_000 and small < medium == large == population
    for key_fn in (lambda row: row["tld"], lambda row: (row["timestamp"] or "")[:8]):
        sample_counts = Counter(map(key_fn, tiers["10k"]))
        for value, count in Counter(map(key_fn, candidates)).items():
            expected = count * 10_000 / len(candidates)
            assert abs(sample_counts[value] - expected) <= 5 * math.sqrt(expected) + 5
