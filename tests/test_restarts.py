"""Test crash recovery and idempotency: interrupted or rerun jobs must not lose or duplicate data."""

from dataclasses import replace

import pytest

from crawlframe import schemas
from crawlframe.operators.links import sum_edges
from crawlframe.plans import curation, end_to_end, incremental
from crawlframe.plans.stages import Stage, run_stages
from crawlframe.queries.curation import UPSERT_LATEST_PAGES_SQL
from crawlframe.queries.graph import MERGE_DOMAIN_EDGES_SQL
from crawlframe.queries.inputs import LATEST_CRAWL, Tables
from crawlframe.queries.selection import LATEST_EDU_GOV_HTTPS
from crawlframe.sources.datasets import read_curated, write_curated, write_dataset
from crawlframe.sources.merged_table import MergeOnReadTable
from tests.brute_force import parse_work_list
from tests.odd_tables import CRAWLS
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    list_data_files,
    collect_dicts,
    create_df,
    crash_before_commit,
    run_sql,
    stop,
)


@pytest.fixture(scope="module")
def tables(spark, odd_dir):
    return Tables(spark, odd_dir)


@pytest.fixture(scope="module")
def paths(tables):
    return tables.paths(with_archives=True)


def test_uncommitted_batch_is_overwritten_on_restart(
    spark, odd_dir, tables, paths, tmp_path
):
    def run(archive_paths=paths, **options) -> bool:
        return curation.parse_in_batches(
            spark,
            archive_paths,
            tables.path("capture_offsets"),
            str(tmp_path),
            **{"batches": 3} | options,
        )

    assert not run(max_batches=1)
    first_batch_files = list_data_files(tmp_path / "batches")
    with crash_before_commit(finished=2):
        run(replace(paths, archive_base=str(tmp_path / "nowhere")))
    assert not (tmp_path / "curated").exists()

    assert run()
    assert first_batch_files.items() < list_data_files(tmp_path / "batches").items()
    assert_same_rows(
        read_curated(spark, str(tmp_path / "curated")).drop("parse_errors"),
        parse_work_list(odd_dir),
    )

    all_files = list_data_files(tmp_path)
    assert run() and list_data_files(tmp_path) == all_files
    with pytest.raises(ValueError, match="other settings"):
        run(batches=4)


def test_retry_resumes_after_crash_and_preserves_other_partitions(
    spark, odd_dir, paths, tmp_path
):
    def make_failed_row(predicate, **overrides) -> dict:
        page = next(filter(predicate, parse_work_list(odd_dir)))
        pointer = {name: page[name] for name in ("warc_filename", "offset", "length")}
        return pointer | {"crawl": "C", "parse_errors": "old"} | overrides

    initial_rows = [
        {"url": "good", "crawl": "C", "tld": "edu", "lang": "en"},
        *[make_failed_row(lambda page: page["lang"] == "en", url="repaired", tld="edu")]
        * 2,
        make_failed_row(lambda page: page["body"] == b"", url="empty", tld=None),
        make_failed_row(lambda page: page["failed"], url="lost", tld=None),
    ]
    write_curated(create_df(spark, initial_rows, schemas.CURATED), str(tmp_path))
    english_files = list_data_files(tmp_path / "crawl=C/tld=edu/lang=en")

    with crash_before_commit(pending=None):
        curation.retry_failed_pages(spark, paths, str(tmp_path))
    with pytest.raises(ValueError, match="unfinished retry"):
        curation.replace_crawl(
            spark, paths, f"{odd_dir}/capture_offsets.parquet", "C", str(tmp_path)
        )
    for _ in range(2):
        curation.retry_failed_pages(spark, paths, str(tmp_path))
        rows = sorted(
            read_curated(spark, str(tmp_path))
            .select("url", "lang", "parse_errors")
            .collect()
        )
        assert rows == [
            ("empty", None, None),
            ("good", "en", None),
            ("lost", None, "old"),
            *[("repaired", "en", None)] * 2,
        ]
    assert (
        english_files.items()
        < list_data_files(tmp_path / "crawl=C/tld=edu/lang=en").items()
    )


def test_retry_rejects_dataset_not_partitioned_by_crawl(spark, tables, paths, tmp_path):
    write_dataset(tables["curated_pages"], str(tmp_path))
    with pytest.raises(ValueError, match="not laid out in folders"):
        curation.retry_failed_pages(spark, paths, str(tmp_path))


def test_replace_crawl_is_idempotent_and_preserves_other_crawls(
    spark, odd_dir, tables, paths, tmp_path
):
    write_curated(tables["curated_pages"], str(tmp_path))
    other_crawl_files = {
        name: mtime
        for name, mtime in list_data_files(tmp_path).items()
        if LATEST_CRAWL not in name
    }
    for _ in range(2):
        curation.replace_crawl(
            spark, paths, tables.path("capture_offsets"), LATEST_CRAWL, str(tmp_path)
        )
    assert (
        other_crawl_files
        and other_crawl_files.items() < list_data_files(tmp_path).items()
    )
    latest_df = (
        read_curated(spark, str(tmp_path))
        .filter(f"crawl = '{LATEST_CRAWL}'")
        .drop("parse_errors")
    )
    assert_same_rows(
        latest_df,
        [page for page in parse_work_list(odd_dir) if page["crawl"] == LATEST_CRAWL],
    )


def test_crawl_is_merged_into_graph_exactly_once(spark, odd_dir, tables, tmp_path):
    curated_path = tables.path("curated_pages")
    graph_path = str(tmp_path)
    incremental.merge_edges(spark, curated_path, CRAWLS[:-1], graph_path)
    with crash_before_commit():
        incremental.merge_edges(spark, curated_path, [LATEST_CRAWL], graph_path)
    assert (
        incremental.read_merged_edges(spark, graph_path)
        .filter("weight != added_weight")
        .isEmpty()
    )
    incremental.merge_edges(spark, curated_path, CRAWLS, graph_path)
    incremental.merge_edges(spark, curated_path, [LATEST_CRAWL], graph_path)
    assert_same_rows(
        incremental.read_merged_edges(spark, graph_path),
        run_sql(odd_dir, MERGE_DOMAIN_EDGES_SQL),
    )


def test_upsert_handles_out_of_order_crawls_reruns_and_crashes(
    spark, odd_dir, tables, tmp_path
):
    for crawl in [*reversed(CRAWLS), CRAWLS[1]]:
        with crash_before_commit():
            incremental.upsert_latest_pages(
                spark, tables.path("curated_pages"), [crawl], str(tmp_path)
            )
        incremental.upsert_latest_pages(
            spark, tables.path("curated_pages"), [crawl], str(tmp_path)
        )
    assert_same_rows(
        incremental.latest_pages_table(spark, str(tmp_path)).read(),
        run_sql(odd_dir, UPSERT_LATEST_PAGES_SQL),
    )


def test_small_merges_defer_compaction_until_max_parts(spark, tmp_path):
    table = MergeOnReadTable(spark, str(tmp_path), sum_edges, max_parts=3)
    table.merge(
        spark.range(5_000).selectExpr(
            "string(id) AS domain", "'b' AS dst_domain", "1L AS weight"
        )
    )
    for num_merges, expected_stale in enumerate([0, 0, 3, 3], start=1):
        table.merge(create_df(spark, [("7", "b", 1)], schemas.EDGES), batch=num_merges)
        reopened = MergeOnReadTable(spark, str(tmp_path), sum_edges)
        assert (len(reopened.stale_parts()), reopened.progress) == (
            expected_stale,
            {"batch": num_merges},
        )
        assert collect_dicts(reopened.read().filter("weight > 1")) == [
            {"domain": "7", "dst_domain": "b", "weight": 1 + num_merges}
        ]


def test_run_stages_resumes_from_first_incomplete_or_changed_stage(spark, tmp_path):
    def run(*settings: int, failing_stage: str = "") -> str:
        executed = []
        stages = [
            Stage(
                name,
                [value],
                (
                    stop
                    if name == failing_stage
                    else lambda name=name: executed.append(name)
                ),
            )
            for name, value in zip("abc", settings)
        ]
        run_stages(spark, str(tmp_path), stages)
        return "".join(executed)

    with pytest.raises(SimulatedCrash):
        run(1, 1, 1, failing_stage="b")
    assert [run(1, 1, 1), run(1, 1, 1), run(1, 2, 1)] == ["bc", "", "bc"]
    with pytest.raises(SimulatedCrash):
        run(2, 2, 1, failing_stage="a")
    assert run(1, 2, 1) == "abc"


def test_end_to_end_restart_does_not_reparse(spark, paths, tmp_path):
    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(end_to_end, "build_links", stop)
        end_to_end.index_to_edges(spark, paths, LATEST_EDU_GOV_HTTPS, str(tmp_path))
    files_before_restart = list_data_files(tmp_path)
    end_to_end.index_to_edges(spark, paths, LATEST_EDU_GOV_HTTPS, str(tmp_path))
    assert files_before_restart.items() < list_data_files(tmp_path).items()
    assert spark.read.parquet(str(tmp_path / "edges")).count() > 0


def test_late_arriving_crawl_is_merged_on_next_run(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    partial_path = str(tmp_path / "early")
    graph_path = str(tmp_path / "graph")
    write_dataset(
        tables["curated_pages"].filter(f"crawl != '{LATEST_CRAWL}'"), partial_path
    )
    incremental.merge_edges(spark, partial_path, CRAWLS, graph_path)
    incremental.merge_edges(spark, tables.path("curated_pages"), CRAWLS, graph_path)
    assert_same_rows(
        incremental.read_merged_edges(spark, graph_path),
        run_sql(odd_dir, MERGE_DOMAIN_EDGES_SQL),
    )
