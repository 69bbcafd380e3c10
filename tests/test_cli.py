"""Tests for chaining CLI commands end to end and rejecting invalid configuration before a job starts."""

import re
from pathlib import Path

import pytest

from crawlframe.cli import COMMANDS, EXIT_INCOMPLETE, main
from crawlframe.config import Paths, load_selection, parse_tiers
from crawlframe.operators.selection import Selection
from crawlframe.plans.incremental import read_merged_edges
from crawlframe.queries.graph import DOMAIN_EDGES_SQL
from crawlframe.queries.inputs import LATEST_CRAWL, Tables
from tests.odd_tables import CRAWLS
from tests.support import assert_same_rows, run_sql

ROOT = Path(__file__).parents[1]


def test_pipeline_end_to_end(spark, odd_dir, tmp_path, monkeypatch, capsys):
    def run(command: str) -> int:
        return main(command.split())

    def count_rows(name: str) -> int:
        return spark.read.parquet(str(tmp_path / name)).count()

    tables = Tables(spark, odd_dir)
    for name, value in {
        "OUT": tmp_path,
        "DATA": odd_dir,
        "CDX": tables.cdx_download,
    }.items():
        monkeypatch.setenv(name, str(value))
    (tmp_path / "paths.yaml").write_text(
        f"index: $DATA/crawl_index.parquet\ncc_warc_base_https: {tables.archive.base}\nother: 1"
    )
    (tmp_path / "crawl.yaml").write_text(
        f"crawl_id: {LATEST_CRAWL}\ntlds: [EDU, gov]\nmax_records: 300"
    )

    assert (
        run(
            "filter-index --paths $OUT/paths.yaml --crawl $OUT/crawl.yaml --out $OUT/offsets"
        )
        == 0
    )
    assert (
        run(
            "generate-tiers --crawl C --input $CDX --out_root $OUT --tiers few=7 --partitions 2"
        )
        == 0
    )
    assert (
        run(
            "parse-archives --paths $OUT/paths.yaml --offsets $OUT/offsets --out $OUT/curated --multilingual"
        )
        == 0
    )
    assert run("validate --input $OUT/curated --sample 2") == 0
    assert (
        run("build-features --curated $OUT/curated --out $OUT/features --min_df 1") == 0
    )
    assert (
        run("run-topics --features $OUT/features --out $OUT/topics --k 3 --max_iter 2")
        == 0
    )
    assert run("build-links --curated $OUT/curated --out $OUT/edges") == 0
    assert run("report-links --edges $OUT/edges --out $OUT/links --top 2") == 0
    assert (
        run(
            "report-topics --features $OUT/features --topics $OUT/topics --before A --after B --out $OUT/named"
        )
        == 0
    )
    staging_args = (
        f"--remote {tables.archive.base} --staging $OUT/staged --staged_files 500"
    )
    assert (
        run(
            f"stage-and-parse {staging_args} --offsets $DATA/capture_offsets.parquet --out $OUT/again"
        )
        == 0
    )
    assert (
        run(
            "convert-cdx --crawl C --input $CDX --out $OUT/all --quarantine $OUT/rejects"
        )
        == 0
    )
    assert run("stream-cdx --crawl C --inbox $CDX --out $OUT/streamed") == 0
    zero_batches_cmd = "parse-in-batches --paths $OUT/paths.yaml --offsets $OUT/C_edu_gov_few --out $OUT/long --max_batches 0"
    assert run(zero_batches_cmd) == EXIT_INCOMPLETE
    assert run("query --name language_mix --tables $DATA") == 0

    assert [
        count_rows(name)
        for name in ("offsets", "curated", "C_edu_gov_few", "topics/model_topics")
    ] == [300, 300, 7, 3]
    assert (
        count_rows("features") == count_rows("topics/doc_topics") > 0
        and count_rows("edges") > 0
    )
    assert [count_rows(name) for name in ("links/top_sites", "named", "again")] == [
        6,
        3,
        tables["capture_offsets"].count(),
    ]
    assert (tmp_path / "staged/packed/0.warc.gz").is_file() and count_rows(
        "links/degree_distribution"
    ) > 0
    assert (
        count_rows("streamed")
        < count_rows("all")
        == tables["cdx_lines"].count() - count_rows("rejects")
    )
    assert re.search(r"(?s)Rows\s+300\n.*\bshare\|", capsys.readouterr().out)


def test_list_and_fraction_options(spark, odd_dir, tmp_path):
    curated_path = Tables(spark, odd_dir).path("curated_pages")
    graph_path = str(tmp_path / "graph")
    assert (
        main(
            [
                "merge-edges",
                "--curated",
                curated_path,
                "--crawls",
                *CRAWLS,
                "--graph",
                graph_path,
            ]
        )
        == 0
    )
    assert_same_rows(
        read_merged_edges(spark, graph_path).drop("added_weight"),
        run_sql(odd_dir, DOMAIN_EDGES_SQL),
    )

    (tmp_path / "paths.yaml").write_text(
        f"cc_index_parquet: {odd_dir}/crawl_index.parquet"
    )
    config_args = [
        "--paths",
        str(tmp_path / "paths.yaml"),
        "--crawl",
        str(ROOT / "conf/crawl.yaml"),
    ]
    assert (
        main(
            [
                "fraction-tiers",
                *config_args,
                "--out_root",
                str(tmp_path),
                "--tiers",
                "half=0.5",
                "all=1",
            ]
        )
        == 0
    )
    assert (
        0
        < spark.read.parquet(f"{tmp_path}/half").count()
        < spark.read.parquet(f"{tmp_path}/all").count()
    )


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_has_help_and_is_documented(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([name, "--help"])
    assert "--conf" in capsys.readouterr().out
    assert f"`{name}`" in (ROOT / "README.md").read_text()


@pytest.mark.parametrize(
    "tiers",
    [[], ["10k"], ["=5"], ["a="], ["a=-1"], ["a=1.5"], ["a=1", "a=2"], ["../a=1"]],
)
def test_rejects_invalid_tiers(tiers):
    with pytest.raises(ValueError):
        parse_tiers(tiers)
    with pytest.raises(SystemExit, match="2"):
        main(
            [
                "generate-tiers",
                "--crawl",
                "C",
                "--input",
                "in",
                "--out_root",
                "out",
                "--tiers",
                *tiers,
            ]
        )


@pytest.mark.parametrize(
    "config",
    [
        "",
        "- a list",
        "tlds: [edu]",
        "crawl_id: []",
        "crawl_id: C\nfilters: {https: true}",
    ],
)
def test_rejects_invalid_crawl_configs(config, tmp_path):
    (tmp_path / "crawl.yaml").write_text(config)
    with pytest.raises(ValueError):
        load_selection(tmp_path / "crawl.yaml")


def test_empty_config_values_apply_no_filters(tmp_path):
    (tmp_path / "crawl.yaml").write_text(
        "crawl_id: [A, B]\ntlds: []\ncontent_types: []\nmax_records: 0\nfilters: {fetch_status: []}"
    )
    assert load_selection(tmp_path / "crawl.yaml") == Selection(crawls=("A", "B"))


def test_example_configs_load():
    assert load_selection(ROOT / "conf/crawl.yaml").min_length == 1000
    assert (
        Paths.load(ROOT / "conf/paths.yaml")
        .required("archive_base")
        .startswith("https://")
    )
    with pytest.raises(ValueError, match="no index"):
        Paths().required("index")
