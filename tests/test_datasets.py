"""Tests for dataset layouts, schema validation and the shared checkpoint directory."""

from datetime import UTC, datetime
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit

from crawlframe import schemas
from crawlframe.plans.validation import check_schema, snapshot_schema, validate_curated
from crawlframe.queries.inputs import Tables
from crawlframe.queries.quality import preview_pages
from crawlframe.runtime import collect_bounded, materialize, shared_folder
from crawlframe.sources.datasets import (
    partition_path,
    read_index,
    read_offsets,
    write_curated,
    write_dataset,
    write_offsets,
)
from tests.support import collect_dicts, create_df, override_conf, read_table_rows


def test_read_index_handles_fetch_time_and_narrow_integer_types(spark, tmp_path):
    captures = [("C", datetime(2024, 3, 10, 2, 30, 5, 900, UTC), 200, 7)]
    df = create_df(
        spark,
        captures,
        "crawl string, fetch_time timestamp, fetch_status short, warc_record_offset int",
    )
    write_dataset(df, str(tmp_path), ["crawl"])
    expected = {
        "crawl": "C",
        "timestamp": "20240310023005",
        "fetch_status": 200,
        "warc_record_offset": 7,
    }
    assert collect_dicts(read_index(spark, str(tmp_path))) == [
        dict.fromkeys(schemas.INDEX.names) | expected
    ]


def test_read_offsets_casts_string_pointers_and_drops_extra_columns(spark, tmp_path):
    schema = (
        "tld string, warc_record_offset string, warc_record_length string, note string"
    )
    write_offsets(
        create_df(spark, [("01", "5000000000", "n/a", "extra")], schema), str(tmp_path)
    )
    expected = dict.fromkeys(schemas.OFFSETS.names) | {
        "tld": "01",
        "warc_record_offset": 5_000_000_000,
    }
    assert collect_dicts(read_offsets(spark, str(tmp_path))) == [expected]


def test_partition_paths_match_spark_output(spark, tmp_path):
    values = ["WEB-2025-14", "../a/b", "50% = {x}: [y]?#*'\"\\^\n", "a b+c", None]
    write_dataset(
        create_df(spark, [(value, 1) for value in values], "crawl string, n int"),
        str(tmp_path),
        ["crawl"],
    )
    assert {partition_path(str(tmp_path), crawl=value) for value in values} == set(
        map(str, tmp_path.glob("crawl=*"))
    )


def test_partition_overwrite_is_static_unless_keep_other_folders_is_set(
    spark, tmp_path
):
    def write_and_read_tlds(tld: str, **options) -> list[str]:
        write_dataset(
            create_df(spark, [(tld, 1)], "tld string, n int"),
            str(tmp_path),
            ["tld"],
            **options,
        )
        return sorted(row.tld for row in spark.read.parquet(str(tmp_path)).collect())

    with override_conf(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        assert [
            write_and_read_tlds("edu"),
            write_and_read_tlds("gov"),
            write_and_read_tlds("org", keep_other_folders=True),
        ] == [["edu"], ["gov"], ["gov", "org"]]


def test_check_schema_reports_changed_and_missing_columns(spark, odd_dir, tmp_path):
    tables = Tables(spark, odd_dir)
    snapshot_path = str(tmp_path / "schema.json")
    snapshot_schema(spark, tables.path("curated_pages"), snapshot_path)
    write_curated(
        tables["curated_pages"].filter("lang IS NULL"), str(tmp_path / "same")
    )
    check_schema(spark, str(tmp_path / "same"), snapshot_path)

    write_dataset(
        tables["curated_pages"].drop("title").withColumn("status", lit("200")),
        str(tmp_path / "other"),
    )
    with pytest.raises(
        ValueError, match="status has changed from int to string; title is missing"
    ):
        check_schema(spark, str(tmp_path / "other"), snapshot_path)
    with pytest.raises(FileExistsError):
        snapshot_schema(spark, tables.path("curated_pages"), snapshot_path)


def test_validation_prints_counts_and_sample_rows(spark, sample_dir, capsys):
    validate_curated(spark, Tables(spark, sample_dir).path("curated_pages"), sample=3)
    output = capsys.readouterr().out
    assert (
        f"{len(read_table_rows(sample_dir, 'curated_pages')):,}" in output
        and "  en\n" in output
        and "  200\n" in output
    )
    assert sum(line.startswith("|") for line in output.splitlines()) == 1 + 3


def test_preview_is_deterministic_sample_of_source_rows(spark, data_dir):
    preview_rows = collect_dicts(preview_pages(spark, data_dir))
    assert len(preview_rows) == 5 and preview_rows == collect_dicts(
        preview_pages(spark, data_dir)
    )
    source_rows = [
        {name: row[name] for name in preview_rows[0]}
        for row in read_table_rows(data_dir, "curated_pages")
    ]
    assert all(row in source_rows for row in preview_rows)


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="at most 2 things"):
        collect_bounded(spark.range(3), 2, "things")


def test_check_schema_detects_drift_limited_to_later_crawl(spark, odd_dir, tmp_path):
    pages_df = Tables(spark, odd_dir)["curated_pages"]
    dataset_path = f"{tmp_path}/a b%20"
    snapshot_path = f"{tmp_path}/schema.json"
    write_curated(pages_df.withColumn("lang", lit("e:n")), dataset_path)
    snapshot_schema(spark, dataset_path, snapshot_path)
    drifted_df = pages_df.drop("digest").withColumns(
        {"status": lit("200"), "crawl": lit("WEB-2099-01")}
    )
    write_dataset(
        drifted_df, dataset_path, ["crawl", "tld", "lang"], keep_other_folders=True
    )
    with pytest.raises(
        ValueError,
        match=r"status has changed from int to string; digest is missing from \d+ of",
    ):
        check_schema(spark, dataset_path, snapshot_path)


def test_schema_snapshot_excludes_missing_columns(spark, odd_dir, tmp_path):
    write_dataset(
        Tables(spark, odd_dir)["curated_pages"].drop("digest"), f"{tmp_path}/pages"
    )
    snapshot_df = snapshot_schema(spark, f"{tmp_path}/pages", f"{tmp_path}/schema.json")
    column_names = {row.column_name for row in snapshot_df.collect()}
    assert len(column_names) == 14 and "digest" not in column_names
