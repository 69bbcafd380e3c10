"""Check the physical plan properties that keep queries fast at scale."""

import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from crawlframe.operators.features import documents
from crawlframe.queries.catalog import QUERIES
from crawlframe.queries.inputs import Tables
from crawlframe.runtime import repartition_to_cores
from crawlframe.sources.datasets import read_curated, write_curated
from tests.support import get_physical_plan, override_conf


@pytest.fixture
def plan_of(spark, odd_dir):
    with override_conf(
        spark, "spark.sql.maxMetadataStringLength", "2000"
    ), override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield lambda name: get_physical_plan(QUERIES[name](spark, odd_dir))


def test_index_filters_are_pushed_down(plan_of):
    pushed_filters = plan_of("eligible_captures").partition("PushedFilters")[2]
    assert all(
        predicate in pushed_filters
        for predicate in (
            "In(crawl",
            "In(url_host_tld",
            "EqualTo(fetch_status,200)",
            "(warc_record_length,1000)",
        )
    )
    assert "url_surtkey" not in pushed_filters


@pytest.mark.parametrize(
    "name",
    [
        "domain_edges",
        "host_edges",
        "registered_edges",
        "edge_churn",
        "fit_vocabulary",
        "domain_dynamics",
    ],
)
def test_counts_use_partial_aggregation_one_shuffle_and_no_python(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange hashpartitioning") == 1 and "partial_" in plan
    assert not re.search("Python|Arrow|Join|SortAggregate", plan)


def test_domain_edges_prunes_columns_and_extracts_host_once(plan_of):
    plan = plan_of("domain_edges")
    assert "ReadSchema: struct<domain:string,outlinks:array<string>>" in plan
    assert plan.count("regexp_extract(") == 1


def test_each_cdx_line_is_parsed_once(plan_of):
    assert plan_of("cdx_to_offsets").count("from_json(") == 1


@pytest.mark.parametrize(
    "name", ["fit_vocabulary", "domain_keywords", "hashing_tf", "count_vectors"]
)
def test_text_is_tokenized_once_per_pass(plan_of, name):
    assert plan_of(name).count("lower(text") == 1


def test_curation_has_one_python_stage_and_shuffles_only_pointers(plan_of):
    downstream, upstream = plan_of("curate_pages").split("MapInArrow")
    assert "Exchange" not in downstream and upstream.count("Exchange") == 1
    assert "EvalPython" not in downstream + upstream


@pytest.mark.parametrize(
    "name",
    [
        "link_locality",
        "content_changes",
        "index_cdx_reconcile",
        "url_churn",
        "selection_funnel",
    ],
)
def test_comparisons_avoid_skew_prone_operators(plan_of, name):
    assert not re.search("Join|Cartesian|Window|collect_", plan_of(name))


@pytest.mark.parametrize(
    ("row_group_rows", "is_spread"), [(200_000, True), (1_000, False)]
)
def test_single_file_is_repartitioned_only_with_few_row_groups(
    spark, tmp_path, monkeypatch, row_group_rows, is_spread
):
    monkeypatch.setattr("crawlframe.runtime._CHEAP_SHUFFLE_BYTES", 0)
    pq.write_table(
        pa.table({"n": range(200_000)}),
        tmp_path / "table.parquet",
        row_group_size=row_group_rows,
    )
    with override_conf(spark, "spark.sql.files.openCostInBytes", "1"):
        plan = get_physical_plan(
            repartition_to_cores(spark.read.parquet(str(tmp_path)))
        )
    assert ("Exchange" in plan) == (
        is_spread and spark.sparkContext.defaultParallelism > 1
    )


def test_curated_read_prunes_language_partitions_without_shuffle(
    spark, odd_dir, tmp_path
):
    write_curated(Tables(spark, odd_dir)["curated_pages"], str(tmp_path))
    plan = get_physical_plan(
        repartition_to_cores(documents(read_curated(spark, str(tmp_path))))
    )
    assert (
        re.search(r"PartitionFilters: \[[^\]]*lang#\d+ = en", plan)
        and "Exchange" not in plan
    )
