"""Test PageRank, components and distances against in-memory references, with and without hot-key salting."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, format_string

from crawlframe import schemas
from crawlframe.operators import skew
from crawlframe.operators.pagerank import converged_pagerank, pagerank
from crawlframe.operators.skew import HotKeys
from crawlframe.operators.traversal import connected_components, link_distances
from crawlframe.queries import graph
from crawlframe.runtime import shared_folder
from crawlframe.sources.files import list_names
from tests.support import (
    list_data_files,
    create_df,
    crash_before_commit,
    run_sql,
    override_conf,
)


def make_edge_case_graph() -> list[tuple[str, str, int]]:
    """Build a graph with a hub (a third of all edges), random edges, a long path, cycles and an isolated self-loop."""
    rng = random.Random(3)
    pairs = {(f"v{rng.randrange(150)}", f"v{rng.randrange(200)}") for _ in range(200)}
    pairs |= {("hub", f"v{n}") for n in range(0, 400, 2)} | {
        (f"v{n}", "hub") for n in range(0, 300, 3)
    }
    pairs |= {("v3", "p00"), *((f"p{n:02d}", f"p{n + 1:02d}") for n in range(40))}
    pairs |= {
        ("x", "y"),
        ("y", "x"),
        ("v6", "x"),
        ("é", "Z"),
        ("Z", "z"),
        ("z", "é"),
        ("alone", "alone"),
    }
    return [(source, target, rng.randrange(1, 9)) for source, target in sorted(pairs)]


EDGES = make_edge_case_graph()
VERTICES = {vertex for edge in EDGES for vertex in edge[:2]}


def dense_pagerank(edges: list[tuple], num_iterations: int) -> dict[str, float]:
    vertex_index = {
        vertex: i
        for i, vertex in enumerate(
            {endpoint for edge in edges for endpoint in edge[:2]}
        )
    }
    weights = np.zeros((len(vertex_index), len(vertex_index)))
    for source, target, weight in edges:
        weights[vertex_index[source], vertex_index[target]] = weight * (
            source != target
        )
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    scores = np.full(len(vertex_index), 1 / len(vertex_index))
    for _ in range(num_iterations):
        scores = 0.15 / len(vertex_index) + 0.85 * scores @ transition_matrix
    return dict(zip(vertex_index, scores))


@pytest.fixture(params=["as a small graph", "as a large graph"])
def edges(request, spark, monkeypatch):
    edges_df = create_df(spark, EDGES, schemas.EDGES)
    if request.param == "as a small graph":
        yield edges_df
        return
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 20)
    with override_conf(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield edges_df


def test_pagerank(edges):
    assert dict(pagerank(edges).collect()) == pytest.approx(
        dense_pagerank(EDGES, 15), rel=1e-10
    )


def test_connected_components(edges):
    component_by_vertex = {vertex: {vertex} for vertex in VERTICES}
    for source, target, _ in EDGES:
        merged = component_by_vertex[source] | component_by_vertex[target]
        component_by_vertex.update(dict.fromkeys(merged, merged))
    assert sorted(connected_components(edges).collect()) == sorted(
        (vertex, min(component), len(component))
        for vertex, component in component_by_vertex.items()
    )


def test_distances(edges):
    hops, frontier, depth = {}, {"v1", "v9", "é"}, 0
    while frontier:
        hops |= dict.fromkeys(frontier, depth)
        frontier, depth = {
            target for source, target, _ in EDGES if source in frontier
        } - hops.keys(), depth + 1
    assert depth > 40
    distances_df = link_distances(edges, col("domain").isin("v1", "v9", "é"))
    assert sorted(distances_df.collect()) == sorted(
        (vertex, hops.get(vertex)) for vertex in VERTICES
    )


def test_long_path_forms_single_component(spark):
    edges_df = spark.range(2_000).select(
        format_string("%04d", "id").alias("domain"),
        format_string("%04d", col("id") + 1).alias("dst_domain"),
    )
    components_df = (
        connected_components(edges_df).groupBy("component", "component_size").count()
    )
    assert components_df.collect() == [("0000", 2_001, 2_001)]


@pytest.mark.parametrize(
    ("length", "max_shortcuts"),
    [(1_000, 2_000_000), (60, 0)],
    ids=["shortcuts", "none"],
)
def test_distances_on_bidirectional_path_with_skip_edges(
    spark, monkeypatch, length, max_shortcuts
):
    monkeypatch.setattr("crawlframe.operators.traversal.MAX_SHORTCUTS", max_shortcuts)
    monkeypatch.setattr("crawlframe.operators.traversal._PARTS_PER_MERGE", 3)
    edge_rows = [
        (str(i), str(i + step), 1)
        for i in range(length)
        for step in (-1, 1, 2)
        if 0 <= i + step < length
    ]
    distances_df = link_distances(
        create_df(spark, edge_rows, schemas.EDGES), col("domain") == "0"
    )
    assert sorted(distances_df.collect()) == sorted(
        (str(i), (i + 1) // 2) for i in range(length)
    )


def test_converged_pagerank_resumes_from_checkpoint(spark, tmp_path):
    def run_pagerank(edge_rows=EDGES, **options):
        return converged_pagerank(
            create_df(spark, edge_rows, schemas.HOST_EDGES), str(tmp_path), **options
        )

    assert run_pagerank(max_saves=1) is None
    checkpoint_files = list_data_files(tmp_path)
    with crash_before_commit():
        run_pagerank()
    assert dict(run_pagerank().collect()) == pytest.approx(
        dense_pagerank(EDGES, 300), rel=5e-4
    )
    assert checkpoint_files.items() < list_data_files(tmp_path).items()
    with pytest.raises(ValueError, match="other settings"):
        run_pagerank(EDGES[1:])


def test_converged_host_pagerank(spark, sample_dir):
    expected = dense_pagerank(
        [tuple(row.values()) for row in run_sql(sample_dir, graph.HOST_EDGES_SQL)], 300
    )
    assert dict(
        graph.host_pagerank_converged(spark, sample_dir).collect()
    ) == pytest.approx(expected, rel=5e-4)


def test_only_hot_keys_are_salted(spark, monkeypatch):
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 10)
    skewed_df = spark.range(3_000).selectExpr(
        "id",
        "CASE WHEN id < 1000 THEN 'hot' WHEN id >= 1500 THEN string(id DIV 50) END AS key",
    )
    shard_counts = (
        skewed_df.groupBy("key", HotKeys.find(skewed_df, "key").shard("key", "id"))
        .count()
        .collect()
    )
    assert max(count for _, _, count in shard_counts) < 150
    assert {key for key, shard, _ in shard_counts if shard} == {"hot", None}


def test_connected_components_cleans_up_intermediate_tables(spark):
    existing_tables = set(list_names(spark, shared_folder(spark)))
    components_df = connected_components(create_df(spark, EDGES, schemas.EDGES))
    assert len(set(list_names(spark, shared_folder(spark))) - existing_tables) == 2
    assert components_df.count() == len(VERTICES)
