"""Link graph traversal: connected components and shortest-path distances from seed sites."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    xxhash64,
)

from crawlframe.functions.expressions import sum_or_zero
from crawlframe.operators.skew import HotKeys
from crawlframe.runtime import materialize, release, replace_materialized

# Reusing the priorities for a few passes lets a high-degree vertex merge all its leaves, not just a random subset.
_PASSES_PER_ROUND = 3

_JOINS_PER_PASS = 4
_PARTS_PER_MERGE = 32

# Shortcut edges are added only from this depth onward, and only if they would all fit in a single task.
_TAIL_DEPTH = 12
MAX_SHORTCUTS = 2_000_000


def connected_components(edges: DataFrame, vertex: str = "domain") -> DataFrame:
    """Return each vertex's ``component`` (its smallest member) and ``component_size``, ignoring edge direction.

    Uses randomised contraction (Bögeholz et al., 2020): each pass merges every vertex into the vertex with the
    lowest random priority among itself and its neighbours. The graph shrinks by a constant factor, so the number
    of passes is logarithmic in its size, regardless of its diameter.
    """
    edges = _materialize_edges(edges, vertex)
    contractions = []
    remaining = edges.filter("src != dst")
    while not remaining.isEmpty():
        mapping = materialize(
            _choose_representatives(remaining, len(contractions) // _PASSES_PER_ROUND)
        )
        hot_keys = HotKeys.among(mapping.select("member", "degree"))
        contractions.append((mapping, hot_keys))
        contracted = _relabel(
            _relabel(remaining, "src", "dst", mapping, hot_keys),
            "dst",
            "src",
            mapping,
            hot_keys,
        )
        undirected = contracted.select(
            least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
        )
        remaining = replace_materialized(
            remaining, undirected.filter("src != dst").distinct()
        )

    # Compose the mappings in reverse, so neither side of a join is larger than the graph was in that pass.
    roots = None
    for mapping, hot_keys in reversed(contractions):
        roots = (
            mapping
            if roots is None
            else _relabel(mapping, "leader", "member", roots, hot_keys)
        )
    members = _vertices(edges).select(
        col("src").alias("member"), col("src").alias("leader")
    )
    if roots is not None:
        members = materialize(_relabel(members, "leader", "member", roots, HotKeys()))
        release(edges, remaining, *(mapping for mapping, _ in contractions))

    components = materialize(
        members.groupBy("leader").agg(
            F.min("member").alias("component"), count("*").alias("component_size")
        )
    )
    hot_components = HotKeys.among(components.select("leader", "component_size"))
    labelled = hot_components.join(members, components, ["leader"], spread_by="member")
    return labelled.select(col("member").alias(vertex), "component", "component_size")


def link_distances(
    edges: DataFrame, is_seed: Column, vertex: str = "domain"
) -> DataFrame:
    """Return each vertex's shortest directed distance from any seed as ``hops``, or null if it is unreachable.

    Runs a breadth-first search with a few joins per pass. Edges into visited vertices are pruned after each
    pass, so the long, sparse tail of a web graph is searched on the remaining subgraph only. In that tail,
    shortcut edges double the hops per join, as long as they stay within ``MAX_SHORTCUTS``.
    """
    edges = _materialize_edges(edges, vertex)
    hot_keys = HotKeys.find(edges, "src", "dst")
    vertices = materialize(_vertices(edges))
    seeds = (
        vertices.toDF(vertex)
        .filter(is_seed)
        .select(col(vertex).alias("src"), lit(0).alias("hops"))
    )

    # Zero-cost self-loops keep reached vertices in the result across successive joins.
    self_loops = vertices.select("src", col("src").alias("dst"), lit(0).alias("cost"))
    remaining = self_loops.union(edges.filter("src != dst").withColumn("cost", lit(1)))

    results, frontier, depth, stride = [], seeds, 0, 1
    while True:
        reached = materialize(_expand_frontier(frontier, remaining, hot_keys))
        depth = depth + _JOINS_PER_PASS * stride
        if len(results) == _PARTS_PER_MERGE:
            parts = results
            results = [materialize(reduce(DataFrame.union, results))]
            release(*parts)
        results.append(reached)
        frontier = reached.filter(col("hops") == depth)
        if frontier.isEmpty():
            return vertices.join(reduce(DataFrame.union, results), "src", "left").toDF(
                vertex, "hops"
            )

        visited = reached.select(col("src").alias("dst"))
        remaining = replace_materialized(
            remaining,
            hot_keys.join(
                remaining, visited, ["dst"], spread_by="src", how="left_anti"
            ),
        )
        if (
            depth >= _TAIL_DEPTH
            and _estimate_doubled_rows(remaining, stride) <= MAX_SHORTCUTS
        ):
            remaining = replace_materialized(
                remaining, _double_paths(remaining, stride)
            )
            stride = 2 * stride


def _expand_frontier(
    reached: DataFrame, paths: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    for _ in range(_JOINS_PER_PASS):
        joined = hot_keys.join(paths, reached, ["src"], spread_by="dst")
        reached = joined.groupBy(col("dst").alias("src")).agg(
            F.min(col("hops") + col("cost")).alias("hops")
        )
    return reached


def _double_paths(paths: DataFrame, stride: int) -> DataFrame:
    """Extend the shortest paths of up to ``stride`` hops to those of up to ``2 * stride`` hops."""
    prefixes = paths.filter(col("cost") == stride).select(
        "src", col("dst").alias("via")
    )
    suffixes = paths.select(
        col("src").alias("via"), "dst", (col("cost") + stride).alias("cost")
    )
    extended = prefixes.join(suffixes, "via").select(paths.columns)
    return paths.union(extended).groupBy("src", "dst").agg(F.min("cost").alias("cost"))


def _estimate_doubled_rows(paths: DataFrame, stride: int) -> int:
    """Estimate the number of rows ``_double_paths`` would process, using only vertex degrees."""
    endpoints = paths.select(
        posexplode(array("src", "dst")).alias("end", "via"), "cost"
    )
    outgoing = count_if(col("end") == 0)
    incoming = count_if((col("end") == 1) & (col("cost") == stride))
    return (
        endpoints.groupBy("via")
        .agg((outgoing * (incoming + 1)).alias("rows"))
        .agg(sum_or_zero("rows"))
        .first()[0]
    )


def _materialize_edges(edges: DataFrame, vertex: str) -> DataFrame:
    return materialize(
        edges.select(vertex, f"dst_{vertex}").toDF("src", "dst").dropna()
    )


def _vertices(edges: DataFrame) -> DataFrame:
    return edges.select(explode(array("src", "dst")).alias("src")).distinct()


def _choose_representatives(edges: DataFrame, hash_seed: int) -> DataFrame:
    """Map each ``member`` to a ``leader``: the vertex with the lowest priority among itself and its neighbours."""

    def priority(column: str) -> Column:
        return struct(
            xxhash64(lit(hash_seed), column).alias("priority"),
            col(column).alias("name"),
        )

    endpoints = edges.select(
        least(priority("src"), priority("dst")).alias("first"),
        explode(array("src", "dst")).alias("member"),
    )
    return endpoints.groupBy("member").agg(
        F.min("first")["name"].alias("leader"), count("*").alias("degree")
    )


def _relabel(
    df: DataFrame, column: str, spread_by: str, mapping: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    """Replace each vertex in ``column`` with its representative, leaving unmapped vertices unchanged."""
    joined = hot_keys.join(
        df,
        mapping.select("member", "leader").toDF(column, "_leader"),
        [column],
        spread_by,
        "left",
    )
    return joined.withColumn(column, coalesce("_leader", column)).select(df.columns)
