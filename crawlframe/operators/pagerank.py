"""Weighted PageRank (Page et al., 1999).

Vertices are extracted before self-loops are dropped, and the scores of dangling vertices (those without
outgoing edges) are redistributed across all vertices, so each graph's scores sum to 1.
"""

import logging
import math
from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    create_map,
    expr,
    lit,
    posexplode,
    when,
    xxhash64,
)

from crawlframe.operators.ranking import MAX_CRAWLS
from crawlframe.operators.skew import HotKeys
from crawlframe.runtime import (
    checkpoint,
    collect_bounded,
    create_local_df,
    materialize,
    shuffle_partitions,
)
from crawlframe.sources.datasets import read_dataset, write_dataset
from crawlframe.sources.journal import CommitLog

log = logging.getLogger(__name__)

DAMPING = 0.85
STEPS = 15
TOLERANCE = 5e-4

# Target partition size, small enough for a partition's scores to fit in a hash table.
_ROWS_PER_PARTITION = 1_000_000

_STEPS_PER_CHECKPOINT = 5
_STEPS_PER_SAVE = 10

# Key of the sentinel vertex that represents all vertices. It cannot collide with a host name.
_ALL_VERTICES_KEY = "/"


def pagerank(
    edges: DataFrame,
    vertex_col: str = "domain",
    steps: int = STEPS,
    damping: float = DAMPING,
    per: str | None = None,
) -> DataFrame:
    """Compute each vertex's ``pagerank`` with exactly ``steps`` iterations, starting from uniform scores.

    If ``per`` is set, each value of that column defines a separate graph. All graphs share the same Spark jobs.
    """
    with _PageRankGraph(edges, vertex_col, damping, [per] if per else []) as graph:
        return graph.scores(checkpoint(graph.advance(graph.start, steps)))


def converged_pagerank(
    edges: DataFrame,
    progress_dir: str,
    vertex_col: str = "host",
    tolerance: float = TOLERANCE,
    damping: float = DAMPING,
    max_saves: int | None = None,
) -> DataFrame | None:
    """Compute each vertex's ``pagerank`` with a guaranteed relative error of at most ``tolerance``.

    Scores are saved to ``progress_dir`` every few iterations, so a later call on the same graph resumes
    from them. Returns None if the scores have not converged after ``max_saves`` saves in this call.
    """
    spark = edges.sparkSession
    commit_log = CommitLog(spark, f"{progress_dir}/_journal")
    save_limit = math.inf if max_saves is None else commit_log.notes + max_saves

    with _PageRankGraph(edges, vertex_col, damping) as graph:
        commit_log.require(damping=damping, graph=graph.totals)
        state, schema = graph.start, graph.start.schema
        if commit_log.notes:
            state = read_dataset(
                spark, f"{progress_dir}/scores-{commit_log.notes}", schema
            )
        scores = graph.scores(state)

        while commit_log.latest.get("error", math.inf) > tolerance:
            if commit_log.notes >= save_limit:
                return None
            save_path = f"{progress_dir}/scores-{commit_log.notes + 1}"
            write_dataset(graph.advance(state, _STEPS_PER_SAVE), save_path)
            state = read_dataset(spark, save_path, schema)
            previous_scores, scores = scores, graph.scores(state)
            commit_log.record(
                error=graph.error_bound(previous_scores, scores, _STEPS_PER_SAVE)
            )
            log.info(
                "After %d steps the error is under %.2g",
                commit_log.notes * _STEPS_PER_SAVE,
                commit_log.latest["error"],
            )
        return scores


class _PageRankGraph:
    """Graph representation in which an iteration is one join and one aggregation, so several fit in one plan.

    A score is the sum of the contributions from incoming edges and a base score shared by all vertices.
    The state stores the contributions per vertex, and the base score under the sentinel vertex
    ``_ALL_VERTICES_KEY``. Dangling vertices contribute their score to the sentinel. Because the base is
    part of every score, the sentinel's outgoing transitions are the sum of all vertices' transitions.
    This avoids collecting totals to the driver between iterations.

    Edges are partitioned by source once, with hot keys salted, so an iteration shuffles only aggregated
    scores. They are cached on top of materialized tables, from which lost partitions are recomputed.
    """

    def __init__(
        self,
        edges: DataFrame,
        vertex_col: str,
        damping: float,
        graph: Sequence[str] = (),
    ):
        self._vertex = vertex_col
        self._damping = damping
        self._graph = list(graph)
        renamed = edges.withColumnsRenamed(
            {vertex_col: "src", f"dst_{vertex_col}": "dst"}
        )
        edges = materialize(renamed.select(*graph, "src", "dst", "weight")).dropna()
        edges = edges.withColumn(
            "weight", expr("CASE WHEN src != dst AND weight > 0 THEN weight END")
        )
        self._vertices = materialize(self._with_out_totals(edges))

        totals = self._vertices.groupBy(*graph).agg(
            count("*").alias("vertices"),
            F.sum("out_degree").alias("links"),
            bit_xor(xxhash64("src", "out_weight", "out_degree")).alias("fingerprint"),
        )
        self.totals = collect_bounded(
            totals.filter(col("vertices") > 0), MAX_CRAWLS, "graphs"
        )
        self._size = self._by_graph(self.totals, "vertices")
        sentinels = create_local_df(
            edges.sparkSession, self.totals, totals.schema
        ).withColumn("src", lit(_ALL_VERTICES_KEY))
        self.start = sentinels.select(
            *graph, "src", (1 / col("vertices")).alias("value")
        )

        row_count = sum(total.vertices + total.links for total in self.totals)
        degrees = self._vertices.select("src", "out_degree").union(
            sentinels.select("src", "vertices")
        )
        self._hubs = HotKeys.among(degrees)
        self._keys = self._hubs.join_columns(*graph, "src")
        cores = edges.sparkSession.sparkContext.defaultParallelism
        self._partitions = max(
            min(cores, shuffle_partitions(edges.sparkSession)),
            row_count // _ROWS_PER_PARTITION,
        )
        self._moves = self._hubs.spread(self._all_moves(edges.dropna()), "src", "dst")

    def __enter__(self) -> Self:
        self._moves = self._co_located(materialize(self._moves)).persist()
        self._moves.count()
        return self

    def __exit__(self, *_) -> None:
        self._moves.unpersist()

    def advance(self, state: DataFrame, steps: int) -> DataFrame:
        """Run ``steps`` iterations and return the new state."""
        teleport = when(
            col("dst") == _ALL_VERTICES_KEY, (1 - self._damping) / self._size
        ).otherwise(0.0)
        next_value = (F.sum(col("value") * col("share")) + teleport).alias("value")
        for step in range(steps):
            if step and step % _STEPS_PER_CHECKPOINT == 0:
                state = checkpoint(state)
            partitioned_state = self._co_located(self._hubs.copy(state, "src")).hint(
                "shuffle_hash"
            )
            contributions = partitioned_state.join(self._moves, self._keys)
            state = (
                contributions.groupBy(*self._graph, "dst")
                .agg(next_value)
                .withColumnRenamed("dst", "src")
            )
        return state

    def scores(self, state: DataFrame) -> DataFrame:
        """Convert an iteration state to PageRank scores by adding the base score to each vertex."""
        base_score = self._by_graph(
            collect_bounded(
                state.filter(col("src") == _ALL_VERTICES_KEY), MAX_CRAWLS, "graphs"
            ),
            "value",
        )
        score = coalesce("value", lit(0.0)) + base_score
        joined = self._vertices.join(state, [*self._graph, "src"], "left")
        return joined.select(
            *self._graph, col("src").alias(self._vertex), score.alias("pagerank")
        )

    def error_bound(
        self, previous_scores: DataFrame, scores: DataFrame, steps: int
    ) -> float:
        """Return an upper bound on the error of any score, relative to its converged value.

        The remaining error is the change since ``previous_scores``, ``steps`` iterations ago, summed over
        repeated propagation through the graph. The maximum absolute change and the maximum relative
        change each give a bound on that sum, and the tighter one is used.
        """
        if not self.totals:
            return 0.0
        joined = scores.join(
            previous_scores.withColumnRenamed("pagerank", "earlier"), self._vertex
        )
        delta = F.abs(col("pagerank") - col("earlier"))
        max_abs_delta, max_rel_delta = joined.agg(
            F.max(delta), F.max(delta / col("pagerank"))
        ).first()
        min_score = (1 - self._damping) / self.totals[0].vertices
        propagation_factor = math.log(min_score, self._damping) / steps + 1 / (
            1 - self._damping**steps
        )
        bound = min(max_abs_delta / min_score, max_rel_delta * propagation_factor)
        return bound / (1 - bound) if bound < 1 else max_abs_delta / min_score

    def _with_out_totals(self, edges: DataFrame) -> DataFrame:
        """Return every vertex as ``src``, with its total outgoing weight and out-degree, excluding self-loops."""
        endpoints = edges.select(
            *self._graph, posexplode(array("src", "dst")).alias("end", "src"), "weight"
        )
        outgoing_weight = when(col("end") == 0, col("weight"))
        per_vertex = endpoints.groupBy(*self._graph, "src")
        return per_vertex.agg(
            F.sum(outgoing_weight).alias("out_weight"),
            count(outgoing_weight).alias("out_degree"),
        )

    def _all_moves(self, edges: DataFrame) -> DataFrame:
        """Build the transition table: the ``share`` of its value that each ``src`` sends to each ``dst``."""
        graph_cols = self._graph
        sentinel = lit(_ALL_VERTICES_KEY)
        damping = self._damping
        edges_with_totals = self._hubs.join(
            edges, self._vertices, [*graph_cols, "src"], spread_by="dst"
        )
        edge_transitions = edges_with_totals.select(
            *graph_cols,
            "src",
            "dst",
            (damping * col("weight") / col("out_weight")).alias("share"),
        )
        dangling_transitions = self._vertices.filter("out_degree = 0").select(
            *graph_cols, "src", sentinel, damping / self._size
        )
        vertex_transitions = edge_transitions.union(dangling_transitions)
        base_transitions = (
            vertex_transitions.groupBy(*graph_cols, "dst")
            .agg(F.sum("share").alias("share"))
            .select(*graph_cols, sentinel, "dst", "share")
        )
        sentinel_self_loop = self.start.select(
            *graph_cols, sentinel, sentinel, lit(0.0)
        )
        return vertex_transitions.union(base_transitions).union(sentinel_self_loop)

    def _co_located(self, df: DataFrame) -> DataFrame:
        return df.repartition(self._partitions, *self._keys)

    def _by_graph(self, rows: Sequence[Row], field: str) -> Column:
        """Build a column that looks up ``field`` by graph key, given one collected row per graph."""
        if self._graph and rows:
            entries = [
                lit(item) for row in rows for item in (row[self._graph[0]], row[field])
            ]
            return create_map(entries)[col(self._graph[0])]
        return lit(rows[0][field] if rows else 1)
