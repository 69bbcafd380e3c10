"""Selection of the highest-scoring root-to-leaf paths in reply trees.

A *messages* DataFrame has integer ``conv_id``, ``message_id`` and ``parent_id``, plus ``role``, ``text`` and ``score``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    inline,
    lit,
    nanvl,
    nullif,
    row_number,
    struct,
)

from crawlframe.llm.documents import NULL_ID_SENTINEL, text_or_empty
from crawlframe.operators.ranking import top_k
from crawlframe.runtime import materialize


def link_turns(turns: DataFrame) -> DataFrame:
    """Convert (``conv_id``, ``turn``, ``role``, ``text``) rows to messages, each a reply to the previous one.

    All rows are kept, including duplicates. Ties on turn are broken by role and text, and null turns sort last.
    """
    window = Window.partitionBy("conv_id").orderBy(
        asc_nulls_last("turn"), text_or_empty("role"), text_or_empty()
    )
    numbered = turns.select(
        "conv_id", row_number().over(window).alias("message_id"), "role", "text"
    )
    return numbered.withColumns(
        {"parent_id": nullif(col("message_id") - 1, lit(0)), "score": lit(0.0)}
    )


def select_best_paths(messages: DataFrame, n_branches: int = 1) -> DataFrame:
    """Return the turns of each conversation's top ``n_branches`` paths, ranked by mean ``score``.

    Each row has ``conv_id``, ``branch`` (1-based rank), ``score``, ``turn`` (0-based), ``role`` and ``text``. Ties are
    broken by longer path, then by smaller leaf id. The number of joins is logarithmic in the maximum tree depth.

    Null roles and texts become empty, null or NaN scores become 0, and null is treated as a valid id. A message with
    a null or missing parent is a root, and messages in a cycle are excluded. Rows with the same id are deduplicated,
    keeping the highest score. Other columns are dropped.
    """
    nodes = materialize(_dedup_messages(messages))
    totals, jump_tables = _aggregate_to_root(nodes)
    parents = nodes.select("tree", col("parent").alias("node")).distinct()
    leaves = totals.filter(col("ancestor").isNull()).join(
        parents, ["tree", "node"], "left_anti"
    )
    leaves = leaves.withColumn("score", col("score") / col("turns"))
    top_leaves = top_k(
        leaves,
        n_branches,
        desc("score"),
        desc("turns"),
        "node",
        per=["tree"],
        rank="branch",
    )

    paths = top_leaves.select(
        "tree", "branch", "score", "node", (col("turns") - 1).alias("turn")
    )
    for level, jump_table in reversed(list(enumerate(jump_tables))):
        ancestor = struct(
            col("ancestor").alias("node"), (col("turn") - 2**level).alias("turn")
        )
        expanded = inline(array(struct("node", "turn"), ancestor))
        paths = (
            paths.join(jump_table, ["tree", "node"], "left")
            .select("tree", "branch", "score", expanded)
            .filter("turn >= 0")
        )
    turns = paths.join(nodes.drop("score"), ["tree", "node"])
    return turns.select(
        nullif("tree", lit(NULL_ID_SENTINEL)).alias("conv_id"),
        "branch",
        "score",
        "turn",
        "role",
        "text",
    )


def _dedup_messages(messages: DataFrame) -> DataFrame:
    tree, node = (
        coalesce(col(name).cast("bigint"), lit(NULL_ID_SENTINEL))
        for name in ("conv_id", "message_id")
    )
    content = struct(
        nanvl(coalesce(col("score").cast("double"), lit(0.0)), lit(0.0)).alias("score"),
        col("parent_id").cast("bigint").alias("parent"),
        text_or_empty("role").alias("role"),
        text_or_empty().alias("text"),
    )
    keyed = messages.select(
        tree.alias("tree"), node.alias("node"), content.alias("content")
    )
    return (
        keyed.groupBy("tree", "node")
        .agg(F.max("content").alias("content"))
        .select("tree", "node", "content.*")
    )


def _aggregate_to_root(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each node's total ``turns`` and ``score`` up to its root, and jump tables of its 2^k-th ancestors.

    Uses pointer jumping: each self-join doubles the aggregated path length. While any node can still reach a root,
    each join resolves at least one, so no progress means only cycles remain. Those keep a non-null ``ancestor``.
    """
    totals = nodes.select(
        "tree", "node", col("parent").alias("ancestor"), "score", lit(1).alias("turns")
    )
    jump_tables, prev_count = [], None
    while (
        active_count := (active := totals.dropna(subset="ancestor")).count()
    ) not in (0, prev_count):
        jump_tables.append(active.select("tree", "node", "ancestor"))
        ancestor_totals = totals.toDF(
            "tree", "ancestor", "next_ancestor", "score_above", "turns_above"
        )
        updated = active.join(ancestor_totals, ["tree", "ancestor"], "left").select(
            "tree",
            "node",
            "next_ancestor",
            col("score") + coalesce("score_above", lit(0.0)),
            col("turns") + coalesce("turns_above", lit(0)),
        )
        totals = materialize(totals.filter(col("ancestor").isNull()).union(updated))
        prev_count = active_count
    return totals, jump_tables
