"""Non-iterative graph metrics over an edge list of ``domain``, ``dst_domain`` and ``weight``.

All metrics are sums with map-side partial aggregation, so a domain's edges are never all shuffled to one task.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    inline,
    least,
    lit,
    lower,
    posexplode,
    struct,
    substring_index,
    when,
)

from crawlframe.functions.expressions import change_state, desc_rounded, sum_or_zero
from crawlframe.functions.urls import is_ip_address
from crawlframe.operators.ranking import top_k

# Round scores for ranking: floating-point sums vary slightly between runs, which must not affect the order.
SCORE_DECIMALS = 12


def compute_degrees(edges: DataFrame) -> DataFrame:
    """Compute each vertex's unweighted and weighted in-degree and out-degree. Self-loops count in both directions."""
    endpoints = edges.select(
        posexplode(array("domain", "dst_domain")).alias("end", "domain"), "weight"
    )
    is_outgoing = col("end") == 0
    is_incoming = col("end") == 1
    return endpoints.groupBy("domain").agg(
        count_if(is_incoming).alias("in_degree"),
        count_if(is_outgoing).alias("out_degree"),
        sum_or_zero(when(is_incoming, col("weight"))).alias("in_weight"),
        sum_or_zero(when(is_outgoing, col("weight"))).alias("out_weight"),
    )


def degree_distribution(vertex_degrees: DataFrame) -> DataFrame:
    """Count the ``domains`` with each ``degree``, per ``direction``."""
    directions = create_map(lit("in"), col("in_degree"), lit("out"), col("out_degree"))
    unpivoted = vertex_degrees.select(explode(directions).alias("direction", "degree"))
    return unpivoted.groupBy("direction", "degree").agg(count("*").alias("domains"))


def top_domains(metrics: Mapping[str, DataFrame], k: int) -> DataFrame:
    """Return the top ``k`` domains per metric.

    ``metrics`` maps each metric name to a DataFrame with ``domain`` and a column of that name.
    """

    def rank_domains(metric: str, df: DataFrame) -> DataFrame:
        scores = df.select("domain", col(metric).cast("double").alias("score"))
        ranked = top_k(scores, k, desc_rounded("score", SCORE_DECIMALS), "domain")
        return ranked.select(lit(metric).alias("metric"), "rank", "domain", "score")

    return reduce(
        DataFrame.unionByName,
        (rank_domains(metric, df) for metric, df in metrics.items()),
    )


def tld_flows(edges: DataFrame) -> DataFrame:
    """Aggregate cross-domain links by source and target TLD, with each flow's ``share`` of its source TLD's weight."""

    def extract_tld(column: str) -> Column:
        return when(~is_ip_address(col(column)), substring_index(column, ".", -1))

    flows = (
        _drop_self_loops(edges)
        .groupBy(
            extract_tld("domain").alias("tld"),
            extract_tld("dst_domain").alias("dst_tld"),
        )
        .agg(count("*").alias("edges"), F.sum("weight").alias("weight"))
    )
    return flows.withColumn(
        "share", col("weight") / F.sum("weight").over(Window.partitionBy("tld"))
    )


def link_locality(edges: DataFrame) -> DataFrame:
    """Count each source domain's internal and external links, and how many of its targets link back.

    Reciprocal edges are matched by grouping on the unordered domain pair, which avoids a self-join.
    """
    is_forward = col("domain") <= col("dst_domain")
    weight = col("weight")
    low = least("domain", "dst_domain")
    high = greatest("domain", "dst_domain")
    pairs = edges.groupBy(low.alias("low"), high.alias("high")).agg(
        F.sum(when(is_forward, weight)).alias("from_low"),
        F.sum(when(~is_forward, weight)).alias("from_high"),
    )

    def build_edge(endpoint: str) -> Column:
        return struct(
            col(endpoint).alias("domain"), col(f"from_{endpoint}").alias("weight")
        )

    directed_edges = pairs.select(
        inline(array(build_edge("low"), build_edge("high"))),
        (col("low") != col("high")).alias("external"),
        (col("from_low").isNotNull() & col("from_high").isNotNull()).alias("mutual"),
    ).filter(weight.isNotNull())
    internal_links = sum_or_zero(when(~col("external"), weight))
    return directed_edges.groupBy("domain").agg(
        internal_links.alias("internal_links"),
        (F.sum(weight) - internal_links).alias("external_links"),
        (internal_links / F.sum(weight)).alias("internal_share"),
        count_if("external").alias("targets"),
        count_if("mutual").alias("mutual_targets"),
    )


def uncrawled_targets(edges: DataFrame, index: DataFrame) -> DataFrame:
    """Return the domains that other domains link to but that are missing from the index, with inbound link counts."""
    targets = (
        _drop_self_loops(edges)
        .groupBy(col("dst_domain").alias("domain"))
        .agg(count("*").alias("linking_domains"), F.sum("weight").alias("links"))
    )
    crawled = index.select(
        lower("url_host_registered_domain").alias("domain")
    ).distinct()
    # An outer join runs after the aggregation. An anti join would be pushed below it and applied to every link.
    joined = targets.join(crawled.withColumn("crawled", lit(True)), "domain", "left")
    return joined.filter(col("crawled").isNull()).drop("crawled")


def edge_churn(links: DataFrame, before: str, after: str) -> DataFrame:
    """Return each edge's weight in two crawls and its change ``state``, given one row per link with its ``crawl``."""
    crawl = col("crawl")
    weights = (
        links.filter(crawl.isin(before, after))
        .groupBy("domain", "dst_domain")
        .agg(
            count_if(crawl == before).alias("weight_before"),
            count_if(crawl == after).alias("weight_after"),
        )
    )
    return weights.withColumn(
        "state", change_state(col("weight_before"), col("weight_after"))
    )


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(col("domain") != col("dst_domain"))
