"""Jobs that build link graphs and rank their vertices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crawlframe import schemas
from crawlframe.config import Paths
from crawlframe.operators import graph_metrics, links
from crawlframe.operators.pagerank import (
    DAMPING,
    STEPS,
    TOLERANCE,
    converged_pagerank,
    pagerank,
)
from crawlframe.plans.stages import Stage, run_stages
from crawlframe.runtime import materialize
from crawlframe.sources.datasets import (
    read_curated,
    read_dataset,
    write_and_read,
    write_dataset,
)
from crawlframe.sources.word_lists import read_host_suffixes


def build_links(
    spark: SparkSession,
    curated: str,
    out: str,
    level: str = "page-domain",
    paths: Paths = Paths(),
) -> None:
    """Overwrite ``out`` with the weighted link graph of a curated dataset.

    By default an edge runs from a page's ``domain`` value to a linked host. The levels ``host`` and
    ``registered`` use hosts or registered domains for both endpoints.
    """
    edge_builders = {
        "page-domain": links.domain_edges,
        "host": links.host_edges,
        "registered": lambda pages: links.registered_edges(
            pages, read_host_suffixes(spark, paths.host_suffixes)
        ),
    }
    if level not in edge_builders:
        raise ValueError(
            f"the level is one of {', '.join(edge_builders)}, not {level!r}"
        )
    write_dataset(edge_builders[level](read_curated(spark, curated)), out)


def rank_domains(
    spark: SparkSession,
    curated: str,
    out: str,
    paths: Paths = Paths(),
    steps: int = STEPS,
    damping: float = DAMPING,
) -> None:
    """Overwrite ``out`` with the PageRank of every registered domain after a fixed number of iterations."""
    edges = links.registered_edges(
        read_curated(spark, curated), read_host_suffixes(spark, paths.host_suffixes)
    )
    write_dataset(pagerank(edges, steps=steps, damping=damping), out)


def report_links(
    spark: SparkSession,
    edges: str,
    out: str,
    suffixes: str | None = None,
    top: int = 20,
) -> DataFrame:
    """Report on a stored link graph, rolled up to registered domains using the ``suffixes`` table.

    Overwrites ``<out>/sites`` (each site's degrees, PageRank and ``top_rank``), ``<out>/degree_distribution`` and
    ``<out>/top_sites`` (the top sites by PageRank, in-degree and out-degree). Does not read any pages.
    Returns the written ``sites`` dataset.
    """
    edges_df = read_dataset(spark, edges, schemas.EDGES)
    graph = materialize(
        links.to_registered_domain_edges(edges_df, read_host_suffixes(spark, suffixes))
    )
    metrics = materialize(
        graph_metrics.compute_degrees(graph).join(pagerank(graph), "domain")
    )
    write_dataset(
        graph_metrics.degree_distribution(metrics), f"{out}/degree_distribution"
    )

    top_sites = graph_metrics.top_domains(
        dict.fromkeys(["pagerank", "in_degree", "out_degree"], metrics), top
    )
    top_sites = write_and_read(top_sites, f"{out}/top_sites")
    ranks = top_sites.filter(col("metric") == "pagerank").select(
        "domain", col("rank").alias("top_rank")
    )
    return write_and_read(metrics.join(ranks, "domain", "left"), f"{out}/sites")


def rank_hosts(
    spark: SparkSession,
    curated: str,
    out: str,
    tolerance: float = TOLERANCE,
    max_saves: int | None = None,
) -> bool:
    """Run resumable host-level PageRank to convergence, and write the result to ``<out>/ranks``.

    The graph and intermediate scores are checkpointed in ``out``. A run stops early after ``max_saves`` score
    checkpoints, to fit a time slot. Returns whether the ranks were written.
    """
    run_stages(
        spark,
        out,
        [
            Stage(
                "edges",
                [curated],
                lambda: build_links(spark, curated, f"{out}/edges", "host"),
            )
        ],
    )
    edges = read_dataset(spark, f"{out}/edges", schemas.HOST_EDGES)
    ranks = converged_pagerank(
        edges, f"{out}/progress", tolerance=tolerance, max_saves=max_saves
    )
    if ranks is not None:
        write_dataset(ranks, f"{out}/ranks")
    return ranks is not None
