"""Build link graphs from curated pages.

A graph is an edge list of ``<vertex>``, ``dst_<vertex>`` and ``weight``, where the vertex is ``domain`` or
``host``. Every occurrence of a link is counted and self-loops are kept. Links are partially aggregated before the
single shuffle, so even for a heavily skewed domain a task shuffles at most one row per edge.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, lower

from crawlframe.functions.expressions import evaluate_once
from crawlframe.functions.urls import registered_domain, url_host
from crawlframe.runtime import repartition_to_cores


def explode_link_hosts(pages: DataFrame, *columns: Column | str) -> DataFrame:
    """Explode ``outlinks`` into rows of the given page columns, the ``link``, and its ``dst_host`` (``''`` if none)."""
    return _explode_link_hosts(repartition_to_cores(pages.select(*columns, "outlinks")))


def explode_links(pages: DataFrame, *columns: Column | str) -> DataFrame:
    """Like ``explode_link_hosts``, but drop links without a host."""
    return explode_link_hosts(pages, *columns).filter(col("dst_host") != "")


def domain_links(pages: DataFrame) -> DataFrame:
    """Return each link as an edge of weight 1 from the page's ``domain`` value to the link's host."""
    links = explode_links(pages, "domain")
    return links.select(
        "domain",
        col("dst_host").alias("dst_domain"),
        lit(1).cast("bigint").alias("weight"),
    )


def sum_edges(edges: DataFrame) -> DataFrame:
    """Sum the weight columns per ``domain`` and ``dst_domain``. A null source is grouped like any other value."""
    weight_cols = [
        name for name in edges.columns if name not in ("domain", "dst_domain")
    ]
    return edges.groupBy("domain", "dst_domain").agg(
        *(F.sum(name).alias(name) for name in weight_cols)
    )


def domain_edges(pages: DataFrame) -> DataFrame:
    """Build edges from each page's ``domain`` value to the hosts it links to.

    Sources are domains while targets are hosts, so use ``host_edges`` or ``registered_edges`` for ranking.
    """
    return sum_edges(domain_links(pages))


def host_edges(pages: DataFrame) -> DataFrame:
    """Build edges from the host of each page's URL to the hosts it links to."""
    links = _explode_link_hosts(_filter_pages_with_host(pages)).filter(
        col("dst_host") != ""
    )
    return links.groupBy("host", "dst_host").agg(count("*").alias("weight"))


def registered_links(
    pages: DataFrame, suffixes: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Return one row per link, with the page columns in ``per`` and the source and target registered domains."""
    src_domain = registered_domain(col("host"), suffixes).alias("domain")
    links = _explode_link_hosts(
        _filter_pages_with_host(pages, *per).select(*per, src_domain, "outlinks")
    ).filter(col("dst_host") != "")
    return links.select(
        *per, "domain", registered_domain(col("dst_host"), suffixes).alias("dst_domain")
    )


def registered_edges(
    pages: DataFrame, suffixes: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Build edges between registered domains, optionally as one graph per value of the page columns in ``per``."""
    links = registered_links(pages, suffixes, per)
    return links.groupBy(*per, "domain", "dst_domain").agg(count("*").alias("weight"))


def to_registered_domain_edges(edges: DataFrame, suffixes: Sequence[str]) -> DataFrame:
    """Roll up domain or host edges to registered domains. Edges with a null or empty source are dropped."""
    endpoints = (
        registered_domain(lower(name), suffixes).alias(name)
        for name in ("domain", "dst_domain")
    )
    return sum_edges(edges.filter(col("domain") != "").select(*endpoints, "weight"))


def _filter_pages_with_host(pages: DataFrame, *columns: str) -> DataFrame:
    repartitioned = repartition_to_cores(pages.select(*columns, "url", "outlinks"))
    return repartitioned.withColumn("host", evaluate_once(url_host(col("url")))).filter(
        col("host") != ""
    )


def _explode_link_hosts(pages: DataFrame) -> DataFrame:
    links = pages.withColumn("link", explode("outlinks")).drop("outlinks")
    return links.withColumn("dst_host", evaluate_once(url_host(col("link"))))
