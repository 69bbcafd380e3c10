"""Jobs that incrementally update a table with new crawls, without rereading earlier ones."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from crawlframe import schemas
from crawlframe.operators.links import domain_links, sum_edges
from crawlframe.operators.ranking import crawl_names
from crawlframe.operators.trends import filter_valid_captures, latest_captures
from crawlframe.sources.datasets import read_curated, read_dataset, write_dataset
from crawlframe.sources.journal import CommitLog
from crawlframe.sources.merged_table import MergeOnReadTable

_MERGED_EDGES = schemas.struct(schemas.EDGES, added_weight=schemas.LONG)


def merge_edges(
    spark: SparkSession, curated: str, crawls: Sequence[str], graph: str
) -> None:
    """Merge the links from ``crawls`` into the stored graph, skipping crawls that are already merged.

    Each merge writes a new version of the graph, where ``added_weight`` is the weight contributed by that
    merge. The version and its crawls are committed together, so no crawl is counted twice. A crawl with no
    pages yet is not recorded, and can be merged later.
    """
    commit_log = CommitLog(spark, f"{graph}/_journal")
    merged_crawls = commit_log.latest.get("crawls", [])
    pages = read_curated(spark, curated).filter(
        col("crawl").isin(sorted(set(crawls) - set(merged_crawls)))
    )
    new_crawls = crawl_names(pages)
    if commit_log.notes and not new_crawls:
        return
    edges = domain_links(pages).withColumn("added_weight", col("weight"))
    if commit_log.notes:
        edges = edges.unionByName(
            read_merged_edges(spark, graph).withColumn("added_weight", lit(0))
        )
    version = f"version-{commit_log.notes + 1:06d}"
    write_dataset(sum_edges(edges), f"{graph}/{version}")
    commit_log.record(version=version, crawls=merged_crawls + new_crawls)


def read_merged_edges(spark: SparkSession, graph: str) -> DataFrame:
    """Read the current version of a graph maintained by ``merge_edges``."""
    commit_log = CommitLog(spark, f"{graph}/_journal")
    if not commit_log.notes:
        raise FileNotFoundError(f"nothing has been merged into {graph}")
    return read_dataset(spark, f"{graph}/{commit_log.latest['version']}", _MERGED_EDGES)


def latest_pages_table(spark: SparkSession, table: str) -> MergeOnReadTable:
    """Return the table holding the latest valid capture for each URL."""
    return MergeOnReadTable(spark, table, latest_captures)


def upsert_latest_pages(
    spark: SparkSession, curated: str, crawls: Sequence[str], table: str
) -> None:
    """Upsert the valid captures from ``crawls`` into the latest pages table.

    The latest capture per URL is kept, so the upsert is idempotent and crawls can be merged in any order.
    """
    pages = read_curated(spark, curated).filter(col("crawl").isin(list(crawls)))
    latest_pages_table(spark, table).merge(filter_valid_captures(pages))
