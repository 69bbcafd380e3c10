"""Streaming ingestion queries that append to a dataset.

They use Spark's file sink, whose metadata log lets Spark readers see each batch exactly once, even after a crash.
"""

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from crawlframe import schemas
from crawlframe.config import Paths
from crawlframe.plans.curation import curate
from crawlframe.sources.cdx import LINE_END, cdx_offsets
from crawlframe.sources.datasets import CURATED_PARTITION_COLUMNS
from crawlframe.streaming.runs import FileStreamSource, use_rocksdb_state_store


def stream_cdx_offsets(
    spark: SparkSession,
    crawl: str,
    inbox: FileStreamSource,
    out: str,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Stream incoming CDX files into a deduplicated offsets dataset partitioned by TLD.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state holds every distinct row
    of the crawl. State is stored on disk in RocksDB across ``state_partitions`` partitions (default: one per core).
    """
    lines_df = inbox.reader(spark).text(inbox.folder, lineSep=LINE_END).toDF("line")
    writer = (
        cdx_offsets(lines_df, crawl).dropDuplicates().writeStream.partitionBy("tld")
    )
    with use_rocksdb_state_store(
        spark, state_partitions or spark.sparkContext.defaultParallelism
    ):
        return inbox.start(writer.format("parquet").option("path", out), out)


def stream_parse_archives(
    spark: SparkSession,
    paths: Paths,
    inbox: FileStreamSource,
    out: str,
    partitions: int | None = None,
) -> StreamingQuery:
    """Curate the captures listed in incoming offsets files, partitioning the output by crawl, TLD and language."""
    pages_df = curate(
        inbox.read_parquet(spark, schemas.OFFSETS), paths, partitions=partitions
    )
    writer = pages_df.hint(
        "rebalance", *CURATED_PARTITION_COLUMNS
    ).writeStream.partitionBy(*CURATED_PARTITION_COLUMNS)
    return inbox.start(writer.format("parquet").option("path", out), out)
