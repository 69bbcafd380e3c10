"""Input tables and crawl identifiers used by the queries."""

from collections.abc import Mapping
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from crawlframe import schemas
from crawlframe.config import Paths
from crawlframe.functions.text import WordLists
from crawlframe.plans.topics import read_documents
from crawlframe.runtime import new_folder, repartition_to_cores
from crawlframe.sources.archives import StagedArchive
from crawlframe.sources.cdx import write_cdx_lines
from crawlframe.sources.datasets import read_dataset
from crawlframe.sources.files import remove_on_exit
from crawlframe.sources.staging import stage_archives
from crawlframe.sources.word_lists import read_host_suffixes, read_stop_words

PREVIOUS_CRAWL = "WEB-2024-33"
LATEST_CRAWL = "WEB-2025-14"
CDX_CRAWL = PREVIOUS_CRAWL

NESTED_TIERS = {"small": 0.2, "medium": 0.5, "whole": 1.0}

TABLE_SCHEMAS = {
    "crawl_index": schemas.INDEX,
    "cdx_lines": schemas.CDX_LINES,
    "capture_offsets": schemas.OFFSETS,
    "archive_files": schemas.ARCHIVE_FILES,
    "range_replies": schemas.RANGE_REPLIES,
    "curated_pages": schemas.CURATED,
    "stop_words": schemas.STOP_WORDS,
    "host_suffixes": schemas.HOST_SUFFIXES,
    "pages": schemas.RAW_PAGES,
    "documents": schemas.TEXTS,
}


class Tables:
    """Reader for a directory containing one ``<name>.parquet`` per entry in ``TABLE_SCHEMAS``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self._spark = spark
        self._folder = data_dir

    def __getitem__(self, name: str) -> DataFrame:
        return read_dataset(self._spark, self.path(name), TABLE_SCHEMAS[name])

    def path(self, name: str) -> str:
        """Return the Parquet path of a table."""
        return f"{self._folder}/{name}.parquet"

    def paths(self, with_archives: bool = False) -> Paths:
        """Build the ``Paths`` config for the jobs, staging the archive files if ``with_archives`` is set."""
        return Paths(
            index=self.path("crawl_index"),
            archive_base=self.archive.base if with_archives else None,
            staged_files=self.path("archive_files"),
            stop_words=self.path("stop_words"),
            host_suffixes=self.path("host_suffixes"),
        )

    @cached_property
    def stop_words(self) -> WordLists:
        """Stop words, keyed by language."""
        return read_stop_words(self._spark, self.path("stop_words"))

    @cached_property
    def host_suffixes(self) -> list[str]:
        """Public suffixes used to derive registered domains."""
        return read_host_suffixes(self._spark, self.path("host_suffixes"))

    @cached_property
    def english_documents(self) -> DataFrame:
        """English curated pages with a ``tokens`` column."""
        return read_documents(self._spark, self.path("curated_pages"), self.paths())

    @cached_property
    def archive(self) -> StagedArchive:
        """The ``archive_files`` table, staged as files in the shared directory."""
        staging_dir = new_folder(self._spark, "archives")
        archive = stage_archives(self["archive_files"], staging_dir)
        remove_on_exit(self._spark, staging_dir)
        return archive

    @cached_property
    def cdx_download(self) -> str:
        """Path to a JSON Lines export of the ``cdx_lines`` table in the shared directory."""
        cdx_dir = new_folder(self._spark, "cdx")
        write_cdx_lines(repartition_to_cores(self["cdx_lines"]), cdx_dir)
        remove_on_exit(self._spark, cdx_dir)
        return cdx_dir


def read_tiers(
    spark: SparkSession, tier_dirs: Mapping[str, str], schema: StructType
) -> DataFrame:
    """Read and union the tier datasets, adding a ``tier`` column with each tier's name."""
    tier_dfs = (
        read_dataset(spark, path, schema).select(lit(name).alias("tier"), "*")
        for name, path in tier_dirs.items()
    )
    return reduce(DataFrame.union, tier_dfs)
