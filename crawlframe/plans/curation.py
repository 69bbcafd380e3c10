"""Jobs that build curated pages from offsets, and that reprocess or repair a curated dataset."""

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, pmod, struct

from crawlframe import schemas
from crawlframe.config import Paths
from crawlframe.functions.boilerplate import BoilerplateRules
from crawlframe.functions.text import get_distinct_words
from crawlframe.operators.index_reports import hot_archives
from crawlframe.operators.pages import curate_pages
from crawlframe.operators.quality import is_failed, parse_success
from crawlframe.operators.records import with_replies
from crawlframe.runtime import collect_bounded, map_concurrently, materialize
from crawlframe.sources import files
from crawlframe.sources.archives import (
    Archive,
    PartlyStagedArchive,
    RecordedArchive,
    StagedArchive,
    open_archive,
)
from crawlframe.sources.datasets import (
    CURATED_PARTITION_COLUMNS,
    partition_path,
    read_curated,
    read_dataset,
    read_offsets,
    write_curated,
    write_dataset,
)
from crawlframe.sources.journal import CommitLog
from crawlframe.sources.staging import download_files, unpack_files
from crawlframe.sources.word_lists import read_stop_words

log = logging.getLogger(__name__)

# Spark already lists every partition directory on the driver before it reads a dataset.
MAX_PARTITION_DIRS = 1_000_000


def curate(
    offsets: DataFrame,
    paths: Paths,
    multilingual: bool = False,
    archive: Archive | None = None,
    **options,
) -> DataFrame:
    """Run ``curate_pages`` with the stop words from ``paths``, and its archive unless ``archive`` is given.

    With ``multilingual``, boilerplate detection uses the stop words of all languages instead of English only.
    """
    spark = offsets.sparkSession
    stop_words = read_stop_words(spark, paths.stop_words)
    rules = BoilerplateRules(get_distinct_words(stop_words)) if multilingual else None
    archive = archive or open_archive(spark, paths.required("archive_base"))
    return curate_pages(offsets, archive, stop_words, rules, **options)


def parse_archives(
    spark: SparkSession,
    paths: Paths,
    offsets: str,
    out: str,
    multilingual: bool = False,
    partitions: int | None = None,
) -> None:
    """Fetch and parse every capture in ``offsets``, and overwrite ``out`` with the curated pages."""
    start_time = time.monotonic()
    write_curated(
        curate(
            read_offsets(spark, offsets), paths, multilingual, partitions=partitions
        ),
        out,
    )
    if log.isEnabledFor(logging.INFO):
        elapsed = time.monotonic() - start_time
        stats = parse_success(read_curated(spark, out)).first()
        log.info(
            "Parsed %d pages, %d of them ok, at %.1f a second",
            stats.pages,
            stats.ok_pages,
            stats.pages / elapsed,
        )


def stage_and_parse(
    spark: SparkSession,
    remote: str,
    staging: str,
    offsets: str,
    out: str,
    staged_files: int = 10,
    paths: Paths = Paths(),
    recorded: bool = False,
) -> frozenset[str]:
    """Copy the most referenced archive files to ``staging``, then parse ``offsets``, using range requests for the rest.

    Already staged files are not copied again, and files that fail to copy fall back to range requests. With
    ``recorded``, ``remote`` is a directory of recorded server data: ``archive_files.parquet`` holds whole files
    and ``range_replies.parquet`` holds range responses. Returns the names of the files read from ``staging``.
    """
    offsets_df = read_offsets(spark, offsets)
    staged = StagedArchive(files.qualify_path(spark, staging))
    files_to_stage = materialize(
        hot_archives(offsets_df, staged_files).select("warc_filename")
    )
    if recorded:
        source = RecordedArchive()
        archive_files = read_dataset(
            spark, f"{remote}/archive_files.parquet", schemas.ARCHIVE_FILES
        )
        copy_results = unpack_files(
            archive_files.join(files_to_stage, "warc_filename", "left_semi"), staged
        )
        responses = read_dataset(
            spark, f"{remote}/range_replies.parquet", schemas.RANGE_REPLIES
        )
        offsets_df = with_replies(offsets_df, responses, source)
    else:
        source = open_archive(spark, remote)
        copy_results = download_files(files_to_stage, source, staged)

    errors = dict(copy_results.collect())
    for error in filter(None, errors.values()):
        log.warning("Fetching by range instead: %s", error)
    staged_names = frozenset(name for name, error in errors.items() if not error)
    write_curated(
        curate(
            offsets_df, paths, archive=PartlyStagedArchive(staged, staged_names, source)
        ),
        out,
    )
    return staged_names


def parse_in_batches(
    spark: SparkSession,
    paths: Paths,
    offsets: str,
    out: str,
    batches: int = 16,
    max_batches: int | None = None,
) -> bool:
    """Parse a large offsets dataset into ``<out>/curated`` in resumable batches.

    The offsets are hash-partitioned by capture once. Each batch overwrites its own partition and is then
    committed, so a partially written batch is replaced and a committed one is never fetched again. The
    curated dataset is published once all batches finish. A run stops early after ``max_batches``, to fit a time
    slot. Returns whether the dataset is complete.
    """
    commit_log = CommitLog(spark, f"{out}/_journal")
    commit_log.require(offsets=offsets, batches=batches)
    work_list_path = f"{out}/work_list"
    parsed_path = f"{out}/batches"

    if "finished" not in commit_log.latest:
        batch_expr = pmod(
            F.hash("warc_filename", "warc_record_offset", "url"), lit(batches)
        )
        write_dataset(
            read_offsets(spark, offsets).withColumn("batch", batch_expr),
            work_list_path,
            ["batch"],
        )
        commit_log.record(finished=0, published=False)

    for batch_id in range(commit_log.latest["finished"], batches)[:max_batches]:
        offsets_df = read_dataset(
            spark, work_list_path, schemas.struct(schemas.OFFSETS, batch=schemas.INT)
        )
        write_dataset(
            curate(offsets_df.filter(col("batch") == batch_id), paths),
            partition_path(parsed_path, batch=str(batch_id)),
        )
        commit_log.record(finished=batch_id + 1)
        log.info("Finished batch %d of %d", batch_id + 1, batches)

    if commit_log.latest["finished"] == batches and not commit_log.latest["published"]:
        write_curated(read_curated(spark, parsed_path), f"{out}/curated")
        commit_log.record(published=True)
    return commit_log.latest["published"]


def replace_crawl(
    spark: SparkSession, paths: Paths, offsets: str, crawl: str, curated: str
) -> None:
    """Reprocess one crawl from ``offsets`` and overwrite only that crawl's partition in ``curated``.

    The old pages remain until all new ones are parsed and materialized. The whole partition is then overwritten,
    because a dynamic overwrite would leave stale TLD and language partitions that have no new pages.
    """
    _validate_partition_layout(spark, curated)
    if _retry_journal(spark, curated).latest.get("pending"):
        raise ValueError(
            f"{curated} has an unfinished retry, which would later undo the replacement; finish it first"
        )
    pages = materialize(
        curate(read_offsets(spark, offsets).filter(col("crawl") == crawl), paths)
    )
    write_dataset(
        pages.drop("crawl"),
        partition_path(curated, crawl=crawl),
        CURATED_PARTITION_COLUMNS[1:],
    )


def retry_failed_pages(spark: SparkSession, paths: Paths, curated: str) -> None:
    """Refetch the failed rows of a curated dataset, and replace those that now succeed.

    Only partitions with rows to remove are rewritten. Failed rows have no language, so those partitions are
    small, and the large ones are only appended to. All changes are staged before any is applied, and a
    run that finds pending changes finishes applying them.
    """
    _validate_partition_layout(spark, curated)
    commit_log = _retry_journal(spark, curated)
    if not commit_log.latest.get("pending"):
        pending_dir = f"_retries/changes-{commit_log.notes}"
        commit_log.record(
            emptied=_stage_repairs(spark, paths, curated, f"{curated}/{pending_dir}"),
            pending=pending_dir,
        )

    changes_path = f"{curated}/{commit_log.latest['pending']}"
    _apply_repairs(spark, changes_path, commit_log.latest["emptied"], curated)
    commit_log.record(pending=None, emptied=[])


def _validate_partition_layout(spark: SparkSession, curated: str) -> None:
    """Raise ``ValueError`` if rewriting individual partitions would hide or duplicate rows."""
    if files.list_names(spark, f"{curated}/_spark_metadata"):
        raise ValueError(
            f"{curated} is written by a stream, whose file log would not show changes made in place"
        )
    if not all(name.startswith("crawl=") for name in files.list_names(spark, curated)):
        raise ValueError(
            f"{curated} is not laid out in folders by {', '.join(CURATED_PARTITION_COLUMNS)}"
        )


def _retry_journal(spark: SparkSession, curated: str) -> CommitLog:
    return CommitLog(spark, f"{curated}/_retries/journal")


def _stage_repairs(
    spark: SparkSession, paths: Paths, curated: str, changes_path: str
) -> list[tuple]:
    """Stage the new contents of the partitions with rows to remove, and the rows to append to other partitions.

    Returns the values of the partitions that become empty.
    """
    existing = read_curated(spark, curated)
    failed = materialize(existing.filter(is_failed())).withColumn(
        "stored", struct(schemas.CURATED.names)
    )
    retry_offsets = failed.withColumnsRenamed(
        {"offset": "warc_record_offset", "length": "warc_record_length"}
    )
    retried = materialize(curate(retry_offsets, paths, carry=["stored"]))
    repaired = retried.filter(~is_failed())
    still_failed = retried.filter(is_failed()).select("stored.*")

    partitions_to_rewrite = _collect_partition_values(repaired.select("stored.*"))
    partition_key = concat_ws(
        "/", *(coalesce(column, lit("")) for column in CURATED_PARTITION_COLUMNS)
    )
    is_rewritten = partition_key.isin(
        ["/".join(value or "" for value in values) for values in partitions_to_rewrite]
    )
    updated = (
        existing.filter(~is_failed()).union(still_failed).union(repaired.drop("stored"))
    )
    write_dataset(updated.filter(is_rewritten), f"{changes_path}/rewritten")
    write_curated(repaired.filter(~is_rewritten), f"{changes_path}/added")
    return list(
        partitions_to_rewrite
        - _collect_partition_values(read_curated(spark, f"{changes_path}/rewritten"))
    )


def _apply_repairs(
    spark: SparkSession, changes_path: str, emptied: list, curated: str
) -> None:
    """Apply the staged repairs to ``curated``. Every step is idempotent."""
    rewritten = read_curated(spark, f"{changes_path}/rewritten")
    write_dataset(
        rewritten, curated, CURATED_PARTITION_COLUMNS, keep_other_folders=True
    )

    empty_df = rewritten.drop(*CURATED_PARTITION_COLUMNS).filter(lit(False))
    emptied_paths = [
        partition_path(curated, **dict(zip(CURATED_PARTITION_COLUMNS, values)))
        for values in emptied
    ]
    map_concurrently(spark, lambda path: write_dataset(empty_df, path), emptied_paths)

    for name in files.list_nested(
        spark, f"{changes_path}/added", len(CURATED_PARTITION_COLUMNS) + 1
    ):
        files.move(spark, f"{changes_path}/added/{name}", f"{curated}/{name}")


def _collect_partition_values(pages: DataFrame) -> set[tuple]:
    return set(
        map(
            tuple,
            collect_bounded(
                pages.select(*CURATED_PARTITION_COLUMNS).distinct(),
                MAX_PARTITION_DIRS,
                "folders",
            ),
        )
    )
