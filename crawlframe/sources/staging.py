"""Stage entire archive files in a directory for byte-range reads.

Tasks write each file to a temporary path and then rename it, so a failed or retried task never exposes a partial file.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame

from crawlframe.runtime import repartition_to_cores
from crawlframe.sources import files
from crawlframe.sources.archives import (
    TRANSFER_ERRORS,
    RemoteArchive,
    StagedArchive,
    is_safe_relative_path,
)


def stage_archives(archives_df: DataFrame, staging_dir: str) -> StagedArchive:
    """Stage every file in a DataFrame of ``warc_filename`` and ``content``, raising ``ValueError`` if any fails."""
    archive = StagedArchive(files.qualify_path(archives_df.sparkSession, staging_dir))
    (error,) = unpack_files(archives_df, archive).agg({"error": "max"}).first()
    if error:
        raise ValueError(error)
    return archive


def unpack_files(archives_df: DataFrame, target: StagedArchive) -> DataFrame:
    """Stage each row's ``content`` as a file. Return ``warc_filename`` and ``error``, which is null on success."""
    files_df = repartition_to_cores(archives_df.select("warc_filename", "content"))
    return _stage_files(files_df, target, lambda row: [row["content"]])


def download_files(
    filenames_df: DataFrame,
    source: RemoteArchive | StagedArchive,
    target: StagedArchive,
) -> DataFrame:
    """Download each file in its own task. Return ``warc_filename`` and ``error``, which is null on success."""
    repartitioned_df = filenames_df.select("warc_filename").repartition(
        max(filenames_df.count(), 1)
    )
    return _stage_files(
        repartitioned_df, target, lambda row: source.download(row["warc_filename"])
    )


def _stage_files(
    df: DataFrame, target: StagedArchive, get_chunks: Callable[[dict], Iterable[bytes]]
) -> DataFrame:
    """Write one file per row to ``target``, skipping files that already exist."""

    def stage_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = target.connect()

        def stage_file(row: dict) -> str | None:
            filename = row["warc_filename"]
            if not is_safe_relative_path(filename):
                return f"archive name {filename!r} is not a plain relative path"
            file_exists = file_system.get_file_info(f"{root}/{filename}").is_file
            return (
                None
                if file_exists
                else _write_atomically(
                    file_system, f"{root}/{filename}", get_chunks(row)
                )
            )

        for batch in batches:
            errors = [
                stage_file(*batch.slice(i, 1).to_pylist()) for i in range(len(batch))
            ]
            yield batch.select(["warc_filename"]).append_column(
                "error", pa.array(errors, pa.string())
            )

    return df.mapInArrow(stage_partition, "warc_filename string, error string")


def _write_atomically(
    file_system: fs.FileSystem, path: str, chunks: Iterable[bytes]
) -> str | None:
    parent = path.rpartition("/")[0]
    temp_path = f"{parent}/_draft-{uuid.uuid4().hex}"
    file_system.create_dir(parent)
    file = file_system.open_output_stream(temp_path)
    try:
        with file:
            file.writelines(chunks)
    except TRANSFER_ERRORS as error:
        file_system.delete_file(temp_path)
        return f"could not stage {path}: {error}"
    file_system.move(temp_path, path)
    return None
