"""Hadoop FileSystem helpers for small files and directory listings."""

import uuid

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including scheme and authority, as Spark would resolve it."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names in a directory, excluding those Spark treats as hidden, or [] if it does not exist."""
    file_system, hadoop_path = _get_fs_and_path(spark, directory)
    if not file_system.exists(hadoop_path):
        return []
    names = (
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_nested(spark: SparkSession, directory: str, depth: int) -> list[str]:
    """Return the relative paths of non-hidden entries exactly ``depth`` levels below a directory."""
    names = list_names(spark, directory)
    if depth == 1:
        return names
    return [
        f"{name}/{subpath}"
        for name in names
        for subpath in list_nested(spark, f"{directory}/{name}", depth - 1)
    ]


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _get_fs_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small UTF-8 file, raising ``FileExistsError`` if it already exists."""
    temp_path = f"{path.rpartition('/')[0] or '.'}/_draft-{uuid.uuid4().hex}"
    file_system, hadoop_path = _get_fs_and_path(spark, temp_path)
    stream = file_system.create(hadoop_path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a file within one file system, raising ``FileExistsError`` if the target exists."""
    file_system, source_path = _get_fs_and_path(spark, source)
    _, target_path = _get_fs_and_path(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(target)
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(source_path, target_path):
        raise OSError(f"could not move {source} to {target}")


def remove_on_exit(spark: SparkSession, temp_dir: str) -> None:
    """Register a temporary directory created by this application for deletion on exit."""
    file_system, hadoop_path = _get_fs_and_path(spark, temp_dir)
    file_system.deleteOnExit(hadoop_path)


def remove_now(spark: SparkSession, temp_dir: str) -> None:
    """Immediately delete a directory registered with ``remove_on_exit``. Any other path raises ``ValueError``."""
    file_system, hadoop_path = _get_fs_and_path(spark, temp_dir)
    if not file_system.cancelDeleteOnExit(hadoop_path):
        raise ValueError(f"{temp_dir} is no scratch folder of this application")
    file_system.delete(hadoop_path, True)
