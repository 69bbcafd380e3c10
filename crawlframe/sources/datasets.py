"""Readers and writers for the Parquet datasets shared between jobs. Reads use explicit schemas."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, spark_partition_id
from pyspark.sql.types import StructType, TimestampType

from crawlframe import schemas
from crawlframe.functions.timestamps import format_timestamp
from crawlframe.operators.skew import HotKeys

CURATED_PARTITION_COLUMNS = ("crawl", "tld", "lang")

TIER_PARTITIONS = 64

# Spark's encoding of partition values in directory names: the placeholder for null or '', and the escaped characters.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_CHARS = frozenset("\"#%'*/:=?\\\x7f{[]^").union(
    map(chr, range(1, 32))
)


def read_dataset(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the columns of ``schema``, including partition columns, in schema order."""
    return spark.read.schema(schema).parquet(path).select(schema.names)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read a columnar URL index, taking the capture time from the ``timestamp`` string or else ``fetch_time``."""
    index_df = read_dataset(
        spark, path, schemas.struct(schemas.INDEX, fetch_time=TimestampType())
    )
    timestamp = coalesce("timestamp", format_timestamp(col("fetch_time")))
    return index_df.withColumn("timestamp", timestamp).drop("fetch_time")


def read_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Read the eight common columns of an offsets dataset, regardless of which job wrote it.

    Other tools may store offset and length as strings, as in CDX lines. Non-numeric values are cast to null.
    """
    try:
        stored_types = dict(spark.read.parquet(path).dtypes)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        stored_types = {}
    string_cols = [
        name
        for name in ("warc_record_offset", "warc_record_length")
        if stored_types.get(name) == "string"
    ]
    types = {
        field.name: schemas.STRING if field.name in string_cols else field.dataType
        for field in schemas.OFFSETS
    }
    offsets_df = read_dataset(spark, path, schemas.struct(**types))
    return offsets_df.withColumns(
        {name: col(name).try_cast("bigint") for name in string_cols}
    )


def read_curated(spark: SparkSession, path: str) -> DataFrame:
    """Read curated pages. Empty crawl, tld or lang partition values are read as null."""
    return read_dataset(spark, path, schemas.CURATED)


def write_dataset(
    rows: DataFrame,
    path: str,
    folders: Sequence[str] = (),
    keep_other_folders: bool = False,
) -> None:
    """Overwrite a dataset partitioned by ``folders``. ``keep_other_folders`` enables dynamic partition overwrite.

    Rows are rebalanced by partition column, so a small partition yields one file and a skewed one spans many tasks.
    """
    if folders:
        rows = rows.hint("rebalance", *folders)
    mode = "dynamic" if keep_other_folders else "static"
    rows.write.mode("overwrite").option("partitionOverwriteMode", mode).partitionBy(
        *folders
    ).parquet(path)


def write_and_read(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite a dataset and read it back."""
    write_dataset(rows, path)
    return read_dataset(rows.sparkSession, path, rows.schema)


def write_offsets(offsets_df: DataFrame, path: str) -> None:
    """Overwrite an offsets dataset, partitioned by TLD."""
    write_dataset(offsets_df, path, ["tld"])


def write_curated(pages_df: DataFrame, path: str) -> None:
    """Overwrite curated pages, partitioned by crawl, TLD and language."""
    write_dataset(
        pages_df.select(schemas.CURATED.names), path, CURATED_PARTITION_COLUMNS
    )


def write_tier(
    offsets_df: DataFrame, path: str, num_partitions: int = TIER_PARTITIONS
) -> None:
    """Overwrite an offsets dataset, partitioned by TLD, clustered by archive file and sorted by offset.

    Range partitioning yields about ``num_partitions`` files in total, whereas hash partitioning would yield that
    many per TLD. Only hot keys (archive names with too many rows for one task) are split across several files.
    """
    hot_keys = (
        HotKeys.find(offsets_df, "warc_filename") if num_partitions > 1 else HotKeys()
    )
    if hot_keys.values:
        # A hot key's rows may all be identical, so only round-robin partitioning can split them.
        offsets_df = offsets_df.repartition(num_partitions)
    shard = hot_keys.shard("warc_filename", spark_partition_id())
    partitioned_df = offsets_df.repartitionByRange(
        num_partitions, "tld", "warc_filename", shard
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "tld", "warc_filename", "warc_record_offset"
    )
    sorted_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy("tld").parquet(path)


def partition_path(root: str, **spec: str | None) -> str:
    """Return the Hive-style directory under ``root`` for the given partition spec."""

    def escape(value: str | None) -> str:
        return "".join(
            f"%{ord(char):02X}" if char in _PARTITION_ESCAPE_CHARS else char
            for char in value or _HIVE_DEFAULT_PARTITION
        )

    return "/".join(
        [
            root.rstrip("/"),
            *(f"{column}={escape(value)}" for column, value in spec.items()),
        ]
    )
