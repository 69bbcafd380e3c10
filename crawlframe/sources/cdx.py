"""Read, write and parse CDX JSON lines from an index service. Many lines are truncated, padded or not valid JSON."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, from_json, lit, ltrim, size, when
from pyspark.sql.types import ArrayType

from crawlframe import schemas
from crawlframe.functions.expressions import bind, evaluate_once
from crawlframe.functions.urls import host_tld, url_host
from crawlframe.runtime import repartition_to_cores

LINE_END = "\n"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_cdx_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or compressed JSON Lines files into a single ``line`` column."""
    return spark.read.text(path, lineSep=LINE_END).toDF("line")


def write_cdx_lines(lines: DataFrame, path: str) -> None:
    """Append the ``line`` column to a directory of JSON Lines files."""
    lines.select("line").write.mode("append").text(path, lineSep=LINE_END)


def parse_cdx(lines: DataFrame) -> DataFrame:
    """Parse each ``line`` into CDX columns, with integer offset and length and a rejection ``reason`` if invalid.

    Spark's JSON parser ignores trailing content after an object and flattens arrays. Parsing each line as the
    first element of a two-element array ensures that it contains exactly one object.
    """
    json_array = from_json(
        concat(lit("["), "line", lit(",null]")), ArrayType(schemas.CDX), _STRICT_JSON
    )
    ends_with_brace = col("line").endswith("}") | col("line").rlike(r"\}\s*\z")
    json_object = bind(
        json_array, lambda elements: when(size(elements) == 2, elements[0])
    )
    parsed_df = repartition_to_cores(lines).withColumn(
        "_fields", evaluate_once(when(ends_with_brace, json_object))
    )

    fields = col("_fields")
    offset = _parse_integer(fields["offset"])
    length = _parse_integer(fields["length"])
    reason = (
        when(
            fields.isNull(),
            when(ltrim("line", lit(" \t")) == "", "blank").otherwise("malformed"),
        )
        .when(fields["offset"].isNull() | fields["length"].isNull(), "missing_pointer")
        .when(offset.isNull() | length.isNull(), "bad_pointer")
    )
    columns = {name: fields[name] for name in schemas.CDX.names} | {
        "offset": offset,
        "length": length,
    }
    return parsed_df.withColumns(columns | {"reason": reason}).drop("_fields")


def cdx_offsets(lines: DataFrame, crawl: str) -> DataFrame:
    """Return one offsets row, with ``status``, per valid line. The caller supplies ``crawl``, which CDX lines lack."""
    valid_df = (
        parse_cdx(lines)
        .filter(col("reason").isNull())
        .withColumn("domain", url_host(col("url")))
    )
    return valid_df.select(
        "url",
        "domain",
        host_tld(col("domain")).alias("tld"),
        lit(crawl).alias("crawl"),
        "timestamp",
        col("filename").alias("warc_filename"),
        col("offset").alias("warc_record_offset"),
        col("length").alias("warc_record_length"),
        "status",
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the rows that fail validation, each with its rejection ``reason``."""
    return (
        parse_cdx(lines)
        .filter(col("reason").isNotNull())
        .select(*lines.columns, "reason")
    )


def _parse_integer(text: Column) -> Column:
    # The cast alone would also accept whitespace and a plus sign.
    return when(text.rlike(r"^-?[0-9]+\z"), text.try_cast("bigint"))
