"""Data quality and completeness metrics for curated datasets.

A page is *failed* if it has a ``parse_errors`` message, *ok* if it has no error and a ``digest``, and *empty*
otherwise. Checking only for errors would overstate success, because a capture without a body raises none.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    inline,
    length,
    lit,
    map_from_arrays,
    octet_length,
    struct,
    substring_index,
    trim,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StringType, StructField

from crawlframe.functions.expressions import sum_or_zero
from crawlframe.operators.ranking import top_k

SUCCESS_TARGET = 0.8
PREVIEW_COLUMNS = ("url", "status", "lang", "title", "parse_errors")


def is_failed() -> Column:
    """Return whether a curated row has an error."""
    return col("parse_errors").isNotNull()


def is_ok() -> Column:
    """Return whether a curated row has a body and no error."""
    return col("parse_errors").isNull() & col("digest").isNotNull()


def page_counts(
    pages: DataFrame, group_cols: Sequence[Column | str], *metrics: str
) -> DataFrame:
    """Compute the named metrics for each group of curated pages."""
    aggregations = {
        "pages": lambda: count("*"),
        "ok_pages": lambda: count_if(is_ok()),
        "empty_pages": lambda: count_if(~is_ok() & ~is_failed()),
        "failed_pages": lambda: count_if(is_failed()),
        "digests": lambda: count_distinct("digest"),
        "links": lambda: sum_or_zero(array_size("outlinks")),
        "text_chars": lambda: sum_or_zero(length("text")),
    }
    return pages.groupBy(*group_cols).agg(
        *(aggregations[metric]().alias(metric) for metric in metrics)
    )


def parse_success(
    pages: DataFrame, group_cols: Sequence[str] = (), target: float = SUCCESS_TARGET
) -> DataFrame:
    """Count ok, empty and failed pages per group, and add ``success_rate`` and a ``meets_target`` flag."""
    counts = page_counts(
        pages, group_cols, "pages", "ok_pages", "empty_pages", "failed_pages"
    )
    rate = try_divide("ok_pages", "pages")
    return counts.withColumns({"success_rate": rate, "meets_target": rate >= target})


def most_frequent(pages: DataFrame, column: str, k: int = 10) -> DataFrame:
    """Return a column's ``k`` most frequent values with page counts. Null is included and sorts last on ties."""
    ranked = top_k(
        page_counts(pages, [column], "pages"), k, desc("pages"), asc_nulls_last(column)
    )
    return ranked.select("rank", column, "pages")


def validation_report(pages: DataFrame, k: int = 10) -> DataFrame:
    """Report the row count and the top ``k`` statuses and languages as sections of one table, in a single scan."""
    counts = page_counts(pages, ["status", "lang"], "pages")
    null_string = lit(None).cast("string")
    section_values = {
        "total": null_string,
        "status": col("status").cast("string"),
        "lang": col("lang"),
    }
    sections = map_from_arrays(
        lit(list(section_values)), array(*section_values.values())
    )
    entries = counts.select(explode(sections).alias("section", "value"), "pages")
    zero_total = pages.sparkSession.range(0, 1, 1, 1).select(
        lit("total"), null_string, "id"
    )
    totals = (
        entries.union(zero_total)
        .groupBy("section", "value")
        .agg(F.sum("pages").alias("pages"))
    )
    return top_k(
        totals, k, desc("pages"), asc_nulls_last("value"), per=["section"]
    ).select("section", "rank", "value", "pages")


def outcome_shares(pages: DataFrame) -> DataFrame:
    """Compute ``pages`` and ``share`` per ``value`` in the outcome, status and lang sections, in a single scan."""
    outcome = (
        when(is_failed(), "failed")
        .when(is_ok(), "ok")
        .otherwise("empty")
        .alias("outcome")
    )
    counts = page_counts(
        pages, [outcome, col("status").cast("string").alias("status"), "lang"], "pages"
    )
    entries = counts.unpivot("pages", ["outcome", "status", "lang"], "section", "value")
    totals = entries.groupBy("section", "value").agg(F.sum("pages").alias("pages"))
    return totals.withColumn(
        "share", col("pages") / F.sum("pages").over(Window.partitionBy("section"))
    )


def preview(pages: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return a deterministic sample of rows from across the dataset."""
    return (
        pages.select(*PREVIEW_COLUMNS)
        .orderBy(xxhash64(*PREVIEW_COLUMNS), *PREVIEW_COLUMNS)
        .limit(num_rows)
    )


def language_mix(pages: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute each language's page count (``pages``) and ``share`` within each group."""
    counts = page_counts(pages, [*group_cols, "lang"], "pages")
    return counts.withColumn(
        "share", col("pages") / F.sum("pages").over(Window.partitionBy(*group_cols))
    )


def error_summary(pages: DataFrame) -> DataFrame:
    """Count failures by crawl and ``error_kind``, the message up to its first colon or newline."""
    error_kind = trim(substring_index(substring_index("parse_errors", ":", 1), "\n", 1))
    failed_pages = pages.filter(is_failed())
    error_counts = failed_pages.groupBy("crawl", error_kind.alias("error_kind")).agg(
        count("*").alias("pages"),
        count_distinct("warc_filename").alias("files"),
        count_distinct("domain").alias("domains"),
    )
    # Messages are free text, so a crawl may have one error kind per failure: too many rows for a window partition.
    totals = failed_pages.groupBy("crawl").agg(count("*").alias("failures"))
    return error_counts.join(totals, "crawl").select(
        *error_counts.columns, (col("pages") / col("failures")).alias("share")
    )


def column_completeness(df: DataFrame) -> DataFrame:
    """Profile each column's data type and its row, null and empty-value counts, in a single scan."""

    def profile_column(field: StructField) -> Column:
        column = col(field.name)
        size_fn = {StringType: octet_length, ArrayType: array_size}.get(
            type(field.dataType)
        )
        is_empty = size_fn(column) == 0 if size_fn else lit(False)
        return struct(
            lit(field.name).alias("column_name"),
            lit(field.dataType.simpleString()).alias("data_type"),
            count("*").alias("row_count"),
            count_if(column.isNull()).alias("null_count"),
            count_if(is_empty).alias("empty_count"),
        )

    return df.agg(array(*map(profile_column, df.schema)).alias("columns")).select(
        inline("columns")
    )


def parse_coverage(index: DataFrame, pages: DataFrame) -> DataFrame:
    """Count indexed captures per crawl and TLD as ``parsed``, ``tried`` (without success) or ``pending``."""
    join_keys = ["warc_filename", "offset"]
    indexed_captures = index.select(
        "crawl",
        col("url_host_tld").alias("tld"),
        "warc_filename",
        col("warc_record_offset").alias("offset"),
    )
    attempts = pages.groupBy(join_keys).agg(bool_or(is_ok()).alias("ok"))
    ok = col("ok")
    return (
        indexed_captures.dropna(subset=join_keys)
        .distinct()
        .join(attempts, join_keys, "left")
        .groupBy("crawl", "tld")
        .agg(
            count("*").alias("captures"),
            count_if(ok).alias("parsed"),
            count_if(~ok).alias("tried"),
            count_if(ok.isNull()).alias("pending"),
            (count_if(ok) / count("*")).alias("coverage"),
        )
    )
