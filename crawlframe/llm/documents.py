"""Document join keys and span helpers. The keys let results be shuffled without the text and joined back later."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    length,
    lit,
    sort_array,
    struct,
    substring,
    zip_with,
)

from crawlframe.functions.expressions import bind

KEY = ["doc", "version"]
KEY_SCHEMA = "doc bigint, version int"
NULL_ID_SENTINEL = 2**63 - 1

SPANS_SCHEMA = "array<struct<start:int,end:int>>"

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def key_columns(prefix: str = "") -> list[Column]:
    """Return the non-null ``KEY`` columns: the document id, and a hash that distinguishes texts sharing an id."""
    doc = coalesce(col(f"{prefix}doc_id").cast("bigint"), lit(NULL_ID_SENTINEL))
    return [doc.alias("doc"), F.hash(text_or_empty(f"{prefix}text")).alias("version")]


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the ``KEY`` columns and ``text`` for every row."""
    return documents.select(*key_columns(), text_or_empty().alias("text"))


def join_texts(results: DataFrame, documents: DataFrame) -> DataFrame:
    """Join the document ``text`` onto ``results``, which must have one row per ``KEY``."""
    return results.join(select_keyed_texts(documents), KEY).dropDuplicates(KEY)


def join_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``documents`` with ``results``, which must have one row per ``KEY``. Unmatched documents get nulls."""
    result_cols = [name for name in results.columns if name not in KEY]
    doc, version = key_columns("document.")
    join_condition = (doc == col("finding.doc")) & (version == col("finding.version"))
    joined = (
        documents.drop(*result_cols)
        .alias("document")
        .join(results.alias("finding"), join_condition, "left")
    )
    return joined.select("document.*", *(f"finding.{name}" for name in result_cols))


def apply_preserving_schema(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` and return its rows with exactly the columns of ``documents``.

    Columns other than ``doc_id`` and ``text`` are temporarily renamed to avoid name collisions.
    """
    original_names = documents.columns
    temp_names = [
        name if name in ("doc_id", "text") else f"_passed_{i}"
        for i, name in enumerate(original_names)
    ]
    return (
        transform(documents.toDF(*temp_names)).select(temp_names).toDF(*original_names)
    )


def array_or_empty(column: str) -> Column:
    """Return the array column with nulls replaced by empty arrays."""
    return coalesce(column, array())


def merge_spans() -> Column:
    """Return an aggregate expression that merges a group's ``start``/``end`` spans into sorted, maximal spans.

    With starts and ends sorted separately, a merged span ends wherever the next start exceeds the current end.
    """

    def merge(bounds: Column) -> Column:
        starts = F.filter(
            bounds.starts, lambda start, i: (i == 0) | (start > get(bounds.ends, i - 1))
        )
        ends = F.filter(
            bounds.ends,
            lambda end, i: coalesce(get(bounds.starts, i + 1) > end, lit(True)),
        )
        return zip_with(
            starts,
            ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return bind(
        struct(
            *(
                sort_array(collect_list(name)).alias(f"{name}s")
                for name in ("start", "end")
            )
        ),
        merge,
    )


def covered_length(spans: Column | str) -> Column:
    """Return the total length of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )


def remove_spans(content: Column, spans: Column) -> Column:
    """Remove sorted, disjoint spans from a string or binary column. For binary input, cast the result back."""
    starts = concat(array(lit(0)), spans["end"])
    ends = concat(spans["start"], array(length(content)))

    def extract_gaps(value: Column) -> Column:
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(value, start + 1, end - start).cast("string"),
        )

    return concat_ws("", bind(content, extract_gaps))
