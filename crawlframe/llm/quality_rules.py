"""Heuristic quality filtering: per-document metrics and removal of boilerplate lines repeated within a host."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    flatten,
    least,
    length,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from crawlframe.functions.expressions import bind, evaluate_once
from crawlframe.llm.documents import (
    KEY,
    WORD_PATTERN,
    key_columns,
    array_or_empty,
    text_or_empty,
)
from crawlframe.operators.skew import HotKeys
from crawlframe.runtime import materialize

SYMBOL = r"[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for per-document checks, boilerplate detection and content remaining after boilerplate removal."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 10
    """A line is boilerplate if it occurs in more than this many documents from one host."""
    max_line_share: float = 0.3
    min_line_documents: int = 3
    """On small hosts, a line in at least this many documents and over ``max_line_share`` of all is boilerplate too."""
    min_kept_share: float = 0.5
    """Minimum fraction of a document's words that must remain after boilerplate removal."""


def apply_quality_rules(
    documents: DataFrame,
    host_col: str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Compute quality metrics, remove boilerplate lines and flag whether each document is ``kept``.

    Words are delimited by ASCII whitespace. The result contains ``doc_id`` and:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line)
      and ``n_repeat_words`` (words covered by word trigrams that occur more than once).
    - ``base_failed``: true if the text is too short (including null or empty) or too repetitive.
    - ``text`` with boilerplate removed, ``n_removed_lines`` and ``n_kept_words``.
    - ``kept``: true if the base checks pass and enough words remain. A value equal to a threshold passes.

    Boilerplate matching ignores case, punctuation, whitespace and numeric values. Blank lines are kept.
    Documents with a null host are grouped together. Duplicate rows count as one document, and other columns are
    dropped. Long texts are not truncated, and empty input gives empty output.
    """
    texts = documents.select(
        "doc_id",
        *key_columns(),
        text_or_empty().alias("text"),
        xxhash64(col(host_col).cast("string")).alias("host"),
    )
    annotated = _with_quality_metrics(texts).join(
        _find_boilerplate_lines(texts, thresholds), KEY, "left"
    )

    n_words = col("n_words")
    removed_positions = array_or_empty("removed")
    n_kept_words = n_words - coalesce("removed_words", lit(0))
    failed = (n_words < thresholds.min_words) | (
        100 * col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    return annotated.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & (n_kept_words >= thresholds.min_kept_share * n_words)).alias("kept"),
        size(removed_positions).cast("bigint").alias("n_removed_lines"),
        n_kept_words.alias("n_kept_words"),
        bind(
            split("text", "\n"), lambda lines: _remove_lines(lines, removed_positions)
        ).alias("text"),
    )


def _with_quality_metrics(texts: DataFrame) -> DataFrame:
    non_blank_lines = F.filter(
        split("text", "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    metrics = {
        "n_words": size("words"),
        "word_chars": length(concat_ws("", "words")),
        "n_symbols": regexp_count("text", lit(SYMBOL)),
        "n_dup_lines": bind(
            non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
        ),
        "n_repeat_words": _count_repeated_words(col("words")),
    }
    tokenized = texts.withColumn(
        "words", evaluate_once(regexp_extract_all("text", lit(WORD_PATTERN), 0))
    )
    return tokenized.withColumns(
        {name: value.cast("bigint") for name, value in metrics.items()}
    ).drop("words")


def _count_repeated_words(words: Column) -> Column:
    """Count words covered by repeated n-grams. Sorting by hash makes duplicates adjacent, so this is O(n log n)."""

    def build_ngram(start: Column) -> Column:
        ngram_hash = xxhash64(
            *(words[start + offset] for offset in range(_WINDOW_WORDS))
        )
        return struct(ngram_hash.alias("content"), start.alias("start"))

    def count_covered_words(ngrams: Column) -> Column:
        duplicate_idx = F.filter(
            sequence(lit(1), size(ngrams) - 1),
            lambda i: ngrams[i]["content"] == ngrams[i - 1]["content"],
        )
        lag_offsets = [
            (lag, offset) for lag in (0, 1) for offset in range(_WINDOW_WORDS)
        ]
        positions = transform(
            duplicate_idx,
            lambda i: array(
                *(ngrams[i - lag]["start"] + offset for lag, offset in lag_offsets)
            ),
        )
        return size(array_distinct(flatten(positions)))

    ngrams = transform(sequence(lit(0), size(words) - _WINDOW_WORDS), build_ngram)
    return when(
        size(words) > _WINDOW_WORDS, bind(sort_array(ngrams), count_covered_words)
    ).otherwise(0)


def _find_boilerplate_lines(
    texts: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    """Return each document's ``removed`` line positions and ``removed_words`` count. Shuffles hashes, not text."""
    exploded = texts.select(
        *KEY, "host", posexplode(split("text", "\n")).alias("position", "text")
    )
    normalised = regexp_replace(
        regexp_replace(lower("text"), r"[\s\p{P}\p{Z}]+", ""), r"\d+", "0"
    )
    lines = materialize(
        exploded.filter(col("text").rlike(WORD_PATTERN)).select(
            *KEY,
            "host",
            "position",
            xxhash64("host", normalised).alias("line"),
            regexp_count("text", lit(WORD_PATTERN)).alias("words"),
        )
    )

    host_sizes = materialize(
        _count_documents(lines, "host").withColumnRenamed("documents", "host_documents")
    )
    repeated_lines = _count_documents(lines, "host", "line").filter(
        col("documents")
        >= min(thresholds.min_line_documents, thresholds.max_line_documents + 1)
    )
    line_stats = HotKeys.among(host_sizes).join(
        repeated_lines, host_sizes, ["host"], spread_by="line"
    )
    max_doc_freq = least(
        lit(thresholds.max_line_documents),
        thresholds.max_line_share * col("host_documents"),
    )
    frequent = materialize(
        line_stats.filter(col("documents") > max_doc_freq).select("line", "documents")
    )

    removed = HotKeys.among(frequent).join(
        lines, frequent.select("line"), ["line"], spread_by="doc", how="left_semi"
    )
    return (
        removed.select(*KEY, "position", "words")
        .distinct()
        .groupBy(KEY)
        .agg(
            collect_list("position").alias("removed"),
            F.sum("words").alias("removed_words"),
        )
    )


def _count_documents(lines: DataFrame, *group_cols: str) -> DataFrame:
    return (
        lines.select(*group_cols, *KEY)
        .distinct()
        .groupBy(*group_cols)
        .agg(count("*").alias("documents"))
    )


def _remove_lines(lines: Column, removed_positions: Column) -> Column:
    retained_positions = array_except(
        sequence(lit(0), size(lines) - 1), removed_positions
    )
    return array_join(
        transform(retained_positions, lambda position: lines[position]), "\n"
    )
