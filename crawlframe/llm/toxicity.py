"""Toxicity scoring: a conditional random field (CRF) tags toxic words, and its marginals give the document score."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_distinct,
    least,
    lit,
    log,
    pmod,
    size,
    when,
    xxhash64,
)

from crawlframe.functions.expressions import sum_or_zero
from crawlframe.llm.batches import (
    Columns,
    append_columns,
    as_strings,
    build_list_array,
    map_slices,
    is_run_start,
)
from crawlframe.llm.crf import (
    SpanTagger,
    extract_lexical_features,
    get_neighbour_hashes,
)
from crawlframe.llm.documents import SPANS_SCHEMA, array_or_empty, text_or_empty
from crawlframe.llm.words import Words
from crawlframe.runtime import materialize, materialized

THRESHOLD = 0.5

MAX_CUES = 200_000
_EXAMPLE_WORDS = 16
_COUNTING_SLICE = 1 << 20


def score_toxicity(documents: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Add ``score`` (the maximum per-word toxicity probability), ``predicted`` and the toxic ``spans``.

    A span is a run of words whose probability is at least ``THRESHOLD``, as code point offsets with an exclusive end.
    ``predicted`` is 1 if there is any span, including when the score equals the threshold. A text without words
    scores 0. Only ``text`` is read: rows are scored independently, without a shuffle, and keep their other columns.
    Long texts are not truncated, and an empty input returns an empty DataFrame.
    """
    broadcast_params = documents.sparkSession.sparkContext.broadcast(vars(tagger))

    def score_batch(texts: pa.Array) -> Columns:
        words = Words(as_strings(texts))
        marginals = SpanTagger(**broadcast_params.value).marginals(words)
        scores = np.zeros(len(texts))
        np.maximum.at(scores, words.owners, marginals)
        first_idx, last_idx = _find_runs(marginals >= THRESHOLD, words.owners)
        spans = build_list_array(
            words.owners[first_idx],
            len(texts),
            start=words.starts[first_idx],
            end=words.ends[last_idx],
        )
        return [scores, (scores >= THRESHOLD).astype(np.int32), spans]

    return append_columns(
        documents,
        "text",
        lambda: score_batch,
        f"score double, predicted int, spans {SPANS_SCHEMA}",
    )


def fit_tagger(examples: DataFrame, max_examples: int = 20_000) -> SpanTagger:
    """Train a tagger on short examples of ``text`` with toxic ``spans``. If no example has a span, it tags nothing.

    Training uses at most ``max_examples`` examples with spans and as many without, sampled by hash.
    """
    examples = examples.select(
        text_or_empty().alias("text"), array_or_empty("spans").alias("spans")
    )
    toxic, clean = (
        examples.where(condition).orderBy(xxhash64("text", "spans")).limit(max_examples)
        for condition in (size("spans") > 0, size("spans") == 0)
    )
    sampled_rows = sorted(toxic.union(clean).collect())
    return SpanTagger.fit(
        [row.text for row in sampled_rows], [row.spans for row in sampled_rows]
    )


@materialized
def label_tokens(
    documents: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    min_precision: float = 0.9,
    min_evidence: float = 8.0,
) -> DataFrame:
    """Build training examples for ``fit_tagger`` from document-level ``labels`` (``doc_id``, ``toxic``).

    A word or stem is a *cue* if at least ``min_precision`` of the documents containing it are toxic, with a
    log-likelihood ratio of at least ``min_evidence`` against the base rate. In toxic documents, words that match a
    cue are labelled toxic. Their chunks without a cue may still be toxic, so negative examples come only from clean
    documents.

    At most ``max_documents`` labelled ids are used, sampled by hash. Null labels are ignored, and conflicting
    labels resolve to toxic.
    """
    doc_labels = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    doc_labels = materialize(
        doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    )
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 53)) / (1 << 53)
    sampled_labels = (
        doc_labels.where(sample_key * doc_labels.count() < 2 * max_documents)
        .orderBy(sample_key)
        .limit(max_documents)
    )
    sample = materialize(
        documents.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
    cues = pd.Index(_select_cues(sample, min_precision, min_evidence))

    def split_into_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            texts = as_strings(batch["text"])
            words = Words(texts)
            has_cue = np.any(
                [
                    cues.get_indexer(hashes) >= 0
                    for hashes in extract_lexical_features(words)
                ],
                axis=0,
            )
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[words.owners]

            chunk_ids = (
                np.cumsum(
                    (np.arange(len(has_cue)) - words.bounds[words.owners])
                    % _EXAMPLE_WORDS
                    == 0
                )
                - 1
            )
            chunk_first, chunk_last = _find_runs(np.ones_like(has_cue), chunk_ids)
            chunk_ranges = zip(
                words.owners[chunk_first],
                words.starts[chunk_first],
                words.ends[chunk_last],
            )
            span_first, span_last = _find_runs(has_cue & is_toxic, chunk_ids)
            chunk_offsets = words.starts[chunk_first[chunk_ids[span_first]]]
            starts = words.starts[span_first] - chunk_offsets
            ends = words.ends[span_last] - chunk_offsets
            yield [
                [texts[text_idx][start:end] for text_idx, start, end in chunk_ranges],
                build_list_array(
                    chunk_ids[span_first], len(chunk_first), start=starts, end=ends
                ),
                is_toxic[chunk_first],
            ]

    examples = map_slices(
        sample,
        "text",
        split_into_examples,
        f"text string, spans {SPANS_SCHEMA}, toxic boolean",
    )
    return examples.where((size("spans") > 0) | ~col("toxic")).drop("toxic")


def _select_cues(
    sample: DataFrame, min_precision: float, min_evidence: float
) -> np.ndarray:
    """Return the hashes of the features that qualify as cues.

    A feature's toxic occurrences count once per distinct preceding word, so duplicated text adds no evidence.
    """
    base_rate = sample.agg(avg(col("toxic").cast("int"))).first()[0]
    if base_rate in (None, 0, 1):
        return np.empty(0, np.uint64)

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            words = Words(as_strings(batch["text"]))
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[words.owners]
            contexts = np.where(is_toxic, get_neighbour_hashes(words, -1) | 1, 0).view(
                np.int64
            )
            for hashes in extract_lexical_features(words):
                is_first = ~pd.Index(
                    hashes + words.owners.astype(np.uint64)
                ).duplicated()
                occurrences = pa.table(
                    {
                        "feature": hashes.view(np.int64),
                        "context": contexts,
                        "first": is_first,
                    }
                )
                totals = occurrences.group_by(
                    ["feature", "context"], use_threads=False
                ).aggregate([("first", "sum")])
                yield [
                    totals[name].to_numpy()
                    for name in ("feature", "context", "first_sum")
                ]

    counts = map_slices(
        sample,
        "text",
        count_features,
        "feature bigint, context bigint, documents bigint",
        _COUNTING_SLICE,
    )
    is_clean = col("context") == 0
    by_feature = counts.groupBy("feature").agg(
        count_distinct(when(~is_clean, col("context"))).alias("uses"),
        sum_or_zero(when(~is_clean, col("documents"))).alias("toxic"),
        sum_or_zero(when(is_clean, col("documents"))).alias("clean"),
    )
    uses = col("uses")
    toxic = least("uses", "toxic")
    clean = col("clean")
    share = uses / (uses + clean)
    evidence = uses * log(share / base_rate) + coalesce(
        clean * log((1 - share) / (1 - base_rate)), lit(0)
    )
    is_precise = (
        (toxic > 1) & (toxic >= min_precision * (toxic + clean)) & (share > base_rate)
    )
    cues = by_feature.where(is_precise & (evidence >= min_evidence))
    top_cues = (
        cues.orderBy(evidence.desc(), "feature").limit(MAX_CUES).select("feature")
    )
    return np.array([row.feature for row in top_cues.collect()], np.int64).view(
        np.uint64
    )


def _find_runs(
    mask: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each run of true values within a group."""
    continues_run = mask & np.roll(mask, 1) & ~is_run_start(group_ids)
    return np.flatnonzero(mask & ~continues_run), np.flatnonzero(
        mask & ~np.roll(continues_run, -1)
    )
