"""Benchmark decontamination: detect documents that contain a benchmark item, verbatim or paraphrased."""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, lit, pmod, size, sort_array, xxhash64

from crawlframe.functions.expressions import sum_or_zero
from crawlframe.llm.batches import Columns, append_columns, as_strings, concat_ranges
from crawlframe.llm.documents import text_or_empty
from crawlframe.llm.latent_index import STRIDE, LatentIndex, SearchSettings, fit_index
from crawlframe.llm.words import RangeHashes, Words
from crawlframe.runtime import replace_materialized

LEAKS_SCHEMA = "array<struct<item_id:bigint,overlap:double,has_answer:boolean>>"

_NEW_LEAKS_COLUMN = "_new_leaks"

# Scripts without spaces between words: Thai, Lao, Burmese, Khmer, kana and Chinese characters.
_UNSEGMENTED_SCRIPT_CHAR = re.compile(
    r"[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\uff66-\uff9f]"
)


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for classifying a candidate match as a leak.

    The *overlap* is the fraction of an item's words in its longest common subsequence with a window of text.
    """

    min_overlap: float = 0.7
    min_overlap_with_answer: float = 0.55
    """Lower threshold that applies if the answer appears in the window or within ``answer_reach`` words after it."""
    answer_reach: int = 32
    closing_words: int = 3
    """Number of trailing words of an item to use as its answer when none is provided."""
    min_quoted_words: int = 13
    """Matching this many consecutive words of an item counts as a leak, regardless of overlap."""
    min_item_words: int = 5
    """Shorter items require an exact match, in which each character of an unsegmented script counts as a word.

    An item that is still too short is treated as a common phrase, and is a leak only if it has an answer and that
    answer follows the match.
    """

    def check(
        self, words: np.ndarray, start: int, question: list[int], answer: list[int]
    ) -> tuple[float, bool] | None:
        """Return ``(overlap, has_answer)`` if the item has leaked near index ``start`` of ``words``, else None."""
        margin = STRIDE + len(question) // 4
        first = max(start - margin, 0)
        stop = start + len(question) + margin
        window = words[first:stop].tolist()
        lcs_length = common_subsequence_length(question, window)
        overlap = lcs_length / len(question)
        n = self.min_quoted_words
        is_strong_match = overlap >= self.min_overlap or (
            lcs_length >= n and _has_common_ngram(question, window, n)
        )
        if not is_strong_match and overlap < self.min_overlap_with_answer:
            return None
        has_answer = _has_common_ngram(
            answer, words[first : stop + self.answer_reach].tolist(), len(answer)
        )
        return (overlap, has_answer) if is_strong_match or has_answer else None


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    rules: LeakRules = LeakRules(),
    settings: SearchSettings = SearchSettings(),
    index_chars: int = 1_000_000,
) -> DataFrame:
    """Add a ``leaks`` array, with one entry per matched item sorted by ``item_id``, and a ``contaminated`` flag.

    ``benchmark`` has an integer ``item_id``, a ``text`` and optionally an ``answer``. Every passage of every
    document is compared with the items' passages in a latent space, and each candidate is verified with ``rules``.
    Matching ignores case, punctuation and whitespace, and thresholds are inclusive. Items with fewer than
    ``rules.min_item_words`` words use exact matching instead.

    Documents are not shuffled, and their other columns are preserved. Null and empty texts on either side never
    match, and items are deduplicated. Items are processed in shards of about ``index_chars`` characters to bound
    the data collected and broadcast. Long texts are not truncated. Empty input returns an empty DataFrame, and an
    empty benchmark produces no leaks.
    """
    answer = text_or_empty("answer") if "answer" in benchmark.columns else lit("")
    items = benchmark.select(
        "item_id", text_or_empty().alias("text"), answer.alias("answer")
    ).distinct()
    num_shards = math.ceil(
        items.agg(sum_or_zero(F.length("text") + F.length("answer") + 1)).first()[0]
        / index_chars
    )

    result = checkpoint = documents.drop("leaks").withColumn(
        "leaks", array().cast(LEAKS_SCHEMA)
    )
    for shard in range(num_shards):
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        ).collect()
        word_counts = Words([item.text for item in shard_items]).counts
        short_items = [
            item
            for item, n in zip(shard_items, word_counts)
            if 0 < n < rules.min_item_words
        ]
        shard_items = sorted(
            (
                item
                for item, n in zip(shard_items, word_counts)
                if n >= rules.min_item_words
            ),
            key=repr,
        )
        if shard_items or short_items:
            index = (
                fit_index([item.text for item in shard_items], documents, settings)
                if shard_items
                else None
            )
            checkpoint = replace_materialized(checkpoint, result) if shard else result
            result = _append_leaks(
                checkpoint, index, shard_items, short_items, rules, settings
            )
    return result.withColumn("contaminated", size("leaks") > 0)


def _append_leaks(
    documents: DataFrame,
    index: LatentIndex | None,
    items: list[Row],
    short_items: list[Row],
    rules: LeakRules,
    settings: SearchSettings,
) -> DataFrame:
    questions = _hash_words([item.text for item in items])
    answers = _hash_words([item.answer for item in items])
    targets = [
        (item.item_id, question, answer or question[-rules.closing_words :])
        for item, question, answer in zip(items, questions, answers)
    ]
    broadcast = documents.sparkSession.sparkContext.broadcast(
        (index and vars(index), targets, _index_by_question(short_items))
    )

    def search_batch(texts: pa.Array) -> Columns:
        index_fields, target_items, question_index = broadcast.value
        strings = as_strings(texts)
        words = Words(strings)
        best_matches = [{} for _ in texts]
        for text_idx, item_idx, start in (
            LatentIndex(**index_fields).search(words, settings) if index_fields else ()
        ):
            item_id, question, answer = target_items[item_idx]
            text_words = words.hashes[
                words.bounds[text_idx] : words.bounds[text_idx + 1]
            ]
            if match := rules.check(text_words, start, question, answer):
                best_matches[text_idx][item_id] = max(
                    best_matches[text_idx].get(item_id, ()), match
                )
        for text_idx, item_id, has_answer in _find_exact_matches(
            strings, question_index, rules
        ):
            best_matches[text_idx][item_id] = max(
                best_matches[text_idx].get(item_id, ()), (1.0, has_answer)
            )
        return [
            [
                [(item_id, *match) for item_id, match in leaks.items()]
                for leaks in best_matches
            ]
        ]

    result = append_columns(
        documents, "text", lambda: search_batch, f"{_NEW_LEAKS_COLUMN} {LEAKS_SCHEMA}"
    )
    return result.withColumn(
        "leaks", sort_array(concat("leaks", _NEW_LEAKS_COLUMN))
    ).drop(_NEW_LEAKS_COLUMN)


def _index_by_question(items: list[Row]) -> dict[int, dict[int, list[tuple]]]:
    """Index each item's id and answer word hashes by question word count, then by question hash."""
    words = Words([_pad_unsegmented_chars(item.text) for item in items])
    answers = _hash_words([_pad_unsegmented_chars(item.answer) for item in items])
    digests = RangeHashes(words.hashes).between(words.bounds[:-1], words.bounds[1:])
    question_index = {}
    for item, length, digest, answer in zip(
        items, words.counts.tolist(), digests.tolist(), answers
    ):
        question_index.setdefault(length, {}).setdefault(digest, []).append(
            (item.item_id, answer)
        )
    return question_index


def _find_exact_matches(
    texts: list[str], question_index: dict, rules: LeakRules
) -> Iterator[tuple[int, int | None, bool]]:
    """Yield ``(text_idx, item_id, has_answer)`` for each exact match that counts as a leak."""
    if not question_index:
        return
    words = Words([_pad_unsegmented_chars(text) for text in texts])
    hashes = RangeHashes(words.hashes)
    for length, items_by_digest in question_index.items():
        starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - length + 1, 0)
        )
        digests = hashes.between(starts, starts + length)
        is_match = np.isin(digests, np.fromiter(items_by_digest, np.uint64))
        for start, digest in zip(starts[is_match], digests[is_match].tolist()):
            text_idx = words.owners[start]
            suffix = words.hashes[start + length : words.bounds[text_idx + 1]]
            for item_id, answer in items_by_digest[digest]:
                has_answer = _has_common_ngram(
                    answer,
                    suffix[: rules.answer_reach + len(answer)].tolist(),
                    len(answer),
                )
                if length >= rules.min_item_words or (answer and has_answer):
                    yield text_idx, item_id, has_answer


def _pad_unsegmented_chars(text: str) -> str:
    return _UNSEGMENTED_SCRIPT_CHAR.sub(r" \g<0> ", text)


def common_subsequence_length(left: list, right: list) -> int:
    """Return the length of the longest common subsequence, using a bit vector per DP row (Hyyrö, 2004)."""
    position_masks = defaultdict(int)
    for position, word in enumerate(left):
        position_masks[word] |= 1 << position
    row = full_mask = (1 << len(left)) - 1
    for word_mask in filter(None, map(position_masks.get, right)):
        matches = row & word_mask
        row = ((row + matches) | (row - matches)) & full_mask
    return len(left) - row.bit_count()


def _has_common_ngram(left: list, right: list, n: int) -> bool:
    ngrams = {tuple(left[start : start + n]) for start in range(len(left) - n + 1)}
    return any(
        tuple(right[start : start + n]) in ngrams for start in range(len(right) - n + 1)
    )


def _hash_words(texts: list[str]) -> list[list[int]]:
    words = Words(texts)
    return [
        words.hashes[start:stop].tolist()
        for start, stop in zip(words.bounds, words.bounds[1:])
    ]
