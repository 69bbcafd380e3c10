"""Latent semantic indexing (Deerwester et al., 1990) to find corpus passages that are similar to query texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from crawlframe.llm.batches import (
    Columns,
    as_strings,
    lengths_to_offsets,
    map_slices,
    concat_ranges,
)
from crawlframe.llm.randomized_svd import right_singular_vectors
from crawlframe.llm.words import Words
from crawlframe.runtime import materialize, release

STRIDE = 8
"""Sliding window stride in words. Each passage is two strides long."""

# Truncated SVD preserves frequent terms fully but rare terms only partially. A steep IDF compensates for this;
# with a flat IDF, function words alone make passages in the same language look similar.
_MIN_IDF, _IDF_POWER = 0.1, 1.5

_CORPUS_WEIGHT = 0.25
_SCORES_PER_STEP = 1 << 21


@dataclass(frozen=True)
class SearchSettings:
    """Latent space dimensionality, training sample size and similarity thresholds for candidates."""

    rank: int = 128
    sample_passages: int = 10_000
    """Approximate number of corpus passages, sampled by document hash, used in the SVD with all query passages."""
    min_cosine: float = 0.5
    min_share: float = 0.3
    """Minimum projection onto the query passage vector, as a fraction of its norm. Rejects matches on one rare word."""


class Passages:
    """Overlapping passages covering every word of the input texts. Out-of-vocabulary words get term id -1."""

    def __init__(self, words: Words, vocabulary: pd.Index):
        passage_counts = np.maximum(-(-words.counts // STRIDE) - 1, 1)
        block_offsets = lengths_to_offsets(passage_counts + 1)
        term_ids = np.full(block_offsets[-1] * STRIDE, -1, np.int32)
        term_ids[concat_ranges(block_offsets[:-1] * STRIDE, words.counts)] = (
            vocabulary.get_indexer(words.hashes)
        )
        self._halves = term_ids.reshape(-1, STRIDE)
        self._firsts = concat_ranges(block_offsets[:-1], passage_counts)
        self.owners = np.repeat(np.arange(len(passage_counts)), passage_counts)
        self.offsets = (self._firsts - block_offsets[self.owners]) * STRIDE

    def terms(self) -> np.ndarray:
        """Return a matrix of term ids with one row per passage."""
        return np.hstack((self._halves[self._firsts], self._halves[self._firsts + 1]))

    def embed(self, term_vectors: np.ndarray) -> np.ndarray:
        """Embed each passage as the sum of its term vectors."""
        block_vectors = term_vectors[self._halves[:, 0]]
        for term_ids in self._halves.T[1:]:
            block_vectors += term_vectors[term_ids]
        return block_vectors[self._firsts] + block_vectors[self._firsts + 1]


@dataclass(frozen=True)
class LatentIndex:
    """Index of query passage ``vectors``, with the source text index and word offset of each passage."""

    vocabulary: pd.Index
    term_vectors: np.ndarray
    vectors: np.ndarray
    owners: np.ndarray
    offsets: np.ndarray

    def search(
        self, words: Words, settings: SearchSettings
    ) -> set[tuple[int, int, int]]:
        """Return candidate matches as (text index, query index, word offset where the query would start)."""
        passages = Passages(words, self.vocabulary)
        vectors = passages.embed(self.term_vectors)
        norms = _lengths(vectors)
        query_norms = _lengths(self.vectors)
        unit_queries = self.vectors.T / query_norms
        min_projections = settings.min_share * query_norms

        candidates = set()
        batch_size = max(_SCORES_PER_STEP // len(min_projections), 1)
        eligible_idx = np.flatnonzero(norms >= min_projections.min())
        for batch_start in range(0, len(eligible_idx), batch_size):
            batch_idx = eligible_idx[batch_start : batch_start + batch_size]
            projections = vectors[batch_idx] @ unit_queries
            row_idx, query_idx = np.divmod(
                np.flatnonzero(projections >= min_projections), len(min_projections)
            )
            is_similar = (
                projections[row_idx, query_idx]
                >= settings.min_cosine * norms[batch_idx[row_idx]]
            )
            hit_idx = batch_idx[row_idx[is_similar]]
            query_idx = query_idx[is_similar]
            starts = passages.offsets[hit_idx] - self.offsets[query_idx]
            candidates.update(
                zip(
                    passages.owners[hit_idx].tolist(),
                    self.owners[query_idx].tolist(),
                    starts.tolist(),
                )
            )
        return candidates


def fit_index(
    query_texts: list[str], corpus: DataFrame, settings: SearchSettings
) -> LatentIndex:
    """Fit an index with corpus-wide IDF. The vocabulary is limited to query words, since no others can match."""
    words = Words(query_texts)
    vocabulary = pd.Index(np.unique(words.hashes))
    passages = Passages(words, vocabulary)
    doc_frequencies, n_documents, n_corpus_words = _compute_corpus_stats(
        corpus, vocabulary
    )
    idf = np.append(
        (np.log((n_documents + 1) / (doc_frequencies + 1)) + _MIN_IDF) ** _IDF_POWER, 0
    )

    n_corpus_passages = max(n_corpus_words / STRIDE, n_documents, 1)
    sample_size = min(settings.sample_passages, n_corpus_passages)
    uniform_hash = pmod(xxhash64("doc_id", "text"), lit(1 << 53)) / (1 << 53)
    weight = lit(_CORPUS_WEIGHT * len(passages.owners) / max(sample_size, 1))
    sample = corpus.where(uniform_hash < sample_size / n_corpus_passages).select(
        "text", weight.alias("weight")
    )
    spark = corpus.sparkSession
    texts = sample.union(
        spark.createDataFrame(pa.table({"text": query_texts})).withColumn(
            "weight", lit(1.0)
        )
    )
    tf_idf = materialize(
        _build_tf_idf_rows(
            texts.repartition(spark.sparkContext.defaultParallelism), vocabulary, idf
        )
    )

    basis = right_singular_vectors(tf_idf, len(vocabulary), settings.rank)
    release(tf_idf)
    term_vectors = (np.vstack((basis, np.zeros(basis.shape[1]))) * idf[:, None]).astype(
        np.float32
    )
    return LatentIndex(
        vocabulary,
        term_vectors,
        passages.embed(term_vectors),
        passages.owners,
        passages.offsets,
    )


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(np.einsum("ij,ij->i", vectors, vectors)) + np.float32(1e-12)


def _compute_corpus_stats(
    corpus: DataFrame, vocabulary: pd.Index
) -> tuple[np.ndarray, int, int]:
    """Return the document frequency of each term, the document count and the total word count."""
    vocab_size = len(vocabulary)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        totals = np.zeros(vocab_size + 2, np.int64)
        for batch in batches:
            words = Words(as_strings(batch["text"]))
            term_ids = vocabulary.get_indexer(words.hashes)
            np.add.at(
                totals,
                pd.unique((words.owners * vocab_size + term_ids)[term_ids >= 0])
                % vocab_size,
                1,
            )
            totals[vocab_size:] += len(batch), len(term_ids)
        yield [np.flatnonzero(totals), totals[totals > 0]]

    partial_counts = map_slices(
        corpus.select("text"), "text", count_partition, "place bigint, total bigint"
    )
    merged_counts = partial_counts.groupBy("place").sum("total").toArrow()
    totals = np.zeros(vocab_size + 2, np.int64)
    totals[merged_counts[0].to_numpy()] = merged_counts[1].to_numpy()
    return totals[:vocab_size], int(totals[vocab_size]), int(totals[vocab_size + 1])


def _build_tf_idf_rows(
    texts: DataFrame, vocabulary: pd.Index, idf: np.ndarray
) -> DataFrame:
    """Build one sparse TF-IDF row per passage, scaled so its squared L2 norm equals its text's ``weight``."""

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            passages = Passages(Words(as_strings(batch["text"])), vocabulary)
            term_ids = passages.terms()
            sq_norms = (
                idf[term_ids] ** 2
                * (term_ids[:, :, None] == term_ids[:, None, :]).sum(axis=2)
            ).sum(axis=1)
            scales = np.sqrt(
                batch["weight"].to_numpy()[passages.owners] / np.maximum(sq_norms, 1)
            )
            yield [list(np.maximum(term_ids, 0)), list(idf[term_ids] * scales[:, None])]

    return map_slices(
        texts, "text", vectorise, "columns array<int>, values array<double>"
    )
