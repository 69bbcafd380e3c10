"""Byte-level BPE with tiktoken-compatible token ids, implemented as SQL queries on a per-task DuckDB instance."""

import base64
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Self

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from crawlframe.llm.batches import (
    Columns,
    append_columns,
    as_strings,
    lengths_to_offsets,
    is_run_start,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ID = np.dtype("<u4")
_SLICE_BYTES = 1 << 20
_MAX_CACHED_WORDS = 500_000

# Each row is a token with its byte offsets. Each iteration merges a word's leftmost lowest-rank pair, until none
# remain. Fast path for long words: if the word contains no rival of the new token (see Vocabulary), later iterations
# would merge the pair's remaining occurrences from left to right, so they are all merged at once. This keeps the
# iteration count low for runs of a repeated character.
_MERGE_PAIRS_SQL = """
WITH RECURSIVE tokens(word, start, stop, token, is_final) AS (
    SELECT word, start, start + 1, token, false FROM single_bytes
    UNION ALL (
        WITH current AS MATERIALIZED (SELECT word, start, stop, token FROM tokens WHERE NOT is_final),
        pairs AS MATERIALIZED (
            SELECT one.word, one.start, one.stop AS middle, other.stop, rank, (rank::BIGINT << 32) + one.start AS turn
            FROM current one
            JOIN current other ON other.start = one.stop AND other.word = one.word
            JOIN merges ON merges.head = one.token AND merges.tail = other.token
        ),
        leftmost AS MATERIALIZED (
            SELECT word, arg_min(start, turn) AS start, arg_min(middle, turn) AS middle, arg_min(stop, turn) AS stop,
                min(rank) AS rank, count(*) > 32 AS is_long
            FROM pairs GROUP BY word
        ),
        long AS MATERIALIZED (SELECT word, rank, start AS first FROM leftmost WHERE is_long),
        contested AS (SELECT word FROM current JOIN long USING (word) JOIN rivals USING (rank, token)),
        occurrences AS (
            SELECT *, start < lag(stop, 1, 0) OVER (ORDER BY start) AS is_overlapping
            FROM pairs JOIN (FROM long ANTI JOIN contested USING (word)) USING (word, rank)
        ),
        contracted AS MATERIALIZED (
            SELECT word, start, middle, stop, rank FROM leftmost
            UNION ALL
            SELECT word, start, middle, stop, rank FROM occurrences
            QUALIFY start > first AND 0 = (
                start - max(if(is_overlapping, 0, start)) OVER (ORDER BY start ROWS UNBOUNDED PRECEDING)
            ) % (stop - start)
        )
        SELECT word, start, stop, rank, false FROM contracted
        UNION ALL
        SELECT word, start, stop, token, word NOT IN (SELECT word FROM leftmost)
        FROM current ANTI JOIN (SELECT unnest([start, middle]) AS start FROM contracted) USING (start)
    )
)
SELECT word, token FROM tokens WHERE is_final ORDER BY start
"""

_CONCATENATE_TOKENS_SQL = """
SELECT owner, if(count(digits) = count(*), unhex(string_agg(digits, '' ORDER BY position)), NULL) AS content
FROM sequences LEFT JOIN spellings USING (token)
GROUP BY owner
"""


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: ``tokens``, whose ids are their ranks, and ``merges``, every token pair that forms a token.

    ``rivals`` maps a ``rank`` to each ``token`` that forms a lower-rank pair when adjacent to a token of that rank.
    ``joinable`` is a 256x256 mask of the byte bigrams that occur in at least one token.
    """

    tokens: pa.Table
    merges: pa.Table
    rivals: pa.Table
    joinable: np.ndarray
    pattern: str

    @classmethod
    def read(cls, path: str, pattern: str = SPLIT_PATTERN) -> Self:
        """Load a driver-local ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        entries = (
            line.split() for line in Path(path).read_bytes().splitlines() if line
        )
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN) -> Self:
        """Build a vocabulary from a token-to-rank mapping, which must include all 256 single bytes."""
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        splits = [
            (ranks[token[:i]], ranks[token[i:]], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        ]
        rivals = {
            (new_id, rival)
            for *pair, rank in splits
            for new_id, rival in (pair, pair[::-1])
            if rank < new_id
        }
        # A token that is its own rival does not appear in the word before the merge, so match on its head instead.
        rivals |= {(rank, head) for head, _, rank in splits if (rank, rank) in rivals}
        tokens = pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "content": pa.array(ranks, pa.binary()),
            }
        )
        merges = _build_id_table(splits, "head", "tail", "rank")
        joinable = np.zeros((256, 256), bool)
        for pair in {pair for token in ranks for pair in pairwise(token)}:
            joinable[pair] = True
        return cls(
            tokens, merges, _build_id_table(rivals, "rank", "token"), joinable, pattern
        )


def encode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into a new ``token_ids`` column. Null or empty text produces an empty array.

    Each match of the split pattern is encoded separately, and rank ties go to the leftmost pair. Special tokens are
    treated as ordinary text. Rows are encoded independently, without a shuffle, and other columns are preserved.
    Long texts are not truncated, and empty input returns an empty DataFrame.
    """

    def encode_batch(codec: _Codec, texts: pa.Array) -> Columns:
        return [_unpack_ids(codec.encode(texts))]

    return _with_codec(
        documents, vocabulary, "text", encode_batch, "token_ids array<int>"
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the ``decoded`` bytes of ``token_ids``; null if the array is null or contains a null or unknown id."""
    return _with_codec(
        df,
        vocabulary,
        "token_ids",
        lambda codec, ids: [codec.decode(ids)],
        "decoded binary",
    )


def encode_and_decode(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode and decode in one pass, so that training data can be written along with a round-trip check.

    Adds ``n_tokens``, the ``packed_ids`` as little-endian unsigned 32-bit integers, and the ``decoded`` bytes.
    """

    def round_trip(codec: _Codec, texts: pa.Array) -> Columns:
        packed = codec.encode(texts)
        return [
            [len(ids) // _ID.itemsize for ids in packed],
            packed,
            codec.decode(_unpack_ids(packed)),
        ]

    return _with_codec(
        documents,
        vocabulary,
        "text",
        round_trip,
        "n_tokens bigint, packed_ids binary, decoded binary",
    )


def _build_id_table(rows: Iterable[tuple], *column_names: str) -> pa.Table:
    return pa.table(
        list(np.array(list(rows), np.int32).reshape(-1, len(column_names)).T),
        column_names,
    )


def _unpack_ids(packed: list[bytes]) -> pa.ListArray:
    offsets = lengths_to_offsets(list(map(len, packed))) // _ID.itemsize
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.frombuffer(b"".join(packed), _ID).astype(np.int32)
    )


def _with_codec(
    df: DataFrame,
    vocabulary: Vocabulary,
    input_col: str,
    func: Callable,
    added_schema: str,
) -> DataFrame:
    vocabulary_broadcast = df.sparkSession.sparkContext.broadcast(vars(vocabulary))

    def init_task() -> Callable[[pa.Array], Columns]:
        codec = _Codec(**vocabulary_broadcast.value)
        return lambda values: func(codec, values)

    return append_columns(df, input_col, init_task, added_schema, _SLICE_BYTES)


class _Codec:
    """Per-task BPE codec backed by an in-memory database, with a bounded cache of packed ids keyed by word."""

    def __init__(
        self,
        tokens: pa.Table,
        merges: pa.Table,
        rivals: pa.Table,
        joinable: np.ndarray,
        pattern: str,
    ):
        self._database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self._database.from_arrow(merges).create("merges")
        self._database.from_arrow(rivals).create("rivals")
        self._database.from_arrow(tokens).select(
            "token, hex(content) AS digits"
        ).create("spellings")
        self._joinable = joinable
        self._pattern = regex.compile(pattern)
        self._ranks = dict(
            zip(tokens["content"].to_pylist(), tokens["token"].to_pylist())
        )
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._cache: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the packed token ids of each text."""
        words_per_text = [
            self._pattern.findall(text, concurrent=False) for text in as_strings(texts)
        ]
        if len(self._cache) > _MAX_CACHED_WORDS:
            self._cache.clear()
        to_merge = []
        for word in set().union(*words_per_text).difference(self._cache):
            # A word in the vocabulary maps directly to its token, even if merging would give a different result.
            if (rank := self._ranks.get(word.encode())) is None:
                to_merge.append(word)
            else:
                self._cache[word] = rank.to_bytes(_ID.itemsize, "little")
        if to_merge:
            self._cache.update(
                zip(to_merge, self._merge([word.encode() for word in to_merge]))
            )
        return [b"".join(map(self._cache.get, words)) for words in words_per_text]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes."""
        tokens = ids.flatten()
        sequences = {
            "owner": pc.list_parent_indices(ids),
            "position": np.arange(len(tokens)),
            "token": tokens,
        }
        decoded = self._query(_CONCATENATE_TOKENS_SQL, sequences=pa.table(sequences))
        contents = (
            decoded["content"]
            .combine_chunks()
            .take(pc.index_in(np.arange(len(ids)), decoded["owner"]))
        )
        return pc.if_else(
            pc.equal(pc.list_value_length(ids), 0), b"", contents.cast(pa.binary())
        )

    def _merge(self, words: list[bytes]) -> list[bytes]:
        """Apply BPE merges and return the packed token ids of each word.

        No merge can span a non-joinable byte pair, so words are split there and the pieces are merged in parallel.
        """
        content = np.frombuffer(b"".join(words), np.uint8)
        word_indices = np.repeat(
            np.arange(len(words), dtype=np.int32), list(map(len, words))
        )
        is_piece_start = (
            is_run_start(word_indices) | ~self._joinable[np.roll(content, 1), content]
        )
        single_bytes = {
            "word": np.cumsum(is_piece_start, dtype=np.int32) - 1,
            "start": np.arange(len(content), dtype=np.int32),
            "token": self._byte_ids[content],
        }
        merged = self._query(_MERGE_PAIRS_SQL, single_bytes=pa.table(single_bytes))
        packed = merged["token"].to_numpy().astype(_ID).tobytes()
        token_word_indices = word_indices[is_piece_start][merged["word"].to_numpy()]
        offsets = (
            lengths_to_offsets(np.bincount(token_word_indices, minlength=len(words)))
            * _ID.itemsize
        )
        return [packed[start:end] for start, end in pairwise(offsets.tolist())]

    def _query(self, statement: str, **tables: pa.Table) -> pa.Table:
        for name, table in tables.items():
            self._database.register(name, table)
        return self._database.sql(statement).to_arrow_table()
