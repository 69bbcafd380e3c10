"""Vectorised tokenisation of a batch of texts into word hashes and offsets."""

import unicodedata
from collections.abc import Sequence

import numpy as np

from crawlframe.llm.batches import lengths_to_offsets

_HASH_BASE = 0x9E3779B97F4A7C15
_MAX_CODE_POINT = 0xFFFF
_RUNNING_POWERS = 4_096

# Maps each letter, mark or digit of the Basic Multilingual Plane to lower case, and word separators to 0.
_CASE_FOLD_TABLE = np.array(
    [
        ord(chr(code).lower()[0]) * (unicodedata.category(chr(code))[0] in "LMN")
        for code in range(_MAX_CODE_POINT + 1)
    ],
    np.uint16,
)


def mix_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 mixer to unsigned 64-bit integers. Each seed gives a different bijection."""
    values = values + np.uint64((seed + 1) * _HASH_BASE % 2**64)
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def _compute_powers(base: int, count: int) -> np.ndarray:
    """Return the first ``count`` powers of ``base`` modulo 2^64, starting from ``base ** 0``.

    Repeatedly doubling the computed prefix is faster than a single cumulative product.
    """
    powers = np.empty(count, np.uint64)
    filled = min(count, _RUNNING_POWERS)
    powers[0], powers[1:filled] = 1, base
    np.cumprod(powers[:filled], out=powers[:filled])
    while filled < count:
        next_block = powers[filled : 2 * filled]
        np.multiply(
            powers[: len(next_block)],
            np.uint64(int(powers[filled - 1]) * base % 2**64),
            out=next_block,
        )
        filled *= 2
    return powers


class RangeHashes:
    """Polynomial hashes of arbitrary ranges of a sequence, each computed in constant time."""

    def __init__(self, symbols: np.ndarray):
        weighted = _compute_powers(_HASH_BASE, len(symbols) + 1)
        weighted[0] = 0
        weighted[1:] *= symbols
        self._sums = np.cumsum(weighted, out=weighted)
        self._inverse_weights = _compute_powers(
            pow(_HASH_BASE, -1, 2**64), len(symbols) + 1
        )[1:]

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Hash each range ``[start, end)``. Ranges with equal content have equal hashes regardless of position."""
        return (self._sums[ends] - self._sums[starts]) * self._inverse_weights[starts]


class Words:
    """The words (runs of letters and digits) of a batch of texts, in order. Case is ignored.

    Word ``i`` has hash ``hashes[i]`` and spans code points ``starts[i]:ends[i]`` of text ``owners[i]``.
    Text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    def __init__(self, texts: Sequence[str]):
        code_points = np.frombuffer(
            " ".join(texts).encode("utf-32-le", "replace"), np.uint32
        )
        case_folded = _CASE_FOLD_TABLE.take(code_points, mode="clip")
        boundaries = np.flatnonzero(
            np.diff(case_folded != 0, prepend=False, append=False)
        )
        self._firsts = boundaries[0::2].copy()
        self._stops = boundaries[1::2].copy()
        self._ranges = RangeHashes(case_folded)

        text_starts = lengths_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self._firsts, text_starts)
        self.counts = np.diff(self.bounds)
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self.starts = (self._firsts - text_starts[self.owners]).astype(np.int32)
        self.ends = self.starts + (self._stops - self._firsts).astype(np.int32)
        self.hashes = mix_hash(self._ranges.between(self._firsts, self._stops))

    def prefixes(self, length: int) -> np.ndarray:
        """Hash the first ``length`` characters of each word."""
        return self._ranges.between(
            self._firsts, np.minimum(self._firsts + length, self._stops)
        )

    def suffixes(self, length: int) -> np.ndarray:
        """Hash the last ``length`` characters of each word."""
        return self._ranges.between(
            np.maximum(self._stops - length, self._firsts), self._stops
        )

    def shingles(self, length: int) -> np.ndarray:
        """Hash the ``length``-word shingle starting at each word. Shingles that run past their text are invalid."""
        hashes = self.hashes.copy()
        for offset in range(1, length):
            hashes *= np.uint64(_HASH_BASE)
            hashes[:-offset] += self.hashes[offset:]
        return hashes
