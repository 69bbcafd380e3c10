"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007)."""

from collections.abc import Iterator

import numpy as np

from crawlframe.llm.batches import is_run_start

# A perfect difference set: every residue modulo the period is the difference of two of its members.
PERIOD = 57
COVER = (0, 1, 3, 13, 32, 36, 43, 52)

_IS_COVERED = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
)

# For each pair of residues, the smallest offset that shifts both into the cover.
_COVER_OFFSETS = np.argmax(_IS_COVERED[:, None] & _IS_COVERED, axis=2)


class SuffixSorter:
    """Sorts the suffixes of a text, reading at most ``PERIOD`` bytes of each.

    The sample suffixes at the cover positions, about one in seven, are ranked up front. Any two suffixes reach
    sampled positions at a common offset below ``PERIOD``, so one rank comparison breaks a tie of any length.
    """

    def __init__(self, text: bytes):
        padded_length = len(text) + PERIOD
        self._bytes = np.frombuffer(text + bytes(2 * PERIOD), np.uint8)
        self._heads = np.ndarray(
            (padded_length,), f"S{PERIOD}", self._bytes, strides=(1,)
        )
        sample = np.add.outer(np.arange(0, padded_length, PERIOD), COVER).ravel()
        sample = sample[sample < padded_length]
        self._ranks = np.zeros(padded_length, np.int32)
        self._ranks[sample[self._sample_order(sample)]] = np.arange(len(sample))

    def buckets(
        self, starts: np.ndarray, bucket_size: int = 1 << 14
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the suffix array of ``starts`` in consecutive, lazily sorted buckets.

        Suffixes are range-partitioned by their first two bytes. Each bucket comes with a mask of the suffixes that
        share their first ``PERIOD`` bytes with the previous suffix.
        """
        prefixes = self._bytes[starts].astype(np.uint16) << 8 | self._bytes[starts + 1]
        prefix_order = np.argsort(prefixes, kind="stable")
        boundaries = np.flatnonzero(is_run_start(prefixes[prefix_order]))
        for bucket in np.split(
            starts[prefix_order],
            boundaries[is_run_start(boundaries // bucket_size)][1:],
        ):
            heads = self._heads[bucket]
            head_order = np.argsort(heads, kind="stable")
            is_group_start = is_run_start(heads[head_order])
            yield self._resolve_ties(
                bucket[head_order], is_group_start.copy()
            ), ~is_group_start

    def _sample_order(self, sample: np.ndarray) -> np.ndarray:
        """Argsort the sample suffixes by prefix doubling. Steps are whole periods, so they stay within the sample."""
        unique_keys, ranks = np.unique(self._heads[sample], return_inverse=True)
        step = len(COVER)
        while len(unique_keys) < len(sample) and step < len(sample):
            rank_pairs = ranks * (len(sample) + 1)
            rank_pairs[:-step] += ranks[step:] + 1
            unique_keys, ranks = np.unique(rank_pairs, return_inverse=True)
            step *= 2
        return np.lexsort((-sample, ranks))

    def _resolve_ties(
        self, order: np.ndarray, is_group_start: np.ndarray
    ) -> np.ndarray:
        """Quicksort all groups of tied suffixes at once, comparing by sample rank."""
        tied = np.arange(len(order))
        while (
            tied := tied[~(is_group_start[tied] & np.roll(is_group_start[tied], -1))]
        ).size:
            suffixes = order[tied]
            group_starts = np.flatnonzero(is_group_start[tied])
            group_ids = np.cumsum(is_group_start[tied]) - 1
            pivots = suffixes[
                (group_starts + np.append(group_starts[1:], len(tied))) // 2
            ][group_ids]
            offsets = _COVER_OFFSETS[suffixes % PERIOD, pivots % PERIOD]
            sort_keys = 3 * group_ids + np.sign(
                self._ranks[suffixes + offsets] - self._ranks[pivots + offsets]
            )
            key_order = np.argsort(sort_keys, kind="stable")
            order[tied], is_group_start[tied] = suffixes[key_order], is_run_start(
                sort_keys[key_order]
            )
        return order
