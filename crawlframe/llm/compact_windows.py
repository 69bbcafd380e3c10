"""Compact windows (Peng, Wang and Deng, 2023): the passages of a text, grouped by their min-hash."""

import numpy as np

from crawlframe.llm.batches import is_run_start

_LOW_BITS = np.uint64(2**32 - 1)
_HASH_MULTIPLIER = 0x9E3779B1


def build_compact_windows(
    hashes: np.ndarray,
    positions: np.ndarray,
    lefts: np.ndarray,
    rights: np.ndarray,
    min_width: int,
) -> np.ndarray:
    """Return the compact windows of the texts delimited by ``lefts`` and ``rights`` in ``hashes``.

    The result has three rows: ``left``, ``centre`` and ``right``. A window is a node of a text's Cartesian tree:
    every subrange of ``[left, right)`` that contains ``centre`` has its minimum there. All trees are built together,
    top-down, stopping at nodes narrower than ``min_width``. Ties are broken by a hash of the ``positions`` within a
    text, which keeps the tree shallow for repetitive text.
    """
    position_hashes = (
        positions.astype(np.uint64) * np.uint64(_HASH_MULTIPLIER)
    ) & _LOW_BITS
    keys = np.append((hashes & ~_LOW_BITS) | position_hashes, np.uint64(0))
    levels = [np.empty((3, 0), np.int64)]
    while (is_wide := rights - lefts >= min_width).any():
        lefts, rights = lefts[is_wide], rights[is_wide]
        min_keys = np.minimum.reduceat(
            keys[: rights[-1] + 1], _interleave(lefts, rights)
        )[::2]
        min_positions = (
            min_keys * np.uint64(pow(_HASH_MULTIPLIER, -1, 2**32))
        ) & _LOW_BITS
        centres = lefts - positions[lefts] + min_positions.astype(np.int64)
        levels.append(np.stack((lefts, centres, rights)))
        lefts = _interleave(lefts, centres + 1)
        rights = _interleave(centres, rights)
    return np.concatenate(levels, axis=1)


def find_overlap_regions(
    starts: np.ndarray, ends: np.ndarray, min_depth: int, bridge: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of the regions covered by at least ``min_depth`` intervals.

    Regions separated by a gap of at most ``bridge`` are merged.
    """
    starts, ends = np.sort(starts), np.sort(ends)
    edges = np.sort(np.concatenate((starts, ends)))
    edges = edges[is_run_start(edges)]
    hits = np.flatnonzero(
        np.searchsorted(starts, edges, "right") - np.searchsorted(ends, edges, "right")
        >= min_depth
    )
    starts, ends = edges[hits], edges[hits + 1]
    is_region_start = np.ones(len(hits), bool)
    is_region_start[1:] = starts[1:] - ends[:-1] > bridge
    return starts[is_region_start], ends[np.roll(is_region_start, -1)]


def _interleave(evens: np.ndarray, odds: np.ndarray) -> np.ndarray:
    return np.column_stack((evens, odds)).ravel()
