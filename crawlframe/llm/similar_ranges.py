"""Find the ranges of a target shingle sequence that are similar to a range of a source sequence."""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from crawlframe.llm.batches import lengths_to_offsets, is_run_start, concat_ranges

# Bounds are floating-point sums. These tolerances keep rounding errors from rejecting a range at the threshold.
_ROUNDING = 1e-6
_LONG_ROUNDING = 1e-3
_BLOCK_CELLS = 1 << 20
_RARITY_STEP = 2
_FEW_USES = 8

SimilarRange = tuple[int, int, float]


class RunLengthShingles:
    """A run-length encoded shingle sequence. Collapsing runs preserves the shingle set of every range.

    Run ``i`` has the value ``kinds[numbers[i]]`` and spans ``firsts[i]`` to ``lasts[i]`` inclusive.
    ``is_debut`` marks the first run of each distinct shingle.
    """

    def __init__(self, shingles: np.ndarray):
        self.shingles = shingles
        self.firsts = np.flatnonzero(is_run_start(shingles))
        self.lasts = np.append(self.firsts, len(shingles))[1:] - 1
        self.kinds, first_runs, self.numbers = np.unique(
            shingles[self.firsts], return_index=True, return_inverse=True
        )
        self.is_debut = np.zeros(len(self.firsts), bool)
        self.is_debut[first_runs] = True


def find_candidate_ranges(
    target: RunLengthShingles,
    sources: Sequence[RunLengthShingles],
    min_length: int,
    threshold: float,
) -> np.ndarray:
    """Return candidate ranges that contain every ``find_similar_ranges`` match for each source.

    The result has three rows: source index, start and inclusive end. Each candidate is a union of ranges with a
    non-negative net score, as defined in ``_iter_covering_ranges``.
    """
    if len(target.shingles) < min_length or not sources:
        return np.empty((3, 0), np.int64)
    run_counts = [len(source.firsts) for source in sources]
    if (mid := len(sources) // 2) and len(sources) * max(
        len(target.firsts), *run_counts
    ) > _BLOCK_CELLS:
        left, right = (
            find_candidate_ranges(target, batch, min_length, threshold)
            for batch in (sources[:mid], sources[mid:])
        )
        return np.hstack((left, right + [[mid], [0], [0]]))

    source_vocab = np.concatenate([source.kinds for source in sources])
    gain = (1 - threshold) / 2
    offsets = lengths_to_offsets([len(source.kinds) for source in sources])[:-1].repeat(
        run_counts
    )
    source_codes = offsets + np.concatenate([source.numbers for source in sources])
    matches = target.kinds.searchsorted(source_vocab)
    is_shared = (target.kinds.take(matches, mode="clip") == source_vocab)[source_codes]
    source_scores = np.where(
        is_shared,
        gain,
        np.concatenate([source.is_debut for source in sources]) * -threshold,
    ).cumsum()
    flat_indices = (
        (np.arange(len(sources)) * len(target.kinds)).repeat(run_counts)
        + matches[source_codes]
    )[is_shared]
    min_scores, max_scores = (
        np.full((len(sources), len(target.kinds)), bound) for bound in (np.inf, -np.inf)
    )
    np.minimum.at(min_scores.ravel(), flat_indices, source_scores[is_shared])
    np.maximum.at(max_scores.ravel(), flat_indices, source_scores[is_shared])

    min_scores = min_scores.take(target.numbers, axis=1)
    max_scores = max_scores.take(target.numbers, axis=1)
    target_scores = np.where(
        min_scores < np.inf, gain, target.is_debut * -threshold
    ).cumsum(axis=1)
    start_scores = target_scores + min_scores - (2 * gain + _LONG_ROUNDING)
    suffix_max = np.maximum.accumulate((target_scores + max_scores)[:, ::-1], axis=1)[
        :, ::-1
    ]
    min_end_runs = target.lasts.searchsorted(target.firsts + (min_length - 1))
    min_end_runs = min_end_runs[min_end_runs < len(target.lasts)]
    is_start = (
        suffix_max.take(min_end_runs, axis=1) >= start_scores[:, : len(min_end_runs)]
    )

    ranges = [np.empty((3, 0), np.int64)]
    for source_idx in np.flatnonzero(is_start.any(axis=1)):
        (start_runs,) = is_start[source_idx].nonzero()
        end_runs = (-suffix_max[source_idx]).searchsorted(
            -start_scores[source_idx, start_runs], "right"
        ) - 1
        starts = target.firsts[start_runs]
        ends = target.lasts[np.maximum.accumulate(end_runs)]
        gaps = (starts[1:] > ends[:-1]).nonzero()[0]
        ranges.append(
            [[source_idx] * (len(gaps) + 1), starts[[0, *gaps + 1]], ends[[*gaps, -1]]]
        )
    return np.concatenate(ranges, axis=1)


def find_similar_ranges(
    target: np.ndarray,
    source: np.ndarray,
    min_length: int,
    max_step: int,
    threshold: float,
) -> list[SimilarRange]:
    """Return the union of all ``target`` ranges of at least ``min_length`` that meet the Jaccard ``threshold``.

    A range is compared with every ``source`` range that starts and ends with the same shingles. Consecutive shared
    shingles in it must be at most ``max_step`` apart. Overlapping ranges are merged and returned as the start,
    inclusive end and minimum similarity of the merged ranges.
    """
    if len(target) < min_length or not len(source):
        return []
    if np.array_equal(target, source):
        return [(0, len(target) - 1, 1.0)]
    shared_positions = np.flatnonzero(_is_in(target, source))
    ranges = []
    for segment in np.split(
        shared_positions, np.flatnonzero(np.diff(shared_positions) > max_step) + 1
    ):
        if segment.size and segment[-1] - segment[0] + 1 >= min_length:
            for start, end, similarity in _iter_covering_ranges(
                target[segment[0] : segment[-1] + 1], source, min_length, threshold
            ):
                start, end = segment[0] + start, segment[0] + end
                if ranges and start <= ranges[-1][1]:
                    start, _, prev_similarity = ranges.pop()
                    similarity = min(similarity, prev_similarity)
                ranges.append((start, end, similarity))
    return ranges


def mark_probe_shingles(
    shingles: np.ndarray,
    frequencies: np.ndarray,
    min_ends: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Mark low-frequency shingles such that the source of any similar range contains at least one of them.

    Defaults to ``mark_rarer_endpoints``. If the frequent shingles alone cannot form a range, the rare shingles are
    also a valid probe set, and the set with the lowest total frequency is used.
    """

    def compute_cost(is_marked: np.ndarray) -> int:
        return frequencies[is_marked][
            np.unique(shingles[is_marked], return_index=True)[1]
        ].sum()

    masks = [mark_rarer_endpoints(shingles, frequencies, min_ends, threshold)]
    cutoff = frequencies[masks[0]].max(initial=0)
    while cutoff > _FEW_USES:
        cutoff //= _RARITY_STEP
        if mark_rarer_endpoints(
            shingles, frequencies * (frequencies > cutoff), min_ends, threshold
        ).any():
            break
        masks.append((frequencies > 0) & (frequencies <= cutoff))
    return min(masks, key=compute_cost) if masks[1:] else masks[0]


def mark_rarer_endpoints(
    shingles: np.ndarray,
    frequencies: np.ndarray,
    min_ends: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Mark the less frequent endpoint of every range that could meet the similarity ``threshold`` with some source.

    Shingles absent from all sources have frequency 0. A range starting at ``i`` ends at ``min_ends[i]`` or later.
    """
    is_marked = np.zeros(len(shingles), bool)
    shared_positions = np.flatnonzero(frequencies)
    if (
        not shared_positions.size
        or min_ends[shared_positions].min() > shared_positions[-1]
    ):
        return is_marked
    scores = _compute_prefix_scores(shingles, frequencies > 0, 1 - threshold, threshold)
    start_scores = scores[:-1] - _ROUNDING
    end_scores = np.where(frequencies > 0, scores[1:], -np.inf)
    starts = shared_positions[min_ends[shared_positions] <= shared_positions[-1]]
    starts = starts[
        np.maximum.accumulate(end_scores[::-1])[::-1][min_ends[starts]]
        >= start_scores[starts]
    ]
    if not starts.size:
        return is_marked
    # Within a run of equal shingles, later starts only yield shingle sets already covered by an earlier start.
    starts = starts[
        is_run_start(shingles)[starts] | (min_ends[starts] < min_ends[starts - 1])
    ]

    # Jaccard similarity is set-based, so discount the score a range gains from duplicate shingles.
    order = shared_positions[np.argsort(shingles[shared_positions], kind="stable")]
    duplicate_indices = np.flatnonzero(~is_run_start(shingles[order]))
    duplicate_indices = duplicate_indices[np.argsort(order[duplicate_indices])]
    duplicate_positions = order[duplicate_indices]
    prev_positions = order[duplicate_indices - 1]

    block_size = _BLOCK_CELLS // len(shared_positions) + 1
    for offset in range(0, len(starts), block_size):
        block_starts = starts[offset : offset + block_size]
        ends = shared_positions[shared_positions >= min_ends[block_starts].min()]
        required_scores = start_scores[block_starts, None]
        if duplicate_positions.size:
            duplicate_counts = np.cumsum(
                np.append(-1, prev_positions) >= block_starts[:, None], axis=1
            )
            required_scores = (required_scores + (1 - threshold) * duplicate_counts)[
                :, duplicate_positions.searchsorted(ends, "right")
            ]
        is_candidate = (ends >= min_ends[block_starts, None]) & (
            end_scores[ends] >= required_scores
        )
        is_start_rarer = frequencies[block_starts, None] <= frequencies[ends]
        is_marked[block_starts] |= (is_candidate & is_start_rarer).any(axis=1)
        is_marked[ends] |= (is_candidate & ~is_start_rarer).any(axis=0)
    return is_marked


def _iter_covering_ranges(
    target: np.ndarray, source: np.ndarray, min_length: int, threshold: float
) -> Iterator[SimilarRange]:
    """Yield the longest similar range from each start position, if it extends past all previous ranges.

    Shared shingles on either side increase a running score and unshared ones decrease it, such that every similar
    range has a non-negative net score. Unless shingles are repeated or reordered, the converse also holds and the
    first candidate matches.
    """
    if (similarity := _jaccard_similarity(target, source)) >= threshold:
        yield 0, len(target) - 1, similarity
        return
    codes, _ = pd.factorize(np.concatenate((source, target)))
    source_codes = codes[: len(source)]
    target_codes = codes[len(source) :]
    vocab_size = source_codes.max() + 1
    gain = (1 - threshold) / 2
    shared_positions = np.flatnonzero(is_shared := target_codes < vocab_size)
    shared_codes = target_codes[shared_positions]
    is_matched = np.bincount(shared_codes, minlength=vocab_size) > 0
    target_scores = _compute_prefix_scores(target_codes, is_shared, gain, threshold)
    source_scores = _compute_prefix_scores(
        source_codes, is_matched[source_codes], gain, threshold
    )
    min_scores = np.full(vocab_size, np.inf)
    max_scores = np.full(vocab_size, -np.inf)
    np.minimum.at(min_scores, source_codes, source_scores[:-1])
    np.maximum.at(max_scores, source_codes, source_scores[1:])
    start_scores = (
        target_scores[shared_positions] + min_scores[shared_codes] - _ROUNDING
    )
    end_scores = target_scores[shared_positions + 1] + max_scores[shared_codes]
    end_bounds = np.searchsorted(
        -np.maximum.accumulate(end_scores[::-1])[::-1], -start_scores, "right"
    )
    # Duplicate shared shingles raise the score, but only distinct ones can offset unshared shingles.
    unshared_counts = np.cumsum(np.diff(target_scores) < 0)[shared_positions]
    max_penalty = np.count_nonzero(is_matched) * (1 - threshold)
    end_bounds = np.minimum(
        end_bounds,
        np.searchsorted(
            unshared_counts * threshold,
            unshared_counts * threshold + max_penalty + _ROUNDING,
            "right",
        ),
    )

    # Prepending the same shingle to both sides never lowers similarity, so only try starts where a matching run begins.
    prev_codes = np.append(-1, source_codes[:-1])
    unique_predecessor = np.empty(vocab_size, np.int64)
    unique_predecessor[source_codes] = prev_codes
    unique_predecessor[source_codes[unique_predecessor[source_codes] != prev_codes]] = (
        -1
    )
    is_start = np.append(
        True,
        (np.diff(shared_positions) > 1)
        | (unique_predecessor[shared_codes[1:]] != shared_codes[:-1]),
    )

    covered_end = -1
    for start, max_end, start_score in zip(
        shared_positions[is_start],
        np.append(-1, shared_positions)[end_bounds[is_start]],
        start_scores[is_start],
    ):
        min_end = max(start + min_length - 1, covered_end + 1)
        if max_end < min_end:
            continue
        source_starts = np.flatnonzero(source == target[start])
        if (
            start
            and not (
                source_starts := source_starts[
                    (source_starts == 0)
                    | (source[source_starts - 1] != target[start - 1])
                ]
            ).size
        ):
            continue
        end_offset = max_end - start
        similarity = _jaccard_similarity(target[start : max_end + 1], source)
        if similarity < threshold:
            ends = shared_positions[
                (shared_positions >= min_end)
                & (shared_positions <= max_end)
                & (end_scores >= start_score)
            ]
            end_offset, similarity = _find_longest_similar_prefix(
                target[start : max_end + 1],
                source,
                source_starts,
                ends - start,
                threshold,
            )
        if end_offset >= 0:
            covered_end = start + end_offset
            yield start, covered_end, similarity


def _find_longest_similar_prefix(
    target: np.ndarray,
    source: np.ndarray,
    source_starts: np.ndarray,
    ends: np.ndarray,
    threshold: float,
) -> tuple[int, float]:
    """Return the end and similarity of the longest ``target`` prefix that is similar to a ``source`` range.

    The prefix must end at one of ``ends``, and the source range must start at one of ``source_starts``.
    Returns ``(-1, 0.0)`` if there is no match.
    """
    best = -1, 0.0
    vocab, first_positions, codes = np.unique(
        target, return_index=True, return_inverse=True
    )
    target_set_sizes = _counts(first_positions, len(target))
    ends = ends[
        _counts(first_positions[_is_in(vocab, source)], len(target))[ends]
        / target_set_sizes[ends]
        >= threshold
    ][::-1]
    # Prefixes with the same shingle set and last shingle have the same similarity, so keep only the longest.
    ends = ends[
        np.unique(target_set_sizes[ends] * len(vocab) + codes[ends], return_index=True)[
            1
        ]
    ]
    if not ends.size:
        return best
    source_set_sizes = _counts(np.unique(source, return_index=True)[1], len(source))
    stops = source_set_sizes.searchsorted(
        source_set_sizes[source_starts]
        + int(target_set_sizes[ends.max()] / threshold)
        + 1,
        "right",
    )
    for prev_start, start, stop in zip(
        [None, *source_starts.tolist()], source_starts.tolist(), stops
    ):
        # Skip a start that repeats the sequence at the previous start, since it yields no new shingle sets.
        if (
            prev_start is not None
            and source[prev_start:start].tobytes()
            == source[start : 2 * start - prev_start].tobytes()
        ):
            continue
        if not (ends := ends[ends > best[0]]).size:
            break
        window = source[start:stop]
        order = np.argsort(window, kind="stable")
        lower = window[order].searchsorted(vocab)
        upper = window[order].searchsorted(vocab, "right")
        target_positions = first_positions[upper > lower]
        source_positions = order[lower[upper > lower]]
        frequencies = (upper - lower)[codes[ends]]
        target_ends = ends.repeat(frequencies)
        source_ends = order[concat_ranges(lower[codes[ends]], frequencies)]
        size_sums = (
            target_set_sizes[target_ends]
            + _counts(np.unique(window, return_index=True)[1], len(window))[source_ends]
        )
        max_overlaps = np.minimum(
            _counts(target_positions, len(target))[target_ends],
            _counts(source_positions, len(window))[source_ends],
        )
        candidates = np.flatnonzero(
            max_overlaps / (size_sums - max_overlaps) >= threshold
        )
        for pair in candidates[np.argsort(-target_ends[candidates], kind="stable")]:
            overlap = np.count_nonzero(
                (target_positions <= target_ends[pair])
                & (source_positions <= source_ends[pair])
            )
            if (similarity := overlap / (size_sums[pair] - overlap)) >= threshold:
                best = target_ends[pair], similarity
                break
    return best


def _jaccard_similarity(target_range: np.ndarray, source: np.ndarray) -> float:
    """Return the Jaccard similarity to the ``source`` range with the same endpoint shingles and the closest length."""
    (starts,), (ends,), best_idx = (
        (source == target_range[0]).nonzero(),
        (source == target_range[-1]).nonzero(),
        0,
    )
    if len(starts) + len(ends) > 2:
        expected_ends = starts + len(target_range) - 1
        ends = ends[np.searchsorted((ends[:-1] + ends[1:]) / 2, expected_ends)]
        best_idx = np.argmin(np.abs(ends - expected_ends))
    source_range = source[starts[best_idx] : ends[best_idx] + 1]
    union_size = _count_distinct(np.concatenate((target_range, source_range)))
    return (
        _count_distinct(target_range) + _count_distinct(source_range) - union_size
    ) / union_size


def _count_distinct(shingles: np.ndarray) -> int:
    sorted_shingles = np.sort(shingles)
    return len(sorted_shingles) - np.count_nonzero(
        sorted_shingles[1:] == sorted_shingles[:-1]
    )


def _compute_prefix_scores(
    shingles: np.ndarray, is_shared: np.ndarray, gain: float, penalty: float
) -> np.ndarray:
    """Return cumulative scores starting at 0.

    Each shared shingle adds ``gain``, and the first occurrence of each unshared shingle subtracts ``penalty``.
    """
    deltas, (unshared_positions,) = is_shared * float(gain), (~is_shared).nonzero()
    order = unshared_positions[shingles[unshared_positions].argsort(kind="stable")]
    deltas[order[is_run_start(shingles[order])]] = -penalty
    return np.concatenate(([0], deltas.cumsum()))


def _counts(positions: np.ndarray, length: int) -> np.ndarray:
    """Return the cumulative count of ``positions`` at or before each index."""
    return np.bincount(positions, minlength=length).cumsum()


def _is_in(values: np.ndarray, lookup: np.ndarray) -> np.ndarray:
    sorted_lookup = np.sort(lookup)
    return sorted_lookup.take(sorted_lookup.searchsorted(values), mode="clip") == values
