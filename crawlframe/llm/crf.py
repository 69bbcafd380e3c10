"""A linear-chain conditional random field (Lafferty et al., 2001) that tags each word as inside or outside a span."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pandas as pd

from crawlframe.llm.batches import lengths_to_offsets, is_run_start, concat_ranges
from crawlframe.llm.words import Words, mix_hash

_STEM_LENGTHS = (4, 5, 6)
_AFFIX_LENGTH = 3
_MAX_LOG_ODDS = 30.0

_TRAINING_STEPS = 600
_TEXTS_PER_STEP = 256
_TEXTS_PER_SLICE = 2_000
_LEARNING_RATE = 0.5
_WEIGHT_DECAY = 0.002

Spans = Sequence[tuple[int, int]]


def extract_lexical_features(words: Words) -> list[np.ndarray]:
    """Return hashes of each word and its stems. The stems let inflected forms share features."""
    return [
        words.hashes,
        *(mix_hash(words.prefixes(length), length) for length in _STEM_LENGTHS),
    ]


def get_neighbour_hashes(words: Words, offset: int) -> np.ndarray:
    """Return the hash of the word ``offset`` positions from each word, or 0 if that falls outside the text."""
    indices = np.arange(len(words.hashes)) + offset
    is_in_bounds = (indices >= words.bounds[words.owners]) & (
        indices < words.bounds[words.owners + 1]
    )
    return np.roll(words.hashes, -offset) * is_in_bounds


def _extract_features(words: Words) -> list[np.ndarray]:
    extra_features = (
        words.prefixes(_AFFIX_LENGTH),
        words.suffixes(_AFFIX_LENGTH),
        get_neighbour_hashes(words, -1),
        get_neighbour_hashes(words, 1),
    )
    return extract_lexical_features(words) + [
        mix_hash(hashes, seed) for seed, hashes in enumerate(extra_features)
    ]


@dataclass(frozen=True)
class SpanTagger:
    """A binary CRF tagger.

    A tag sequence scores ``bias`` plus the feature ``weights`` for each tagged word, and ``coupling`` for each pair
    of adjacent tagged words.
    """

    features: pd.Index
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, words: Words) -> np.ndarray:
        """Return the marginal probability that each word is tagged, given its whole text."""
        weights = np.append(self.weights, 0.0)
        scores = self.bias + sum(
            weights[self.features.get_indexer(hashes)]
            for hashes in _extract_features(words)
        )
        return forward_backward(scores, self.coupling, is_run_start(words.owners))[0]

    @classmethod
    def fit(cls, texts: Sequence[str], spans: Sequence[Spans], seed: int = 42) -> Self:
        """Fit by maximum likelihood with mini-batch AdaGrad, using the words in ``spans`` as positive labels."""
        if not any(spans):
            return cls(
                pd.Index(np.empty(0, np.uint64)), np.empty(0), -_MAX_LOG_ODDS, 0.0
            )
        features, feature_ids, tags, counts = _encode_examples(texts, spans)
        offsets = lengths_to_offsets(counts)

        bias_idx = len(features)
        coupling_idx = len(features) + 1
        weights = np.zeros(len(features) + 2)
        squared_grad_sums = np.ones(len(features) + 2)
        weights[bias_idx] = np.log((1 + tags.sum()) / (1 + (~tags).sum()))
        rng = np.random.default_rng(seed)
        for _ in range(_TRAINING_STEPS):
            text_indices = rng.choice(
                len(texts), min(_TEXTS_PER_STEP, len(texts)), replace=False
            )
            batch = concat_ranges(offsets[text_indices], counts[text_indices])
            is_first = is_run_start(text_indices.repeat(counts[text_indices]))
            labels = tags[batch]
            scores = weights[bias_idx] + weights[feature_ids[batch]].sum(axis=1)
            word_probs, pair_probs = forward_backward(
                scores, weights[coupling_idx], is_first
            )

            codes, active_ids = pd.factorize(feature_ids[batch].ravel())
            word_errors = word_probs - labels
            pair_errors = pair_probs - (labels & np.roll(labels, 1) & ~is_first)
            feature_gradient = np.bincount(
                codes, word_errors.repeat(feature_ids.shape[1])
            )
            gradient = np.append(
                feature_gradient, [word_errors.sum(), pair_errors.sum()]
            )
            active_ids = np.append(active_ids, [bias_idx, coupling_idx])
            gradient += _WEIGHT_DECAY * weights[active_ids]
            squared_grad_sums[active_ids] += gradient**2
            weights[active_ids] -= (
                _LEARNING_RATE * gradient / np.sqrt(squared_grad_sums[active_ids])
            )
        return cls(
            pd.Index(features),
            weights[:bias_idx],
            weights[bias_idx],
            weights[coupling_idx],
        )


def forward_backward(
    scores: np.ndarray, coupling: float, is_first: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unary and pairwise marginals for a batch of concatenated sequences.

    These are the probabilities that a word is tagged, and that both it and the previous word are tagged.
    """
    odds = np.exp(np.clip(scores, -_MAX_LOG_ODDS, _MAX_LOG_ODDS))
    transition_factor = np.exp(coupling)
    forward = _compute_forward_messages(odds, transition_factor, is_first)
    backward = _compute_forward_messages(
        odds[::-1], transition_factor, np.roll(is_first, -1)[::-1]
    )[::-1]
    marginal_odds = forward * backward / odds
    prev_forward = np.roll(forward, 1) * ~is_first
    pair_weight = prev_forward * transition_factor * backward
    return marginal_odds / (1 + marginal_odds), pair_weight / (
        1 + prev_forward + backward + pair_weight
    )


def _compute_forward_messages(
    odds: np.ndarray, transition_factor: float, is_first: np.ndarray
) -> np.ndarray:
    """Return the odds that each word is tagged, given the words up to and including it.

    Uses fixed-point iteration: the recurrence is applied at all positions at once, then reapplied wherever its input
    changed. This converges to the result of a sequential pass, in as many iterations as a word's influence propagates.
    """
    messages = odds.copy()
    has_predecessor = np.append(~is_first, False)
    stale = np.flatnonzero(has_predecessor)
    while stale.size:
        prev_messages = messages[stale - 1]
        updated = (
            odds[stale] * (1 + transition_factor * prev_messages) / (1 + prev_messages)
        )
        successors = stale[np.abs(updated - messages[stale]) > 1e-12 * updated] + 1
        messages[stale] = updated
        stale = successors[has_predecessor[successors]]
    return messages


def _encode_examples(
    texts: Sequence[str], spans: Sequence[Spans]
) -> tuple[np.ndarray, ...]:
    """Return the distinct features, the feature ids per word, the tag per word and the word count per text."""
    features = pd.Index(np.empty(0, np.uint64))
    feature_ids = []
    tags = []
    counts = []
    for start in range(0, len(texts), _TEXTS_PER_SLICE):
        words = Words(texts[start : start + _TEXTS_PER_SLICE])
        hashes = np.column_stack(_extract_features(words))
        features = features.append(pd.Index(hashes.ravel())).unique()
        feature_ids.append(
            features.get_indexer(hashes.ravel()).astype(np.int32).reshape(hashes.shape)
        )
        tags.append(_spans_to_tags(words, spans[start : start + _TEXTS_PER_SLICE]))
        counts.append(words.counts)
    return features.to_numpy(), *map(np.concatenate, (feature_ids, tags, counts))


def _spans_to_tags(words: Words, spans: Sequence[Spans]) -> np.ndarray:
    tags = np.zeros(len(words.hashes), bool)
    for first, stop, text_spans in zip(words.bounds, words.bounds[1:], spans):
        for start, end in text_spans:
            tags[first:stop] |= (words.starts[first:stop] < end) & (
                words.ends[first:stop] > start
            )
    return tags
