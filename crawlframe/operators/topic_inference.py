"""Blockwise inference of document-topic mixtures, run in each task during LDA training and scoring."""

import numpy as np

TINY = 1e-100
SETTLED_CHANGE = 1e-3
MAX_UPDATES = 1_000_000

# A block's term weights are read twice per update, so they should fit in the CPU cache.
_CELLS_PER_BLOCK = 200_000
_MAX_PADDING = 2

# A topic can be pruned (frozen) once a document adds at most this fraction to its prior. The resulting error is
# roughly the square of the fraction.
_FADED_SHARE = 1e-6
_REVIVED_SHARE = 1e-5

# Moving to a block with fewer topics costs a few updates, so pruning only pays off for slowly converging documents.
_SLOW_UPDATES = 10
_NARROWING = 2.5
_LEAST_WIDTH = 3

# Clamp exponents low enough not to affect any sum, but well above the subnormal range, where multiplication is slow.
_LEAST_EXPONENT = -460.0


def infer(
    term_weights: np.ndarray,
    terms: np.ndarray,
    counts: np.ndarray,
    lengths: np.ndarray,
    prior: np.ndarray,
    start: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each document's converged posterior and its scaled term counts.

    A scaled count is the count divided by the term's likelihood under ``exp_digamma`` of the posterior.

    ``terms`` and ``counts`` hold the concatenated documents, which must be non-empty. Documents are grouped into
    blocks by length. Once half of a block has converged, the rest carry over to the next block, so stragglers never
    run alone. Most topics of a straggler become negligible long before it converges, so they are progressively
    pruned. If a pruned topic is regaining weight at the end, the document is inferred again with all topics.
    """
    state = _InferenceState(term_weights, terms, counts, lengths, prior, start)
    topic_counts = [len(prior)]
    while topic_counts[-1] // _NARROWING >= _LEAST_WIDTH:
        topic_counts.append(int(topic_counts[-1] // _NARROWING))
    pruned_docs = pending = state.settle(
        np.arange(len(lengths)), *[*topic_counts, 0][:2]
    )
    for num_topics, next_num_topics in zip(topic_counts[1:], [*topic_counts[2:], 0]):
        pending = state.settle(pending, num_topics, next_num_topics)
    retry_docs = state.restore_faded(pruned_docs)
    state.posteriors[retry_docs] = start
    state.settle(retry_docs, len(prior), 0)
    return state.posteriors, state.pulls


def dirichlet_expectation(concentrations: np.ndarray) -> np.ndarray:
    """Compute E[log(theta)] for theta ~ Dirichlet(row), for each row of ``concentrations``."""
    return _digamma(concentrations) - _digamma(
        concentrations.sum(axis=-1, keepdims=True)
    )


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(x))``, which equals ``exp(dirichlet_expectation(x))`` up to a per-row factor."""
    shifted, correction = _digamma_parts(x)
    shifted *= np.exp(
        np.maximum(correction, _LEAST_EXPONENT, out=correction), out=correction
    )
    return shifted


class _InferenceState:
    """Mutable inference state: ``posteriors``, scaled counts (``pulls``) and term likelihoods under pruned topics."""

    def __init__(
        self,
        term_weights: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
        lengths: np.ndarray,
        prior: np.ndarray,
        start: np.ndarray,
    ):
        self._weights = term_weights
        self._terms = terms
        self._counts = counts
        self._prior = prior
        self._lengths = lengths
        self._firsts = np.cumsum(lengths) - lengths
        self.posteriors = np.tile(start, (len(lengths), 1))
        self.pulls = np.empty(len(terms))
        self._floors, self._is_faded = np.full(len(terms), TINY), np.zeros(
            self.posteriors.shape, bool
        )

    def settle(
        self, documents: np.ndarray, num_topics: int, next_num_topics: int
    ) -> np.ndarray:
        """Update each document's ``num_topics`` active topics until it converges or can be pruned.

        Returns the documents that were pruned to ``next_num_topics`` topics and need further updates.
        """
        pending = self._longest_first(documents)
        pruned_docs = [documents[:0]]
        tolerance = SETTLED_CHANGE * len(self._prior)
        while len(pending):
            block, positions, is_term = self._block(pending, num_topics)
            if num_topics == len(self._prior):
                posterior_index = block
                prior = np.tile(self._prior, (len(block), 1))
                base_likelihoods = TINY
                weights = self._weights.take(self._terms[positions], axis=0)
            else:
                active_topics = np.nonzero(~self._is_faded[block])[1].reshape(
                    -1, num_topics
                )
                posterior_index = (block[:, None], active_topics)
                prior = self._prior[active_topics]
                base_likelihoods = self._floors[positions]
                weights = self._weights.take(
                    self._terms[positions][:, None] * len(self._prior)
                    + active_topics[:, :, None]
                ).mT
            posterior = self.posteriors[posterior_index]
            counts = self._counts[positions] * is_term
            mixture, scaled_counts, is_active, can_prune = (
                _iterate_until_half_converged(
                    weights,
                    counts,
                    base_likelihoods,
                    prior,
                    posterior,
                    tolerance,
                    next_num_topics,
                )
            )
            self.posteriors[posterior_index], self.pulls[positions[is_term]] = (
                posterior,
                scaled_counts[is_term],
            )
            if can_prune.any():
                prune_mask = np.zeros(posterior.shape, bool)
                np.put_along_axis(
                    prune_mask,
                    np.argsort(posterior / prior)[:, :-next_num_topics],
                    can_prune[:, None],
                    axis=1,
                )
                self._is_faded[posterior_index] = prune_mask
                self._floors[positions[is_term]] += (
                    weights @ (mixture * prune_mask)[:, :, None]
                )[:, :, 0][is_term]
                pruned_docs.append(block[can_prune])
            unconverged = block[is_active & ~can_prune]
            pending = pending[len(block) - len(unconverged) :]
            pending[: len(unconverged)] = unconverged
        return np.concatenate(pruned_docs)

    def restore_faded(self, documents: np.ndarray) -> np.ndarray:
        """Update the pruned topics of converged documents and return the documents in which one regained weight."""
        pending = self._longest_first(documents)
        retry_docs = [documents[:0]]
        while len(pending):
            block, positions, is_term = self._block(pending, len(self._prior))
            weighted_sums = (self.pulls[positions] * is_term)[
                :, None
            ] @ self._weights.take(self._terms[positions], axis=0)
            expected_counts = (
                exp_digamma(self.posteriors[block])
                * weighted_sums[:, 0]
                * self._is_faded[block]
            )
            self.posteriors[block] = np.where(
                self._is_faded[block],
                self._prior + expected_counts,
                self.posteriors[block],
            )
            retry_docs.append(
                block[(expected_counts > _REVIVED_SHARE * self._prior).any(axis=1)]
            )
            pending = pending[len(block) :]
        return np.concatenate(retry_docs)

    def _longest_first(self, documents: np.ndarray) -> np.ndarray:
        return documents[np.argsort(-self._lengths[documents], kind="stable")]

    def _block(
        self, pending: np.ndarray, num_topics: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the next block of pending documents, the positions of their terms, and a mask excluding padding."""
        columns = np.arange(self._lengths[pending[0]])
        block = pending[: max(_CELLS_PER_BLOCK // (len(columns) * num_topics), 1)]
        block = block[
            : np.count_nonzero(_MAX_PADDING * self._lengths[block] >= len(columns))
        ]
        is_term = columns < self._lengths[block, None]
        return block, self._firsts[block, None] + columns * is_term, is_term


def _iterate_until_half_converged(
    weights: np.ndarray,
    counts: np.ndarray,
    base_likelihoods: np.ndarray | float,
    prior: np.ndarray,
    posterior: np.ndarray,
    tolerance: float,
    next_num_topics: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Update ``posterior`` in place until at least half of its rows have converged or can be pruned.

    Returns the mixture, the scaled counts, a mask of unconverged rows, and a mask of the unconverged rows that can
    be pruned to ``next_num_topics`` topics.
    """
    is_active = np.ones(len(counts), bool)
    can_prune = np.zeros(len(counts), bool)
    ones = np.ones(prior.shape[1])
    for iteration in range(1, MAX_UPDATES + 1):
        mixture = exp_digamma(posterior)
        scaled_counts = (weights @ mixture[:, :, None])[:, :, 0]
        scaled_counts += base_likelihoods
        np.divide(counts, scaled_counts, out=scaled_counts)
        if 2 * np.count_nonzero(is_active > can_prune) <= len(is_active):
            return mixture, scaled_counts, is_active, can_prune & is_active
        updated = prior + mixture * (scaled_counts[:, None, :] @ weights)[:, 0]
        change = np.abs(updated - posterior) @ ones
        np.copyto(posterior, updated, where=is_active[:, None])
        is_active &= change > tolerance
        if next_num_topics and iteration >= _SLOW_UPDATES:
            can_prune = (
                posterior > prior * (1 + _FADED_SHARE)
            ) @ ones <= next_num_topics
    raise ArithmeticError(
        f"a document's mixture has not settled after {MAX_UPDATES:,} updates"
    )


def _digamma(x: np.ndarray) -> np.ndarray:
    shifted, correction = _digamma_parts(x)
    return np.log(shifted) + correction


def _digamma_parts(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decompose digamma into ``log(shifted) + correction``, accurate to 1e-11.

    Evaluates the asymptotic series at ``x + 6`` and subtracts the six recurrence terms, combined in pairs.
    """
    shifted = x + 5.5
    inverse_square = 1 / (shifted * shifted)
    correction = inverse_square * (-1414477 / 67092480)
    for coefficient in (511 / 67584, -127 / 30720, 31 / 8064, -7 / 960, 1 / 24):
        correction += coefficient
        correction *= inverse_square
    product = x * (x + 5)
    correction -= (
        (x + 2.5)
        * ((6 * product + 40) * product + 48)
        / (((product + 10) * product + 24) * product)
    )
    return shifted, correction
