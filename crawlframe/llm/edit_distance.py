"""Banded bit-parallel edit distance (Myers, 1999; Hyyrö, 2003) as a column expression."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    get,
    getbit,
    least,
    length,
    lit,
    reverse,
    sequence,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from crawlframe.functions.expressions import bind

MAX_EDITS = 30


def is_within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the Levenshtein distance between two strings, in code points, is at most ``max_edits``."""
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(f"the band holds limits from 0 to {MAX_EDITS}")
    trimmed = bind(
        bind(array(left, right), _strip_prefix_and_reverse), _strip_prefix_and_reverse
    )
    # Prepend a sentinel, since an empty string would split into one element. A shared prefix preserves the distance.
    char_arrays = transform(trimmed, lambda text: split(concat(lit("^"), text), ""))
    is_within_limit = (
        bind(char_arrays, lambda pair: _banded_distance(pair[0], pair[1], max_edits))
        <= max_edits
    )
    return when(
        F.abs(length(left) - length(right)) <= max_edits, is_within_limit
    ).otherwise(False)


def _strip_prefix_and_reverse(pair: Column) -> Column:
    """Strip the common prefix of two strings, found by binary search, and reverse both remainders."""

    def find_prefix_length(min_length: Column) -> Column:
        def extend_prefix(matched: Column, step: Column) -> Column:
            is_equal = substring(pair[0], matched + 1, step) == substring(
                pair[1], matched + 1, step
            )
            return when(
                (step <= min_length - matched) & is_equal, matched + step
            ).otherwise(matched)

        return aggregate(
            lit([1 << bit for bit in range(30, -1, -1)]), lit(0), extend_prefix
        )

    prefix_length = bind(least(length(pair[0]), length(pair[1])), find_prefix_length)
    return bind(
        prefix_length,
        lambda offset: transform(pair, lambda text: reverse(substr(text, offset + 1))),
    )


def _banded_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return the edit distance of two character arrays if it is at most ``max_edits``, otherwise a larger value.

    The DP matrix has ``left`` as rows and ``right`` as columns, with one bit for each of its ``2 * max_edits + 1``
    central diagonals. The state fields ``rises`` and ``falls`` are the positive and negative vertical delta vectors
    (VP and VN), and ``distance`` tracks the diagonal that ends in the last cell. It never decreases, so the remaining
    steps are skipped once it exceeds ``max_edits``.
    """
    band_mask = (1 << (2 * max_edits + 1)) - 1
    padding_mask = (1 << max_edits) - 1
    length_diff = size(left) - size(right)

    def make_state(vp: Column, vn: Column, distance: Column) -> Column:
        vectors = vp.cast("bigint").alias("rises"), vn.cast("bigint").alias("falls")
        return struct(*vectors, distance.alias("distance"))

    def bitwise_nor(a: Column, b: Column) -> Column:
        return a.bitwiseOR(b).bitwiseXOR(band_mask)

    def advance(state: Column, col_idx: Column) -> Column:
        match_bits = [
            when(
                get(left, col_idx + bit - max_edits) == right[col_idx], 1 << bit
            ).otherwise(0)
            for bit in range(2 * max_edits + 1)
        ]

        def compute_diagonal_zeros(match_mask: Column) -> Column:
            carried = (match_mask.bitwiseAND(state.rises) + state.rises).bitwiseXOR(
                state.rises
            )
            return (
                carried.bitwiseOR(match_mask)
                .bitwiseOR(state.falls)
                .bitwiseAND(band_mask)
            )

        def compute_next_state(d0: Column) -> Column:
            hp = state.falls.bitwiseOR(bitwise_nor(d0, state.rises))
            d0_shifted = shiftright(d0, 1)
            return make_state(
                d0.bitwiseAND(state.rises).bitwiseOR(bitwise_nor(d0_shifted, hp)),
                d0_shifted.bitwiseAND(hp),
                state.distance + 1 - getbit(d0, length_diff + max_edits),
            )

        next_state = bind(
            bind(sum(match_bits[1:], match_bits[0]), compute_diagonal_zeros),
            compute_next_state,
        )
        return when(state.distance > max_edits, state).otherwise(next_state)

    initial_state = make_state(
        lit(band_mask ^ padding_mask), lit(padding_mask), F.abs(length_diff)
    )
    return aggregate(
        sequence(lit(0), size(right) - 1),
        initial_state,
        advance,
        lambda state: state.distance,
    )
