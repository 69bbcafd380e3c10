"""General column helpers."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    explode,
    lit,
    rint,
    transform,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if a lambda references it for every element."""
    return transform(array(value), lambda x: func(x))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap a top-level column so that downstream filters reference it instead of recomputing it."""
    return explode(array(value))


def sum_or_zero(value: Column | str) -> Column:
    """Sum a group's non-null values, returning 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def desc_rounded(score_col: str, decimals: int) -> Column:
    """Return a descending sort expression in which scores tie if equal when rounded to ``decimals`` places."""
    return rint(col(score_col) * 10.0**decimals).desc()


def array_argmax(values: Column) -> Column:
    """Return the zero-based index of an array's largest element, taking the first on ties."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def change_state(count_before: Column, count_after: Column) -> Column:
    """Label an item ``new``, ``gone`` or ``retained`` based on its counts in two crawls."""
    return (
        when(count_before == 0, "new")
        .when(count_after == 0, "gone")
        .otherwise("retained")
    )
