"""Helpers that prevent repeated evaluation of expensive column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap `expr` for `withColumn` so that it is evaluated once per row, regardless of downstream filters.

    Predicate pushdown inlines a column's expression into every filter on it, but a generator acts as a barrier.
    """
    return F.explode(F.array(expr))


def bind_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once even if `func` references it for each element of an array."""
    return F.transform(F.array(expr), lambda value: func(value))[0]
