"""Null-safe string predicates and normalization helpers shared across jobs."""

from collections.abc import Mapping, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_empty(text: str | Column) -> Column:
    """Return true if the text is neither null nor empty. Never null, so it is safe to negate."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNotNull() & (text != "")


def is_one_of(text: str | Column, allowed: Sequence[str]) -> Column:
    """Return true if the text exactly matches an allowed value. Never null, so it is safe to negate."""
    text = F.col(text) if isinstance(text, str) else text
    return text.isNotNull() & text.isin(*allowed)


def ends_with_any(text: str | Column, suffixes: Sequence[str]) -> Column:
    """Return true if the text ends with any of the suffixes."""
    return F.array_contains(
        F.array(*(F.endswith(text, F.lit(suffix)) for suffix in suffixes)), True
    )


def folded(text: str | Column) -> Column:
    """Trim surrounding spaces and lowercase ASCII letters, leaving other characters unchanged."""
    return F.translate(F.trim(text), ascii_uppercase, ascii_lowercase)


def join_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, in the given order; empty if none match."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
