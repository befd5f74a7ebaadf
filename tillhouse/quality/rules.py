"""Validation rules for documents and purchase units. Every predicate is true or false, never null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import non_empty, is_one_of
from tillhouse.schemas import CURRENCIES, STATUSES


def missing_id(order_id: str | Column = "id") -> Column:
    """Return whether the order id is null or empty."""
    return ~non_empty(order_id)


def bad_status(status: str | Column = "status") -> Column:
    """Return whether the status is not in `STATUSES`."""
    return ~is_one_of(status, STATUSES)


def negative_amount() -> Column:
    """Return whether the unit's amount is negative after rounding to cents."""
    return F.coalesce(F.col("total_amount") < 0, F.lit(False))


def bad_currency() -> Column:
    """Return whether the unit's currency is not in `CURRENCIES`."""
    return ~is_one_of("currency", CURRENCIES)
