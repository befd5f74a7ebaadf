"""Exact money arithmetic with two decimal places, rounding half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.schemas import MONEY, WIDE_MONEY

_MANTISSA_PATTERN = r"(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)"
_ZERO_MANTISSA_PATTERN = r"(?:0++(?:\.0*+)?|\.0++)"
# Limit exponents to four digits because casting 1e-99999999 would stall the task for minutes.
_NUMBER_PATTERN = rf"\A *[+-]?{_MANTISSA_PATTERN}(?:[eE][+-]?0*[0-9]{{1,4}})? *\z"
_ZERO_OR_UNDERFLOW_PATTERN = rf"\A *[+-]?(?:{_ZERO_MANTISSA_PATTERN}[eE][+-]?[0-9]++|{_MANTISSA_PATTERN}[eE]-0*+[0-9]{{5,}}) *\z"


def zero_amount() -> Column:
    """Return a zero literal of type `MONEY`."""
    return F.lit(0).cast(MONEY)


def parse_amount(text: Column) -> Column:
    """Parse a decimal string as `MONEY`; return null for anything else, such as `NaN`, `12,50` or `$18.00`.

    A sign, an exponent and surrounding spaces are allowed.
    """
    return F.coalesce(
        F.when(text.rlike(_NUMBER_PATTERN), text.try_cast(MONEY)),
        F.when(text.rlike(_ZERO_OR_UNDERFLOW_PATTERN), zero_amount()),
    )


def parse_amounts(raw_amounts: Column) -> Column:
    """Parse an array of strings as `MONEY`, dropping invalid entries."""
    return F.array_compact(F.transform(raw_amounts, parse_amount))


def sum_amounts(raw_amounts: Column) -> Column:
    """Sum the valid amounts in a string array (see `parse_amounts`) as `WIDE_MONEY`; null if there are none."""
    return F.aggregate(
        parse_amounts(raw_amounts),
        F.lit(None).cast(WIDE_MONEY),
        lambda total, amount: F.coalesce(total + amount, amount).cast(WIDE_MONEY),
    )


def wide_sum(amount: str | Column, where: Column | None = None) -> Column:
    """Sum `amount` over the rows matching `where` as `WIDE_MONEY`; 0 if there are none."""
    amount = F.col(amount) if isinstance(amount, str) else amount
    filtered_amount = amount if where is None else F.when(where, amount)
    return F.coalesce(F.sum(filtered_amount), zero_amount()).cast(WIDE_MONEY)


def money_sum(amount: str | Column, where: Column | None = None) -> Column:
    """Return `wide_sum` cast to `MONEY`, for final results that must fit the narrower type."""
    return wide_sum(amount, where).cast(MONEY)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient rounded to two decimal places, or null if the denominator is 0.

    Integer division rounds only once. `round(a / b, 2)` and `round(avg(a), 2)` round twice, which is off by
    one cent whenever a large group's mean falls just below a half cent.
    """
    dividend = numerator.cast("decimal(30,2)")
    divisor = denominator.cast("decimal(30,2)")
    hundredths = F.call_function(
        "div", F.abs(dividend) * 200 + F.abs(divisor), F.abs(divisor) * 2
    )
    sign = F.when((dividend < 0) != (divisor < 0), -1).otherwise(1)
    return F.when(
        divisor != 0, ((sign * hundredths).cast("decimal(20,0)") / 100).cast(MONEY)
    )


def percentage(part: Column, total: Column) -> Column:
    """Return `part` as a percentage of `total`, rounded to two decimal places; null if `total` is 0."""
    return ratio(part * 100, total)
