"""Exact ranks and order statistics for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.timeline import Timeline, before, overall


def compute_value_positions(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Build a cumulative histogram for exact quantiles, with one row per group and distinct value.

    `rows_below` counts the group's rows with a smaller value, `rows_equal` counts those with this value, and
    `group_size` is the group's total row count.
    """
    histogram = df.groupBy(*keys, value_col).agg(F.count("*").alias("rows_equal"))
    timeline = Timeline.of(histogram, keys, (value_col,), likely_small=True)
    frequency = F.col("rows_equal")
    return timeline.scan(
        rows_below=before("sum", frequency), group_size=overall("sum", frequency)
    ).rows


def lower_median(value_col: str) -> Column:
    """Aggregate `compute_value_positions` output to the median, taking the lower middle value for an even count."""
    reaches_median = (F.col("rows_below") + F.col("rows_equal")) * 2 >= F.col(
        "group_size"
    )
    return F.min(F.when(reaches_median, F.col(value_col)))


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, tiebreak_col: str
) -> DataFrame:
    """Add each row's descending `rank` in its group (as in SQL RANK) and `group_total`, the group's sum of `value_col`.

    `tiebreak_col` must be unique within a group. It distributes tied rows across tasks; they still share a rank.
    """
    negated = df.withColumn("_negated", -F.col(value_col))
    timeline = Timeline.of(negated, keys, ("_negated", tiebreak_col), likely_small=True)
    with_offsets = timeline.scan(
        _ahead=before("sum", F.lit(1)),
        _nearest=before("min", F.col(value_col)),
        group_total=overall("sum", F.col(value_col)),
    )
    tie_start_offset = F.when(
        ~F.col(value_col).eqNullSafe(F.col("_nearest")), F.col("_ahead")
    )
    ranked = with_offsets.scan(_tie_opened=before("max", tie_start_offset)).rows
    return ranked.select(
        *df.columns,
        (F.coalesce(tie_start_offset, "_tie_opened") + 1).alias("rank"),
        "group_total"
    )
