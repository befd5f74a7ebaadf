"""Build slowly changing dimension (SCD Type 2) validity periods from a sequence of observations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.timeline import Timeline, before, overall


def collapse_into_periods(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreak_col: str,
    tracked_cols: Sequence[str],
) -> DataFrame:
    """Collapse each key's consecutive rows with equal `tracked_cols` into periods, using null-safe equality.

    Returns the keys and tracked columns, plus `period_no` (1-based), `valid_from`, `valid_to` (the start of the
    next period), `observations` (the period's row count) and `successor` (the next period's tracked values).
    `valid_to` and `successor` are null for a key's last period.
    """
    states = df.select(
        *keys, time_col, tiebreak_col, F.struct(*tracked_cols).alias("state")
    )
    timeline = Timeline.of(states, keys, (time_col, tiebreak_col))
    period_starts = timeline.scan(
        previous=timeline.previous("state"),
        position=before("sum", F.lit(1)),
        length=overall("sum", F.lit(1)),
    ).where(~F.col("state").eqNullSafe(F.col("previous.state")))
    periods = period_starts.scan(
        earlier_periods=before("sum", F.lit(1)),
        following=period_starts.next("position", "state"),
    )
    return periods.rows.select(
        *keys,
        (F.col("earlier_periods") + 1).cast("int").alias("period_no"),
        "state.*",
        F.col(time_col).alias("valid_from"),
        F.col("following")[time_col].alias("valid_to"),
        (F.coalesce("following.position", "length") - F.col("position")).alias(
            "observations"
        ),
        F.col("following.state").alias("successor"),
    )
