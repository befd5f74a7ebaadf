"""Order sequence and status change analytics for fraud review, funnels and audits.

A single reseller can account for a large share of all orders, so sequences use `Timeline` to handle the skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import non_empty
from tillhouse.functions.times import add_seconds, seconds_between, utc_date
from tillhouse.lake.history import compute_status_periods
from tillhouse.lake.orders import current_orders
from tillhouse.operators.ranks import lower_median, compute_value_positions
from tillhouse.operators.sampling import stratified_sample
from tillhouse.operators.timeline import Timeline, before
from tillhouse.schemas import CANCELLED, COMPLETED, CREATED, MONEY

SECONDS_PER_HOUR = 3600
VELOCITY_WINDOWS = {"orders_1h": SECONDS_PER_HOUR, "orders_24h": 24 * SECONDS_PER_HOUR}


def payer_orders(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return current orders that have a payer and a creation time, with those columns, the id and `extra_cols`."""
    orders = current_orders(documents, "payer_id", "created_at", *extra_cols)
    valid_orders = orders.where(non_empty("payer_id") & F.col("created_at").isNotNull())
    return valid_orders.select("order_id", "payer_id", "created_at", *extra_cols)


def double_charge_candidates(
    documents: DataFrame, within_seconds: int = 600
) -> DataFrame:
    """Find completed orders that follow one with the same payer, currency and amount within `within_seconds`."""
    charges = payer_orders(documents, "status", "currency", "amount").where(
        (F.col("status") == COMPLETED) & non_empty("currency") & (F.col("amount") > 0)
    )
    timeline = Timeline.of(
        charges.drop("status"),
        ["payer_id", "currency", "amount"],
        ["created_at", "order_id"],
    )
    with_previous = timeline.scan(previous=timeline.previous()).rows
    return with_previous.where(
        F.col("created_at") <= add_seconds("previous.created_at", within_seconds)
    ).select(
        "order_id",
        F.col("previous.order_id").alias("previous_order_id"),
        "payer_id",
        "currency",
        F.col("amount").cast(MONEY),
        seconds_between("previous.created_at", "created_at").alias("gap_seconds"),
    )


def payer_velocity(documents: DataFrame) -> DataFrame:
    """Count the payer's orders in the 1-hour and 24-hour windows ending at each order's creation time, inclusive.

    Each order emits a +1 event at creation and a -1 event when it leaves each window, so a running sum gives
    the counts without a self-join. A separate probe event per order reads the counts, and sorts after all
    updates with the same timestamp.
    """

    def build_event(
        offset_seconds: int, deltas: dict[str, int], *, is_probe: bool = False
    ) -> Column:
        return F.struct(
            add_seconds("created_at", offset_seconds).alias("at"),
            F.lit(is_probe).alias("reads"),
            *[
                F.lit(deltas.get(metric, 0)).alias(f"{metric}_step")
                for metric in VELOCITY_WINDOWS
            ],
        )

    order_events = F.array(
        build_event(0, dict.fromkeys(VELOCITY_WINDOWS, 1)),
        build_event(0, {}, is_probe=True),
        *[
            build_event(window_seconds, {metric: -1})
            for metric, window_seconds in VELOCITY_WINDOWS.items()
        ],
    )
    events = payer_orders(documents).select(
        "order_id", "payer_id", F.inline(order_events)
    )
    timeline = Timeline.of(events, ["payer_id"], ["at", "reads", "order_id"])
    counts = timeline.scan(
        **{
            metric: before("sum", F.col(f"{metric}_step"))
            for metric in VELOCITY_WINDOWS
        }
    ).rows
    return counts.where("reads").select(
        "order_id", "payer_id", F.col("at").alias("created_at"), *VELOCITY_WINDOWS
    )


def checkout_recovery(
    documents: DataFrame, within_seconds: int = 168 * SECONDS_PER_HOUR
) -> DataFrame:
    """Link each unpaid or cancelled order to the payer's next completed order within `within_seconds`, if any."""
    orders = payer_orders(documents, "status").where(
        F.col("status").isin(CREATED, CANCELLED, COMPLETED)
    )
    # Completed orders sort first on timestamp ties, so those that follow an abandoned order are strictly later.
    flagged_orders = orders.withColumn("is_abandoned", F.col("status") != COMPLETED)
    timeline = Timeline.of(
        flagged_orders, ["payer_id"], ["created_at", "is_abandoned", "order_id"]
    )
    with_next_paid = timeline.scan(
        paid=timeline.next(where=~F.col("is_abandoned"))
    ).rows
    is_recovered = F.col("paid.created_at") <= add_seconds("created_at", within_seconds)
    return with_next_paid.where("is_abandoned").select(
        "order_id",
        "payer_id",
        "status",
        F.when(is_recovered, F.col("paid.order_id")).alias("recovered_by"),
        F.when(is_recovered, seconds_between("created_at", "paid.created_at")).alias(
            "wait_seconds"
        ),
    )


def status_transitions(documents: DataFrame) -> DataFrame:
    """Return the count, exact median duration and maximum duration of each status transition."""
    transitions = (
        compute_status_periods(documents)
        .where(F.col("valid_to").isNotNull())
        .select(
            F.col("status").alias("from_status"),
            F.col("successor.status").alias("to_status"),
            seconds_between("valid_from", "valid_to").alias("seconds"),
        )
    )
    group_keys = ["from_status", "to_status"]
    return (
        compute_value_positions(transitions, group_keys, "seconds")
        .groupBy(*group_keys)
        .agg(
            F.sum("rows_equal").alias("transitions"),
            lower_median("seconds").alias("median_seconds"),
            F.max("seconds").alias("max_seconds"),
        )
    )


def daily_status_balances(documents: DataFrame) -> DataFrame:
    """Return entries, exits and the end-of-day order count for each status and UTC day with a change."""
    events = (
        compute_status_periods(documents)
        .unpivot("status", ["valid_from", "valid_to"], "end", "at")
        .dropna(subset="at")
    )
    daily_counts = events.groupBy("status", utc_date("at").alias("status_date")).agg(
        F.count_if(F.col("end") == "valid_from").alias("entered"),
        F.count_if(F.col("end") == "valid_to").alias("exited"),
    )
    running_window = Window.partitionBy("status").orderBy("status_date")
    return daily_counts.withColumn(
        "closing_orders", F.sum(F.col("entered") - F.col("exited")).over(running_window)
    )


def sample_orders_for_audit(
    documents: DataFrame, one_in: int = 100, seed: int = 42
) -> DataFrame:
    """Return a reproducible stratified sample of current orders covering every status and currency pair."""
    orders = current_orders(documents, "status", "currency").select(
        "order_id", "status", "currency"
    )
    return stratified_sample(orders, ["status", "currency"], "order_id", one_in, seed)
