"""Look up saved order ids in the order service's response log."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import json_values as js
from tillhouse.operators.joins import balanced_join, fits_broadcast, repeat_rows
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.service.http import NOT_AVAILABLE, is_success
from tillhouse.session import USE_ALL_CORES, default_settings
from tillhouse.sources.scratch import checkpoint_to_scratch
from tillhouse.sources.tables import overwrite

log = logging.getLogger(__name__)

_UNITS_PATH = "$.purchase_units"
_FIRST_UNIT_PATH = f"{_UNITS_PATH}[0]"
_AMOUNT_PATH = f"{_FIRST_UNIT_PATH}.amount"


@dataclass(frozen=True)
class StoredLookup:
    """A persisted lookup result, with counts of listed ids and fetched orders."""

    orders: DataFrame
    ids_listed: int
    orders_fetched: int


def parse_fetched_orders(responses: DataFrame) -> DataFrame:
    """Flatten the latest successful response for each requested id (`saved_id`) into string columns.

    `fault` is `bad_body` or `bad_units` if the response is malformed, and null otherwise. There is no fallback to an
    older response, because its order state may be stale.
    """
    successes = responses.where(is_success()).select(
        "order_id", "fetched_at", "response_no", "body"
    )
    latest = get_latest_per_key(successes, ["order_id"], ["fetched_at", "response_no"])
    order = F.col("order")
    has_valid_unit = js.is_object(order, _FIRST_UNIT_PATH) & (
        js.is_absent(order, _AMOUNT_PATH) | js.is_object(order, _AMOUNT_PATH)
    )
    fault = F.when(order.isNull(), "bad_body").when(
        ~(js.is_absent(order, _UNITS_PATH) | has_valid_unit), "bad_units"
    )
    return js.with_json_object(latest, "order", F.col("body")).select(
        F.col("order_id").alias("saved_id"),
        js.get_string_at(order, "$.id").alias("order_id"),
        js.get_string_at(order, "$.status").alias("status"),
        js.get_string_at(order, f"{_AMOUNT_PATH}.currency_code").alias("currency"),
        js.get_string_at(order, f"{_AMOUNT_PATH}.value").alias("amount"),
        js.get_string_at(
            order, f"{_FIRST_UNIT_PATH}.description", if_absent=NOT_AVAILABLE
        ).alias("description"),
        js.get_string_at(order, "$.create_time").alias("created_at"),
        js.get_string_at(order, "$.update_time").alias("updated_at"),
        F.col("body").alias("raw"),
        fault.alias("fault"),
    )


def get_valid_orders(responses: DataFrame) -> DataFrame:
    """Return the rows from `parse_fetched_orders` that have no `fault`."""
    return parse_fetched_orders(responses).where(F.col("fault").isNull()).drop("fault")


def count_saved_ids(saved_orders: DataFrame) -> DataFrame:
    """Return one row per `saved_id` with its count in `copies`, so duplicate ids cannot skew downstream joins."""
    return saved_orders.groupBy(F.col("order_id").alias("saved_id")).agg(
        F.count("*").alias("copies")
    )


def look_up_orders(saved_orders: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one flattened order for each saved row with a valid response, dropping the other rows.

    Both sides are already partitioned by id, so a sort-merge join needs no extra shuffle. Without the hint, Spark would
    broadcast the parsed orders whenever their bodies compress well.
    """
    return repeat_rows(
        count_saved_ids(saved_orders).join(
            get_valid_orders(responses).hint("merge"), "saved_id"
        ),
        "copies",
    )


def lookup_misses(saved_orders: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one row for each saved row that `look_up_orders` drops, with the `reason` and number of `attempts`."""
    attempt_counts = responses.groupBy(F.col("order_id").alias("saved_id")).agg(
        F.count_distinct("response_no").alias("attempts")
    )
    fetched = parse_fetched_orders(responses).select(
        "saved_id", "fault", F.lit(True).alias("is_fetched")
    )
    reason = (
        F.when(F.col("attempts").isNull(), "no_response")
        .when(F.col("is_fetched").isNull(), "http_error")
        .otherwise(F.col("fault"))
    )
    joined = (
        count_saved_ids(saved_orders)
        .join(attempt_counts, "saved_id", "left")
        .join(fetched, "saved_id", "left")
    )
    misses = joined.select(
        "saved_id",
        reason.alias("reason"),
        F.coalesce("attempts", F.lit(0)).alias("attempts"),
        "copies",
    )
    return repeat_rows(misses.where(F.col("reason").isNotNull()), "copies")


def mark_fetched(saved_orders: DataFrame, responses: DataFrame) -> DataFrame:
    """Add an `is_fetched` flag for whether `look_up_orders` matches each saved row, and log the match count.

    If the fetched ids are too large to broadcast, the statuses and counts are computed from the ids alone.
    The full rows are then joined once, against only the listed ids with the less common status.
    """
    is_fetched = F.col("is_fetched")
    copies = F.col("copies")
    fetched_ids = checkpoint_to_scratch(
        get_valid_orders(responses).selectExpr(
            "saved_id AS order_id", "true AS is_fetched"
        )
    )
    if fits_broadcast(fetched_ids):
        flagged = _with_fetch_status(saved_orders, fetched_ids, otherwise=False)
        fetched_count, listed_count = flagged.agg(
            F.count_if(is_fetched), F.count("*")
        ).first()
    else:
        statuses = checkpoint_to_scratch(
            _get_fetch_status_per_id(saved_orders, fetched_ids)
        )
        fetched_count, listed_count, majority_status = statuses.agg(
            F.sum(F.when(is_fetched, copies)),
            F.sum(copies),
            F.count_if(is_fetched) > F.count_if(~is_fetched),
        ).first()
        flagged = _with_fetch_status(
            saved_orders,
            statuses.where(is_fetched != majority_status).drop("copies"),
            otherwise=majority_status,
        )
    log.info(
        "Lookup: fetched %d of %d listed ids", fetched_count or 0, listed_count or 0
    )
    return flagged


def _get_fetch_status_per_id(
    saved_orders: DataFrame, fetched_ids: DataFrame
) -> DataFrame:
    """Return one row per listed `order_id`, with its count in `copies` and an `is_fetched` flag."""
    order_id = F.col("order_id")
    is_listed = F.col("is_listed")
    ids = saved_orders.select(order_id, F.lit(True).alias("is_listed")).union(
        fetched_ids.select(order_id, F.lit(False))
    )
    statuses = ids.groupBy(order_id).agg(
        F.count_if(is_listed).alias("copies"),
        F.bool_or(~is_listed & order_id.isNotNull()).alias("is_fetched"),
    )
    return statuses.where(F.col("copies") > 0)


def _with_fetch_status(
    saved_orders: DataFrame, statuses: DataFrame, *, otherwise: bool
) -> DataFrame:
    """Join `is_fetched` from `statuses`, defaulting to `otherwise` for unmatched ids. Null ids always get false."""
    joined = balanced_join(
        saved_orders, statuses, ["order_id"], "left", left_id=saved_orders.columns
    )
    return joined.withColumn(
        "is_fetched",
        F.coalesce("is_fetched", F.col("order_id").isNotNull() & otherwise),
    )


def store_lookup(
    saved_orders: DataFrame, responses: DataFrame, location: str
) -> StoredLookup:
    """Overwrite the fetched orders table and report how many listed ids matched an order."""
    with default_settings(saved_orders.sparkSession, USE_ALL_CORES):
        orders = overwrite(look_up_orders(saved_orders, responses), location)
    lookup = StoredLookup(orders, saved_orders.count(), orders.count())
    log.info(
        "Lookup at %s: fetched %d of %d listed ids",
        location,
        lookup.orders_fetched,
        lookup.ids_listed,
    )
    return lookup
