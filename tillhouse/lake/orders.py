"""Order-level views of the documents, deduplicated to one row with each order's latest state."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import parse_amount, sum_amounts
from tillhouse.functions.text import non_empty
from tillhouse.functions.times import parse_time
from tillhouse.operators.latest import get_latest_per_key

# Documents are ordered by update time; arrival order is only a tiebreaker.
RECENCY_COLUMNS = ("updated_at", "doc_no")


def _unit_field_values(field: str) -> Column:
    return F.col(f"purchase_units.{field}")


def _first_unit_field(field: str) -> Column:
    return F.get(_unit_field_values(field), 0)


_ATTRIBUTE_EXPRESSIONS: dict[str, Callable[[], Column]] = {
    "status": lambda: F.col("status"),
    "created_at": lambda: parse_time(F.col("create_time")),
    "ingested_at": lambda: F.col("ingested_at"),
    "payer_id": lambda: F.col("payer.payer_id"),
    "payer_email": lambda: F.col("payer.email_address"),
    "country_code": lambda: F.col("payer.address.country_code"),
    "amount": lambda: sum_amounts(_unit_field_values("amount.value")),
    "first_amount": lambda: parse_amount(_first_unit_field("amount.value")),
    "currency": lambda: _first_unit_field("amount.currency_code"),
    "payment_method": lambda: _first_unit_field("payment_method"),
    "category": lambda: _first_unit_field("category"),
    "unit_count": lambda: F.array_size(_unit_field_values("amount.value")),
    "products": lambda: F.array_distinct(
        F.filter(_unit_field_values("description"), non_empty)
    ),
}


def extract_order_states(documents: DataFrame, *attributes: str) -> DataFrame:
    """Return one row per document with `order_id`, `updated_at`, `doc_no` and the requested order-level attributes.

    `amount` sums the units' valid amounts as `WIDE_MONEY`, and is null if there are none. `first_amount`, `currency`,
    `payment_method` and `category` come from the first purchase unit. `products` lists the distinct descriptions.
    """
    return documents.select(
        F.col("id").alias("order_id"),
        parse_time(F.col("update_time")).alias("updated_at"),
        "doc_no",
        *[_ATTRIBUTE_EXPRESSIONS[name]().alias(name) for name in attributes],
    )


def current_orders(
    documents: DataFrame, *attributes: str, **aggregates: Column
) -> DataFrame:
    """Return the latest state for each non-empty order id, with `aggregates` computed over all its states.

    Only the requested attributes (see `extract_order_states`) are read and shuffled.
    """
    states = extract_order_states(documents.where(non_empty("id")), *attributes)
    return get_latest_per_key(states, ["order_id"], RECENCY_COLUMNS, **aggregates)


def supersedes(other: Column) -> Column:
    """Return true if a row from `extract_order_states` is newer than the state struct `other`, or `other` is null."""
    return other.isNull() | (
        F.struct(*RECENCY_COLUMNS)
        > F.struct(*[other[name].alias(name) for name in RECENCY_COLUMNS])
    )
