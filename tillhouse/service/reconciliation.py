"""Reconcile order service responses against the lake and the saved receipts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import parse_amount
from tillhouse.lake.orders import current_orders
from tillhouse.operators.joins import balanced_join
from tillhouse.service.lookup import count_saved_ids, get_valid_orders
from tillhouse.sources.scratch import checkpoint_to_scratch

_RECEIPT_AMOUNT_PATTERN = r"\A\$([^ ]+) ([^ ]+)\z"


def reconcile_with_lake(
    saved_orders: DataFrame, responses: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return one row per fetched order with its `outcome`: not_in_lake, amount_differs, status_differs or match.

    Only the first purchase unit is compared, because the service reports only that unit.
    """
    api_orders = _select_api_orders(responses).join(
        count_saved_ids(saved_orders).toDF("order_id", "copies"), "order_id"
    )
    lake_orders = current_orders(
        documents, "status", "first_amount", "currency"
    ).withColumnsRenamed(
        {
            "status": "lake_status",
            "first_amount": "lake_amount",
            "currency": "lake_currency",
        }
    )

    def has_mismatch(field: str) -> Column:
        return ~F.col(f"api_{field}").eqNullSafe(F.col(f"lake_{field}"))

    outcome = (
        F.when(F.col("doc_no").isNull(), "not_in_lake")
        .when(has_mismatch("amount") | has_mismatch("currency"), "amount_differs")
        .when(has_mismatch("status"), "status_differs")
        .otherwise("match")
    )
    compared_columns = [
        f"{source}_{field}"
        for field in ("status", "amount", "currency")
        for source in ("api", "lake")
    ]
    return api_orders.join(lake_orders, "order_id", "left").select(
        "order_id", outcome.alias("outcome"), *compared_columns
    )


def reconcile_with_receipts(saved_orders: DataFrame, responses: DataFrame) -> DataFrame:
    """Return receipt amounts that fail to reconcile with the API: unreadable, currency_differs or amount_differs."""
    receipts = saved_orders.select(
        "order_id", F.col("amount").alias("saved_text")
    ).distinct()
    api_orders = checkpoint_to_scratch(_select_api_orders(responses).drop("api_status"))
    saved_amount = F.col("saved_amount")
    api_amount = F.col("api_amount")
    problem = (
        F.when(saved_amount.isNull() | api_amount.isNull(), "unreadable")
        .when(
            ~F.col("saved_currency").eqNullSafe(F.col("api_currency")),
            "currency_differs",
        )
        .when(saved_amount != api_amount, "amount_differs")
    )
    amount_text, currency = (
        F.regexp_extract("saved_text", _RECEIPT_AMOUNT_PATTERN, group)
        for group in (1, 2)
    )
    return (
        balanced_join(receipts, api_orders, ["order_id"], left_id=["saved_text"])
        .withColumn("saved_amount", parse_amount(amount_text))
        .withColumn("saved_currency", F.when(saved_amount.isNotNull(), currency))
        .withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select(
            "order_id",
            "saved_text",
            "problem",
            "saved_amount",
            "saved_currency",
            "api_amount",
            "api_currency",
        )
    )


def _select_api_orders(responses: DataFrame) -> DataFrame:
    return get_valid_orders(responses).select(
        F.col("saved_id").alias("order_id"),
        F.col("status").alias("api_status"),
        parse_amount(F.col("amount")).alias("api_amount"),
        F.col("currency").alias("api_currency"),
    )
