"""Bronze-to-Silver reconciliation of documents, purchase units and revenue, plus late-arrival metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.evaluation import evaluate_once
from tillhouse.functions.money import money_sum, parse_amounts, percentage
from tillhouse.functions.times import parse_time, utc_date, utc_month
from tillhouse.lake.orders import RECENCY_COLUMNS, extract_order_states
from tillhouse.lake.silver import (
    is_valid_silver_row,
    is_unit,
    is_first_document_row,
    purchase_units,
)
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.quality import rules
from tillhouse.schemas import COMPLETED


def layer_row_counts(documents: DataFrame) -> DataFrame:
    """Count the documents and units received in each upload batch, and the units dropped for each reason."""
    has_id = F.col("order_id").isNotNull()
    return (
        purchase_units(documents, keep_unitless=True)
        .groupBy("batch_id")
        .agg(
            F.count_if(is_first_document_row()).alias("documents"),
            F.count_if(~is_unit()).alias("documents_without_units"),
            F.count_if(is_unit()).alias("units"),
            F.count_if(is_unit() & ~has_id).alias("dropped_null_id"),
            F.count_if(is_unit() & has_id & F.col("total_amount").isNull()).alias(
                "dropped_bad_amount"
            ),
            F.count_if(is_valid_silver_row()).alias("silver_rows"),
        )
    )


def violations_per_upload_day(documents: DataFrame) -> DataFrame:
    """Count the rule violations in a batch or stream of documents, per UTC ingestion date."""
    return (
        purchase_units(documents, keep_unitless=True)
        .groupBy(utc_date("ingested_at").alias("ingest_date"))
        .agg(
            F.count_if(is_first_document_row()).alias("documents"),
            F.count_if(is_first_document_row() & rules.missing_id()).alias(
                "missing_ids"
            ),
            F.count_if(is_first_document_row() & rules.bad_status()).alias(
                "invalid_statuses"
            ),
            F.count_if(is_valid_silver_row()).alias("silver_rows"),
            F.count_if(is_valid_silver_row() & rules.negative_amount()).alias(
                "negative_amounts"
            ),
            F.count_if(is_valid_silver_row() & rules.bad_currency()).alias(
                "invalid_currencies"
            ),
        )
    )


def repeated_order_ids(documents: DataFrame) -> DataFrame:
    """Return the order ids that have multiple Silver rows.

    More rows than `documents` indicates multiple units, more documents than `versions` indicates resends, and
    multiple versions indicate that the order was updated.
    """
    silver_row_count = F.array_size(parse_amounts(F.col("purchase_units.amount.value")))
    versions = (
        documents.where(F.col("id").isNotNull())
        .withColumn("silver_rows", evaluate_once(silver_row_count))
        .where(F.col("silver_rows") > 0)
        .groupBy(F.col("id").alias("order_id"), "status", "update_time")
        .agg(F.sum("silver_rows").alias("silver_rows"), F.count("*").alias("documents"))
    )
    orders = versions.groupBy("order_id").agg(
        F.sum("silver_rows").alias("silver_rows"),
        (F.sum("silver_rows") - 1).alias("extra_rows"),
        F.sum("documents").alias("documents"),
        F.count("*").alias("versions"),
    )
    return orders.where(F.col("extra_rows") > 0)


def order_id_collisions(documents: DataFrame) -> DataFrame:
    """Return the order ids shared by different orders. Tables keyed by order id keep only one of those orders.

    All documents of an order have the same creation timestamp, so each distinct timestamp is a separate order.
    """
    states = extract_order_states(documents.where(~rules.missing_id()), "created_at")
    id_stats = states.groupBy("order_id").agg(
        F.count_distinct("created_at").alias("orders"),
        F.count("*").alias("documents"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    return id_stats.where(F.col("orders") > 1)


def revenue_overcount(documents: DataFrame) -> DataFrame:
    """Break down daily completed revenue by current documents, superseded documents and documents without an id."""
    states = extract_order_states(
        documents.where(F.col("id").isNotNull()), "status", "created_at", "amount"
    ).select(
        "order_id",
        utc_date("created_at").alias("order_date"),
        *RECENCY_COLUMNS,
        F.when(F.col("status") == COMPLETED, F.col("amount")).alias("revenue"),
    )
    # Deduplicate to one row per order and creation date, so the window below has no hot keys.
    latest_per_date = get_latest_per_key(
        states, ["order_id", "order_date"], RECENCY_COLUMNS, reported=F.sum("revenue")
    )
    recency = F.struct(*RECENCY_COLUMNS)
    has_id = F.col("order_id") != ""
    is_current = has_id & (
        recency == F.max(recency).over(Window.partitionBy("order_id"))
    )
    current_revenue = F.coalesce(F.when(is_current, F.col("revenue")), F.lit(0))
    return (
        latest_per_date.withColumn("current", current_revenue)
        .where(F.col("reported").isNotNull())
        .groupBy("order_date")
        .agg(
            money_sum("reported").alias("reported_revenue"),
            money_sum("current").alias("current_revenue"),
            money_sum(F.col("reported") - F.col("current"), has_id).alias(
                "superseded_revenue"
            ),
            money_sum("reported", ~has_id).alias("unidentified_revenue"),
        )
    )


def late_arrival_profile(documents: DataFrame) -> DataFrame:
    """Count documents per ingestion month by days from update to ingestion, with a cumulative percentage."""
    delay = F.datediff(
        utc_date("ingested_at"), utc_date(parse_time(F.col("update_time")))
    )
    delay_counts = documents.groupBy(
        utc_month("ingested_at").alias("ingest_month"), delay.alias("delay_days")
    ).agg(F.count("*").alias("documents"))
    month_window = Window.partitionBy("ingest_month")
    known_delay_count = F.sum(
        F.when(F.col("delay_days").isNotNull(), F.col("documents"))
    )
    totals = delay_counts.withColumns(
        {
            "so_far": known_delay_count.over(month_window.orderBy("delay_days")),
            "in_month": known_delay_count.over(month_window),
        }
    )
    return totals.select(
        *delay_counts.columns,
        percentage(F.col("so_far"), F.col("in_month")).alias("cumulative_pct"),
    )
