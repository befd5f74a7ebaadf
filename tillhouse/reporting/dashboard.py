"""Metrics for the dashboard visuals."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum, percentage, ratio, wide_sum
from tillhouse.functions.times import utc_midnight
from tillhouse.lake.gold import (
    CATEGORY_SUMMARY,
    COUNTRY_SUMMARY,
    additive_aggregates,
    summarize,
)
from tillhouse.operators.ranks import rank_descending


def revenue_trend(
    daily_report: DataFrame, as_of: datetime, days: int = 30
) -> DataFrame:
    """Return revenue in date order for all dates starting at or after `as_of` minus `days`, with no upper bound."""
    cutoff = as_of.astimezone(UTC) - timedelta(days=days)
    start_date = (
        cutoff.date()
        if cutoff == utc_midnight(cutoff)
        else cutoff.date() + timedelta(days=1)
    )
    recent_df = daily_report.where(F.col("report_date") >= start_date)
    return recent_df.select("report_date", "total_revenue", "net_revenue").orderBy(
        "report_date"
    )


def rank_methods_by_volume(method_volumes: DataFrame) -> DataFrame:
    """Sort payment methods by total amount, descending."""
    return method_volumes.orderBy(F.desc("total_amount"), "payment_method")


def status_breakdown(transactions: DataFrame) -> DataFrame:
    """Return the transaction count and total amount per raw status value."""
    return transactions.groupBy("transaction_status").agg(
        F.count("*").alias("count"), money_sum("amount").alias("total")
    )


def headline_kpis(silver_df: DataFrame) -> DataFrame:
    """Return one row: completed revenue, orders, average order value, and the top category with its revenue share."""
    category = F.col("product_category")
    sort_key = F.struct((-F.col("completed")).alias("negated_revenue"), category)
    totals = (
        silver_df.groupBy(category)
        .agg(*additive_aggregates())
        .agg(
            money_sum("completed").alias("total_revenue"),
            F.coalesce(F.sum("rows"), F.lit(0)).alias("total_orders"),
            wide_sum("gross").alias("gross"),
            F.min(F.when(category.isNotNull(), sort_key)).alias("top"),
        )
    )
    return totals.select(
        "total_revenue",
        "total_orders",
        ratio(F.col("gross"), F.col("total_orders")).alias("avg_order_value"),
        F.col("top.product_category").alias("top_category"),
        percentage(-F.col("top.negated_revenue"), F.col("total_revenue")).alias(
            "top_category_pct"
        ),
    )


def category_share(silver_df: DataFrame) -> DataFrame:
    """Return each category's share of completed revenue and its rank. Ties share a rank."""
    categories = summarize(silver_df, CATEGORY_SUMMARY).select(
        "product_category", "total_revenue"
    )
    return rank_descending(categories, [], "total_revenue", "product_category").select(
        "product_category",
        "total_revenue",
        percentage(F.col("total_revenue"), F.col("group_total")).alias("share_pct"),
        F.col("rank").alias("revenue_rank"),
    )


def top_countries(silver_df: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top payer countries by completed revenue, with a 1-based `position`."""
    top_df = (
        summarize(silver_df, COUNTRY_SUMMARY)
        .orderBy(COUNTRY_SUMMARY.reading_order())
        .limit(limit)
    )
    entry = F.struct(
        (-F.col("total_revenue")).alias("negated_revenue"), *top_df.columns
    )
    collected_df = top_df.agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    ranked_df = collected_df.select(F.posexplode("entries").alias("index", "entry"))
    return ranked_df.select((F.col("index") + 1).alias("position"), "entry.*").drop(
        "negated_revenue"
    )
