"""Revenue conversion to a single reporting currency using daily exchange rates."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.lake.gold import additive_aggregates, with_order_date
from tillhouse.schemas import MONEY

REPORTING_CURRENCY = "USD"


def converted_daily_revenue(silver_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Return daily Silver row counts and USD revenue, using the latest valid exchange rate as of each day.

    Rows without a rate add no revenue and are counted in `unconverted_orders`. If a day has multiple rates, the last
    one published is used. Sales are pre-aggregated by day and currency before the rates are forward-filled, so each
    window partition holds at most two rows per day.
    """
    valid_rates_df = rates_df.where(F.col("usd_rate") > 0).dropna(
        subset=["currency", "rate_date"]
    )
    daily_rates_df = valid_rates_df.groupBy(
        "currency", F.col("rate_date").alias("order_date")
    ).agg(F.max_by("usd_rate", "rate_no").alias("usd_rate"))
    sales_df = (
        with_order_date(silver_df)
        .groupBy("currency", "order_date")
        .agg(*additive_aggregates())
    )
    is_sale = F.col("rows").isNotNull()
    as_of_rate = F.last("usd_rate", ignorenulls=True).over(
        Window.partitionBy("currency").orderBy("order_date", is_sale)
    )
    rate = F.when(F.col("currency") == REPORTING_CURRENCY, 1).otherwise(as_of_rate)
    sales_with_rate_df = (
        sales_df.unionByName(daily_rates_df, allowMissingColumns=True)
        .withColumn("usd_rate", rate)
        .where(is_sale)
    )
    return sales_with_rate_df.groupBy("order_date").agg(
        F.sum("rows").alias("total_orders"),
        F.sum(F.when(F.col("usd_rate").isNull(), F.col("rows")).otherwise(0)).alias(
            "unconverted_orders"
        ),
        _sum_in_reporting_currency("gross").alias("total_revenue"),
        _sum_in_reporting_currency("completed").alias("net_revenue"),
    )


def _sum_in_reporting_currency(amount_col: str) -> Column:
    """Sum converted amounts as integer cents times millionths, since Spark rounds wide fractional decimal products."""
    scaled_amount = (F.col(amount_col) * 100).cast("decimal(30,0)") * (
        F.col("usd_rate") * 10**6
    ).cast("decimal(18,0)")
    return (
        F.coalesce(F.sum(scaled_amount), F.lit(0)).cast("decimal(27,0)")
        * Decimal("0.00000001")
    ).cast(MONEY)
