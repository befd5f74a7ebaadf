"""Revenue aggregations over time and across dimensions, computed from Silver.

Window functions run over daily or monthly aggregates, so the date range bounds their partition size.
"""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum, percentage, ratio, wide_sum
from tillhouse.functions.times import utc_date, utc_month
from tillhouse.operators.ranks import rank_descending
from tillhouse.schemas import MONEY

CUBE_DIMENSIONS = ("order_month", "product_category", "payment_method", "country_code")


def compute_daily_totals(silver: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `total_orders` and completed `net_revenue` by `keys` and `order_date`, excluding null dates."""
    daily_totals = silver.groupBy(
        *keys, utc_date("created_at").alias("order_date")
    ).agg(
        F.count("created_at").alias("total_orders"),
        wide_sum("revenue").alias("net_revenue"),
    )
    # Filtering before the aggregation would parse each creation time twice.
    return daily_totals.where(F.col("total_orders") > 0)


def revenue_anomalies(
    silver: DataFrame,
    lookback_days: int = 28,
    min_baseline_days: int = 14,
    threshold: float = 3.0,
) -> DataFrame:
    """Find days when a category's revenue is more than `threshold` standard deviations from its trailing mean."""
    category_window = Window.partitionBy("product_category").orderBy(
        F.unix_date("order_date")
    )
    baseline_window = category_window.rangeBetween(-lookback_days, -1)
    daily_stats = compute_daily_totals(silver, "product_category").withColumns(
        {
            "baseline_days": F.count("*").over(baseline_window).cast("int"),
            "baseline_total": F.sum("net_revenue").over(baseline_window),
            "deviation": F.stddev_samp("net_revenue").over(baseline_window),
        }
    )
    day_count = F.col("baseline_days")
    total = F.col("baseline_total")
    z_score = F.try_divide(
        (F.col("net_revenue") * day_count - total).cast("double"),
        day_count * F.col("deviation"),
    )
    return daily_stats.where(
        (day_count >= min_baseline_days) & (F.abs(z_score) > threshold)
    ).select(
        "product_category",
        "order_date",
        F.col("net_revenue").cast(MONEY),
        "baseline_days",
        ratio(total, day_count).alias("baseline_mean"),
        z_score.alias("z_score"),
    )


def rolling_trend(silver: DataFrame) -> DataFrame:
    """Return trailing 7-day and month-to-date revenue for every day of each month in which a currency has orders."""
    day_offsets = F.explode(
        F.sequence(F.lit(0), F.dayofmonth(F.last_day("order_date")) - 1)
    )
    exploded = (
        compute_daily_totals(silver, "currency")
        .withColumn("offset", day_offsets)
        .withColumn("day", F.date_add(F.trunc("order_date", "month"), "offset"))
    )
    is_order_date = F.col("day") == F.col("order_date")
    daily_totals = (
        exploded.groupBy("currency", "day")
        .agg(
            F.sum(F.when(is_order_date, F.col("total_orders")).otherwise(0)).alias(
                "total_orders"
            ),
            money_sum("net_revenue", is_order_date).alias("net_revenue"),
        )
        .withColumnRenamed("day", "order_date")
    )
    trailing_7d_window = (
        Window.partitionBy("currency")
        .orderBy(F.unix_date("order_date"))
        .rangeBetween(-6, 0)
    )
    month_to_date_window = Window.partitionBy(
        "currency", F.trunc("order_date", "month")
    ).orderBy("order_date")
    return daily_totals.withColumns(
        {
            "revenue_7d": F.sum("net_revenue").over(trailing_7d_window).cast(MONEY),
            "revenue_month_to_date": F.sum("net_revenue")
            .over(month_to_date_window)
            .cast(MONEY),
        }
    )


def monthly_category_growth(silver: DataFrame) -> DataFrame:
    """Return each category's monthly completed revenue, month-over-month growth and rank."""
    monthly_totals = (
        compute_daily_totals(silver, "product_category")
        .groupBy(
            "product_category", F.trunc("order_date", "month").alias("order_month")
        )
        .agg(money_sum("net_revenue").alias("total_revenue"))
    )
    category_window = Window.partitionBy("product_category").orderBy("order_month")
    is_consecutive_month = F.lag("order_month").over(category_window) == F.add_months(
        "order_month", -1
    )
    revenue = F.col("total_revenue")
    previous_revenue = F.col("previous_revenue")
    return (
        rank_descending(
            monthly_totals, ["order_month"], "total_revenue", "product_category"
        )
        .withColumn(
            "previous_revenue",
            F.when(is_consecutive_month, F.lag(revenue).over(category_window)),
        )
        .select(
            *monthly_totals.columns,
            previous_revenue,
            F.when(
                previous_revenue > 0,
                percentage(revenue - previous_revenue, previous_revenue),
            ).alias("growth_pct"),
            F.col("rank").alias("month_rank"),
        )
    )


def revenue_cube(silver: DataFrame) -> DataFrame:
    """Aggregate orders and revenue per currency for all 16 subsets of month, category, payment method and country.

    `rolled_up` is a bitmask (8, 4, 2, 1) of the rolled-up dimensions, which distinguishes them from real nulls.

    A naive distinct count would shuffle every order id 16 times. Nearly every order has a single month, method
    and country, so it counts once per category when grouping by category and once otherwise. These orders are
    pre-aggregated before the cube is expanded; only the few remaining orders need a distinct count by id.
    """
    measures = ("total_orders", "total_revenue", "refunded_amount")
    order_cells = (
        silver.withColumn("order_month", utc_month("created_at"))
        .groupBy("order_id", "currency", *CUBE_DIMENSIONS)
        .agg(
            F.count("*").alias("total_orders"),
            wide_sum("revenue").alias("total_revenue"),
            wide_sum("total_amount", F.col("is_refunded")).alias("refunded_amount"),
        )
    )
    # An order has at most one row per cell here, so no window partition is larger than the cube itself.
    order_window = Window.partitionBy("order_id", "currency").orderBy(*CUBE_DIMENSIONS)
    unbounded_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    order_dims = F.struct("order_month", "payment_method", "country_code")
    flagged = order_cells.withColumns(
        {
            "is_plain": F.min(order_dims).over(unbounded_window)
            == F.max(order_dims).over(unbounded_window),
            "opens_order": F.row_number().over(order_window) == 1,
        }
    )
    has_uniform_dims = F.col("is_plain")
    cells = flagged.groupBy(
        "currency",
        *CUBE_DIMENSIONS,
        F.when(~has_uniform_dims, F.col("order_id")).alias("mixed_id"),
    ).agg(
        *[F.sum(measure).alias(measure) for measure in measures],
        F.count_if(has_uniform_dims).alias("plain_in_category"),
        F.count_if(has_uniform_dims & F.col("opens_order")).alias("plain_overall"),
    )

    grouping_sets = [
        ["currency", *dims]
        for size in range(5)
        for dims in combinations(CUBE_DIMENSIONS, size)
    ]
    is_grouped_by_category = F.grouping("product_category") == 0
    preaggregated_count = F.when(
        is_grouped_by_category, F.sum("plain_in_category")
    ).otherwise(F.sum("plain_overall"))
    cube = cells.groupingSets(grouping_sets, "currency", *CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("total_orders").alias("total_orders"),
        (preaggregated_count + F.count_distinct("mixed_id")).alias("distinct_orders"),
        money_sum("total_revenue").alias("total_revenue"),
        money_sum("refunded_amount").alias("refunded_amount"),
    )
    return cube.select(
        "rolled_up", *[name for name in cube.columns if name != "rolled_up"]
    )
