"""Approximate aggregations over Silver. Each makes one pass and shuffles fixed-size sketches instead of raw values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import non_empty
from tillhouse.functions.times import utc_date, utc_month
from tillhouse.schemas import MONEY

# HyperLogLog with 2^14 registers: 8 KB per sketch and a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14
# The KLL sketch is exact up to this many values. Beyond that, its rank error is about 0.02 percent.
QUANTILE_SKETCH_SIZE = 16_384
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
HEAVY_HITTER_COLUMNS = ("payer_id", "payer_email", "product_name")

_MERGE_GROUPS = 512


def estimate_distinct_payers(silver_df: DataFrame) -> DataFrame:
    """Estimate distinct payers per month and country, then merge the sketches for monthly and grand totals."""
    sketches_df = (
        _filter_dated_payers(silver_df)
        .groupBy(utc_month("created_at").alias("order_month"), "country_code")
        .agg(F.hll_sketch_agg("payer_id", HLL_LG_CONFIG_K).alias("sketch"))
    )
    level = (
        F.when(F.grouping_id() == 0, "month_country")
        .when(F.grouping_id() == 1, "month")
        .otherwise("all")
    )
    # An all-null placeholder row makes the rollup emit a grand total even when there are no payers.
    placeholder_df = silver_df.sparkSession.range(1, numPartitions=1).drop("id")
    return (
        sketches_df.unionByName(placeholder_df, allowMissingColumns=True)
        .rollup("order_month", "country_code")
        .agg(
            level.alias("level"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias("payers"),
        )
        .where(F.col("order_month").isNotNull() | (F.col("level") == "all"))
        .select("level", "order_month", "country_code", "payers")
    )


def build_daily_payer_sketches(silver_df: DataFrame) -> DataFrame:
    """Build one HLL `sketch` of payer IDs per `order_date`, which can be stored and merged over any date range."""
    grouped_by_date = _filter_dated_payers(silver_df).groupBy(
        utc_date("created_at").alias("order_date")
    )
    return grouped_by_date.agg(
        F.hll_sketch_agg("payer_id", HLL_LG_CONFIG_K).alias("sketch")
    )


def estimate_rolling_payers(
    daily_sketches_df: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate distinct payers over trailing calendar-day windows ending on each date that has a sketch."""
    age = F.col("age")
    return (
        daily_sketches_df.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(window_days) - 1)))
        )
        .withColumn("order_date", F.date_add("order_date", age))
        .groupBy("order_date")
        .agg(
            F.min(age).alias("age"),
            *[
                F.hll_sketch_estimate(
                    F.hll_union_agg(F.when(age < days, F.col("sketch")))
                ).alias(f"payers_{days}d")
                for days in window_days
            ],
        )
        .where(age == 0)
        .drop("age")
    )


def estimate_amount_quantiles(silver_df: DataFrame) -> DataFrame:
    """Estimate the median and upper quantiles of purchase unit amounts per category and currency.

    The sketch samples integer cents, so each estimate is an amount observed in its group, regardless of size.
    """
    sketches_df = silver_df.groupBy("product_category", "currency").agg(
        F.count("*").alias("units"),
        F.kll_sketch_agg_bigint(
            (F.col("total_amount") * 100).cast("long"), QUANTILE_SKETCH_SIZE
        ).alias("cents"),
    )

    def get_quantile(probability: float) -> Column:
        return (
            F.kll_sketch_get_quantile_bigint("cents", F.lit(probability)).cast(
                "decimal(20,0)"
            )
            / 100
        ).cast(MONEY)

    quantile_cols = [
        get_quantile(probability).alias(name) for name, probability in QUANTILES.items()
    ]
    return sketches_df.select("product_category", "currency", "units", *quantile_cols)


def find_heavy_hitters(
    silver_df: DataFrame,
    min_share: float = 0.005,
    columns: Sequence[str] = HEAVY_HITTER_COLUMNS,
) -> DataFrame:
    """Return each column's values that occur in at least `min_share` of all rows, with estimated counts in `units`.

    The frequent-items sketch has an error below 3.5 / `max_items_tracked` of the row count, here 10% of `min_share`.
    A threshold of 90% of `min_share` therefore gives no false negatives and excludes values below 80% of `min_share`.
    """
    max_items_tracked = round(35 / min_share)
    threshold = 0.9 * min_share
    # Merge sketches in two stages so that no single task has to merge a sketch from every input split.
    partial_sketches_df = (
        silver_df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("merge_group")
        .agg(
            F.count("*").alias("rows"),
            *[
                F.call_function(
                    "approx_top_k_accumulate", F.col(name), F.lit(max_items_tracked)
                ).alias(name)
                for name in columns
            ],
        )
    )
    merged_sketches_df = (
        partial_sketches_df.unpivot("rows", list(columns), "dimension", "sketch")
        .groupBy("dimension")
        .agg(
            F.sum("rows").alias("rows"),
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), F.lit(max_items_tracked)
            ).alias("sketch"),
        )
    )
    top_k_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(round(2 / threshold))
    )
    return (
        merged_sketches_df.select(
            "rows", "dimension", F.inline(top_k_items).alias("value", "units")
        )
        .where(non_empty("value") & (F.col("units") >= threshold * F.col("rows")))
        .drop("rows")
    )


def _filter_dated_payers(silver_df: DataFrame) -> DataFrame:
    return silver_df.where(non_empty("payer_id") & F.col("created_at").isNotNull())
