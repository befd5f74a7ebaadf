"""Forecast daily orders and revenue using a linear trend with multiplicative day-of-week seasonality."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.analytics.revenue import compute_daily_totals
from tillhouse.sources.scratch import checkpoint_to_scratch

log = logging.getLogger(__name__)

HORIZON_DAYS = 28
# Half-life of the exponential decay applied to observation weights.
HALF_LIFE_DAYS = 182
# Ridge shrinkage halves a slope fitted to this many days, as it is partly noise. It fades quickly with more history.
TREND_DAYS = 28
# Each day is compared with the rolling median for its weekday over this many days on either side.
MEDIAN_DAYS = 56
# A day's weight is halved if it deviates from that median by this multiple of the mean absolute deviation.
OUTLIER_MISSES = 2
# Zero-fill up to this many consecutive days without orders. Later days in a gap are excluded as non-trading days.
QUIET_DAYS = 27
REVENUE_TOLERANCE = 0.25


@dataclass(frozen=True)
class ForecastErrors:
    """Forecast accuracy metrics. Errors are WAPE: the sum of absolute errors divided by the actual total."""

    actual_orders: int
    orders_error: float | None
    revenue_error: float | None
    days_with_revenue_in_tolerance: int


def forecast(
    daily_totals: DataFrame, start: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Forecast daily orders and completed revenue from `start`, using earlier rows from `compute_daily_totals`.

    The full history is used, weighted by recency. Days are downweighted by their deviation from the rolling median so
    that promotions, outages and outlier dates do not distort the fit. The windows hold one row per day.
    """
    day = F.col("day")
    series_window = Window.partitionBy("measure")
    observed = daily_totals.select(
        F.datediff("order_date", F.lit(start)).alias("day"),
        F.col("total_orders").cast("double").alias("orders"),
        F.col("net_revenue").cast("double").alias("revenue"),
    ).where(day < 0)
    trading_days = observed.select(
        F.explode(F.sequence(day, F.least(day + QUIET_DAYS, F.lit(-1)))).alias("day")
    )
    calendar = trading_days.union(
        daily_totals.sparkSession.range(horizon, numPartitions=1)
    ).distinct()
    series = (
        calendar.join(observed, "day", "left")
        .fillna(0)
        .unpivot("day", ["orders", "revenue"], "measure", "value")
    )

    age = F.max(F.when(day < 0, day)).over(series_window) - day
    weekday_window = Window.partitionBy("measure", F.pmod(day, F.lit(7)))
    median_window = weekday_window.orderBy(day).rangeBetween(-MEDIAN_DAYS, MEDIAN_DAYS)
    abs_deviation = F.abs(
        F.col("value")
        - F.percentile(F.when(day < 0, F.col("value")), 0.5).over(median_window)
    )
    recency_weighted = series.withColumns(
        {
            "weight": F.when(day < 0, 0.5 ** (age / HALF_LIFE_DAYS)),
            "miss": abs_deviation,
        }
    )
    scaled_deviation = F.coalesce(
        F.try_divide(
            "miss", OUTLIER_MISSES * _weighted_mean(F.col("miss"), series_window)
        ),
        F.lit(0.0),
    )
    fitted = _fit_ridge_regression(
        recency_weighted.withColumn(
            "weight", F.col("weight") / (1 + scaled_deviation * scaled_deviation)
        )
    )

    def pivot_forecast(measure: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col("fitted"))).alias(
            f"forecast_{measure}"
        )

    grouped_by_date = fitted.where(day >= 0).groupBy(
        F.date_add(F.lit(start), day.cast("int")).alias("forecast_date")
    )
    return grouped_by_date.agg(pivot_forecast("orders"), pivot_forecast("revenue"))


def _weighted_mean(value: Column, window: WindowSpec) -> Column:
    """Return the mean of the non-null values over `window`, weighted by the `weight` column."""
    weight = F.when(value.isNotNull(), F.col("weight"))
    return F.try_divide(F.sum(weight * value).over(window), F.sum(weight).over(window))


def _fit_ridge_regression(series: DataFrame) -> DataFrame:
    """Add `fitted` for every day of each series, using weighted ridge regression on the days that have a `weight`."""
    series_window = Window.partitionBy("measure")
    weekday_window = Window.partitionBy("measure", F.pmod("day", F.lit(7)))
    value = F.col("value")
    level = F.col("level")
    offset = F.col("offset")
    seasonal_factor = F.coalesce(
        F.try_divide(
            _weighted_mean(value, weekday_window), _weighted_mean(value, series_window)
        ),
        F.lit(1.0),
    )
    deseasonalized = series.withColumn("factor", seasonal_factor).withColumn(
        "level", F.try_divide(value, "factor")
    )
    centred = deseasonalized.withColumn(
        "offset",
        F.col("day")
        - _weighted_mean(F.when(level.isNotNull(), F.col("day")), series_window),
    )

    weighted_offset = F.when(level.isNotNull(), F.col("weight") * offset)
    # The ridge penalty uses the fact that the squared offsets of n consecutive days sum to about n**3 / 12.
    slope = F.sum(weighted_offset * level).over(series_window) / (
        F.sum(weighted_offset * offset).over(series_window) + TREND_DAYS**3 / 12
    )
    trend = _weighted_mean(level, series_window) + slope * offset
    return centred.withColumn("fitted", F.greatest(trend * F.col("factor"), F.lit(0.0)))


def compute_forecast_errors(
    predictions: DataFrame, daily_totals: DataFrame
) -> ForecastErrors:
    """Compare a forecast with actuals from `compute_daily_totals`, treating days without actuals as zero."""
    joined = predictions.join(
        daily_totals, F.col("forecast_date") == F.col("order_date"), "left"
    )
    actual_orders, actual_revenue = (
        F.coalesce(F.col(name).cast("double"), F.lit(0.0))
        for name in ("total_orders", "net_revenue")
    )
    revenue_abs_error = F.abs(F.col("forecast_revenue") - actual_revenue)
    errors = joined.agg(
        F.sum(actual_orders).cast("long"),
        F.try_divide(
            F.sum(F.abs(F.col("forecast_orders") - actual_orders)), F.sum(actual_orders)
        ),
        F.try_divide(F.sum(revenue_abs_error), F.sum(actual_revenue)),
        F.count_if(revenue_abs_error <= REVENUE_TOLERANCE * actual_revenue),
    )
    return ForecastErrors(*errors.first())


def backtest(
    silver: DataFrame, start: date, horizon: int = HORIZON_DAYS
) -> tuple[DataFrame, ForecastErrors]:
    """Forecast from `start` using only earlier data, and evaluate the forecast against actuals."""
    daily_totals = checkpoint_to_scratch(compute_daily_totals(silver))
    predictions = checkpoint_to_scratch(forecast(daily_totals, start, horizon))
    errors = compute_forecast_errors(predictions, daily_totals)
    log.info("Forecast from %s: %s", start, errors)
    return predictions.orderBy("forecast_date"), errors
