"""Streaming aggregations. Spark keeps running totals in state, and each micro-batch upserts only the changed groups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.money import percentage
from tillhouse.functions.times import utc_date
from tillhouse.lake.gold import DAILY_REVENUE, summarize
from tillhouse.lake.silver import to_silver
from tillhouse.quality.accounting import violations_per_upload_day
from tillhouse.sources.scratch import cached
from tillhouse.sources.versioned import KeyedTable
from tillhouse.streaming.runtime import StreamRun


def maintain_daily_revenue(
    documents: DataFrame, location: str, run: StreamRun
) -> DataFrame:
    """Maintain and return the daily revenue summary, attributing late orders to their event date."""
    return _maintain_aggregate_table(
        summarize(to_silver(documents), DAILY_REVENUE),
        [DAILY_REVENUE.key],
        location,
        run,
    )


def maintain_quality_counts(
    documents: DataFrame, location: str, run: StreamRun
) -> DataFrame:
    """Maintain and return the counts of data quality violations per upload day."""
    return _maintain_aggregate_table(
        violations_per_upload_day(documents), ["ingest_date"], location, run
    )


def maintain_refund_rates(
    documents: DataFrame, location: str, run: StreamRun
) -> DataFrame:
    """Maintain and return refund rates per category over 7-day sliding windows that start at each UTC midnight."""
    windowed_counts = (
        to_silver(documents)
        .groupBy(F.window("updated_at", "7 days", "1 day"), "product_category")
        .agg(
            F.count("*").alias("total_orders"),
            F.count_if("is_refunded").alias("total_refunds"),
        )
    )
    rates = windowed_counts.select(
        utc_date("window.start").alias("window_start"),
        "product_category",
        "total_orders",
        "total_refunds",
        percentage(F.col("total_refunds"), F.col("total_orders")).alias(
            "refund_rate_pct"
        ),
    )
    return _maintain_aggregate_table(
        rates, ["window_start", "product_category"], location, run
    )


def _maintain_aggregate_table(
    aggregate: DataFrame, keys: Sequence[str], location: str, run: StreamRun
) -> DataFrame:
    table = KeyedTable(aggregate.sparkSession, location, aggregate.schema, keys)

    def upsert_batch(updated_groups: DataFrame, batch_id: int) -> None:
        with cached(updated_groups) as changes:
            if not table.merge(changes, batch_id):
                # This batch was committed before a restart, but Spark's state store advances only if it is consumed.
                changes.count()

    run.execute(
        aggregate.writeStream.outputMode("update").foreachBatch(upsert_batch), location
    )
    return table.read()
