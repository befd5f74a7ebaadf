"""Gold layer: Silver aggregated by day, product category, payment method and payer country.

An "order" here is a Silver row, i.e. a purchase unit. Amounts are summed without currency conversion;
also group by `currency` to get per-currency totals.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tillhouse.functions.money import percentage, ratio, wide_sum
from tillhouse.functions.times import utc_date
from tillhouse.schemas import DATE, LONG, MONEY, STRING, WIDE_MONEY, record
from tillhouse.sources import storage
from tillhouse.sources.parallel import run_in_parallel
from tillhouse.sources.scratch import checkpoint_to_scratch

log = logging.getLogger(__name__)

RefundRule = Literal["refunded", "every_row"]

# Metrics that can be summed across loads, followed by all metrics available to a summary.
ADDITIVE_METRIC_TYPES = {
    "rows": LONG,
    "gross": WIDE_MONEY,
    "completed": WIDE_MONEY,
    "refunds": LONG,
}
_METRIC_TYPES = {
    "rows": LONG,
    "gross": MONEY,
    "completed": MONEY,
    "refunds": LONG,
    "mean": MONEY,
    "refund_pct": MONEY,
}


@dataclass(frozen=True)
class GoldTable:
    """Definition of a summary table: its grouping key, column-to-metric mapping and ranking column."""

    name: str
    key: str
    key_type: DataType
    measures: Mapping[str, str]
    ranked_by: str | None = None

    @property
    def schema(self) -> StructType:
        """The schema of the stored table."""
        measure_types = {
            column: _METRIC_TYPES[metric] for column, metric in self.measures.items()
        }
        return record(**{self.key: self.key_type}, **measure_types)

    @property
    def completed_revenue(self) -> str:
        """The name of the column that holds revenue from completed orders."""
        return next(
            column for column, metric in self.measures.items() if metric == "completed"
        )

    def present(self, totals: DataFrame, *extra_columns: str) -> DataFrame:
        """Derive the table's output columns from a DataFrame of the grouping key and additive metrics."""
        metrics_df = totals.withColumns(
            {
                "mean": ratio(F.col("gross"), F.col("rows")),
                "refund_pct": percentage(F.col("refunds"), F.col("rows")),
            }
        )
        measures = [
            F.col(metric).cast(_METRIC_TYPES[metric]).alias(column)
            for column, metric in self.measures.items()
        ]
        return metrics_df.select(self.key, *measures, *extra_columns)

    def reading_order(self) -> list[Column]:
        """Return the sort order: ranking column descending, if any, then key ascending with nulls first."""
        ranking = [F.desc(self.ranked_by)] if self.ranked_by else []
        return [*ranking, F.asc(self.key)]


# `total_revenue` covers all statuses in the daily table, but only completed orders in the other three.
_DAILY_METRICS = {
    "total_orders": "rows",
    "total_revenue": "gross",
    "net_revenue": "completed",
    "avg_order_value": "mean",
    "total_refunds": "refunds",
}
_GROUP_METRICS = {
    "total_orders": "rows",
    "total_revenue": "completed",
    "avg_order_value": "mean",
}
_CATEGORY_METRICS = _GROUP_METRICS | {"refund_rate_pct": "refund_pct"}

DAILY_REVENUE = GoldTable("daily_revenue", "order_date", DATE, _DAILY_METRICS)
CATEGORY_SUMMARY = GoldTable(
    "category_summary", "product_category", STRING, _CATEGORY_METRICS, "total_revenue"
)
PAYMENT_SUMMARY = GoldTable(
    "payment_summary", "payment_method", STRING, _GROUP_METRICS, "total_orders"
)
COUNTRY_SUMMARY = GoldTable(
    "country_summary", "country_code", STRING, _GROUP_METRICS, "total_revenue"
)
GOLD_TABLES = (DAILY_REVENUE, CATEGORY_SUMMARY, PAYMENT_SUMMARY, COUNTRY_SUMMARY)


def with_order_date(silver_df: DataFrame) -> DataFrame:
    """Add `order_date`, the UTC date on which the order was created."""
    return silver_df.withColumn("order_date", utc_date("created_at"))


def additive_aggregates(refunds: RefundRule = "refunded") -> list[Column]:
    """Return the aggregate expressions over Silver rows from which every summary is derived.

    `refunds="every_row"` counts all rows as refunds. It exists only for reconciliation with legacy reports that
    counted the refund flag whether it was true or false.
    """
    refund_counts = {
        "refunded": F.count_if("is_refunded"),
        "every_row": F.count("is_refunded"),
    }
    return [
        F.count("*").alias("rows"),
        wide_sum("total_amount").alias("gross"),
        wide_sum("revenue").alias("completed"),
        refund_counts[refunds].alias("refunds"),
    ]


def summarize(
    silver_df: DataFrame,
    table: GoldTable,
    also_by: Sequence[str] = (),
    refunds: RefundRule = "refunded",
) -> DataFrame:
    """Aggregate batch or streaming Silver rows into an unsorted Gold table, with optional extra grouping columns."""
    totals = (
        with_order_date(silver_df)
        .groupBy(table.key, *also_by)
        .agg(*additive_aggregates(refunds))
    )
    return table.present(totals, *also_by)


def rebuild_gold(
    silver_df: DataFrame,
    gold_path: str,
    tables: Sequence[GoldTable] = GOLD_TABLES,
    refunds: RefundRule = "refunded",
) -> None:
    """Overwrite each Gold table's Parquet directory, using grouping sets to compute them all in one Silver scan."""
    keys = [table.key for table in tables]
    grouped_by = F.coalesce(*[F.when(F.grouping(key) == 0, key) for key in keys]).alias(
        "grouped_by"
    )
    grouped = with_order_date(silver_df).groupingSets([[key] for key in keys], *keys)
    totals = checkpoint_to_scratch(
        grouped.agg(grouped_by, *additive_aggregates(refunds))
    )

    def write_table(table: GoldTable) -> None:
        write_gold(
            table.present(totals.where(F.col("grouped_by") == table.key)),
            gold_path,
            table,
        )

    run_in_parallel(silver_df.sparkSession, write_table, tables)


def write_gold(summary: DataFrame, gold_path: str, table: GoldTable) -> None:
    """Overwrite the Parquet directory of one Gold table."""
    summary.sortWithinPartitions(table.reading_order()).write.mode("overwrite").parquet(
        f"{gold_path}/{table.name}"
    )
    log.info("Gold at %s: wrote %s", gold_path, table.name)


def read_gold(
    spark: SparkSession, gold_path: str, table: GoldTable
) -> DataFrame | None:
    """Read all files of a Gold table, resolving columns by name; return None if it has no files."""
    location = f"{gold_path}/{table.name}"
    if not storage.exists(spark, location):
        return None
    gold_df = (
        spark.read.schema(table.schema)
        .option("pathGlobFilter", "*.parquet")
        .parquet(location)
    )
    return gold_df if storage.count_input_files(gold_df) else None


def union_summaries(summaries: Mapping[str, DataFrame]) -> DataFrame:
    """Union the Gold tables, given by name, adding `table_name` and exposing each table's key as `group_key`."""
    labelled_dfs = [
        summaries[table.name].select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).cast("string").alias("group_key"),
            *table.measures,
        )
        for table in GOLD_TABLES
    ]
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled_dfs
    )
