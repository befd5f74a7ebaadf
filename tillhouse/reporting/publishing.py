"""Publish the keyed reporting tables to a database and build dashboard panels from them."""

import logging
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, VarcharType

from tillhouse.operators.timeline import Timeline, before
from tillhouse.reporting import dashboard
from tillhouse.reporting.transactions import (
    LOAD_TIME_COLUMN,
    MAX_LENGTHS,
    METHOD_VOLUMES,
    TRANSACTIONS,
    ReportingTables,
)
from tillhouse.sources.databases import Database
from tillhouse.sources.parallel import run_in_parallel

log = logging.getLogger(__name__)

# Published name of the daily report. A serving table has the same name, so the two need separate databases.
DAILY_REVENUE = "daily_revenue"


def publish_reports(
    documents: DataFrame,
    database: Database,
    staging_path: str,
    load_time: datetime | None = None,
) -> dict[str, int]:
    """Overwrite the three reporting tables, creating them if needed, and return their row counts.

    All three are first written to `staging_path`, along with the orders that violate a constraint, so nothing is
    published unless everything was computed. The keys are unique by construction because they are the grouping keys.
    """
    staging_tables = ReportingTables(staging_path, load_time or datetime.now(UTC))
    transactions = staging_tables.load_transactions(documents)
    tables = {
        TRANSACTIONS: transactions,
        DAILY_REVENUE: staging_tables.load_daily_report(transactions),
        METHOD_VOLUMES: staging_tables.load_method_volumes(transactions),
    }

    def publish_table(name: str) -> int:
        df = tables[name].withColumn(LOAD_TIME_COLUMN, F.lit(staging_tables.load_time))
        database.create_if_absent(name, _with_length_limits(df.schema))
        database.replace_rows(name, df)
        return df.count()

    row_counts = dict(
        zip(
            tables,
            run_in_parallel(documents.sparkSession, publish_table, tables),
            strict=True,
        )
    )
    log.info("Published reporting rows: %s", row_counts)
    return row_counts


def dashboard_panels(database: Database, as_of: datetime) -> DataFrame:
    """Build the three dashboard panels from the published tables, with one row per `panel` and `group_key`."""
    trend = _with_position(
        dashboard.revenue_trend(database.read(DAILY_REVENUE), as_of),
        F.col("report_date"),
    )
    methods = _with_position(
        database.read(METHOD_VOLUMES),
        F.struct(-F.col("total_amount"), "payment_method"),
    )
    statuses = dashboard.status_breakdown(database.read(TRANSACTIONS))
    null_col = F.lit(None)
    date_key = F.col("report_date").cast("string")
    panels = [
        trend.select(
            F.lit("revenue_trend"),
            date_key,
            "position",
            null_col,
            "total_revenue",
            "net_revenue",
        ),
        methods.select(
            F.lit("payment_methods"),
            "payment_method",
            "position",
            "transaction_count",
            "total_amount",
            null_col,
        ),
        statuses.select(
            F.lit("statuses"),
            "transaction_status",
            null_col,
            "count",
            "total",
            null_col,
        ),
    ]
    combined_df = reduce(DataFrame.union, panels)
    return combined_df.toDF(
        "panel", "group_key", "position", "transactions", "amount", "net_revenue"
    )


def _with_length_limits(schema: StructType) -> StructType:
    varchar_types = {name: VarcharType(length) for name, length in MAX_LENGTHS.items()}
    return StructType(
        [
            StructField(field.name, varchar_types.get(field.name, field.dataType))
            for field in schema
        ]
    )


def _with_position(df: DataFrame, order: Column) -> DataFrame:
    timeline = Timeline.of(
        df.withColumn("place", order), [], ["place"], likely_small=True
    )
    return timeline.scan(ahead=before("sum", F.lit(1))).rows.withColumn(
        "position", (F.col("ahead") + 1).cast("int")
    )
