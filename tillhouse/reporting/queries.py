"""Reporting jobs that run on a directory of input tables. Any stored output goes to a new scratch directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.lake.gold import (
    GOLD_TABLES,
    PAYMENT_SUMMARY,
    rebuild_gold,
    union_summaries,
)
from tillhouse.lake.silver import to_silver
from tillhouse.reporting import dashboard
from tillhouse.reporting.closes import MonthlyCloseStore
from tillhouse.reporting.publishing import dashboard_panels, publish_reports
from tillhouse.reporting.serving import refresh_serving
from tillhouse.reporting.star_schema import build_sales_star
from tillhouse.reporting.transactions import (
    ReportingTables,
    constraint_violations,
    build_daily_report,
    get_valid_transactions,
)
from tillhouse.sources.databases import create_scratch_database
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_documents, read_table

FIRST_SERVING_LOAD = datetime(2024, 12, 1, tzinfo=UTC)
TREND_AS_OF = datetime(2025, 1, 1, 6, tzinfo=UTC)


def serving_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the serving tables as of December, then refresh from a later Gold build without the payment summary."""
    documents = read_documents(spark, data_dir)
    base_path = new_scratch_path(spark, "serving")
    database = create_scratch_database(spark, f"{base_path}/serving")

    rebuild_gold(
        to_silver(documents.where(F.col("ingested_at") < FIRST_SERVING_LOAD)),
        f"{base_path}/first-gold",
    )
    refresh_serving(
        spark, f"{base_path}/first-gold", database, f"{base_path}/set-aside"
    )

    tables_to_rebuild = [table for table in GOLD_TABLES if table != PAYMENT_SUMMARY]
    rebuild_gold(to_silver(documents), f"{base_path}/second-gold", tables_to_rebuild)
    refresh_serving(
        spark, f"{base_path}/second-gold", database, f"{base_path}/set-aside"
    )
    return union_summaries(
        {table.name: database.read(table.name) for table in GOLD_TABLES}
    )


def transactions_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each order's latest state into the transactions table, quarantining those that violate a constraint."""
    return _create_reporting_tables(spark).load_transactions(
        read_documents(spark, data_dir)
    )


def transactions_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders rejected from the transactions table, with the column and violation type."""
    return constraint_violations(read_documents(spark, data_dir))


def daily_revenue_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily reporting table: transaction count, revenue and refunded amount per date."""
    return _create_reporting_tables(spark).load_daily_report(
        get_valid_transactions(read_documents(spark, data_dir))
    )


def revenue_trend_30d(
    spark: SparkSession, data_dir: str, as_of: datetime = TREND_AS_OF
) -> DataFrame:
    """Return daily revenue over the last 30 days."""
    return dashboard.revenue_trend(
        build_daily_report(get_valid_transactions(read_documents(spark, data_dir))),
        as_of,
    )


def top_payment_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment-method reporting table and return all methods by descending total amount."""
    transactions = get_valid_transactions(read_documents(spark, data_dir))
    return dashboard.rank_methods_by_volume(
        _create_reporting_tables(spark).load_method_volumes(transactions)
    )


def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction count and total amount per order status."""
    return dashboard.status_breakdown(
        get_valid_transactions(read_documents(spark, data_dir))
    )


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, order count, average order value and the top category."""
    return dashboard.headline_kpis(to_silver(read_documents(spark, data_dir)))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product category's share of completed revenue and its rank."""
    return dashboard.category_share(to_silver(read_documents(spark, data_dir)))


def top_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten payer countries by completed revenue."""
    return dashboard.top_countries(to_silver(read_documents(spark, data_dir)))


def reporting_publish(
    spark: SparkSession, data_dir: str, as_of: datetime = TREND_AS_OF
) -> DataFrame:
    """Publish the reporting tables as of December and then in full, and return the dashboard panels."""
    documents = read_documents(spark, data_dir)
    base_path = new_scratch_path(spark, "reporting")
    database = create_scratch_database(spark, f"{base_path}/published")
    for snapshot in (
        documents.where(F.col("ingested_at") < FIRST_SERVING_LOAD),
        documents,
    ):
        publish_reports(snapshot, database, f"{base_path}/staged")
    return dashboard_panels(database, as_of)


def monthly_revenue_close(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and store every monthly close, showing how late orders and refunds restate earlier months."""
    close_store = MonthlyCloseStore(spark, new_scratch_path(spark, "closes"))
    close_store.close(read_documents(spark, data_dir))
    return close_store.read()


def sales_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales star schema and return the facts joined to the product and payer dimensions."""
    star = build_sales_star(
        read_documents(spark, data_dir), read_table(spark, data_dir, "product_catalog")
    )
    return star.publish(new_scratch_path(spark, "sales")).drill_down()


def _create_reporting_tables(spark: SparkSession) -> ReportingTables:
    return ReportingTables(new_scratch_path(spark, "reporting"))
