"""Lake jobs that run on a directory of input tables. Persisted output is written to a new scratch directory."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.lake import bronze, gold, history, raw_files
from tillhouse.lake.erasure import erase_inactive_payers
from tillhouse.lake.incremental import CurrentOrdersTable, IncrementalSummary
from tillhouse.lake.silver import (
    is_first_document_row,
    purchase_units,
    read_silver,
    rebuild_silver,
    to_silver,
)
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import overwrite, read_documents, read_uploads

# Ingestion time cutoffs that the incremental jobs use to split the documents into loads.
MID_YEAR = datetime(2024, 7, 1, tzinfo=UTC)
DECEMBER = datetime(2024, 12, 1, tzinfo=UTC)


def bronze_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land all documents as JSON, replay the last batch to simulate a retry, and return the Bronze counts."""
    documents = read_documents(spark, data_dir)
    bronze_path = new_scratch_path(spark, "bronze")
    bronze.land_documents(documents, bronze_path)
    last_batch_id = documents.agg(F.max("batch_id")).first()[0]
    bronze.land_documents(
        documents.where(F.col("batch_id") == F.lit(last_batch_id)), bronze_path
    )
    return bronze.landing_inventory(bronze.read_landed(spark, bronze_path))


def bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the documents in Bronze, flatten the JSON into the Silver table, and return Silver."""
    lake_path = new_scratch_path(spark, "lake")
    bronze.land_documents(read_documents(spark, data_dir), f"{lake_path}/bronze")
    rebuild_silver(
        bronze.read_landed(spark, f"{lake_path}/bronze"), f"{lake_path}/silver"
    )
    return read_silver(spark, f"{lake_path}/silver")


def bronze_files_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the Silver table from raw JSON files, quarantining malformed files and records with type mismatches."""
    lake_path = new_scratch_path(spark, "lake")
    files = raw_files.get_current_files(read_uploads(spark, data_dir))
    raw_files.rebuild_silver_from_files(
        files, f"{lake_path}/silver", f"{lake_path}/quarantine"
    )
    return read_silver(spark, f"{lake_path}/silver")


def bronze_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw JSON record with its source file and whether it conforms to the order schema."""
    return raw_files.scan_records(
        raw_files.get_current_files(read_uploads(spark, data_dir))
    )


def order_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the first 100 documents as JSON for inspection, and return a summary row for each."""
    sample = bronze.export_sample(
        read_documents(spark, data_dir), new_scratch_path(spark, "sample")
    )
    unit_count = F.array_size("purchase_units").alias("unit_count")
    return sample.select("doc_no", "id", "status", "create_time", unit_count).orderBy(
        "doc_no"
    )


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write Silver, build the four Gold tables from it, and return their union."""
    lake_path = new_scratch_path(spark, "lake")
    rebuild_silver(read_documents(spark, data_dir), f"{lake_path}/silver")
    gold.rebuild_gold(read_silver(spark, f"{lake_path}/silver"), f"{lake_path}/gold")
    summaries = {
        table.name: gold.read_gold(spark, f"{lake_path}/gold", table)
        for table in gold.GOLD_TABLES
    }
    return gold.union_summaries(summaries)


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and refunds by day."""
    return _build_gold_summary(spark, data_dir, gold.DAILY_REVENUE)


def daily_revenue_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, revenue and refunds by day and currency, so amounts are never summed across currencies."""
    return gold.summarize(
        to_silver(read_documents(spark, data_dir)),
        gold.DAILY_REVENUE,
        also_by=["currency"],
    )


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, completed revenue and refund rate by product category."""
    return _build_gold_summary(spark, data_dir, gold.CATEGORY_SUMMARY)


def payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and completed revenue by payment method."""
    return _build_gold_summary(spark, data_dir, gold.PAYMENT_SUMMARY)


def country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders and completed revenue by payer country."""
    return _build_gold_summary(spark, data_dir, gold.COUNTRY_SUMMARY)


def current_orders_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the documents into a table of latest order states in three loads, then replay the second load."""
    documents = read_documents(spark, data_dir)
    ingested_at = F.col("ingested_at")
    first = ingested_at < MID_YEAR
    second = (ingested_at >= MID_YEAR) & (ingested_at < DECEMBER)
    third = ingested_at >= DECEMBER
    orders = CurrentOrdersTable(spark, new_scratch_path(spark, "current-orders"))
    for load_filter in (first, second, third, second):
        orders.merge(documents.where(load_filter))
    return orders.read()


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily summary as of December, refresh it incrementally, and report which days changed.

    The refresh receives all documents and uses the ledger of applied uploads to skip those already processed.
    """
    documents = read_documents(spark, data_dir)
    summary = IncrementalSummary(
        spark, new_scratch_path(spark, "gold-totals"), gold.DAILY_REVENUE
    )
    summary.apply(documents.where(F.col("ingested_at") < DECEMBER))
    refresh_load_id = summary.next_load()
    summary.apply(documents)
    return summary.read(changes_since=refresh_load_id)


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each order's status history with validity periods."""
    periods = history.order_status_history(read_documents(spark, data_dir))
    return overwrite(periods, new_scratch_path(spark, "status-history"))


def payer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 payer dimension, tracking changes to email address and country."""
    versions = history.payer_history(read_documents(spark, data_dir))
    return overwrite(versions, new_scratch_path(spark, "payer-history"))


def payer_data_erasure(
    spark: SparkSession, data_dir: str, cutoff: datetime = MID_YEAR
) -> DataFrame:
    """Write Bronze and Silver, erase payers inactive since `cutoff`, and return the resulting rows of both layers."""
    lake_path = new_scratch_path(spark, "lake")
    bronze_path = f"{lake_path}/bronze"
    silver_path = f"{lake_path}/silver"
    bronze.land_documents(read_documents(spark, data_dir), bronze_path)
    rebuild_silver(bronze.read_landed(spark, bronze_path), silver_path)
    erase_inactive_payers(spark, bronze_path, silver_path, cutoff)

    output_columns = (
        "order_id",
        "payer_id",
        "payer_name",
        "payer_email",
        "country_code",
    )
    bronze_df = purchase_units(
        bronze.read_landed(spark, bronze_path), keep_unitless=True
    ).where(is_first_document_row())
    silver_df = read_silver(spark, silver_path).select(
        F.lit("silver").alias("layer"), *output_columns, "total_amount"
    )
    return silver_df.union(
        bronze_df.select(F.lit("bronze"), *output_columns, F.lit(None))
    )


def _build_gold_summary(
    spark: SparkSession, data_dir: str, table: gold.GoldTable
) -> DataFrame:
    return gold.summarize(to_silver(read_documents(spark, data_dir)), table).orderBy(
        table.reading_order()
    )
