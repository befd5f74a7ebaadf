"""Entry points that run the order service jobs on a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.lake.bronze import land_documents, read_landed
from tillhouse.lake.silver import rebuild_silver
from tillhouse.service import creation, lookup, reconciliation, reliability, saved_lists
from tillhouse.service.backfill import backfill
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_documents, read_table


def order_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nested JSON payload for each flat order creation request."""
    return creation.order_payloads(read_table(spark, data_dir, "order_requests"))


def order_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save and return the list of orders that the service created."""
    location = new_scratch_path(spark, "receipts")
    creation.save_receipts(read_table(spark, data_dir, "order_requests"), location)
    return creation.read_receipts(spark, location)


def order_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the fetched details of every saved order id."""
    return lookup.store_lookup(
        *_read_saved_orders_and_responses(spark, data_dir),
        new_scratch_path(spark, "lookup"),
    ).orders


def order_lookup_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved order ids that have no valid fetched order, with the reason."""
    return lookup.lookup_misses(*_read_saved_orders_and_responses(spark, data_dir))


def api_bronze_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each fetched order exists in the lake and matches its latest state there."""
    documents = read_documents(spark, data_dir)
    return reconciliation.reconcile_with_lake(
        *_read_saved_orders_and_responses(spark, data_dir), documents
    )


def saved_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders whose fetched amount or currency differs from the value recorded at creation."""
    return reconciliation.reconcile_with_receipts(
        *_read_saved_orders_and_responses(spark, data_dir)
    )


def fetch_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count order fetch failures, retries and recoveries per day."""
    return reliability.fetch_reliability(read_table(spark, data_dir, "api_responses"))


def saved_list_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the order list through an indented JSON array and flag the entries that the lookup matches."""
    (saved_orders, responses), location = _read_saved_orders_and_responses(
        spark, data_dir
    ), new_scratch_path(spark, "saved-list")
    saved_lists.write_saved_list(saved_orders, location)
    return lookup.mark_fetched(saved_lists.read_saved_list(spark, location), responses)


def api_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Bronze and Silver, then backfill and return the fetched orders that are missing or stale there."""
    lake_path = new_scratch_path(spark, "lake")
    land_documents(read_documents(spark, data_dir), f"{lake_path}/bronze")
    rebuild_silver(read_landed(spark, f"{lake_path}/bronze"), f"{lake_path}/silver")
    return backfill(
        read_table(spark, data_dir, "api_responses"),
        f"{lake_path}/bronze",
        f"{lake_path}/silver",
    )


def _read_saved_orders_and_responses(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "saved_orders"), read_table(
        spark, data_dir, "api_responses"
    )
