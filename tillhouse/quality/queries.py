"""Entry points that run the quality jobs on a directory of input tables. Output goes to a new scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.lake.gold import rebuild_gold
from tillhouse.lake.raw_files import (
    get_current_files,
    validate_records,
    write_silver_and_quarantine,
)
from tillhouse.lake.silver import read_silver, to_silver
from tillhouse.quality import (
    accounting,
    drift,
    files,
    gates,
    listings,
    profiles,
    report,
)
from tillhouse.sources.scratch import cached, new_scratch_path
from tillhouse.sources.tables import overwrite, read_documents, read_table, read_uploads


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build Silver and Gold from the raw files, run the twenty checks across all three layers, and write the report."""
    lake_root = new_scratch_path(spark, "lake")
    with cached(
        validate_records(_read_raw_files(spark, data_dir), report.bronze_facts())
    ) as records:
        write_silver_and_quarantine(
            records, f"{lake_root}/silver", f"{lake_root}/quarantine"
        )
        rebuild_gold(read_silver(spark, f"{lake_root}/silver"), f"{lake_root}/gold")
        results = overwrite(
            report.build_report_from_records(
                records, f"{lake_root}/silver", f"{lake_root}/gold"
            ),
            f"{lake_root}/report",
        )
    report.summarize_report(results)
    return results


def dq_json_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each raw file is a complete JSON array."""
    return files.json_shapes(_read_raw_files(spark, data_dir))


def dq_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw records that are missing a required key."""
    return files.records_missing_keys(_read_raw_files(spark, data_dir))


def bronze_overwrite_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders lost from Bronze because a later upload with the same name overwrote their file."""
    return files.overwrite_losses(read_uploads(spark, data_dir))


def bronze_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every field and JSON type in the raw files, with first and last seen times."""
    return drift.schema_drift(_read_raw_files(spark, data_dir))


def layer_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return data file counts and sizes per directory for each lake listing."""
    return listings.layer_manifest(read_table(spark, data_dir, "lake_listings"))


def dq_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each lake listing for missing data and report whether its daily run can proceed."""
    return listings.check_listings(read_table(spark, data_dir, "lake_listings"))


def stale_layer_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Silver and Gold files left over from earlier writes."""
    return listings.stale_files(read_table(spark, data_dir, "lake_listings"))


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid purchase units to Silver, quarantine the rest, and return the quarantined units with reasons."""
    documents = read_documents(spark, data_dir)
    lake_root = new_scratch_path(spark, "lake")
    quarantined = gates.quarantine_units(
        documents, f"{lake_root}/silver", f"{lake_root}/quarantine"
    )
    return quarantined.select(
        "doc_no", "unit_index", F.col("id").alias("order_id"), "reasons"
    )


def batch_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish to Silver only the batches within the invalid-document threshold, and return each batch's audit."""
    documents = read_documents(spark, data_dir)
    lake_root = new_scratch_path(spark, "lake")
    return gates.publish_batches(documents, f"{lake_root}/silver", f"{lake_root}/held")


def layer_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile document and unit counts between Bronze and Silver for each upload batch."""
    return accounting.layer_row_counts(read_documents(spark, data_dir))


def dq_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the duplicate order ids in Silver, distinguishing multiple units from resends and status changes."""
    return accounting.repeated_order_ids(read_documents(spark, data_dir))


def order_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order ids assigned to more than one order."""
    return accounting.order_id_collisions(read_documents(spark, data_dir))


def revenue_overcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each day's reported revenue comes from resent documents and superseded states."""
    return accounting.revenue_overcount(read_documents(spark, data_dir))


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile document arrival delays, which determine the lookback window a refresh needs."""
    return accounting.late_arrival_profile(read_documents(spark, data_dir))


def silver_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values, distinct counts and maximum lengths for every Silver column."""
    return profiles.profile_columns(to_silver(read_documents(spark, data_dir)))


def unit_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate sold units against catalog prices and categories, and their totals against price times quantity."""
    catalog = read_table(spark, data_dir, "product_catalog")
    return profiles.unit_price_audit(
        to_silver(read_documents(spark, data_dir)), catalog
    )


def _read_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_current_files(read_uploads(spark, data_dir))
