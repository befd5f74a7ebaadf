"""Quality gates that exclude invalid purchase units or batches from Silver and quarantine them."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import join_matching_names
from tillhouse.lake.silver import (
    SILVER_COLUMNS,
    is_unit,
    purchase_units,
    to_silver,
    write_silver,
)
from tillhouse.operators.joins import balanced_join
from tillhouse.quality import rules
from tillhouse.sources.scratch import checkpoint_to_scratch
from tillhouse.sources.tables import overwrite

MAX_BAD_PERCENT = 5


def quarantine_units(
    documents: DataFrame, silver_path: str, quarantine_path: str
) -> DataFrame:
    """Overwrite Silver with valid units and the quarantine with invalid ones, and return the quarantined rows.

    A quarantined row contains its document's raw fields, the raw `unit` and all applicable rejection `reasons`.
    A document without units is quarantined as one row with a null `unit_index`.
    """
    rejection_rules = {
        "missing_id": rules.missing_id(),
        "bad_status": rules.bad_status(),
        "bad_time": F.col("created_at").isNull(),
        "no_units": ~is_unit(),
        "bad_amount": is_unit() & F.col("total_amount").isNull(),
        "negative_amount": rules.negative_amount(),
        "bad_currency": is_unit() & rules.bad_currency(),
    }
    checked_df = purchase_units(documents, keep_unitless=True).withColumn(
        "reasons", join_matching_names(rejection_rules)
    )
    write_silver(
        checked_df.where(F.col("reasons") == "").select(*SILVER_COLUMNS), silver_path
    )

    raw_fields = [name for name in documents.columns if name != "purchase_units"]
    raw_unit = F.get("purchase_units", "unit_index").alias("unit")
    invalid_df = checked_df.where(F.col("reasons") != "").select(
        *raw_fields, "unit_index", raw_unit, "reasons"
    )
    return overwrite(invalid_df.hint("rebalance"), quarantine_path)


def audit_batches(
    documents: DataFrame, max_bad_percent: float = MAX_BAD_PERCENT
) -> DataFrame:
    """Count each batch's documents with a missing id or invalid status, and flag passing batches as `published`."""
    counts = documents.groupBy("batch_id").agg(
        F.count("*").alias("documents"),
        F.count_if(rules.missing_id()).alias("missing_ids"),
        F.count_if(rules.bad_status()).alias("invalid_statuses"),
        F.count_if(rules.missing_id() | rules.bad_status()).alias("bad_documents"),
    )
    threshold_percent = Decimal(str(max_bad_percent))
    return counts.withColumn(
        "published",
        F.col("bad_documents") * 100 <= F.col("documents") * threshold_percent,
    )


def publish_batches(
    documents: DataFrame,
    silver_path: str,
    quarantine_path: str,
    max_bad_percent: float = MAX_BAD_PERCENT,
) -> DataFrame:
    """Audit the batches, then overwrite Silver with passing ones and `quarantine_path` with the rest, unchanged.

    Returns the audit with each batch's `silver_rows`, counted from the written table, which retains
    `batch_id` for that purpose.
    """
    audit = checkpoint_to_scratch(audit_batches(documents, max_bad_percent))
    checked_df = balanced_join(
        documents,
        audit.select("batch_id", "published"),
        ["batch_id"],
        left_id=["doc_no"],
    )
    write_silver(to_silver(checked_df.where("published"), "batch_id"), silver_path)
    overwrite(
        checked_df.where(~F.col("published")).select(*documents.columns),
        quarantine_path,
    )

    silver_counts = (
        documents.sparkSession.read.schema("batch_id string")
        .parquet(silver_path)
        .groupBy("batch_id")
        .count()
    )
    silver_row_count = F.coalesce("count", F.lit(0)).alias("silver_rows")
    return audit.join(silver_counts, "batch_id", "left").select(
        *audit.columns, silver_row_count
    )
