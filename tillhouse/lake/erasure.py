"""Erase the PII of long-inactive payers from the Bronze and Silver layers. Orders and amounts are retained."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import non_empty
from tillhouse.lake.bronze import land_documents, read_landed
from tillhouse.lake.silver import (
    is_valid_silver_row,
    purchase_units,
    read_silver,
    rebuild_silver,
    to_silver,
)
from tillhouse.operators.joins import balanced_join
from tillhouse.operators.sieve import split_by_bloom_filter
from tillhouse.schemas import DOCUMENT
from tillhouse.sources import storage
from tillhouse.sources.scratch import Materializer, working_tables
from tillhouse.sources.tables import overwrite

log = logging.getLogger(__name__)

PII_FIELDS = ("name.given_name", "name.surname", "email_address", "payer_id")


@dataclass(frozen=True)
class ErasureStats:
    """Counts of the documents that still had PII to erase and of their Silver rows."""

    documents: int
    silver_rows: int


def erase_inactive_payers(
    spark: SparkSession, bronze: str, silver: str, cutoff: datetime
) -> ErasureStats:
    """Erase PII for payers whose uploads all predate the cutoff, and from pre-cutoff documents without a payer id.

    Affected batches are first staged with the PII removed. They then overwrite the Bronze batches, and Silver is
    rebuilt. If that step is interrupted, the next run completes it from the staged batches. Partitions retired by an
    earlier rebuild are stored outside Silver and are left to their expiration policy.
    """
    staging_path = f"{bronze}/_erasure/batches"
    pending_marker_path = f"{bronze}/_erasure/pending"

    def apply_staged_batches() -> None:
        storage.write_text_file(spark, pending_marker_path, "yes")
        land_documents(spark.read.schema(DOCUMENT).parquet(staging_path), bronze)
        rebuild_silver(read_landed(spark, bronze), silver)
        storage.write_text_file(spark, pending_marker_path, "")

    if storage.read_text_file(spark, pending_marker_path):
        apply_staged_batches()
    documents = _with_retention_columns(read_landed(spark, bronze), cutoff)
    actual_row_count = read_silver(spark, silver).count()
    with working_tables(spark, "erasure") as materialize:
        expected_row_count, active_payers, expired_pii_months = (
            _collect_retention_stats(documents, materialize)
        )
        if actual_row_count != expected_row_count:
            raise ValueError(
                f"{silver} does not hold exactly the rows of {bronze}, so rebuilding it would change them"
            )
        batches, observation = (
            _build_erased_batches(
                documents, active_payers, expired_pii_months, materialize
            ),
            Observation(),
        )
        batches = overwrite(
            batches.observe(observation, F.count_if("is_erased").alias("documents")),
            staging_path,
        )

    stats = ErasureStats(
        observation.get["documents"], to_silver(batches.where("is_erased")).count()
    )
    if stats.documents:
        apply_staged_batches()
    log.info("Erased at %s and %s: %s", bronze, silver, stats)
    return stats


def _with_retention_columns(bronze_df: DataFrame, cutoff: datetime) -> DataFrame:
    """Add the columns that determine erasure eligibility, plus `upload_month` for partition pruning."""
    is_before_cutoff = F.col("ingested_at") < cutoff
    has_pii = F.coalesce(*(f"payer.{field}" for field in PII_FIELDS)).isNotNull()
    return bronze_df.withColumns(
        {
            "payer_id": F.col("payer.payer_id"),
            "keeps_payer": non_empty("payer.payer_id") & ~is_before_cutoff,
            "has_old_data": is_before_cutoff & has_pii,
            "upload_month": F.concat_ws("-", "year", "month"),
        }
    )


def _collect_retention_stats(
    documents: DataFrame, materialize: Materializer
) -> tuple[int, DataFrame, list[str]]:
    """Compute the expected Silver row count, the active payers and the months with pre-cutoff PII in one pass.

    Only the ids of active payers are written to the working table.
    """
    grouped = purchase_units(documents, keep_unitless=True).groupBy(
        F.when(F.col("keeps_payer"), F.col("payer_id")).alias("payer_id"),
        F.when(F.col("has_old_data"), F.col("upload_month")).alias("old_month"),
    )
    stats_df = materialize(
        grouped.agg(F.count_if(is_valid_silver_row()).alias("silver_rows"))
    )
    silver_row_count, expired_pii_months = stats_df.agg(
        F.sum("silver_rows"), F.collect_set("old_month")
    ).first()
    active_payers = stats_df.where(F.col("payer_id").isNotNull()).select(
        "payer_id", F.lit(True).alias("is_active")
    )
    return silver_row_count or 0, active_payers, expired_pii_months


def _build_erased_batches(
    documents: DataFrame,
    active_payers: DataFrame,
    expired_pii_months: Sequence[str],
    materialize: Materializer,
) -> DataFrame:
    """Return all documents in the affected batches, with PII set to null in those flagged `is_erased`.

    Eligible documents are identified from a narrow projection, so few others are joined to the payers as full rows.
    """
    redacted_payer = F.col("payer")
    for field in PII_FIELDS:
        redacted_payer = redacted_payer.withField(field, F.lit(None).cast("string"))

    def flag_for_erasure(df: DataFrame) -> DataFrame:
        joined_df = balanced_join(
            df, active_payers, ["payer_id"], "left", left_id=["doc_no"]
        )
        return joined_df.withColumn(
            "is_erased", F.col("has_old_data") & F.col("is_active").isNull()
        )

    expired_df = documents.where(
        F.col("upload_month").isin(*expired_pii_months) & F.col("has_old_data")
    )
    erasure_keys = materialize(
        flag_for_erasure(expired_df)
        .where("is_erased")
        .select("batch", "batch_id", "doc_no")
    )
    batches = materialize(erasure_keys.select("batch", "batch_id").distinct())
    # Filter on literal batch values for partition pruning; the join alone would drop other batches only after parsing.
    pruned_df = documents.where(
        F.col("batch").isin([row.batch for row in batches.collect()])
    )
    affected_df = balanced_join(
        pruned_df, batches, ["batch", "batch_id"], left_id=["doc_no"]
    )
    candidates_df, unchanged_df = split_by_bloom_filter(
        affected_df, erasure_keys, ["batch_id", "doc_no"]
    )
    redacted_df = flag_for_erasure(candidates_df).withColumn(
        "payer", F.when(F.col("is_erased"), redacted_payer).otherwise(F.col("payer"))
    )
    fields = DOCUMENT.fieldNames()
    return redacted_df.select(*fields, "is_erased").union(
        unchanged_df.select(*fields, F.lit(False))
    )
