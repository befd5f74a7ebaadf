"""Incremental tables that merge new uploads without a full rebuild. Each load writes only the rows it changes."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.lake.gold import (
    ADDITIVE_METRIC_TYPES,
    DAILY_REVENUE,
    GOLD_TABLES,
    GoldTable,
    additive_aggregates,
    with_order_date,
    write_gold,
)
from tillhouse.lake.orders import current_orders, supersedes
from tillhouse.lake.silver import to_silver
from tillhouse.operators.joins import balanced_join
from tillhouse.schemas import TIMESTAMP, LONG, MONEY, STRING, WIDE_MONEY, record
from tillhouse.sources.parallel import run_in_parallel
from tillhouse.sources.scratch import cached
from tillhouse.sources.versioned import AppendLog, KeyedTable

log = logging.getLogger(__name__)

_ORDER_STATE_SCHEMA = record(
    order_id=STRING,
    doc_no=LONG,
    status=STRING,
    payer_id=STRING,
    created_at=TIMESTAMP,
    updated_at=TIMESTAMP,
    amount=WIDE_MONEY,
    first_ingested_at=TIMESTAMP,
)
_UPLOAD_KEY = ["batch_id", "ingested_at"]
_LEDGER_SCHEMA = record(
    batch_id=STRING,
    ingested_at=TIMESTAMP,
    content=record(documents=LONG, checksum=LONG),
)


class UploadConflictError(ValueError):
    """Raised when an already applied upload is replayed with different documents."""


class CurrentOrdersTable:
    """Persisted latest state of every order. Handles late, duplicate and out-of-order loads."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.table = KeyedTable(spark, location, _ORDER_STATE_SCHEMA, ["order_id"])

    def read(self) -> DataFrame:
        """Return one row per order."""
        return self.table.read().withColumn("amount", F.col("amount").cast(MONEY))

    def merge(self, documents: DataFrame) -> None:
        """Upsert orders, updating existing rows only if the load has a newer state or an earlier ingestion time."""
        attributes = ("status", "payer_id", "created_at", "amount", "ingested_at")
        latest_orders = current_orders(
            documents, *attributes, first_ingested_at=F.min("ingested_at")
        ).drop("ingested_at")
        stored_state = F.col("stored")
        first_ingested_at = F.least("first_ingested_at", "stored.first_ingested_at")
        latest_state = F.when(
            supersedes(stored_state), F.struct(*_ORDER_STATE_SCHEMA.fieldNames())
        ).otherwise(stored_state)
        merged_state = latest_state.withField("first_ingested_at", first_ingested_at)
        with cached(latest_orders) as incoming_df:
            changed_df = self.table.with_stored(incoming_df).where(
                ~merged_state.eqNullSafe(stored_state)
            )
            self.table.merge(
                changed_df.select(merged_state.alias("order")).select("order.*")
            )


class IncrementalSummary:
    """A Gold table maintained as running totals, with a ledger of the uploads already applied.

    An upload is identified by `batch_id` and `ingested_at`, and must be applied in full. The ledger records its
    document count and checksum, and replaying it with different documents fails before any write. A load's ledger
    entry is written first but takes effect only once its totals are committed, so the two stay consistent after an
    interrupted run.
    """

    def __init__(
        self, spark: SparkSession, location: str, table: GoldTable = DAILY_REVENUE
    ) -> None:
        schema = record(
            **{table.key: table.key_type},
            **ADDITIVE_METRIC_TYPES,
            first_load=LONG,
            last_load=LONG,
        )
        self.table = table
        self.totals = KeyedTable(
            spark, f"{location}/{table.name}/totals", schema, [table.key]
        )
        self.ledger = AppendLog(
            spark, f"{location}/{table.name}/uploads", _LEDGER_SCHEMA
        )

    def next_load(self) -> int:
        """Return the version number for the next load that contains new uploads."""
        return self.totals.next_version()

    def apply(self, documents: DataFrame) -> int:
        """Add unprocessed uploads to the totals of the affected groups, and return the number of uploads applied."""
        load_version = self.next_load()
        fingerprint = F.struct(
            F.count("*").alias("documents"),
            F.bit_xor(F.xxhash64("doc_no")).alias("checksum"),
        )
        applied_uploads = self.ledger.read(before=load_version).withColumnRenamed(
            "content", "known"
        )
        with cached(
            documents.groupBy(*_UPLOAD_KEY)
            .agg(fingerprint.alias("content"))
            .join(applied_uploads, _UPLOAD_KEY, "left")
        ) as incoming_uploads:
            if conflict := incoming_uploads.where(
                F.col("content") != F.col("known")
            ).first():
                raise UploadConflictError(
                    f"batch {conflict.batch_id} was applied with {conflict.known.documents} documents and now has "
                    f"{conflict.content.documents} or different ones; build the totals anew at another location"
                )
            new_uploads = self.ledger.write(
                load_version, incoming_uploads.where(F.col("known").isNull())
            )
        new_upload_count, min_ingested_micros = new_uploads.agg(
            F.count("*"), F.unix_micros(F.min("ingested_at"))
        ).first()
        if new_upload_count:
            # The join alone would select the same documents; this filter lets the scan skip older files.
            recent_df = documents.where(
                F.col("ingested_at") >= F.timestamp_micros(F.lit(min_ingested_micros))
            )
            self._add(
                balanced_join(
                    recent_df,
                    new_uploads.select(*_UPLOAD_KEY),
                    _UPLOAD_KEY,
                    left_id=["doc_no"],
                ),
                load_version,
            )
        log.info(
            "Summary at %s: applied %d new uploads", self.totals.root, new_upload_count
        )
        return new_upload_count

    def read(self, changes_since: int = 0) -> DataFrame:
        """Return the Gold table with `change`, each group's change type since load `changes_since` (inclusive)."""
        change_type = (
            F.when(F.col("first_load") >= changes_since, "new")
            .when(F.col("last_load") >= changes_since, "restated")
            .otherwise("unchanged")
        )
        return self.table.present(
            self.totals.read().withColumn("change", change_type), "change"
        )

    def _add(self, documents: DataFrame, load_version: int) -> None:
        increment_df = (
            with_order_date(to_silver(documents))
            .groupBy(self.table.key)
            .agg(*additive_aggregates())
        )
        versioned_df = increment_df.withColumns(
            {"first_load": F.lit(load_version), "last_load": F.lit(load_version)}
        )
        grouped = self.totals.read().unionByName(versioned_df).groupBy(self.table.key)
        totals = grouped.agg(
            *[F.sum(metric).alias(metric) for metric in ADDITIVE_METRIC_TYPES],
            F.min("first_load").alias("first_load"),
            F.max("last_load").alias("last_load"),
        )
        self.totals.merge(
            totals.where(F.col("last_load") == load_version), load_version
        )


def refresh_gold(documents: DataFrame, totals_path: str, gold_path: str) -> None:
    """Add new uploads to the running totals of all four Gold tables, and overwrite Gold with the result.

    This produces the same tables as `rebuild_gold`, but the cost scales with the new uploads, not the full history.
    """

    def refresh_table(table: GoldTable) -> None:
        summary = IncrementalSummary(documents.sparkSession, totals_path, table)
        summary.apply(documents)
        write_gold(summary.read().drop("change"), gold_path, table)

    run_in_parallel(documents.sparkSession, refresh_table, GOLD_TABLES)
