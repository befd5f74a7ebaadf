"""Silver layer: a flattened, typed table with one row per purchase unit."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.evaluation import evaluate_once
from tillhouse.functions.money import parse_amount, zero_amount
from tillhouse.functions.times import parse_time
from tillhouse.schemas import COMPLETED, REFUNDED, SILVER, STRING, record
from tillhouse.sources import storage
from tillhouse.sources.partitioned import (
    NULL_PARTITION,
    append_once,
    replace_partitions,
)

log = logging.getLogger(__name__)

SILVER_COLUMNS = tuple(SILVER.fieldNames())
PARTITION_COLUMN = "order_status"

_FALLBACK_PARTITION = "__OTHER__"
_STATUS_TEXT_COLUMN = "order_status_text"
_UNIT_FIELDS = {
    "product_name": "description",
    "product_category": "category",
    "quantity": "quantity",
    "payment_method": "payment_method",
    "currency": "amount.currency_code",
    "unit_price_text": "amount.breakdown.item_total.value",
}


@dataclass(frozen=True)
class SilverLoadStats:
    """Read and write counts for one rebuild of Silver."""

    documents_read: int
    rows_kept: int


def purchase_units(documents: DataFrame, *, keep_unitless: bool = False) -> DataFrame:
    """Return one row per purchase unit, unfiltered, with the document columns, `unit_index` and the Silver columns.

    With `keep_unitless`, a document with no units produces one row with a null `unit_index`.

    Only the amounts are exploded; other unit fields are looked up by index. Exploding the whole struct would
    prevent nested column pruning, so every query would read all fields, including long descriptions.
    """
    explode = F.posexplode_outer if keep_unitless else F.posexplode
    status = F.col("status")
    order_columns = {
        "order_id": F.col("id"),
        "order_status": F.when(status != "", status),
        "created_at": parse_time(F.col("create_time")),
        "updated_at": parse_time(F.col("update_time")),
        "payer_name": F.concat_ws(" ", "payer.name.given_name", "payer.name.surname"),
        "payer_email": F.col("payer.email_address"),
        "payer_id": F.col("payer.payer_id"),
        "country_code": F.col("payer.address.country_code"),
        "is_completed": status.eqNullSafe(COMPLETED),
        "is_refunded": status.eqNullSafe(REFUNDED),
    }
    unit_arrays = {
        name: F.col(f"purchase_units.{field}") for name, field in _UNIT_FIELDS.items()
    }
    return (
        documents.withColumns(order_columns | unit_arrays)
        .select(
            "*",
            explode("purchase_units.amount.value").alias("unit_index", "amount_text"),
        )
        .withColumns({name: F.get(name, "unit_index") for name in unit_arrays})
        .withColumn("total_amount", evaluate_once(parse_amount(F.col("amount_text"))))
        .withColumn("unit_price", parse_amount(F.col("unit_price_text")))
        .withColumn(
            "revenue",
            F.when(F.col("is_completed"), F.col("total_amount")).otherwise(
                zero_amount()
            ),
        )
    )


def is_unit() -> Column:
    """Return whether a `purchase_units` row is a unit, rather than the placeholder for a document with no units."""
    return F.col("unit_index").isNotNull()


def is_first_document_row() -> Column:
    """Return a predicate matching only the first row of each document in `purchase_units`, for counting documents."""
    return F.coalesce("unit_index", F.lit(0)) == 0


def is_valid_silver_row() -> Column:
    """Return whether a `purchase_units` row has the order ID and numeric amount that Silver requires."""
    return F.col("order_id").isNotNull() & F.col("total_amount").isNotNull()


def to_silver(documents: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten a batch or stream of order documents into Silver rows.

    Only units missing an order ID or a numeric amount are dropped. Duplicate documents, earlier order states,
    negative amounts and unparseable timestamps are retained for the data quality checks to detect.
    """
    return (
        purchase_units(documents)
        .where(is_valid_silver_row())
        .select(*SILVER_COLUMNS, *extra_columns)
    )


def write_silver(df: DataFrame, path: str) -> int:
    """Overwrite Silver, partitioned by status, and return the row count. A failed job leaves the old table intact."""
    return replace_partitions(_to_storage_layout(df), path, PARTITION_COLUMN)


def append_silver(df: DataFrame, path: str, load_id: str) -> None:
    """Append rows to Silver idempotently, skipping the write if `load_id` was already appended."""
    append_once(_to_storage_layout(df), path, load_id, PARTITION_COLUMN)


def _to_storage_layout(df: DataFrame) -> DataFrame:
    """Route statuses unsafe as directory names to the fallback partition, keeping the value in a separate column."""
    status = F.col(PARTITION_COLUMN)
    needs_fallback = ~status.rlike(r"\A[ -~]{1,64}\z") | status.isin(
        NULL_PARTITION, _FALLBACK_PARTITION
    )
    return df.withColumns(
        {
            _STATUS_TEXT_COLUMN: F.when(needs_fallback, status),
            PARTITION_COLUMN: F.when(needs_fallback, _FALLBACK_PARTITION).otherwise(
                status
            ),
        }
    )


def read_silver(spark: SparkSession, path: str) -> DataFrame:
    """Read Silver from its root path, so partition discovery restores the status column."""
    df = spark.read.schema(
        StructType(SILVER.fields + record(**{_STATUS_TEXT_COLUMN: STRING}).fields)
    ).parquet(path)
    if storage.exists(spark, f"{path}/{PARTITION_COLUMN}={_FALLBACK_PARTITION}"):
        # Use a union instead of a conditional expression to preserve partition pruning for status filters.
        is_fallback = F.col(PARTITION_COLUMN).eqNullSafe(_FALLBACK_PARTITION)
        df = df.where(~is_fallback).union(
            df.where(is_fallback).withColumn(
                PARTITION_COLUMN, F.col(_STATUS_TEXT_COLUMN)
            )
        )
    return df.select(*SILVER_COLUMNS)


def is_silver_folder(spark: SparkSession, path: str) -> bool:
    """Return whether `path` has only Silver partitions and no file sink metadata log, which would hide new files."""
    has_only_partitions = all(
        name.startswith(f"{PARTITION_COLUMN}=")
        for name in storage.list_visible_names(spark, path)
    )
    return has_only_partitions and not storage.exists(spark, f"{path}/_spark_metadata")


def rebuild_silver(documents: DataFrame, path: str) -> SilverLoadStats:
    """Overwrite Silver with the flattened documents, in a single pass and without a shuffle."""
    observation = Observation()
    rows_written = write_silver(
        to_silver(documents.observe(observation, F.count("*").alias("documents"))), path
    )
    stats = SilverLoadStats(observation.get["documents"], rows_written)
    log.info("Silver at %s: %s", path, stats)
    return stats
