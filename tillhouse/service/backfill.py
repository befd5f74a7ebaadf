"""Backfill missing or outdated orders in the lake from the order service's responses."""

import logging
import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import json_values as js
from tillhouse.functions.evaluation import evaluate_once
from tillhouse.functions.money import parse_amounts, sum_amounts
from tillhouse.functions.text import non_empty
from tillhouse.functions.times import parse_time
from tillhouse.lake.bronze import land_documents, read_landed
from tillhouse.lake.orders import current_orders
from tillhouse.lake.silver import append_silver, to_silver
from tillhouse.operators.latest import get_latest_per_key
from tillhouse.schemas import MONEY, ORDER
from tillhouse.service.http import is_success
from tillhouse.sources import storage
from tillhouse.sources.scratch import stored

log = logging.getLogger(__name__)


def backfill(
    responses: DataFrame, bronze: str, silver: str, load_time: datetime | None = None
) -> DataFrame:
    """Land the orders from `find_orders_to_backfill` as a new batch, append their units to Silver, and return them.

    Reruns are idempotent. A marker file holds the batch id until the Silver append completes, so the next run can
    finish an interrupted one. Document numbers descend from below all existing ones, so they never collide with
    those of a later upload, and the later upload wins any tie.
    """
    spark = responses.sparkSession
    marker_path = f"{bronze}/_backfill/pending"
    _finish_pending_batch(spark, marker_path, bronze, silver)
    bronze_df = read_landed(spark, bronze)
    orders = stored(
        find_orders_to_backfill(responses, bronze_df).withColumn(
            "serial", F.monotonically_increasing_id()
        ),
        "backfill",
    )
    if not orders.isEmpty():
        batch_id = f"backfill-{uuid.uuid4().hex}"
        min_doc_no = bronze_df.agg(F.least(F.min("doc_no"), F.lit(0))).first()[0]
        metadata = {
            "batch_id": F.lit(batch_id),
            "ingested_at": F.lit(load_time or datetime.now(UTC)),
        }
        documents = orders.select(
            (min_doc_no - 1 - F.col("serial")).alias("doc_no"), "order.*"
        ).withColumns(metadata)
        storage.write_text_file(spark, marker_path, batch_id)
        log.info(
            "Backfilled %d orders as %s", land_documents(documents, bronze), batch_id
        )
        _finish_pending_batch(spark, marker_path, bronze, silver)

    amounts = F.col("order.purchase_units.amount.value")
    return orders.select(
        "order_id",
        "response_no",
        "reason",
        "lake_status",
        "order.status",
        "updated_at",
        F.coalesce(F.array_size(parse_amounts(amounts)), F.lit(0))
        .cast("long")
        .alias("silver_rows"),
        sum_amounts(amounts).cast(MONEY).alias("amount"),
    )


def find_orders_to_backfill(responses: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the latest valid response for each order that is missing or outdated in the lake."""
    body = F.col("parsed")
    parsed_df = js.with_json_object(
        responses.where(is_success() & non_empty("order_id")), "parsed", F.col("body")
    )
    typed_df = parsed_df.withColumn(
        "order",
        evaluate_once(F.when(js.conforms_to_type(body, ORDER), body.try_cast(ORDER))),
    )
    valid_df = typed_df.select("order_id", "fetched_at", "response_no", "order").where(
        "`order`.id = order_id"
    )
    latest_df = get_latest_per_key(
        valid_df, ["order_id"], ["fetched_at", "response_no"]
    )

    lake_df = current_orders(documents, "status").withColumnsRenamed(
        {"status": "lake_status", "updated_at": "lake_time"}
    )
    updated_at = F.col("updated_at")
    is_newer = F.coalesce(updated_at > F.col("lake_time"), updated_at.isNotNull())
    return (
        latest_df.withColumn("updated_at", parse_time(F.col("order.update_time")))
        .join(lake_df, "order_id", "left")
        .withColumn(
            "reason",
            F.when(F.col("doc_no").isNull(), "missing").when(is_newer, "outdated"),
        )
        .where(F.col("reason").isNotNull())
        .select(
            "order_id", "response_no", "reason", "lake_status", "updated_at", "order"
        )
    )


def _finish_pending_batch(
    spark: SparkSession, note: str, bronze: str, silver: str
) -> None:
    if batch_id := storage.read_text_file(spark, note):
        append_silver(
            to_silver(read_landed(spark, bronze).where(F.col("batch") == batch_id)),
            silver,
            batch_id,
        )
        storage.write_text_file(spark, note, "")
