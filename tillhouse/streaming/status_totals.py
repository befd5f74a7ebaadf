"""Running totals per status, where a newer document can move an order to a different group.

Streaming aggregations do not support retractions, so order states are persisted in a table instead, and
each micro-batch applies its delta to the totals.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import wide_sum
from tillhouse.lake.orders import current_orders, supersedes
from tillhouse.schemas import TIMESTAMP, LONG, MONEY, STRING, WIDE_MONEY, record
from tillhouse.sources.scratch import cached
from tillhouse.sources.versioned import DELETED, KeyedTable
from tillhouse.streaming.runtime import StreamRun

_GROUP_KEY = ("status", "currency")
_STATE_SCHEMA = record(
    order_id=STRING,
    updated_at=TIMESTAMP,
    doc_no=LONG,
    status=STRING,
    currency=STRING,
    amount=WIDE_MONEY,
)
_TOTAL_SCHEMA = record(
    status=STRING, currency=STRING, orders=LONG, total_amount=WIDE_MONEY
)


class StatusTotals:
    """Stores the totals per status and currency, and the order states they are derived from."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.states = KeyedTable(
            spark, f"{location}/states", _STATE_SCHEMA, ["order_id"]
        )
        self.totals = KeyedTable(spark, f"{location}/totals", _TOTAL_SCHEMA, _GROUP_KEY)

    def update(self, documents: DataFrame, batch_id: int) -> None:
        """Process one micro-batch against both tables' pre-batch snapshots, so a retry computes the same changes."""
        with (
            cached(current_orders(documents, *_GROUP_KEY, "amount")) as incoming,
            cached(
                self.states.with_stored(incoming, before=batch_id).where(
                    supersedes(F.col("stored"))
                )
            ) as changes,
        ):
            self.states.merge(changes, batch_id)
            self.totals.merge(self._moved_totals(changes, batch_id), batch_id)

    def _moved_totals(self, changes: DataFrame, batch_id: int) -> DataFrame:
        additions = changes.select(*_GROUP_KEY, F.lit(1), "amount")
        retractions = (
            changes.dropna(subset="stored")
            .select("stored.*")
            .select(*_GROUP_KEY, F.lit(-1), -F.col("amount"))
        )
        return (
            self.totals.read(before=batch_id)
            .union(additions)
            .union(retractions)
            .groupBy(*_GROUP_KEY)
            .agg(
                F.sum("orders").alias("orders"),
                wide_sum("total_amount").alias("total_amount"),
            )
            .withColumn(DELETED, F.col("orders") == 0)
        )


def maintain_status_totals(
    documents: DataFrame, location: str, run: StreamRun
) -> DataFrame:
    """Maintain and return the count and total amount of current orders per status and currency."""
    tables = StatusTotals(documents.sparkSession, location)
    run.execute(documents.writeStream.foreachBatch(tables.update), location)
    return tables.totals.read().withColumn(
        "total_amount", F.col("total_amount").cast(MONEY)
    )
