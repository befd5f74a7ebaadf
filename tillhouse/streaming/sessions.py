"""Sessionize orders with support for late-arriving data.

Spark's built-in session windows are emitted only after a watermark closes them. Sessions are persisted in a
table instead, so an arbitrarily late order can still extend a session or merge two.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import non_empty
from tillhouse.functions.times import add_seconds, utc_date
from tillhouse.lake.orders import extract_order_states
from tillhouse.schemas import DATE, TIMESTAMP, LONG, STRING, record
from tillhouse.sources.scratch import cached
from tillhouse.sources.versioned import DELETED, AppendLog, KeyedTable
from tillhouse.streaming.runtime import StreamRun

SESSION_GAP_SECONDS = 30 * 60

_EVENT_SCHEMA = record(
    payer_id=STRING, order_id=STRING, created_at=TIMESTAMP, order_date=DATE
)
_SESSION_SCHEMA = record(
    payer_id=STRING, session_start=TIMESTAMP, session_end=TIMESTAMP, orders=LONG
)


class PayerSessions:
    """Stores the sessions and the events already counted in them."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.events = AppendLog(
            spark, f"{location}/events", _EVENT_SCHEMA, locator="order_date"
        )
        self.sessions = KeyedTable(
            spark,
            f"{location}/sessions",
            _SESSION_SCHEMA,
            ["payer_id", "session_start"],
        )

    def update(self, events: DataFrame, batch_id: int) -> None:
        """Process one micro-batch against both tables' pre-batch snapshots, so a retry computes the same changes."""
        new_events = self.events.write_unseen(batch_id, events)
        with cached(new_events.select("payer_id").distinct()) as payers:
            existing_sessions = self.sessions.read_for_update(payers, before=batch_id)
            self.sessions.merge(
                _compute_session_changes(existing_sessions, new_events), batch_id
            )


def maintain_payer_sessions(
    documents: DataFrame, location: str, run: StreamRun
) -> DataFrame:
    """Incrementally sessionize each payer's orders, splitting on gaps of over 30 minutes, and return the sessions."""
    events = (
        extract_order_states(documents, "payer_id", "created_at")
        .where(
            non_empty("order_id")
            & non_empty("payer_id")
            & F.col("created_at").isNotNull()
        )
        .withColumn("order_date", utc_date("created_at"))
        .select(*_EVENT_SCHEMA.fieldNames())
    )
    tables = PayerSessions(documents.sparkSession, location)
    run.execute(events.writeStream.foreachBatch(tables.update), location)
    return tables.sessions.read()


def _compute_session_changes(
    existing_sessions: DataFrame, events: DataFrame
) -> DataFrame:
    """Return upserts for new or changed sessions, and tombstones for existing sessions merged into them.

    Events in the same 30-minute time bucket always share a session, so they are pre-aggregated. The window functions
    then process at most two rows per payer and bucket, even for high-volume payers.
    """
    time_bucket = F.floor(F.unix_seconds("created_at") / SESSION_GAP_SECONDS)
    partial_sessions = events.groupBy("payer_id", time_bucket).agg(
        F.min("created_at").alias("session_start"),
        F.max("created_at").alias("session_end"),
        F.count("*").alias("orders"),
    )
    intervals = existing_sessions.withColumn("is_new", F.lit(False)).union(
        partial_sessions.select(*existing_sessions.columns, F.lit(True))
    )

    payer_window = Window.partitionBy("payer_id").orderBy("session_start", "is_new")
    previous_end = F.max("session_end").over(
        payer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = F.coalesce(
        F.col("session_start") <= add_seconds(previous_end, SESSION_GAP_SECONDS),
        F.lit(False),
    )
    with_boundaries = intervals.withColumn(
        "opens_at", F.when(~within_gap, F.col("session_start"))
    )
    sessionized = with_boundaries.withColumn(
        "merged_start", F.max("opens_at").over(payer_window)
    )

    session_window = Window.partitionBy("payer_id", "merged_start")
    merged = sessionized.withColumns(
        {
            "session_end": F.max("session_end").over(session_window),
            "orders": F.sum("orders").over(session_window),
            "is_changed": F.max("is_new").over(session_window),
            DELETED: ~F.col("is_new")
            & (F.col("session_start") != F.col("merged_start")),
        }
    )
    return merged.where(
        F.col("is_changed") & (F.col("opens_at").isNotNull() | F.col(DELETED))
    )
