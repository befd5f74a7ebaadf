"""Match order documents with the API responses that confirm their status, regardless of arrival order.

Without a watermark, Spark's stream-stream join would keep both inputs in state indefinitely and send all rows
of a hot order to one task. Instead, both sides are persisted as narrow tables, and each micro-batch joins its
new rows with the stored rows from the same day and the adjacent day.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import json_values as js
from tillhouse.functions.text import non_empty
from tillhouse.functions.times import (
    SECONDS_PER_DAY,
    add_seconds,
    seconds_between,
    utc_date,
)
from tillhouse.lake.orders import extract_order_states
from tillhouse.operators.joins import salted_join
from tillhouse.schemas import DATE, TIMESTAMP, LONG, STRING, record
from tillhouse.service.http import is_success
from tillhouse.sources.scratch import cached
from tillhouse.sources.versioned import AppendLog
from tillhouse.streaming.runtime import StreamRun

_UPDATE_SCHEMA = record(
    doc_no=LONG,
    order_id=STRING,
    updated_at=TIMESTAMP,
    update_date=DATE,
    lake_status=STRING,
)
_FETCH_SCHEMA = record(
    response_no=LONG,
    order_id=STRING,
    fetched_at=TIMESTAMP,
    fetch_date=DATE,
    api_status=STRING,
)
_MATCH_SCHEMA = record(
    doc_no=LONG,
    response_no=LONG,
    order_id=STRING,
    delay_seconds=LONG,
    lake_status=STRING,
    api_status=STRING,
)
_JOIN_KEY = ("order_id", "update_date")


class FetchMatches:
    """Stores the matches, along with the updates and fetches that later records may still match."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.updates = AppendLog(
            spark, f"{location}/updates", _UPDATE_SCHEMA, locator="update_date"
        )
        self.fetches = AppendLog(
            spark, f"{location}/fetches", _FETCH_SCHEMA, locator="fetch_date"
        )
        self.matches = AppendLog(spark, f"{location}/matches", _MATCH_SCHEMA)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Each pair is emitted exactly once, in the batch where its second record arrives."""
        with cached(batch_df):
            updates = self.updates.write(
                batch_id, batch_df.where(F.col("doc_no").isNotNull())
            )
            fetches = self.fetches.write_unseen(
                batch_id, batch_df.where(F.col("response_no").isNotNull())
            )
        pairs = self._with_all_fetches(updates, batch_id).unionByName(
            self._with_earlier_updates(fetches, batch_id)
        )
        within_window = F.col("fetched_at").between(
            F.col("updated_at"), add_seconds("updated_at", SECONDS_PER_DAY)
        )
        matches = pairs.where(within_window).withColumn(
            "delay_seconds", seconds_between("updated_at", "fetched_at")
        )
        self.matches.write(batch_id, matches)

    def _with_all_fetches(self, updates: DataFrame, batch_id: int) -> DataFrame:
        fetches = self.fetches.read_days(
            updates.select(_explode_date_pair("update_date", +1)), before=batch_id + 1
        )
        exploded_fetches = fetches.withColumn(
            "update_date", _explode_date_pair("fetch_date", -1)
        )
        return salted_join(
            exploded_fetches,
            updates,
            _JOIN_KEY,
            left_id=["response_no"],
            right_id=["doc_no"],
        )

    def _with_earlier_updates(self, fetches: DataFrame, batch_id: int) -> DataFrame:
        exploded_fetches = fetches.withColumn(
            "update_date", _explode_date_pair("fetch_date", -1)
        )
        updates = self.updates.read_days(
            exploded_fetches.select("update_date"), before=batch_id
        )
        return salted_join(
            updates,
            exploded_fetches,
            _JOIN_KEY,
            left_id=["doc_no"],
            right_id=["response_no"],
        )


def append_fetch_matches(
    documents: DataFrame, responses: DataFrame, location: str, run: StreamRun
) -> DataFrame:
    """Append a row for each document and successful fetch within a day after its update; return the table."""
    updates = (
        extract_order_states(documents, "status")
        .where(non_empty("order_id") & F.col("updated_at").isNotNull())
        .withColumnRenamed("status", "lake_status")
        .withColumn("update_date", utc_date("updated_at"))
    )
    fetches = (
        js.with_json_object(responses.where(is_success()), "order", F.col("body"))
        .withColumns(
            {
                "api_status": js.get_string_at(F.col("order"), "$.status"),
                "fetch_date": utc_date("fetched_at"),
            }
        )
        .select(*_FETCH_SCHEMA.fieldNames())
    )
    tables = FetchMatches(documents.sparkSession, location)
    combined_stream = updates.unionByName(fetches, allowMissingColumns=True)
    run.execute(combined_stream.writeStream.foreachBatch(tables.update), location)
    return tables.matches.read()


def _explode_date_pair(date_col: str, offset_days: int) -> Column:
    """Explode a date into two rows: the date itself and the date shifted by `offset_days`."""
    return F.explode(F.array(date_col, F.date_add(date_col, offset_days)))
