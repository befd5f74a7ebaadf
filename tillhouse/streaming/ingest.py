"""Streaming ingestion into plain Parquet tables with exactly-once appends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import non_empty
from tillhouse.lake.silver import (
    append_silver,
    is_silver_folder,
    read_silver,
    to_silver,
)
from tillhouse.operators.sieve import split_by_bloom_filter
from tillhouse.sources.partitioned import append_once
from tillhouse.sources.scratch import working_tables
from tillhouse.sources.versioned import AppendLog
from tillhouse.streaming.runtime import StreamRun

# Deduplication key: documents with the same raw values in these fields represent the same order state.
STATE_KEY = ("id", "status", "update_time")


def append_to_silver(documents: DataFrame, silver: str, run: StreamRun) -> DataFrame:
    """Append incoming documents to the Silver table, which a batch job may have created, and return the table."""
    spark = documents.sparkSession
    stream_id = run.pair_with(silver, may_have_rows=is_silver_folder(spark, silver))

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_silver(batch_df, silver, f"stream-{stream_id}/{batch_id}")

    run.execute(to_silver(documents).writeStream.foreachBatch(append_batch), silver)
    return read_silver(spark, silver)


def append_distinct_states(
    documents: DataFrame, location: str, run: StreamRun
) -> DataFrame:
    """Append one full document per order state, dropping duplicates however late they arrive, and return the table.

    Previously seen states are tracked in a narrow table. Duplicates are detected from the keys alone, and documents
    known to be unique are written without a shuffle. Partial aggregation deduplicates within each task first, so a
    frequently resent document does not create a hot key.
    """
    spark = documents.sparkSession
    seen_states = AppendLog(
        spark, f"{location}/_seen", documents.select(*STATE_KEY).schema
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        state_hash = F.xxhash64(*STATE_KEY).alias("state_hash")
        new_states = seen_states.write_unseen(batch_id, batch_df).select(
            *STATE_KEY, state_hash
        )
        incoming = batch_df.select(
            *STATE_KEY, state_hash, F.struct("*").alias("document")
        )
        with working_tables(batch_df.sparkSession, "copies") as materialize:
            duplicate_hashes = materialize(
                _find_hashes_with_duplicates(incoming, new_states)
            )
            possible_duplicates, unique_rows = split_by_bloom_filter(
                incoming, duplicate_hashes, ["state_hash"]
            )
            deduplicated = _get_first_documents(
                possible_duplicates,
                split_by_bloom_filter(new_states, duplicate_hashes, ["state_hash"])[0],
            )
            append_once(
                unique_rows.select("document.*").union(deduplicated),
                location,
                str(batch_id),
            )

    run.execute(
        documents.where(non_empty("id")).writeStream.foreachBatch(append_batch),
        location,
    )
    return spark.read.schema(documents.schema).parquet(location)


def _find_hashes_with_duplicates(
    incoming: DataFrame, new_states: DataFrame
) -> DataFrame:
    """Return each `state_hash` with more documents than new states. For other hashes, every document is a new state."""
    count_deltas = incoming.select("state_hash", F.lit(1).alias("surplus")).union(
        new_states.select("state_hash", F.lit(-1))
    )
    return (
        count_deltas.groupBy("state_hash")
        .agg(F.sum("surplus").alias("surplus"))
        .where(F.col("surplus") > 0)
    )


def _get_first_documents(incoming: DataFrame, new_states: DataFrame) -> DataFrame:
    """Return the first document for each new state. Aggregating a union takes one shuffle; a join would add another."""
    combined = incoming.unionByName(
        new_states.withColumn("is_unseen", F.lit(True)), allowMissingColumns=True
    )
    states = combined.groupBy(*STATE_KEY).agg(
        F.min_by("document", "document.doc_no").alias("document"),
        F.bool_or("is_unseen").alias("is_unseen"),
    )
    return states.where("is_unseen").select("document.*")
