"""Run the streaming jobs by replaying a folder of input tables in several micro-batches, with a restart in between."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.sources.tables import read_documents, read_table
from tillhouse.streaming import fetch_match, ingest, sessions, status_totals, summaries
from tillhouse.streaming.replay import replay


def stream_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming documents to Silver, exactly once across restarts."""
    return replay(ingest.append_to_silver, read_documents(spark, data_dir))


def stream_order_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the document stream to one row per order state."""
    states = replay(ingest.append_distinct_states, read_documents(spark, data_dir))
    return states.select(
        F.col("id").alias("order_id"), "status", "update_time", "doc_no"
    )


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the daily revenue summary, attributing late orders to their event date."""
    return replay(summaries.maintain_daily_revenue, read_documents(spark, data_dir))


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality violations per upload day as documents arrive."""
    return replay(summaries.maintain_quality_counts, read_documents(spark, data_dir))


def stream_refund_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the refund rate per category over a 7-day sliding window of order updates."""
    return replay(summaries.maintain_refund_rates, read_documents(spark, data_dir))


def stream_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain order counts and amounts per status, counting each order under its latest status."""
    return replay(status_totals.maintain_status_totals, read_documents(spark, data_dir))


def stream_payer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each payer's orders, merging two sessions when a late order closes the gap between them."""
    return replay(sessions.maintain_payer_sessions, read_documents(spark, data_dir))


def stream_fetch_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match order documents with the API responses fetched within a day after their update."""
    responses = read_table(spark, data_dir, "api_responses")
    return replay(
        fetch_match.append_fetch_matches, read_documents(spark, data_dir), responses
    )
