"""Reliability metrics for the order service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import utc_date
from tillhouse.operators.timeline import Timeline
from tillhouse.service.http import TOO_MANY_REQUESTS, is_success


def fetch_reliability(responses: DataFrame) -> DataFrame:
    """Count fetch attempts, their outcomes, retries and successful retries per day.

    A retry is an attempt that follows a failed one for the same order. Log rows are deduplicated before counting.
    """
    attempts = responses.select(
        "order_id", "fetched_at", "response_no", "http_status"
    ).distinct()
    timeline = Timeline.of(attempts, ["order_id"], ["fetched_at", "response_no"])
    with_previous = timeline.scan(
        previous=timeline.previous((~is_success()).alias("failed"))
    ).rows
    is_retry = F.col("previous.failed")
    return with_previous.groupBy(utc_date("fetched_at").alias("fetch_date")).agg(
        F.count("*").alias("attempts"),
        F.count_if(is_success()).alias("successes"),
        F.count_if(F.col("http_status") == TOO_MANY_REQUESTS).alias("throttled"),
        F.count_if(F.col("http_status").isNull()).alias("timeouts"),
        F.count_if(is_retry).alias("retries"),
        F.count_if(is_retry & is_success()).alias("recovered"),
    )
