"""Order creation: request payloads for the order service, and receipts parsed from its responses."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import json_values as js
from tillhouse.schemas import LONG, STRING, record
from tillhouse.service.http import NOT_AVAILABLE, is_success

log = logging.getLogger(__name__)

RECEIPT = record(
    request_no=LONG, order_id=STRING, description=STRING, amount=STRING, status=STRING
)


@dataclass(frozen=True)
class CreationCounts:
    """Counts of orders requested and orders created by the service."""

    requested: int
    created: int


def order_payloads(requests: DataFrame) -> DataFrame:
    """Convert each flat request to the nested JSON payload that the service accepts. Values are not validated."""
    amount = F.struct(
        F.col("currency").alias("currency_code"), F.col("amount").alias("value")
    )
    unit = F.struct(amount.alias("amount"), "description")
    payload = F.struct(
        F.lit("CAPTURE").alias("intent"), F.array(unit).alias("purchase_units")
    )
    return requests.select(
        "request_no", F.to_json(payload, {"ignoreNullFields": "false"}).alias("payload")
    )


def order_receipts(requests: DataFrame) -> DataFrame:
    """Return one receipt per successful request with a parsable response. Amounts are formatted like `$18.40 EUR`."""
    response = F.col("answer")
    parsed_df = js.with_json_object(
        requests.where(is_success()), "answer", F.col("reply")
    )
    return parsed_df.where(response.isNotNull()).select(
        "request_no",
        js.get_string_at(response, "$.id", if_absent=NOT_AVAILABLE).alias("order_id"),
        "description",
        F.concat(F.lit("$"), "amount", F.lit(" "), "currency").alias("amount"),
        js.get_string_at(response, "$.status", if_absent=NOT_AVAILABLE).alias("status"),
    )


def save_receipts(requests: DataFrame, location: str) -> CreationCounts:
    """Overwrite the saved receipts, which later lookups read, with the receipts for these requests."""
    request_observation = Observation()
    receipt_observation = Observation()
    receipts = order_receipts(
        requests.observe(request_observation, F.count("*").alias("requested"))
    )
    observed_df = receipts.observe(receipt_observation, F.count("*").alias("created"))
    observed_df.write.mode("overwrite").option("ignoreNullFields", "false").json(
        location
    )
    counts = CreationCounts(**request_observation.get, **receipt_observation.get)
    log.info("Receipts at %s: %s", location, counts)
    return counts


def read_receipts(spark: SparkSession, location: str) -> DataFrame:
    """Read the saved receipts, failing on any malformed record."""
    return spark.read.schema(RECEIPT).option("mode", "FAILFAST").json(location)
