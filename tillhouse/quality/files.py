"""Checks on the raw Bronze files: JSON shape, required keys and data lost to overwrites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import json_values as js
from tillhouse.functions.text import join_matching_names, non_empty
from tillhouse.lake.raw_files import explode_file_records, get_json_uploads, parse_files

REQUIRED_KEYS = ("id", "status", "purchase_units", "payer")


def json_shapes(files: DataFrame) -> DataFrame:
    """Return each file's size and JSON shape. Only a complete JSON array passes."""
    is_array = F.col("shape") == "array"
    return parse_files(files).select(
        "path",
        "size_bytes",
        "shape",
        F.when(is_array, F.size("records")).cast("long").alias("records"),
        F.when(is_array, "PASS").otherwise("FAIL").alias("status"),
    )


def is_array_element() -> Column:
    """Return whether a row from `explode_file_records` is an element of a valid JSON array."""
    return (F.col("shape") == "array") & F.col("record_index").isNotNull()


def missing_keys(record: Column) -> Column:
    """Return a record's missing required keys, comma-separated. A key with a null value counts as present."""
    return join_matching_names(
        {key: js.is_absent(record, f"$.{key}") for key in REQUIRED_KEYS}
    )


def records_missing_keys(files: DataFrame) -> DataFrame:
    """Return the array elements that are missing a required key, by file path and index."""
    elements = explode_file_records(files).where(is_array_element())
    checked_df = elements.select(
        "path", "record_index", missing_keys(F.col("record")).alias("missing_fields")
    )
    return checked_df.where(F.col("missing_fields") != "")


def overwrite_losses(uploads: DataFrame) -> DataFrame:
    """Return the orders that appear in an overwritten upload but not in any current Bronze file."""
    record = F.col("record")
    is_replaced = F.col("is_replaced")
    records_with_id = (
        explode_file_records(get_json_uploads(uploads))
        .withColumn("order_id", js.get_string_at(record, "$.id"))
        .where(js.is_string(record, "$.id") & non_empty("order_id"))
    )
    orders = records_with_id.groupBy("order_id").agg(
        F.every(is_replaced).alias("is_lost"),
        F.count("*").alias("lost_records"),
        F.max(
            F.when(
                is_replaced,
                F.struct(F.col("upload_no").alias("last_upload_no"), "path"),
            )
        ).alias("last"),
    )
    return orders.where("is_lost").select("order_id", "lost_records", "last.*")
