"""Read and write the saved order list as a single indented JSON array, a human-readable interchange format."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import json_values as js
from tillhouse.service.creation import read_receipts
from tillhouse.sources import storage
from tillhouse.sources.scratch import checkpoint_to_scratch
from tillhouse.sources.tables import TABLE_SCHEMAS

_FIELDS = TABLE_SCHEMAS["saved_orders"].fieldNames()
# Separates entries in an indented array. It contains a raw newline, so it cannot occur inside a JSON string.
_ENTRY_DELIMITER = ",\n  {"


def write_saved_list(saved_orders: DataFrame, location: str) -> None:
    """Overwrite a folder with a single file containing the entries as a JSON array with two-space indentation.

    Entries are serialized in parallel. Only the write runs in one task, which is required to produce a single file.
    """

    def format_member(name: str) -> Column:
        json_array = F.to_json(F.array(name))
        return F.concat(
            F.lit(f'    "{name}": '),
            F.substring(json_array, 2, F.length(json_array) - 2),
        )

    members = F.col("members")
    entries = saved_orders.select(
        F.concat_ws(",\n", *map(format_member, _FIELDS)).alias("members")
    )
    footer_row = saved_orders.sparkSession.range(1, numPartitions=1).select(F.lit(None))
    sorted_rows = (
        entries.union(footer_row).repartition(1).sortWithinPartitions(members.isNull())
    )
    is_first = F.col("number") == 0
    entry = F.concat(F.when(is_first, "[\n  {\n").otherwise("  },\n  {\n"), members)
    text = F.coalesce(entry, F.when(is_first, "[]").otherwise("  }\n]"))
    sorted_rows.withColumn("number", F.monotonically_increasing_id()).select(
        text
    ).write.mode("overwrite").text(location)


def read_saved_list(spark: SparkSession, location: str) -> DataFrame:
    """Read a saved list from a JSON array of objects, or from JSON Lines as written by `save_receipts`.

    Missing, blank or malformed input raises an error. Blank input is allowed only if it has a `_SUCCESS` marker.
    Arrays with two-space indentation are read in splits; any other array is parsed whole by a single task.
    """
    text = F.col("value")
    first_line = (
        spark.read.text(location)
        .where(text.rlike(r"\S"))
        .select(js.looks_like_json_array(text))
        .first()
    )
    if first_line is None and not storage.exists(spark, f"{location}/_SUCCESS"):
        raise ValueError(f"{location} holds no list of orders")
    if first_line is None or not first_line[0]:
        return checkpoint_to_scratch(read_receipts(spark, location).select(*_FIELDS))
    if (split_entries := _read_in_splits(spark, location)) is not None:
        return split_entries

    files = js.with_json_items(
        spark.read.text(location, wholetext=True),
        "entries",
        text,
        fractions_as_text=True,
    )
    is_object_array = F.forall("entries", lambda entry: js.is_object(entry))
    validated = F.when(is_object_array, F.col("entries")).otherwise(
        F.raise_error(f"{location} is no JSON array of objects")
    )
    entries = files.select(F.explode(validated).alias("entry")).hint("rebalance")
    return checkpoint_to_scratch(entries.select(*_extract_fields(F.col("entry"))))


def _read_in_splits(spark: SparkSession, location: str) -> DataFrame | None:
    """Read entries in parallel by splitting on `_ENTRY_DELIMITER`.

    Return None unless every file splits into single objects that together form exactly one array.
    """
    text, entry = F.col("value"), F.get("entries", 0)
    opens_array = js.looks_like_json_array(text)
    closes_array = F.btrim(text, F.lit(" \t\r\n")).endswith("]")
    fragments = spark.read.text(location, lineSep=_ENTRY_DELIMITER).select(
        "_metadata.file_path",
        "_metadata.file_size",
        F.struct("_metadata.file_block_start", F.monotonically_increasing_id()).alias(
            "place"
        ),
        F.octet_length(text).alias("bytes"),
        opens_array.alias("opens"),
        closes_array.alias("closes"),
        text,
    )
    is_first = F.col("opens")
    is_last = F.col("closes")
    position = F.col("place")
    json_array = F.concat(
        F.when(is_first, "").otherwise("[{"), text, F.when(is_last, "").otherwise("]")
    )
    parsed = js.with_json_items(
        fragments,
        "entries",
        F.when(~(is_first & is_last), json_array),
        fractions_as_text=True,
    )
    is_entry = (js.is_object(entry) & (F.size("entries") == 1)).alias("is_entry")
    entries = checkpoint_to_scratch(
        parsed.select(
            *fragments.drop("value").columns, is_entry, *_extract_fields(entry)
        )
    )
    is_array = (
        F.every("is_entry")
        & F.max(F.when(is_first, position)).eqNullSafe(F.min(position))
        & F.min(F.when(is_last, position)).eqNullSafe(F.max(position))
        & (
            F.sum("bytes") + (F.count("*") - 1) * len(_ENTRY_DELIMITER)
            == F.max("file_size")
        )
    )
    files = entries.groupBy("file_path").agg(is_array.alias("is_array"))
    return (
        entries.select(*_FIELDS) if files.where(~F.col("is_array")).isEmpty() else None
    )


def _extract_fields(entry: Column) -> list[Column]:
    return [js.get_string_at(entry, f"$.{name}").alias(name) for name in _FIELDS]
