"""Raw Bronze files: pretty-printed JSON arrays of orders, uploaded by other systems and sometimes malformed.

These jobs take `files`, a DataFrame with one row per file (`path`, `uploaded_at`, `content`). Build it from an
upload log with `get_current_files`, or from a directory with `tillhouse.sources.folders.read_json_files`.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions import json_values as js
from tillhouse.functions.evaluation import evaluate_once
from tillhouse.lake.silver import to_silver, write_silver
from tillhouse.operators.joins import balanced_join
from tillhouse.schemas import ORDER
from tillhouse.session import get_shuffle_partitions
from tillhouse.sources.scratch import cached, checkpoint_to_scratch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FileLoadStats:
    """Read, quarantine and write counts for one rebuild of Silver from raw files."""

    files_read: int
    files_unreadable: int
    records_read: int
    records_skipped: int
    rows_kept: int


def get_json_uploads(uploads: DataFrame) -> DataFrame:
    """Return uploads to `.json` paths, with `is_replaced` flagging those overwritten by a later upload.

    The latest upload is determined from metadata columns, and only for duplicate paths. As long as those are few,
    the file contents are never shuffled.
    """
    uploads = uploads.where(F.col("path").endswith(".json"))
    path_stats = uploads.groupBy("path").agg(
        F.max_by("upload_no", F.struct("uploaded_at", "upload_no")).alias("winner"),
        F.count("*").alias("uploads"),
    )
    latest_uploads = checkpoint_to_scratch(
        path_stats.where(F.col("uploads") > 1).drop("uploads")
    )
    joined_df = balanced_join(
        uploads, latest_uploads, ["path"], "left", left_id=["upload_no"]
    )
    return joined_df.withColumn(
        "is_replaced", F.coalesce("winner", "upload_no") != F.col("upload_no")
    ).drop("winner")


def get_current_files(uploads: DataFrame) -> DataFrame:
    """Return the latest version of each JSON file uploaded to Bronze."""
    return (
        get_json_uploads(uploads)
        .where(~F.col("is_replaced"))
        .select("path", "uploaded_at", "content")
    )


def parse_files(files: DataFrame, *, fractions_as_text: bool = False) -> DataFrame:
    """Parse each file's `content`, replacing it with `size_bytes`, `shape`, `records` and `is_too_deep`.

    `shape` is empty, invalid, array, object or scalar. `records` holds an array's elements, or a single object,
    as variants; it is null for other shapes. `is_too_deep` flags invalid files that exceed the parser's nesting limit.
    """
    content, items = F.col("content"), F.col("items")
    shape = (
        F.when(content == "", "empty")
        .when(items.isNull(), "invalid")
        .when(js.looks_like_json_array(content), "array")
        .when(js.is_object(F.get(items, 0)), "object")
        .otherwise("scalar")
    )
    return (
        js.with_json_items(files, "items", content, fractions_as_text=fractions_as_text)
        .withColumn("size_bytes", F.octet_length(content).cast("long"))
        .withColumn("shape", evaluate_once(shape))
        .withColumn("records", F.when(F.col("shape").isin("array", "object"), items))
        .withColumn(
            "is_too_deep", (F.col("shape") == "invalid") & js.exceeds_max_depth(content)
        )
        .drop("content", "items")
    )


def explode_file_records(
    files: DataFrame, *, fractions_as_text: bool = False
) -> DataFrame:
    """Return one row per record, with its file's columns, `record_index` and the variant `record`.

    A file with no records produces one row in which `record_index` and `record` are null.
    """
    parsed_df = parse_files(files, fractions_as_text=fractions_as_text)
    return parsed_df.select(
        "*", F.posexplode_outer("records").alias("record_index", "record")
    ).drop("records")


def opens_file() -> Column:
    """Return a predicate matching only the first row of each file in `explode_file_records`."""
    return F.coalesce("record_index", F.lit(0)) == 0


def parse_typed_records(files: DataFrame) -> DataFrame:
    """Return `explode_file_records` plus `order`: the record cast to the order schema, or null on a mismatch.

    Type checking is much slower than parsing, so records are repartitioned first to avoid skew from large files.
    """
    record = F.col("record")
    num_partitions = get_shuffle_partitions(files.sparkSession)
    order = F.when(
        js.is_object(record) & js.conforms_to_type(record, ORDER),
        record.try_cast(ORDER),
    )
    records = explode_file_records(files, fractions_as_text=True).repartition(
        num_partitions, "path", "record_index"
    )
    return records.withColumn("order", evaluate_once(order))


def scan_records(files: DataFrame) -> DataFrame:
    """Return every record with its source file, key fields and whether it conforms to the order schema."""
    return (
        parse_typed_records(files)
        .where(F.col("record_index").isNotNull())
        .select(
            "path",
            "record_index",
            F.col("order").isNotNull().alias("is_usable"),
            "order.id",
            "order.status",
            "order.create_time",
            "order.payer.payer_id",
            F.array_size("order.purchase_units").alias("unit_count"),
        )
    )


def validate_records(files: DataFrame, *extra_columns: Column) -> DataFrame:
    """Return `path`, `record_index` and `order` per `parse_typed_records` row, plus `reason` and `raw` JSON if invalid.

    Parsing dominates the cost, so pass any other required columns in `extra_columns` to avoid parsing twice.
    """
    is_record = F.col("record_index").isNotNull()
    is_skipped = F.col("order").isNull()
    reason = (
        F.when(F.col("is_too_deep"), "too_deep_file")
        .when(
            ~F.col("shape").isin("array", "object"), F.concat("shape", F.lit("_file"))
        )
        .when(is_record & is_skipped & js.is_object(F.col("record")), "mistyped_record")
        .when(is_record & is_skipped, "not_an_object")
    )
    raw_json = F.when(is_skipped, F.to_json("record")).alias("raw")
    return parse_typed_records(files).select(
        "path",
        "record_index",
        "order",
        reason.alias("reason"),
        raw_json,
        *extra_columns
    )


def write_silver_and_quarantine(
    records: DataFrame, silver_path: str, quarantine_path: str
) -> FileLoadStats:
    """Overwrite Silver with the valid rows of cached `validate_records` output, and the quarantine with the rest.

    Each quarantine row has a `path` and a `reason`. Skipped records also include their index and JSON, with
    fractional numbers quoted as strings.
    """
    is_record = F.col("record_index").isNotNull()
    has_error = F.col("reason").isNotNull()
    observation = Observation()
    observed_df = records.observe(
        observation,
        F.count_if(opens_file()).alias("files_read"),
        F.count_if(has_error & ~is_record).alias("files_unreadable"),
        F.count_if(is_record).alias("records_read"),
        F.count_if(has_error & is_record).alias("records_skipped"),
    )
    rows_written = write_silver(to_silver(observed_df.select("order.*")), silver_path)
    quarantine_df = records.where(has_error).select(
        "path", "record_index", "reason", "raw"
    )
    quarantine_df.hint("rebalance").write.mode("overwrite").parquet(quarantine_path)
    stats = FileLoadStats(**observation.get, rows_kept=rows_written)
    log.info("Silver at %s: %s", silver_path, stats)
    return stats


def rebuild_silver_from_files(
    files: DataFrame, silver_path: str, quarantine_path: str
) -> FileLoadStats:
    """Overwrite Silver with the files' valid records, and the quarantine with invalid files and records."""
    with cached(validate_records(files)) as records:
        return write_silver_and_quarantine(records, silver_path, quarantine_path)
