"""Checks on data lake file listings, either persisted or generated by `tillhouse.sources.folders.list_lake`."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import ends_with_any, join_matching_names
from tillhouse.lake.gold import GOLD_TABLES
from tillhouse.operators.joins import with_group_aggregate

DATA_SUFFIXES = {"bronze": ".json", "silver": ".parquet", "gold": ".parquet"}

# Spark includes the write job's UUID in each output file name.
_WRITE_ID_PATTERN = r"\Apart-[0-9]{5}-([0-9a-f-]{36})"


def is_data_file(*layers: str, or_gzipped: bool = False) -> Column:
    """Return whether a listing entry is a data file in one of `layers`, not a directory, marker or temporary file.

    `or_gzipped` also matches data files with a `.gz` suffix, which large Bronze loads produce.
    """
    matches = F.lit(False)
    for layer in layers:
        suffixes = (
            [DATA_SUFFIXES[layer], f"{DATA_SUFFIXES[layer]}.gz"]
            if or_gzipped
            else [DATA_SUFFIXES[layer]]
        )
        matches |= (F.col("layer") == layer) & ends_with_any("path", suffixes)
    return matches & ~F.col("is_directory")


def layer_manifest(listings: DataFrame, *, or_gzipped: bool = False) -> DataFrame:
    """Return the count, total size and last modified time of the data files per layer and directory."""
    folder = F.regexp_extract("path", r"(?s)\A(.*)/", 1).alias("folder")
    return (
        listings.where(is_data_file(*DATA_SUFFIXES, or_gzipped=or_gzipped))
        .groupBy("listing_id", "layer", folder)
        .agg(
            F.count("*").alias("files"),
            F.sum("content_length").alias("total_bytes"),
            F.count_if(F.col("content_length") == 0).alias("empty_files"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def check_listings(listings: DataFrame, *, or_gzipped: bool = False) -> DataFrame:
    """Check each listing for missing layers or Gold tables and empty Bronze files. Only missing layers block a run."""
    tables = [table.name for table in GOLD_TABLES]
    is_data = {
        layer: is_data_file(layer, or_gzipped=or_gzipped) for layer in DATA_SUFFIXES
    }
    counts = listings.groupBy("listing_id").agg(
        *[
            F.count_if(is_data[layer]).alias(f"{layer}_files")
            for layer in DATA_SUFFIXES
        ],
        F.count_if(is_data["bronze"] & (F.col("content_length") == 0)).alias(
            "empty_bronze_files"
        ),
        *[
            F.count_if(is_data["gold"] & F.col("path").contains(table)).alias(table)
            for table in tables
        ],
    )
    missing_layers = [F.col(f"{layer}_files") == 0 for layer in DATA_SUFFIXES]
    missing_tables = {table: F.col(table) == 0 for table in tables}
    failures = [
        *missing_layers,
        F.col("empty_bronze_files") > 0,
        *missing_tables.values(),
    ]
    result_cols = {
        "missing_gold_tables": join_matching_names(missing_tables),
        "checks_failed": sum(failure.cast("int") for failure in failures),
        "may_proceed": ~F.greatest(*missing_layers),
    }
    return counts.withColumns(result_cols).drop(*tables)


def stale_files(listings: DataFrame) -> DataFrame:
    """Return the Silver and Gold files that are not from their table's latest write and would be double-counted."""
    part_files = (
        listings.where(is_data_file("silver", "gold"))
        .withColumn("table_name", F.regexp_extract("path", r"\A([^/]*)/", 1))
        .withColumn(
            "write_id",
            F.regexp_extract(F.substring_index("path", "/", -1), _WRITE_ID_PATTERN, 1),
        )
        .where(F.col("write_id") != "")
    )
    table_keys = ["listing_id", "layer", "table_name"]
    write_version = F.struct("modified_at", "write_id")
    return (
        with_group_aggregate(
            part_files, table_keys, "latest", "max", write_version, row_id=["path"]
        )
        .withColumn("live_write_id", F.col("latest.write_id"))
        .where(F.col("write_id") != F.col("live_write_id"))
        .select(
            "listing_id",
            "layer",
            "path",
            "table_name",
            "write_id",
            "live_write_id",
            "content_length",
        )
    )
