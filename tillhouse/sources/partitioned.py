"""Update plain Parquet tables, compatible with any reader, without losing or duplicating rows on job failure."""

import logging
import uuid
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.sources import storage

log = logging.getLogger(__name__)

# Spark's partition name for null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def replace_partitions(rows: DataFrame, location: str, column: str) -> int:
    """Overwrite a table partitioned by a string column and return the number of rows written.

    Dynamic partition overwrite replaces partitions only after the whole job succeeds. Stale partitions are then moved
    to `<location>.retired`, where they remain until a storage lifecycle rule expires them.
    """
    spark = rows.sparkSession
    observation = Observation()
    partition_values = F.collect_set(F.coalesce(column, F.lit(NULL_PARTITION)))
    observed = rows.observe(
        observation, F.count("*").alias("rows"), partition_values.alias("values")
    )
    writer = (
        observed.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
    )
    writer.parquet(location, compression="zstd")

    written_partitions = {f"{column}={value}" for value in observation.get["values"]}
    retired_path = f"{location.rstrip('/')}.retired/{uuid.uuid4().hex}"
    for name in storage.list_visible_names(spark, location):
        if unquote(name) not in written_partitions:
            storage.make_folder(spark, retired_path)
            storage.move(spark, f"{location}/{name}", f"{retired_path}/{name}")
            log.info("Retired %s to %s", name, retired_path)
    return observation.get["rows"]


def append_once(
    rows: DataFrame, location: str, load: str, column: str | None = None
) -> None:
    """Append rows to a table, optionally partitioned by `column`, using `load` as the idempotency key.

    Files are written to a hidden staging folder and then moved into the table. The `_SUCCESS` marker remains in the
    staging folder, so a retry only moves the remaining files.
    """
    spark = rows.sparkSession
    staging_path = f"{location}/_loads/{load}"
    if not storage.exists(spark, f"{staging_path}/_SUCCESS"):
        options = {
            "partitionOverwriteMode": "static",
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
        }
        rows.write.mode("overwrite").options(**options).parquet(
            staging_path, partitionBy=column
        )
    for partition in (
        storage.list_visible_names(spark, staging_path) if column else ["."]
    ):
        storage.make_folder(spark, f"{location}/{partition}")
        for file in storage.list_visible_names(spark, f"{staging_path}/{partition}"):
            storage.move(
                spark,
                f"{staging_path}/{partition}/{file}",
                f"{location}/{partition}/{file}",
            )
