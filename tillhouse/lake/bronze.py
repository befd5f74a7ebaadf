"""Bronze layer: raw order documents stored as JSON exactly as received."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.functions.times import utc_date
from tillhouse.schemas import DOCUMENT, STRING, record
from tillhouse.session import USE_ALL_CORES, default_settings
from tillhouse.sources import storage
from tillhouse.sources.folders import read_json_files

log = logging.getLogger(__name__)

DOCUMENTS_PER_FILE = 10_000
# Writes above this document count are compressed. Smaller ones would save little space, so they stay human-readable.
MAX_UNCOMPRESSED_DOCUMENTS = 10_000
LANDED_SUFFIXES = (".json", ".json.gz")
SAMPLE_SIZE = 100

_PARTITION_SCHEMA = record(year=STRING, month=STRING, batch=STRING)
LANDED_SCHEMA = StructType(DOCUMENT.fields + _PARTITION_SCHEMA.fields)

# Write null fields and microseconds so that documents round-trip exactly.
_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def transactions_path(bronze_path: str) -> str:
    """Return the path of the order documents within the Bronze layer."""
    return f"{bronze_path}/transactions"


def land_documents(
    documents: DataFrame, bronze_path: str, documents_per_file: int = DOCUMENTS_PER_FILE
) -> int:
    """Write documents as JSON Lines partitioned by upload year, month and batch, and return the number written.

    Only the incoming batches' partitions are overwritten, so landing a batch is idempotent. Documents are rebalanced
    on the partition columns, so a small batch produces one file regardless of input partitioning, and a large one is
    written by many tasks. JSON repeats every key on every line, so large writes are gzipped.
    """
    upload_date = utc_date("ingested_at")
    partition_columns = {
        "year": F.lpad(F.year(upload_date).cast("string"), 4, "0"),
        "month": F.lpad(F.month(upload_date).cast("string"), 2, "0"),
        "batch": _batch_partition_value(F.col("batch_id")),
    }
    output_df = documents.select(*DOCUMENT.fieldNames()).withColumns(partition_columns)
    observation = Observation()
    spark = documents.sparkSession
    root = transactions_path(bronze_path)
    codec = (
        "gzip"
        if documents.limit(MAX_UNCOMPRESSED_DOCUMENTS + 1).count()
        > MAX_UNCOMPRESSED_DOCUMENTS
        else "none"
    )
    observed_df = output_df.hint("rebalance", *partition_columns).observe(
        observation, F.count("*").alias("documents")
    )
    writer = observed_df.write.options(
        maxRecordsPerFile=documents_per_file, **_JSON_OPTIONS
    ).partitionBy(*partition_columns)
    if storage.exists(spark, root):
        _validate_batch_partitions(output_df, root)
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    # Per-file overhead dominates for small batches, so even small inputs benefit from using all cores.
    with default_settings(spark, USE_ALL_CORES):
        writer.json(root, compression=codec)
    log.info("Landed %d documents at %s", observation.get["documents"], bronze_path)
    return observation.get["documents"]


def _validate_batch_partitions(df: DataFrame, root: str) -> None:
    """Raise if a batch already exists under another month, where it would be duplicated instead of overwritten."""
    partitions = df.select(*_PARTITION_SCHEMA.fieldNames()).distinct().collect()
    batches = ",".join({batch for _, _, batch in partitions})
    existing_paths = storage.glob_relative_paths(
        df.sparkSession, root, f"year=*/month=*/batch={{{batches}}}"
    )
    if stale_paths := set(existing_paths) - {
        f"year={year}/month={month}/batch={batch}" for year, month, batch in partitions
    }:
        raise ValueError(
            f"a batch was landed before with other upload times, at {root}/{min(stale_paths)}"
        )


def _batch_partition_value(batch_id: Column) -> Column:
    """Return the batch id if it is a portable directory name, otherwise its SHA-256 hash."""
    return F.when(batch_id.rlike(r"\A[A-Za-z0-9][\w.-]{0,62}\z"), batch_id).otherwise(
        F.sha2(batch_id, 256)
    )


def read_landed(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Read Bronze documents with their `year`, `month` and `batch` partition columns, failing on malformed lines."""
    return (
        spark.read.schema(LANDED_SCHEMA)
        .option("mode", "FAILFAST")
        .json(transactions_path(bronze_path))
    )


def read_landed_files(spark: SparkSession, bronze_path: str) -> DataFrame:
    """Read each Bronze file with its lines joined into a JSON array, the format expected by the raw file checks."""
    lines = F.replace(F.btrim("content", F.lit("\n")), F.lit("\n"), F.lit(","))
    json_array = F.when(
        F.col("content") != "", F.concat(F.lit("["), lines, F.lit("]"))
    ).otherwise("")
    return read_json_files(spark, bronze_path, LANDED_SUFFIXES).withColumn(
        "content", json_array
    )


def landing_inventory(bronze_df: DataFrame) -> DataFrame:
    """Count the documents, purchase units and distinct order ids of each landed batch."""
    return bronze_df.groupBy("year", "month", "batch_id").agg(
        F.count("*").alias("documents"),
        F.sum(F.coalesce(F.array_size("purchase_units"), F.lit(0))).alias("units"),
        F.count_distinct("id").alias("distinct_ids"),
    )


def export_sample(
    documents: DataFrame, location: str, size: int = SAMPLE_SIZE
) -> DataFrame:
    """Overwrite the sample with one JSON file of the first `size` documents by arrival order, and read it back.

    The `doc_no` cutoff is computed from that column alone, so the scan for full documents can skip nearly
    all of the table.
    """
    max_doc_no = (
        documents.select("doc_no")
        .orderBy("doc_no")
        .limit(size)
        .agg(F.max("doc_no"))
        .first()[0]
    )
    sample_df = documents.where(F.col("doc_no") <= F.lit(max_doc_no)).select(
        *DOCUMENT.fieldNames()
    )
    sample_df.orderBy("doc_no").limit(size).write.mode("overwrite").options(
        **_JSON_OPTIONS
    ).json(location)
    return documents.sparkSession.read.schema(DOCUMENT).json(location)
