"""Scratch storage that survives executor loss.

All files are written under the shared folder configured by `spark.checkpoint.dir`.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import default_settings
from tillhouse.sources import storage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Writes a DataFrame as a table and returns a DataFrame that reads it back.
Materializer = Callable[[DataFrame], DataFrame]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Only local sessions fall back to a temporary folder."""
    context = spark.sparkContext
    checkpoint_dir = context.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or checkpoint_dir
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tillhouse-")
    if checkpoint_dir is None or not storage.is_within_folder(
        spark, checkpoint_dir, folder
    ):
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark)}/tillhouse/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch folder and delete it when the block exits."""
    folder = new_scratch_path(spark, purpose)
    file_system, path = storage.resolve(spark, folder)
    file_system.mkdirs(path)
    try:
        yield folder
    finally:
        file_system.delete(path, True)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize the DataFrame as a new table in the shared folder and read it back."""
    return _write_and_read_back(rows, new_scratch_path(rows.sparkSession, purpose))


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a materializer like `stored` whose tables are deleted when the block exits."""
    with temporary_folder(spark, purpose) as folder:
        table_ids = count()
        yield lambda rows: _write_and_read_back(rows, f"{folder}/{next(table_ids)}")


def _write_and_read_back(rows: DataFrame, location: str) -> DataFrame:
    """Write to Parquet and read it back. Upstream shuffle files are no longer needed and are deleted to free disk."""
    spark = rows.sparkSession
    with default_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    ):
        rows.write.parquet(location, compression="zstd")
    return spark.read.schema(rows.schema).parquet(location)


def checkpoint_to_scratch(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared folder."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame for the duration of the block. Lost partitions are recomputed from lineage."""
    # Let AQE coalesce the cached output; otherwise it keeps every shuffle partition, however small the data.
    with default_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
