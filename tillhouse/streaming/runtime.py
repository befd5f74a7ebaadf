"""Read an inbox folder as a file stream and run checkpointed streaming queries."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse.session import default_settings
from tillhouse.sources import storage

_STREAM_MARKER_FILE = "_stream"


def read_inbox(
    spark: SparkSession,
    inbox: str,
    schema: StructType,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder or any of its subfolders."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(inbox)


@dataclass(frozen=True)
class StreamRun:
    """Checkpoint, trigger and state partition settings for a streaming job.

    Without a trigger `interval`, such as "1 minute", the job processes the available data and stops.
    `state_partitions` applies unless the session sets its shuffle partitions, and cannot change after a checkpoint's
    first run. It defaults to the number of cores available at that time, so set it explicitly under dynamic allocation.
    """

    spark: SparkSession
    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None

    def execute(self, writer: DataStreamWriter, table_path: str) -> None:
        """Start the streaming query that writes to `table_path` and wait for it to terminate."""
        self.pair_with(table_path)
        num_partitions = (
            self.state_partitions or self.spark.sparkContext.defaultParallelism
        )
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with default_settings(
            self.spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
        ):
            query = (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def pair_with(self, table_path: str, *, may_have_rows: bool = False) -> str:
        """Return the stream ID linking table and checkpoint, writing it on the first run and validating it afterwards.

        A new checkpoint restarts batch IDs from 0, so an existing table would skip those batches as already written.
        """
        checkpoint_marker = f"{self.checkpoint}/{_STREAM_MARKER_FILE}"
        table_marker = f"{table_path}/{_STREAM_MARKER_FILE}"
        stream_id, table_stream_id = (
            storage.read_text_file(self.spark, path)
            for path in (checkpoint_marker, table_marker)
        )
        if not table_stream_id and not storage.exists(
            self.spark, f"{self.checkpoint}/offsets"
        ):
            if not may_have_rows and storage.list_visible_names(self.spark, table_path):
                raise ValueError(
                    f"{table_path} holds files that this stream cannot add to"
                )
            stream_id = uuid.uuid4().hex
            storage.write_text_file(self.spark, checkpoint_marker, stream_id)
            storage.write_text_file(self.spark, table_marker, stream_id)
        elif stream_id != table_stream_id:
            raise ValueError(
                f"{table_path} was not written from {self.checkpoint}; start over with both new"
            )
        return stream_id
