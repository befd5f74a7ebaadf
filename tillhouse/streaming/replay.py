"""Replay stored tables through a streaming job, to compare it with its batch equivalent or test it on past data."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources import storage
from tillhouse.sources.scratch import new_scratch_path, temporary_folder
from tillhouse.streaming.runtime import StreamRun, read_inbox

# Delivery IDs for each round: one round before the job first starts, and one before it restarts.
DELIVERY_ROUNDS = ((0, 1), (2,))
_NUM_DELIVERIES = sum(map(len, DELIVERY_ROUNDS))


def replay(job: Callable[..., DataFrame], *tables: DataFrame) -> DataFrame:
    """Stream all rows of the tables, unchanged, into a job and return its output table.

    Rows are delivered in rounds. The job stops after each round and restarts from its checkpoint for the next. It
    takes one stream per table, its output location and a `StreamRun`.
    """
    spark = tables[0].sparkSession
    output_dir = new_scratch_path(spark, "stream")
    run = StreamRun(spark, f"{output_dir}/checkpoint")
    with temporary_folder(spark, "replay") as folder:
        feeds = [
            _ReplayFeed(table, f"{folder}/feed-{index}")
            for index, table in enumerate(tables)
        ]
        for delivery_ids in DELIVERY_ROUNDS:
            for feed in feeds:
                feed.deliver(delivery_ids)
            result = job(*[feed.stream for feed in feeds], f"{output_dir}/table", run)
    return result


class _ReplayFeed:
    """Stages a table's rows as files to be moved into a stream's inbox folder.

    Rows are assigned to deliveries by a hash of the first column, so they arrive far out of order.
    """

    def __init__(self, rows: DataFrame, folder: str) -> None:
        self._spark = rows.sparkSession
        self._waiting = f"{folder}/waiting"
        self._inbox = f"{folder}/inbox"
        with_delivery = rows.withColumn(
            "delivery", F.pmod(F.xxhash64(rows.columns[0]), F.lit(_NUM_DELIVERIES))
        )
        with_delivery.write.partitionBy("delivery").parquet(self._waiting)
        storage.make_folder(self._spark, self._inbox)
        file_count = storage.count_input_files(
            self._spark.read.schema(rows.schema).parquet(self._waiting)
        )
        self.stream = read_inbox(
            self._spark,
            self._inbox,
            rows.schema,
            max(1, math.ceil(file_count / _NUM_DELIVERIES)),
        )

    def deliver(self, delivery_ids: Sequence[int]) -> None:
        """Move the staged files for the given deliveries into the inbox."""
        for delivery_id in delivery_ids:
            staged_path = f"{self._waiting}/delivery={delivery_id}"
            if storage.exists(self._spark, staged_path):
                storage.move(self._spark, staged_path, f"{self._inbox}/{delivery_id}")
