"""Daily pipeline: ingest documents, rebuild Silver and Gold, and validate them before publishing."""

import json
import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import reduce
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.lake.bronze import land_documents, read_landed
from tillhouse.lake.gold import GOLD_TABLES, read_gold, rebuild_gold
from tillhouse.lake.raw_files import rebuild_silver_from_files
from tillhouse.lake.silver import read_silver, rebuild_silver
from tillhouse.reporting.serving import refresh_serving
from tillhouse.schemas import MONEY
from tillhouse.sources import storage
from tillhouse.sources.databases import Database

log = logging.getLogger(__name__)

_LAYERS = ("bronze", "silver", "gold")
STEPS = (*_LAYERS, "serving")


class MissingDataError(RuntimeError):
    """Raised when a run cannot publish because a layer has no data."""


@dataclass(frozen=True)
class Lake:
    """Storage paths for the three layers, and for each run's progress and quarantined rows."""

    bronze: str
    silver: str
    gold: str
    runs: str

    @classmethod
    def under(cls, root: str) -> "Lake":
        """Return the default layout of four directories under `root`."""
        return cls(f"{root}/bronze", f"{root}/silver", f"{root}/gold", f"{root}/runs")


@dataclass(frozen=True)
class DailyRun:
    """A single pipeline run. Restarting with the same `run_id` resumes after the last completed layer.

    Every step overwrites its own output, so an interrupted step is safe to rerun. Publishing is cheap and is
    always repeated. `run_date` only labels the run; it does not filter the data.
    """

    spark: SparkSession
    lake: Lake
    serving: Database
    run_id: str
    run_date: date

    def execute(self, documents: DataFrame, stop_after: str = STEPS[-1]) -> list[str]:
        """Run pending steps through `stop_after` and return their names. Each reads the persisted upstream layer."""

        def build_silver() -> dict[str, int]:
            load_stats = rebuild_silver(
                read_landed(self.spark, self.lake.bronze), self.lake.silver
            )
            return {"bronze": load_stats.documents_read}

        return self._execute(
            lambda: land_documents(documents, self.lake.bronze),
            build_silver,
            stop_after,
        )

    def execute_on_files(
        self, files: DataFrame, stop_after: str = STEPS[-1]
    ) -> list[str]:
        """Run like `execute`, with raw JSON files as a read-only Bronze layer. Invalid input goes to `quarantine`."""

        def build_silver() -> dict[str, int]:
            load_stats = rebuild_silver_from_files(
                files, self.lake.silver, self.quarantine
            )
            return {
                "files": load_stats.files_read,
                "unreadable_files": load_stats.files_unreadable,
                "records": load_stats.records_read,
                "skipped_records": load_stats.records_skipped,
            }

        return self._execute(lambda: None, build_silver, stop_after)

    def summary(self) -> DataFrame:
        """Return the row count and completed revenue of each dataset. Silver and Gold revenue must match.

        Bronze is not rescanned: its counts were recorded while building Silver.
        """
        bronze_rows = [
            F.struct(*self._row(name, F.lit(count), F.lit(None)))
            for name, count in self._bronze_counts().items()
        ]
        summaries = [
            self.spark.range(1, numPartitions=1).select(
                F.inline(F.array(*bronze_rows))
            ),
            self._measure(
                "silver",
                read_silver(self.spark, self.lake.silver),
                money_sum("revenue"),
            ),
        ]
        for table in GOLD_TABLES:
            layer_dfs = {
                "gold": read_gold(self.spark, self.lake.gold, table),
                "serving": self.serving.read(table.name),
            }
            revenue = money_sum(table.completed_revenue)
            summaries += [
                self._measure(f"{layer}.{table.name}", df, revenue)
                for layer, df in layer_dfs.items()
            ]
        return reduce(DataFrame.union, summaries)

    @property
    def quarantine(self) -> str:
        """The path where a run on raw files writes unreadable files and skipped records."""
        return f"{self._folder}/quarantine"

    @property
    def _folder(self) -> str:
        return f"{self.lake.runs}/run-{quote(self.run_id, safe='')}"

    @property
    def _progress_note(self) -> str:
        return f"{self._folder}/last-finished-layer"

    def _bronze_counts(self) -> dict[str, int]:
        return json.loads(
            storage.read_text_file(self.spark, f"{self._folder}/bronze-counts")
        )

    def _execute(
        self,
        ingest: Callable[[], object],
        build_silver: Callable[[], dict[str, int]],
        stop_after: str,
    ) -> list[str]:
        actions = {
            "bronze": ingest,
            "silver": lambda: storage.write_text_file(
                self.spark, f"{self._folder}/bronze-counts", json.dumps(build_silver())
            ),
            "gold": lambda: rebuild_gold(
                read_silver(self.spark, self.lake.silver), self.lake.gold
            ),
            "serving": self._publish,
        }
        last_completed = storage.read_text_file(self.spark, self._progress_note)
        start_index = (
            _LAYERS.index(last_completed) + 1 if last_completed in _LAYERS else 0
        )
        pending_steps = STEPS[start_index : STEPS.index(stop_after) + 1]
        for step in pending_steps:
            actions[step]()
            if step in _LAYERS:
                storage.write_text_file(self.spark, self._progress_note, step)
            log.info("Run %s of %s: finished %s", self.run_id, self.run_date, step)
        return list(pending_steps)

    def _publish(self) -> None:
        if empty_datasets := self._datasets_without_rows():
            # The stored layers are incomplete, so reset progress to make the next attempt rebuild them.
            storage.write_text_file(self.spark, self._progress_note, "")
            raise MissingDataError(
                f"run {self.run_id} found no data in: {', '.join(empty_datasets)}"
            )
        refresh_serving(
            self.spark, self.lake.gold, self.serving, f"{self._folder}/set-aside"
        )

    def _datasets_without_rows(self) -> list[str]:
        datasets = {
            "silver": read_silver(self.spark, self.lake.silver),
            **{
                f"gold.{table.name}": read_gold(self.spark, self.lake.gold, table)
                for table in GOLD_TABLES
            },
        }
        empty_datasets = [
            name for name, df in datasets.items() if df is None or df.isEmpty()
        ]
        return (
            empty_datasets
            if any(self._bronze_counts().values())
            else ["bronze", *empty_datasets]
        )

    def _measure(self, dataset: str, rows: DataFrame, revenue: Column) -> DataFrame:
        return rows.agg(*self._row(dataset, F.count("*"), revenue))

    def _row(self, dataset: str, rows: Column, revenue: Column) -> list[Column]:
        return [
            F.lit(dataset).alias("dataset"),
            F.lit(self.run_id).alias("run_id"),
            F.lit(self.run_date).alias("run_date"),
            rows.cast("long").alias("row_count"),
            revenue.cast(MONEY).alias("completed_revenue"),
        ]
