"""Entry points that run the pipelines on a directory of input tables. Output goes to a new scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.lake.raw_files import get_current_files
from tillhouse.plans.daily import DailyRun, Lake
from tillhouse.sources.databases import create_scratch_database
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_documents, read_uploads

RUN_DATE = date(2025, 1, 31)


def daily_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily pipeline from ingestion to serving, stopping and resuming after Silver, and return its summary."""
    documents = read_documents(spark, data_dir)
    run = _create_run(spark, run_date)
    run.execute(documents, stop_after="silver")
    run.execute(documents)
    return run.summary()


def raw_folder_refresh(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Run the daily pipeline from raw JSON to serving, stopping and resuming after Silver, and return its summary."""
    files = get_current_files(read_uploads(spark, data_dir))
    run = _create_run(spark, run_date)
    run.execute_on_files(files, stop_after="silver")
    run.execute_on_files(files)
    return run.summary().drop("run_id", "run_date")


def _create_run(spark: SparkSession, run_date: date) -> DailyRun:
    root = new_scratch_path(spark, "lake")
    return DailyRun(
        spark,
        Lake.under(root),
        create_scratch_database(spark, f"{root}/serving"),
        f"daily-{run_date}",
        run_date,
    )
