"""Data quality report: twenty checks across the Bronze, Silver and Gold layers.

The checks on one table are compiled into a single aggregate, so each table is read once.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tillhouse.functions import json_values as js
from tillhouse.lake.gold import DAILY_REVENUE, GOLD_TABLES, read_gold, union_summaries
from tillhouse.lake.raw_files import explode_file_records, opens_file
from tillhouse.quality import rules
from tillhouse.quality.files import is_array_element, missing_keys
from tillhouse.schemas import MONEY, STRING
from tillhouse.sources import storage
from tillhouse.sources.tables import create_empty_df

log = logging.getLogger(__name__)

REQUIRED_SILVER_COLUMNS = (
    "order_id",
    "order_status",
    "product_name",
    "total_amount",
    "currency",
    "payer_email",
)


@dataclass(frozen=True)
class ReportSummary:
    """Summary of a quality report. A skipped check had no data to validate, and neither passes nor fails."""

    total: int
    passed: int
    skipped: int
    failed_checks: tuple[str, ...]

    @property
    def ok(self) -> bool:
        """Whether no check failed."""
        return not self.failed_checks

    def __str__(self) -> str:
        counts = f"{self.passed} passed, {len(self.failed_checks)} failed, {self.skipped} skipped"
        return f"{self.total} checks: {counts}" + (
            "" if self.ok else f" (failed: {', '.join(self.failed_checks)})"
        )


def quality_report(files: DataFrame, silver_path: str, gold_path: str) -> DataFrame:
    """Return one row per check of the raw files and stored layers: `check_name`, `status`, `violations`, `details`."""
    return build_report_from_records(
        explode_file_records(files).select(bronze_facts()), silver_path, gold_path
    )


def build_report_from_records(
    records: DataFrame, silver_path: str, gold_path: str
) -> DataFrame:
    """Build the `quality_report` from already parsed records that include the `bronze_facts` column."""
    spark = records.sparkSession
    return reduce(
        DataFrame.union,
        [
            check_bronze(records),
            check_silver(spark, silver_path),
            check_gold(spark, gold_path),
        ],
    )


def summarize_report(report: DataFrame) -> ReportSummary:
    """Summarize the check results and log the summary."""
    status_by_check = dict(report.select("check_name", "status").collect())
    statuses = list(status_by_check.values())
    failed_checks = tuple(
        sorted(name for name, status in status_by_check.items() if status == "FAIL")
    )
    summary = ReportSummary(
        len(statuses), statuses.count("PASS"), statuses.count("SKIP"), failed_checks
    )
    log.log(logging.INFO if summary.ok else logging.WARNING, "Quality: %s", summary)
    return summary


def bronze_facts() -> Column:
    """Build the `facts` struct: the fields the Bronze checks need from each `explode_file_records` row."""
    record = F.col("record")
    return F.struct(
        "shape",
        opens_file().alias("opens_file"),
        is_array_element().alias("is_element"),
        (missing_keys(record) != "").alias("lacks_key"),
        rules.missing_id(js.get_string_at(record, "$.id")).alias("lacks_id"),
        rules.bad_status(js.get_string_at(record, "$.status")).alias("has_bad_status"),
    ).alias("facts")


def check_bronze(records: DataFrame) -> DataFrame:
    """Check the raw files, and the elements of those that are valid JSON arrays, using their `bronze_facts`."""
    is_first_row = F.col("opens_file")
    is_element = F.col("is_element")
    shape = F.col("shape")
    checks = [
        _check_presence("bronze_files", F.count_if(is_first_row), "JSON files"),
        _check_rule("bronze_empty", is_first_row, shape == "empty", "files are empty"),
        _check_rule(
            "bronze_array",
            is_first_row,
            shape != "array",
            "files are no valid JSON array",
        ),
        _check_rule(
            "bronze_fields",
            is_element,
            F.col("lacks_key"),
            "records lack a required key",
        ),
        _check_rule("bronze_ids", is_element, F.col("lacks_id"), "records have no id"),
        _check_rule(
            "bronze_status", is_element, F.col("has_bad_status"), "statuses are unknown"
        ),
    ]
    return _run_checks(records.select("facts.*"), checks)


def _read_required_columns(spark: SparkSession, silver_path: str) -> DataFrame:
    """Read the required Silver columns, with a `lacks` array flagging those missing from each row's source file.

    The Parquet reader fills a column missing from a file with its declared default, but preserves stored nulls.
    Using a random sentinel that no row will contain as the default detects missing columns per file in the same scan.
    """
    text_sentinel = (STRING, f"'{uuid.uuid4()}'")
    amount_sentinel = (MONEY, f"9{uuid.uuid4().int % 10**15:015}.01")
    sentinels = {
        name: amount_sentinel if name == "total_amount" else text_sentinel
        for name in REQUIRED_SILVER_COLUMNS
    }
    fields = [
        StructField(name, dtype, metadata={"EXISTS_DEFAULT": expr})
        for name, (dtype, expr) in sentinels.items()
    ]
    if storage.exists(spark, silver_path):
        df = spark.read.schema(StructType(fields)).parquet(silver_path)
        is_first_row = F.col("_metadata.row_index") == 0
    else:
        df = create_empty_df(spark, StructType(fields))
        is_first_row = F.lit(False)
    return df.select(
        *(
            F.nullif(name, F.expr(expr)).alias(name)
            for name, (_, expr) in sentinels.items()
        ),
        F.array(
            *(
                F.col(name).eqNullSafe(F.expr(expr))
                for name, (_, expr) in sentinels.items()
            )
        ).alias("lacks"),
        is_first_row.alias("opens_file"),
    )


def check_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Check every Silver file for the required columns and validate every row."""
    df = _read_required_columns(spark, silver_path)
    missing_count = sum(
        F.max(F.col("lacks")[i].cast("int"))
        for i in range(len(REQUIRED_SILVER_COLUMNS))
    )
    all_rows, row_count = F.lit(True), F.count("*")
    required_count = F.when(row_count > 0, len(REQUIRED_SILVER_COLUMNS)).otherwise(0)
    duplicate_count = row_count - F.count_distinct(F.struct("order_id"))
    checks = [
        _check_presence("silver_files", F.count_if("opens_file"), "Parquet files"),
        _check_presence("silver_rows", row_count, "rows"),
        _build_check_result(
            "silver_columns",
            missing_count,
            required_count,
            "required columns are missing",
        ),
        _check_rule(
            "silver_ids", all_rows, F.col("order_id").isNull(), "rows have no order id"
        ),
        _check_rule(
            "silver_negative", all_rows, rules.negative_amount(), "amounts are negative"
        ),
        _build_check_result(
            "silver_duplicates", duplicate_count, row_count, "rows repeat an order id"
        ),
        _check_rule(
            "silver_currency", all_rows, rules.bad_currency(), "currencies are unknown"
        ),
    ]
    return _run_checks(df, checks)


def check_gold(spark: SparkSession, gold_path: str) -> DataFrame:
    """Check that every Gold table has rows, and that the daily metrics are plausible."""
    dfs = {
        table.name: read_gold(spark, gold_path, table)
        or create_empty_df(spark, table.schema)
        for table in GOLD_TABLES
    }
    is_daily_revenue = F.col("table_name") == DAILY_REVENUE.name
    checks = [
        _check_presence("gold_files", F.count("*"), "rows"),
        *[
            _check_presence(
                f"gold_{name}", F.count_if(F.col("table_name") == name), "rows"
            )
            for name in dfs
        ],
        _check_rule(
            "gold_negative",
            is_daily_revenue,
            F.col("net_revenue") < 0,
            "days have negative net revenue",
        ),
        _check_rule(
            "gold_orders",
            is_daily_revenue,
            F.col("total_orders") < 1,
            "days have no orders",
        ),
    ]
    return _run_checks(union_summaries(dfs), checks)


def _run_checks(df: DataFrame, checks: Sequence[Column]) -> DataFrame:
    return df.agg(F.array(*checks).alias("results")).select(F.inline("results"))


def _check_presence(name: str, count: Column, label: str) -> Column:
    """Build a check that fails with one violation if `count` is zero."""
    return _row(
        name, (count == 0).cast("long"), F.format_string(f"%s {label} found", count)
    )


def _check_rule(
    name: str, in_scope: Column, is_violation: Column, message: str
) -> Column:
    """Build a check that counts the in-scope rows that violate a rule."""
    return _build_check_result(
        name, F.count_if(in_scope & is_violation), F.count_if(in_scope), message
    )


def _build_check_result(
    name: str, violation_count: Column, checked_count: Column, message: str
) -> Column:
    details = F.format_string(f"%s of %s {message}", violation_count, checked_count)
    return _row(name, F.when(checked_count > 0, violation_count.cast("long")), details)


def _row(name: str, violation_count: Column, details: Column) -> Column:
    status = (
        F.when(violation_count == 0, "PASS")
        .when(violation_count > 0, "FAIL")
        .otherwise("SKIP")
    )
    return F.struct(
        F.lit(name).alias("check_name"),
        status.alias("status"),
        violation_count.alias("violations"),
        details.alias("details"),
    )
