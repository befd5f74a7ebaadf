"""The keyed reporting tables. Unlike Gold, they count each order once, in its latest state."""

import logging
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum
from tillhouse.functions.times import utc_date
from tillhouse.lake.orders import current_orders
from tillhouse.schemas import COMPLETED, MONEY, REFUNDED
from tillhouse.sources.scratch import cached
from tillhouse.sources.tables import overwrite

log = logging.getLogger(__name__)

TRANSACTIONS = "transactions_gold"
REJECTED = "transactions_rejected"
DAILY_REPORT = "daily_revenue_report"
METHOD_VOLUMES = "payment_method_summary"
LOAD_TIME_COLUMN = "created_at"

# Constraints on the transactions table: NOT NULL columns and maximum string lengths.
REQUIRED_COLUMNS = ("transaction_date", "amount")
MAX_LENGTHS = {
    "transaction_id": 50,
    "currency_code": 10,
    "transaction_status": 50,
    "payment_method": 50,
    "payer_email": 255,
}


@dataclass(frozen=True)
class ReportingTables:
    """The reporting tables under one location. Each load overwrites its table and adds a load timestamp."""

    location: str
    load_time: datetime | None = None

    def load_transactions(self, documents: DataFrame) -> DataFrame:
        """Write the orders that meet the constraints, and quarantine the rest with their violations."""
        with cached(build_candidate_transactions(documents)) as candidates:
            valid_df = candidates.where(_meets_constraints())
            stored_df = self._store(
                valid_df.withColumn("amount", F.col("amount").cast(MONEY)), TRANSACTIONS
            )
            rejected_df = candidates.where(~_meets_constraints()).withColumn(
                "violations", _violations()
            )
            self._store(rejected_df.hint("rebalance"), REJECTED)
        return stored_df

    def load_daily_report(self, transactions: DataFrame) -> DataFrame:
        """Write the report keyed by date."""
        return self._store(build_daily_report(transactions), DAILY_REPORT)

    def load_method_volumes(self, transactions: DataFrame) -> DataFrame:
        """Write the report keyed by payment method."""
        return self._store(method_volumes(transactions), METHOD_VOLUMES)

    def load_all(self, documents: DataFrame) -> None:
        """Write the transactions table, then load both reports from it."""
        transactions = self.load_transactions(documents)
        self.load_daily_report(transactions)
        self.load_method_volumes(transactions)

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read a stored table without its load timestamp."""
        return spark.read.parquet(f"{self.location}/{table}").drop(LOAD_TIME_COLUMN)

    def _store(self, df: DataFrame, table: str) -> DataFrame:
        """Overwrite a table and return the stored rows without their load timestamp."""
        load_timestamp = (
            F.current_timestamp() if self.load_time is None else F.lit(self.load_time)
        )
        stored_df = overwrite(
            df.withColumn(LOAD_TIME_COLUMN, load_timestamp), f"{self.location}/{table}"
        )
        log.info("Reporting at %s: wrote %s", self.location, table)
        return stored_df.drop(LOAD_TIME_COLUMN)


def build_candidate_transactions(documents: DataFrame) -> DataFrame:
    """Map every current order to the transactions table's columns. The key is unique and never empty."""
    attributes = (
        "created_at",
        "amount",
        "currency",
        "status",
        "payment_method",
        "payer_email",
    )
    return current_orders(documents, *attributes).select(
        F.col("order_id").alias("transaction_id"),
        utc_date("created_at").alias("transaction_date"),
        "amount",
        F.col("currency").alias("currency_code"),
        F.col("status").alias("transaction_status"),
        "payment_method",
        "payer_email",
        F.lit(None).cast("string").alias("merchant_name"),
    )


def get_valid_transactions(documents: DataFrame) -> DataFrame:
    """Return the current orders that meet every constraint. Rejected orders do not fall back to an older state."""
    return build_candidate_transactions(documents).where(_meets_constraints())


def constraint_violations(documents: DataFrame) -> DataFrame:
    """Return one row per current order and violated constraint: `column_name`, `problem` (`missing` or `too_long`)."""
    rejected_df = build_candidate_transactions(documents).where(~_meets_constraints())
    return rejected_df.select("transaction_id", F.inline(_violations()))


def build_daily_report(transactions: DataFrame) -> DataFrame:
    """Aggregate transaction counts and amounts per date. `total_refunds` is an amount, not a count as in Gold."""
    status = F.col("transaction_status")
    return transactions.groupBy(F.col("transaction_date").alias("report_date")).agg(
        F.count("*").alias("total_transactions"),
        money_sum("amount").alias("total_revenue"),
        money_sum("amount", status == REFUNDED).alias("total_refunds"),
        money_sum("amount", status == COMPLETED).alias("net_revenue"),
    )


def method_volumes(transactions: DataFrame) -> DataFrame:
    """Aggregate transactions of all statuses per payment method. The method is the key, so nulls are excluded."""
    return (
        transactions.where(F.col("payment_method").isNotNull())
        .groupBy("payment_method")
        .agg(
            F.count("*").alias("transaction_count"),
            money_sum("amount").alias("total_amount"),
        )
    )


def _violation_conditions() -> dict[tuple[str, str], Column]:
    missing = {(name, "missing"): F.col(name).isNull() for name in REQUIRED_COLUMNS}
    too_long = {
        (name, "too_long"): F.coalesce(F.length(name), F.lit(0)) > limit
        for name, limit in MAX_LENGTHS.items()
    }
    return missing | too_long


def _meets_constraints() -> Column:
    return ~F.greatest(*_violation_conditions().values())


def _violations() -> Column:
    violations = [
        F.when(
            is_violation,
            F.struct(F.lit(name).alias("column_name"), F.lit(problem).alias("problem")),
        )
        for (name, problem), is_violation in _violation_conditions().items()
    ]
    return F.array_compact(F.array(*violations))
