"""Monthly close: month-end order and revenue totals, with restatements from late-arriving documents."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import wide_sum
from tillhouse.functions.text import non_empty
from tillhouse.functions.times import utc_month
from tillhouse.lake.orders import RECENCY_COLUMNS, extract_order_states
from tillhouse.schemas import COMPLETED, DATE, LONG, MONEY, STRING, record
from tillhouse.sources.versioned import AppendLog

_CLOSE_SCHEMA = record(
    close_month=DATE,
    order_month=DATE,
    currency=STRING,
    orders=LONG,
    revenue=MONEY,
    orders_change=LONG,
    revenue_change=MONEY,
)


def monthly_closes(documents: DataFrame) -> DataFrame:
    """Return, per close, the completed `orders` and `revenue` of each order month and currency that changed.

    A close covers the documents ingested through its month. Instead of recomputing the totals for every close, each
    order posts a reversal of its previous booking plus its new booking in every month in which it receives a document.
    """
    states = extract_order_states(
        documents.where(non_empty("id")),
        "status",
        "created_at",
        "amount",
        "currency",
        "ingested_at",
    )
    is_booked = (
        (F.col("status") == COMPLETED)
        & F.col("amount").isNotNull()
        & F.col("created_at").isNotNull()
    )
    booking = F.when(
        is_booked,
        F.struct(utc_month("created_at").alias("order_month"), "currency", "amount"),
    )
    monthly_states = states.groupBy(
        "order_id", utc_month("ingested_at").alias("close_month")
    ).agg(F.max(F.struct(*RECENCY_COLUMNS, booking.alias("booking"))).alias("state"))

    def get_booking(row_offset: int) -> Column:
        # Each order has at most one row per month here, regardless of how many documents it has.
        order_window = Window.partitionBy("order_id").orderBy("close_month")
        history_window = order_window.rowsBetween(
            Window.unboundedPreceding, -row_offset
        )
        return F.max("state").over(history_window)["booking"]

    entries = F.array(
        get_booking(0).withField("sign", F.lit(1)),
        get_booking(1).withField("sign", F.lit(-1)),
    )
    postings = monthly_states.withColumn("entries", entries).select(
        "close_month", F.inline(F.array_compact("entries"))
    )
    changes = postings.groupBy("close_month", "order_month", "currency").agg(
        F.sum("sign").alias("orders_change"),
        wide_sum(F.col("sign") * F.col("amount")).alias("revenue_change"),
    )
    cumulative_window = Window.partitionBy("order_month", "currency").orderBy(
        "close_month"
    )
    running_totals = changes.where(
        "orders_change != 0 OR revenue_change != 0"
    ).withColumns(
        {
            metric: F.sum(f"{metric}_change").over(cumulative_window)
            for metric in ("orders", "revenue")
        }
    )
    return running_totals.select(
        *(F.col(field.name).cast(field.dataType) for field in _CLOSE_SCHEMA)
    )


class MonthlyCloseStore:
    """Append-only store of monthly closes. A stored month is never recomputed."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.closes = AppendLog(spark, location, _CLOSE_SCHEMA)

    def read(self) -> DataFrame:
        """Read all stored closes."""
        return self.closes.read()

    def close(self, documents: DataFrame, through: date | None = None) -> None:
        """Close the months after the last stored one, up to the month of `through` if given, from all documents to date."""
        month = F.col("close_month")
        last_closed_month = self.read().agg(F.max(F.unix_date(month))).first()[0]
        is_closed = F.unix_date(month) <= F.lit(last_closed_month)
        is_after_cutoff = month > F.lit(through)
        new_closes = monthly_closes(documents).where(
            ~F.coalesce(is_closed | is_after_cutoff, F.lit(False))
        )
        self.closes.write(self.closes.next_version(), new_closes)
