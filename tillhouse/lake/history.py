"""SCD Type 2 history tables for point-in-time reporting on order status and payer details."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import folded, non_empty
from tillhouse.lake.orders import current_orders, extract_order_states
from tillhouse.operators.periods import collapse_into_periods


def compute_status_periods(documents: DataFrame) -> DataFrame:
    """Return each order's periods of unchanged status. Documents are ordered by update time, even if they arrive late."""
    states = extract_order_states(documents, "status").where(
        non_empty("order_id") & F.col("updated_at").isNotNull()
    )
    return collapse_into_periods(
        states, ["order_id"], "updated_at", "doc_no", ["status"]
    )


def order_status_history(documents: DataFrame) -> DataFrame:
    """Return one row per order and period of unchanged status; `valid_to` is null for the current status."""
    return (
        compute_status_periods(documents)
        .drop("successor")
        .withColumnRenamed("observations", "documents")
    )


def payer_history(documents: DataFrame) -> DataFrame:
    """Return one row per payer and period in which their orders have the same email address and country."""
    orders = (
        current_orders(
            documents, "payer_id", "created_at", "payer_email", "country_code"
        )
        .withColumn("email", folded("payer_email"))
        .where(F.col("created_at").isNotNull())
        .where(non_empty("payer_id") & non_empty("email") & non_empty("country_code"))
    )
    versions = collapse_into_periods(
        orders, ["payer_id"], "created_at", "order_id", ["email", "country_code"]
    )
    return versions.drop("successor").withColumnsRenamed(
        {"period_no": "version_no", "observations": "orders"}
    )
