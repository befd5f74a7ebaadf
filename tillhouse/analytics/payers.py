"""Payer lifetime value, RFM scores, retention and identity resolution. Each order counts once, in its latest state."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.money import money_sum, percentage, wide_sum
from tillhouse.functions.text import folded, non_empty
from tillhouse.functions.times import utc_midnight, utc_date, utc_month
from tillhouse.lake.orders import current_orders
from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import balanced_join
from tillhouse.operators.ranks import compute_value_positions
from tillhouse.schemas import COMPLETED, REFUNDED
from tillhouse.sources.scratch import checkpoint_to_scratch

RFM_LEVELS = 5


def compute_lifetime_value(documents_df: DataFrame) -> DataFrame:
    """Return lifetime order count, spend, refunds and most frequent payment method per payer and currency."""
    orders_df = current_orders(
        documents_df,
        "payer_id",
        "currency",
        "payment_method",
        "status",
        "amount",
        "created_at",
    )
    status = F.col("status")
    method = F.col("payment_method")
    method_totals_df = (
        orders_df.where(non_empty("payer_id"))
        .groupBy("payer_id", "currency", method)
        .agg(
            F.count("*").alias("orders"),
            wide_sum("amount", status == COMPLETED).alias("completed_amount"),
            wide_sum("amount", status == REFUNDED).alias("refunded_amount"),
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
        )
    )
    method_sort_key = F.when(method.isNotNull(), F.struct(-F.col("orders"), method))
    return method_totals_df.groupBy("payer_id", "currency").agg(
        F.sum("orders").alias("orders"),
        money_sum("completed_amount").alias("completed_amount"),
        money_sum("refunded_amount").alias("refunded_amount"),
        F.min("first_order_at").alias("first_order_at"),
        F.max("last_order_at").alias("last_order_at"),
        F.min_by(method, method_sort_key).alias("usual_method"),
    )


def compute_rfm_metrics(documents_df: DataFrame, as_of: date) -> DataFrame:
    """Compute `recency_days`, `frequency` and `monetary` per payer from completed orders created before `as_of`."""
    return (
        current_orders(documents_df, "payer_id", "status", "amount", "created_at")
        .where(
            (F.col("status") == COMPLETED)
            & non_empty("payer_id")
            & F.col("amount").isNotNull()
        )
        .where(F.col("created_at") < utc_midnight(as_of))
        .groupBy("payer_id")
        .agg(
            F.datediff(F.lit(as_of), utc_date(F.max("created_at"))).alias(
                "recency_days"
            ),
            F.count("*").alias("frequency"),
            money_sum("amount").alias("monetary"),
        )
    )


def compute_rfm_scores(documents_df: DataFrame, as_of: date) -> DataFrame:
    """Score each metric from `compute_rfm_metrics` from 1 to 5 by the fraction of payers who rank strictly lower.

    The exact lower bound of each score is computed first. There are at most fifteen thresholds, so the payer rows
    never need to be sorted or joined.
    """
    rfm_df = checkpoint_to_scratch(compute_rfm_metrics(documents_df, as_of))
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("frequency"),
        "m_score": F.col("monetary"),
    }
    unpivoted_df = rfm_df.withColumns(metrics).unpivot(
        [], list(metrics), "score", "merit"
    )
    level = (
        F.call_function("div", F.col("rows_below") * RFM_LEVELS, F.col("group_size"))
        + 1
    )
    thresholds = (
        compute_value_positions(unpivoted_df, ["score"], "merit")
        .groupBy("score", level.alias("level"))
        .agg(F.min("merit").alias("floor"))
        .collect()
    )

    def build_score_column(name: str) -> Column:
        qualifying_levels = [
            F.when(metrics[name] >= row.floor, row.level)
            for row in thresholds
            if row.score == name
        ]
        return F.array_max(F.array(F.lit(1), *qualifying_levels))

    return rfm_df.withColumns({name: build_score_column(name) for name in metrics})


def cohort_retention(documents_df: DataFrame) -> DataFrame:
    """Compute monthly payer retention, with cohorts defined by the month of the first completed order."""
    active_months_df = (
        current_orders(documents_df, "payer_id", "status", "created_at")
        .where(
            (F.col("status") == COMPLETED)
            & non_empty("payer_id")
            & F.col("created_at").isNotNull()
        )
        .select("payer_id", utc_month("created_at").alias("month"))
        .distinct()
    )
    # Partitions of both windows hold at most one row per calendar month, regardless of order volume or cohort size.
    activity_df = (
        active_months_df.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("payer_id"))
        )
        .groupBy(
            "cohort_month",
            F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        )
        .agg(F.count("*").alias("active_payers"))
    )
    cohorts_df = activity_df.withColumn(
        "cohort_size", F.max("active_payers").over(Window.partitionBy("cohort_month"))
    )
    return cohorts_df.withColumn(
        "retention_pct", percentage(F.col("active_payers"), F.col("cohort_size"))
    )


def identity_clusters(documents_df: DataFrame) -> DataFrame:
    """Cluster payer accounts that are linked, directly or transitively, by shared email addresses.

    Each address connects its payers only to its minimum payer ID, so the edge count stays linear rather than
    quadratic, even for a guest address shared by millions of payers.
    """
    payer_emails_df = checkpoint_to_scratch(
        documents_df.select(
            "payer.payer_id", folded("payer.email_address").alias("email")
        )
        .where(non_empty("payer_id"))
        .distinct()
    )
    email_stats_df = payer_emails_df.groupBy("email").agg(
        F.min("payer_id").alias("first_payer"), F.count("*").alias("payers")
    )
    shared_emails_df = checkpoint_to_scratch(
        email_stats_df.where(non_empty("email") & (F.col("payers") > 1))
    )
    edges_df = balanced_join(
        payer_emails_df, shared_emails_df, ["email"], left_id=["payer_id"]
    )
    components_df = connected_components(edges_df, "payer_id", "first_payer").toDF(
        "payer_id", "cluster_id"
    )

    payers_df = (
        payer_emails_df.select("payer_id")
        .distinct()
        .join(components_df, "payer_id", "left")
    )
    clustered_df = payers_df.withColumn(
        "cluster_id", F.coalesce("cluster_id", "payer_id")
    )
    cluster_sizes_df = checkpoint_to_scratch(
        components_df.groupBy("cluster_id").agg(
            (F.count("*") + 1).alias("cluster_size")
        )
    )
    joined_df = balanced_join(
        clustered_df, cluster_sizes_df, ["cluster_id"], "left", left_id=["payer_id"]
    )
    return joined_df.select(
        "payer_id",
        "cluster_id",
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )
