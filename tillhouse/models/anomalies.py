"""Anomaly detection: rank orders by how unusual they are for their payer.

Each of four signals produces a surprise score, which grows with the log of how unlikely the order is given the payer's
other orders. These scores have different scales, so each is normalized to a rarity: the inverse of the fraction of all
orders that score at least as high on that signal. The anomaly score is the log of the mean rarity, so one extreme
signal is enough to rank highly, but no single signal dominates the top ranks. Missing values contribute zero surprise.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.text import non_empty
from tillhouse.functions.times import SECONDS_PER_DAY, utc_hour
from tillhouse.lake.orders import current_orders
from tillhouse.operators.joins import balanced_join, broadcast_if_small
from tillhouse.operators.timeline import Timeline, after, before, overall
from tillhouse.schemas import MONEY
from tillhouse.sources.scratch import checkpoint_to_scratch, stored

# Weight of the global prior, as an equivalent number of the payer's own orders.
PRIOR_ORDERS = 3

_NUMERIC_FEATURES = ("log_amount", "log_units")
_CATEGORICAL_FEATURES = ("category", "method", "shift")
# Numeric features are modelled with Student's t-distribution, whose heavy tails dampen the scores of extreme outliers.
_DEGREES_OF_FREEDOM = 4
_MIN_VARIANCE = 0.05
_HOURS_PER_SHIFT = 4
# Expected log gap between orders for a payer with no history.
_PRIOR_LOG_GAP = math.log(30 * SECONDS_PER_DAY)


def score_orders(documents: DataFrame) -> DataFrame:
    """Return every current order with its four surprise scores, anomaly score, rarest signal's name and rank.

    A zero or negative amount is a data quality issue rather than a sign of fraud. It sets `has_bad_amount` and is
    otherwise treated as missing.
    """
    orders = stored(_with_payer_baselines(_extract_features(documents)), "payer-habits")
    moment_aggs = (
        F.array(F.avg(feature), F.avg(F.pow(feature, 2))).alias(feature)
        for feature in _NUMERIC_FEATURES
    )
    global_moments = orders.agg(*moment_aggs).first()
    with_novelty = orders
    for feature in _CATEGORICAL_FEATURES:
        cross_slice_novelty = _compute_novelty_scores(orders.where("is_split"), feature)
        with_novelty = balanced_join(
            with_novelty,
            cross_slice_novelty,
            ["payer_id", feature],
            "left",
            left_id=["order_id"],
        )

    def get_novelty(feature: str) -> Column:
        return F.coalesce(f"{feature}_slice_novelty", f"{feature}_novelty", F.lit(0.0))

    signal_scores = {
        "amount": _magnitude_surprise("log_amount", *global_moments["log_amount"]),
        "basket": _magnitude_surprise("log_units", *global_moments["log_units"])
        + get_novelty("category"),
        "method": get_novelty("method"),
        "timing": _velocity_score("gap_before")
        + _velocity_score("gap_after")
        + get_novelty("shift"),
    }
    scored = with_novelty.select(
        "order_id",
        "payer_id",
        "created_at",
        F.col("amount").try_cast(MONEY).alias("amount"),
        F.coalesce(F.col("amount") <= 0, F.lit(False)).alias("has_bad_amount"),
        *(
            F.round(score, 2).alias(f"{signal}_surprise")
            for signal, score in signal_scores.items()
        ),
    )
    return _rank_anomalies(stored(scored, "surprises"), list(signal_scores))


def _extract_features(documents: DataFrame) -> DataFrame:
    orders = current_orders(
        documents,
        "payer_id",
        "created_at",
        "amount",
        "unit_count",
        "category",
        "payment_method",
    )
    return orders.select(
        "order_id",
        "payer_id",
        # An order without a payer has no history, so it gets its own grouping key.
        F.when(F.coalesce("payer_id", F.lit("")) == "", F.col("order_id")).alias(
            "guest"
        ),
        "created_at",
        "amount",
        F.when(F.col("amount") > 0, F.log1p(F.col("amount").cast("double"))).alias(
            "log_amount"
        ),
        F.when(F.col("unit_count") > 0, F.log1p("unit_count")).alias("log_units"),
        "category",
        F.col("payment_method").alias("method"),
        F.floor(utc_hour("created_at") / _HOURS_PER_SHIFT)
        .cast("string")
        .alias("shift"),
    )


def _with_payer_baselines(features: DataFrame) -> DataFrame:
    """Add log gaps to the payer's adjacent orders, the payer's `usual_gap`, numeric feature sums and novelty scores."""
    epoch_seconds = F.unix_seconds("created_at")
    log_gap = F.log1p(F.unix_seconds("created_at") - F.col("earlier"))
    power_sums = {
        f"{feature}_sum{power}": overall("sum", F.pow(feature, power))
        for feature in _NUMERIC_FEATURES
        for power in range(3)
    }
    timeline = Timeline.of(features, ["payer_id", "guest"], ["created_at", "order_id"])
    with_adjacent_times = timeline.scan(
        earlier=before("max", epoch_seconds),
        later=after("min", epoch_seconds),
        **power_sums,
    )
    with_gap_stats = with_adjacent_times.scan(
        gaps=overall("sum", log_gap.isNotNull().cast("int")),
        gap_sum=overall("sum", log_gap),
    )
    baseline_gap = (F.col("gap_sum") + PRIOR_ORDERS * _PRIOR_LOG_GAP) / (
        F.col("gaps") + PRIOR_ORDERS
    )
    gap_columns = {
        "gap_before": log_gap,
        "gap_after": F.log1p(F.col("later") - epoch_seconds),
        "usual_gap": baseline_gap,
    }
    return (
        _with_slice_novelties(with_gap_stats)
        .withColumns(gap_columns)
        .drop("earlier", "later", "gaps", "gap_sum")
    )


def _with_slice_novelties(orders: Timeline) -> DataFrame:
    """Add categorical novelty scores for payers whose orders are all in one slice. Flag the few others `is_split`."""
    count_columns = {}
    novelty_columns = {"is_split": orders.is_split}
    payer_window = orders.within_slice()
    for feature in _CATEGORICAL_FEATURES:
        value_window = orders.within_slice(feature).orderBy(feature)
        is_counted = non_empty("payer_id") & non_empty(feature) & ~orders.is_split
        count_columns[f"{feature}_uses"] = F.when(
            is_counted, F.count("*").over(value_window)
        )
        count_columns[f"{feature}_opens"] = is_counted & (
            F.row_number().over(value_window) == 1
        )
        value_count = F.col(f"{feature}_uses")
        novelty = _novelty(
            value_count,
            F.count(value_count).over(payer_window),
            F.count_if(f"{feature}_opens").over(payer_window),
        )
        novelty_columns[f"{feature}_slice_novelty"] = F.when(novelty > 0, novelty)
    return (
        orders.with_columns(count_columns)
        .with_columns(novelty_columns)
        .rows.drop(*count_columns)
    )


def _magnitude_surprise(
    feature: str, global_mean: float | None, global_mean_square: float | None
) -> Column:
    """Score a numeric feature against the payer's other orders, smoothed with a global prior to handle new payers."""
    value = F.col(feature)
    effective_count = F.col(f"{feature}_sum0") - 1 + PRIOR_ORDERS
    mean = (
        F.col(f"{feature}_sum1") - value + PRIOR_ORDERS * F.lit(global_mean)
    ) / effective_count
    mean_square = (
        F.col(f"{feature}_sum2")
        - value * value
        + PRIOR_ORDERS * F.lit(global_mean_square)
    ) / effective_count
    squared_z_score = F.pow(value - mean, 2) / F.greatest(
        mean_square - mean * mean, F.lit(_MIN_VARIANCE)
    )
    return F.coalesce(
        (_DEGREES_OF_FREEDOM + 1) / 2 * F.log1p(squared_z_score / _DEGREES_OF_FREEDOM),
        F.lit(0.0),
    )


def _compute_novelty_scores(orders: DataFrame, feature: str) -> DataFrame:
    """Compute novelty per payer and feature value, keeping only positive scores.

    Novelty is the log ratio of the mean count of the payer's other values to the count of this value.
    """
    value_counts = checkpoint_to_scratch(
        orders.where(non_empty("payer_id") & non_empty(feature))
        .groupBy("payer_id", feature)
        .count()
    )
    payer_stats = value_counts.groupBy("payer_id").agg(
        F.sum("count").alias("total"), F.count("*").alias("values")
    )
    multi_value_counts = balanced_join(
        value_counts,
        checkpoint_to_scratch(payer_stats.where(F.col("values") > 1)),
        ["payer_id"],
        left_id=[feature],
    )
    novelty = _novelty(F.col("count"), F.col("total"), F.col("values"))
    return checkpoint_to_scratch(
        multi_value_counts.where(novelty > 0).select(
            "payer_id", feature, novelty.alias(f"{feature}_novelty")
        )
    )


def _novelty(value_count: Column, total: Column, distinct_count: Column) -> Column:
    return F.log(F.try_divide(total - value_count, (distinct_count - 1) * value_count))


def _velocity_score(gap_column: str) -> Column:
    """Return the log ratio of the payer's baseline gap to this gap, floored at zero."""
    return F.greatest(F.col("usual_gap") - F.col(gap_column), F.lit(0.0))


def _rank_anomalies(orders: DataFrame, signals: list[str]) -> DataFrame:
    with_rarity = orders
    for signal in signals:
        # Surprise scores are rounded logarithms, so these windows hold a few thousand rows at most.
        cumulative_window = Window.partitionBy(F.lit(signal)).orderBy(
            F.desc(f"{signal}_surprise")
        )
        full_window = cumulative_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        rarity = (
            F.sum("count").over(full_window) / F.sum("count").over(cumulative_window)
        ).alias(f"{signal}_rarity")
        rarity_lookup = (
            orders.groupBy(f"{signal}_surprise")
            .count()
            .select(f"{signal}_surprise", rarity)
        )
        with_rarity = with_rarity.join(
            broadcast_if_small(checkpoint_to_scratch(rarity_lookup)),
            f"{signal}_surprise",
        )

    rarity_structs = [
        F.struct(
            F.col(f"{signal}_rarity").alias("rarity"), F.lit(signal).alias("reason")
        )
        for signal in signals
    ]
    score = F.round(
        F.log(sum(F.col(f"{signal}_rarity") for signal in signals) / len(signals)), 4
    )
    main_reason = F.greatest(*rarity_structs)["reason"].alias("main_reason")
    scored = with_rarity.select(
        *orders.columns, score.alias("anomaly_score"), main_reason
    )
    timeline = Timeline.of(
        scored.withColumn("normality", -F.col("anomaly_score")),
        [],
        ["normality", "order_id"],
    )
    ranked = timeline.scan(ahead=before("sum", F.lit(1))).rows
    return ranked.select(*scored.columns, (F.col("ahead") + 1).alias("anomaly_rank"))
