"""Tests for the models: holdout accuracy, agreement with brute-force results and absence of data leakage."""

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support.compare import assert_rows_equal, run_sql, to_normalized_tuples
from tests.support.rows import (
    documents,
    create_input_df,
    order,
    payer,
    with_ingestion_metadata,
    unit,
)
from tillhouse.functions.text import non_empty
from tillhouse.functions.times import utc_midnight
from tillhouse.lake.silver import to_silver
from tillhouse.models import (
    anomalies,
    categories,
    forecast,
    outcomes,
    queries,
    recommendations,
)
from tillhouse.models.queries import FORECAST_START, TRAINING_CUTOFF
from tillhouse.plain_sql import build_statement
from tillhouse.sources.tables import read_documents

LATER_TIMESTAMP = "2024-11-01T12:00:00Z"


@pytest.fixture
def large_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.mark.parametrize(
    ("outcome", "least_area"), [(outcomes.REFUND, 0.68), (outcomes.PAYMENT, 0.65)]
)
def test_outcome_models_meet_holdout_auc_and_calibration_thresholds(
    spark, data_dir, tmp_path, outcome, least_area
):
    scores_df, evaluation = outcomes.backtest(
        read_documents(spark, data_dir), outcome, TRAINING_CUTOFF, str(tmp_path)
    )
    holdout_sql = f"""
        SELECT id, status IN {list(outcome.positive)} FROM ({build_statement("current_orders")})
        WHERE status IN {list(outcome.population)} AND created_at >= '{TRAINING_CUTOFF}'"""
    assert_rows_equal(scores_df.drop("score"), run_sql(data_dir, holdout_sql))

    _, labels, probabilities = map(np.array, zip(*scores_df.collect()))
    auc = (
        np.sign(probabilities[labels, None] - probabilities[None, ~labels]).mean() + 1
    ) / 2
    assert evaluation.area_under_roc == pytest.approx(auc) and auc >= least_area
    assert abs(probabilities.mean() - labels.mean()) <= 0.05


def test_scoring_has_no_label_leakage_and_handles_missing_values(spark, tmp_path):
    train_orders = [
        order(f"past {i}", "REFUNDED" if i % 3 else "COMPLETED") for i in range(9)
    ]

    def get_scores(status):
        holdout_orders = [
            order("usual", status, LATER_TIMESTAMP),
            order("bare", status, LATER_TIMESTAMP, payer=None, purchase_units=None),
        ]
        scores_df, _ = outcomes.backtest(
            documents(spark, *train_orders, *holdout_orders),
            outcomes.REFUND,
            TRAINING_CUTOFF,
            str(tmp_path),
        )
        return dict(to_normalized_tuples(scores_df.select("order_id", "score")))

    refunded_scores = get_scores("REFUNDED")
    assert refunded_scores == pytest.approx(get_scores("COMPLETED"))
    assert len(refunded_scores) == 2 and all(
        0 < score < 1 for score in refunded_scores.values()
    )


def test_failed_retraining_preserves_saved_model(spark, tmp_path, monkeypatch):
    def create_labelled_orders(*statuses):
        orders = [
            order(str(i), status, payer=payer(f"P{i % 2}"))
            for i, status in enumerate(statuses * 6)
        ]
        return outcomes.label_orders(documents(spark, *orders), outcomes.REFUND)

    orders_df = create_labelled_orders("REFUNDED", "COMPLETED")
    expected_scores = to_normalized_tuples(
        outcomes.OutcomeModel.train(orders_df, str(tmp_path)).score(orders_df)
    )
    monkeypatch.setattr(outcomes.PipelineModel, "write", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        outcomes.OutcomeModel.train(
            create_labelled_orders("COMPLETED", "REFUNDED"), str(tmp_path)
        )
    assert_rows_equal(
        outcomes.OutcomeModel.load(spark, str(tmp_path)).score(orders_df),
        expected_scores,
    )


def test_forecast_backtest_error_is_within_tolerance(spark, large_dir):
    _, metrics = forecast.backtest(
        to_silver(read_documents(spark, large_dir)), FORECAST_START
    )
    assert metrics.actual_orders >= 10_000
    assert metrics.orders_error <= 0.13 and metrics.days_with_revenue_in_tolerance >= 14


def test_forecast_fits_trend_and_weekly_seasonality_ignoring_outliers_and_future_data(
    spark,
):
    def get_baseline_count(day):
        return (1000 + 2 * day) * (2 if day % 7 == 4 else 1)

    counts = {day: get_baseline_count(day) for day in range(-280, 0)} | {
        -10: 20_000,
        0: 10**9,
        -20_000: 5,
    }
    rows = [
        (FORECAST_START + timedelta(day), count, Decimal(-count))
        for day, count in counts.items()
    ]
    daily_df = spark.createDataFrame(
        rows, "order_date date, total_orders long, net_revenue decimal(18,2)"
    )
    days, orders, revenue = zip(
        *sorted(to_normalized_tuples(forecast.forecast(daily_df, FORECAST_START)))
    )
    assert days == tuple(FORECAST_START + timedelta(day) for day in range(28))
    assert orders == pytest.approx(
        [get_baseline_count(day) for day in range(28)], rel=0.02
    )
    assert set(revenue) == {0.0}


@pytest.mark.parametrize(
    "days", [range(-730, -365), range(-5, 0)], ids=["old", "short"]
)
def test_forecast_handles_stale_or_short_history(spark, days):
    rows = [
        (FORECAST_START + timedelta(day), 1000 + day % 3, Decimal(0)) for day in days
    ]
    daily_df = spark.createDataFrame(
        rows, "order_date date, total_orders long, net_revenue decimal(18,2)"
    )
    assert all(
        500 < orders < 1100
        for _, orders, _ in to_normalized_tuples(
            forecast.forecast(daily_df, FORECAST_START)
        )
    )


def test_category_imputation_meets_holdout_accuracy_threshold(spark, data_dir):
    silver_df = to_silver(read_documents(spark, data_dir))
    predictions_df = queries.category_imputation(spark, data_dir)
    by_product = silver_df.where(non_empty("product_name")).groupBy("product_name")
    assert_rows_equal(
        predictions_df.drop("predicted_category"),
        by_product.agg(F.count_if(~non_empty("product_category"))),
    )

    holdout_df = silver_df.where(
        non_empty("product_category")
        & (F.col("created_at") >= utc_midnight(TRAINING_CUTOFF))
    )
    is_correct = (F.col("product_category") == F.col("predicted_category")).cast(
        "double"
    )
    row_count, accuracy = (
        holdout_df.join(predictions_df, "product_name")
        .agg(F.count("*"), F.avg(is_correct))
        .first()
    )
    assert row_count >= 2000 and accuracy >= 0.93


def test_unseen_and_long_names_are_classified_by_discriminative_token(spark):
    train_labels = dict.fromkeys(["Quiet Kettle", "Red Kettle", "Red Lamp"], "Home")
    train_labels |= dict.fromkeys(["Quiet Boots", "Red Boots"], "Shoes")
    holdout_labels = {
        " QUIET boots ": "Shoes",
        "red quiet " * 2000 + "Boots": "Shoes",
        "Blue Kettle": "Home",
        "???": "Home",
    }
    train_order = order(
        purchase_units=[
            unit(product=name, category=category)
            for name, category in train_labels.items()
        ]
    )
    holdout_order = order(
        created=LATER_TIMESTAMP,
        purchase_units=[
            unit(product=name, category="Unheard of") for name in holdout_labels
        ],
    )
    predictions_df = categories.impute_categories(
        to_silver(documents(spark, train_order, holdout_order)), TRAINING_CUTOFF
    )
    assert (
        dict(to_normalized_tuples(predictions_df.drop("units_missing")))
        == train_labels | holdout_labels
    )


def test_segments_are_compact_and_ordered_by_spending(spark, data_dir):
    rows = to_normalized_tuples(queries.payer_segments(spark, data_dir))
    assert {row[:4] for row in rows} == {
        row[:4]
        for row in to_normalized_tuples(
            run_sql(data_dir, build_statement("payer_rfm_scores"))
        )
    }
    log_rfm = np.log1p(np.array([row[1:4] for row in rows], float).clip(0))
    segments = np.array([row[4] for row in rows])
    features = (log_rfm - log_rfm.mean(0)) / log_rfm.std(0)
    centroids = np.array(
        [features[segments == segment].mean(0) for segment in range(5)]
    )
    assert ((features - centroids[segments]) ** 2).sum() <= 0.4 * (features**2).sum()
    assert (
        ((features[:, None] - centroids) ** 2).sum(2).argmin(1) == segments
    ).mean() >= 0.95
    assert (
        list(centroids[:, 2]) == sorted(centroids[:, 2])
        and np.bincount(segments).min() > 1
    )


def test_payers_with_identical_features_share_segment_in_small_dataset(
    spark, awkward_dir
):
    rows = to_normalized_tuples(queries.payer_segments(spark, awkward_dir))
    assert len({row[1:] for row in rows}) == len({row[1:4] for row in rows}) > 0


def test_recommendations_outperform_popularity_baseline(spark, large_dir):
    silver_df = to_silver(read_documents(spark, large_dir))
    purchases_df = recommendations.purchases(silver_df).select(
        "payer_id", "product_name", "created_at"
    )
    train_products, holdout_products = {}, {}
    for payer_id, product, created_at in to_normalized_tuples(purchases_df):
        (
            train_products if created_at.date() < TRAINING_CUTOFF else holdout_products
        ).setdefault(payer_id, set()).add(product)
    buyer_counts = Counter(
        product for products in train_products.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    def is_baseline_hit(payer_id):
        candidates = [
            product
            for product in best_sellers[: len(train_products[payer_id]) + 5]
            if product not in train_products[payer_id]
        ]
        return not holdout_products.get(payer_id, set()).isdisjoint(candidates[:5])

    recommendations_df = recommendations.recommend(silver_df, TRAINING_CUTOFF)
    assert recommendations.count_payers_with_hits(
        recommendations_df, silver_df, TRAINING_CUTOFF
    ) > 1.2 * sum(map(is_baseline_hit, train_products))


@pytest.mark.usefixtures("as_if_large")
def test_recommendations_match_brute_force_scoring(spark):
    rng = random.Random(2)
    category_by_product = {
        f"product {i}": rng.choice(["a", "b", "c", None]) for i in range(25)
    }
    purchases = [
        (f"payer {rng.randrange(30)}", rng.choice(list(category_by_product)))
        for _ in range(200)
    ]
    purchases += [("collector", product) for product in list(category_by_product)[2:]]
    units = {
        product: [unit(product=product, category=category)]
        for product, category in category_by_product.items()
    }
    orders = [
        order(payer=payer(payer_id), purchase_units=units[product])
        for payer_id, product in purchases
    ]
    buyer_counts = Counter(product for _, product in set(purchases))

    def score(payer_id, product):
        category_products = [
            other
            for other in buyer_counts
            if category_by_product[product]
            and category_by_product[other] == category_by_product[product]
        ]
        affinity = Fraction(
            sum(purchases.count((payer_id, other)) for other in category_products),
            sum(map(buyer_counts.get, category_products)) or 1,
        )
        return buyer_counts[product] * (
            affinity + Fraction(recommendations.PRIOR_PURCHASES, buyer_counts.total())
        )

    rows = sorted(
        to_normalized_tuples(
            recommendations.recommend(
                to_silver(documents(spark, *orders)), date(2025, 1, 1)
            )
        )
    )
    for payer_id in {payer_id for payer_id, _ in purchases}:
        candidates = [
            product for product in buyer_counts if (payer_id, product) not in purchases
        ]
        recommended = [
            product for row_payer_id, _, product in rows if row_payer_id == payer_id
        ]
        assert set(recommended) <= set(candidates) and len(set(recommended)) == len(
            recommended
        )
        assert [score(payer_id, item) for item in recommended] == sorted(
            (score(payer_id, item) for item in candidates)
        )[::-1][:5]


@pytest.mark.usefixtures("as_if_large")
def test_anomaly_scores_are_relative_to_payer_baseline(spark):
    def create_order(
        order_id, payer_id, value="10", time="12:00", method="Card", units=1
    ):
        purchase_units = [unit(value, method=method)] * units
        return order(
            order_id,
            created=f"2024-03-01T{time}",
            payer=payer(payer_id),
            purchase_units=purchase_units,
        )

    normal_orders = [create_order(f"small {i}", "small") for i in range(150)]
    normal_orders += [
        create_order(f"large {i}", "large", "900", "03:00", "Wire") for i in range(150)
    ]
    anomalous_orders = [
        create_order("amount", "small", value="900"),
        create_order("timing", "small", time="03:00"),
        create_order("method", "small", method="Wire"),
        create_order("basket", "small", value="1", units=10),
    ]
    order_with_nulls = order("bare", created=None, payer=None, purchase_units=None)
    scores_df = anomalies.score_orders(
        documents(spark, *normal_orders, *anomalous_orders, order_with_nulls)
    )
    rows = sorted(
        to_normalized_tuples(
            scores_df.select("anomaly_rank", "order_id", "main_reason", "anomaly_score")
        )
    )
    assert [row[0] for row in rows] == list(range(1, 306))
    assert all(order_id == reason for _, order_id, reason, _ in rows[:4])
    assert [row[3] for row in rows] == sorted(
        (row[3] for row in rows), reverse=True
    ) and rows[-1][3] == 0


def test_baseline_join_includes_only_payers_spanning_partitions(spark, monkeypatch):
    original_join = anomalies.balanced_join
    joined_payers = set()

    def join_spy(left, right, *args, **kwargs):
        joined_payers.update(to_normalized_tuples(right.select("payer_id")))
        return original_join(left, right, *args, **kwargs)

    monkeypatch.setattr(anomalies, "balanced_join", join_spy)
    card_order_counts = {"busy": 600, "": 5, None: 5} | {
        f"payer {i}": 1 + i % 4 for i in range(100)
    }
    orders, expected = [], []
    for payer_id, count in card_order_counts.items():
        for i, method in enumerate(["Wire", "", None, *["Card"] * count]):
            orders.append(
                order(
                    f"{payer_id} {i}",
                    payer=payer(payer_id),
                    purchase_units=[unit(method=method)],
                )
            )
            expected.append(
                (
                    f"{payer_id} {i}",
                    round(np.log(count), 2) if payer_id and method == "Wire" else 0,
                )
            )
    assert_rows_equal(
        anomalies.score_orders(documents(spark, *orders)).select(
            "order_id", "method_surprise"
        ),
        expected,
    )
    assert ("busy",) in joined_payers and len(joined_payers) < 8


def test_injected_anomalies_rank_in_top_percentile_and_invalid_amounts_rarely_do(
    spark, data_dir
):
    def create_order(
        order_id,
        payer_id,
        day_offset,
        value="10",
        time="12:00:00",
        method="Rare",
        units=1,
    ):
        created = f"{date(2024, 1, 1) + timedelta(day_offset)}T{time}"
        return order(
            order_id,
            created=created,
            payer=payer(payer_id),
            purchase_units=[unit(value, method=method)] * units,
        )

    reasons = ("amount", "basket", "method", "timing")
    injected_orders = [
        *(
            create_order(f"{payer_id} {week}", payer_id, 7 * week)
            for payer_id in reasons
            for week in range(50)
        ),
        create_order("amount", "amount", 3, value="4000"),
        create_order("basket", "basket", 3, value="0.40", units=25),
        create_order("method", "method", 3, method="Rarer"),
        create_order("timing", "timing", 7, time="12:00:20"),
        create_order("burst", "timing", 7, time="12:00:40"),
    ]
    source_df = read_documents(spark, data_dir)
    scored_rows = anomalies.score_orders(
        source_df.union(
            create_input_df(
                spark, "bronze_orders", with_ingestion_metadata(injected_orders, 10**9)
            )
        )
    ).collect()
    top_anomalies = {
        (row.order_id, row.main_reason)
        for row in scored_rows
        if row.anomaly_rank <= len(scored_rows) / 100
    }
    assert top_anomalies >= set(zip(reasons, reasons))
    assert (
        sum(row.has_bad_amount for row in scored_rows if row.anomaly_rank <= 100) <= 5
    )
