"""Entry points that run the models on a directory of input tables. Artifacts go to a new scratch directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.payers import compute_rfm_metrics
from tillhouse.analytics.queries import RFM_AS_OF
from tillhouse.lake.silver import to_silver
from tillhouse.models import (
    anomalies,
    categories,
    forecast,
    outcomes,
    recommendations,
    segments,
)
from tillhouse.sources.scratch import new_scratch_path
from tillhouse.sources.tables import read_documents

TRAINING_CUTOFF = date(2024, 10, 1)
FORECAST_START = date(2024, 12, 4)


def refund_risk_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a model that predicts whether a paid order is refunded, then score the held-out orders."""
    model_path = new_scratch_path(spark, "refund-model")
    return outcomes.backtest(
        read_documents(spark, data_dir), outcomes.REFUND, cutoff, model_path
    )[0]


def completion_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Train and save a model that predicts whether an order is paid, then score the held-out orders."""
    model_path = new_scratch_path(spark, "completion-model")
    return outcomes.backtest(
        read_documents(spark, data_dir), outcomes.PAYMENT, cutoff, model_path
    )[0]


def revenue_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Forecast daily orders and completed revenue 28 days ahead, and log the errors against actuals."""
    return forecast.backtest(to_silver(read_documents(spark, data_dir)), start)[0]


def category_imputation(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict a category for each product name, for imputing missing unit categories."""
    return categories.impute_categories(
        to_silver(read_documents(spark, data_dir)), cutoff
    )


def payer_segments(
    spark: SparkSession, data_dir: str, as_of: date = RFM_AS_OF
) -> DataFrame:
    """Cluster paying customers into five segments by recency, frequency and monetary value."""
    return segments.segment_payers(
        compute_rfm_metrics(read_documents(spark, data_dir), as_of)
    )


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend five products per payer, excluding those they have already purchased."""
    return recommendations.recommend(to_silver(read_documents(spark, data_dir)), cutoff)


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all orders by how anomalous their amount, basket, payment method and timing are for the payer."""
    return anomalies.score_orders(read_documents(spark, data_dir))
