"""Predict order outcomes from features available at checkout."""

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.text import folded, non_empty
from tillhouse.functions.times import utc_midnight
from tillhouse.lake.orders import current_orders
from tillhouse.operators.joins import balanced_join
from tillhouse.operators.timeline import Timeline, before
from tillhouse.schemas import COMPLETED, REFUNDED, STATUSES
from tillhouse.sources.scratch import checkpoint_to_scratch
from tillhouse.sources.tables import overwrite

log = logging.getLogger(__name__)

# Target encoding smoothing: a payer's history and the prior have equal weight at this many orders.
PAYER_PRIOR_ORDERS = 5

_CATEGORICAL_FEATURES = ("payment_method", "category", "country_code", "currency")
_NUMERIC_FEATURES = (
    "log_amount",
    "log_amount_squared",
    "lacks_amount",
    "log_units",
    "payer_tendency",
)
_TYPICAL_AMOUNT = 100
_WEIGHT_PRECISION = 4


@dataclass(frozen=True)
class Outcome:
    """A binary target: `population` lists the eligible order statuses and `positive` those in the positive class."""

    label: str
    population: tuple[str, ...]
    positive: tuple[str, ...]


REFUND = Outcome("is_refunded", (COMPLETED, REFUNDED), (REFUNDED,))
PAYMENT = Outcome("is_paid", STATUSES, (COMPLETED, REFUNDED))


@dataclass(frozen=True)
class Evaluation:
    """Binary classification metrics. `area_under_roc` is None unless both classes are present."""

    orders: int
    area_under_roc: float | None
    mean_score: float | None
    true_share: float | None


@dataclass(frozen=True)
class OutcomeModel:
    """A logistic regression pipeline and the per-payer statistics used for target encoding."""

    pipeline: PipelineModel
    payers: DataFrame

    @classmethod
    def train(cls, orders: DataFrame, model_path: str) -> "OutcomeModel":
        """Fit the model on the output of `label_orders` and save it, overwriting any model at `model_path`."""
        order_count, base_rate = orders.agg(F.count("*"), F.avg("label")).first()
        residual = F.col("label") - F.lit(base_rate or 0.0)
        by_payer = orders.where(non_empty("payer_id")).groupBy("payer_id")
        payer_stats = checkpoint_to_scratch(
            by_payer.agg(
                F.count("*").alias("payer_orders"),
                F.sum(residual).alias("payer_surprise"),
            )
        )
        # Use leave-one-out encoding to avoid target leakage: an order's own label is unknown at scoring time.
        train_df = _with_features(
            orders, payer_stats, own_orders=F.lit(1), own_surprise=residual
        )
        pipeline = _build_pipeline(order_count).fit(_with_laplace_prior(train_df))

        # Write the stats first, under the pipeline UID, so an interrupted save cannot pair a pipeline with the wrong stats.
        payer_stats.write.parquet(f"{model_path}/payers/{pipeline.uid}")
        pipeline.write().overwrite().save(f"{model_path}/pipeline")
        # Reload because a newly fitted model references its session, which is not serializable after observing metrics.
        return cls.load(orders.sparkSession, model_path)

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> "OutcomeModel":
        """Load a saved model."""
        pipeline = PipelineModel.load(f"{model_path}/pipeline")
        return cls(pipeline, spark.read.parquet(f"{model_path}/payers/{pipeline.uid}"))

    def score(self, orders: DataFrame) -> DataFrame:
        """Add the predicted probability as `score` to `get_checkout_orders` output. Missing and unseen values are neutral."""
        features = _with_features(
            orders, self.payers, own_orders=F.lit(0), own_surprise=F.lit(0.0)
        )
        scored = self.pipeline.transform(features)
        return scored.select(
            *orders.columns, vector_to_array(F.col("probability"))[1].alias("score")
        )


def get_checkout_orders(documents: DataFrame) -> DataFrame:
    """Return the current orders with the model's input columns and `status`, which is not used as a feature."""
    attributes = (
        "status",
        "created_at",
        "payer_id",
        "amount",
        "unit_count",
        *_CATEGORICAL_FEATURES,
    )
    orders = current_orders(documents, *attributes).where(
        F.col("created_at").isNotNull()
    )
    return orders.select("order_id", *attributes)


def label_orders(documents: DataFrame, outcome: Outcome) -> DataFrame:
    """Return the checkout orders eligible for `outcome`, with `label` 1 for the positive class and 0 otherwise."""
    orders = get_checkout_orders(documents).where(
        F.col("status").isin(*outcome.population)
    )
    return orders.withColumn(
        "label", F.col("status").isin(*outcome.positive).cast("double")
    ).drop("status")


def backtest(
    documents: DataFrame, outcome: Outcome, cutoff: date, model_path: str
) -> tuple[DataFrame, Evaluation]:
    """Train and save a model on orders created before `cutoff`, then score and evaluate the held-out orders."""
    orders = checkpoint_to_scratch(label_orders(documents, outcome))
    is_train = F.col("created_at") < utc_midnight(cutoff)
    model = OutcomeModel.train(orders.where(is_train), model_path)
    label = (F.col("label") == 1).alias(outcome.label)
    scores = overwrite(
        model.score(orders.where(~is_train)).select("order_id", label, "score"),
        f"{model_path}/scores",
    )
    evaluation = evaluate(scores, outcome.label)
    log.info("Model of %s at %s: %s", outcome.label, model_path, evaluation)
    return scores, evaluation


def evaluate(scores: DataFrame, label_col: str) -> Evaluation:
    """Evaluate the `score` column against a boolean label column.

    ROC AUC is computed exactly from cumulative counts over the distinct scores. It is the fraction of
    positive-negative pairs in which the positive order scores higher, with ties counting as half.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    histogram = scores.groupBy("score").agg(
        F.count_if(label_col).cast("double").alias("positives"),
        F.count_if(~F.col(label_col)).cast("double").alias("negatives"),
    )
    ranked = (
        Timeline.of(histogram, [], ["score"], likely_small=True)
        .scan(negatives_below=before("sum", negatives))
        .rows
    )
    order_count = F.sum(positives + negatives)
    concordant_pairs = F.sum(positives * (F.col("negatives_below") + negatives / 2))
    metrics = ranked.agg(
        F.coalesce(order_count, F.lit(0)).cast("long"),
        F.try_divide(concordant_pairs, F.sum(positives) * F.sum(negatives)),
        F.sum(F.col("score") * (positives + negatives)) / order_count,
        F.sum(positives) / order_count,
    )
    return Evaluation(*metrics.first())


def _build_pipeline(order_count: int) -> Pipeline:
    """Build the pipeline. Its L2 penalty is a fixed prior that shrinks rare values' weights and weakens with more data."""
    hasher = FeatureHasher(
        inputCols=[*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES],
        outputCol="features",
        numFeatures=8192,
    )
    reg_param = _WEIGHT_PRECISION / (order_count + 1)
    return Pipeline(
        stages=[
            hasher,
            LogisticRegression(
                regParam=reg_param, standardization=False, maxIter=25, tol=1e-5
            ),
        ]
    )


def _with_features(
    orders: DataFrame, payer_stats: DataFrame, own_orders: Column, own_surprise: Column
) -> DataFrame:
    smoothed_residual = (F.col("payer_surprise") - own_surprise) / (
        F.col("payer_orders") - own_orders + PAYER_PRIOR_ORDERS
    )
    log_amount = F.when(
        F.col("amount") > 0, F.log(F.col("amount").cast("double") / _TYPICAL_AMOUNT)
    )
    numeric_features = {
        "log_amount": log_amount,
        "log_amount_squared": log_amount * log_amount,
        "lacks_amount": log_amount.isNull().cast("double"),
        "log_units": F.log1p("unit_count"),
        "payer_tendency": smoothed_residual,
    }
    categorical_features = {name: folded(name) for name in _CATEGORICAL_FEATURES}
    joined = balanced_join(
        orders, payer_stats, ["payer_id"], "left", left_id=["order_id"]
    )
    return joined.withColumns(numeric_features | categorical_features).fillna(
        0.0, _NUMERIC_FEATURES
    )


def _with_laplace_prior(train_df: DataFrame) -> DataFrame:
    """Add one example with null features per class, so the model can be fitted on any number of orders."""
    prior = train_df.sparkSession.range(2, numPartitions=1).select(
        F.col("id").cast("double").alias("label")
    )
    return train_df.unionByName(prior, allowMissingColumns=True)
