"""Customer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.parallel import run_in_parallel
from tillhouse.sources.scratch import checkpoint_to_scratch

RFM_MEASURES = ("recency_days", "frequency", "monetary")
# About one initialization in ten gives a single outlier its own cluster, so keep the best of several runs.
NUM_INITIALIZATIONS = 3


def segment_payers(
    rfm_metrics: DataFrame, num_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Assign each payer a `segment`, numbered from 0 in ascending order of spending.

    Metrics are log-transformed and standardized so that neither monetary value nor a single reseller dominates.
    If all payers have identical features, they form one segment.
    """
    payers = checkpoint_to_scratch(rfm_metrics)
    log_features = [
        F.log1p(F.greatest(F.col(metric).cast("double"), F.lit(0.0)))
        for metric in RFM_MEASURES
    ]
    means, stddevs = payers.agg(
        F.array(*map(F.avg, log_features)), F.array(*map(F.stddev_pop, log_features))
    ).first()
    if not any(stddevs):
        return payers.withColumn("segment", F.lit(0))

    scaled_features = [
        (feature - mean) / (stddev or 1.0)
        for feature, mean, stddev in zip(log_features, means, stddevs)
    ]
    features_df = payers.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    estimators = [
        KMeans(k=num_segments, seed=seed + i, maxIter=50, tol=0.01)
        for i in range(NUM_INITIALIZATIONS)
    ]
    models = run_in_parallel(
        features_df.sparkSession,
        lambda estimator: estimator.fit(features_df),
        estimators,
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroid_spend = [centroid[-1] for centroid in best_model.clusterCenters()]
    clusters_by_spend = sorted(
        range(len(centroid_spend)), key=centroid_spend.__getitem__
    )
    segment = F.array_position(F.lit(clusters_by_spend), F.col("prediction")) - 1
    return best_model.transform(features_df).select(
        *payers.columns, segment.cast("int").alias("segment")
    )
