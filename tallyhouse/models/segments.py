"""Customer segmentation with k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, lit, log1p, stddev_pop, struct, when

from tallyhouse.models.holdout import SEED
from tallyhouse.session import map_concurrently
from tallyhouse.sources.folders import materialize

NUM_SEGMENTS = 5
FEATURE_COLUMNS = ("recency_days", "purchase_days", "revenue")

# K-means can converge to a poor local optimum, so fit several seeds concurrently and keep the lowest-cost model.
_NUM_INITIALIZATIONS = 3
_MAX_ITERATIONS = 40
_CONVERGENCE_TOLERANCE = 0.02


def segment_customers(
    customer_metrics: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster customers by purchasing behaviour and add the cluster ID as ``segment``.

    Features are log-transformed and standardised so that a few very large accounts do not form their own segments.
    """
    customer_metrics = materialize(customer_metrics)
    log_features = [log1p(name) for name in FEATURE_COLUMNS]
    stats = customer_metrics.agg(
        *(
            struct(F.mean(col), when(F.min(col) < F.max(col), stddev_pop(col)))
            for col in log_features
        )
    )
    scaled = [
        (col - mean) / stddev
        for col, (mean, stddev) in zip(log_features, stats.first())
        if stddev
    ]
    if not scaled:
        return customer_metrics.withColumn("segment", lit(0))
    features = customer_metrics.withColumn("features", array_to_vector(array(*scaled)))
    kmeans = KMeans(
        k=num_segments,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        predictionCol="segment",
    )
    estimators = [
        kmeans.copy({kmeans.seed: SEED + offset})
        for offset in range(_NUM_INITIALIZATIONS)
    ]
    models = map_concurrently(
        customer_metrics.sparkSession,
        estimators,
        lambda estimator: estimator.fit(features),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features)
        .drop("features")
    )
