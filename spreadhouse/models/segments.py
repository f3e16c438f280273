"""Behavioural user segmentation for marketing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadhouse.concurrency import run_concurrently
from spreadhouse.storage import materialize


def segment_users(
    users: DataFrame,
    count_cols: Sequence[str],
    num_segments: int = 4,
    num_restarts: int = 3,
) -> DataFrame:
    """Add a ``segment`` column using k-means clustering on the log-transformed ``count_cols``.

    Uses the lowest-cost model from ``num_restarts`` runs. Segments are numbered from 0, least
    active first.
    """
    users = materialize(users)
    if users.isEmpty():
        return users.withColumn("segment", F.lit(0))
    features_df = users.withColumn(
        "features", array_to_vector(F.array(*map(F.log1p, count_cols)))
    )

    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(
            k=num_segments, seed=seed, initSteps=num_segments, maxIter=100, tol=5e-3
        ).fit(features_df)

    models = run_concurrently(
        users.sparkSession, range(num_restarts), fit_kmeans
    ).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    centroids = best_model.clusterCenters()
    clusters_by_activity = sorted(
        range(len(centroids)), key=lambda cluster: centroids[cluster].sum()
    )
    segment = F.array_position(F.lit(clusters_by_activity), F.col("prediction")) - 1
    return best_model.transform(features_df).select(
        *users.columns, segment.cast("int").alias("segment")
    )
