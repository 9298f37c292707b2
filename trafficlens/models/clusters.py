"""Cluster clients by behaviour, without fixed thresholds."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit

from trafficlens.execution import materialize, materialize_with_metrics
from trafficlens.models.features import (
    PROFILE_COLUMNS,
    build_client_profiles,
    standardized_profile,
)
from trafficlens.sinks.reports import publish_table

CLUSTERS = "clusters"

# Retry with a new seed if a fit leaves more than this fraction of the variance unexplained.
TARGET_COST_RATIO = 0.4
MAX_FIT_ATTEMPTS = 8


def cluster_clients(requests: DataFrame, output_folder: str, k: int = 6) -> DataFrame:
    """Assign each client to one of at most ``k`` clusters using k-means on standardized profiles.

    Most clients share their profile with many others, so the model is fitted to distinct profiles
    weighted by client count. Each cluster's size and mean profile are written to ``clusters``.
    """
    profiles = materialize(
        build_client_profiles(requests).select("ip", *PROFILE_COLUMNS)
    )
    z_scores = standardized_profile(profiles)
    features = array_to_vector(array(*z_scores))
    distinct_profiles, totals = materialize_with_metrics(
        profiles.groupBy(*PROFILE_COLUMNS).count(),
        spread=F.sum(col("count") * sum(z_score * z_score for z_score in z_scores)),
        points=count("*"),
    )
    if totals["spread"]:
        k = min(k, totals["points"])
        model = _fit_best_kmeans(
            distinct_profiles.withColumn("features", features), k, totals["spread"]
        )
        clustered = model.transform(profiles.withColumn("features", features)).drop(
            "features"
        )
    else:
        clustered = profiles.withColumn("cluster", lit(0))

    means = (avg(name).alias(f"mean_{name}") for name in PROFILE_COLUMNS)
    cluster_summary = clustered.groupBy("cluster").agg(
        count("*").alias("clients"), *means
    )
    publish_table(cluster_summary, output_folder, CLUSTERS)
    return clustered


def _fit_best_kmeans(
    points: DataFrame, k: int, total_sum_of_squares: float
) -> KMeansModel:
    # The fit fails unless initialization finds k distinct centres, so allow one step per additional centre.
    kmeans = KMeans(
        k=k, initSteps=k - 1, tol=0.01, weightCol="count", predictionCol="cluster"
    )
    models = []
    for seed in range(MAX_FIT_ATTEMPTS):
        models.append(kmeans.setSeed(seed).fit(points))
        if models[-1].summary.trainingCost <= TARGET_COST_RATIO * total_sum_of_squares:
            break
    return min(models, key=lambda model: model.summary.trainingCost)
