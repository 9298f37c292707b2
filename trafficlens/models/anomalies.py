"""Unsupervised ranking of clients by anomaly score, without fixed thresholds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit, sqrt

from trafficlens.execution import materialize
from trafficlens.models.features import (
    PROFILE_COLUMNS,
    build_client_profiles,
    standardized_profile,
)
from trafficlens.operators.ordering import with_running_sum


def rank_anomalies(requests: DataFrame) -> DataFrame:
    """Compute each client's ``anomaly_score`` and rank (``position``), most anomalous first.

    The score is the client's distance from the mean profile, in standard deviations. Fitting takes
    a single pass, and an analyst can see from the profile which feature caused a high score.
    """
    profiles = materialize(
        build_client_profiles(requests).select("ip", *PROFILE_COLUMNS)
    )
    distance = sqrt(
        sum(z_score * z_score for z_score in standardized_profile(profiles))
    )
    scored = profiles.withColumn("anomaly_score", distance)
    return with_running_sum(
        scored, "position", lit(1), [], [desc("anomaly_score"), "ip"]
    )
