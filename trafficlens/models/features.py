"""Client features for the models, based on behaviour only and never on identity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log,
    stddev_pop,
    struct,
    when,
)

from trafficlens.functions.metrics import error_pct
from trafficlens.functions.requests import (
    has_status_class,
    request_minute,
    request_path,
)

PROFILE_COLUMNS = ("hits", "pct_4xx", "pct_5xx", "peak_per_min", "paths")


def build_client_profiles(requests: DataFrame) -> DataFrame:
    """Aggregate requests per IP address into :data:`PROFILE_COLUMNS`, active minutes and status counts.

    Grouping sets count each client's requests by minute and by path in a single pass, which also
    reduces skew by spreading a high-volume client over many tasks.
    """
    status = col("status")
    conditions = {
        "hits": lit(True),
        "cnt_3xx": has_status_class(3),
        "cnt_4xx": has_status_class(4),
        "cnt_5xx": has_status_class(5),
        "cnt_missing": status == 404,
        "cnt_refused": status.isin(401, 403),
    }
    counts = (
        requests.select("ip", status, request_minute(), request_path())
        .groupingSets([["ip", "minute"], ["ip", "path"]], "ip", "minute", "path")
        .agg(
            *(count_if(condition).alias(name) for name, condition in conditions.items())
        )
    )

    def per_minute_count(name: str) -> Column:
        return when(isnotnull("minute"), col(name))

    profiles = counts.groupBy("ip").agg(
        *(F.sum(per_minute_count(name)).alias(name) for name in conditions),
        F.max(per_minute_count("hits")).alias("peak_per_min"),
        count("minute").alias("active_minutes"),
        count("path").alias("paths"),
    )
    return profiles.withColumns(
        {
            f"pct_{status_class}": error_pct(col(f"cnt_{status_class}"), col("hits"))
            for status_class in ("4xx", "5xx")
        }
    )


def standardized_profile(profiles: DataFrame) -> list[Column]:
    """Return the profile features standardized to mean 0 and variance 1 across these clients.

    Counts span orders of magnitude, so they are log-transformed first. A constant feature becomes 0.
    """
    features = [
        col(name) if name.startswith("pct_") else log(name) for name in PROFILE_COLUMNS
    ]
    statistics = profiles.agg(
        *(
            struct(avg(feature), stddev_pop(feature), F.min(feature) < F.max(feature))
            for feature in features
        )
    ).first()
    return [
        (feature - mean) / stddev if has_variance else lit(0.0)
        for feature, (mean, stddev, has_variance) in zip(features, statistics)
    ]
