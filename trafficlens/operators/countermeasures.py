"""Backtests of rate limits and blocking rules on historical traffic, before they are enforced."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_diff,
    date_sub,
    greatest,
    inline,
    lag,
    lit,
    struct,
    trunc,
    when,
)

from trafficlens.functions.addresses import address_join_key
from trafficlens.functions.requests import request_date
from trafficlens.functions.times import iso_week
from trafficlens.operators.flags import Thresholds, behaviour_flags, is_flagged
from trafficlens.operators.reputation import (
    ABUSE_SCORE_THRESHOLD,
    JOIN_KEY,
    with_list_score,
)
from trafficlens.operators.reputation_review import first_listings
from trafficlens.operators.rollup import RollupRules, weekly_rollup
from trafficlens.operators.traffic import ip_summary, per_minute_hits

RATE_LIMITS = (10, 30, 60, 120, 300)


def simulate_rate_limits(
    requests: DataFrame, abuse_list: DataFrame, limits: Sequence[int] = RATE_LIMITS
) -> DataFrame:
    """Count the clients and requests that each fixed-window, per-minute limit would have throttled.

    Clients scored as abusive are counted separately from the rest, which represent false positives.
    """

    def count_excess_hits(limit: int) -> Column:
        excess_hits = F.sum(greatest(col("hits_per_min") - limit, lit(0)))
        return struct(lit(limit).alias("limit_per_min"), excess_hits.alias("refused"))

    clients = (
        per_minute_hits(requests)
        .groupBy("ip")
        .agg(
            F.sum("hits_per_min").alias("hits"),
            array(*map(count_excess_hits, limits)).alias("outcomes"),
        )
    )
    is_abusive = coalesce(col("list_score") >= ABUSE_SCORE_THRESHOLD, lit(False))
    return (
        with_list_score(clients, abuse_list)
        .select(inline("outcomes"), is_abusive.alias("is_abusive"), "hits")
        .groupBy("limit_per_min", "is_abusive")
        .agg(
            count("*").alias("ips"),
            F.sum("hits").alias("hits"),
            count_if(col("refused") > 0).alias("limited_ips"),
            F.sum("refused").alias("refused_hits"),
        )
    )


def backtest_blocking(
    requests: DataFrame, rules: RollupRules = RollupRules()
) -> DataFrame:
    """Aggregate each calendar week's traffic by its clients' flags from the previous week.

    Rows with ``flags_before`` show the traffic that blocking on those flags would have stopped. The
    column is empty for clients that were active but unflagged, and null for inactive clients.
    """
    daily = ip_summary(requests, [request_date().alias("file_date")])
    week_start = col("monday")
    weekly = weekly_rollup(
        daily.withColumn("monday", trunc("file_date", "week")), ["monday"], rules
    )
    ip_window = Window.partitionBy("ip").orderBy(week_start)
    is_consecutive = lag(week_start).over(ip_window) == date_sub(week_start, 7)
    return (
        weekly.withColumn(
            "flags_before", when(is_consecutive, lag("flags").over(ip_window))
        )
        .groupBy(iso_week(week_start).alias("week"), "flags_before")
        .agg(
            count("*").alias("ips"),
            count_if(is_flagged()).alias("flagged_ips"),
            *(
                F.sum(f"{name}_week").alias(name)
                for name in ("hits", "cnt_4xx", "cnt_5xx")
            ),
        )
    )


def listing_lead_times(
    requests: DataFrame, scores: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute the days from each IP's first flagged date to the first export listing it as abusive.

    ``scores`` must contain the full export history. A negative lead time means that the IP was
    listed before it was flagged.
    """
    daily = ip_summary(requests, [request_date()]).withColumn(
        "flags", behaviour_flags(thresholds)
    )
    flagged_ips = (
        daily.where(is_flagged())
        .groupBy("ip")
        .agg(
            F.min("request_date").alias("first_flagged"),
            count("*").alias("flagged_days"),
        )
    )
    lead_days = date_diff("first_listed", "first_flagged")
    matched_ips = flagged_ips.join(
        first_listings(scores), address_join_key(col("ip")) == col(JOIN_KEY)
    )
    return matched_ips.drop(JOIN_KEY).withColumn("lead_days", lead_days)
