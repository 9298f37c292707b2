"""Analysis of flagged IPs over time and against the abuse list.

Windows run over one row per IP and date, so partition size is bounded by the number of dates.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    date_add,
    date_sub,
    explode,
    isnotnull,
    lit,
    trunc,
    when,
)

from trafficlens.execution import materialize
from trafficlens.functions.metrics import long_sum, wide_sum
from trafficlens.functions.requests import request_date, request_minute
from trafficlens.functions.text import strip
from trafficlens.functions.times import iso_week
from trafficlens.operators import traffic
from trafficlens.operators.flags import FLAGS, has_flag, is_flagged
from trafficlens.operators.owners import exclude_domestic, with_owner
from trafficlens.operators.reputation import ABUSE_SCORE_THRESHOLD, with_list_score
from trafficlens.operators.rollup import RollupRules, weekly_rollup

# Maps each threshold to its rollup column and candidate values.
SWEEP_GRID = {
    "rpm_th": ("rpm_week", (30, 60, 120)),
    "p4_th": ("pct_4xx_week", (50, 70, 90)),
    "p5_th": ("pct_5xx_week", (5, 10, 20)),
    "c5_cnt": ("cnt_5xx_week", (25, 50, 100)),
}


def calendar_week_flags(
    requests: DataFrame, rules: RollupRules = RollupRules()
) -> DataFrame:
    """Roll up and flag traffic per ISO week and IP, using request time rather than file name date."""
    daily = traffic.ip_summary(requests, [request_date().alias("file_date")])
    return weekly_rollup(
        daily.withColumn("week", iso_week(col("file_date"))), ["week"], rules
    )


def foreign_top_ips(
    requests: DataFrame,
    owners: DataFrame,
    abuse_list: DataFrame,
    n: int = traffic.TOP_SUMMARY_IPS,
) -> DataFrame:
    """Return the top ``n`` foreign IPs per date, with owner, peak hits per minute and abuse score."""
    per_minute = traffic.count_traffic(
        requests, [request_date(), "ip", request_minute()]
    )
    daily = traffic.merge_traffic(
        per_minute, ["request_date", "ip"], F.max("hits").alias("peak_per_min")
    )
    top_ips = traffic.top_ips(
        exclude_domestic(with_owner(daily, owners)), n, ["request_date"]
    )
    metrics = ("hits", "pct_4xx", "pct_5xx", "rpm", "peak_per_min")
    return with_list_score(traffic.with_rates(top_ips), abuse_list).select(
        "request_date", "ip", "position", *metrics, "asn", "org", "list_score"
    )


def flag_changes(daily: DataFrame, rules: RollupRules = RollupRules()) -> DataFrame:
    """Report which IPs gained, kept or lost each flag week over week.

    A lost flag is ``cleared`` if the IP is still active and ``gone`` otherwise. A week is compared
    only if summaries exist for both it and the previous week.
    """
    with_week_start = _drop_null_date_or_ip(daily).withColumn(
        "monday", trunc("file_date", "week")
    )
    weekly = materialize(
        weekly_rollup(with_week_start, ["monday"], rules).select(
            "monday", "ip", "hits_week", "flags"
        )
    )
    shifted = weekly.withColumn("monday", date_add("monday", 7))
    previous_week = shifted.toDF("monday", "ip", "hits_before", "flags_before")
    # File dates span under 600 years, so there are at most 31,000 weeks to broadcast.
    comparable_weeks = (
        weekly.select("monday")
        .distinct()
        .intersect(previous_week.select("monday").distinct())
    )

    was_set, is_set = (
        has_flag(col(name), col("flag")) for name in ("flags_before", "flags")
    )
    change = (
        when(was_set & is_set, "kept")
        .when(is_set, "raised")
        .when(isnotnull("flags"), "cleared")
        .otherwise("gone")
    )
    week = iso_week(col("monday")).alias("week")
    return (
        weekly.join(previous_week, ["monday", "ip"], "full")
        .join(broadcast(comparable_weeks), "monday", "left_semi")
        .withColumn("flag", explode(lit(list(FLAGS))))
        .where(was_set | is_set)
        .select(week, "ip", "flag", change.alias("change"), "hits_before", "hits_week")
    )


def find_repeat_offenders(
    daily: DataFrame, min_days: int = 3, rules: RollupRules = RollupRules()
) -> DataFrame:
    """Find streaks of at least ``min_days`` consecutive days on which an IP had any flag."""
    flagged_days = weekly_rollup(
        _drop_null_date_or_ip(daily), ["file_date"], rules
    ).where(is_flagged())
    row_number = F.row_number().over(Window.partitionBy("ip").orderBy("file_date"))
    streak_flags = (
        when(bool_or(has_flag(col("flags"), lit(flag))), flag) for flag in FLAGS
    )
    return (
        flagged_days.withColumn("streak", date_sub("file_date", row_number))
        .groupBy("ip", "streak")
        .agg(
            F.min("file_date").alias("first_date"),
            F.max("file_date").alias("last_date"),
            count("*").alias("days"),
            long_sum("hits_week").alias("hits"),
            concat_ws(",", *streak_flags).alias("flags"),
        )
        .where(col("days") >= min_days)
        .drop("streak")
    )


def threshold_sweep(
    rollup: DataFrame,
    abuse_list: DataFrame,
    grid: Mapping[str, tuple[str, Sequence]] = SWEEP_GRID,
) -> DataFrame:
    """Count flagged IPs and their abuse list matches for every combination of thresholds.

    IPs that meet the same grid values get the same result under every combination. They are
    pre-aggregated, so only a few hundred buckets are evaluated against the grid.
    """
    bucket_columns = [
        coalesce(*(when(col(metric) >= v, v) for v in sorted(values)[::-1])).alias(
            metric
        )
        for metric, values in grid.values()
    ]
    buckets = (
        with_list_score(rollup, abuse_list)
        .groupBy(*bucket_columns, "is_listed")
        .agg(count("*").alias("ips"), wide_sum("hits_week").alias("hits"))
    )
    empty_bucket = rollup.sparkSession.range(1, numPartitions=1).toDF("ips")
    combinations = buckets.unionByName(empty_bucket, allowMissingColumns=True)
    for name, (_, values) in grid.items():
        combinations = combinations.withColumn(name, explode(lit(list(values))))

    meets_threshold = reduce(
        or_, (col(metric) >= col(name) for name, (metric, _) in grid.items())
    )
    flagged = coalesce(meets_threshold, lit(False))
    listed = col("is_listed")

    def sum_if(name, condition):
        return F.sum(when(condition, col(name)).otherwise(0)).try_cast("long")

    return combinations.groupBy(*grid).agg(
        sum_if("ips", flagged).alias("flagged_ips"),
        sum_if("hits", flagged).alias("flagged_hits"),
        sum_if("ips", flagged & listed).alias("flagged_listed"),
        sum_if("ips", ~flagged & listed).alias("missed_listed"),
    )


def flag_reputation_agreement(rollup: DataFrame, abuse_list: DataFrame) -> DataFrame:
    """Count IPs and hits for each combination of flags and abuse score band."""
    score = col("list_score")
    band = (
        when(~col("is_listed"), "unlisted")
        .when(score.isNull(), "unscored")
        .when(score < ABUSE_SCORE_THRESHOLD, f"below_{ABUSE_SCORE_THRESHOLD}")
        .otherwise(f"{ABUSE_SCORE_THRESHOLD}_or_more")
    )
    return (
        with_list_score(rollup, abuse_list)
        .groupBy("flags", band.alias("band"))
        .agg(count("*").alias("ips"), long_sum("hits_week").alias("hits"))
        .withColumn(
            "share", col("ips") / F.sum("ips").over(Window.partitionBy("flags"))
        )
    )


def find_unlisted_suspects(
    rollup: DataFrame, owners: DataFrame, abuse_list: DataFrame
) -> DataFrame:
    """Find flagged foreign IPs missing from the abuse list, as candidates to look up or report."""
    address = col("address")
    flagged_ips = rollup.withColumn("address", strip(col("ip"))).where(
        is_flagged() & (address != "")
    )
    unlisted_ips = with_list_score(flagged_ips, abuse_list).where(~col("is_listed"))
    return exclude_domestic(with_owner(unlisted_ips, owners, address="address")).select(
        "ip", "asn", "org", "hits_week", "days_active", "last_seen_week", "flags"
    )


def _drop_null_date_or_ip(daily: DataFrame) -> DataFrame:
    return daily.where(isnotnull("file_date") & isnotnull("ip"))
