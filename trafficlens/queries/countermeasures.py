"""Queries that estimate the effectiveness and cost of rate limiting and IP blocking."""

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import countermeasures
from trafficlens.operators.reputation_review import scores_from_entries
from trafficlens.queries import inputs, sql
from trafficlens.queries.reputation import FIRST_LISTINGS_SQL, LIST_ENTRIES_SQL
from trafficlens.queries.traffic import DATE_SUMMARY_SQL, PER_MINUTE_HITS_SQL


def rate_limit_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the abusive and other clients that each of five per-minute rate limits would throttle."""
    requests_df = inputs.load_requests(spark, data_dir)
    abuse_list_df = inputs.entries(spark, data_dir)
    return countermeasures.simulate_rate_limits(requests_df, abuse_list_df)


RATE_LIMIT_IMPACT_SQL = f"""
SELECT limit_per_min, coalesce(list_score >= 50, false) AS is_abusive, count(DISTINCT ip) AS ips,
       sum(hits_per_min)::BIGINT AS hits,
       count(DISTINCT ip) FILTER (hits_per_min > limit_per_min) AS limited_ips,
       sum(greatest(hits_per_min - limit_per_min, 0))::BIGINT AS refused_hits
FROM (SELECT *, unnest([10, 30, 60, 120, 300]) AS limit_per_min FROM ({PER_MINUTE_HITS_SQL}))
LEFT JOIN ({LIST_ENTRIES_SQL}) ON key_ip = lower(ip) GROUP BY ALL"""


def blocking_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the weekly traffic that blocking the previous week's flagged IPs would have stopped."""
    return countermeasures.backtest_blocking(inputs.load_requests(spark, data_dir))


BLOCKING_BACKTEST_SQL = f"""
WITH days AS (SELECT *, request_date AS file_date FROM ({DATE_SUMMARY_SQL})),
weeks AS ({sql.rollup("days", "date_trunc('week', file_date)::DATE AS monday, ip")}),
earlier AS (SELECT monday + 7 AS monday, ip, flags AS flags_before FROM weeks)
SELECT {sql.iso_week("monday")} AS week, flags_before, count(*) AS ips,
       count(*) FILTER (flags <> '') AS flagged_ips, sum(hits_week)::BIGINT AS hits,
       sum(cnt_4xx_week)::BIGINT AS cnt_4xx, sum(cnt_5xx_week)::BIGINT AS cnt_5xx
FROM weeks LEFT JOIN earlier USING (monday, ip) GROUP BY ALL"""


def listing_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days from each IP's first behaviour flag to its first listing as abusive."""
    initial_scores_df = scores_from_entries(
        inputs.entries(spark, data_dir), inputs.LIST_EXPORT_DATE
    )
    scores_df = initial_scores_df.unionByName(inputs.load_abuse_scores(spark, data_dir))
    return countermeasures.listing_lead_times(
        inputs.load_requests(spark, data_dir), scores_df
    )


LISTING_LEAD_TIMES_SQL = f"""
SELECT ip, min(request_date) AS first_flagged, count(*) AS flagged_days, first_listed,
       (first_listed - first_flagged)::INT AS lead_days
FROM ({DATE_SUMMARY_SQL}) JOIN ({FIRST_LISTINGS_SQL}) ON key_ip = lower(ip)
WHERE {sql.flags()} <> '' GROUP BY ip, first_listed"""
