"""Per-IP and per-minute traffic aggregations.

All counts support partial aggregation, so Spark combines them before the shuffle. Even a skewed
client that sends a third of all requests produces only one row per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count_if, desc, struct, when

from trafficlens.execution import prepare_lookup_table, materialize
from trafficlens.functions.metrics import (
    duration_minutes,
    error_pct,
    requests_per_minute,
)
from trafficlens.functions.requests import has_status_class, request_minute
from trafficlens.operators.ordering import top_per_group

COUNT_COLUMNS = ("hits", "first_seen", "last_seen", "cnt_4xx", "cnt_5xx")
SUMMARY_COLUMNS = (*COUNT_COLUMNS, "pct_4xx", "pct_5xx", "dur_min", "rpm")

TOP_SUMMARY_IPS = 30
TOP_MINUTE_IPS = 50


def count_hits(df: DataFrame, *by: Column | str) -> DataFrame:
    """Count the rows in each group as ``hits``."""
    return df.groupBy(*by).agg(F.count("*").alias("hits"))


def count_traffic(
    requests: DataFrame, by: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Compute :data:`COUNT_COLUMNS` and any ``extra_aggs`` for each group of requests."""
    return requests.groupBy(*by).agg(
        F.count("*").alias("hits"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
        count_if(has_status_class(4)).alias("cnt_4xx"),
        count_if(has_status_class(5)).alias("cnt_5xx"),
        *extra_aggs,
    )


def merge_traffic(
    counts: DataFrame, by: Sequence[Column | str], *extra_aggs: Column
) -> DataFrame:
    """Roll up the output of :func:`count_traffic` into coarser groups."""
    return counts.groupBy(*by).agg(
        F.sum("hits").alias("hits"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("cnt_4xx").alias("cnt_4xx"),
        F.sum("cnt_5xx").alias("cnt_5xx"),
        *extra_aggs,
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add 4xx and 5xx percentages, duration in minutes and mean request rate to traffic counts."""
    hits = col("hits")
    minutes = duration_minutes(col("first_seen"), col("last_seen"))
    return counts.withColumns(
        {
            "pct_4xx": error_pct(col("cnt_4xx"), hits),
            "pct_5xx": error_pct(col("cnt_5xx"), hits),
            "dur_min": minutes,
            "rpm": requests_per_minute(hits, minutes),
        }
    )


def ip_summary(requests: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Compute :data:`SUMMARY_COLUMNS` per IP as logged, optionally also grouped by log, date, etc."""
    return with_rates(count_traffic(requests, [*by, "ip"]))


def summary_sort_order() -> list[Column]:
    """Return the summary sort order: hits descending, then IP string as a deterministic tiebreaker."""
    return [desc("hits"), asc("ip")]


def busiest_ip(count: Column) -> Column:
    """Aggregate to the IP with the highest non-null count, breaking ties by lowest IP string."""
    return F.min(when(count.isNotNull(), struct(-count, "ip")))["ip"]


def top_ips(summary: DataFrame, n: int, by: Sequence[str] = ()) -> DataFrame:
    """Return the top ``n`` IPs by hits in each group, with their ``position``."""
    return top_per_group(summary, by, summary_sort_order(), n)


def per_minute_hits(requests: DataFrame, by: Sequence[Column | str] = ()) -> DataFrame:
    """Count requests per IP and clock minute. Minutes without requests are omitted."""
    return requests.groupBy(*by, "ip", request_minute()).agg(
        F.count("*").alias("hits_per_min")
    )


def keep_top_ips(
    df: DataFrame, summary: DataFrame, n: int = TOP_MINUTE_IPS, by: Sequence[str] = ()
) -> DataFrame:
    """Filter ``df`` to the top ``n`` IPs of each group, ranked by ``hits`` in ``summary``."""
    join_keys = [*by, "ip"]
    return df.join(
        prepare_lookup_table(top_ips(summary, n, by).select(*join_keys)),
        join_keys,
        "left_semi",
    )


def per_minute_top_ips(
    requests: DataFrame, n: int = TOP_MINUTE_IPS, by: Sequence[str] = ()
) -> DataFrame:
    """Return per-minute counts for each group's top ``n`` IPs, sorted by IP string, then minute.

    IPs are ranked from the materialized per-minute counts, so the requests are scanned only once.
    """
    minute_counts = materialize(per_minute_hits(requests, by))
    totals = minute_counts.groupBy(*by, "ip").agg(F.sum("hits_per_min").alias("hits"))
    return keep_top_ips(minute_counts, totals, n, by).orderBy(*by, "ip", "minute")
