"""Incremental traffic aggregates over a stream of parsed requests.

Each batch appends partial counts, which are merged on read. A late request therefore updates the
minute, hour or date of its event time at the cost of one extra row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from trafficlens.execution import prepare_lookup_table
from trafficlens.functions.addresses import address_join_key
from trafficlens.functions.metrics import wide_sum
from trafficlens.functions.requests import has_status_class, request_date, request_hour
from trafficlens.operators.reputation import ABUSE_SCORE_THRESHOLD, JOIN_KEY
from trafficlens.operators.traffic import (
    count_traffic,
    merge_traffic,
    per_minute_hits,
    with_rates,
)
from trafficlens.sinks.store import Change, TableStore
from trafficlens.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start_updates
from trafficlens.streaming.sources import StreamSource

MINUTES_TABLE = "minutes"
DAYS_TABLE = "days"
LISTED_HOURS_TABLE = "listed_hours"


def start_per_minute_hits(
    requests: StreamSource, folder: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Incrementally count requests per IP address and clock minute."""

    def process_batch(batch: DataFrame, change: Change) -> None:
        counts = per_minute_hits(batch, [request_date()])
        change.accumulate(MINUTES_TABLE, counts, "request_date", combine=add_minutes)

    return start_updates(
        [requests.select("ip", "datetime")], folder, process_batch, trigger
    )


def add_minutes(counts: DataFrame) -> DataFrame:
    """Sum partial counts into one row per IP address and minute."""
    return counts.groupBy("request_date", "ip", "minute").agg(
        F.sum("hits_per_min").alias("hits_per_min")
    )


def read_per_minute_hits(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored per-minute counts, including the most recent minutes."""
    return add_minutes(
        TableStore(spark, folder).read_by_key(MINUTES_TABLE, "ip", "minute")
    ).drop("request_date")


def start_daily_summary(
    requests: StreamSource, folder: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> StreamingQuery:
    """Incrementally aggregate traffic per date and IP address."""

    def process_batch(batch: DataFrame, change: Change) -> None:
        counts = count_traffic(batch, [request_date(), "ip"])
        change.accumulate(
            DAYS_TABLE, counts, "request_date", combine=_merge_daily_counts
        )

    return start_updates(
        [requests.select("ip", "datetime", "status")], folder, process_batch, trigger
    )


def read_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored daily counts with their derived percentages and rates."""
    return with_rates(
        _merge_daily_counts(
            TableStore(spark, folder).read_by_key(DAYS_TABLE, "request_date", "ip")
        )
    )


def start_listed_traffic(
    requests: StreamSource,
    entries: DataFrame,
    folder: str,
    min_score: float = ABUSE_SCORE_THRESHOLD,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Incrementally aggregate hourly traffic for IP addresses with an abuse score of at least ``min_score``.

    Requests are aggregated before the join with the abuse list, so even a flooding address
    contributes only one row per hour to the join.
    """
    watchlist = prepare_lookup_table(entries.where(col("list_score") >= min_score))

    def process_batch(batch: DataFrame, change: Change) -> None:
        counts = batch.groupBy(request_date(), request_hour(), "ip").agg(
            count("*").alias("hits"),
            count_if(has_status_class(2)).alias("cnt_2xx"),
            wide_sum("bytes").alias("bytes"),
        )
        listed_counts = counts.join(
            watchlist, address_join_key(col("ip")) == col(JOIN_KEY)
        ).drop(JOIN_KEY)
        change.accumulate(
            LISTED_HOURS_TABLE,
            listed_counts,
            "request_date",
            combine=_merge_hourly_counts,
        )

    return start_updates(
        [requests.select("ip", "datetime", "status", "bytes")],
        folder,
        process_batch,
        trigger,
    )


def read_listed_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Read the stored traffic per hour and listed IP address."""
    hourly_counts = _merge_hourly_counts(
        TableStore(spark, folder).read_by_key(LISTED_HOURS_TABLE, "hour", "ip")
    )
    return hourly_counts.withColumn("bytes", col("bytes").try_cast("long")).drop(
        "request_date"
    )


def _merge_daily_counts(counts: DataFrame) -> DataFrame:
    return merge_traffic(counts, ["request_date", "ip"])


def _merge_hourly_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("request_date", "hour", "ip").agg(
        F.max("list_score").alias("list_score"),
        *(F.sum(name).alias(name) for name in ("hits", "cnt_2xx")),
        wide_sum("bytes").alias("bytes"),
    )
