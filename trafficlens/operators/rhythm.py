"""Detect request timing patterns that a mean rate hides: peaks, bursts and periodic traffic.

Requests are pre-aggregated by second or minute. Windows over seconds are partitioned by hour or
day, so no task sorts all the traffic of one address.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    isnull,
    lag,
    max_by,
    min_by,
    sequence,
    struct,
    try_divide,
    when,
)

from trafficlens.functions.metrics import duration_minutes, requests_per_minute
from trafficlens.functions.requests import request_minute
from trafficlens.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    clock_seconds,
    from_clock_seconds,
)
from trafficlens.operators.traffic import count_hits, count_traffic

FLOOD_RATE = 60


def peak_request_rates(requests: DataFrame, flood_rate: int = FLOOD_RATE) -> DataFrame:
    """Return each client's peak request count in a sliding 60-second window and its earliest start.

    ``hidden_burst`` flags clients whose peak reaches ``flood_rate`` while their mean rate does not.
    """
    second, hour = col("second"), col("hour")
    event_hour = floor(second / HOUR)
    # Replicate each hour's first seconds into the previous hour, whose sliding windows overlap them.
    partition_hours = sequence(floor((second - MINUTE + 1) / HOUR), event_hour)
    sliding_window = (
        Window.partitionBy("ip", hour).orderBy(second).rangeBetween(0, MINUTE - 1)
    )
    window_counts = (
        count_hits(requests, "ip", clock_seconds(col("datetime")).alias("second"))
        .withColumn("hour", explode(partition_hours))
        .withColumn("in_window", F.sum("hits").over(sliding_window))
        .where(hour == event_hour)
    )
    minutes = duration_minutes(
        from_clock_seconds(F.min(second)), from_clock_seconds(F.max(second))
    )
    clients = window_counts.groupBy("ip").agg(
        F.sum("hits").alias("hits"),
        requests_per_minute(F.sum("hits"), minutes).alias("rpm"),
        F.max("in_window").alias("peak_hits"),
        from_clock_seconds(max_by(second, struct("in_window", -second))).alias(
            "peak_start"
        ),
    )
    is_hidden_burst = (col("peak_hits") >= flood_rate) & (col("rpm") < flood_rate)
    return clients.withColumn("hidden_burst", is_hidden_burst)


def find_burst_episodes(requests: DataFrame, flood_rate: int = FLOOD_RATE) -> DataFrame:
    """Find runs of consecutive minutes in which an IP sent at least ``flood_rate`` requests each minute."""
    hits, minute = col("hits"), col("minute")
    row_number = (
        F.row_number().over(Window.partitionBy("ip").orderBy(minute)).cast("long")
    )
    return (
        count_traffic(requests, ["ip", request_minute()])
        .where(hits >= flood_rate)
        .withColumn("episode", clock_seconds(minute) - row_number * MINUTE)
        .groupBy("ip", "episode")
        .agg(
            F.min(minute).alias("first_minute"),
            F.max(minute).alias("last_minute"),
            F.count("*").alias("minutes"),
            F.sum(hits).alias("hits"),
            F.sum("cnt_5xx").alias("cnt_5xx"),
            F.max(hits).alias("peak_per_min"),
            min_by(minute, struct(-hits, minute)).alias("peak_minute"),
        )
        .drop("episode")
    )


def find_periodic_clients(
    requests: DataFrame,
    min_gaps: int = 20,
    min_period: int = 10,
    min_regular_share: float = 0.8,
) -> DataFrame:
    """Find clients that send requests at regular intervals.

    The period is the lower median of the gaps between a client's distinct request times, and a gap
    is regular if it is within 10% of the period.
    """
    gap = col("gap")
    count = col("count")
    period = col("period_seconds")
    client_window = Window.partitionBy("ip")
    reaches_median = 2 * F.sum(count).over(client_window.orderBy(gap)) >= F.sum(
        count
    ).over(client_window)
    is_regular = 10 * F.abs(gap - period) <= period
    clients = (
        _count_gaps(requests)
        .withColumn("upper_gap", when(reaches_median, gap))
        .withColumn("period_seconds", F.min("upper_gap").over(client_window))
        .groupBy("ip")
        .agg(
            F.sum(count).alias("gaps"),
            F.max(period).alias("period_seconds"),
            F.sum(when(is_regular, count)).alias("regular_gaps"),
            from_clock_seconds(F.min("first")).alias("first_seen"),
            from_clock_seconds(F.max("last")).alias("last_seen"),
        )
    )
    is_periodic = try_divide("regular_gaps", "gaps") >= min_regular_share
    return clients.where(
        (col("gaps") >= min_gaps) & (period >= min_period) & is_periodic
    )


def _count_gaps(requests: DataFrame) -> DataFrame:
    """Count each inter-arrival gap per client and day. A day holds at most 415 distinct gaps.

    The gap for a day's first request is measured from the client's last request on an earlier day.
    A client's very first request has a null gap and a count of 0.
    """
    second = col("second")
    day_window = Window.partitionBy("ip", "day").orderBy(second)
    prior_days_window = (
        Window.partitionBy("ip")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        requests.select("ip", clock_seconds(col("datetime")).alias("second"))
        .distinct()
        .withColumn("day", floor(second / DAY))
        .withColumn("gap", second - lag(second).over(day_window))
        .groupBy("ip", "day", "gap")
        .agg(
            F.count("*").alias("count"),
            F.min(second).alias("first"),
            F.max(second).alias("last"),
        )
        .withColumn(
            "gap", coalesce("gap", col("first") - F.max("last").over(prior_days_window))
        )
        .withColumn("count", when(isnull("gap"), 0).otherwise(col("count")))
    )
