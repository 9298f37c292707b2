"""Site-wide metrics: outages, path latency, new and returning clients, and dashboard totals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    floor,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    sequence,
    try_divide,
    when,
)

from trafficlens.execution import prepare_lookup_table, materialize
from trafficlens.functions.addresses import address_join_key
from trafficlens.functions.metrics import long_sum, wide_sum
from trafficlens.functions.requests import (
    has_status_class,
    request_date,
    request_path,
    status_class,
)
from trafficlens.functions.times import MINUTE, clock_seconds, from_clock_seconds
from trafficlens.operators.ordering import with_running_sum
from trafficlens.operators.owners import with_owner
from trafficlens.operators.traffic import busiest_ip, count_hits

PERCENTILES = (50, 95, 99)


def server_error_incidents(
    requests: DataFrame,
    interval_seconds: int = 5 * MINUTE,
    min_errors: int = 5,
    min_error_rate: float = 0.1,
) -> DataFrame:
    """Group consecutive intervals that meet both the 5xx count and rate thresholds into incidents.

    An outage has many ``affected_ips``, while client-induced errors are concentrated on one IP.
    """
    hits, interval = col("hits"), col("interval")
    error_hits = when(isnotnull("ip"), hits)
    counts = materialize(
        count_hits(
            requests,
            floor(clock_seconds(col("datetime")) / interval_seconds).alias("interval"),
            when(has_status_class(5), col("ip")).alias("ip"),
        )
    )
    failing_intervals = (
        counts.groupBy(interval)
        .agg(F.sum(hits).alias("hits"), F.sum(error_hits).alias("errors"))
        .where((col("errors") >= min_errors) & (col("errors") / hits >= min_error_rate))
    )
    numbered = with_running_sum(failing_intervals, "position", lit(1), [], [interval])
    incidents = numbered.select(
        interval, (interval - col("position")).alias("incident")
    )
    return (
        counts.join(incidents, "interval")
        .groupBy("incident", "ip")
        .agg(
            F.min(interval).alias("from"),
            F.max(interval).alias("to"),
            F.sum(hits).alias("hits"),
        )
        .groupBy("incident")
        .agg(
            from_clock_seconds(F.min("from") * interval_seconds).alias("started_at"),
            from_clock_seconds((F.max("to") + 1) * interval_seconds).alias("ended_at"),
            F.sum(hits).alias("hits"),
            F.sum(error_hits).alias("cnt_5xx"),
            count("ip").alias("affected_ips"),
            busiest_ip(error_hits).alias("top_ip"),
            F.max(error_hits).alias("top_ip_5xx"),
        )
        .drop("incident")
    )


def path_health(requests: DataFrame) -> DataFrame:
    """Compute traffic, errors, bytes and exact response-time percentiles per path.

    A single pass counts each path's requests by client and by response time. A percentile is the
    lowest response time whose cumulative count reaches the target rank, which avoids collecting all
    of a path's response times in one task.
    """
    latency = col("response_time_ms")
    hits = col("hits")
    counts = materialize(
        requests.select("*", request_path())
        .groupingSets([["path", "ip"], ["path", latency]], "path", "ip", latency)
        .agg(
            count("*").alias("hits"),
            count_if(has_status_class(4)).alias("cnt_4xx"),
            count_if(has_status_class(5)).alias("cnt_5xx"),
            wide_sum("bytes").alias("bytes"),
            count(latency).alias("timed"),
        )
    )
    path_totals = prepare_lookup_table(
        counts.where(isnotnull("ip"))
        .groupBy("path")
        .agg(
            F.sum(hits).alias("hits"),
            count("*").alias("ips"),
            F.sum("cnt_4xx").alias("cnt_4xx"),
            F.sum("cnt_5xx").alias("cnt_5xx"),
            long_sum("bytes").alias("bytes"),
            F.sum("timed").alias("timed"),
        )
    )
    histogram = counts.where(latency.isNotNull()).select("path", latency, hits)
    percentile_aggs = [
        F.min(when(100 * col("rank") >= percent * col("timed"), latency)).alias(
            f"p{percent}_ms"
        )
        for percent in PERCENTILES
    ]
    percentiles = (
        with_running_sum(histogram, "rank", hits, ["path"], [latency])
        .join(path_totals.select("path", "timed"), "path")
        .groupBy("path")
        .agg(*percentile_aggs, F.max(latency).alias("max_ms"))
    )
    return path_totals.join(percentiles, "path", "left")


def traffic_breakdown(requests: DataFrame, owners: DataFrame) -> DataFrame:
    """Build a cube of totals by date, domestic flag and status class; a null dimension means all.

    An IP has at most ten rows per date, so a single task can deduplicate it within each subtotal.
    Each IP has only one ``is_domestic`` value, so distinct counts are additive across that dimension.
    """

    def add_subtotal_rows(df: DataFrame, dimension: str) -> DataFrame:
        return df.withColumn(dimension, explode(array(dimension, lit(None))))

    client_totals = requests.groupBy(request_date(), status_class(), "ip").agg(
        count("*").alias("hits"),
        wide_sum("bytes").alias("bytes"),
        F.sum(col("response_time_ms").cast("double")).alias("total_ms"),
        count("response_time_ms").alias("timed"),
    )
    dimensions = ("request_date", "is_domestic", "status_class")
    sums = [F.sum(name).alias(name) for name in ("hits", "bytes", "total_ms", "timed")]
    partitioned_by_ip = with_owner(client_totals, owners).repartition("ip")
    subtotals = (
        add_subtotal_rows(
            add_subtotal_rows(partitioned_by_ip, "request_date"), "status_class"
        )
        .groupBy(*dimensions, "ip")
        .agg(*sums)
        .groupBy(*dimensions)
        .agg(*sums, count("*").alias("ips"))
    )
    return (
        add_subtotal_rows(subtotals, "is_domestic")
        .groupBy(*dimensions)
        .agg(
            F.sum("hits").alias("hits"),
            F.sum("ips").alias("ips"),
            long_sum("bytes").alias("bytes"),
            try_divide(F.sum("total_ms"), F.sum("timed")).alias("mean_ms"),
        )
    )


def new_and_returning_ips(requests: DataFrame, archive: DataFrame) -> DataFrame:
    """Count the IPs per date that are returning, previously seen only in the archive, or new.

    ``ips_7d`` is an exact rolling distinct count: each active date counts its IP on the following
    dates too, until the IP is next active or seven days have passed.
    """
    join_key = address_join_key(col("ip")).alias("key")
    day = col("request_date")
    archived = archive.select(join_key, lit(True).alias("archived")).distinct()
    ip_window = Window.partitionBy("key").orderBy(day)
    visitor_type = (
        when(lag(day).over(ip_window).isNotNull(), "returning")
        .when(col("archived"), "archived")
        .otherwise("new")
    )
    covered_days = least(date_diff(lead(day).over(ip_window), day), lit(7))
    is_active_day = col("offset") == 0
    return (
        requests.select(join_key, request_date())
        .distinct()
        .join(archived, "key", "left")
        .select(day, visitor_type.alias("kind"), covered_days.alias("days"))
        .withColumn("offset", explode(sequence(lit(0), col("days") - 1)))
        .groupBy(date_add(day, "offset").alias("request_date"))
        .agg(
            count_if(is_active_day).alias("ips"),
            *(
                count_if(is_active_day & (col("kind") == name)).alias(f"{name}_ips")
                for name in ("returning", "archived", "new")
            ),
            count("*").alias("ips_7d"),
        )
        .where(col("ips") > 0)
    )
