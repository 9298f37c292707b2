"""Hourly traffic forecasts from daily and weekly seasonality, as a baseline for detecting spikes."""

import logging
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    date_diff,
    explode,
    floor,
    lit,
    map_from_entries,
    percentile,
    sequence,
    struct,
    when,
)

from trafficlens.execution import materialize_with_metrics
from trafficlens.functions.requests import request_hour
from trafficlens.operators.traffic import count_hits
from trafficlens.sinks.reports import publish_table

logger = logging.getLogger(__name__)

METRICS_TABLE = "quality"

HALF_LIFE_WEEKS = 4.0
# Use a weekday's own median once its total weight exceeds that of this many latest-week dates.
MIN_SAME_WEEKDAYS = 2
_WEIGHT_SCALE = 1 << 20


def backtest_last_week(requests: DataFrame, output_folder: str) -> DataFrame:
    """Return actual and predicted hourly hits for the last seven days, trained on earlier data.

    The mean absolute error is logged and written to ``quality``, along with that of a constant
    baseline that predicts the previous week's mean hourly hits.
    """
    day = col("hour").cast("date")
    hourly_hits, metrics = materialize_with_metrics(
        count_hits(requests, request_hour()), last=F.max(day)
    )
    if metrics["last"] is None:
        return hourly_hits.toDF("hour", "actual_hits").withColumn(
            "predicted_hits", lit(0.0)
        )
    start_date = metrics["last"] - timedelta(days=6)
    actual_hits = coalesce("hits", lit(0)).alias("actual_hits")
    backtest = forecast_hours(hourly_hits, start_date, days=7).join(
        hourly_hits, "hour", "left"
    )
    backtest = backtest.select("hour", actual_hits, "predicted_hits")

    previous_week = hourly_hits.where(date_diff(lit(start_date), day).between(1, 7))
    baseline_hits = (previous_week.agg(F.sum("hits")).first()[0] or 0) / (7 * 24)
    errors = backtest.agg(
        avg(F.abs(col("actual_hits") - col("predicted_hits"))).alias(
            "mean_absolute_error"
        ),
        avg(F.abs(col("actual_hits") - baseline_hits)).alias("flat_baseline_error"),
    )
    logger.info(
        "forecast: %s",
        publish_table(errors, output_folder, METRICS_TABLE).first().asDict(),
    )
    return backtest


def forecast_hours(
    hourly_hits: DataFrame,
    start_date: date,
    days: int,
    half_life_weeks: float = HALF_LIFE_WEEKS,
) -> DataFrame:
    """Return ``predicted_hits`` for each ``hour`` from ``start_date``, using all earlier hits.

    Each prediction is the expected daily total multiplied by the hour's expected share. Both are
    weighted medians whose weights decay by week, which makes them robust to outliers such as past
    traffic spikes or clock resets.
    """
    history = _daily_history(hourly_hits, start_date, half_life_weeks)
    weekday = F.weekday("day")
    total = col("total")
    weight = col("weight")

    def weighted_median(value: Column) -> Column:
        return percentile(value, 0.5, weight)

    def estimate_daily_total(day_of_week: int) -> Column:
        same_weekday = weekday == day_of_week
        same_day_type = (weekday >= 5) == (day_of_week >= 5)
        has_enough_history = (
            F.sum(when(same_weekday, weight)) > MIN_SAME_WEEKDAYS * _WEIGHT_SCALE
        )
        weekday_median = when(
            has_enough_history, weighted_median(when(same_weekday, total))
        )
        return coalesce(
            weekday_median,
            weighted_median(when(same_day_type, total)),
            weighted_median(total),
        )

    def estimate_hourly_share(hour: int) -> Column:
        return weighted_median(coalesce(col("hits")[hour], lit(0)) / total)

    seasonality = history.agg(
        array(*map(estimate_daily_total, range(7))).alias("totals"),
        array(*map(estimate_hourly_share, range(24))).alias("shares"),
    )
    start_ts = lit(start_date).cast("timestamp_ntz")
    hours = sequence(
        start_ts, start_ts + timedelta(days, hours=-1), lit(timedelta(hours=1))
    )
    predicted_hits = col("totals")[F.weekday("hour")] * col("shares")[F.hour("hour")]
    return seasonality.withColumn("hour", explode(hours)).select(
        "hour", coalesce(predicted_hits, lit(0.0)).alias("predicted_hits")
    )


def _daily_history(
    hourly_hits: DataFrame, start_date: date, half_life_weeks: float
) -> DataFrame:
    """Return total hits, hits by hour and a positive weight per active date before ``start_date``."""
    history = hourly_hits.withColumn("day", col("hour").cast("date")).where(
        col("day") < start_date
    )
    age_weeks = floor(date_diff(history.agg(F.max("day")).scalar(), "day") / 7)
    weight = 1 + floor((_WEIGHT_SCALE - 1) * F.pow(0.5, age_weeks / half_life_weeks))
    hits_by_hour = map_from_entries(collect_list(struct(F.hour("hour"), "hits")))
    daily_hits = history.groupBy("day").agg(
        F.sum("hits").alias("total"), hits_by_hour.alias("hits")
    )
    return daily_hits.withColumn("weight", weight)
