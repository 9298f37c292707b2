"""Clean raw daily summaries and roll them up into one row per IP address with behaviour flags."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    desc,
    find_in_set,
    flatten,
    greatest,
    lit,
    size,
    when,
)

from trafficlens.functions.filenames import file_date
from trafficlens.functions.metrics import (
    duration_minutes,
    weekly_error_pct,
    weekly_rpm,
    wide_sum,
)
from trafficlens.functions.text import to_number, to_truncated
from trafficlens.functions.times import parse_iso_time
from trafficlens.operators.flags import Thresholds, behaviour_flags

DURATION_MODES = ("sum", "span")

_COUNT_COLUMNS = ("hits", "cnt_4xx", "cnt_5xx")


@dataclass(frozen=True)
class RollupRules:
    """Duration mode and flag thresholds for a rollup.

    In ``sum`` mode daily durations are summed, which excludes idle time between days. In
    ``span`` mode the duration runs from ``first_seen`` to ``last_seen``.
    """

    duration_mode: str = "sum"
    thresholds: Thresholds = Thresholds()

    def __post_init__(self):
        if self.duration_mode not in DURATION_MODES:
            raise ValueError(
                f"unknown duration mode {self.duration_mode!r}; choose from {DURATION_MODES}"
            )


def clean_daily_rows(raw_summaries: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cast and clean summary rows without dropping any, passing through the ``keep`` columns.

    Invalid counts become 0 and invalid timestamps become null. If ``file_header`` includes
    ``dur_min``, an invalid duration defaults to one minute. Otherwise the duration is derived from
    ``first_seen`` and ``last_seen``.
    """
    first_seen = parse_iso_time(col("first_seen"))
    last_seen = parse_iso_time(col("last_seen"))
    reported_minutes = greatest(to_number(col("dur_min")), lit(1.0))
    return raw_summaries.select(
        "file_path",
        file_date(col("file_path")).alias("file_date"),
        "ip",
        *(
            coalesce(to_truncated(col(name)), lit(0)).alias(name)
            for name in _COUNT_COLUMNS
        ),
        first_seen.alias("first_seen"),
        last_seen.alias("last_seen"),
        when(has_duration_column(), reported_minutes)
        .otherwise(duration_minutes(first_seen, last_seen))
        .alias("dur_min"),
        *keep,
    )


def has_duration_column() -> Column:
    """Check whether the row's source file has a ``dur_min`` column."""
    return find_in_set(lit("dur_min"), "file_header") > 0


def rollup_totals(daily: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute mergeable totals per IP. ``dates`` is a set, so its size is bounded by the date range."""
    return _aggregate_totals(daily, by, collect_set("file_date"))


def merge_totals(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge each IP's partial aggregates from a small number of :func:`rollup_totals` batches."""
    return _aggregate_totals(totals, by, array_distinct(flatten(collect_list("dates"))))


def finalize_rollup(
    totals: DataFrame, by: Sequence[str] = (), rules: RollupRules = RollupRules()
) -> DataFrame:
    """Derive error percentages, request rate and flags from totals, with the ``by`` columns first.

    Percentages are computed from summed counts, so each day is weighted by its traffic.
    """
    hits, cnt_4xx, cnt_5xx = (col(name).cast("double") for name in _COUNT_COLUMNS)
    first_seen = col("first_seen")
    last_seen = col("last_seen")
    minutes = (
        col("dur_min")
        if rules.duration_mode == "sum"
        else duration_minutes(first_seen, last_seen)
    )
    return totals.select(
        *by,
        "ip",
        *(col(name).try_cast("long").alias(f"{name}_week") for name in _COUNT_COLUMNS),
        weekly_error_pct(cnt_4xx, hits).alias("pct_4xx_week"),
        weekly_error_pct(cnt_5xx, hits).alias("pct_5xx_week"),
        first_seen.alias("first_seen_week"),
        last_seen.alias("last_seen_week"),
        size("dates").cast("long").alias("days_active"),
        minutes.alias("dur_min_week"),
        weekly_rpm(hits, minutes).alias("rpm_week"),
    ).withColumn("flags", behaviour_flags(rules.thresholds, suffix="_week"))


def weekly_rollup(
    daily: DataFrame, by: Sequence[str] = (), rules: RollupRules = RollupRules()
) -> DataFrame:
    """Aggregate daily rows into one row with flags per IP, optionally within each ``by`` group.

    IPs are compared without normalization, null IPs form one group, and rows are not deduplicated.
    """
    return finalize_rollup(rollup_totals(daily, by), by, rules)


def sort_rollup(rollup: DataFrame) -> DataFrame:
    """Sort by hits and request rate descending, then lexicographically by IP."""
    return rollup.orderBy(desc("hits_week"), desc("rpm_week"), asc_nulls_last("ip"))


def _aggregate_totals(df: DataFrame, by: Sequence[str], dates_agg: Column) -> DataFrame:
    return df.groupBy(*by, "ip").agg(
        *(wide_sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("dur_min").alias("dur_min"),
        dates_agg.alias("dates"),
    )
