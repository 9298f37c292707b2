"""Percentages, durations and rates, with the rounding used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide, when

from trafficlens.functions.times import seconds_between

_ROUNDING_TIE_TOLERANCE = 1e-9


def round2(value: Column) -> Column:
    """Scale by 100, round half to even, scale back. ``round`` and ``bround`` differ on ties."""
    return rint(value * 100) / 100


def duration_minutes(first_seen: Column, last_seen: Column) -> Column:
    """Return the unrounded minutes between two timestamps, at least 1; null if either is null."""
    minutes = seconds_between(first_seen, last_seen) / 60
    return when(minutes < 1, 1.0).otherwise(minutes)


def error_pct(errors: Column, hits: Column) -> Column:
    """Return the daily summary error percentage. Dividing first rounds 23 of 160 to 14.37."""
    return round2(100 * (errors / hits))


def requests_per_minute(hits: Column, minutes: Column) -> Column:
    """Return the mean (not peak) request rate over the observed duration."""
    return round2(hits / minutes)


def weekly_error_pct(errors: Column, hits: Column) -> Column:
    """Return the rollup error percentage, 0 without hits. Multiplying first rounds 23 of 160 to 14.38."""
    return coalesce(round2(try_divide(100.0 * errors, hits)), lit(0.0))


def weekly_rpm(hits: Column, minutes: Column) -> Column:
    """Return the mean requests per minute in a rollup; null if the duration is null or zero.

    Floating-point sums depend on summation order, so a rate within tolerance of a rounding tie is
    treated as that tie. Otherwise partitioning could change a flag.
    """
    scaled = try_divide(hits, minutes) * 100
    nearest_half = rint(scaled * 2) / 2
    is_tie = F.abs(scaled - nearest_half) <= _ROUNDING_TIE_TOLERANCE * 100
    return rint(when(is_tie, nearest_half).otherwise(scaled)) / 100


def wide_sum(column_name: str) -> Column:
    """Compute an exact partial sum of a long column as a decimal, so extreme values cannot overflow."""
    return F.sum(col(column_name).cast("decimal(28,0)"))


def long_sum(column_name: str) -> Column:
    """Compute a final sum as a long, returning null on overflow instead of failing the job."""
    return wide_sum(column_name).try_cast("long")
