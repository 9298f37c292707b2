"""Derived columns for parsed requests."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, substring_index

from trafficlens.functions.times import HOUR, MINUTE, floor_time


def request_date() -> Column:
    """Return ``request_date``: the date of the request timestamp, regardless of source file."""
    return col("datetime").cast("date").alias("request_date")


def request_hour() -> Column:
    """Return ``hour``: the request timestamp truncated to the hour."""
    return floor_time(col("datetime"), HOUR).alias("hour")


def request_minute() -> Column:
    """Return ``minute``: the request timestamp truncated to the minute."""
    return floor_time(col("datetime"), MINUTE).alias("minute")


def request_path() -> Column:
    """Return ``path``: the URL without its query string, neither decoded nor normalized."""
    return substring_index("url", "?", 1).alias("path")


def status_class() -> Column:
    """Return ``status_class``: the first digit of the three-digit HTTP status code."""
    return expr("CAST(status DIV 100 AS INT)").alias("status_class")


def has_status_class(digit: int) -> Column:
    """Return whether the HTTP status is in the given class, e.g. 4 for 400 to 499."""
    return col("status").between(100 * digit, 100 * digit + 99)
