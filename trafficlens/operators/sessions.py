"""Sessionization of each client's requests.

Requests within one time slot the length of the session timeout always belong to the same session.
They are therefore pre-aggregated per slot, which at the default timeout leaves at most 48 rows per
day to sort, even for the busiest client.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    isnotnull,
    monotonically_increasing_id,
    sequence,
    struct,
    when,
)

from trafficlens.execution import materialize
from trafficlens.functions.requests import request_path
from trafficlens.functions.times import MINUTE, clock_seconds
from trafficlens.operators.traffic import count_traffic, merge_traffic, with_rates

SESSION_TIMEOUT = 30 * MINUTE

SESSION_COLUMNS = ("ip", "first_seen", "last_seen", "hits", "cnt_4xx", "cnt_5xx")


def build_partial_sessions(
    requests: DataFrame, max_pause: int = SESSION_TIMEOUT
) -> DataFrame:
    """Aggregate requests per IP and time slot, so that each row falls within a single session."""
    return count_traffic(requests, ["ip", _time_slot(max_pause)]).select(
        *SESSION_COLUMNS
    )


def join_sessions(pieces: DataFrame, max_pause: int = SESSION_TIMEOUT) -> DataFrame:
    """Merge partial or existing sessions that overlap or are at most ``max_pause`` seconds apart."""
    return merge_traffic(
        _with_session_number(pieces, max_pause), ["ip", "session"]
    ).select(*SESSION_COLUMNS)


def sessionize_requests(
    requests: DataFrame, max_pause: int = SESSION_TIMEOUT
) -> DataFrame:
    """Return one row per session with its rate over active time, path count, and entry and exit paths.

    Requests in the same second are ordered by ``line_id``. Traffic is aggregated per slot and
    distinct paths are counted separately, so per-path rows carry no extra columns through a shuffle.
    """
    valid_requests = requests.where(isnotnull("ip") & isnotnull("datetime"))
    materialized = materialize(
        valid_requests.select("ip", "datetime", "line_id", "status", request_path())
    )
    # The generated IDs are nondeterministic; materialize them so both uses see the same values.
    with_ids = _sessions_with_entry_exit(materialized, max_pause).withColumn(
        "id", monotonically_increasing_id()
    )
    sessions = materialize(with_ids)
    return with_rates(
        sessions.join(_count_paths(materialized, sessions, max_pause), "id")
    ).select(*SESSION_COLUMNS, "dur_min", "rpm", "paths", "entry_path", "exit_path")


def _sessions_with_entry_exit(requests: DataFrame, max_pause: int) -> DataFrame:
    """Compute session counts, ``entry_path`` and ``exit_path`` from one row per client and slot."""
    second = clock_seconds(col("datetime")).alias("second")
    sort_key = when(isnotnull("line_id"), struct(second, "line_id", "path"))
    slots = count_traffic(
        requests,
        ["ip", _time_slot(max_pause)],
        F.min(sort_key).alias("entry"),
        F.max(sort_key).alias("exit"),
    )
    return merge_traffic(
        _with_session_number(slots, max_pause),
        ["ip", "session"],
        F.min("entry")["path"].alias("entry_path"),
        F.max("exit")["path"].alias("exit_path"),
    )


def _count_paths(requests: DataFrame, sessions: DataFrame, max_pause: int) -> DataFrame:
    """Count the distinct ``paths`` for each session ``id``.

    Paths are deduplicated per slot first, so only multi-slot sessions need their paths shuffled
    again to remove duplicates. Paths of single-slot sessions are counted right after the join.
    """
    first_slot = _time_slot(max_pause, "first_seen")
    last_slot = _time_slot(max_pause, "last_seen")
    is_multi_slot = col("is_long")
    slots = sessions.select(
        "id",
        "ip",
        (first_slot < last_slot).alias("is_long"),
        explode(sequence(first_slot, last_slot)).alias("slot"),
    )
    return (
        requests.select("ip", _time_slot(max_pause), "path")
        .distinct()
        .join(slots, ["ip", "slot"])
        .groupBy("id", is_multi_slot, when(is_multi_slot, col("path")))
        .count()
        .groupBy("id")
        .agg(F.sum(when(is_multi_slot, 1).otherwise(col("count"))).alias("paths"))
    )


def _time_slot(max_pause: int, time_col: str = "datetime") -> Column:
    return floor(clock_seconds(col(time_col)) / max_pause).alias("slot")


def _with_session_number(pieces: DataFrame, max_pause: int) -> DataFrame:
    """Number each client's sessions. Partial sessions with the same start time share a number."""
    ip_window = Window.partitionBy("ip").orderBy("first_seen")
    max_previous_end = F.max("last_seen").over(
        ip_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        pieces.withColumn(
            "opens", (col("first_seen") - max_previous_end).cast("long") > max_pause
        )
        .withColumn("session", count_if("opens").over(ip_window))
        .drop("opens")
    )
