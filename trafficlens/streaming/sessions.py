"""Sessionize a stream of parsed requests by client."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trafficlens.operators.sessions import (
    SESSION_TIMEOUT,
    join_sessions,
    build_partial_sessions,
)
from trafficlens.sinks.store import Change, TableStore
from trafficlens.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start_updates
from trafficlens.streaming.sources import StreamSource

SESSIONS_TABLE = "sessions"


def start_sessions(
    requests: StreamSource,
    folder: str,
    max_pause: int = SESSION_TIMEOUT,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Update sessions incrementally. An arbitrarily late request may extend a session or merge two.

    Merging sessions is associative, so each batch stores only its own partial sessions. These are
    merged across batches during compaction and on read.
    """
    merge_sessions = partial(join_sessions, max_pause=max_pause)

    def process_batch(batch: DataFrame, change: Change) -> None:
        change.accumulate(
            SESSIONS_TABLE,
            merge_sessions(build_partial_sessions(batch, max_pause)),
            combine=merge_sessions,
        )

    return start_updates(
        [requests.select("ip", "datetime", "status")], folder, process_batch, trigger
    )


def read_sessions(
    spark: SparkSession, folder: str, max_pause: int = SESSION_TIMEOUT
) -> DataFrame:
    """Return all stored sessions, including open ones. ``max_pause`` must be at least the job's value."""
    return join_sessions(TableStore(spark, folder).read(SESSIONS_TABLE), max_pause)
