"""Write a stream to a table store with exactly-once semantics.

These jobs must count arbitrarily late data, which rules out a watermark, and without one Spark's
state store would grow unbounded. The stored tables hold the state instead: each micro-batch is
reduced to partial aggregates and appended, and small writes are compacted periodically.
"""

import logging
import threading
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack, suppress
from functools import partial, reduce
from types import MappingProxyType

from py4j.protocol import Py4JError
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct
from pyspark.sql.streaming import StreamingQuery

from trafficlens.execution import session_settings, min_shuffle_partitions
from trafficlens.sinks.store import TableStore
from trafficlens.sources.listing import limit_listing_parallelism
from trafficlens.streaming.sources import StreamSource, IgnoredFileTracker

logger = logging.getLogger(__name__)

# Keyword arguments for Spark's ``trigger``, such as ``{"processingTime": "1 minute"}``.
Trigger = Mapping[str, object]

AVAILABLE_NOW_TRIGGER: Trigger = MappingProxyType({"availableNow": True})

PROGRESS_TABLE = "progress"


def start_updates(
    sources: Sequence[StreamSource],
    folder: str,
    process_batch: Callable[..., None],
    trigger: Trigger,
) -> StreamingQuery:
    """Call ``process_batch`` on each micro-batch with one DataFrame per source and a store ``Change``.

    The batch ID is committed with the batch's writes. If Spark replays a batch because the job failed
    between that commit and the checkpoint, the batch is skipped.

    A backlog arrives as a single batch, so shuffles use at least one partition per input partition.
    This scales the number of aggregation tasks with the batch, rather than their size.
    """
    spark = sources[0].spark
    store = TableStore(spark, folder)
    tracker = IgnoredFileTracker(store.root)

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.batch_id:
            num_partitions = batch.rdd.getNumPartitions()
            with (
                min_shuffle_partitions(spark, num_partitions),
                min_shuffle_partitions(batch.sparkSession, num_partitions),
                store.change(batch_id) as change,
            ):
                source_batches = zip(sources, demultiplex(batch))
                process_batch(
                    *(
                        source.read(df) if source.read else df
                        for source, df in source_batches
                    ),
                    change,
                )

    # On every batch, a file source reads config from the session that created it, not the query's clone.
    with ExitStack() as settings:
        settings.enter_context(limit_listing_parallelism(spark))
        for source in sources:
            settings.enter_context(session_settings(spark, source.settings))
        stream, demultiplex = _multiplex_streams(
            [source.watch(tracker) for source in sources]
        )
        tracker.refresh()
        writer = stream.writeStream.foreachBatch(commit_batch).trigger(**trigger)
        query = writer.option(
            "checkpointLocation", (store.root / PROGRESS_TABLE).path
        ).start()
        threading.Thread(
            target=_restore_settings_on_termination,
            args=(settings.pop_all(), query),
            daemon=True,
        ).start()
    if interval := trigger.get("processingTime"):
        jvm_trigger = getattr(
            spark._jvm, "org.apache.spark.sql.streaming.Trigger"
        ).ProcessingTime(interval)
        poll_seconds = max(jvm_trigger.intervalMs() / 1000, 1)
        threading.Thread(
            target=_poll_ignored_files, args=(tracker, query, poll_seconds), daemon=True
        ).start()
    return query


def _multiplex_streams(
    streams: list[DataFrame],
) -> tuple[DataFrame, Callable[[DataFrame], list[DataFrame]]]:
    """Return the union of the streams and a function that splits its batches by source."""
    if len(streams) == 1:
        return streams[0], lambda batch: [batch]
    column_names = [f"feed{index}" for index in range(len(streams))]
    tagged = (
        df.select(struct("*").alias(name)) for df, name in zip(streams, column_names)
    )
    merged = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tagged)
    return merged, lambda batch: [
        batch.where(isnotnull(name)).select(f"{name}.*") for name in column_names
    ]


def _restore_settings_on_termination(
    settings: ExitStack, query: StreamingQuery
) -> None:
    """Restore the session's settings when the query terminates, if the session is still active."""
    with suppress(StreamingQueryException, Py4JError, ConnectionError), settings:
        query.awaitTermination()


def _poll_ignored_files(
    relay: IgnoredFileTracker, query: StreamingQuery, seconds: float
) -> None:
    """Poll for files that Spark ignores at the trigger interval until the query terminates."""
    while True:
        try:
            if query.awaitTermination(seconds):
                return
            relay.refresh()
        except StreamingQueryException:
            return
        except Exception:
            logger.exception(
                "could not look for new files; trying again at the next trigger"
            )
