"""Parse streaming log lines, enrich them with network owners and route them to partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when
from pyspark.sql.streaming import StreamingQuery

from trafficlens.operators.parsing import LogFormat
from trafficlens.plans.ingest import enrich_lines
from trafficlens.sinks.store import Change, TableStore
from trafficlens.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start_updates
from trafficlens.streaming.sources import StreamSource

LINES_TABLE = "lines"

FOREIGN = "foreign"
DOMESTIC = "domestic"
QUARANTINE = "quarantine"


def start_enrichment(
    lines: StreamSource,
    owners: DataFrame,
    folder: str,
    log_format: LogFormat = LogFormat(),
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Write enriched lines to the ``lines`` table, in partition ``side=foreign``, ``domestic`` or ``quarantine``.

    ``owners`` is the result of ``build_owner_lookup``. Data is shuffled only to compact small writes.
    """
    side = (
        when(isnotnull("reason"), QUARANTINE)
        .when(col("is_domestic"), DOMESTIC)
        .otherwise(FOREIGN)
    )

    def process_batch(batch: DataFrame, change: Change) -> None:
        change.accumulate(
            LINES_TABLE,
            enrich_lines(batch, owners, log_format).withColumn("side", side),
            "side",
        )

    return start_updates([lines], folder, process_batch, trigger)


def read_requests(
    spark: SparkSession, folder: str, partitions: Sequence[str] = (FOREIGN, DOMESTIC)
) -> DataFrame:
    """Read enriched requests from the given ``side`` partitions; other partitions are pruned."""
    return _read_partitions(spark, folder, partitions).drop(
        "line_text", "reason", "side"
    )


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read lines that did not match the log format or had an invalid timestamp, with the ``reason``."""
    return _read_partitions(spark, folder, [QUARANTINE]).select(
        "line_id", "log_file", "line_text", "reason"
    )


def _read_partitions(
    spark: SparkSession, folder: str, partitions: Sequence[str]
) -> DataFrame:
    return (
        TableStore(spark, folder).read(LINES_TABLE).where(col("side").isin(*partitions))
    )
