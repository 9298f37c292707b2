"""Incrementally update the flagged rollup as daily summary files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trafficlens.execution import run_concurrently
from trafficlens.operators.rollup import RollupRules, finalize_rollup, merge_totals
from trafficlens.operators.summary_files import (
    DEFAULT_PATTERN,
    is_ignored,
    totals_and_refusals,
)
from trafficlens.sinks.store import Change, TableStore
from trafficlens.sources.files import FileSet
from trafficlens.sources.summaries import read_summary_records
from trafficlens.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start_updates
from trafficlens.streaming.sources import stream_files

TOTALS_TABLE = "totals"
REJECTED_TABLE = "refused"


def start_weekly_flags(
    spark: SparkSession,
    source: str,
    folder: str,
    pattern: str = DEFAULT_PATTERN,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
    **options,
) -> StreamingQuery:
    """Add each valid file that arrives under ``source`` to the stored totals.

    Files that are empty or lack a required column are recorded as rejected without failing the stream.
    ``options`` are passed to Spark's file source.
    """

    def read_matching_summaries(files: FileSet) -> DataFrame:
        return read_summary_records(files.where(~is_ignored(pattern)))

    def process_batch(records: DataFrame, change: Change) -> None:
        totals, rejected_files = totals_and_refusals(records, pattern)
        run_concurrently(
            spark,
            lambda: change.accumulate(TOTALS_TABLE, totals, combine=merge_totals),
            lambda: change.accumulate(REJECTED_TABLE, rejected_files),
        )

    summary_source = stream_files(
        spark, source, read_matching_summaries, empty_too=True, **options
    )
    return start_updates([summary_source], folder, process_batch, trigger)


def read_weekly_flags(
    spark: SparkSession, folder: str, rules: RollupRules = RollupRules()
) -> DataFrame:
    """Return the rollup of all processed files. Flags reflect current totals, so earlier flags may clear."""
    return finalize_rollup(
        merge_totals(TableStore(spark, folder).read(TOTALS_TABLE)), rules=rules
    )


def read_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected files with their ``missing`` columns."""
    return TableStore(spark, folder).read(REJECTED_TABLE)
