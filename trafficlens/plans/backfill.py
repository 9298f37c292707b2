"""Resumable backfill that summarizes raw log files without skipping or double-counting any.

The output folder is a table store with two tables: ``summaries``, per file and IP, and ``files``,
which records each processed file with its line and request counts. Both are written in one commit.
"""

import math
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, pmod, when, xxhash64

from trafficlens.execution import materialize, run_concurrently
from trafficlens.operators.parsing import LogFormat, classify_lines, parse_stats
from trafficlens.operators.traffic import count_traffic, with_rates
from trafficlens.sinks.store import Change, TableStore
from trafficlens.sources.files import FileSet
from trafficlens.sources.listing import materialize_listing
from trafficlens.sources.logs import find_logs
from trafficlens.sources.naming import Naming

SUMMARIES = "summaries"
FILES = "files"


def backfill_logs(
    spark: SparkSession,
    input_folder: str,
    output_folder: str,
    files_per_commit: int = 10_000,
    stop_after: int | None = None,
    log_format: LogFormat = LogFormat(),
) -> int:
    """Summarize all unprocessed files under the input folder and return the number processed.

    A crash loses at most one batch of about ``files_per_commit`` files. ``stop_after`` limits the
    number of files per run, so a backlog can be spread over several maintenance windows.
    """
    store = TableStore(spark, output_folder)
    files = find_logs(spark, input_folder).outside(store.root)
    file_key = (
        Naming.for_output(files.base, output_folder).remember().name(col("file_path"))
    )
    pending = (
        files.without(store.read(FILES), file_key) if FILES in store else files
    ).listing
    if stop_after is not None:
        pending = pending.limit(stop_after)
    pending, file_count = materialize_listing(pending)

    num_batches = math.ceil(file_count / files_per_commit)
    for batch_index in range(num_batches):
        batch = pending.where(
            pmod(xxhash64("file_path"), lit(num_batches)) == batch_index
        )
        with store.change() as transaction:
            _summarize_batch(
                replace(files, listing=batch), file_key, transaction, log_format
            )
    return file_count


def read_summaries(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the summaries of all processed files."""
    return TableStore(spark, output_folder).read(SUMMARIES)


def read_processed_files(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read the table of processed files with their line and request counts."""
    return TableStore(spark, output_folder).read(FILES)


def _summarize_batch(
    files: FileSet, file_key: Column, transaction: Change, log_format: LogFormat
) -> None:
    is_request = isnull("reason")
    group_keys = ["file_path", "reason", when(is_request, col("ip")).alias("ip")]
    counts = count_traffic(classify_lines(files.lines(), log_format), group_keys)
    counts = materialize(counts.withColumn("file_path", file_key))
    summaries = with_rates(counts.where(is_request).drop("reason"))

    line_counts = counts.select("file_path", "reason", col("hits").alias("lines"))
    empty_file_defaults = files.listing.select(file_key, lit(None), lit(0))
    stats = parse_stats(line_counts.union(empty_file_defaults), ["file_path"])
    run_concurrently(
        counts.sparkSession,
        lambda: transaction.accumulate(SUMMARIES, summaries),
        lambda: transaction.accumulate(FILES, stats),
    )
