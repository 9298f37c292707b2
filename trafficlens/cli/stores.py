"""Idempotent commands that load a batch into the store in the output folder."""

from argparse import Namespace
from pathlib import PurePosixPath

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from trafficlens.cli import options
from trafficlens.cli.options import (
    ABUSE_LIST_OPTIONS,
    LOG_FORMAT_OPTIONS,
    LOG_OPTIONS,
    OWNER_OPTIONS,
    ROOT_OPTIONS,
    RUN_DATE_OPTIONS,
    SUMMARY_OPTIONS,
    command,
)
from trafficlens.operators.parsing import parse_requests
from trafficlens.plans import owner_store, reputation_store, request_store, rollup_store
from trafficlens.plans.backfill import backfill_logs
from trafficlens.plans.retention import apply_retention
from trafficlens.sources.exports import read_owner_blocks
from trafficlens.sources.files import find_files
from trafficlens.sources.logs import find_logs, read_logs
from trafficlens.sources.naming import Naming


@command(
    {"folder": dict(help="folder that holds the logs, at any depth")},
    {"--stop-after": dict(type=int, help="end the run after this many files")},
    LOG_FORMAT_OPTIONS,
)
def backfill(spark: SparkSession, args: Namespace) -> None:
    """Summarize a backlog of log files, resuming where the previous run stopped."""
    log_format = options.build_log_format(args)
    backfill_logs(
        spark,
        args.folder,
        args.output,
        stop_after=args.stop_after,
        log_format=log_format,
    )


@command(LOG_OPTIONS, OWNER_OPTIONS, LOG_FORMAT_OPTIONS, ROOT_OPTIONS)
def load_logs(spark: SparkSession, args: Namespace) -> None:
    """Load logs into a date-partitioned table of enriched requests, replacing their earlier loads."""
    files = find_logs(spark, args.logs)
    owners = options.owners(spark, args)
    naming = Naming.for_output(files.base, args.output, args.root).remember()
    request_store.load_logs(
        read_logs(files, naming), owners, args.output, options.build_log_format(args)
    )


@command(
    {
        "--archive": dict(
            required=True, help="folder for the summaries of expired requests"
        )
    },
    {
        "--days-kept": dict(
            type=int, required=True, help="dates before the run date that stay whole"
        )
    },
    RUN_DATE_OPTIONS,
)
def expire_requests(spark: SparkSession, args: Namespace) -> None:
    """Replace expired load-logs requests with summaries per date and address, and compact the rest."""
    apply_retention(spark, args.output, args.archive, args.run_date, args.days_kept)


@command(SUMMARY_OPTIONS, ROOT_OPTIONS)
def merge_summaries(spark: SparkSession, args: Namespace) -> None:
    """Merge new summary files under a folder into a rollup per week and address."""
    rollup_store.merge_files(
        find_files(spark, args.source, args.pattern), args.output, args.root
    )


@command(
    ABUSE_LIST_OPTIONS,
    {"--first": dict(action="store_true", help="older than any dated export")},
)
def merge_list(spark: SparkSession, args: Namespace) -> None:
    """Upsert an export named <yyyyMMdd>_* into the stored list, keeping each address's latest score."""
    abuse_list = options.abuse_list(spark, args)
    if args.first:
        reputation_store.initialize_reputation_list(abuse_list, args.output)
    else:
        export_name = lit(PurePosixPath(args.abuse_list).name)
        reputation_store.merge_exports(
            abuse_list.withColumn("export_file", export_name), args.output
        )


@command(LOG_OPTIONS, OWNER_OPTIONS, LOG_FORMAT_OPTIONS)
def store_owners(spark: SparkSession, args: Namespace) -> None:
    """Store the network owner of every client in the logs."""
    requests = parse_requests(
        options.lines(spark, args), options.build_log_format(args)
    )
    blocks = read_owner_blocks(spark, args.owner_file)
    owner_store.store_owners(requests, blocks, args.output, args.keywords)


@command(OWNER_OPTIONS)
def refresh_owners(spark: SparkSession, args: Namespace) -> None:
    """Apply a new owner file to the stored owners and record which clients changed owner."""
    owner_store.apply_release(
        read_owner_blocks(spark, args.owner_file), args.output, args.keywords
    )


COMMANDS = (
    backfill,
    load_logs,
    expire_requests,
    merge_summaries,
    merge_list,
    store_owners,
    refresh_owners,
)
