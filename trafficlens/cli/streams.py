"""Streaming commands that watch a folder. Each needs its own output folder and resumes from it."""

from argparse import Namespace
from collections.abc import Callable
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from trafficlens.cli import options
from trafficlens.cli.options import (
    ABUSE_LIST_OPTIONS,
    LOG_FORMAT_OPTIONS,
    OWNER_OPTIONS,
    SUMMARY_OPTIONS,
    command,
)
from trafficlens.operators.parsing import parse_requests
from trafficlens.operators.reputation import list_entries
from trafficlens.operators.reputation_review import scores_from_entries
from trafficlens.sources.tables import SCHEMAS
from trafficlens.streaming import (
    alerts,
    break_ins,
    counters,
    enrichment,
    lookback,
    sessions,
    weekly,
)
from trafficlens.streaming.runner import AVAILABLE_NOW_TRIGGER
from trafficlens.streaming.sources import StreamSource, stream_log_files, stream_table

_TRIGGER_OPTIONS = {
    "--every": dict(
        help="keep running, such as every '5 minutes'; else stop when caught up"
    ),
    "--batch-bytes": dict(
        type=int, default=100 * 10**9, help="most input in one batch (default: 100 GB)"
    ),
}
_LOG_STREAM_OPTIONS = {
    "folder": dict(help="folder in which complete log files land"),
    **_TRIGGER_OPTIONS,
    **LOG_FORMAT_OPTIONS,
}


@command(_LOG_STREAM_OPTIONS, OWNER_OPTIONS)
def watch_requests(spark: SparkSession, args: Namespace) -> None:
    """Store incoming log lines as foreign or domestic requests, or quarantine them."""
    lines = _read_line_stream(spark, args)
    owners = options.owners(spark, args)
    _run_streaming_query(
        args,
        enrichment.start_enrichment,
        lines,
        owners,
        log_format=options.build_log_format(args),
    )


@command(_LOG_STREAM_OPTIONS)
def watch_minutes(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update request counts per address and minute."""
    _run_streaming_query(
        args, counters.start_per_minute_hits, _read_request_stream(spark, args)
    )


@command(_LOG_STREAM_OPTIONS)
def watch_days(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the summary per date and address."""
    _run_streaming_query(
        args, counters.start_daily_summary, _read_request_stream(spark, args)
    )


@command(_LOG_STREAM_OPTIONS)
def watch_sessions(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update each client's sessions."""
    _run_streaming_query(
        args, sessions.start_sessions, _read_request_stream(spark, args)
    )


@command(_LOG_STREAM_OPTIONS)
def watch_break_ins(spark: SparkSession, args: Namespace) -> None:
    """Detect successful requests that follow repeated denials for the same client and path."""
    _run_streaming_query(
        args, break_ins.start_break_in_watch, _read_request_stream(spark, args)
    )


@command(_LOG_STREAM_OPTIONS, OWNER_OPTIONS)
def watch_rates(spark: SparkSession, args: Namespace) -> None:
    """Alert once a day on each foreign address that reaches 60 requests in a minute."""
    _run_streaming_query(
        args,
        alerts.start_rate_alerts,
        _read_request_stream(spark, args),
        options.owners(spark, args),
    )


@command(_LOG_STREAM_OPTIONS, ABUSE_LIST_OPTIONS)
def watch_listed(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update hourly traffic for addresses with an abuse score of 50 or more."""
    entries = list_entries(options.abuse_list(spark, args))
    _run_streaming_query(
        args, counters.start_listed_traffic, _read_request_stream(spark, args), entries
    )


@command(_LOG_STREAM_OPTIONS, OWNER_OPTIONS, ABUSE_LIST_OPTIONS)
def watch_unlisted(spark: SparkSession, args: Namespace) -> None:
    """Queue a single lookup for each foreign address that is not on the abuse list."""
    owners = options.owners(spark, args)
    entries = list_entries(options.abuse_list(spark, args))
    _run_streaming_query(
        args,
        alerts.start_lookup_queue,
        _read_request_stream(spark, args),
        owners,
        entries,
    )


@command(
    _LOG_STREAM_OPTIONS,
    ABUSE_LIST_OPTIONS,
    {
        "--list-date": dict(
            type=date.fromisoformat,
            required=True,
            help="when the abuse list was exported",
        )
    },
    {
        "--exports": dict(
            required=True, help="folder in which later exports land as Parquet"
        )
    },
)
def watch_listings(spark: SparkSession, args: Namespace) -> None:
    """Show what each address requested in the week before an export first listed it."""
    schema = SCHEMAS["reputation_updates"]
    exports = stream_table(
        spark, args.exports, schema, maxBytesPerTrigger=args.batch_bytes
    )
    initial_scores = scores_from_entries(
        list_entries(options.abuse_list(spark, args)), args.list_date
    )
    _run_streaming_query(
        args,
        lookback.start_lookback,
        _read_request_stream(spark, args),
        exports,
        initial_scores,
    )


@command(SUMMARY_OPTIONS, _TRIGGER_OPTIONS)
def watch_summaries(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the rollup and its flags as daily summary files arrive."""
    source_options = {"pattern": args.pattern, "maxBytesPerTrigger": args.batch_bytes}
    _run_streaming_query(
        args, weekly.start_weekly_flags, spark, args.source, **source_options
    )


def _read_line_stream(spark: SparkSession, args: Namespace) -> StreamSource:
    return stream_log_files(spark, args.folder, maxBytesPerTrigger=args.batch_bytes)


def _read_request_stream(spark: SparkSession, args: Namespace) -> StreamSource:
    return _read_line_stream(spark, args).transform(
        parse_requests, options.build_log_format(args)
    )


def _run_streaming_query(
    args: Namespace, start_query: Callable[..., StreamingQuery], *inputs, **kwargs
) -> None:
    trigger = {"processingTime": args.every} if args.every else AVAILABLE_NOW_TRIGGER
    start_query(*inputs, args.output, trigger=trigger, **kwargs).awaitTermination()


COMMANDS = (
    watch_requests,
    watch_minutes,
    watch_days,
    watch_sessions,
    watch_break_ins,
    watch_rates,
    watch_listed,
    watch_unlisted,
    watch_listings,
    watch_summaries,
)
