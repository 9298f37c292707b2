"""Commands that publish a report."""

import inspect
from argparse import Namespace

from pyspark.sql import SparkSession

from trafficlens.cli import options
from trafficlens.cli.options import (
    ABUSE_LIST_OPTIONS,
    LOG_FORMAT_OPTIONS,
    LOG_OPTIONS,
    OWNER_OPTIONS,
    ROOT_OPTIONS,
    ROLLUP_OPTIONS,
    RUN_DATE_OPTIONS,
    command,
)
from trafficlens.filesystem import Location
from trafficlens.operators.parsing import parse_requests
from trafficlens.plans.abuse_review import run_abuse_review
from trafficlens.plans.blocklist import export_blocklist
from trafficlens.plans.daily import run_daily_report
from trafficlens.plans.evidence import export_evidence
from trafficlens.plans.masking import export_masked_logs
from trafficlens.plans.reputation import run_reputation_report
from trafficlens.plans.weekly import run_weekly_report
from trafficlens.queries.catalog import all_queries
from trafficlens.sinks.reports import publish_table
from trafficlens.sources.exports import FORMATS
from trafficlens.sources.logs import find_logs, log_name, read_numbered_lines


@command(LOG_OPTIONS, OWNER_OPTIONS, RUN_DATE_OPTIONS, LOG_FORMAT_OPTIONS, ROOT_OPTIONS)
def daily(spark: SparkSession, args: Namespace) -> Location:
    """Build five report tables and a per-log summary from raw logs and the owner file."""
    job_args = args.logs, args.owner_file, args.run_date, args.output, args.keywords
    return run_daily_report(
        spark, *job_args, options.build_log_format(args), args.root
    ).folder


@command(
    options.SUMMARY_OPTIONS,
    {"--recursive": dict(action="store_true", help="search subfolders too")},
    {"--go-on": dict(action="store_true", help="leave out files that lack columns")},
    ROLLUP_OPTIONS,
)
def weekly(spark: SparkSession, args: Namespace) -> Location:
    """Aggregate a folder or glob of daily summaries into one row per IP address, with flags."""
    job_args = args.source, args.output, args.pattern, args.recursive
    return run_weekly_report(
        spark, *job_args, options.build_rollup_rules(args), skip_refused=args.go_on
    ).folder


@command(
    {"table": dict(help="per-address file or folder with an IP column")},
    {"--table-format": dict(choices=FORMATS, default="csv")},
    ABUSE_LIST_OPTIONS,
)
def reputation(spark: SparkSession, args: Namespace) -> Location:
    """Reconcile an abuse list with a per-address table."""
    job_args = (
        args.abuse_list,
        args.table,
        args.output,
        args.list_format,
        args.table_format,
    )
    return run_reputation_report(spark, *job_args).folder


@command(
    LOG_OPTIONS,
    ABUSE_LIST_OPTIONS,
    RUN_DATE_OPTIONS,
    {
        "--owner-file": dict(
            help="also write the daily report tables, with these owners"
        )
    },
    ROLLUP_OPTIONS,
    LOG_FORMAT_OPTIONS,
    ROOT_OPTIONS,
)
def review(spark: SparkSession, args: Namespace) -> Location:
    """Run the daily, weekly and reputation jobs as one pipeline."""
    job_args = (
        args.logs,
        args.abuse_list,
        args.run_date,
        args.output,
        args.owner_file,
        args.list_format,
    )
    return run_abuse_review(
        spark,
        *job_args,
        options.build_rollup_rules(args),
        options.build_log_format(args),
        args.root,
    ).folder


@command(
    LOG_OPTIONS, OWNER_OPTIONS, ABUSE_LIST_OPTIONS, ROLLUP_OPTIONS, LOG_FORMAT_OPTIONS
)
def blocklist(spark: SparkSession, args: Namespace) -> None:
    """Export flagged foreign addresses that are not whitelisted as CIDR blocks for a firewall."""
    requests = parse_requests(
        options.lines(spark, args), options.build_log_format(args)
    )
    owners = options.owners(spark, args)
    abuse_list = options.abuse_list(spark, args)
    export_blocklist(
        requests, owners, abuse_list, args.output, options.build_rollup_rules(args)
    )


@command(LOG_OPTIONS, OWNER_OPTIONS, ROLLUP_OPTIONS, LOG_FORMAT_OPTIONS)
def evidence(spark: SparkSession, args: Namespace) -> None:
    """Export each foreign network's flagged addresses with log lines supporting an abuse complaint."""
    numbered_lines = read_numbered_lines(find_logs(spark, args.logs)).withColumnRenamed(
        "line_no", "line_id"
    )
    lines = numbered_lines.select("line_id", log_name(), "line_text")
    owners = options.owners(spark, args)
    export_evidence(
        lines,
        owners,
        args.output,
        options.build_rollup_rules(args),
        options.build_log_format(args),
    )


@command(LOG_OPTIONS, LOG_FORMAT_OPTIONS)
def mask(spark: SparkSession, args: Namespace) -> Location:
    """Copy the logs for sharing, with client addresses masked and query strings removed."""
    return export_masked_logs(
        spark, args.logs, args.output, options.build_log_format(args)
    ).logs


@command(
    {"name": dict(choices=all_queries(), metavar="name", help="one of those below")},
    {"data_dir": dict(help="folder with the tables as <name>.parquet")},
    epilog="\n".join(
        f"{name}\n    {inspect.getdoc(query_fn)}"
        for name, query_fn in all_queries().items()
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query against a folder of Parquet tables."""
    publish_table(
        all_queries()[args.name](spark, args.data_dir), args.output, args.name
    )


COMMANDS = (daily, weekly, reputation, review, blocklist, evidence, mask, query)
