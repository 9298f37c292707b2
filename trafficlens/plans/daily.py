"""Daily job that builds five report tables and a per-IP summary for each raw log file.

Output layout::

    reports/week=<week>/run=<n>/requests/table=<request table>/log_file=<log>/part-*.parquet
    reports/week=<week>/run=<n>/<top table>/log_file=<log>/part-*.parquet
    reports/week=<week>/run=<n>/counts/part-*.parquet
    reports/week=<week>/run=<n>/_SUCCESS
    summaries/week=<week>/log_file=<log>/part-*.csv

The week is derived from the run date. Each run adds a report and never modifies an earlier one. A
report is written directly to its final location and is complete once its ``_SUCCESS`` marker exists.
A log's summary is overwritten so that the weekly job counts each log once; logs are identified by
the name that ``sources.naming`` assigns.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import date
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, isnull, lit, when
from pyspark.sql.types import StructType

from trafficlens.execution import observe_metrics, run_concurrently
from trafficlens.filesystem import Location, ManagedFolder, escape_glob
from trafficlens.operators import traffic
from trafficlens.operators.owners import (
    DOMESTIC_KEYWORDS,
    build_owner_lookup,
    with_owner,
)
from trafficlens.operators.parsing import (
    LogFormat,
    classify_lines,
    parse_requests,
    parse_stats,
)
from trafficlens.sinks.reports import (
    REPORT_HEADERS,
    StagedOutput,
    draft,
    get_output_locations,
    with_report_headers,
    restore_column_names,
    write_parquet,
)
from trafficlens.sources.exports import read_owner_blocks
from trafficlens.sources.files import FileSet
from trafficlens.sources.logs import find_logs, log_name, read_logs
from trafficlens.sources.naming import Naming

logger = logging.getLogger(__name__)

ALL_REQUESTS = "Before_Filter"
FOREIGN_REQUESTS = "After_Filter"
DOMESTIC_REQUESTS = "Only_Domestic"
TOP_SUMMARY = "ip_summary_top30"
TOP_MINUTES = "PerMin_Top50"
COUNTS = "counts"

REQUEST_TABLES = (ALL_REQUESTS, FOREIGN_REQUESTS, DOMESTIC_REQUESTS)


class NothingParsedError(ValueError):
    """Raised when no line in any log matches the pattern, usually because the log format is wrong."""


@dataclass(frozen=True)
class DailyReport:
    """Output locations and table schemas for one run of the daily job."""

    week: str
    folder: Location
    summaries: Location
    schemas: dict[str, StructType]

    def table(self, name: str) -> DataFrame:
        """Read the named report table across all log files."""
        location = self.folder / (
            f"requests/table={name}" if name in REQUEST_TABLES else name
        )
        paths = [escape_glob(location.path)] if location.exists() else []
        return self.folder.spark.read.schema(self.schemas[name]).parquet(*paths)


def run_daily_report(
    spark: SparkSession,
    log_paths: str | Sequence[str],
    owner_file: str,
    run_date: date,
    output_folder: str,
    keywords: Sequence[str] = DOMESTIC_KEYWORDS,
    log_format: LogFormat = LogFormat(),
    log_root: str | None = None,
) -> DailyReport:
    """Build the report in a single pass over the logs, grouping by log file regardless of timestamps.

    Fails without publishing if the owner file is missing or no line parses. An individual log with
    no requests appears only in the ``counts`` table. Summaries include domestic traffic.
    """
    owners, files = run_concurrently(
        spark,
        lambda: build_owner_lookup(read_owner_blocks(spark, owner_file), keywords),
        lambda: _find_input_logs(spark, log_paths, output_folder),
    )
    naming = Naming.for_output(files.base, output_folder, log_root)
    week = week_label(run_date)
    lines = with_owner(classify_lines(read_logs(files, naming), log_format), owners)
    with draft(spark, output_folder) as staging, _create_report_run(
        staging.output, week
    ) as run_folder:
        routed_lines = write_parquet(
            run_folder / "requests", _route_to_tables(lines), "table", "log_file"
        )
        stored_requests = routed_lines.where(col("table") == ALL_REQUESTS).drop("table")
        requests = restore_column_names(stored_requests)
        ip_stats = staging.write_parquet("clients", _summarize_per_table(routed_lines))
        counts = _write_counts(
            run_folder, ip_stats, files.listing.select(log_name(naming))
        )
        summary = ip_stats.where(col("table").isin(*REQUEST_TABLES)).drop("table")
        top_summary, top_minutes, _ = run_concurrently(
            spark,
            lambda: _write_top_summary(run_folder, summary),
            lambda: _write_top_minutes(run_folder, summary, requests),
            lambda: _write_summaries(staging, summary),
        )
        tables = {COUNTS: counts, TOP_SUMMARY: top_summary, TOP_MINUTES: top_minutes}
        tables.update(dict.fromkeys(REQUEST_TABLES, stored_requests))
        schemas = {name: df.schema for name, df in tables.items()}
        return DailyReport(
            week, run_folder, _publish_summaries(staging, week, naming), schemas
        )


def write_daily_summaries(
    spark: SparkSession,
    log_paths: str | Sequence[str],
    run_date: date,
    output_folder: str,
    log_format: LogFormat = LogFormat(),
    log_root: str | None = None,
) -> Location:
    """Write only the summaries, which need no owner file, and return the week's summary folder."""
    files = _find_input_logs(spark, log_paths, output_folder)
    naming = Naming.for_output(files.base, output_folder, log_root)
    requests = parse_requests(read_logs(files, naming), log_format)
    with draft(spark, output_folder) as staging:
        # The sort samples the aggregation's shuffle files, so the logs are still parsed only once.
        _write_summaries(staging, traffic.ip_summary(requests, ["log_file"]))
        if not (staging.folder / "summaries").folders():
            raise NothingParsedError(f"no request in {log_paths}; check the log format")
        return _publish_summaries(staging, week_label(run_date), naming)


def week_label(day: date) -> str:
    """Return the ISO week-year and week number, such as ``2026W03``."""
    return day.strftime("%GW%V")


def _find_input_logs(
    spark: SparkSession, paths: str | Sequence[str], output_folder: str
) -> FileSet:
    return find_logs(spark, paths).outside(
        *get_output_locations(spark, output_folder, "reports", "summaries")
    )


@contextmanager
def _create_report_run(output: Location, week: str) -> Iterator[Location]:
    """Yield the week's next unused run folder; add ``_SUCCESS`` on success or delete the folder on failure."""
    candidates = (
        output / f"reports/week={week}/run={run_number}" for run_number in count(1)
    )
    run_folder = ManagedFolder(
        next(folder for folder in candidates if not folder.exists())
    )
    try:
        yield run_folder
    except Exception:
        run_folder.remove()
        raise
    (run_folder / "_SUCCESS").create_text("")


def _route_to_tables(lines: DataFrame) -> DataFrame:
    """Route each request to its two target tables so that one partitioned write populates all three.

    Rejected lines go to a table named after their rejection reason, which is used only for counts.
    """
    origin_table = when(col("is_domestic"), DOMESTIC_REQUESTS).otherwise(
        FOREIGN_REQUESTS
    )
    target_tables = when(isnull("reason"), array(lit(ALL_REQUESTS), origin_table))
    table = explode(coalesce(target_tables, array("reason"))).alias("table")
    return with_report_headers(lines.select(*REPORT_HEADERS, table, "log_file"))


def _summarize_per_table(routed_lines: DataFrame) -> DataFrame:
    """Aggregate by log, table and IP for the summaries and line counts, counting each line once.

    An IP is either foreign or domestic, so all of its requests in a log aggregate to one row.
    """
    lines = restore_column_names(routed_lines.where(col("table") != ALL_REQUESTS))
    return traffic.ip_summary(lines, ["log_file", "table"])


def _count_per_log(ip_stats: DataFrame, logs: DataFrame) -> DataFrame:
    table = col("table")
    hit_counts = ip_stats.select("log_file", table, "hits")
    zero_counts = logs.select("log_file", lit(None), lit(0))
    outcomes = hit_counts.union(zero_counts).withColumns(
        {"reason": when(~table.isin(*REQUEST_TABLES), table), "lines": col("hits")}
    )

    def count_rows_in(*tables: str) -> Column:
        return F.sum(when(table.isin(*tables), col("lines")).otherwise(0))

    return parse_stats(
        outcomes,
        ["log_file"],
        count_rows_in(FOREIGN_REQUESTS, DOMESTIC_REQUESTS).alias("before_rows"),
        count_rows_in(FOREIGN_REQUESTS).alias("after_rows"),
        count_rows_in(DOMESTIC_REQUESTS).alias("domestic_rows"),
    )


def _write_counts(
    run_folder: Location, ip_stats: DataFrame, logs: DataFrame
) -> DataFrame:
    counts = _count_per_log(ip_stats, logs)
    sum_exprs = {name: F.sum(name) for name in counts.columns if name != "log_file"}
    counts, metrics = observe_metrics(counts, **sum_exprs)
    written_counts = write_parquet(run_folder / COUNTS, counts)
    if not metrics.get["parsed"]:
        raise NothingParsedError(
            f"none of {metrics.get['total']} lines parsed; check the log format"
        )
    logger.info("lines and requests of all logs: %s", metrics.get)
    return written_counts


def _write_top_summary(run_folder: Location, summary: DataFrame) -> DataFrame:
    top_ips = traffic.top_ips(summary, traffic.TOP_SUMMARY_IPS, ["log_file"])
    sorted_ips = top_ips.sortWithinPartitions("log_file", "position").drop("position")
    return write_parquet(
        run_folder / TOP_SUMMARY, with_report_headers(sorted_ips), "log_file"
    )


def _write_top_minutes(
    run_folder: Location, summary: DataFrame, requests: DataFrame
) -> DataFrame:
    top_ip_requests = traffic.keep_top_ips(requests, summary, by=["log_file"])
    minute_hits = traffic.per_minute_hits(top_ip_requests, ["log_file"]).orderBy(
        "log_file", "ip", "minute"
    )
    return write_parquet(
        run_folder / TOP_MINUTES, with_report_headers(minute_hits), "log_file"
    )


def _write_summaries(staging: StagedOutput, summary: DataFrame) -> None:
    sorted_summary = summary.orderBy("log_file", *traffic.summary_sort_order())
    staging.write_csv("summaries", with_report_headers(sorted_summary), "log_file")


def _publish_summaries(staging: StagedOutput, week: str, naming: Naming) -> Location:
    naming.remember()
    return staging.publish_parts("summaries", f"summaries/week={week}")
