"""Pipeline that chains the daily, weekly and reputation jobs to find listed offenders in raw logs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from trafficlens.operators.parsing import LogFormat
from trafficlens.operators.reputation import find_column
from trafficlens.operators.rollup import RollupRules
from trafficlens.plans.daily import run_daily_report, write_daily_summaries
from trafficlens.plans.reputation import (
    MATCHED_TABLE,
    ReputationReport,
    run_reputation_report,
)
from trafficlens.plans.weekly import restore_rollup_types, run_weekly_report


def run_abuse_review(
    spark: SparkSession,
    log_paths: str | Sequence[str],
    list_path: str,
    run_date: date,
    output_folder: str,
    owner_file: str | None = None,
    list_format: str = "csv",
    rules: RollupRules = RollupRules(),
    log_format: LogFormat = LogFormat(),
    log_root: str | None = None,
) -> ReputationReport:
    """Summarize the logs, roll up the run week's summaries, and match them to the reputation list.

    Each job reads the previous job's output files. A rerun overwrites a log's summary, so nothing
    is double-counted. If ``owner_file`` is given, the daily report tables are also written.
    """
    if owner_file:
        daily_summaries = run_daily_report(
            spark,
            log_paths,
            owner_file,
            run_date,
            output_folder,
            log_format=log_format,
            log_root=log_root,
        ).summaries
    else:
        daily_summaries = write_daily_summaries(
            spark, log_paths, run_date, output_folder, log_format, log_root
        )
    weekly_report = run_weekly_report(
        spark, daily_summaries.path, output_folder, recursive=True, rules=rules
    )
    return run_reputation_report(
        spark,
        list_path,
        weekly_report.folder.path,
        output_folder,
        list_format,
        keep_observed_address=True,
    )


def select_listed_offenders(report: ReputationReport) -> DataFrame:
    """Select the reputation list fields and weekly traffic metrics for each matched IP."""
    matched = restore_rollup_types(report.table(MATCHED_TABLE))
    reputation_cols = [
        col(source_col).alias(name)
        for name in ("ip_address", "abuse_confidence_score", "total_reports")
        if (source_col := find_column(matched, name))
    ]
    traffic_cols = (
        "hits_week",
        "pct_4xx_week",
        "pct_5xx_week",
        "days_active",
        "rpm_week",
        "flags",
    )
    return matched.select(col("IP").alias("ip"), *reputation_cols, *traffic_cols)
