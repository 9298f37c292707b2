"""Weekly job that aggregates daily summary CSV files into a per-IP CSV report with behaviour flags."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from trafficlens.filesystem import Location
from trafficlens.functions.filenames import is_hidden
from trafficlens.operators.rollup import RollupRules, finalize_rollup, sort_rollup
from trafficlens.operators.summary_files import DEFAULT_PATTERN, totals_and_refusals
from trafficlens.sinks.reports import draft, get_output_locations, with_report_headers
from trafficlens.sources.exports import read_as_text
from trafficlens.sources.files import find_files
from trafficlens.sources.summaries import read_summary_records

logger = logging.getLogger(__name__)

ROLLUP_TABLE = "weekly_rollup"
REJECTED_TABLE = "refused_files"

_MAX_FILES_IN_ERROR = 20

_ROLLUP_TYPES = {
    "hits_week": "bigint",
    "cnt_4xx_week": "bigint",
    "cnt_5xx_week": "bigint",
    "pct_4xx_week": "double",
    "pct_5xx_week": "double",
    "first_seen_week": "timestamp_ntz",
    "last_seen_week": "timestamp_ntz",
    "days_active": "bigint",
    "dur_min_week": "double",
    "rpm_week": "double",
}


class RejectedFilesError(ValueError):
    """Raised when summary files are missing required columns."""


@dataclass(frozen=True)
class WeeklyReport:
    """Result of the weekly job: the rollup's CSV output folder and the rejected input files."""

    folder: Location
    refused: DataFrame

    def read(self) -> DataFrame:
        """Read the rollup from CSV and restore its column types."""
        raw_df = read_as_text(self.folder.spark, self.folder.path)
        return restore_rollup_types(raw_df.withColumnRenamed("IP", "ip"))


def run_weekly_report(
    spark: SparkSession,
    source: str,
    output_folder: str,
    pattern: str = DEFAULT_PATTERN,
    recursive: bool = False,
    rules: RollupRules = RollupRules(),
    skip_refused: bool = False,
) -> WeeklyReport:
    """Roll up the summaries in a folder or glob into ``<output_folder>/weekly_rollup``.

    All matching files are treated as one week, and the job fails if no file matches. Files missing
    a required column are logged as warnings and fail the job; with ``skip_refused`` they are
    recorded in the ``refused_files`` table instead. A rerun overwrites both outputs. The job's own
    output is excluded from the input, even if it is located under ``source``.
    """
    files = (
        find_files(spark, source, pattern, recursive)
        .outside(
            *get_output_locations(spark, output_folder, ROLLUP_TABLE, REJECTED_TABLE)
        )
        .where(~is_hidden(col("file_path")))
    )
    if files.is_empty():
        raise FileNotFoundError(f"no file in {source} matches {pattern}")

    totals_df, rejected_df = totals_and_refusals(read_summary_records(files), "*")
    rollup_df = finalize_rollup(totals_df, rules=rules)
    with draft(spark, output_folder) as staging:
        rejected_df = staging.write_parquet(
            REJECTED_TABLE, rejected_df.hint("rebalance")
        )
        errors = _log_rejected_files(rejected_df)
        if errors and not skip_refused:
            raise RejectedFilesError(
                f"{rejected_df.count()} files refused: {'; '.join(errors)}"
            )
        staging.write_csv(ROLLUP_TABLE, with_report_headers(sort_rollup(rollup_df)))
        published_rejected_df = staging.publish(REJECTED_TABLE).read_parquet(
            rejected_df.schema
        )
        return WeeklyReport(staging.publish(ROLLUP_TABLE), published_rejected_df)


def restore_rollup_types(df: DataFrame) -> DataFrame:
    """Cast rollup columns back to their original types after a CSV round trip."""
    casts = {name: col(name).cast(dtype) for name, dtype in _ROLLUP_TYPES.items()}
    return df.withColumns({**casts, "flags": coalesce("flags", lit(""))})


def _log_rejected_files(rejected_df: DataFrame) -> list[str]:
    """Log each rejected file's missing columns and return up to ``_MAX_FILES_IN_ERROR`` messages."""
    errors = []
    for path, missing_columns in rejected_df.toLocalIterator():
        logger.warning("%s lacks %s", path, missing_columns)
        if len(errors) < _MAX_FILES_IN_ERROR:
            errors.append(f"{path} lacks {missing_columns}")
    return errors
