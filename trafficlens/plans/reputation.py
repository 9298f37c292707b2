"""Reputation job that reconciles an abuse list file with a per-IP file."""

import logging
from dataclasses import dataclass
from functools import partial
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from trafficlens.execution import (
    observe_metrics,
    run_concurrently,
    repartition_small_scan,
)
from trafficlens.filesystem import Location, escape_glob
from trafficlens.operators import reputation
from trafficlens.sinks.reports import StagedOutput, draft
from trafficlens.sources.exports import read_as_text

logger = logging.getLogger(__name__)

SUMMARY_TABLE = "summary"
MATCHED_TABLE = "matched"
ONLY_IN_ABUSE_TABLE = "only_in_abuse"
ONLY_IN_ALL_TABLE = "only_in_all"

# Summary metric names for the row counts of the two inputs and the other three output tables.
METRICS = (
    "abuse_rows",
    "all_rows",
    "matched_rows",
    "left_only_rows",
    "right_only_rows",
)


@dataclass(frozen=True)
class ReputationReport:
    """Location of the report's four Parquet tables."""

    folder: Location

    def table(self, name: str) -> DataFrame:
        return self.folder.spark.read.parquet(escape_glob((self.folder / name).path))


def run_reputation_report(
    spark: SparkSession,
    list_path: str,
    table_path: str,
    output_folder: str,
    list_format: str = "csv",
    table_format: str = "csv",
    keep_observed_address: bool = False,
) -> ReputationReport:
    """Write the matched rows, each input's unmatched rows and the row counts to ``<label>_reputation``.

    The label is the list file's stem up to its first underscore, usually the export date. A rerun
    overwrites the report. Fails if either file is missing its IP address column.
    """
    abuse_list = reputation.clean_reputation(
        read_as_text(spark, list_path, list_format)
    )
    clients = reputation.clean_ip_table(read_as_text(spark, table_path, table_format))
    report_name = f"{PurePosixPath(list_path).stem.partition('_')[0]}_reputation"
    with draft(spark, output_folder) as staging:
        inputs = {"listed": abuse_list, "observed": clients}
        (abuse_list, clients), input_counts = _write_and_count_tables(
            staging, "cleaned", inputs
        )
        matched = reputation.sort_matched(
            reputation.matched_rows(abuse_list, repartition_small_scan(clients))
        )
        if not keep_observed_address:
            matched = reputation.drop_observed_address(matched)
        tables = {
            MATCHED_TABLE: matched,
            ONLY_IN_ABUSE_TABLE: reputation.unmatched_rows(abuse_list, clients),
            ONLY_IN_ALL_TABLE: reputation.unmatched_rows(clients, abuse_list),
        }
        _, output_counts = _write_and_count_tables(staging, report_name, tables)
        counts = dict(zip(METRICS, [*input_counts, *output_counts], strict=True))
        staging.write_parquet(
            f"{report_name}/{SUMMARY_TABLE}", _build_metrics_df(spark, counts)
        )
        logger.info("%s: %s", report_name, counts)
        return ReputationReport(staging.publish(report_name))


def _write_and_count_tables(
    staging: StagedOutput, folder: str, tables: dict[str, DataFrame]
) -> tuple[list[DataFrame], list[int]]:
    """Write the tables concurrently; return the written tables and the row counts observed during the write."""
    observed = {
        name: observe_metrics(df, rows=F.count("*")) for name, df in tables.items()
    }
    write_tasks = (
        partial(staging.write_parquet, f"{folder}/{name}", df)
        for name, (df, _) in observed.items()
    )
    written_tables = run_concurrently(staging.folder.spark, *write_tasks)
    return written_tables, [metrics.get["rows"] for _, metrics in observed.values()]


def _build_metrics_df(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """Build a DataFrame with one (``metric``, ``value``) row per count."""
    metric_columns = (
        lit(count).cast("long").alias(metric) for metric, count in counts.items()
    )
    return (
        spark.range(1, numPartitions=1)
        .select(*metric_columns)
        .unpivot([], list(counts), "metric", "value")
    )
