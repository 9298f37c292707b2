"""Store enriched requests partitioned by calendar date, with a quarantine for rejected lines.

Loads are append-only, so late-arriving lines are added to their date partition without rewriting
rows from other logs. The small ``logs`` table tracks the loads of each log, and ``replaced`` tracks
those superseded by a later load.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    replace,
    when,
)

from trafficlens.execution import observe_metrics, run_concurrently
from trafficlens.functions.metrics import long_sum
from trafficlens.functions.requests import request_date
from trafficlens.operators.parsing import REQUEST_COLUMNS, LogFormat
from trafficlens.plans.ingest import enrich_lines
from trafficlens.sinks.store import Change, TableStore

LINES = "lines"
LOGS = "logs"
REPLACED = "replaced"


class IncompleteLoadError(RuntimeError):
    """Raised when stored and quarantined line counts do not sum to the input count. Nothing is committed."""


def load_logs(
    lines: DataFrame,
    owners: DataFrame,
    folder: str,
    log_format: LogFormat = LogFormat(),
) -> None:
    """Load a batch of complete log files in one pass, superseding earlier loads of the same logs.

    ``owners`` is the result of ``build_owner_lookup`` and can be reused across loads. Requests whose
    date appears in their log's name are written without a shuffle. The few remaining rows are
    rebalanced by date first; otherwise each task would write a small file for every date it contains.
    """
    store = TableStore(lines.sparkSession, folder)
    lines, input_metrics = observe_metrics(lines, lines=count("*"))
    day = request_date()
    matches_log_date = col("log_file").contains(replace(day.cast("string"), lit("-")))
    load_columns = {
        "load": lit(store.version + 1),
        "request_date": when(matches_log_date, day),
    }
    enriched = enrich_lines(lines, owners, log_format).withColumns(load_columns)
    with store.change() as txn:
        rows = txn.append(LINES, enriched, "request_date")
        txn.drop(
            LINES,
            [
                name
                for name in txn.new_folders(LINES)
                if parse_partition_date(name) is None
            ],
        )
        remaining_rows = rows.where(isnull("request_date")).withColumn(
            "request_date", day
        )
        _, written_count = run_concurrently(
            store.spark,
            lambda: txn.append(
                LINES, remaining_rows.hint("rebalance", "request_date"), "request_date"
            ),
            lambda: _record_load(rows, txn),
        )
        if written_count != input_metrics.get["lines"]:
            raise IncompleteLoadError(
                f"{input_metrics.get['lines']} lines were read, but {written_count} were written"
            )


def drop_superseded_loads(spark: SparkSession, folder: str) -> None:
    """Compact the table to remove rows from superseded loads, which reads must otherwise filter out."""
    store = TableStore(spark, folder)
    store.compact(LINES, lambda lines: of_current_loads(store, lines))


def of_current_loads(store: TableStore, rows: DataFrame) -> DataFrame:
    """Return the rows whose ``load`` has not been superseded by a reload of the same ``log_file``."""
    if REPLACED not in store or not store.folders(REPLACED):
        return rows
    return rows.join(store.read(REPLACED), ["log_file", "load"], "left_anti").select(
        *rows.columns
    )


def parse_partition_date(folder: str) -> date | None:
    """Parse the request date from a partition path; return None for the quarantine partition."""
    value = folder.rpartition("=")[2]
    return date.fromisoformat(value) if value[0].isdigit() else None


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the stored requests. Filtering on ``request_date`` enables partition pruning."""
    requests = _read_current_lines(TableStore(spark, folder)).where(
        isnotnull("request_date")
    )
    return requests.drop("line_text", "reason", "load")


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected lines with their raw text and ``reason``."""
    rejected = _read_current_lines(TableStore(spark, folder)).where(
        isnull("request_date")
    )
    return rejected.drop(
        *REQUEST_COLUMNS, "asn", "org", "is_domestic", "request_date", "load"
    )


def describe_requests(requests: DataFrame) -> DataFrame:
    """Aggregate request counts, distinct IPs and bytes by date and log file."""
    return requests.groupBy("request_date", "log_file").agg(
        count("*").alias("requests"),
        count_distinct("ip").alias("ips"),
        count_if("is_domestic").alias("domestic_requests"),
        count_if(isnull("asn") & isnull("org")).alias("unowned_requests"),
        long_sum("bytes").alias("bytes"),
    )


def _record_load(rows: DataFrame, txn: Change) -> int:
    """Record this load's logs and the earlier loads it supersedes; return its total line count."""
    log_counts = rows.groupBy("log_file", "load").agg(
        count("datetime").alias("stored"), count("reason").alias("quarantined")
    )
    log_counts, metrics = observe_metrics(
        log_counts, lines=F.sum(col("stored") + col("quarantined"))
    )
    log_counts = txn.accumulate(LOGS, log_counts)
    store = txn.store
    if LOGS in store:
        previous_loads = of_current_loads(store, store.read(LOGS)).select(
            "log_file", "load"
        )
        txn.accumulate(
            REPLACED, previous_loads.join(log_counts, "log_file", "left_semi")
        )
    return metrics.get["lines"] or 0


def _read_current_lines(store: TableStore) -> DataFrame:
    return of_current_loads(store, store.read(LINES))
