"""Store an abuse list with one current record per IP and upsert later exports into it.

Upserts are merge-on-read: each batch appends its latest record per IP, and reads deduplicate across
batches.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, to_json, when

from trafficlens.execution import run_concurrently
from trafficlens.operators.reputation import (
    JOIN_KEY,
    SCORE_COLUMN,
    clean_exports,
    has_join_key,
    optional_numeric_column,
)
from trafficlens.sinks.store import TableStore

CURRENT_TABLE = "current"
QUARANTINE_TABLE = "quarantine"


def initialize_reputation_list(reputation: DataFrame, folder: str) -> None:
    """Store an initial, undated list whose records are treated as older than any export."""
    _upsert_records(
        reputation.withColumn("export_file", lit(None).cast("string")), folder
    )


def merge_exports(updates: DataFrame, folder: str) -> None:
    """Upsert records tagged with their ``export_file`` name. The merge is idempotent and order-independent.

    For each IP, the latest export takes precedence even if its score is null. Ties are broken by
    highest score, then by most reports. Records without an IP or an export date are quarantined.
    """
    _upsert_records(updates.fillna({"export_file": ""}), folder)


def read_reputation_list(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record for each IP."""
    return _get_latest_records(TableStore(spark, folder).read(CURRENT_TABLE))


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct quarantined records as JSON strings, with their export file and ``reason``."""
    return TableStore(spark, folder).read(QUARANTINE_TABLE).distinct()


def _upsert_records(rows: DataFrame, folder: str) -> None:
    export_file = col("export_file")
    cleaned = clean_exports(rows)
    reason = when(~coalesce(has_join_key(), lit(False)), "no_address").when(
        export_file.isNotNull() & isnull("export_date"), "no_export_date"
    )
    rejected_rows = cleaned.where(reason.isNotNull()).select(
        export_file, reason.alias("reason"), to_json(struct("*")).alias("row")
    )
    valid_rows = cleaned.where(reason.isNull()).select(
        JOIN_KEY,
        "export_date",
        optional_numeric_column(cleaned, SCORE_COLUMN),
        optional_numeric_column(cleaned, "total_reports"),
    )

    store = TableStore(rows.sparkSession, folder)
    with store.change() as txn:
        run_concurrently(
            store.spark,
            lambda: txn.accumulate(
                CURRENT_TABLE,
                _get_latest_records(valid_rows),
                combine=_get_latest_records,
            ),
            lambda: txn.accumulate(
                QUARANTINE_TABLE, rejected_rows, combine=DataFrame.distinct
            ),
        )


def _get_latest_records(rows: DataFrame) -> DataFrame:
    latest_record = F.max(struct("export_date", SCORE_COLUMN, "total_reports")).alias(
        "newest"
    )
    return rows.groupBy(JOIN_KEY).agg(latest_record).select(JOIN_KEY, "newest.*")
