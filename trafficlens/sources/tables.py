"""Schemas and readers for the raw tables in a data folder, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from trafficlens.execution import repartition_small_scan


def _build_string_schema(column_names: str) -> str:
    return ", ".join(f"{name} string" for name in column_names.split())


_SUMMARY_COLUMNS = (
    "ip hits first_seen last_seen cnt_4xx cnt_5xx pct_4xx pct_5xx dur_min rpm"
)
_BLOCK_COLUMNS = "network autonomous_system_number autonomous_system_organization"

SCHEMAS = {
    "access_log": "line_id bigint, log_file string, line_text string",
    "log_files": "file_path string, file_bytes binary",
    "asn_blocks": _build_string_schema(_BLOCK_COLUMNS),
    "asn_blocks_next": _build_string_schema(_BLOCK_COLUMNS),
    "daily_summaries": _build_string_schema(
        f"file_path file_header {_SUMMARY_COLUMNS}"
    ),
    "summary_files": _build_string_schema("file_path file_text"),
    "ip_table": _build_string_schema(f"{_SUMMARY_COLUMNS} note"),
    "reputation": _build_string_schema(
        "ip_address is_public ip_version is_whitelisted abuse_confidence_score country_code "
        "usage_type isp domain_name is_tor total_reports num_distinct_users last_reported_at note"
    ),
    "reputation_updates": _build_string_schema(
        "export_file ip_address abuse_confidence_score total_reports last_reported_at"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the access log, repartitioning small scans so that parsing uses all cores."""
    return repartition_small_scan(read_table(spark, data_dir, "access_log"), "line_id")
