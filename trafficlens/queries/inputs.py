"""Loaders for the parsed and cleaned inputs shared by the queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trafficlens.execution import repartition_small_scan
from trafficlens.operators.owners import build_owner_lookup, with_owner
from trafficlens.operators.parsing import parse_requests
from trafficlens.operators.reputation import list_entries
from trafficlens.operators.reputation_review import exported_scores
from trafficlens.operators.rollup import clean_daily_rows, weekly_rollup
from trafficlens.sources.tables import read_access_log, read_table

# Export date of the ``reputation`` table.
LIST_EXPORT_DATE = date(2025, 12, 21)


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the access log and parse it into typed requests."""
    return parse_requests(read_access_log(spark, data_dir))


def blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current release of the ASN blocks table."""
    return read_table(spark, data_dir, "asn_blocks")


def owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the network owner lookup from the current ASN release."""
    return build_owner_lookup(blocks(spark, data_dir))


def load_enriched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load requests enriched with their network owner and ``is_domestic`` flag."""
    return with_owner(load_requests(spark, data_dir), owners(spark, data_dir))


def entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the abuse list with one score per IP join key."""
    return list_entries(read_table(spark, data_dir, "reputation"))


def load_abuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the abuse list updates with one score per IP join key and export date."""
    return exported_scores(read_table(spark, data_dir, "reputation_updates"))


def load_daily_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archived daily summaries as cleaned, typed rows."""
    return clean_daily_rows(
        repartition_small_scan(read_table(spark, data_dir, "daily_summaries"))
    )


def load_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up all archived daily summaries and add behaviour flags."""
    return weekly_rollup(load_daily_summaries(spark, data_dir))
