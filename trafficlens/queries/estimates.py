"""Approximate queries based on data sketches."""

from pyspark.sql import DataFrame, SparkSession

from trafficlens.execution import create_scratch_folder
from trafficlens.operators import sketches
from trafficlens.operators.traffic import count_traffic
from trafficlens.queries import inputs
from trafficlens.sinks.reports import publish_table


def approx_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct clients per day, per week and overall from persisted daily sketches."""
    daily_sketches_df = sketches.daily_client_sketches(
        inputs.load_enriched_requests(spark, data_dir)
    )
    published_df = publish_table(
        daily_sketches_df, create_scratch_folder(spark, "sketches"), "daily_clients"
    )
    return sketches.estimate_distinct_ips(published_df)


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response-time percentiles per day and status class."""
    return sketches.estimate_latency_percentiles(inputs.load_requests(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which IPs and paths account for a large share of total traffic."""
    return sketches.estimate_heavy_hitters(inputs.load_requests(spark, data_dir))


def approx_path_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paths per client to distinguish crawlers from single-page floods."""
    return sketches.estimate_path_breadth(inputs.load_requests(spark, data_dir))


def approx_listed_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic for IPs that match a persisted Bloom filter of the abuse list."""
    bloom_filter_df = sketches.build_bloom_filter(inputs.entries(spark, data_dir))
    published_df = publish_table(
        bloom_filter_df, create_scratch_folder(spark, "screen"), "listed_screen"
    )
    matched_df = sketches.apply_bloom_filter(
        inputs.load_requests(spark, data_dir), published_df
    )
    return count_traffic(matched_df, ["ip"]).select(
        "ip", "hits", "first_seen", "last_seen"
    )
