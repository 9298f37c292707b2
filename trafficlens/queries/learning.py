"""Machine learning queries over the traffic data."""

from pyspark.sql import DataFrame, SparkSession

from trafficlens.execution import create_scratch_folder
from trafficlens.models.anomalies import rank_anomalies
from trafficlens.models.classifier import classify_clients
from trafficlens.models.clusters import cluster_clients
from trafficlens.models.forecast import backtest_last_week
from trafficlens.models.templates import learn_url_templates
from trafficlens.queries import inputs


def abuse_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each client's abuse probability from its behaviour, using the abuse list as labels."""
    requests_df = inputs.load_requests(spark, data_dir)
    abuse_list_df = inputs.entries(spark, data_dir)
    return classify_clients(
        requests_df, abuse_list_df, create_scratch_folder(spark, "classifier")
    )


def client_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each client to one of at most six behaviour clusters."""
    return cluster_clients(
        inputs.load_requests(spark, data_dir), create_scratch_folder(spark, "clusters")
    )


def client_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank clients by anomaly score to detect outliers that the three behaviour flags miss."""
    return rank_anomalies(inputs.load_requests(spark, data_dir))


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last week's hourly request counts with a forecast trained on earlier weeks."""
    return backtest_last_week(
        inputs.load_requests(spark, data_dir), create_scratch_folder(spark, "forecast")
    )


def url_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and errors per URL template, masking IDs and other variable segments."""
    return learn_url_templates(inputs.load_requests(spark, data_dir))
