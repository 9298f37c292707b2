"""Append-only rate alerts and lookup queue, populated from a stream of parsed requests.

Stored state is first filtered to the IP addresses in the batch, so it is scanned but not shuffled,
unless the batch itself is too large to broadcast.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, count, min_by
from pyspark.sql.streaming import StreamingQuery

from trafficlens.execution import (
    prepare_lookup_table,
    materialize_with_metrics,
    observe_metrics,
    run_concurrently,
)
from trafficlens.functions.addresses import is_ipv4
from trafficlens.functions.requests import request_date
from trafficlens.operators.owners import exclude_domestic, with_owner
from trafficlens.operators.reputation import JOIN_KEY
from trafficlens.operators.rhythm import FLOOD_RATE
from trafficlens.operators.traffic import per_minute_hits
from trafficlens.sinks.store import Change, TableStore
from trafficlens.streaming.counters import MINUTES_TABLE, add_minutes
from trafficlens.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start_updates
from trafficlens.streaming.sources import StreamSource

ALERTS = "alerts"
QUEUE = "queue"

# Target number of addresses per task when joining a batch against the abuse list and the queue.
ADDRESSES_PER_TASK = 250_000


def start_rate_alerts(
    requests: StreamSource,
    owners: DataFrame,
    folder: str,
    flood_rate: int = FLOOD_RATE,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Alert once per date on each foreign IP address that reaches ``flood_rate`` in a clock minute.

    Per-minute counts accumulate across batches, and an alert is committed with the batch that
    reaches the threshold.
    """

    def process_batch(batch: DataFrame, change: Change) -> None:
        counts = _filter_foreign_clients(
            per_minute_hits(batch, [request_date()]), owners
        )
        counts, observation = observe_metrics(counts, dates=collect_set("request_date"))
        new_counts = prepare_lookup_table(counts)
        alert_keys = ["request_date", "ip"]
        minute_counts = new_counts.drop("asn", "org")
        in_batch_dates = col("request_date").isin(list(observation.get["dates"]))

        stored_counts = change.store.read(MINUTES_TABLE, like=minute_counts).where(
            in_batch_dates
        )
        floods = (
            stored_counts.join(minute_counts, ["ip", "minute"], "left_semi")
            .unionByName(new_counts, allowMissingColumns=True)
            .groupBy(*alert_keys, "minute")
            .agg(
                F.sum("hits_per_min").alias("hits"),
                F.max("asn").alias("asn"),
                F.max("org").alias("org"),
            )
            .where(col("hits") >= flood_rate)
        )
        candidate_alerts = floods.select(*alert_keys, "asn", "org").distinct()
        stored_alerts = change.store.read(ALERTS, like=candidate_alerts).where(
            in_batch_dates
        )
        run_concurrently(
            batch.sparkSession,
            lambda: change.accumulate(
                MINUTES_TABLE, minute_counts, "request_date", combine=add_minutes
            ),
            lambda: change.accumulate(
                ALERTS, candidate_alerts.join(stored_alerts, alert_keys, "left_anti")
            ),
        )

    return start_updates(
        [requests.select("ip", "datetime")], folder, process_batch, trigger
    )


def read_rate_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read all alerts raised so far. Alerts are never retracted."""
    return TableStore(spark, folder).read(ALERTS)


def start_lookup_queue(
    requests: StreamSource,
    owners: DataFrame,
    entries: DataFrame,
    folder: str,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Queue each foreign IPv4 address that is not on the abuse list once, with its first request.

    For lines without a ``line_id``, the earliest request in the batch counts as the first.

    The abuse list and the queue can be arbitrarily large, so no task loads either in full. A small
    batch is broadcast to the tasks that scan them; for a large batch, all three are shuffled by IP.
    """
    listed_ips, list_metrics = materialize_with_metrics(
        entries.select(col(JOIN_KEY).alias("ip")), rows=count("*")
    )

    def process_batch(batch: DataFrame, change: Change) -> None:
        first_seen = coalesce(min_by("datetime", "line_id"), F.min("datetime")).alias(
            "datetime"
        )
        first_requests = (
            batch.groupBy("ip")
            .agg(F.min("line_id").alias("line_id"), first_seen)
            .where(is_ipv4(col("ip")))
        )
        foreign_clients, observation = observe_metrics(
            _filter_foreign_clients(first_requests, owners), rows=count("*")
        )
        clients = prepare_lookup_table(foreign_clients)
        known_ips = listed_ips.union(
            change.store.read(QUEUE, like=clients).select("ip")
        )
        if observation.get["rows"] <= ADDRESSES_PER_TASK:
            known_ips = known_ips.join(clients, "ip", "left_semi")
        else:
            address_count = (
                observation.get["rows"]
                + list_metrics["rows"]
                + change.store.row_count(QUEUE)
            )
            known_ips = known_ips.repartition(
                math.ceil(address_count / ADDRESSES_PER_TASK), "ip"
            ).hint("merge")
        change.accumulate(QUEUE, clients.join(known_ips, "ip", "left_anti"))

    return start_updates(
        [requests.select("ip", "line_id", "datetime")], folder, process_batch, trigger
    )


def read_lookup_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Read all queued IP addresses. The consumer is responsible for performing the lookups."""
    return TableStore(spark, folder).read(QUEUE)


def _filter_foreign_clients(clients: DataFrame, owners: DataFrame) -> DataFrame:
    return exclude_domestic(with_owner(clients, owners)).drop("is_domestic")
