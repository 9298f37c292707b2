"""Track each IP address's requests in the days before it first appeared on the abuse list.

Logs and exports are both streamed and may arrive in any order. Three tables hold partial aggregates:
``traffic`` for all clients by date and path, ``listings`` that changed an address's first listing
date, and ``findings`` for each such date. Findings for superseded dates are filtered out on read.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, count_if, date_diff
from pyspark.sql.streaming import StreamingQuery

from trafficlens.execution import (
    prepare_lookup_table,
    observe_metrics,
    run_concurrently,
)
from trafficlens.functions.addresses import address_join_key
from trafficlens.functions.requests import has_status_class, request_date, request_path
from trafficlens.operators.reputation import ABUSE_SCORE_THRESHOLD, JOIN_KEY
from trafficlens.operators.reputation_review import exported_scores, first_listings
from trafficlens.sinks.store import Change, TableStore
from trafficlens.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start_updates
from trafficlens.streaming.sources import StreamSource

TRAFFIC_TABLE = "traffic"
LISTINGS_TABLE = "listings"
FINDINGS_TABLE = "findings"

LOOKBACK_DAYS = 7


def start_lookback(
    requests: StreamSource,
    exports: StreamSource,
    known_scores: DataFrame,
    folder: str,
    days: int = LOOKBACK_DAYS,
    min_score: float = ABUSE_SCORE_THRESHOLD,
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Incrementally aggregate each listed address's traffic in the ``days`` before its first listing.

    ``known_scores`` holds dated historical scores, which are included in the first batch. New traffic
    is joined with all listings; stored traffic is joined only with those the batch added or changed.
    """

    def filter_to_lookback_window(traffic: DataFrame, listings: DataFrame) -> DataFrame:
        joined = traffic.join(listings, address_join_key(col("ip")) == col(JOIN_KEY))
        return joined.where(date_diff("first_listed", "request_date").between(1, days))

    def process_batch(
        requests_batch: DataFrame, exports_batch: DataFrame, change: Change
    ) -> None:
        scores = exported_scores(exports_batch)
        store = change.store
        incoming = first_listings(
            scores if LISTINGS_TABLE in store else scores.unionByName(known_scores),
            min_score,
        )
        existing = store.read(LISTINGS_TABLE, like=incoming)
        already_listed = (incoming[JOIN_KEY] == existing[JOIN_KEY]) & (
            incoming.first_listed >= existing.first_listed
        )
        changed_listings, observation = observe_metrics(
            incoming.join(existing, already_listed, "left_anti"),
            dates=collect_set("first_listed"),
        )
        new_traffic, changed_listings = run_concurrently(
            store.spark,
            lambda: change.accumulate(
                TRAFFIC_TABLE,
                _aggregate_path_traffic(requests_batch),
                "request_date",
                combine=_merge_daily_traffic,
            ),
            lambda: prepare_lookup_table(
                changed_listings,
                lambda df: change.accumulate(
                    LISTINGS_TABLE, df, combine=_get_earliest_listings
                ),
            ),
        )

        backfill_dates = {
            day - timedelta(offset + 1)
            for day in observation.get["dates"]
            for offset in range(days)
        }
        stored_traffic = store.read(TRAFFIC_TABLE, like=new_traffic).where(
            col("request_date").isin(backfill_dates)
        )
        current_listings = prepare_lookup_table(
            _get_earliest_listings(existing.union(changed_listings))
        )
        new_findings = filter_to_lookback_window(
            stored_traffic, changed_listings
        ).union(filter_to_lookback_window(new_traffic, current_listings))
        change.accumulate(
            FINDINGS_TABLE, _merge_findings(new_findings), combine=_merge_findings
        )

    sources = [requests.select("ip", "datetime", "url", "status"), exports]
    return start_updates(sources, folder, process_batch, trigger)


def read_lookback(spark: SparkSession, folder: str) -> DataFrame:
    """Return request totals per listed address and path for the days before ``first_listed``."""
    store = TableStore(spark, folder)
    findings = _merge_findings(store.read_by_key(FINDINGS_TABLE, "ip", "path"))
    current_listings = _get_earliest_listings(
        store.read_by_key(LISTINGS_TABLE, JOIN_KEY)
    )
    keyed_findings = findings.withColumn(JOIN_KEY, address_join_key(col("ip")))
    return keyed_findings.join(
        current_listings, [JOIN_KEY, "first_listed"], "left_semi"
    ).select(*findings.columns)


def _aggregate_path_traffic(requests: DataFrame) -> DataFrame:
    return requests.groupBy("ip", request_path(), request_date()).agg(
        count("*").alias("hits"),
        count_if(has_status_class(2)).alias("cnt_2xx"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
    )


def _merge_path_traffic(visits: DataFrame, date_column: str) -> DataFrame:
    return visits.groupBy("ip", "path", date_column).agg(
        F.sum("hits").alias("hits"),
        F.sum("cnt_2xx").alias("cnt_2xx"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def _merge_daily_traffic(visits: DataFrame) -> DataFrame:
    return _merge_path_traffic(visits, "request_date")


def _merge_findings(findings: DataFrame) -> DataFrame:
    return _merge_path_traffic(findings, "first_listed")


def _get_earliest_listings(listings: DataFrame) -> DataFrame:
    return listings.groupBy(JOIN_KEY).agg(F.min("first_listed").alias("first_listed"))
