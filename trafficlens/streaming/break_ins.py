"""Detect likely break-ins in a stream of parsed requests."""

import math
from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from trafficlens.execution import prepare_lookup_table, observe_metrics
from trafficlens.functions.times import DAY
from trafficlens.operators.break_ins import (
    SLOT_KEY_COLUMNS,
    BreakInRule,
    access_attempts,
    find_break_ins_in_slots,
    with_time_slots,
)
from trafficlens.sinks.store import Change, TableStore
from trafficlens.streaming.runner import AVAILABLE_NOW_TRIGGER, Trigger, start_updates
from trafficlens.streaming.sources import StreamSource

ATTEMPTS_TABLE = "attempts"
FINDINGS_TABLE = "findings"


def start_break_in_watch(
    requests: StreamSource,
    folder: str,
    rule: BreakInRule = BreakInRule(),
    trigger: Trigger = AVAILABLE_NOW_TRIGGER,
) -> StreamingQuery:
    """Incrementally detect successful requests that follow repeated refusals.

    A late refusal counts even if it arrives after the success, so both are stored, partitioned by
    date and outcome. Candidate time slots for each client and path are derived from refusals alone.
    New successes are checked in all candidate slots; stored successes are rechecked only in slots
    where the batch added a refusal.
    """
    is_refused = col("refused")
    margin_days = math.ceil(rule.seconds / DAY)

    def build_date_filter(dates: Iterable[date]) -> Column:
        nearby_dates = {
            day + timedelta(offset)
            for day in dates
            for offset in range(-margin_days, margin_days + 1)
        }
        return col("request_date").isin(nearby_dates)

    def process_batch(batch: DataFrame, change: Change) -> None:
        # Raw log lines have no ID, so generate a surrogate key to deduplicate updated findings.
        attempt_id = array(lit(change.store.version), monotonically_increasing_id())
        batch, batch_observation = observe_metrics(
            batch.withColumn("attempt", attempt_id), dates=collect_set("request_date")
        )
        written_attempts = change.accumulate(
            ATTEMPTS_TABLE, batch, "request_date", "refused"
        )
        new_attempts = with_time_slots(written_attempts, rule).withColumn(
            "is_new", lit(True)
        )
        stored_attempts = with_time_slots(
            change.store.read(ATTEMPTS_TABLE, like=written_attempts), rule
        )
        stored_attempts = stored_attempts.withColumn("is_new", lit(False))

        refusals = (
            stored_attempts.where(build_date_filter(batch_observation.get["dates"]))
            .union(new_attempts)
            .where(is_refused)
        )
        new_refusal_date = F.max(when(col("is_new"), col("request_date"))).alias(
            "renewed_on"
        )
        slots = refusals.groupBy(*SLOT_KEY_COLUMNS).agg(
            count("*").alias("count"), new_refusal_date
        )
        slots = slots.where(col("count") >= rule.min_refusals)
        slots, slot_observation = observe_metrics(
            slots, dates=collect_set("renewed_on")
        )
        candidate_slots = prepare_lookup_table(slots)

        stored_successes = stored_attempts.where(
            ~is_refused & build_date_filter(slot_observation.get["dates"])
        )
        attempts = (
            refusals.union(new_attempts.where(~is_refused))
            .union(stored_successes)
            .join(candidate_slots, SLOT_KEY_COLUMNS)
        )
        affected = attempts.where(is_refused | col("is_new") | isnotnull("renewed_on"))
        change.accumulate(
            FINDINGS_TABLE,
            find_break_ins_in_slots(affected, rule, keep=["attempt"]),
            combine=_get_latest_findings,
        )

    return start_updates(
        [requests.transform(access_attempts)], folder, process_batch, trigger
    )


def read_break_ins(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest version of each stored finding."""
    return _get_latest_findings(
        TableStore(spark, folder).read_by_key(FINDINGS_TABLE, "attempt")
    ).drop("attempt")


def _get_latest_findings(findings: DataFrame) -> DataFrame:
    """Return the latest finding per success. Refusal counts only grow, so findings are never retracted."""
    return findings.groupBy("attempt", "line_id", "ip", "path", "datetime").agg(
        F.max("refusals").alias("refusals"),
        F.min("first_refusal").alias("first_refusal"),
    )
