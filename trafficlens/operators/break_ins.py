"""Break-in detection: a success shortly after repeated auth failures for the same IP and path."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, floor, sequence, when

from trafficlens.execution import prepare_lookup_table
from trafficlens.functions.requests import has_status_class, request_date, request_path
from trafficlens.functions.times import MINUTE, clock_seconds, from_clock_seconds

SLOT_KEY_COLUMNS = ["ip", "path", "slot"]


@dataclass(frozen=True)
class BreakInRule:
    """Flags a success with at least ``min_refusals`` auth failures 1 to ``seconds`` seconds earlier."""

    min_refusals: int = 5
    seconds: int = 10 * MINUTE


def access_attempts(requests: DataFrame) -> DataFrame:
    """Select successful requests and auth failures (401 or 403), marking the latter ``refused``."""
    is_refused = col("status").isin(401, 403)
    return requests.where(is_refused | has_status_class(2)).select(
        "line_id",
        "ip",
        request_path(),
        "datetime",
        is_refused.alias("refused"),
        request_date(),
    )


def find_break_ins(attempts: DataFrame, rule: BreakInRule = BreakInRule()) -> DataFrame:
    """Return suspicious successes with their ``refusals`` count and first failure time.

    Only time slots with enough auth failures are shuffled. ``attempts`` is read several times and
    should be materialized.
    """
    slotted = with_time_slots(attempts, rule)
    candidate_slots = (
        slotted.where("refused")
        .groupBy(*SLOT_KEY_COLUMNS)
        .count()
        .where(col("count") >= rule.min_refusals)
    )
    return find_break_ins_in_slots(
        slotted.join(
            prepare_lookup_table(candidate_slots), SLOT_KEY_COLUMNS, "left_semi"
        ),
        rule,
    )


def with_time_slots(attempts: DataFrame, rule: BreakInRule) -> DataFrame:
    """Bucket attempts into lookback-sized time slots, replicating failures into the next slot."""
    with_seconds = attempts.withColumn("second", clock_seconds(col("datetime")))
    slot = floor(col("second") / rule.seconds)
    return with_seconds.withColumn(
        "slot", explode(sequence(slot, slot + col("refused").cast("int")))
    )


def find_break_ins_in_slots(
    attempts: DataFrame, rule: BreakInRule, keep: Sequence[str] = ()
) -> DataFrame:
    """Find break-ins in the output of :func:`with_time_slots`, passing through the ``keep`` columns.

    The window runs over per-second aggregates to avoid joining successes to individual failures.
    """
    is_refused = col("refused")
    second = col("second")
    lookback_window = (
        Window.partitionBy(*SLOT_KEY_COLUMNS)
        .orderBy(second)
        .rangeBetween(-rule.seconds, -1)
    )
    suspicious_seconds = (
        attempts.groupBy(*SLOT_KEY_COLUMNS, second)
        .agg(
            count_if(is_refused).alias("count"),
            F.min(when(is_refused, second)).alias("first"),
        )
        .select(
            *SLOT_KEY_COLUMNS,
            second,
            F.sum("count").over(lookback_window).alias("refusals"),
            from_clock_seconds(F.min("first").over(lookback_window)).alias(
                "first_refusal"
            ),
        )
        .where(col("refusals") >= rule.min_refusals)
    )
    break_ins = attempts.where(~is_refused).join(
        suspicious_seconds, [*SLOT_KEY_COLUMNS, "second"]
    )
    return break_ins.select(
        "line_id", "ip", "path", "datetime", "refusals", "first_refusal", *keep
    )
