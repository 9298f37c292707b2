"""Track abuse scores over time and find listed clients that a string join misses.

Windows run over one row per address and date, so partition size is bounded by the number of dates.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    isnotnull,
    lag,
    lead,
    lit,
    struct,
    when,
)

from trafficlens.execution import evaluate_once
from trafficlens.functions.addresses import address_join_key, ipv6_digits, to_hex_groups
from trafficlens.functions.requests import request_date
from trafficlens.operators.reputation import (
    ABUSE_SCORE_THRESHOLD,
    JOIN_KEY,
    SCORE_COLUMN,
    clean_exports,
    clean_ip_table,
    has_join_key,
    optional_numeric_column,
)
from trafficlens.operators.traffic import count_hits


def exported_scores(updates: DataFrame) -> DataFrame:
    """Return the maximum numeric score, or null, per key and export date. Undated rows are dropped."""
    cleaned = clean_exports(updates).where(has_join_key())
    return (
        evaluate_once(cleaned, "export_date", col("export_date"))
        .where(isnotnull("export_date"))
        .groupBy(JOIN_KEY, "export_date")
        .agg(F.max(optional_numeric_column(cleaned, SCORE_COLUMN)).alias(SCORE_COLUMN))
    )


def scores_from_entries(abuse_entries: DataFrame, exported_on: date) -> DataFrame:
    """Convert ``list_entries`` output for one export date to the :func:`exported_scores` schema."""
    return abuse_entries.select(
        JOIN_KEY,
        lit(exported_on).alias("export_date"),
        col("list_score").alias(SCORE_COLUMN),
    )


def first_listings(
    scores: DataFrame, min_score: float = ABUSE_SCORE_THRESHOLD
) -> DataFrame:
    """Return each key's earliest export date with a score of at least ``min_score`` as ``first_listed``."""
    abusive = scores.where(col(SCORE_COLUMN) >= min_score)
    return abusive.groupBy(JOIN_KEY).agg(F.min("export_date").alias("first_listed"))


def reputation_as_of(requests: DataFrame, scores: DataFrame) -> DataFrame:
    """Return each client's daily hits with the latest exported score as of that day.

    The as-of join unions daily traffic with exports and forward-fills scores per key, which avoids
    joining every day to every export.
    """
    daily_hits = count_hits(requests, request_date(), "ip").withColumns(
        {JOIN_KEY: address_join_key(col("ip")), "day": col("request_date")}
    )
    exports = scores.select(
        JOIN_KEY,
        col("export_date").alias("day"),
        struct("export_date", SCORE_COLUMN).alias("export"),
    )
    return (
        daily_hits.unionByName(exports, allowMissingColumns=True)
        .withColumn(
            "export", F.max("export").over(Window.partitionBy(JOIN_KEY).orderBy("day"))
        )
        .where(isnotnull("request_date"))
        .select("request_date", "ip", "hits", "export.*")
        .withColumn("age_days", date_diff("request_date", "export_date"))
    )


def reputation_history(scores: DataFrame) -> DataFrame:
    """Build an SCD Type 2 score history per address. ``valid_to`` is exclusive, or null if current."""
    score = col(SCORE_COLUMN)
    export_window = Window.partitionBy(JOIN_KEY).orderBy("export_date")
    score_changed = ~score.eqNullSafe(lag(score).over(export_window))
    valid_to = lead("valid_from").over(
        Window.partitionBy(JOIN_KEY).orderBy("valid_from")
    )
    return (
        scores.where(score.isNotNull())
        .withColumn("changed_on", when(score_changed, col("export_date")))
        .withColumn("valid_from", F.max("changed_on").over(export_window))
        .groupBy(JOIN_KEY, "valid_from", score)
        .agg(count("*").alias("exports"))
        .select(JOIN_KEY, "valid_from", valid_to.alias("valid_to"), score, "exports")
    )


def canonical_address_matches(
    ip_table: DataFrame, abuse_entries: DataFrame
) -> DataFrame:
    """Find observed and listed keys that differ as strings but share a canonical address.

    ``a.b.c.d`` is equivalent to ``::ffff:a.b.c.d``, but not to ``::a.b.c.d``.
    """
    observed_keys = _with_address_hex(
        clean_ip_table(ip_table).select(JOIN_KEY).distinct(), "observed_key"
    )
    return (
        observed_keys.join(
            _with_address_hex(abuse_entries, "listed_key"), "address_hex"
        )
        .where(col("observed_key") != col("listed_key"))
        .select("observed_key", "listed_key", "address_hex", "list_score")
    )


def _with_address_hex(keys: DataFrame, key_alias: str) -> DataFrame:
    with_groups = evaluate_once(keys, "groups", to_hex_groups(col(JOIN_KEY)))
    with_hex = evaluate_once(with_groups, "address_hex", ipv6_digits(col("groups")))
    return with_hex.drop("groups").withColumnRenamed(JOIN_KEY, key_alias)
