"""Data quality checks for duplicate, misdated and misattributed input."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_extract,
    struct,
    to_json,
    xxhash64,
)

from trafficlens.execution import prepare_lookup_table, materialize
from trafficlens.functions.addresses import is_ipv4
from trafficlens.functions.filenames import file_date
from trafficlens.functions.requests import request_date
from trafficlens.functions.text import strip, to_number, to_truncated
from trafficlens.functions.times import MINUTE, parse_iso_time
from trafficlens.operators.parsing import LogFormat, parse_requests
from trafficlens.operators.rollup import has_duration_column
from trafficlens.operators.set_overlap import containment_pairs
from trafficlens.operators.traffic import count_traffic

LINE_IDS_PER_SLICE = 1 << 20

_SUMMARY_KEY_COLUMNS = ["ip", "hits", "first_seen", "last_seen"]


def find_duplicate_summary_files(
    raw_summaries: DataFrame, threshold: float = 0.5
) -> DataFrame:
    """Find summary file pairs that share at least ``threshold`` of the smaller file's distinct rows.

    Rows are compared on raw IP, hits and first and last seen values. Incomplete rows are excluded.
    """
    row_keys = raw_summaries.dropna(subset=_SUMMARY_KEY_COLUMNS).select(
        col("file_path").alias("set"),
        to_json(array(*_SUMMARY_KEY_COLUMNS)).alias("item"),
    )
    pairs = containment_pairs(row_keys, threshold)
    file_pairs = pairs.toDF("file_a", "file_b", "rows_a", "rows_b", "shared_rows")
    return file_pairs.withColumn(
        "identical", col("shared_rows") == greatest("rows_a", "rows_b")
    )


def audit_summary_rows(raw_summaries: DataFrame) -> DataFrame:
    """Count the rows in each summary file that are inconsistent or silently coerced by the rollup.

    A whitespace-padded IP is aggregated separately from its trimmed form. Unparseable counts become
    0, fractions are truncated, and negative counts reduce the total. A reported duration that is
    unparseable or under a minute becomes one minute, which can raise a false ``HIGH_RPM``. More
    errors than hits give an error rate above 100 percent. A row can fail several checks.
    """
    ip, first_seen, last_seen = map(col, ("ip", "first_seen", "last_seen"))
    raw_counts = [col(name) for name in ("hits", "cnt_4xx", "cnt_5xx")]
    hits, cnt_4xx, cnt_5xx = truncated_counts = [
        to_truncated(text) for text in raw_counts
    ]
    errors = coalesce(cnt_4xx, lit(0.0)) + coalesce(cnt_5xx, lit(0.0))
    duration_minutes = to_number(col("dur_min"))
    checks = {
        "no_address": coalesce(strip(ip), lit("")) == "",
        "padded_address": ~strip(ip).isin(ip, ""),
        "bad_hits": hits.isNull() | (hits < 1),
        "bad_error_count": cnt_4xx.isNull() | cnt_5xx.isNull(),
        "truncated_count": greatest(
            *(
                to_number(text) != truncated
                for text, truncated in zip(raw_counts, truncated_counts)
            )
        ),
        "negative_count": least(*truncated_counts) < 0,
        "excess_errors": errors > hits,
        "bad_times": first_seen.isNull() | last_seen.isNull(),
        "swapped_times": first_seen > last_seen,
        "bad_duration": has_duration_column() & duration_minutes.isNull(),
        "raised_duration": has_duration_column() & (duration_minutes < 1),
        "derived_duration": ~has_duration_column(),
    }
    timestamps = {
        name: parse_iso_time(col(name)) for name in ("first_seen", "last_seen")
    }
    failure_counts = (
        count_if(condition).alias(name) for name, condition in checks.items()
    )
    return (
        raw_summaries.withColumns(timestamps)
        .groupBy("file_path")
        .agg(count("*").alias("data_rows"), *failure_counts)
    )


def find_misattributed_clients(
    lines: DataFrame, log_format: LogFormat = LogFormat()
) -> DataFrame:
    """Count traffic attributed to ``logged_ip`` whose log line starts with a different IPv4 ``ip``.

    The parser treats the token before the timestamp as the client. That is a dash or user name in
    the Common Log Format, and the last proxy in a forwarded list, so many clients are counted as one.
    """
    line = col("line_text")
    first_token = regexp_extract(line, r"(?U)\A\s*+([0-9.]++)[,\s]++[^\[]", 1)
    lines_with_origin = lines.select(line, first_token.alias("origin")).where(
        is_ipv4(col("origin"))
    )
    group_keys = [col("origin").alias("ip"), col("ip").alias("logged_ip")]
    misattributed = parse_requests(lines_with_origin, log_format).where(
        col("origin") != col("ip")
    )
    return count_traffic(misattributed, group_keys)


def log_date_drift(requests: DataFrame, late_seconds: int = MINUTE) -> DataFrame:
    """Compare each log's file name date with its most common request date and report late arrivals.

    Lateness is how far a request lags the maximum timestamp seen so far in its log. Each log is
    sorted in slices of line IDs, and each slice is seeded with the maximum of the preceding slices.
    """
    arrivals = materialize(requests.select("log_file", "line_id", "datetime"))
    arrivals = arrivals.withColumn("slice", expr(f"line_id DIV {LINE_IDS_PER_SLICE}"))
    slice_keys = ["log_file", "slice"]
    preceding_window = (
        Window.partitionBy("log_file")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = arrivals.groupBy(*slice_keys).agg(
        F.max(F.max("datetime")).over(preceding_window).alias("datetime")
    )
    # Seed rows have a null line ID, so they sort first in their slice.
    running_max = F.max("datetime").over(
        Window.partitionBy(*slice_keys).orderBy("line_id")
    )
    with_running_max = (
        arrivals.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn("latest", running_max)
        .where(isnotnull("line_id"))
    )
    lateness = (col("latest") - col("datetime")).cast("long")
    daily_stats = with_running_max.groupBy("log_file", request_date()).agg(
        count("*").alias("hits"),
        count_if(lateness > late_seconds).alias("late"),
        F.max(lateness).alias("lateness"),
    )
    filename_date = file_date(col("log_file"))
    busiest_day = F.min(struct(-col("hits"), "request_date"))
    return daily_stats.groupBy("log_file").agg(
        F.sum("hits").alias("requests"),
        filename_date.alias("file_date"),
        busiest_day["request_date"].alias("main_date"),
        filename_date.eqNullSafe(busiest_day["request_date"]).alias("name_matches"),
        (F.sum("hits") - F.max("hits")).alias("other_date_requests"),
        F.sum("late").alias("late_requests"),
        F.max("lateness").alias("max_late_seconds"),
    )


def find_duplicate_lines(
    lines: DataFrame, log_format: LogFormat = LogFormat()
) -> DataFrame:
    """Find request lines duplicated within or across logs, with their occurrence counts.

    Only hashes are shuffled to find candidates. These are then compared by exact text, and each
    duplicated line is parsed once.
    """
    hashed_lines = lines.withColumn("hash", xxhash64("line_text"))
    duplicate_hashes = (
        hashed_lines.groupBy("hash").count().where(col("count") > 1).select("hash")
    )
    duplicate_lines = (
        hashed_lines.join(prepare_lookup_table(duplicate_hashes), "hash", "left_semi")
        .groupBy("line_text")
        .agg(
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
            count("*").alias("copies"),
            count_distinct("log_file").alias("log_files"),
        )
        .where(col("copies") > 1)
    )
    return parse_requests(duplicate_lines, log_format).select(
        "first_line_id", "last_line_id", "ip", "datetime", "copies", "log_files"
    )
