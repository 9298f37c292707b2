"""Parse raw access-log lines into typed requests. Every step also supports streaming DataFrames."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    split,
    substring_index,
    when,
)

from trafficlens.execution import evaluate_once
from trafficlens.functions.text import to_integer, to_truncated
from trafficlens.functions.times import (
    PLAIN_LOG_TIME,
    REPORTING_ZONE,
    parse_log_time,
    parse_plain_local_time,
    to_local_time,
)

# <ip> [<time>] "<METHOD> <url> <protocol>" <status> <bytes> <response ms, optional>
# The lookbehind, possessive quantifiers and atomic group do not change what matches. They prevent
# catastrophic backtracking, which can take minutes on a long malformed line.
LOG_PATTERN = (
    r"(?<!\S)(\S++)\s++\[([^\]]++)\]\s++"
    r'"([A-Z]++)(?>\s+([^"]+?)\s+([^"]++))"\s++'
    r"([0-9]{3})\s++(\S++)(?:\s++(\S++))?"
)

# Fast path: nearly all lines are plain ASCII with single spaces and a padded timestamp. Splitting
# them on spaces yields the same fields as LOG_PATTERN at about half the cost.
_PLAIN_LINE_PATTERN = (
    rf"\A[!-Z^-~]+ \[{PLAIN_LOG_TIME}\] "
    r'"[A-Z]+ [#-~]+ [#-~]+" '
    r"[0-9][0-9][0-9] [!-~]+(?: [!-~]+)?\z"
)

REQUEST_COLUMNS = (
    "ip",
    "datetime",
    "method",
    "url",
    "protocol",
    "status",
    "bytes",
    "response_time_ms",
)

UNPARSED = "unparsed"
BAD_TIMESTAMP = "bad_timestamp"


@dataclass(frozen=True)
class LogFormat:
    """Configuration for parsing log lines.

    ``pattern`` is a Java regular expression with one capture group for each of
    :data:`REQUEST_COLUMNS`, in that order. The leftmost match anywhere in the line is used.
    Timestamps are converted to local time in ``zone``.
    """

    pattern: str = LOG_PATTERN
    zone: str = REPORTING_ZONE


def classify_lines(lines: DataFrame, log_format: LogFormat = LogFormat()) -> DataFrame:
    """Parse ``line_text`` and add the request columns and a rejection ``reason`` to every row.

    ``reason`` is null for valid requests. The IP address and status are not validated. An invalid
    size becomes 0 and an invalid response time becomes null.
    """
    ip, raw_time, offset, method, url, protocol, status, size, response_time = (
        get("_words", index) for index in range(9)
    )
    fallback_time = to_local_time(parse_log_time(raw_time), log_format.zone)
    fast_path_time = parse_plain_local_time(raw_time, offset, log_format.zone)
    tokenized = evaluate_once(
        lines, "_words", _words(col("line_text"), log_format.pattern)
    )
    timestamped = evaluate_once(
        tokenized,
        "datetime",
        when(offset == "", fallback_time).otherwise(fast_path_time),
    )
    reason = when(isnull(status), UNPARSED).when(isnull("datetime"), BAD_TIMESTAMP)
    return timestamped.select(
        *lines.columns,
        when(isnotnull(status), ip).alias("ip"),
        "datetime",
        substring_index(method, '"', -1).alias("method"),
        url.alias("url"),
        substring_index(protocol, '"', 1).alias("protocol"),
        status.try_cast("int").alias("status"),
        coalesce(to_integer(size), lit(0)).alias("bytes"),
        to_truncated(response_time).alias("response_time_ms"),
        reason.alias("reason"),
    )


def parse_requests(lines: DataFrame, log_format: LogFormat = LogFormat()) -> DataFrame:
    """Return one typed request for each line that matches the pattern and has a valid timestamp.

    Columns other than ``line_text``, such as ``line_id`` and ``log_file``, are passed through.
    """
    classified = classify_lines(lines, log_format)
    return classified.where(isnotnull("datetime")).drop("line_text", "reason")


def rejected_lines(lines: DataFrame, log_format: LogFormat = LogFormat()) -> DataFrame:
    """Return the lines that are not valid requests, each with its rejection ``reason``."""
    classified = classify_lines(lines, log_format)
    return classified.where(isnull("datetime")).select(*lines.columns, "reason")


def parse_stats(
    reason_counts: DataFrame, by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Count total, parsed, skipped and bad-timestamp lines per group, plus any ``extra_aggs``.

    Each row of ``reason_counts`` holds a ``reason`` and its number of ``lines``. A line with a bad
    timestamp counts as parsed, so ``parsed = requests + bad_timestamp``.
    """

    def count_lines(reason: str | None) -> Column:
        return F.sum(when(col("reason").eqNullSafe(reason), col("lines")).otherwise(0))

    return reason_counts.groupBy(*by).agg(
        F.sum("lines").alias("total"),
        (F.sum("lines") - count_lines(UNPARSED)).alias("parsed"),
        count_lines(UNPARSED).alias("skipped"),
        count_lines(BAD_TIMESTAMP).alias("bad_timestamp"),
        count_lines(None).alias("requests"),
        *extra_aggs,
    )


def _words(line: Column, pattern: str) -> Column:
    """Tokenize a log line, keeping its quotes. A non-matching line yields a single token.

    Plain lines are split on spaces. Other matches are normalized to the same layout with a single
    replacement, since ``regexp_extract`` would match the line once per group. Their timestamp stays
    in one token and the offset token is empty. Lines never contain a newline, so it is a safe
    delimiter for tokens that contain spaces.
    """
    replacement = '$1 $2  "$3 $4 $5" $6 $7 $8'.replace(" ", "\n")
    regex_tokens = split(
        regexp_replace(line, rf"(?sU)\A.*?(?:{pattern}).*+", replacement), "\n"
    )
    if pattern != LOG_PATTERN:
        return regex_tokens
    return when(line.rlike(_PLAIN_LINE_PATTERN), split(line, " ")).otherwise(
        regex_tokens
    )
