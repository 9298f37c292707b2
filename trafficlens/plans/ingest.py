"""Small ingestion jobs for log lines: parse validation and the domestic/foreign split."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit, when

from trafficlens.operators.owners import (
    DOMESTIC_KEYWORDS,
    build_owner_lookup,
    domestic_split_counts,
    with_owner,
)
from trafficlens.operators.parsing import (
    LogFormat,
    classify_lines,
    parse_requests,
    parse_stats,
    rejected_lines,
)
from trafficlens.sinks.reports import publish_table

logger = logging.getLogger(__name__)


def enrich_lines(
    lines: DataFrame, owners: DataFrame, log_format: LogFormat = LogFormat()
) -> DataFrame:
    """Parse lines into enriched requests, keeping rejected lines with their raw text and ``reason``.

    ``owners`` is the result of ``build_owner_lookup``. A single partitioned write of the output
    populates both a request table and its quarantine.
    """
    enriched = with_owner(classify_lines(lines, log_format), owners)
    return enriched.withColumn("line_text", when(isnotnull("reason"), col("line_text")))


def check_parsing(
    lines: DataFrame, output_folder: str, log_format: LogFormat = LogFormat()
) -> DataFrame:
    """Write rejected lines to ``quarantine`` and per-log counts to ``parse_stats``; return the counts.

    Logs a warning for each file with no parsed lines. Lines are parsed only once: a log's request
    count is its total line count minus its quarantined lines.
    """
    rejected = publish_table(
        rejected_lines(lines, log_format), output_folder, "quarantine"
    )
    null_reason = lit(None).cast("string").alias("reason")
    outcomes = (
        lines.select("log_file", null_reason, lit(1).alias("lines"))
        .union(rejected.select("log_file", null_reason, lit(-1)))
        .union(rejected.select("log_file", "reason", lit(1)))
    )
    stats = publish_table(
        parse_stats(outcomes, ["log_file"]), output_folder, "parse_stats"
    )
    for row in stats.where(col("parsed") == 0).toLocalIterator():
        logger.warning("none of the %d lines of %s parsed", row.total, row.log_file)
    return stats


def split_domestic(
    lines: DataFrame,
    owner_blocks: DataFrame,
    output_folder: str,
    keywords: Sequence[str] = DOMESTIC_KEYWORDS,
    log_format: LogFormat = LogFormat(),
) -> DataFrame:
    """Write ``requests`` partitioned by ``is_domestic``; return domestic and foreign counts per log."""
    enriched = with_owner(
        parse_requests(lines, log_format), build_owner_lookup(owner_blocks, keywords)
    )
    return domestic_split_counts(
        publish_table(enriched, output_folder, "requests", "is_domestic")
    )
