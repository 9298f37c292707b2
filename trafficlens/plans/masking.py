"""Export a shareable copy of the logs with client IPs masked and query strings removed.

The export is a single folder that is overwritten on each run. The daily job can read its ``logs``
subfolder in the same way as the original logs::

    masked/logs/log_file=<log>/part-*.txt
    masked/counts/
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnotnull,
    lit,
    lpad,
    regexp_extract,
    regexp_replace,
    substring_index,
    when,
)

from trafficlens.execution import evaluate_once, observe_metrics, partitioned_writer
from trafficlens.filesystem import Location, escape_glob
from trafficlens.functions.addresses import is_ipv4
from trafficlens.functions.requests import request_path
from trafficlens.functions.text import is_blank
from trafficlens.functions.times import format_log_time
from trafficlens.operators.parsing import LogFormat, classify_lines
from trafficlens.sinks.reports import draft, get_output_locations
from trafficlens.sources.logs import find_logs, log_name, read_logs

EXPORT = "masked"

# Fast path: these are known to be single tokens, so nearly all lines skip the last-token regex.
_COMMON_PROTOCOLS = ("HTTP/1.1", "HTTP/2.0", "HTTP/1.0", "HTTP/3.0", "HTTP/2", "HTTP/3")


@dataclass(frozen=True)
class MaskedExport:
    """Location of the masked logs and the ``written`` and ``withheld`` line counts per log."""

    logs: Location
    counts: DataFrame


def export_masked_logs(
    spark: SparkSession,
    log_paths: str | Sequence[str],
    output_folder: str,
    log_format: LogFormat = LogFormat(),
) -> MaskedExport:
    """Write each request as a masked line built from only its eight fields; drop all other lines.

    The log lines are not shuffled. Fails if the input logs are inside the export that would be
    overwritten, or if the line count on disk differs from the number of lines read.
    """
    files = find_logs(spark, log_paths).outside(
        *get_output_locations(spark, output_folder, EXPORT)
    )
    if files.is_empty():
        raise ValueError(f"the copy in {output_folder} would replace its own input")
    lines, input_metrics = observe_metrics(read_logs(files), lines=count("*"))
    masked = mask_lines(lines, log_format)

    with draft(spark, output_folder) as staging:
        routed_folder = staging.folder / "routed"
        with partitioned_writer(masked, "written", "log_file") as writer:
            writer.text(routed_folder.path)
        staged_lines = spark.read.schema(masked.schema).text(
            escape_glob(routed_folder.path)
        )
        log_placeholders = files.listing.select(log_name(), lit(None))
        counts = (
            staged_lines.select("log_file", "written")
            .union(log_placeholders)
            .groupBy("log_file")
            .agg(
                count_if("written").alias("written"),
                count_if(~col("written")).alias("withheld"),
            )
        )
        counts, output_metrics = observe_metrics(
            counts, lines=F.sum(col("written") + col("withheld"))
        )
        staging.write_parquet(f"{EXPORT}/counts", counts)
        if output_metrics.get["lines"] != input_metrics.get["lines"]:
            raise OSError(
                f"{input_metrics.get['lines']} lines were read, but {output_metrics.get['lines']} are on disk"
            )

        (routed_folder / "written=true").make_folder()
        (routed_folder / "written=true").move_to(staging.folder / f"{EXPORT}/logs")
        folder = staging.publish(EXPORT)
    return MaskedExport(
        folder / "logs", (folder / "counts").read_parquet(counts.schema)
    )


def mask_lines(lines: DataFrame, log_format: LogFormat = LogFormat()) -> DataFrame:
    """Return each line's masked ``value``, ``written`` flag (true for requests) and ``log_file``.

    The timestamp is formatted in a separate step. Otherwise the generated code would be too large
    for the JVM to JIT-compile and would be interpreted for every line.
    """
    formatted_time = format_log_time(col("datetime"), log_format.zone)
    is_request = isnotnull("datetime")
    return evaluate_once(
        classify_lines(lines, log_format), "_time", formatted_time
    ).select(
        when(is_request, format_masked_log_line(col("_time")))
        .otherwise("")
        .alias("value"),
        is_request.alias("written"),
        "log_file",
    )


def format_masked_log_line(formatted_time: Column) -> Column:
    """Build a masked log line from a parsed request and its formatted time. Masking is idempotent."""

    def dash_if_blank(text: Column) -> Column:
        return when(~is_blank(text), text).otherwise("-")

    # If a URL contains spaces, its remainder is parsed into the protocol field.
    last_token = regexp_extract("protocol", r"(?U)(?<!\S)(\S++)\s*+\z", 1)
    is_common_protocol = col("protocol").isin(*_COMMON_PROTOCOLS)
    protocol = when(is_common_protocol, col("protocol")).otherwise(
        dash_if_blank(last_token)
    )
    request = concat_ws(" ", "method", dash_if_blank(request_path()), protocol)
    return concat_ws(
        " ",
        mask_ip_address(col("ip")),
        concat(lit("["), formatted_time, lit("]")),
        concat(lit('"'), request, lit('"')),
        lpad(col("status").cast("string"), 3, "0"),
        "bytes",
        coalesce(col("response_time_ms").cast("string"), lit("-")),
    )


def mask_ip_address(address: Column) -> Column:
    """Keep the first two octets of a strictly valid or already masked IPv4 address; fully mask anything else."""
    normalized = regexp_replace(address, r"(?:\.\*\*\*){2}\z", ".0.0")
    has_ipv4_prefix = is_ipv4(
        when(address.endswith("*"), normalized).otherwise(address)
    )
    masked_address = concat(substring_index(address, ".", 2), lit(".***.***"))
    return when(has_ipv4_prefix, masked_address).otherwise("***")
