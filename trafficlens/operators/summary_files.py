"""Validate daily summary CSV files and map their cells to columns using each file's own header.

These functions take the records produced by :mod:`~trafficlens.operators.csv_records`.
"""

import fnmatch
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_join,
    array_position,
    col,
    concat_ws,
    count,
    get,
    isnotnull,
    lit,
    nullif,
    size,
    struct,
    when,
)

from trafficlens.execution import evaluate_once, materialize_with_metrics
from trafficlens.functions.filenames import (
    file_date,
    file_name,
    file_stem,
    is_hidden,
    whole_file_path,
)
from trafficlens.functions.times import iso_week
from trafficlens.operators.rollup import clean_daily_rows, rollup_totals

DEFAULT_PATTERN = "*.csv"

# Column names as they appear in the header of a daily summary file.
REQUIRED_COLUMNS = ("IP", "hits", "first_seen", "last_seen")
KNOWN_COLUMNS = (*REQUIRED_COLUMNS, "cnt_4xx", "cnt_5xx", "dur_min")

ACCEPTED = "accepted"
REFUSED = "refused"
IGNORED = "ignored"


def validate_files(records: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Return one row per file with its filename date, ``verdict``, missing columns and row count.

    A file is ignored if its name does not match the pattern or it is hidden (dot-prefixed), and
    refused if its header is missing a required column.
    """
    path = whole_file_path(col("file_path"))
    status = col("verdict")
    missing_cols = array_join(_missing_columns(), ",")
    files = records.groupBy("file_path", "header").agg(
        count("cells").alias("data_rows")
    )
    return files.withColumns(
        {"file_date": file_date(path), "verdict": _validation_status(pattern)}
    ).select(
        "file_path",
        file_stem(path).alias("source"),
        "file_date",
        iso_week(col("file_date")).alias("week"),
        status,
        when(status != IGNORED, missing_cols).alias("missing"),
        when(status == ACCEPTED, col("data_rows")).alias("data_rows"),
    )


def refused_files(records: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Return the files that fail header validation, each with its ``missing`` columns."""
    missing_cols = array_join(_missing_columns(), ",").alias("missing")
    return (
        records.where(_validation_status(pattern) == REFUSED)
        .select("file_path", missing_cols)
        .distinct()
    )


def accepted_cells(records: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Return the string cells of accepted files, in the schema that ``clean_daily_rows`` expects.

    Empty and missing cells become null; unknown columns and extra cells are dropped.
    """
    return _map_cells_to_columns(
        records.where(_validation_status(pattern) == ACCEPTED)
    ).drop("refusal")


def totals_and_refusals(
    records: DataFrame, pattern: str = DEFAULT_PATTERN
) -> tuple[DataFrame, DataFrame]:
    """Compute the ``rollup_totals`` of accepted files and the :func:`refused_files` in one pass."""
    daily = clean_daily_rows(
        _map_cells_to_columns(records.where(~is_ignored(pattern))), keep=["refusal"]
    )
    combined, metrics = materialize_with_metrics(
        rollup_totals(daily, ["refusal"]), refusals=count("refusal")
    )
    is_refused = isnotnull("refusal")
    refused = combined.where(is_refused) if metrics["refusals"] else combined.limit(0)
    return combined.where(~is_refused).drop("refusal"), refused.select("refusal.*")


def is_ignored(pattern: str = DEFAULT_PATTERN) -> Column:
    """Return true if the name in ``file_path`` does not match the pattern or is hidden (dot-prefixed)."""
    path = col("file_path")
    return ~file_name(path).rlike(rf"\A{fnmatch.translate(pattern)}\z") | is_hidden(
        path
    )


def _map_cells_to_columns(records: DataFrame) -> DataFrame:
    """Map cells to columns by header name. Records of refused files get a ``refusal`` and null cells."""

    def get_cell(name: str) -> Column:
        index = array_position("header", name).cast("int") - 1
        return nullif(get("cells", index), lit("")).alias(name.lower())

    present_cols = (
        when(array_contains("header", name), name) for name in KNOWN_COLUMNS
    )
    has_required_cols = reduce(
        and_, (array_contains("header", name) for name in REQUIRED_COLUMNS)
    )
    validation_error = struct(
        "file_path", array_join(_missing_columns(), ",").alias("missing")
    )
    records = evaluate_once(records, "cells", when(has_required_cols, col("cells")))
    return records.where(isnotnull("cells") | ~has_required_cols).select(
        whole_file_path(col("file_path")).alias("file_path"),
        concat_ws(",", *present_cols).alias("file_header"),
        *map(get_cell, KNOWN_COLUMNS),
        when(~has_required_cols, validation_error).alias("refusal"),
    )


def _missing_columns() -> Column:
    return array_except(lit(list(REQUIRED_COLUMNS)), "header")


def _validation_status(pattern: str) -> Column:
    return (
        when(is_ignored(pattern), IGNORED)
        .when(size(_missing_columns()) > 0, REFUSED)
        .otherwise(ACCEPTED)
    )
