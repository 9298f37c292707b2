"""Extract labels and dates from file names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring_index,
    try_to_date,
    try_url_decode,
    when,
)

from trafficlens.functions.times import PLAUSIBLE_YEAR

_EXTENSION = r"(?<!\A)\.[^.]*+\z"


def file_name(path: Column) -> Column:
    """Return the base name of the path."""
    return substring_index(path, "/", -1)


def file_stem(path: Column) -> Column:
    """Return the file name without its last extension."""
    return regexp_replace(file_name(path), _EXTENSION, "")


def is_hidden(path: Column) -> Column:
    """Return whether any path component starts with a dot."""
    return path.startswith(".") | path.contains("/.")


def file_date(path: Column) -> Column:
    """Parse the stem's last eight digits, ignoring non-digits, as ``yyyyMMdd``; null if invalid."""
    digits = regexp_replace(file_name(path), rf"[^0-9.]+|{_EXTENSION}|\.", "")
    return _compact_date(digits, rf"{PLAUSIBLE_YEAR}[0-9]{{4}}\z")


def export_date(path: Column) -> Column:
    """Parse the stem up to its first underscore as ``yyyyMMdd``; null if invalid."""
    date_prefix = substring_index(file_stem(path), "_", 1)
    return _compact_date(date_prefix, rf"\A{PLAUSIBLE_YEAR}[0-9]{{4}}\z")


def percent_decode(text: Column) -> Column:
    """Decode ``%XX`` escapes in a URI or partition folder name, preserving plus signs."""
    decoded = try_url_decode(replace(text, lit("+"), lit("%2B")))
    return coalesce(when(text.contains("%"), decoded), text)


def whole_file_path(path: Column) -> Column:
    """Map ``<folder>/log_file=<name>/part-*`` to ``<folder>/<name>``; other paths are unchanged.

    Spark writes each log's output as a partition folder of part files. The folder has the log's
    name, whereas the digits in a part file's name would be mistaken for a date.
    """
    folder, suffix = (substring_index(path, "log_file=", count) for count in (1, -1))
    name = substring_index(suffix, "/part-", 1)
    logical_path = concat(
        folder, when(path.contains("%"), percent_decode(name)).otherwise(name)
    )
    return when(path.contains("log_file="), logical_path).otherwise(path)


def _compact_date(text: Column, pattern: str) -> Column:
    return try_to_date(regexp_extract(text, pattern, 0), "yyyyMMdd")
