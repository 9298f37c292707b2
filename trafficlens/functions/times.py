"""Log timestamp parsing and formatting, local time arithmetic and ISO weeks.

Timestamps are local times in the reporting time zone, stored as ``timestamp_ntz``. Nothing here
depends on the session time zone: ``date_trunc`` and ``timestampdiff`` are avoided because both
convert through it and would shift a timestamp that falls in its daylight-saving gap.
"""

from datetime import datetime
from functools import cache
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    concat,
    concat_ws,
    dayofmonth,
    element_at,
    expr,
    extract,
    find_in_set,
    floor,
    format_string,
    from_utc_timestamp,
    lit,
    lpad,
    regexp_replace,
    substring,
    timestamp_seconds,
    to_utc_timestamp,
    try_to_timestamp,
    unix_seconds,
    weekofyear,
    when,
)

from trafficlens.functions.text import matches_padded, strip

REPORTING_ZONE = "Asia/Seoul"

MINUTE = 60
HOUR = 3600
DAY = 86400

# Years 1678 to 2261, the range supported by tools that use nanosecond timestamps.
PLAUSIBLE_YEAR = (
    r"(?:2[01][0-9]{2}|22[0-5][0-9]|226[01]|1[7-9][0-9]{2}|16[89][0-9]|167[89])"
)

# The common log timestamp format: zero-padded fields, a year in 2000-2099 and an hhmm offset.
PLAIN_LOG_TIME = (
    r"[0-3][0-9]/[A-Z][a-z][a-z]/20[0-9][0-9]:[0-2][0-9]:[0-5][0-9]:[0-5][0-9] "
    r"[+-](?:0[0-9]|1[0-7])[0-5][0-9]"
)

_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"
_UTC_OFFSET = r"(?:Z|[+-](?:(?:0[0-9]|1[0-7]):?[0-5][0-9]|18:?00))"
_CLOCK = r"(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"
_LOG_TIME = rf"\A[0-9][0-9]?/[A-Za-z]{{3}}/{PLAUSIBLE_YEAR}:{_CLOCK} {_UTC_OFFSET}\z"
_ISO_TIME = r"(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d++)?)?)?"


def parse_log_time(text: Column) -> Column:
    """Parse a log timestamp such as ``04/Oct/2025:10:00:00 +0900`` to an instant; null if invalid."""
    instant = try_to_timestamp(text, lit("d/MMM/yyyy:H:m:s [XX][XXX]"))
    return when(text.rlike(_LOG_TIME), instant)


def parse_plain_local_time(
    datetime_text: Column, offset_text: Column, zone: str = REPORTING_ZONE
) -> Column:
    """Parse a bracketed timestamp matching :data:`PLAIN_LOG_TIME` to local time in ``zone``.

    Takes the timestamp's two tokens, such as ``[04/Oct/2025:10:00:00`` and ``+0900]``, and is
    several times faster than :func:`parse_log_time`. Time zone conversion is skipped when the
    offset already matches the zone's fixed offset.
    """
    day, month, year, time = (
        substring(datetime_text, *span) for span in ((2, 2), (5, 3), (9, 4), (14, 8))
    )
    dash = lit("-")
    month_number = find_in_set(month, lit(_MONTHS))
    parsed = concat(year, dash, month_number, dash, day, lit(" "), time).try_cast(
        "timestamp_ntz"
    )
    hhmm = substring(offset_text, 1, 5).try_cast("int")
    offset_seconds = (hhmm / 100).cast("int") * HOUR + hhmm % 100 * MINUTE
    converted = to_local_time(
        timestamp_seconds(clock_seconds(parsed) - offset_seconds), zone
    )
    fixed_offset = _get_fixed_utc_offset(zone)
    return (
        when(offset_text.startswith(fixed_offset), parsed).otherwise(converted)
        if fixed_offset
        else converted
    )


def format_log_time(time: Column, zone: str = REPORTING_ZONE) -> Column:
    """Format a local time in ``zone`` as a log timestamp that :func:`parse_log_time` can read back.

    Uses the zone's UTC offset in whole minutes, unless the year would fall outside the supported
    range. Time zone conversion is skipped for 2000-2099 if the zone's offset is fixed in that period.
    """
    converted = _format_with_zone_conversion(time, zone)
    fixed_offset = _get_fixed_utc_offset(zone)
    if not fixed_offset:
        return converted
    day = lpad(dayofmonth(time).cast("string"), 2, "0")
    year = F.year(time)
    date = concat_ws("/", day, element_at(lit(_MONTHS.split(",")), F.month(time)), year)
    formatted = concat(
        date, lit(":"), substring(time.cast("string"), 12, 8), lit(f" {fixed_offset}")
    )
    return when(year.between(2000, 2099), formatted).otherwise(converted)


def _format_with_zone_conversion(time: Column, zone: str) -> Column:
    """Format a log timestamp for any zone and year; the general case of :func:`format_log_time`.

    Each column reference duplicates its generated code, and the JVM does not compile oversized
    methods. A single ``regexp_replace`` therefore reorders the fields and looks up the month name
    in a list appended to the string.
    """
    local_seconds = clock_seconds(time)
    utc_seconds = unix_seconds(to_utc_timestamp(timestamp_seconds(local_seconds), zone))
    boundary_offset = when(F.year(time) < 1678, 18 * 60).when(
        F.year(time) > 2261, -18 * 60
    )
    offset_minutes = coalesce(
        boundary_offset, ceil((local_seconds - utc_seconds) / MINUTE)
    )
    iso_text = from_clock_seconds(utc_seconds + offset_minutes * MINUTE).cast("string")
    month_lookup = "".join(
        f" {number:02d}{name}" for number, name in enumerate(_MONTHS.split(","), 1)
    )
    pattern = r"\A(.{4})-(..)-(..) (.{8}).*? \2(...).*"
    datetime_text = regexp_replace(
        concat(iso_text, lit(month_lookup)), pattern, "$3/$5/$1:$4"
    )
    return concat(
        datetime_text,
        format_string(
            " %+05d", offset_minutes + (offset_minutes / 60).cast("int") * 40
        ),
    )


def parse_iso_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time of day as a local time; null for anything else."""
    return when(matches_padded(text, _ISO_TIME), strip(text).try_cast("timestamp_ntz"))


def to_local_time(instant: Column, zone: str = REPORTING_ZONE) -> Column:
    """Convert an instant to local time in ``zone``, truncated to the second."""
    return from_clock_seconds(unix_seconds(from_utc_timestamp(instant, zone)))


def clock_seconds(time: Column) -> Column:
    """Convert a local time to whole seconds since 1970-01-01 00:00 local time."""
    return (time - _epoch_ntz()).cast("long")


def from_clock_seconds(seconds: Column) -> Column:
    """Convert seconds since the local epoch to a local time; the inverse of :func:`clock_seconds`."""
    return _epoch_ntz() + seconds.cast("interval second")


def floor_time(time: Column, interval_seconds: int) -> Column:
    """Round a local time down to the start of its clock-aligned interval."""
    return from_clock_seconds(
        floor(clock_seconds(time) / interval_seconds) * interval_seconds
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the difference between two local times in fractional seconds."""
    return (end - start).cast("decimal(18,6)").cast("double")


def iso_week(date: Column) -> Column:
    """Return the ISO week-year and week, such as ``2026W01`` for 2025-12-29; null for a null date."""
    year = extract(lit("YEAROFWEEK"), date).cast("string")
    return concat(year, lit("W"), lpad(weekofyear(date).cast("string"), 2, "0"))


@cache
def _get_fixed_utc_offset(zone: str) -> str | None:
    """Return the zone's offset as ``+hhmm`` if it is the same in every month of this century."""
    try:
        zone_info = ZoneInfo(zone)
    except ZoneInfoNotFoundError:
        return None
    months = (
        datetime(2000 + n // 12, 1 + n % 12, 1, tzinfo=zone_info) for n in range(1201)
    )
    offsets = {month.strftime("%z") for month in months}
    return offsets.pop() if len(offsets) == 1 else None


def _epoch_ntz() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
