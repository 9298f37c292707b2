"""Shared SQL fragments for the DuckDB queries. Each helper takes and returns SQL text."""

WHITE_SPACE = r"\t\n\x0b\f\r\x{85}\p{Z}"

_OCTET = "(0|[1-9][0-9]?|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"


def strip_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$', '', 'g')"


def address_key(expr: str) -> str:
    return f"lower({strip_whitespace(expr)})"


def number(expr: str) -> str:
    pattern = r"'^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
    value = f"try_cast(regexp_extract({strip_whitespace(expr)}, {pattern}) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def truncate_to_bigint(expr: str) -> str:
    return f"try_cast(trunc({number(expr)}) AS BIGINT)"


def round2(expr: str) -> str:
    return f"round_even(({expr}) * 100, 0) / 100"


def ipv4(expr: str) -> str:
    octets = " + ".join(
        f"try_cast(split_part({expr}, '.', {n}) AS BIGINT) * {256 ** (4 - n)}"
        for n in (1, 2, 3, 4)
    )
    return rf"CASE WHEN regexp_full_match({expr}, '({_OCTET}\.){{3}}{_OCTET}') THEN {octets} END"


def cidr(start: str, prefix_length: str) -> str:
    octets = ", ".join(f"({start} >> {bits}) % 256" for bits in (24, 16, 8, 0))
    return f"concat_ws('.', {octets}) || '/' || {prefix_length}"


def stem(path: str) -> str:
    return rf"regexp_replace(split_part({path}, '/', -1), '(.)\.[^.]*$', '\1')"


def parse_compact_date(expr: str) -> str:
    date = f"try_strptime(regexp_extract({expr}, '^[0-9]{{8}}$'), '%Y%m%d')::DATE"
    return f"CASE WHEN year({date}) BETWEEN 1678 AND 2261 THEN {date} END"


def file_date(path: str) -> str:
    return parse_compact_date(
        f"right(regexp_replace({stem(path)}, '[^0-9]', '', 'g'), 8)"
    )


def iso_week(date: str) -> str:
    return f"strftime({date}, '%GW%V')"


def duration_minutes(start: str, end: str) -> str:
    minutes = f"epoch({end} - {start}) / 60"
    return f"CASE WHEN {minutes} < 1 THEN 1 ELSE {minutes} END"


def flags(suffix: str = "") -> str:
    return f"""concat_ws(',',
        CASE WHEN rpm{suffix} >= 60 THEN 'HIGH_RPM' END,
        CASE WHEN pct_4xx{suffix} >= 70 THEN 'SCANNER_LIKE' END,
        CASE WHEN pct_5xx{suffix} >= 10 OR cnt_5xx{suffix} >= 50 THEN 'SERVER_ERROR_FOCUS' END)"""


def summary(requests: str, group_keys: str) -> str:
    """Build SQL that computes hits, first/last seen times, errors and request rate per group."""
    return f"""
    SELECT *, {round2("100 * (cnt_4xx / hits)")} AS pct_4xx,
           {round2("100 * (cnt_5xx / hits)")} AS pct_5xx,
           {duration_minutes("first_seen", "last_seen")} AS dur_min, {round2("hits / dur_min")} AS rpm
    FROM (SELECT {group_keys}, count(*) AS hits, min(datetime) AS first_seen, max(datetime) AS last_seen,
                 count(*) FILTER (status // 100 = 4) AS cnt_4xx,
                 count(*) FILTER (status // 100 = 5) AS cnt_5xx
          FROM {requests} GROUP BY ALL)"""


def rollup(daily_rows: str, group_keys: str, duration: str = "sum(dur_min)") -> str:
    """Build SQL that rolls up daily rows per group and adds threshold flags."""
    return f"""
    SELECT *, {flags("_week")} AS flags
    FROM (SELECT * EXCLUDE (first_seen, last_seen, dates, duration),
                 if(hits_week = 0, 0, {round2("100 * cnt_4xx_week / hits_week")}) AS pct_4xx_week,
                 if(hits_week = 0, 0, {round2("100 * cnt_5xx_week / hits_week")}) AS pct_5xx_week,
                 first_seen AS first_seen_week, last_seen AS last_seen_week, dates AS days_active,
                 duration AS dur_min_week,
                 round_even(round(hits_week / duration * 100, 7), 0) / 100 AS rpm_week
          FROM (SELECT {group_keys}, sum(hits)::BIGINT AS hits_week, sum(cnt_4xx)::BIGINT AS cnt_4xx_week,
                       sum(cnt_5xx)::BIGINT AS cnt_5xx_week, min(first_seen) AS first_seen,
                       max(last_seen) AS last_seen, count(DISTINCT file_date) AS dates,
                       {duration} AS duration
                FROM {daily_rows} GROUP BY ALL))"""
