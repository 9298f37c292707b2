"""Tests for parsing log lines into requests. All lines are synthetic, and many are intentionally malformed."""

import random
import re
import time
from datetime import datetime
from zoneinfo import ZoneInfo

import pytest

from tests.support import (
    line,
    create_log_df,
    get_physical_plan,
    create_requests_df,
    rows,
    table,
)
from trafficlens.operators.parsing import (
    REQUEST_COLUMNS,
    LogFormat,
    classify_lines,
    parse_requests,
    rejected_lines,
)
from trafficlens.plans.ingest import check_parsing

LOG_TIMESTAMP = "[04/Oct/2025:10:00:00 +0900]"
TEN_AM = datetime(2025, 10, 4, 10)

EDGE_CASES = [
    f'192.0.2.1 {LOG_TIMESTAMP} "GET /a HTTP/1.1" 200 10 12.7',
    f'192.0.2.1 {LOG_TIMESTAMP} "GET /a HTTP/1.1" 404 -',
    f'192.0.2.1 {LOG_TIMESTAMP} "GET /a HTTP/1.1" 500 1.5 5d',
    f'192.0.2.2 - - {LOG_TIMESTAMP} "GET /a HTTP/1.1" 200 10 "-" "curl/8"',
    f'192.0.2.3, 192.0.2.4 {LOG_TIMESTAMP} "GET /a b HTTP/1.1" 200 10 1',
    f'192.0.2.6 {LOG_TIMESTAMP} "get /a HTTP/1.1" 200 10 1',
    f'192.0.2.6 {LOG_TIMESTAMP} "GET /a" 200 10 1',
    f'192.0.2.6 {LOG_TIMESTAMP} "GET /a HTTP/1.1" 2000 10 1',
    '192.0.2.7 [31/Feb/2025:00:00:13 +0900] "GET /a HTTP/1.1" 200 10 1',
    '2001:db8::1 [04/Oct/2025:20:00:00 -0530] "POST\u3000/안내\tHTTP/2" 099 -7 -3.9',
]


def test_parses_edge_cases(spark):
    assert rows(create_requests_df(spark, EDGE_CASES), "line_id", *REQUEST_COLUMNS) == [
        (1, "192.0.2.1", TEN_AM, "GET", "/a", "HTTP/1.1", 200, 10, 12),
        (2, "192.0.2.1", TEN_AM, "GET", "/a", "HTTP/1.1", 404, 0, None),
        (3, "192.0.2.1", TEN_AM, "GET", "/a", "HTTP/1.1", 500, 0, None),
        (4, "-", TEN_AM, "GET", "/a", "HTTP/1.1", 200, 10, None),
        (5, "192.0.2.4", TEN_AM, "GET", "/a", "b HTTP/1.1", 200, 10, 1),
        (
            10,
            "2001:db8::1",
            datetime(2025, 10, 5, 10, 30),
            "POST",
            "/안내",
            "HTTP/2",
            99,
            -7,
            -3,
        ),
    ]


def test_rejected_lines_include_reason(spark):
    rejected = rows(
        rejected_lines(create_log_df(spark, EDGE_CASES)), "line_id", "reason"
    )
    assert rejected == [
        (6, "unparsed"),
        (7, "unparsed"),
        (8, "unparsed"),
        (9, "bad_timestamp"),
    ]


def test_parser_matches_reference_regex_on_corrupted_lines(spark):
    reference_regex = re.compile(
        r'(\S+)\s+\[[^\]]+\]\s+"([A-Z]+)\s+([^"]+?)\s+([^"]+)"\s+([0-9]{3})\s+\S+'
    )
    rng, log_lines = random.Random(1), []
    for _ in range(6000):
        text = line(url="/a?b=1")
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(text) + 1)
            insertion = rng.choice(
                [*' \t\u3000"[]\\$!a1', "", "  ", line(ip=" second")]
            )
            text = (
                text[:position]
                + insertion
                + text[position + rng.choice([0, 0, 1, 6]) :]
            )
        log_lines.append(text)
    matches = (
        (line_id, reference_regex.search(text))
        for line_id, text in enumerate(log_lines, 1)
    )
    expected = [
        (line_id, *match.groups()[:4], int(match[5]))
        for line_id, match in matches
        if match
    ]

    matched = classify_lines(create_log_df(spark, log_lines)).where(
        "reason IS DISTINCT FROM 'unparsed'"
    )
    assert (
        rows(matched, "line_id", "ip", "method", "url", "protocol", "status")
        == expected
    )
    assert 2000 < len(expected) < 5000


@pytest.mark.parametrize("zone", ["Asia/Seoul", "Europe/Berlin"])
def test_zero_padded_timestamp_parsing_matches_standard_library(spark, zone):
    def parse_local_time(text):
        try:
            timestamp = datetime.strptime(text, "%d/%b/%Y:%H:%M:%S %z")
        except ValueError:
            return None
        return timestamp.astimezone(ZoneInfo(zone)).replace(tzinfo=None)

    timestamps = [
        f"{day:02d}/{month}/{year}:{time_of_day} {offset}"
        for day in (0, 1, 9, 28, 29, 30, 31, 32)
        for month in ("Jan", "Feb", "Mar", "Sep", "Dec", "Foo")
        for year in (1999, 2000, 2024, 2025, 2100)
        for time_of_day in ("00:00:00", "02:30:08", "23:59:59", "24:00:00")
        for offset in ("+0900", "+0100", "+0545", "-0030", "-1130", "+1800")
    ]
    log_df = create_log_df(
        spark, [f'a [{text}] "GET / HTTP/1.1" 200 1 1' for text in timestamps]
    )
    actual = rows(classify_lines(log_df, LogFormat(zone=zone)), "line_id", "datetime")
    assert actual == list(enumerate(map(parse_local_time, timestamps), 1))


def test_long_malformed_lines_do_not_stall_parser(spark):
    prefix = f'a {LOG_TIMESTAMP} "GET '
    malformed = [
        "x" * 30_000,
        " " * 30_000,
        prefix + "a " * 15_000,
        prefix + " " * 30_000,
        "a [" * 10_000,
    ]
    long_url = "/" + "q" * 30_000
    start_time = time.monotonic()
    assert rows(create_requests_df(spark, [*malformed, line(url=long_url)]), "url") == [
        (long_url,)
    ]
    assert time.monotonic() - start_time < 20


def test_supports_custom_pattern_and_time_zone(spark):
    common_log_format = LogFormat(
        r'(\S+) \S+ \S+ \[(.+?)\] "(\w+) (\S+) (\S+)" (\d+) (\S+)()', "UTC"
    )
    parsed = parse_requests(create_log_df(spark, EDGE_CASES), common_log_format)
    assert rows(parsed, "ip", "datetime", "bytes") == [
        ("192.0.2.2", datetime(2025, 10, 4, 1), 10)
    ]


def test_filters_do_not_duplicate_regex_evaluation(spark):
    plan = get_physical_plan(
        create_requests_df(spark, EDGE_CASES).where("status = 404 AND url <> '/'")
    )
    assert plan.count("regexp_replace(") == 1


def test_counts_all_lines_and_quarantines_rejected_lines(spark, tmp_path, caplog):
    error_log_df = table(
        spark, "access_log", [(11, "error.log", "worker died"), (12, "error.log", "")]
    )
    stats = check_parsing(
        create_log_df(spark, EDGE_CASES, "a.log").union(error_log_df), str(tmp_path)
    )

    assert stats.columns[1:] == [
        "total",
        "parsed",
        "skipped",
        "bad_timestamp",
        "requests",
    ]
    assert rows(stats) == [("a.log", 10, 7, 3, 1, 6), ("error.log", 2, 0, 2, 0, 0)]
    quarantine = rows(spark.read.parquet(str(tmp_path / "quarantine")))
    assert [row[0] for row in quarantine] == [6, 7, 8, 9, 11, 12]
    assert quarantine[-2] == (11, "error.log", "worker died", "unparsed")
    assert "error.log" in caplog.text and "a.log" not in caplog.text
