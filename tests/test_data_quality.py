"""Tests for data quality checks, using intentionally corrupted synthetic input."""

from datetime import date

from tests.support import time_after_noon, line, create_log_df, rows, table
from trafficlens.operators import data_quality
from trafficlens.operators.parsing import parse_requests


def test_files_are_duplicates_when_half_of_smaller_file_overlaps(spark):
    ips_by_file = {"a": "1234", "b": "44321", "c": "12xyz", "d": "1uvw", "e": "4"}
    summary_rows = [
        (name, "", ip, "1", "t", "t") for name, ips in ips_by_file.items() for ip in ips
    ]
    summary_rows += [(name, "", None, "1", "t", "t") for name in ips_by_file]
    assert rows(
        data_quality.find_duplicate_summary_files(
            table(spark, "daily_summaries", summary_rows)
        )
    ) == [
        ("a", "b", 4, 4, 4, True),
        ("a", "c", 4, 5, 2, False),
        ("a", "e", 4, 1, 1, False),
        ("b", "c", 4, 5, 2, False),
        ("b", "e", 4, 1, 1, False),
    ]


def test_lateness_is_measured_against_max_preceding_event_time(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    seconds_by_file = {
        "20251004.log": [0, 500, 440, 439, 600, -50_000],
        "access.log": [90_000, 0],
    }
    log_rows = [
        (name, line(second=second))
        for name in seconds_by_file
        for second in seconds_by_file[name]
    ]
    log_df = table(
        spark, "access_log", [(100**n, *row) for n, row in enumerate(log_rows)][::-1]
    )
    day = date(2025, 10, 4)
    assert rows(data_quality.log_date_drift(parse_requests(log_df))) == [
        ("20251004.log", 6, day, day, True, 1, 2, 50_600),
        ("access.log", 2, None, day, False, 1, 1, 90_000),
    ]


def test_only_identical_request_lines_are_duplicates(spark):
    first_log_df = create_log_df(
        spark, [line(), "junk", line() + " ", line(), "junk", line(second=1)], "a.log"
    )
    log_df = first_log_df.union(table(spark, "access_log", [(99, "b.log", line())]))
    assert rows(data_quality.find_duplicate_lines(log_df)) == [
        (1, 99, "192.0.2.1", time_after_noon(0), 3, 2)
    ]


def test_detects_clients_misattributed_to_dash_or_proxy(spark):
    prefixes = [
        "192.0.2.1 - -",
        " 192.0.2.1 - -",
        "192.0.2.1, 10.0.0.9",
        "192.0.2.1 ",
        "999.0.2.1 - -",
    ]
    prefixes.append("192.0.2.1, 192.0.2.1")
    log_df = create_log_df(
        spark, [*(line(prefix, status=404) for prefix in prefixes), "192.0.2.1 junk"]
    )
    assert rows(
        data_quality.find_misattributed_clients(log_df),
        "ip",
        "logged_ip",
        "hits",
        "cnt_4xx",
    ) == [
        ("192.0.2.1", "-", 2, 2),
        ("192.0.2.1", "10.0.0.9", 1, 1),
    ]


def test_audit_counts_each_summary_row_issue_and_correction(spark):
    early = "2025-10-01 09:00"
    late = "2025-10-01 10:00"
    expected_issues = {
        ("a", "5", early, late, "4", "1", "60"): "",
        (
            "a ",
            "5",
            late,
            early,
            "4",
            "2",
            "0.5",
        ): "padded_address excess_errors swapped_times raised_duration",
        (" ", "many", early, "never", "0", "0", "1"): "no_address bad_hits bad_times",
        (
            None,
            "0",
            None,
            late,
            None,
            "0",
            None,
        ): "no_address bad_hits bad_error_count bad_times bad_duration",
        (
            "b",
            "1",
            early,
            late,
            "9e18",
            "9e18",
            "absent",
        ): "excess_errors derived_duration",
        ("c", "100.7", early, late, "junk", "-5", "junk"): (
            "bad_error_count truncated_count negative_count bad_duration"
        ),
    }
    summary_rows = [
        (
            str(i),
            "IP" if row[-1] == "absent" else "IP,dur_min",
            *row[:-1],
            None,
            None,
            row[-1],
        )
        for i, row in enumerate(expected_issues)
    ]
    audit_df = data_quality.audit_summary_rows(
        table(spark, "daily_summaries", summary_rows)
    )
    actual_issues = [
        " ".join(name for name, count in zip(audit_df.columns[2:], row[2:]) if count)
        for row in rows(audit_df)
    ]
    assert actual_issues == list(expected_issues.values())
