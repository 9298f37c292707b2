"""Tests for casting, validating, aggregating and flagging synthetic daily summaries."""

from datetime import date

import pytest

from tests.samples import SUMMARY_FILES
from tests.support import collect_tuples, line, create_requests_df, rows, table
from trafficlens.operators import flag_review
from trafficlens.operators.csv_records import split_records
from trafficlens.operators.flags import Thresholds
from trafficlens.operators.owners import build_owner_index
from trafficlens.operators.reputation import list_entries
from trafficlens.operators.rollup import (
    RollupRules,
    clean_daily_rows,
    sort_rollup,
    weekly_rollup,
)
from trafficlens.operators.summary_files import accepted_cells, validate_files

FAST = ("60", "0", "0")
SCANNING = ("10", "7", "0")
FAILING = ("10", "0", "1")
QUIET = ("5", "0", "0")


def create_daily_df_from_files(spark, files):
    return clean_daily_rows(
        accepted_cells(split_records(table(spark, "summary_files", files.items())))
    )


def create_daily_df_from_days(spark, days):
    """Build daily summaries from (date, IP, traffic profile) tuples, each with a one-minute duration."""
    raw_rows = [
        (f"{day}.csv", "dur_min", ip, hits, None, None, *errors)
        for day, ip, (hits, *errors) in days
    ]
    return clean_daily_rows(table(spark, "daily_summaries", raw_rows))


def create_list_entries_df(spark, scores):
    return list_entries(
        table(spark, "ip_address string, abuse_confidence_score string", scores)
    )


def test_sum_mode_adds_daily_durations(spark):
    rollup_df = sort_rollup(
        weekly_rollup(create_daily_df_from_files(spark, SUMMARY_FILES))
    )
    metric_columns = (
        "hits_week",
        "pct_4xx_week",
        "pct_5xx_week",
        "days_active",
        "dur_min_week",
        "rpm_week",
    )
    assert collect_tuples(rollup_df, "ip", *metric_columns, "flags") == [
        ("192.0.2.1", 1200, 70.0, 0.0, 2, 20.0, 60.0, "HIGH_RPM,SCANNER_LIKE"),
        ("192.0.2.2", 1000, 0.0, 5.0, 1, 1000.0, 1.0, "SERVER_ERROR_FOCUS"),
        ("192.0.2.3", 32, 3.12, 0.0, 1, 1.0, 32.0, ""),
        ("192.0.2.5", 10, 0.0, 10.0, 1, None, None, "SERVER_ERROR_FOCUS"),
        ("192.0.2.4", 0, 0.0, 0.0, 1, 1.0, 0.0, ""),
    ]


def test_span_mode_counts_idle_time(spark):
    rollup_df = weekly_rollup(
        create_daily_df_from_files(spark, SUMMARY_FILES), rules=RollupRules("span")
    )
    assert rows(rollup_df, "ip", "dur_min_week", "rpm_week", "flags") == [
        ("192.0.2.1", 1450.0, 0.83, "SCANNER_LIKE"),
        ("192.0.2.2", 1000.0, 1.0, "SERVER_ERROR_FOCUS"),
        ("192.0.2.3", 1.0, 32.0, ""),
        ("192.0.2.4", 30.0, 0.0, ""),
        ("192.0.2.5", None, None, "SERVER_ERROR_FOCUS"),
    ]


def test_thresholds_are_configurable_and_mode_is_validated(spark):
    rules = RollupRules(
        thresholds=Thresholds(rpm=32, pct_4xx=71, pct_5xx=11, cnt_5xx=51)
    )
    flagged_df = weekly_rollup(
        create_daily_df_from_files(spark, SUMMARY_FILES), rules=rules
    ).where("flags <> ''")
    assert rows(flagged_df, "ip", "flags") == [
        ("192.0.2.1", "HIGH_RPM"),
        ("192.0.2.3", "HIGH_RPM"),
    ]
    with pytest.raises(ValueError, match="duration mode"):
        RollupRules("mean")


def test_columns_are_resolved_from_each_file_header(spark):
    csv_text = '\ufeff"a,dur_min",last_seen,"IP",first_seen,hits\r\n\r\nx,," a,""b""",,2.9,surplus\r\nshort'
    rollup_df = weekly_rollup(
        create_daily_df_from_files(spark, {"one.csv": csv_text, "copy.csv": csv_text})
    )
    assert rows(
        rollup_df, "ip", "hits_week", "cnt_4xx_week", "days_active", "dur_min_week"
    ) == [
        (None, 0, 0, 0, None),
        (' a,"b"', 4, 0, 0, None),
    ]


def test_validation_accepts_rejects_or_ignores_files(spark):
    header = "IP,hits,first_seen,last_seen\n"
    files = {
        "_20251117.csv": f'\n{header}a,1\n \n"two\nlines",2\na,1',
        "bare.csv": header,
        "empty.csv": "",
        "loose.csv": "ip,hits, first_seen,last_seen\na,1",
        "old/.trash/a.csv": header,
        "upper.CSV": header,
    }
    assert rows(
        validate_files(split_records(table(spark, "summary_files", files.items())))
    ) == [
        (
            "_20251117.csv",
            "_20251117",
            date(2025, 11, 17),
            "2025W47",
            "accepted",
            "",
            3,
        ),
        ("bare.csv", "bare", None, None, "accepted", "", 0),
        (
            "empty.csv",
            "empty",
            None,
            None,
            "refused",
            "IP,hits,first_seen,last_seen",
            None,
        ),
        ("loose.csv", "loose", None, None, "refused", "IP,first_seen", None),
        ("old/.trash/a.csv", "a", None, None, "ignored", None, None),
        ("upper.CSV", "upper", None, None, "ignored", None, None),
    ]


def test_flag_changes_compare_only_consecutive_weeks(spark):
    previous_week = [(20251228, ip, FAST) for ip in ("keeps", "calms", "leaves", None)]
    current_week = [
        (20251229, "keeps", FAST),
        (20260104, "calms", SCANNING),
        (20260101, "new", FAILING),
    ]
    nonadjacent = [(20260112, "keeps", FAST), ("undated", "leaves", FAST)]
    assert rows(
        flag_review.flag_changes(
            create_daily_df_from_days(spark, previous_week + current_week + nonadjacent)
        )
    ) == [
        ("2026W01", "calms", "HIGH_RPM", "cleared", 60, 10),
        ("2026W01", "calms", "SCANNER_LIKE", "raised", 60, 10),
        ("2026W01", "keeps", "HIGH_RPM", "kept", 60, 60),
        ("2026W01", "leaves", "HIGH_RPM", "gone", 60, None),
        ("2026W01", "new", "SERVER_ERROR_FOCUS", "raised", None, 10),
    ]


def test_unflagged_or_missing_date_ends_streak(spark):
    profiles = {1: FAILING, 2: FAST, 3: FAST, 4: QUIET, 5: FAST, 6: FAST, 8: FAST}
    daily_df = create_daily_df_from_days(
        spark, [(20251200 + day, "a", profile) for day, profile in profiles.items()]
    )
    streak = (
        "a",
        date(2025, 12, 1),
        date(2025, 12, 3),
        3,
        130,
        "HIGH_RPM,SERVER_ERROR_FOCUS",
    )
    assert rows(flag_review.find_repeat_offenders(daily_df)) == [streak]


def test_flags_are_compared_with_abuse_list(spark):
    profiles = {
        "A": FAST,
        "b": FAST,
        "c": QUIET,
        " 10.0.0.1": FAST,
        "10.0.1.1": FAST,
        None: FAST,
    }
    rollup_df = weekly_rollup(
        create_daily_df_from_days(spark, [(20251201, *row) for row in profiles.items()])
    )
    entries_df = create_list_entries_df(
        spark, [("a", "49"), (" a", "50"), ("b", "n/a"), ("c", "1"), (None, "99")]
    )

    assert rows(flag_review.flag_reputation_agreement(rollup_df, entries_df)) == [
        ("", "below_50", 1, 5, 1.0),
        ("HIGH_RPM", "50_or_more", 1, 60, 0.2),
        ("HIGH_RPM", "unlisted", 3, 180, 0.6),
        ("HIGH_RPM", "unscored", 1, 60, 0.2),
    ]
    sweep = rows(flag_review.threshold_sweep(rollup_df, entries_df))
    assert len(sweep) == 81
    assert {(row[0], *row[4:]) for row in sweep} == {
        (30, 5, 300, 2, 1),
        (60, 5, 300, 2, 1),
        (120, 0, 0, 0, 3),
    }
    blocks_df = table(
        spark, "asn_blocks", [("10.0.0.0/24", "1", "Far"), ("10.0.1.0/24", "2", "KT")]
    )
    suspects_df = flag_review.find_unlisted_suspects(
        rollup_df, build_owner_index(blocks_df), entries_df
    )
    assert rows(suspects_df, "ip", "asn", "org") == [(" 10.0.0.1", 1, "Far")]


def test_calendar_weeks_sum_daily_durations(spark):
    saturday, sunday, monday = (day * 86400 for day in range(3))
    log_lines = [
        line(second=second) for second in [saturday] * 60 + [sunday] * 60 + [monday]
    ]
    weekly_df = flag_review.calendar_week_flags(create_requests_df(spark, log_lines))
    assert rows(
        weekly_df, "week", "hits_week", "days_active", "dur_min_week", "flags"
    ) == [
        ("2025W40", 120, 2, 2.0, "HIGH_RPM"),
        ("2025W41", 1, 1, 1.0, ""),
    ]


def test_foreign_top_ips_excludes_domestic_ips(spark):
    request_args = [("10.0.0.1", 0)] * 9 + [
        ("Host", 0),
        ("Host", 1),
        ("Host", 60),
        ("b", 0),
        ("a", 0),
    ]
    requests_df = create_requests_df(spark, (line(*args) for args in request_args))
    owner_index = build_owner_index(
        table(spark, "asn_blocks", [("10.0.0.0/8", "1", "KORNET")])
    )
    top_df = flag_review.foreign_top_ips(
        requests_df,
        owner_index,
        create_list_entries_df(spark, [("host", "7")] * 2),
        n=2,
    )
    assert rows(top_df, "position", "ip", "hits", "peak_per_min", "list_score") == [
        (1, "Host", 3, 2, 7.0),
        (2, "a", 1, 1, None),
    ]
