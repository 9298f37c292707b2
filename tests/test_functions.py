"""Tests for column expressions. Inputs are synthetic, and many are intentionally malformed."""

import csv
import io
import ipaddress
import sys
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, transform

from tests.support import evaluate, rows, table
from trafficlens.functions import addresses, csv_text, filenames, metrics, text, times


def assert_function_results(spark, function, expected: dict) -> None:
    assert evaluate(spark, function, expected) == expected


def test_strip_removes_exactly_unicode_whitespace(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = [
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    ]
    assert_function_results(
        spark,
        text.strip,
        {f"{space}a{space}b{space}": f"a{space}b" for space in spaces},
    )
    assert_function_results(
        spark, text.strip, {"\u200ba": "\u200ba", "": "", None: None}
    )
    assert_function_results(
        spark, text.is_blank, {"".join(spaces): True, "": True, " a ": False}
    )


def test_to_number_accepts_only_finite_ascii_decimals(spark):
    valid = {
        "1": 1.0,
        " -2.5\t": -2.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1E3": 1000.0,
        "\u300090": 90.0,
    }
    invalid = [
        "nan",
        "inf",
        "Infinity",
        "5d",
        "5f",
        "1,204",
        "90%",
        "1e999",
        "0x1p3",
        "٣",
        "",
        None,
    ]
    assert_function_results(spark, text.to_number, {**valid, **dict.fromkeys(invalid)})


def test_integer_conversions_handle_fractions_and_64_bit_overflow(spark):
    assert_function_results(
        spark,
        text.to_truncated,
        {"12.7": 12, "-3.9": -3, "1e3": 1000, "1e19": None, "x": None},
    )
    max_long = 2**63 - 1
    assert_function_results(
        spark,
        text.to_integer,
        {"+40": 40, str(max_long): max_long, str(2**63): None, "1.5": None},
    )
    assert_function_results(
        spark,
        text.to_whole_number,
        {" 7 ": 7, "7.0": 7, "7e2": 700, "7.5": None, "AS7": None},
    )


def test_ipv4_to_long_accepts_only_strict_ipv4(spark):
    invalid = [
        "192.0.2.01",
        "192.0.2.256",
        "192.0.2",
        " 192.0.2.1",
        "192.0.2.1\n",
        "::c000:201",
    ]
    expected = {"0.0.0.0": 0, "192.0.2.1": 3221225985, "255.255.255.255": 2**32 - 1}
    assert_function_results(
        spark,
        addresses.ipv4_to_long,
        {**expected, **dict.fromkeys([*invalid, "10.1.*.*", None])},
    )


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["", "", "0", "1", "db8", "ffff", "00000", "g", "1.2.3.4"])
        ),
        min_size=300,
        max_size=300,
    )
)
def test_ipv6_digits_match_standard_library(spark, address_groups):
    def to_hex(address):
        try:
            return ipaddress.IPv6Address(
                f"::ffff:{address}" if address == "1.2.3.4" else address
            ).packed.hex()
        except ValueError:
            return None

    candidates = [":".join(groups) for groups in address_groups] + [
        "1:2:3:4:5:6:7:8",
        "1:2:3:4:5:6:7::",
        "::",
    ]
    expected = {address: to_hex(address) for address in candidates}
    assert_function_results(
        spark, lambda col: addresses.ipv6_digits(addresses.to_hex_groups(col)), expected
    )


def test_log_timestamps_convert_to_seoul_local_time(spark):
    expected = {
        "04/Oct/2025:20:00:00 -0500": datetime(2025, 10, 5, 10),
        "4/oCT/2025:1:2:3 +09:00": datetime(2025, 10, 4, 1, 2, 3),
        "29/Feb/2024:15:00:00 Z": datetime(2024, 3, 1),
        "01/Jan/2025:00:00:00 +1800": datetime(2024, 12, 31, 15),
        "01/Jul/1988:00:00:00 +0000": datetime(1988, 7, 1, 10),
        "09/Mar/2025:02:30:00 +0900": datetime(2025, 3, 9, 2, 30),
    }
    invalid = [
        "29/Feb/2025:00:00:00 +0900",
        "01/Jan/2025:24:00:00 +0900",
        "01/Jan/2025:23:59:60 +0900",
        "01/Jan/2025:00:00:00 +1801",
        "01/Jan/2025:00:00:00",
        "01/Foo/2025:00:00:00 +0900",
        "01/Jan/1677:00:00:00 +0900",
        "01/Jan/2262:00:00:00 +0900",
    ]
    expected.update(dict.fromkeys(invalid))
    assert_function_results(
        spark, lambda col: times.to_local_time(times.parse_log_time(col)), expected
    )


def test_summary_timestamps_must_be_iso_without_time_zone(spark):
    expected = {
        " 2025-10-01 ": datetime(2025, 10, 1),
        "2025-10-01T09:05": datetime(2025, 10, 1, 9, 5),
        "2025-10-01 09:05:07.25": datetime(2025, 10, 1, 9, 5, 7, 250000),
    }
    invalid = [
        "2025-02-30",
        "2025-10-01 24:00",
        "2025-10-01 09:05+09:00",
        "2025-1-1",
        "2025",
        None,
    ]
    assert_function_results(
        spark, times.parse_iso_time, {**expected, **dict.fromkeys(invalid)}
    )


def test_floor_time_ignores_session_daylight_saving_time(spark):
    def floor_to_minute(col):
        return times.floor_time(times.parse_iso_time(col), times.MINUTE)

    in_dst_gap = "2025-03-09 02:30:45"
    before_epoch = "1969-12-31 23:59:59"
    expected = {
        in_dst_gap: datetime(2025, 3, 9, 2, 30),
        before_epoch: datetime(1969, 12, 31, 23, 59),
    }
    assert_function_results(spark, floor_to_minute, expected)


def test_iso_week_handles_year_boundaries(spark):
    expected = {
        "2025-12-29": "2026W01",
        "2021-01-03": "2020W53",
        "2025-10-01": "2025W40",
        None: None,
    }
    assert_function_results(
        spark, lambda col: times.iso_week(col.cast("date")), expected
    )


def test_file_date_uses_last_eight_digits_of_stem(spark):
    expected = {
        "site-7/2025W40/ip_summary_20251001_access.csv": date(2025, 10, 1),
        "v2_ip_summary_2025.11.18.mp3": date(2025, 11, 18),
        "20251001": date(2025, 10, 1),
        ".20251001": date(2025, 10, 1),
    }
    undated = [
        "20251231_access2.log",
        "20251001/access.log",
        "16771231.csv",
        "access.log.20251001",
    ]
    assert_function_results(
        spark, filenames.file_date, {**expected, **dict.fromkeys(undated)}
    )


def test_export_date_uses_stem_before_first_underscore(spark):
    expected = {
        "in/20251223_checked_50.csv": date(2025, 12, 23),
        "20251223.csv": date(2025, 12, 23),
    }
    undated = [
        "checked_20251223.csv",
        "2025-12-23_x.csv",
        "120251223_x.csv",
        "20251332_x.csv",
    ]
    assert_function_results(
        spark, filenames.export_date, {**expected, **dict.fromkeys(undated)}
    )


def test_partition_directory_maps_to_source_log_path(spark):
    expected = {
        "w/log_file=a%2Fb+c.log/part-00001.csv": "w/a/b+c.log",
        "w/100%.csv": "w/100%.csv",
    }
    assert_function_results(spark, filenames.whole_file_path, expected)


def test_daily_and_weekly_error_percentages_round_differently(spark):
    errors, hits = F.col("errors"), F.col("hits")
    counts = table(spark, "errors bigint, hits bigint", [(23, 160), (1, 32)])
    percentages = counts.select(
        metrics.error_pct(errors, hits), metrics.weekly_error_pct(errors, hits)
    )
    assert rows(percentages) == [(3.12, 3.12), (14.37, 14.38)]


@pytest.mark.parametrize("minutes", [8.0, 8 - 1e-13, 8 + 1e-13])
def test_weekly_rpm_tolerates_floating_point_error_in_duration(spark, minutes):
    assert rows(spark.range(1).select(metrics.weekly_rpm(lit(1), lit(minutes)))) == [
        (0.12,)
    ]


def test_long_sum_returns_null_only_when_total_overflows(spark):
    values = [
        ("fits", 2**63 - 1),
        ("fits", 5),
        ("fits", -9),
        ("over", 2**63 - 1),
        ("over", 1),
    ]
    grouped = table(spark, "name string, size bigint", values).groupBy("name")
    assert rows(grouped.agg(metrics.long_sum("size"))) == [
        ("fits", 2**63 - 5),
        ("over", None),
    ]


@settings(max_examples=5, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.lists(st.text('a ,"\r\n가', max_size=4), min_size=2, max_size=4),
            min_size=1,
        ),
        min_size=40,
        max_size=40,
    )
)
def test_csv_text_round_trip(spark, files):
    expected = {}
    for records in files:
        buffer = io.StringIO()
        csv.writer(buffer).writerows(records)
        for prefix in ("", "\ufeff", " \n\r\n"):
            expected[prefix + buffer.getvalue()] = records

    def parse_csv(content):
        return transform(
            csv_text.csv_records(text.drop_byte_order_mark(content)), csv_text.csv_cells
        )

    assert_function_results(spark, parse_csv, expected)
    headers = {content: records[0] for content, records in expected.items()}
    assert_function_results(
        spark,
        lambda content: csv_text.csv_cells(
            csv_text.csv_header(text.drop_byte_order_mark(content))
        ),
        headers,
    )
