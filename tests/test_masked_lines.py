"""Tests for masked log line formatting and generated code size. All lines are synthetic."""

import re
from datetime import datetime
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col

from tests.support import line, create_log_df, rows, table
from trafficlens.functions.times import REPORTING_ZONE, format_log_time
from trafficlens.plans.masking import mask_lines

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8000


def test_masking_codegen_stays_below_jit_method_size_limit(spark, capsys):
    mask_lines(create_log_df(spark, [line()])).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize(
    "zone", [REPORTING_ZONE, "UTC", "Asia/Kathmandu", "America/St_Johns"]
)
def test_format_log_time_includes_month_name_and_utc_offset(spark, zone):
    years = (1988, 1999, 2000, 2025, 2099, 2100)
    timestamps = [
        datetime(year, month, 9, 11, month, 5)
        for year in years
        for month in range(1, 13)
    ]
    input_df = table(spark, "time timestamp_ntz", [(ts,) for ts in [None, *timestamps]])
    expected = [
        (ts, f"{ts.replace(tzinfo=ZoneInfo(zone)):%d/%b/%Y:%H:%M:%S %z}")
        for ts in timestamps
    ]
    assert rows(input_df.withColumn("text", format_log_time(col("time"), zone))) == [
        (None, None),
        *expected,
    ]
