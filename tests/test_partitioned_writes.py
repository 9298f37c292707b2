"""Tests that tasks write partitioned output without buffering and sorting rows. All lines are synthetic."""

from contextlib import ExitStack
from datetime import date

import pytest

from tests.events import recorded_events, get_sorts_before_writes
from tests.support import line, create_log_df, rows, table
from trafficlens import execution
from trafficlens.operators.owners import build_owner_lookup
from trafficlens.plans import request_store
from trafficlens.plans.ingest import split_domestic
from trafficlens.plans.retention import apply_retention, read_daily_traffic


@pytest.fixture
def blocks(spark):
    return table(spark, "asn_blocks", [("192.0.2.0/24", "64500", "Korea Telecom")])


def test_task_can_write_more_partitions_than_open_file_limit(spark, tmp_path):
    num_partitions = execution.OPEN_FILES_PER_TASK + 5
    input_df = spark.range(500, numPartitions=1).selectExpr(
        "id", f"int(id % {num_partitions}) AS part"
    )
    with execution.partitioned_writer(input_df, "part") as writer:
        writer.parquet(str(tmp_path / "table"))
    assert rows(spark.read.parquet(str(tmp_path / "table"))) == rows(input_df)
    assert len(list(tmp_path.glob("table/*/part-*"))) == num_partitions


def test_session_setting_persists_until_last_overlapping_context_exits(spark):
    with ExitStack() as stack:
        with execution.session_settings(spark, {"test.shared": "ours"}):
            stack.enter_context(
                execution.session_settings(spark, {"test.shared": "ours"})
            )
        assert spark.conf.get("test.shared", None) == "ours"
    assert spark.conf.get("test.shared", None) is None


def test_load_logs_does_not_sort_before_writing(spark, tmp_path, blocks):
    log_df = create_log_df(spark, [line(), line(second=86_400), "junk"])
    store_dir = str(tmp_path / "store")
    with recorded_events(spark, tmp_path / "events") as events:
        request_store.load_logs(log_df, build_owner_lookup(blocks), store_dir)
    assert get_sorts_before_writes(events) == []
    stored = request_store.read_requests(spark, store_dir)
    assert rows(stored, "request_date") == [(date(2025, 10, 4),), (date(2025, 10, 5),)]
    assert rows(request_store.read_quarantine(spark, store_dir), "line_text") == [
        ("junk",)
    ]


def test_split_domestic_does_not_sort_before_writing(spark, tmp_path, blocks):
    log_df = create_log_df(spark, [line(), line("198.51.100.1"), line()])
    with recorded_events(spark, tmp_path / "events") as events:
        counts = split_domestic(log_df, blocks, str(tmp_path / "split"))
    assert get_sorts_before_writes(events) == []
    assert rows(counts, "before_rows", "after_rows", "domestic_rows") == [(3, 1, 2)]


def test_retention_does_not_sort_when_archiving_or_compacting(spark, tmp_path, blocks):
    dirs = (str(tmp_path / "store"), str(tmp_path / "archive"))
    owner_lookup = build_owner_lookup(blocks)
    for name in ("a.log", "b.log"):
        request_store.load_logs(
            create_log_df(spark, [line(), line(second=86_400)], name),
            owner_lookup,
            dirs[0],
        )
    with recorded_events(spark, tmp_path / "events") as events:
        apply_retention(spark, *dirs, date(2025, 10, 6), days_kept=1)
    assert get_sorts_before_writes(events) == []
    daily_traffic = rows(
        read_daily_traffic(spark, *dirs), "request_date", "hits", "kept_requests"
    )
    assert daily_traffic == [(date(2025, 10, 4), 2, 0), (date(2025, 10, 5), 2, 2)]
