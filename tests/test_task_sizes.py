"""Test that larger inputs increase task count rather than task size. All log lines are synthetic."""

from datetime import date

import pytest

from tests.events import max_broadcast_rows, recorded_events
from tests.support import time_after_noon, line, rows, table, write_table
from trafficlens.execution import (
    BROADCAST_LIMIT_SETTING,
    DEFAULT_BROADCAST_LIMIT,
    materialize,
)
from trafficlens.operators.owners import build_owner_lookup
from trafficlens.operators.parsing import parse_requests
from trafficlens.operators.reputation import list_entries
from trafficlens.operators.reputation_review import scores_from_entries
from trafficlens.sources.tables import SCHEMAS
from trafficlens.streaming import alerts, break_ins, counters, lookback, sources

NUM_FILES = 8
CLIENTS = [f"10.0.{high}.{low}" for high in range(2) for low in range(200)]


@pytest.fixture
def backlog(spark, settings, tmp_path):
    """Return a stream of one 401 request per client, with more input splits than shuffle partitions."""
    settings(
        {
            "spark.sql.shuffle.partitions": 1,
            "spark.sql.files.maxPartitionBytes": "1m",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1,
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": 1,
        }
    )
    records = [
        (line_id, "a.log", line(ip, status=401)) for line_id, ip in enumerate(CLIENTS)
    ]
    for file_index in range(NUM_FILES):
        write_table(
            tmp_path / f"inbox/{file_index}.parquet",
            "access_log",
            records[file_index::NUM_FILES],
        )
    return sources.stream_log_lines(spark, str(tmp_path / "inbox")).transform(
        parse_requests
    )


@pytest.fixture
def job(tmp_path):
    return str(tmp_path / "job")


def max_task_shuffle_records(events):
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    return max(
        metrics["Shuffle Read Metrics"]["Total Records Read"]
        for metrics in task_metrics
    )


def test_daily_summary_distributes_backlog_across_tasks(spark, tmp_path, backlog, job):
    with recorded_events(spark, tmp_path / "events") as events:
        counters.start_daily_summary(backlog, job).awaitTermination()
    assert max_task_shuffle_records(events) < len(CLIENTS) / 2
    assert rows(counters.read_daily_summary(spark, job), "ip", "hits") == [
        (ip, 1) for ip in sorted(CLIENTS)
    ]
    assert (
        spark.conf.get(
            "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
        )
        is None
    )


def test_break_in_detection_distributes_backlog_across_tasks(
    spark, tmp_path, backlog, job
):
    attempts = [line(CLIENTS[0], status=401)] * 4 + [line(CLIENTS[0], second=1)]
    write_table(
        tmp_path / "inbox/last.parquet",
        "access_log",
        [(None, "a.log", text) for text in attempts],
    )
    with recorded_events(spark, tmp_path / "events") as events:
        break_ins.start_break_in_watch(backlog, job).awaitTermination()
    assert max_task_shuffle_records(events) < len(CLIENTS) / 2
    assert rows(break_ins.read_break_ins(spark, job), "ip", "refusals") == [
        (CLIENTS[0], 5)
    ]


def test_lookback_distributes_backlog_across_tasks(spark, tmp_path, backlog, job):
    write_table(
        tmp_path / "exports/a.parquet",
        "reputation_updates",
        [("20251005_a.csv", CLIENTS[0], "90")],
    )
    exports_df = sources.stream_table(
        spark, str(tmp_path / "exports"), SCHEMAS["reputation_updates"]
    )
    initial_scores_df = scores_from_entries(
        list_entries(table(spark, "reputation", [])), time_after_noon(0).date()
    )
    with recorded_events(spark, tmp_path / "events") as events:
        lookback.start_lookback(
            backlog, exports_df, initial_scores_df, job
        ).awaitTermination()
    assert max_task_shuffle_records(events) < len(CLIENTS) / 2
    assert rows(lookback.read_lookback(spark, job), "ip", "hits") == [(CLIENTS[0], 1)]


def test_lookup_queue_distributes_backlog_across_tasks(spark, tmp_path, backlog, job):
    static_lookups = build_owner_lookup(table(spark, "asn_blocks", [])), list_entries(
        table(spark, "reputation", [])
    )
    with recorded_events(spark, tmp_path / "events") as events:
        alerts.start_lookup_queue(backlog, *static_lookups, job).awaitTermination()
    assert max_task_shuffle_records(events) < len(CLIENTS) / 2
    assert rows(alerts.read_lookup_queue(spark, job), "line_id", "ip") == list(
        enumerate(CLIENTS)
    )


@pytest.fixture
def long_list(spark):
    """Return an empty owner lookup and an abuse list of the first client plus many IPs with no traffic."""
    listed_ips = [
        CLIENTS[0],
        *(f"10.1.{high}.{low}" for high in range(10) for low in range(200)),
    ]
    entries = list_entries(table(spark, "reputation", [(ip,) for ip in listed_ips]))
    return build_owner_lookup(table(spark, "asn_blocks", [])), materialize(entries)


def test_small_batch_is_queued_without_shuffling_or_broadcasting_abuse_list(
    spark, tmp_path, long_list, backlog, job
):
    with recorded_events(spark, tmp_path / "events") as events:
        alerts.start_lookup_queue(backlog, *long_list, job).awaitTermination()
    assert (
        rows(alerts.read_lookup_queue(spark, job), "line_id", "ip")
        == list(enumerate(CLIENTS))[1:]
    )
    assert max_broadcast_rows(events) == len(CLIENTS)
    assert max_task_shuffle_records(events) < len(CLIENTS) / 2


@pytest.mark.parametrize("broadcast_limit", [0, DEFAULT_BROADCAST_LIMIT])
def test_large_batch_joins_abuse_list_and_queue_across_tasks(
    spark, settings, tmp_path, monkeypatch, long_list, backlog, job, broadcast_limit
):
    monkeypatch.setattr(alerts, "ADDRESSES_PER_TASK", 50, raising=False)
    settings({BROADCAST_LIMIT_SETTING: broadcast_limit})
    alerts.start_lookup_queue(backlog, *long_list, job).awaitTermination()
    next_batch = list(enumerate([*CLIENTS[:60], "10.1.0.0", "10.2.0.0"], len(CLIENTS)))
    write_table(
        tmp_path / "inbox/later.parquet",
        "access_log",
        [(n, "b.log", line(ip)) for n, ip in next_batch],
    )
    with recorded_events(spark, tmp_path / "events") as events:
        alerts.start_lookup_queue(backlog, *long_list, job).awaitTermination()
    queued = rows(alerts.read_lookup_queue(spark, job), "line_id", "ip")
    assert queued == [*enumerate(CLIENTS), next_batch[-1]][1:]
    assert max_broadcast_rows(events) == 0
    assert max_task_shuffle_records(events) < 2 * alerts.ADDRESSES_PER_TASK


@pytest.mark.parametrize(
    ("start", "read", "hits"),
    [
        (counters.start_per_minute_hits, counters.read_per_minute_hits, "hits_per_min"),
        (counters.start_daily_summary, counters.read_daily_summary, "hits"),
    ],
)
def test_large_count_table_is_merged_across_tasks(
    spark, tmp_path, monkeypatch, backlog, job, start, read, hits
):
    monkeypatch.setattr("trafficlens.sinks.store.ROWS_PER_TASK", 50, raising=False)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    start(backlog, job).awaitTermination()
    write_table(
        tmp_path / "inbox/late.parquet",
        "access_log",
        [(None, "b.log", line(ip)) for ip in CLIENTS],
    )
    start(backlog, job).awaitTermination()
    with recorded_events(spark, tmp_path / "events") as events:
        assert rows(read(spark, job), "ip", hits) == [(ip, 2) for ip in sorted(CLIENTS)]
    assert max_task_shuffle_records(events) < len(CLIENTS) / 2


@pytest.fixture
def small_merges(spark, monkeypatch):
    """Lower the task size and parallelism so a few hundred stored rows count as a large table."""
    monkeypatch.setattr("trafficlens.sinks.store.ROWS_PER_TASK", 50)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)


def test_large_break_in_table_is_merged_across_tasks(
    spark, tmp_path, small_merges, backlog, job
):
    def run_batch(name, log_lines):
        write_table(
            tmp_path / f"inbox/{name}.parquet",
            "access_log",
            [(None, name, text) for text in log_lines],
        )
        break_ins.start_break_in_watch(backlog, job).awaitTermination()

    run_batch(
        "b.log",
        [line(ip, 1, status=401) for ip in CLIENTS] * 4
        + [line(ip, 9) for ip in CLIENTS],
    )
    run_batch("c.log", [line(ip, -1, status=403) for ip in CLIENTS])
    with recorded_events(spark, tmp_path / "events") as events:
        actual = rows(
            break_ins.read_break_ins(spark, job), "ip", "refusals", "first_refusal"
        )
    assert actual == [(ip, 6, time_after_noon(-1)) for ip in sorted(CLIENTS)]
    assert max_task_shuffle_records(events) < len(CLIENTS) / 2


def test_large_lookback_table_is_merged_across_tasks(
    spark, tmp_path, small_merges, backlog, job
):
    initial_scores_df = scores_from_entries(
        list_entries(table(spark, "reputation", [])), time_after_noon(0).date()
    )
    scanner_ip = CLIENTS[0]
    probe_paths = [f"/probe{i}" for i in range(len(CLIENTS))]
    for day in ("20251006", "20251005"):
        updates = [(f"{day}_a.csv", ip, "90") for ip in CLIENTS]
        records = [(None, "b.log", line(scanner_ip, url=path)) for path in probe_paths]
        write_table(tmp_path / f"exports/{day}.parquet", "reputation_updates", updates)
        write_table(tmp_path / f"inbox/{day}.parquet", "access_log", records)
        exports_df = sources.stream_table(
            spark, str(tmp_path / "exports"), SCHEMAS["reputation_updates"]
        )
        lookback.start_lookback(
            backlog, exports_df, initial_scores_df, job
        ).awaitTermination()
    with recorded_events(spark, tmp_path / "events") as events:
        actual = rows(
            lookback.read_lookback(spark, job), "ip", "path", "hits", "first_listed"
        )
    expected_hits = [(ip, "/", 1) for ip in CLIENTS] + [
        (scanner_ip, path, 2) for path in probe_paths
    ]
    assert actual == [(*row, date(2025, 10, 5)) for row in sorted(expected_hits)]
    assert max_task_shuffle_records(events) < len(CLIENTS) / 2
