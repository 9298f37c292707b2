"""Test streaming jobs on synthetic lines and files. Most tests restart the query after each batch."""

import os
import random
import time
from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from tests.samples import SUMMARY_FILES
from tests.support import (
    time_after_noon,
    line,
    create_requests_df,
    rows,
    table,
    write_files,
    write_table,
)
from trafficlens.filesystem import Location
from trafficlens.functions.requests import request_date
from trafficlens.operators import traffic
from trafficlens.operators.break_ins import access_attempts, find_break_ins
from trafficlens.operators.owners import build_owner_lookup
from trafficlens.operators.parsing import parse_requests
from trafficlens.operators.reputation import list_entries
from trafficlens.operators.reputation_review import scores_from_entries
from trafficlens.operators.sessions import SESSION_COLUMNS, sessionize_requests
from trafficlens.sinks import store
from trafficlens.streaming import (
    alerts,
    break_ins,
    counters,
    enrichment,
    lookback,
    sessions,
    sources,
    weekly,
)

DAY = 86400
MIDNIGHT = DAY // 2


@pytest.fixture
def job(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a function that writes lines to the source directory and returns a stream of all its requests."""
    line_ids, batch_ids = count(1), count(1)

    def write_batch(*log_lines, prefix=""):
        records = [(next(line_ids), "a.log", text) for text in log_lines]
        write_table(
            tmp_path / f"inbox/{prefix}{next(batch_ids)}.parquet", "access_log", records
        )
        return sources.stream_log_lines(spark, str(tmp_path / "inbox")).transform(
            parse_requests
        )

    return write_batch


@pytest.fixture
def owners(spark):
    blocks = [("192.0.2.0/24", "1", "KT"), ("203.0.113.0/24", "2", "Far")]
    return build_owner_lookup(table(spark, "asn_blocks", blocks))


@pytest.fixture
def entries(spark):
    scores = [("Bot", "50"), ("bot ", "3"), ("10.0.0.1", "49")]
    return list_entries(
        table(spark, "ip_address string, abuse_confidence_score string", scores)
    )


@pytest.mark.parametrize(
    ("start", "read", "in_batch"),
    [
        (
            counters.start_per_minute_hits,
            counters.read_per_minute_hits,
            traffic.per_minute_hits,
        ),
        (
            counters.start_daily_summary,
            counters.read_daily_summary,
            lambda requests: traffic.ip_summary(requests, [request_date()]),
        ),
        (
            sessions.start_sessions,
            sessions.read_sessions,
            lambda requests: sessionize_requests(requests).select(*SESSION_COLUMNS),
        ),
        (
            break_ins.start_break_in_watch,
            break_ins.read_break_ins,
            lambda requests: find_break_ins(access_attempts(requests)),
        ),
    ],
)
def test_streaming_matches_batch_with_late_data(
    spark, deliver, job, start, read, in_batch
):
    rng = random.Random(9)

    def generate_lines(start_second, num_lines):
        events = (
            (rng.choice("ab"), start_second + rng.randrange(2000))
            for _ in range(num_lines)
        )
        return [line(*event, status=rng.choice([200, 401, 401])) for event in events]

    batches = [
        ["junk"],
        generate_lines(MIDNIGHT, 60) + generate_lines(5 * DAY, 5),
        generate_lines(MIDNIGHT - 2000, 60),
        generate_lines(MIDNIGHT - 1000, 30) + generate_lines(-9000 * DAY, 2),
    ]
    for batch in batches:
        start(deliver(*batch), job).awaitTermination()
    expected = rows(
        in_batch(
            create_requests_df(spark, [text for batch in batches for text in batch])
        )
    )
    assert expected and rows(read(spark, job)) == expected


def test_late_line_merges_sessions_across_midnight(spark, deliver, job):
    def run_batch(*seconds):
        requests = deliver(*(line(second=MIDNIGHT + second) for second in seconds))
        sessions.start_sessions(requests, job).awaitTermination()
        return rows(sessions.read_sessions(spark, job), "first_seen", "hits")

    two_day_offsets = range(1700, 2 * DAY, 1800)
    assert run_batch(-1900, *two_day_offsets) == [
        (time_after_noon(MIDNIGHT - 1900), 1),
        (time_after_noon(MIDNIGHT + 1700), 96),
    ]
    assert run_batch(-100) == [(time_after_noon(MIDNIGHT - 1900), 98)]
    assert run_batch(DAY // 2, -3701) == [
        (time_after_noon(MIDNIGHT - 3701), 1),
        (time_after_noon(MIDNIGHT - 1900), 99),
    ]


@pytest.mark.parametrize("committed", [False, True])
def test_batch_is_counted_exactly_once_on_failure_before_or_after_commit(
    spark, deliver, job, monkeypatch, committed
):
    original_move = Location.move_to

    def fail_move(source, target):
        if committed:
            original_move(source, target)
        raise OSError("the machine is gone")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Location, "move_to", fail_move)
        counters.start_daily_summary(deliver(line(), line()), job).awaitTermination()
    counters.start_daily_summary(deliver(line(second=-9)), job).awaitTermination()
    assert rows(counters.read_daily_summary(spark, job), "hits", "first_seen") == [
        (3, time_after_noon(-9))
    ]


def test_enrichment_routes_logs_of_any_age_to_domestic_foreign_or_quarantine(
    spark, tmp_path, owners, job
):
    for name, text in {
        "a.log": f"{line()}\njunk",
        "web 2/a.log": line("203.0.113.5"),
    }.items():
        lines_df = sources.stream_log_files(
            spark, write_files(tmp_path / "logs", {name: text})
        )
        if name != "a.log":
            os.utime(tmp_path / "logs" / name, (DAY, DAY))
        enrichment.start_enrichment(lines_df, owners, job).awaitTermination()

    assert enrichment.read_requests(spark, job).count() == 2
    foreign_df = enrichment.read_requests(spark, job, [enrichment.FOREIGN])
    assert rows(foreign_df, "log_file", "ip", "org") == [
        ("web 2/a.log", "203.0.113.5", "Far")
    ]
    assert rows(enrichment.read_quarantine(spark, job)) == [
        (None, "a.log", "junk", "unparsed")
    ]


def test_rate_alert_fires_once_in_batch_that_reaches_threshold(
    spark, deliver, owners, job
):
    def run_batch(*seconds):
        requests = deliver(
            *(line(ip, s) for s in seconds for ip in ("203.0.113.5", "192.0.2.1"))
        )
        alerts.start_rate_alerts(requests, owners, job, flood_rate=3).awaitTermination()
        return rows(alerts.read_rate_alerts(spark, job))

    first_alert, second_alert = (
        (date(2025, 10, day), "203.0.113.5", 2, "Far") for day in (4, 5)
    )
    assert run_batch(58, 59, 60) == []
    assert run_batch(DAY, 0) == [first_alert]
    assert run_batch(1, 61, 62, DAY, DAY) == [first_alert, second_alert]


def test_unknown_foreign_ip_is_queued_once(spark, deliver, owners, entries, job):
    excluded_lines = [line(ip) for ip in ("192.0.2.1", "10.0.0.1", "::1")]
    for batch in (
        [line("203.0.113.5", 9), line("203.0.113.5", 1), *excluded_lines],
        [line("203.0.113.5", 0), line("10.0.0.2", 400 * DAY)],
    ):
        requests = deliver(*batch)
        alerts.start_lookup_queue(requests, owners, entries, job).awaitTermination()
    assert rows(alerts.read_lookup_queue(spark, job)) == [
        ("10.0.0.2", 7, time_after_noon(400 * DAY), None, None),
        ("203.0.113.5", 1, time_after_noon(9), 2, "Far"),
    ]


def test_running_stream_updates_listed_traffic(spark, deliver, entries, job):
    requests = deliver(line("BOT", 3600), line("BOT", 1), line("10.0.0.1"))
    trigger = {"processingTime": "100 milliseconds"}
    query = counters.start_listed_traffic(requests, entries, job, trigger=trigger)
    try:
        query.processAllAvailable()
        deliver(line("BOT", 3599, status=404, size=-4))
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(counters.read_listed_traffic(spark, job)) == [
        (time_after_noon(0), "BOT", 50.0, 2, 1, 6),
        (time_after_noon(3600), "BOT", 50.0, 1, 1, 10),
    ]


def test_weekly_flags_update_as_summary_files_arrive(spark, tmp_path, job):
    def ingest_and_get_top_row(files):
        source_dir = write_files(tmp_path / "inbox", files)
        weekly.start_weekly_flags(spark, source_dir, job).awaitTermination()
        return rows(
            weekly.read_weekly_flags(spark, job), "hits_week", "days_active", "flags"
        )[-1]

    low_rate_csv = "hits,IP,first_seen,last_seen,dur_min\n100,192.0.2.1,,,500"
    assert ingest_and_get_top_row({**SUMMARY_FILES, "empty.csv": ""}) == (
        1200,
        2,
        "HIGH_RPM,SCANNER_LIKE",
    )
    assert ingest_and_get_top_row(
        {"b/_20251001.csv": low_rate_csv, "a.txt": low_rate_csv, "short.csv": "IP"}
    ) == (1300, 2, "")
    assert ingest_and_get_top_row({"_old/20251003.csv": low_rate_csv}) == (1400, 3, "")
    assert rows(weekly.read_rejected_files(spark, job)) == [
        ("empty.csv", "IP,hits,first_seen,last_seen"),
        ("short.csv", "hits,first_seen,last_seen"),
    ]


def test_late_auth_failure_updates_break_ins_without_duplicating_them(
    spark, tmp_path, job
):
    def run_batch(name, *log_lines):
        lines_df = sources.stream_log_files(
            spark, write_files(tmp_path / "logs", {name: "\n".join(log_lines)})
        )
        break_ins.start_break_in_watch(
            lines_df.transform(parse_requests), job
        ).awaitTermination()
        return rows(break_ins.read_break_ins(spark, job), "refusals", "first_refusal")

    successes = [line(second=MIDNIGHT + 9)] * 2
    auth_failure = line(second=MIDNIGHT, status=401)
    assert (
        run_batch("a.log", *successes, *[auth_failure] * 5)
        == [(5, time_after_noon(MIDNIGHT))] * 2
    )
    assert (
        run_batch("plain.gz", line(second=MIDNIGHT - 1, status=403))
        == [(6, time_after_noon(MIDNIGHT - 1))] * 2
    )


def test_older_export_shifts_lookback_window(spark, tmp_path, deliver, entries, job):
    initial_scores_df = scores_from_entries(entries, date(2025, 10, 5))

    def run_batch(export_name, *log_lines):
        updates = [(f"{export_name}_50.csv", "a", "50")] * 2
        write_table(
            tmp_path / f"exports/{export_name}.parquet", "reputation_updates", updates
        )
        exports_df = sources.stream_table(
            spark, f"{tmp_path}/exports", sources.SCHEMAS["reputation_updates"]
        )
        lookback.start_lookback(
            deliver(*log_lines), exports_df, initial_scores_df, job
        ).awaitTermination()
        results = rows(
            lookback.read_lookback(spark, job), "ip", "first_listed", "hits", "cnt_2xx"
        )
        return [
            (ip, first_listed.day, *counts) for ip, first_listed, *counts in results
        ]

    assert run_batch("undated", line("A"), line("A", 3 * DAY, status=404)) == []
    assert run_batch("20251012", line("bot"), line("A", 7 * DAY)) == [
        ("A", 12, 2, 1),
        ("bot", 5, 1, 1),
    ]
    assert run_batch("20251007", line("A", -4 * DAY)) == [
        ("A", 7, 2, 2),
        ("bot", 5, 1, 1),
    ]


@pytest.mark.parametrize(
    "start",
    [
        counters.start_per_minute_hits,
        sessions.start_sessions,
        break_ins.start_break_in_watch,
    ],
)
def test_late_line_writes_one_row_regardless_of_store_size(spark, deliver, job, start):
    start(
        deliver(*(line(f"client{n}", n) for n in range(2000))), job
    ).awaitTermination()
    rows_written_before = store.TableStore(spark, job).rows_written
    start(deliver(line("client7", 8)), job).awaitTermination()
    assert (rows_written_before, store.TableStore(spark, job).rows_written) == (
        2000,
        2001,
    )


def wait_for(query, condition):
    """Wait up to two minutes for the condition to be met, then stop the query."""
    deadline = time.monotonic() + 120
    try:
        while not condition():
            assert time.monotonic() < deadline and not query.awaitTermination(0.5)
    finally:
        query.stop()


PROCESSING_TIME_TRIGGER = {"processingTime": "200 milliseconds"}


def test_running_summary_stream_detects_underscore_prefixed_and_empty_files(
    spark, tmp_path, job
):
    summary = "hits,IP,first_seen,last_seen\n1,a"
    source_dir = write_files(tmp_path / "inbox", {"a.csv": summary})
    query = weekly.start_weekly_flags(
        spark, source_dir, job, trigger=PROCESSING_TIME_TRIGGER
    )
    query.processAllAvailable()
    write_files(tmp_path / "new", {"_b.csv": summary, "c.csv": summary, "d.csv": ""})
    (tmp_path / "new").rename(tmp_path / "inbox/new")

    def read_results():
        hits = rows(weekly.read_weekly_flags(spark, job), "hits_week")
        return hits + rows(weekly.read_rejected_files(spark, job), "file_path")

    wait_for(query, lambda: read_results() == [(3,), ("new/d.csv",)])
    weekly.start_weekly_flags(spark, source_dir, job).awaitTermination()
    assert read_results() == [(3,), ("new/d.csv",)]


@pytest.mark.parametrize("raw", [False, True])
def test_running_log_stream_counts_underscore_prefixed_file_once(
    spark, tmp_path, deliver, job, raw
):
    def add_log_file(prefix):
        if not raw:
            return deliver(line(), prefix=prefix)
        log_dir = write_files(tmp_path / "logs", {".arriving": line()})
        os.rename(f"{log_dir}/.arriving", f"{log_dir}/{prefix}a.log")
        return sources.stream_log_files(spark, log_dir).transform(parse_requests)

    def read_hits():
        return rows(counters.read_per_minute_hits(spark, job), "hits_per_min")

    query = counters.start_per_minute_hits(
        add_log_file(""), job, PROCESSING_TIME_TRIGGER
    )
    query.processAllAvailable()
    requests = add_log_file("_")
    wait_for(query, lambda: read_hits() == [(2,)])
    counters.start_per_minute_hits(requests, job).awaitTermination()
    assert read_hits() == [(2,)]
