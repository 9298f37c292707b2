"""Test summaries, timing patterns and sessions of synthetic clients against brute-force results."""

import math
import random
from collections import defaultdict
from datetime import timedelta
from itertools import accumulate, pairwise

import pytest
from pyspark.sql.functions import col

from tests.events import recorded_events, sum_task_metric
from tests.support import (
    NOON,
    time_after_noon,
    collect_tuples,
    line,
    get_physical_plan,
    create_requests_df,
    rows,
    table,
)
from trafficlens.operators import ordering, rhythm, sessions, site_health, traffic
from trafficlens.operators.break_ins import access_attempts, find_break_ins
from trafficlens.operators.owners import build_owner_index

DAY = 86400


@pytest.fixture(scope="module")
def calls():
    """Return (ip, second, url, status) tuples in arrival order, skewed so one client has over a third."""
    rng, records = random.Random(7), []
    gaps = [0, 0, 0, 1, 1, 2, 5, 30, 59, 60, 61, 1799, 1800, 1801, 20_000]
    for ip, count in {
        "192.0.2.1": 900,
        "-": 400,
        "2001:DB8::1": 400,
        "192.0.2.9": 1,
    }.items():
        for second in accumulate(rng.choices(gaps, k=count)):
            url = rng.choice(["/a", "/a?x=1", "/a?x=2", "/B", "?"])
            records.append((ip, second, url, rng.choice([200, 401, 401, 403, 503])))
    rng.shuffle(records)
    return records


@pytest.fixture
def requests(spark, calls):
    return create_requests_df(spark, (line(*call) for call in calls))


def group_by_client(calls):
    requests_by_ip = defaultdict(list)
    for ip, second, url, status in sorted(calls, key=lambda call: call[:2]):
        requests_by_ip[ip].append((second, url.partition("?")[0], status))
    return requests_by_ip.items()


def test_ip_summary_handles_masked_ip_and_error_statuses(spark):
    log_lines = [line("10.1.***.***", second) for second in (13, 27, 59)]
    log_lines += [
        line("192.0.2.1", 3 * n, status=s)
        for n, s in enumerate([399, 400, 499, 500, 599, 600])
    ]
    log_lines += [line("192.0.2.1", 90)]
    assert rows(traffic.ip_summary(create_requests_df(spark, log_lines))) == [
        (
            "10.1.***.***",
            3,
            time_after_noon(13),
            time_after_noon(59),
            0,
            0,
            0.0,
            0.0,
            1.0,
            3.0,
        ),
        (
            "192.0.2.1",
            7,
            time_after_noon(0),
            time_after_noon(90),
            2,
            2,
            28.57,
            28.57,
            1.5,
            4.67,
        ),
    ]


def test_top_ips_breaks_ties_lexicographically_and_limits_per_partition(spark):
    requests = create_requests_df(
        spark, map(line, ["9.0.0.1", "10.0.0.1", "Z", "a", "a"])
    )
    top_df = traffic.top_ips(
        traffic.ip_summary(requests, ["log_file"]), 3, ["log_file"]
    )
    assert get_physical_plan(top_df).count("WindowGroupLimit") == 2
    assert rows(top_df, "position", "ip") == [(1, "a"), (2, "10.0.0.1"), (3, "9.0.0.1")]


def test_per_minute_top_ips_are_sorted_by_ip_then_minute(spark):
    records = [
        ("9.0.0.1", 60),
        ("9.0.0.1", 59),
        ("9.0.0.1", 0),
        ("10.0.0.1", 5),
        ("10.0.0.1", 5),
        ("x", 1),
    ]
    per_minute_df = traffic.per_minute_top_ips(
        create_requests_df(spark, (line(*record) for record in records)), n=2
    )
    assert collect_tuples(per_minute_df) == [
        ("10.0.0.1", time_after_noon(0), 2),
        ("9.0.0.1", time_after_noon(0), 2),
        ("9.0.0.1", time_after_noon(60), 1),
    ]


def test_peak_rates_match_brute_force(calls, requests):
    expected = []
    for ip, client_requests in group_by_client(calls):
        seconds = [second for second, *_ in client_requests]
        window_counts = {
            start: sum(start <= other < start + 60 for other in seconds)
            for start in seconds
        }
        start = max(window_counts, key=window_counts.get)
        expected.append(
            (ip, len(client_requests), window_counts[start], time_after_noon(start))
        )
    assert (
        rows(
            rhythm.peak_request_rates(requests), "ip", "hits", "peak_hits", "peak_start"
        )
        == expected
    )


def test_detects_burst_across_hour_boundary_despite_low_mean_rate(spark):
    requests = create_requests_df(
        spark, (line(second=second) for second in [0, *range(3570, 3631)])
    )
    peak_df = rhythm.peak_request_rates(requests)
    assert rows(peak_df, "peak_hits", "peak_start", "hidden_burst") == [
        (60, time_after_noon(3570), True)
    ]


def test_burst_episode_spans_midnight_and_ends_below_threshold(spark):
    hits_by_minute = {719: 61, 720: 70, 721: 70, 722: 59, 723: 60, 725: 60}
    log_lines = [
        line(second=60 * minute, status=500)
        for minute in hits_by_minute
        for _ in range(hits_by_minute[minute])
    ]
    episodes_df = rhythm.find_burst_episodes(create_requests_df(spark, log_lines))
    assert rows(
        episodes_df, "first_minute", "minutes", "cnt_5xx", "peak_per_min", "peak_minute"
    ) == [
        (time_after_noon(719 * 60), 3, 201, 70, time_after_noon(720 * 60)),
        (time_after_noon(723 * 60), 1, 60, 60, time_after_noon(723 * 60)),
        (time_after_noon(725 * 60), 1, 60, 60, time_after_noon(725 * 60)),
    ]


def test_periodic_clients_match_brute_force(spark):
    rng = random.Random(3)
    log_lines = []
    expected = []
    for client_id in range(100):
        base_period, ip = (
            rng.choice([9, 10, 300, 50_000, 2 * DAY]),
            f"client-{client_id:03d}",
        )
        factors = rng.choices(
            [1, 1.1, 0.9, 1.2, 7], [12, 2, 2, 2, 1], k=rng.randint(19, 25)
        )
        gaps = [round(base_period * factor) for factor in factors]
        log_lines += [line(ip, second) for second in (0, 0, *accumulate(gaps))]
        period = sorted(gaps)[math.ceil(len(gaps) / 2) - 1]
        num_regular_gaps = sum(10 * abs(gap - period) <= period for gap in gaps)
        if len(gaps) >= 20 and period >= 10 and 5 * num_regular_gaps >= 4 * len(gaps):
            expected.append(
                (
                    ip,
                    len(gaps),
                    period,
                    num_regular_gaps,
                    time_after_noon(0),
                    time_after_noon(sum(gaps)),
                )
            )
    assert (
        rows(rhythm.find_periodic_clients(create_requests_df(spark, log_lines)))
        == expected
    )
    assert 20 < len(expected) < 80


def test_sessions_match_brute_force(calls, requests):
    expected = []
    for ip, client_requests in group_by_client(calls):
        boundaries = [
            n
            for n in range(1, len(client_requests))
            if client_requests[n][0] - client_requests[n - 1][0] > 1800
        ]
        for start, end in pairwise([0, *boundaries, len(client_requests)]):
            seconds, paths, _ = zip(*client_requests[start:end])
            entry_exit_fields = (
                time_after_noon(seconds[0]),
                time_after_noon(seconds[-1]),
                paths[0],
                paths[-1],
            )
            expected.append((ip, *entry_exit_fields, len(paths), len(set(paths))))
    columns = (
        "ip",
        "first_seen",
        "last_seen",
        "entry_path",
        "exit_path",
        "hits",
        "paths",
    )
    assert rows(sessions.sessionize_requests(requests), *columns) == expected


def test_sessionization_handles_edge_cases(spark):
    # Synthetic requests with nulls, a duplicate row, and a session that revisits paths.
    schema = "ip string, datetime timestamp_ntz, line_id bigint, url string, status int"
    edge_cases = [
        (None, time_after_noon(0), 1, "/no-client", 200),
        ("a", None, 2, "/no-time", 500),
        ("a", time_after_noon(0), 3, None, None),
        ("a", time_after_noon(1), 4, "/x", 404),
        ("a", time_after_noon(1), 4, "/x", 404),
        ("a", time_after_noon(1801), 5, None, 200),
        ("a", time_after_noon(3601), 6, "/x?again", 503),
        ("a", time_after_noon(5402), 8, "", 200),
        ("a", time_after_noon(5402), 7, None, 200),
        ("b", time_after_noon(0), None, "/no-id", 200),
        ("b", time_after_noon(1800), 9, "/y", 200),
        ("c", time_after_noon(0), None, "/no-id", 200),
    ]
    columns = (
        "ip",
        "first_seen",
        "hits",
        "cnt_4xx",
        "cnt_5xx",
        "paths",
        "entry_path",
        "exit_path",
    )
    assert rows(
        sessions.sessionize_requests(table(spark, schema, edge_cases)), *columns
    ) == [
        ("a", time_after_noon(0), 5, 2, 1, 2, None, "/x"),
        ("a", time_after_noon(5402), 2, 0, 0, 2, None, ""),
        ("b", time_after_noon(0), 2, 0, 0, 2, "/y", "/y"),
        ("c", time_after_noon(0), 1, 0, 0, 1, None, None),
    ]
    assert rows(sessions.sessionize_requests(table(spark, schema, []))) == []


@pytest.mark.parametrize(("paths", "most_shuffled"), [(4000, 9000), (1, 100)])
def test_short_session_shuffles_each_path_at_most_twice(
    spark, settings, tmp_path, paths, most_shuffled
):
    settings({"spark.sql.autoBroadcastJoinThreshold": -1})
    requests = create_requests_df(
        spark, (line(second=n % 600, url=f"/{n % paths}") for n in range(4000))
    )
    with recorded_events(spark, tmp_path / "events") as events:
        assert rows(sessions.sessionize_requests(requests), "hits", "paths") == [
            (4000, paths)
        ]
    assert (
        sum_task_metric(events, "Shuffle Write Metrics", "Shuffle Records Written")
        < most_shuffled
    )


def test_break_ins_match_brute_force(calls, requests):
    requests_by_ip = dict(group_by_client(calls))
    expected = []
    for line_id, (ip, second, url, status) in enumerate(calls, 1):
        path = url.partition("?")[0]
        auth_failure_times = [
            attempt_second
            for attempt_second, attempt_path, attempt_status in requests_by_ip[ip]
            if attempt_path == path
            and attempt_status in (401, 403)
            and 1 <= second - attempt_second <= 600
        ]
        if status == 200 and len(auth_failure_times) >= 5:
            expected.append(
                (
                    line_id,
                    ip,
                    path,
                    time_after_noon(second),
                    len(auth_failure_times),
                    time_after_noon(auth_failure_times[0]),
                )
            )
    assert expected and rows(find_break_ins(access_attempts(requests))) == expected


def test_counts_auth_failures_1_to_600_seconds_before_success(spark):
    log_lines = [
        line(second=second, status=403)
        for second in (3099, 3100, 3100, 3599, 3600, 3699, 3700)
    ]
    requests = create_requests_df(
        spark, [*log_lines, line(second=3700), line(second=3701)]
    )
    break_ins_df = find_break_ins(access_attempts(requests))
    assert rows(break_ins_df, "datetime", "refusals", "first_refusal") == [
        (time_after_noon(3700), 5, time_after_noon(3100))
    ]


def test_running_sum_carries_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(5)
    values = {
        "hot": [rng.randint(-50, 50) for _ in range(400)],
        "a": [-3],
        "z": [2, -1, 5],
    }
    records = [
        (key, n, value) for key in sorted(values) for n, value in enumerate(values[key])
    ]
    df = table(spark, "key string, n int, value int", rng.sample(records, len(records)))
    actual = rows(ordering.with_running_sum(df, "total", col("value"), ["key"], ["n"]))
    assert [row[-1] for row in actual] == [
        total for key in sorted(values) for total in accumulate(values[key])
    ]


def test_percentiles_are_exact_with_skewed_paths(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(2)
    latencies = {
        "/hot": [rng.randint(-5, 300) for _ in range(1000)],
        "/one": [7],
        "/two": [1, 9],
    }
    log_lines = [
        line(url=f"{path}?n={latency}", elapsed=latency)
        for path in latencies
        for latency in latencies[path]
    ]
    log_lines += [line(url="/untimed", elapsed="-"), line(url="/two", elapsed="nan")]
    expected = [
        (
            path,
            len(samples),
            *(
                sorted(samples)[math.ceil(p * len(samples) / 100) - 1]
                for p in (50, 95, 99)
            ),
        )
        for path, samples in latencies.items()
    ]
    health_df = site_health.path_health(create_requests_df(spark, log_lines))
    untimed_row = ("/untimed", 0, None, None, None)
    assert rows(health_df, "path", "timed", "p50_ms", "p95_ms", "p99_ms") == [
        *expected,
        untimed_row,
    ]


def test_incident_ends_at_healthy_or_empty_interval(spark):
    counts_by_interval = {
        0: (5, 45),
        1: (6, 0),
        2: (5, 46),
        3: (4, 0),
        4: (5, 0),
        6: (5, 1),
    }
    log_lines = [
        line(
            f"192.0.2.{n % 2}", 300 * interval + 299, status=503 if n < errors else 200
        )
        for interval, (errors, successes) in counts_by_interval.items()
        for n in range(errors + successes)
    ]
    assert rows(
        site_health.server_error_incidents(create_requests_df(spark, log_lines))
    ) == [
        (time_after_noon(0), time_after_noon(600), 56, 11, 2, "192.0.2.0", 6),
        (time_after_noon(1200), time_after_noon(1500), 5, 5, 2, "192.0.2.0", 3),
        (time_after_noon(1800), time_after_noon(2100), 6, 5, 2, "192.0.2.0", 3),
    ]


def test_ips_count_as_new_once_and_as_active_for_seven_days(spark):
    ip_days = [("A", 0), ("a", 6), ("b", 0), ("c", 6), ("c", 7), ("b", 13)]
    requests = create_requests_df(spark, (line(ip, day * DAY) for ip, day in ip_days))
    archive_df = table(spark, "ip string", [(" C ",), ("c",), (None,)])
    expected = {
        0: (2, 0, 0, 2, 2),
        6: (2, 1, 1, 0, 3),
        7: (1, 1, 0, 0, 2),
        13: (1, 1, 0, 0, 2),
    }
    assert rows(site_health.new_and_returning_ips(requests, archive_df)) == [
        (NOON.date() + timedelta(day), *counts) for day, counts in expected.items()
    ]


def test_breakdown_counts_distinct_ips_in_every_subtotal(spark):
    log_lines = [
        line(elapsed=1),
        line(second=DAY, elapsed=2),
        line("x", status="099", elapsed="-"),
    ]
    owner_index = build_owner_index(
        table(spark, "asn_blocks", [("192.0.2.0/24", "1", "KT")])
    )
    totals = rows(
        site_health.traffic_breakdown(create_requests_df(spark, log_lines), owner_index)
    )
    assert totals[:3] == [
        (None, None, None, 3, 2, 30, 1.5),
        (None, None, 0, 1, 1, 10, None),
        (None, None, 2, 2, 1, 20, 1.5),
    ]
    assert sum(row[3] for row in totals) == 8 * 3
