"""Check sketch estimates against exact results on the sample tables and synthetic data."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import count_if

from tests.support import data_dir, line, create_requests_df, rows, run_sql, table
from trafficlens.operators import sketches
from trafficlens.operators.reputation import list_entries
from trafficlens.queries import estimates
from trafficlens.queries.owners import ENRICHED_REQUESTS_SQL
from trafficlens.queries.reputation import LIST_ENTRIES_SQL


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def exact(folder):
    """Return the requests parsed by DuckDB, used as ground truth."""
    statement = (
        f"SELECT *, split_part(url, '?', 1) AS path FROM ({ENRICHED_REQUESTS_SQL})"
    )
    columns, records = run_sql(statement, folder)
    return [dict(zip(columns, row)) for row in records]


def group_requests(requests, key):
    groups = defaultdict(list)
    for request in requests:
        groups[key(request)].append(request)
    return groups


def test_approx_distinct_ips_are_within_five_percent(spark, folder, exact):
    groups = {}
    for period in ("%Y-%m-%d", "%GW%V", "all"):
        groups |= group_requests(
            exact, lambda r, p=period: (r["datetime"].strftime(p), r["is_domestic"])
        )
    actual = rows(estimates.approx_distinct_ips(spark, folder))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(groups[key])) for key in groups
    )
    for period, is_domestic, _, estimate in actual:
        distinct_ips = {request["ip"] for request in groups[period, is_domestic]}
        assert estimate == pytest.approx(len(distinct_ips), rel=0.05, abs=2)


def test_percentile_rank_error_is_within_half_a_percent(spark, folder, exact):
    timed_requests = [
        request for request in exact if request["response_time_ms"] is not None
    ]
    groups = group_requests(
        timed_requests,
        lambda request: (request["datetime"].date(), request["status"] // 100),
    )
    actual = rows(estimates.approx_latency_percentiles(spark, folder))
    assert [row[:2] for row in actual] == sorted(groups)
    for day, status_class, count, *percentiles, max_latency in actual:
        latencies = sorted(
            request["response_time_ms"] for request in groups[day, status_class]
        )
        assert (count, max_latency) == (len(latencies), latencies[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count) + 1, count)
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]


def test_all_heavy_hitters_are_detected_within_error_bound(spark, folder, exact):
    counts = Counter(
        (kind, request[kind]) for request in exact for kind in ("ip", "path")
    )
    actual = rows(estimates.approx_heavy_hitters(spark, folder))
    error_bound = len(exact) / 1000
    assert {row[:2] for row in actual} >= {
        item for item in counts if counts[item] >= 2 * error_bound
    }
    for kind, item, estimate, total in actual:
        assert (
            total == len(exact)
            and abs(estimate - counts[kind, item]) <= error_bound <= counts[kind, item]
        )


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    ip_expr = "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1001 = 1 THEN 'light' ELSE string(id) END"
    requests_df = spark.range(500_000).selectExpr(
        f"{ip_expr} AS ip", "'?' || id AS url"
    )
    assert rows(sketches.estimate_heavy_hitters(requests_df)) == [
        ("ip", "heavy", pytest.approx(1000, abs=500), 500_000),
        ("path", "", 500_000, 500_000),
    ]


def test_distinct_path_counts_are_within_ten_percent(spark, folder, exact):
    requests_by_ip = group_requests(exact, lambda request: request["ip"])
    assert rows(estimates.approx_path_breadth(spark, folder)) == [
        (
            ip,
            len(requests),
            pytest.approx(len({r["path"] for r in requests}), rel=0.1, abs=2),
            pytest.approx(
                len({r["path"] for r in requests if r["status"] == 404}), rel=0.1, abs=2
            ),
        )
        for ip, requests in sorted(requests_by_ip.items())
    ]


def test_distinct_path_counts_handle_high_cardinality_and_empty_paths(spark):
    log_lines = [line("crawler", url=f"/{n}", status=404) for n in range(20_000)] + [
        line("x", url="?a")
    ]
    approx_count = pytest.approx(20_000, rel=0.1)
    actual = rows(sketches.estimate_path_breadth(create_requests_df(spark, log_lines)))
    assert actual == [("crawler", 20_000, approx_count, approx_count), ("x", 1, 1, 0)]


def test_bloom_filter_retains_all_listed_ips_with_exact_counts(spark, folder, exact):
    abuse_keys = {key for key, _ in run_sql(LIST_ENTRIES_SQL, folder)[1]}
    hits = Counter(request["ip"] for request in exact)
    listed_ips = {ip for ip in hits if ip.lower() in abuse_keys}
    actual = dict(rows(estimates.approx_listed_screen(spark, folder), "ip", "hits"))
    assert actual.items() <= hits.items()
    assert listed_ips <= actual.keys() and len(actual) - len(listed_ips) <= 0.02 * (
        len(hits) - len(listed_ips)
    )


@pytest.mark.parametrize("listed", [0, 1, 50_000])
def test_bloom_filter_false_positive_rate_is_low_across_list_sizes(spark, listed):
    reputation_df = spark.range(listed).selectExpr("' host-' || id AS ip_address")
    bloom_filter = sketches.build_bloom_filter(
        list_entries(reputation_df.union(table(spark, "a string", [("",)])))
    )
    result_df = sketches.apply_bloom_filter(
        spark.range(150_000).selectExpr("id", "'HOST-' || id AS ip"), bloom_filter
    )
    true_positives, false_positives = result_df.agg(
        count_if(result_df.id < listed), count_if(result_df.id >= listed)
    ).first()
    assert true_positives == listed and false_positives < 300
