"""Check set overlap, graph and signature results for synthetic scanners against brute force."""

import random
from collections import Counter
from itertools import combinations, pairwise
from statistics import mean

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_rows,
    time_after_noon,
    line,
    get_physical_plan,
    create_requests_df,
    rows,
    table,
)
from trafficlens.operators import graph, scanners, set_overlap
from trafficlens.operators.reputation import list_entries


@pytest.fixture(scope="module")
def probed():
    """Return probed paths by IP: variants of a few wordlists, exact duplicates, and one very common path."""
    rng = random.Random(11)
    wordlists = [
        [f"/{tool_id}/{n}" for n in range(rng.randint(4, 20))] for tool_id in range(12)
    ]
    paths_by_ip = {}
    for host_id in range(70):
        sample_rate = rng.choice([0.3, 0.6, 0.9])
        paths = {path for path in rng.choice(wordlists) if rng.random() < sample_rate}
        paths |= {f"/own/{host_id}/{n}" for n in range(rng.randrange(4))}
        paths_by_ip[f"10.0.0.{host_id}"] = paths | {"/favicon.ico"}
    paths_by_ip.update(
        {f"10.0.1.{host_id}": set(wordlists[0]) for host_id in range(30)}
    )
    paths_by_ip["10.0.2.1"] = {path for wordlist in wordlists[:6] for path in wordlist}
    return dict(sorted(paths_by_ip.items()))


@pytest.fixture
def probes(spark, probed):
    pairs = [(ip, path) for ip, paths in probed.items() for path in paths]
    return table(spark, "ip string, path string", pairs)


@pytest.fixture(params=["whole", "sliced"])
def any_slicing(request, monkeypatch):
    """Run with the default limits, then with low limits that force the small test sets to be chunked."""
    if request.param == "sliced":
        monkeypatch.setattr(set_overlap, "ITEMS_PER_CHUNK", 5)
        monkeypatch.setattr(set_overlap, "PARTNERS_PER_SLICE", 4)
        monkeypatch.setattr(graph, "EDGES_PER_SLICE", 6)


def test_similar_scanners_match_brute_force(probed, probes, any_slicing):
    eligible = {ip: paths for ip, paths in probed.items() if len(paths) >= 8}
    pairs = [
        (
            a,
            b,
            len(eligible[a] & eligible[b]),
            len(eligible[a] & eligible[b]) / len(eligible[a] | eligible[b]),
        )
        for a, b in combinations(eligible, 2)
    ]
    assert rows(scanners.find_similar_scanners(probes)) == [
        pair for pair in pairs if pair[3] >= 0.5
    ]


def test_many_identical_sets_do_not_cause_partition_skew(spark, monkeypatch):
    monkeypatch.setattr(set_overlap, "PARTNERS_PER_SLICE", 16)
    probes_df = spark.range(8000).selectExpr(
        "string(id DIV 8) AS ip", "string(id % 8) AS path"
    )
    pairs_df = scanners.find_similar_scanners(probes_df).select(
        spark_partition_id().alias("task")
    )
    partition_sizes = [count for _, count in rows(pairs_df.groupBy("task").count())]
    assert sum(partition_sizes) == 1000 * 999 // 2
    assert max(partition_sizes) < 3 * sum(partition_sizes) / min(
        spark.sparkContext.defaultParallelism, 8
    )


def test_containment_pairs_match_brute_force(probed, probes, any_slicing):
    pairs = [
        (a, b, len(probed[a]), len(probed[b]), len(probed[a] & probed[b]))
        for a, b in combinations(probed, 2)
    ]
    result_df = set_overlap.containment_pairs(
        probes.union(probes).toDF("set", "item"), 0.5
    )
    assert rows(result_df) == [pair for pair in pairs if 2 * pair[4] >= min(pair[2:4])]


def test_campaigns_match_brute_force(probed, probes):
    ips_per_path = Counter(path for paths in probed.values() for path in paths)
    rare_paths = {
        ip: {path for path in paths if ips_per_path[path] <= 10}
        for ip, paths in probed.items()
    }
    adjacency = {
        a: {b for b in rare_paths if a != b and len(rare_paths[a] & rare_paths[b]) >= 3}
        for a in rare_paths
    }
    expected = []
    for ip in filter(adjacency.get, adjacency):
        component = {ip}
        while frontier := {b for a in component for b in adjacency[a]} - component:
            component |= frontier
        expected.append((ip, min(component), len(component), len(adjacency[ip])))
    assert rows(scanners.find_scanner_campaigns(probes)) == expected
    assert len({campaign for _, campaign, *_ in expected}) > 1


def test_connected_components_merge_long_chains_across_arrow_batches(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": 20})
    rng = random.Random(4)
    nodes = [f"n{node_id}" for node_id in rng.sample(range(600), 600)]
    chains = nodes[:400], nodes[400:598], nodes[598:]
    edges = [edge for chain in chains for edge in pairwise(chain)]
    edges_df = table(spark, "a string, b string", rng.sample(edges, len(edges)))
    labels = dict(rows(graph.connected_components(edges_df), "node", "component"))
    assert [len({labels[node] for node in chain}) for chain in chains] == [1, 1, 1]
    assert len(set(labels.values())) == 3


def test_risk_propagation_matches_ten_reference_iterations(
    spark, probed, probes, any_slicing
):
    scores = [
        ("10.0.0.1", "80"),
        ("10.0.0.1", "5"),
        ("10.0.1.1", "250"),
        ("10.0.0.2", "-4"),
    ]
    seeds = {**dict.fromkeys(probed, 0.0), "10.0.0.1": 0.8, "10.0.1.1": 1.0}
    ip_risks = seeds
    for _ in range(10):
        paths = set().union(*probed.values())
        path_risks = {
            path: mean(ip_risks[ip] for ip in probed if path in probed[ip])
            for path in paths
        }
        ip_risks = {
            ip: seeds[ip] / 2 + mean(map(path_risks.get, probed[ip])) / 2
            for ip in probed
        }

    entries_df = list_entries(
        table(spark, "ip_address string, abuse_confidence_score string", scores)
    )
    expected = [(ip, len(probed[ip]), seeds[ip], ip_risks[ip]) for ip in probed]
    assert_same_rows(rows(scanners.propagate_abuse_risk(probes, entries_df)), expected)


def test_frequent_path_sets_match_brute_force(probed, probes):
    support_counts = Counter(
        itemset
        for paths in probed.values()
        for size in (2, 3)
        for itemset in combinations(sorted(paths), size)
    )
    expected = [
        (*(*itemset, None)[:3], ip_count, ip_count / len(probed))
        for itemset, ip_count in support_counts.items()
        if 25 * ip_count >= len(probed)
    ]
    assert_same_rows(
        rows(scanners.find_frequent_path_sets(probes, one_in=25)), expected
    )


def test_scanner_targets_include_successful_requests(spark):
    log_lines = [
        line("scanner", n, "/.env?a", 404 if n < 7 else 200) for n in range(10)
    ]
    log_lines += [
        line("user", 99, "/.env", 404),
        line("user", 99, "/"),
        line("once", 5, "/x", 403),
    ]
    assert rows(scanners.scanner_targets(create_requests_df(spark, log_lines))) == [
        ("/.env", 1, 10, 3, time_after_noon(0), time_after_noon(9), 1),
        ("/x", 1, 1, 0, time_after_noon(5), time_after_noon(5), 0),
    ]


def test_similarity_join_does_not_broadcast(probes):
    pairs_df = scanners.find_similar_scanners(probes)
    assert pairs_df.collect()
    assert "BroadcastExchange" not in get_physical_plan(pairs_df)
