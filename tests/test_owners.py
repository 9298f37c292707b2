"""Tests for owner lookup by IP range. All networks and owner assignments are synthetic."""

import random
from ipaddress import IPv4Address, IPv4Network
from itertools import groupby

import pytest

from tests.support import (
    time_after_noon,
    line,
    create_log_df,
    get_physical_plan,
    create_requests_df,
    rows,
    table,
)
from trafficlens.execution import BROADCAST_LIMIT_SETTING
from trafficlens.operators import owner_reports, owners
from trafficlens.operators.releases import diff_releases
from trafficlens.operators.reputation import list_entries
from trafficlens.plans.ingest import split_domestic

BLOCKS = [
    ("192.0.2.0/25", "64500", "Korea Telecom"),
    ("192.0.2.200", "x", "Bare Example"),
    ("198.51.100.77/24", "64501", "Alaska Example Net"),
    ("203.0.113.0/24", "64502", "Outer Example"),
    ("203.0.113.64/26", "64503", "Inner, Example"),
    ("203.0.113.64/26", "64503", "Inner, Example"),
    ("198.18.0.0/15", "64504", None),
    ("2001:db8::/32", "64505", "Six Example"),
    (None, "64506", "Bad Example"),
]

NO_OWNER = (None, None, False)
EXPECTED_OWNERS = {
    "192.0.2.0": (64500, "Korea Telecom", True),
    "192.0.2.127": (64500, "Korea Telecom", True),
    "192.0.2.128": NO_OWNER,
    "10.0.0.1": NO_OWNER,
    "192.0.2.200": (None, "Bare Example", False),
    "198.51.100.1": (64501, "Alaska Example Net", True),
    "203.0.113.10": (64502, "Outer Example", False),
    "203.0.113.70": (64503, "Inner, Example", False),
    "203.0.113.200": NO_OWNER,
    "198.19.0.1": (64504, None, False),
    "192.0.2.01": NO_OWNER,
    "::ffff:192.0.2.1": NO_OWNER,
}

ADDRESS_SPACE_SIZE = 2**18


@pytest.fixture
def blocks(spark):
    return table(spark, "asn_blocks", BLOCKS)


@pytest.fixture
def requests(spark):
    return create_requests_df(spark, map(line, EXPECTED_OWNERS))


def generate_random_blocks(seed, longest=24):
    """Generate nested, duplicate and conflicting blocks in a small address space spanning several buckets."""
    rng = random.Random(seed)
    return [
        (
            IPv4Network(
                (rng.randrange(ADDRESS_SPACE_SIZE), rng.randint(15, longest)),
                strict=False,
            ),
            rng.choice([1, 2, 10, None]),
            rng.choice(["A", "b", None]),
        )
        for _ in range(60)
    ]


def create_asn_blocks_df(spark, blocks):
    return table(
        spark,
        "asn_blocks",
        [(str(net), asn and str(asn), org) for net, asn, org in blocks],
    )


def precedence(block):
    network, asn, org = block
    return network.num_addresses, asn is None, asn or 0, org is None, org or ""


def find_nearest_owner(blocks, address):
    candidates = [block for block in blocks if block[0][0] <= address]
    nearest = min(
        candidates,
        key=lambda block: (-int(block[0][0]), precedence(block)),
        default=None,
    )
    return nearest[1:] if nearest and address in nearest[0] else (None, None)


def test_asn_ranges_parses_valid_network_notations_and_drops_invalid(spark):
    valid = [
        "10.0.0.77/24",
        "10.0.0.1",
        "10.0.0.0/255.255.0.0",
        "10.0.0.0/0.0.0.255",
        "9.9.9.9/0",
    ]
    valid += ["10.0.0.1/0.0.0.0", "10.0.0.1/255.255.255.255", "10.0.0.0/008"]
    invalid = [
        "10.0.0.0/33",
        "10.0.0.0/",
        " 10.0.0.0/8",
        "10.0.0.0/255.0.255.0",
        "10.0.0.0/8/8",
        "",
    ]
    ranges = owners.asn_ranges(
        table(spark, "asn_blocks", [(text,) for text in valid + invalid])
    )
    networks = {text: IPv4Network(text, strict=False) for text in sorted(valid)}
    expected = [
        (text, int(network[0]), int(network[-1])) for text, network in networks.items()
    ]
    assert rows(ranges, "network", "range_start", "range_end") == expected


@pytest.mark.parametrize(
    ("limit", "join"), [(2**20, "BroadcastHashJoin"), (10, "SortMergeJoin")]
)
def test_broadcast_and_sort_merge_joins_assign_one_owner_per_request(
    blocks, requests, settings, limit, join
):
    settings({BROADCAST_LIMIT_SETTING: limit})
    enriched = owners.with_owner(requests, owners.build_owner_lookup(blocks))
    assert join in get_physical_plan(enriched)
    expected = [(ip, *owner) for ip, owner in sorted(EXPECTED_OWNERS.items())]
    assert rows(enriched, "ip", "asn", "org", "is_domestic") == expected


@pytest.mark.parametrize("seed", [1, 2])
def test_owner_lookups_match_brute_force(spark, seed):
    blocks = generate_random_blocks(seed, longest=32)
    boundaries = {
        max(0, int(net[end]) + offset)
        for net, *_ in blocks
        for end in (0, -1)
        for offset in (-1, 0, 1)
    }
    clients = [
        IPv4Address(ip_int)
        for ip_int in boundaries | set(range(0, ADDRESS_SPACE_SIZE, 997))
    ]
    requests = create_requests_df(spark, map(line, clients))
    blocks_df = create_asn_blocks_df(spark, blocks)

    expected_nearest, expected_longest_prefix = [], []
    for client in sorted(clients, key=str):
        expected_nearest.append(
            (str(client), int(client), *find_nearest_owner(blocks, client))
        )
        matching_blocks = [block for block in blocks if client in block[0]]
        network, *owner = min(
            matching_blocks, key=precedence, default=(None, None, None)
        )
        owner_differs = tuple(owner) != expected_nearest[-1][2:]
        expected_longest_prefix.append(
            (str(client), *owner, network and network.prefixlen, owner_differs, 1)
        )

    assert (
        rows(owners.ip_owners(requests, owners.build_owner_index(blocks_df)))
        == expected_nearest
    )
    assert (
        rows(owner_reports.longest_prefix_owners(requests, blocks_df))
        == expected_longest_prefix
    )


def test_dense_small_blocks_do_not_skew_buckets(spark):
    dense_blocks = [(f"10.0.{n // 256}.{n % 256}",) for n in range(3000)]
    dense_blocks += [(f"10.1.{n}.0/24",) for n in range(256)]
    index = owners.build_owner_index(table(spark, "asn_blocks", dense_blocks))
    assert max(size for _, size in rows(index.groupBy("bucket").count())) == 64


def test_release_diff_matches_brute_force(spark):
    old = generate_random_blocks(3)[:25]
    new = old[:15] + generate_random_blocks(4)[:10]

    def find_old_and_new_owners(ip_int):
        return tuple(
            find_nearest_owner(blocks, IPv4Address(ip_int)) for blocks in (old, new)
        )

    expected = []
    for (old_owner, new_owner), starts in groupby(
        range(0, ADDRESS_SPACE_SIZE, 256), find_old_and_new_owners
    ):
        starts = list(starts)
        change = (
            "added"
            if old_owner == (None, None)
            else "removed" if new_owner == (None, None) else "changed"
        )
        if old_owner != new_owner:
            expected.append(
                (
                    starts[0],
                    starts[-1] + 255,
                    256 * len(starts),
                    *old_owner,
                    *new_owner,
                    change,
                )
            )
    assert (
        rows(
            diff_releases(
                create_asn_blocks_df(spark, old), create_asn_blocks_df(spark, new)
            )
        )
        == expected
    )


def test_release_diff_ignores_block_splits_and_handles_full_address_range(spark):
    full_range = table(spark, "asn_blocks", [("0.0.0.0/0", "1", "A")])
    split_ranges = table(
        spark,
        "asn_blocks",
        [("0.0.0.0/1", "1", "A"), ("128.0.0.0/128.0.0.0", "1", "A")],
    )
    assert rows(diff_releases(full_range, split_ranges)) == []
    removed = (0, 2**32 - 1, 2**32, 1, "A", None, None, "removed")
    assert rows(diff_releases(split_ranges, table(spark, "asn_blocks", []))) == [
        removed
    ]


def test_split_domestic_writes_both_partitions(spark, blocks, tmp_path):
    log_df = create_log_df(
        spark, [*map(line, EXPECTED_OWNERS), line("203.0.113.10"), "junk"], "a.log"
    )
    counts = split_domestic(log_df, blocks, str(tmp_path), keywords=["OUTER"])
    assert rows(counts) == [("a.log", 13, 11, 2, 11, 1)]
    domestic = spark.read.parquet(str(tmp_path / "requests/is_domestic=true"))
    assert rows(domestic, "ip") == [("203.0.113.10",)] * 2


def test_keyword_audit_distinguishes_whole_word_from_substring_matches(
    blocks, requests
):
    assert rows(owner_reports.audit_domestic_keywords(requests, blocks)) == [
        ("Alaska Example Net", "sk", False, 1, 1),
        ("Korea Telecom", "korea telecom", True, 2, 2),
    ]


def test_duplicate_reputation_entries_do_not_inflate_owner_traffic(
    spark, blocks, requests
):
    entries = list_entries(
        table(spark, "reputation", [("192.0.2.0",), (" 192.0.2.0 ",)])
    )
    traffic = owner_reports.owner_traffic(
        requests, owners.build_owner_index(blocks), entries
    )
    actual = rows(
        traffic, "org", "asn", "ips", "listed_ips", "listed_hits", "hit_share"
    )
    assert (None, None, 5, 0, 0, 5 / 12) in actual
    assert ("Korea Telecom", 64500, 2, 1, 1, 2 / 12) in actual


def test_spike_baseline_uses_preceding_24_hours(spark, blocks):
    hits_by_hour = {0: 288, 24: 60, 25: 59, 48: 300, 49: 60}
    log_lines = [
        line(f"192.0.2.{n % 2}", hour * 3600)
        for hour in hits_by_hour
        for n in range(hits_by_hour[hour])
    ]
    spikes = owner_reports.owner_traffic_spikes(
        create_requests_df(spark, log_lines), owners.build_owner_index(blocks)
    )
    assert rows(spikes, "hour", "hits", "baseline", "ips", "top_ip", "top_ip_hits") == [
        (time_after_noon(0), 288, 0.0, 2, "192.0.2.0", 144),
        (time_after_noon(24 * 3600), 60, 12.0, 2, "192.0.2.0", 30),
        (time_after_noon(48 * 3600), 300, 119 / 24, 2, "192.0.2.0", 150),
    ]
