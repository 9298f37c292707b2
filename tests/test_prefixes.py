"""Tests for IP prefix aggregation on synthetic clients, checked against brute-force results."""

import random
from collections import Counter
from ipaddress import IPv4Address, IPv4Network, collapse_addresses

from tests.support import line, create_requests_df, rows, table
from trafficlens.operators import prefixes
from trafficlens.operators.owners import build_owner_index
from trafficlens.plans.blocklist import export_blocklist


def test_collapsed_cidr_blocks_match_standard_library(spark):
    rng = random.Random(1)
    ip_ints = {ip_int for ip_int in range(3000) if ip_int < 4 or rng.random() < 0.9}
    ip_ints |= {*range(2 * 65536 - 5, 4 * 65536 + 3), *range(2**32 - 6, 2**32)}
    addresses = list(map(IPv4Address, ip_ints))
    clients = table(
        spark, "ip string, hits bigint", [(str(address), 2) for address in addresses]
    )
    assert rows(prefixes.collapse_to_cidr_blocks(clients)) == sorted(
        (
            str(block),
            int(block[0]),
            int(block[-1]),
            block.num_addresses,
            2 * block.num_addresses,
        )
        for block in collapse_addresses(addresses)
    )


def test_heavy_hitter_prefixes_match_brute_force(spark):
    rng = random.Random(2)
    host_bit_counts = rng.choices([1, 5, 9, 13, 18, 26, 32], k=2000)
    clients = [
        IPv4Address(0xF0F0F0F0 ^ rng.getrandbits(bits)) for bits in host_bit_counts
    ]

    unassigned, expected = clients, []
    for prefix_len in range(32, -1, -4):
        residual_hits = Counter(
            IPv4Network((client, prefix_len), strict=False) for client in unassigned
        )
        for block in (
            block
            for block in residual_hits
            if 100 * residual_hits[block] >= len(clients)
        ):
            block_ips = [client for client in clients if client in block]
            expected.append(
                (
                    str(block),
                    prefix_len,
                    residual_hits[block],
                    len(block_ips),
                    len(set(block_ips)),
                )
            )
            unassigned = [client for client in unassigned if client not in block]

    requests = create_requests_df(spark, map(line, [*clients, "-", "::1"]))
    assert rows(prefixes.find_heavy_hitter_prefixes(requests, one_in=100)) == sorted(
        expected
    )
    assert len({prefix_len for _, prefix_len, *_ in expected}) > 4


def test_flags_subnet_with_high_combined_request_rate(spark):
    log_lines = [line(f"192.0.2.{n % 50}", n) for n in range(60)] + [
        line("192.0.3.1"),
        line("192.0.2.*"),
    ]
    flags = prefixes.subnet_flags(create_requests_df(spark, log_lines))
    assert rows(flags, "subnet", "ips", "top_ip_hits", "hits", "flags") == [
        ("192.0.2.0/24", 50, 2, 60, "HIGH_RPM"),
        ("192.0.3.0/24", 1, 1, 1, ""),
    ]


def test_blocklist_is_sorted_by_address_and_overwritten_on_rerun(spark, tmp_path):
    scanners = [
        "10.0.0.0",
        "10.0.0.1",
        "10.0.0.2",
        "10.0.0.3",
        "9.9.9.9",
        "192.0.2.1",
        "::1",
    ]
    requests = create_requests_df(
        spark, [*(line(ip, status=404) for ip in scanners), line("9.9.9.8")]
    )
    index = build_owner_index(table(spark, "asn_blocks", [("192.0.2.0/24", "1", "LG")]))

    def export_and_read(reputation_rows):
        reputation = table(
            spark, "ip_address string, is_whitelisted string", reputation_rows
        )
        export_blocklist(requests, index, reputation, str(tmp_path))
        return "".join(
            part.read_text() for part in sorted(tmp_path.glob("blocklist/part-*"))
        ).split()

    assert export_and_read([("9.9.9.9", "False")]) == ["9.9.9.9/32", "10.0.0.0/30"]
    assert export_and_read([(" 10.0.0.2", "True")]) == [
        "9.9.9.9/32",
        "10.0.0.0/31",
        "10.0.0.3/32",
    ]
