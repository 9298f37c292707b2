"""Tests for abuse evidence and masked log exports, using synthetic logs."""

import pytest

from tests.support import collect_tuples, line, create_log_df, rows, table, write_files
from trafficlens.operators.owners import build_owner_lookup
from trafficlens.operators.parsing import parse_requests
from trafficlens.plans.evidence import export_evidence
from trafficlens.plans.masking import export_masked_logs
from trafficlens.sources.logs import find_logs, read_logs


def test_evidence_contains_raw_lines_supporting_each_flag(spark, tmp_path):
    asn_blocks = [
        ("203.0.113.0/24", "2", "Far"),
        ("198.51.100.0/24", "1", None),
        ("192.0.2.0/24", "3", "KT"),
    ]
    probe_lines = [
        f" {line('203.0.113.5', second, status=404)}\t" for second in (9, 3, 3)
    ]
    other_lines = [
        line("203.0.113.5"),
        line("192.0.2.1", status=404),
        line("10.0.0.1", status=500),
    ]
    log_df = create_log_df(
        spark, [*probe_lines, *other_lines, *[line("198.51.100.7")] * 60]
    )
    for _ in range(2):
        export = export_evidence(
            log_df,
            build_owner_lookup(table(spark, "asn_blocks", asn_blocks)),
            str(tmp_path),
        )

    assert rows(export.cases, "asn", "flags", "hits_week", "evidence_lines") == [
        (1, "HIGH_RPM", 60, 60),
        (2, "SCANNER_LIKE", 4, 3),
    ]
    assert rows(export.without_asn, "ip") == [("10.0.0.1",)]
    evidence_df = spark.read.parquet(f"{tmp_path}/abuse_evidence/evidence/week=2025W40")
    assert collect_tuples(evidence_df, "line_id", "line_text")[60:] == [
        (2, probe_lines[1]),
        (3, probe_lines[2]),
        (1, probe_lines[0]),
    ]


def test_masked_export_preserves_requests_and_redacts_client_identifiers(
    spark, tmp_path
):
    timestamps = [
        "08/May/1988:02:30:00 +0000",
        "1/jan/1800:0:0:7 Z",
        "31/Dec/2261:23:59:59 -1800",
    ]
    log_lines = [
        line("10.20.3.4", url="/a?user=ann") + ' "https://referrer.example"',
        line(
            "10.9.9.9, 10.20.***.***",
            url="/b?q=two words",
            status="000",
            size="-",
            elapsed="",
        ),
        line("2001:db8::1", url="?x"),
        *(f'host [{timestamp}] "GET / HTTP/1.1" 200 1 2' for timestamp in timestamps),
    ]
    source = write_files(
        tmp_path / "logs",
        {"web 1/a.log": "\n".join([*log_lines, "junk 10.1.1.1"]), "b.log": ""},
    )
    export = export_masked_logs(spark, source, f"{tmp_path}/first")
    masked_df = read_logs(find_logs(spark, export.logs.path))

    assert rows(export.counts) == [("b.log", 0, 0), ("web 1/a.log", 6, 1)]
    assert collect_tuples(masked_df)[:3] == [
        ("web 1/a.log", line("10.20.***.***", url="/a")),
        (
            "web 1/a.log",
            line("10.20.***.***", url="/b", status="000", size=0, elapsed="-"),
        ),
        ("web 1/a.log", line("***", url="-")),
    ]
    assert rows(parse_requests(masked_df), "datetime") == rows(
        parse_requests(create_log_df(spark, log_lines)), "datetime"
    )

    second_export = export_masked_logs(spark, export.logs.path, f"{tmp_path}/second")
    assert rows(read_logs(find_logs(spark, second_export.logs.path))) == rows(masked_df)
    with pytest.raises(ValueError, match="its own input"):
        export_masked_logs(spark, export.logs.path, f"{tmp_path}/first")
