"""Tests for the command-line interface, using synthetic input files."""

import pytest

from tests.samples import ABUSE_LIST, IP_TABLE, OWNER_FILE, SUMMARY_FILES
from tests.support import read_csv_rows, data_dir, line, rows, write_files
from trafficlens.cli import main
from trafficlens.plans import request_store, rollup_store
from trafficlens.sinks.store import TableStore


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``@`` to the input folder."""
    log = "\n".join([line("203.0.113.5"), line("192.0.2.1"), line("192.0.2.1")])
    inputs = {
        "owners.csv": OWNER_FILE,
        "list_50.csv": ABUSE_LIST,
        "table.csv": IP_TABLE,
    }
    write_files(
        tmp_path, {"logs/20251004.log": log, "20251005_50.csv": ABUSE_LIST, **inputs}
    )
    write_files(tmp_path / "week", {**SUMMARY_FILES, "short.csv": "IP"})
    (tmp_path / "none").mkdir()
    return lambda command: main(
        f"{command} --output @/out".replace("@", str(tmp_path)).split()
    )


def test_weekly_job_reads_daily_output(spark, run, tmp_path):
    run(
        "daily @/logs --owner-file @/owners.csv --run-date 2025-10-05 --keywords far --zone UTC"
    )
    domestic_df = spark.read.parquet(
        f"{tmp_path}/out/reports/week=2025W40/run=1/requests/table=Only_Domestic"
    )
    assert rows(domestic_df, "IP") == [("203.0.113.5",)]

    run("weekly @/out/summaries/week=2025W40 --recursive --duration-mode span --rpm 2")
    top_client = read_csv_rows(tmp_path / "out/weekly_rollup")[0]
    assert (top_client["first_seen_week"], top_client["flags"]) == (
        "2025-10-04 03:00:00",
        "HIGH_RPM",
    )


@pytest.mark.parametrize(
    ("command", "result", "expected"),
    [
        (
            "reputation @/table.csv --abuse-list @/list_50.csv",
            "list_reputation/matched",
            4,
        ),
        (
            "review @/logs --abuse-list @/list_50.csv --run-date 2025-10-05",
            "list_reputation/matched",
            2,
        ),
        (
            "evidence @/logs --owner-file @/owners.csv --rpm 1",
            "abuse_evidence/evidence",
            1,
        ),
        ("mask @/logs", "masked/counts", 1),
    ],
)
def test_jobs_write_output_table(spark, run, tmp_path, command, result, expected):
    run(command)
    assert spark.read.parquet(f"{tmp_path}/out/{result}").count() == expected


@pytest.mark.parametrize(
    ("command", "expected"),
    [
        ("backfill @/logs", {"summaries": 2}),
        ("load-logs @/logs --owner-file @/owners.csv", {"lines": 3}),
        ("merge-summaries @/week", {"totals": 5, "files": 2, "refused": 1}),
        (
            "merge-list --abuse-list @/list_50.csv --first",
            {"current": 4, "quarantine": 1},
        ),
        ("merge-list --abuse-list @/20251005_50.csv", {"current": 4, "quarantine": 1}),
        ("watch-requests @/logs --owner-file @/owners.csv", {"lines": 3}),
        (
            "watch-listings @/logs --exports @/none --abuse-list @/list_50.csv --list-date 2025-10-05",
            {"findings": 1},
        ),
        ("watch-minutes @/logs --batch-bytes 1", {"minutes": 2}),
        ("watch-days @/logs", {"days": 2}),
        ("watch-sessions @/logs", {"sessions": 2}),
        ("watch-break-ins @/logs", {"attempts": 3, "findings": 0}),
        ("watch-rates @/logs --owner-file @/owners.csv", {"minutes": 1, "alerts": 0}),
        ("watch-listed @/logs --abuse-list @/list_50.csv", {"listed_hours": 1}),
        (
            "watch-unlisted @/logs --owner-file @/owners.csv --abuse-list @/list_50.csv",
            {"queue": 1},
        ),
        ("watch-summaries @/week", {"totals": 5, "refused": 1}),
    ],
)
def test_jobs_populate_table_store(spark, run, tmp_path, command, expected):
    run(command)
    store = TableStore(spark, f"{tmp_path}/out")
    assert {name: store.read(name).count() for name in expected} == expected


@pytest.mark.parametrize("picks", [["", "a/20260101.csv"], ["a", "b"]])
def test_stores_identify_files_regardless_of_input_path(spark, run, tmp_path, picks):
    for server, hits in {"a": 2, "b": 5}.items():
        summary = f"IP,hits,first_seen,last_seen\nx,{hits}"
        write_files(
            tmp_path,
            {
                f"raw/{server}/20260101.csv": f"{line()}\n" * hits,
                f"sums/{server}/20260101.csv": summary,
            },
        )
    for input_path in picks:
        run(f"load-logs @/raw/{input_path} --owner-file @/owners.csv")
        main(
            [
                "merge-summaries",
                f"{tmp_path}/sums/{input_path}",
                "--output",
                f"{tmp_path}/rollup",
            ]
        )
    assert request_store.read_requests(spark, f"{tmp_path}/out").count() == 7
    assert rows(rollup_store.read_rollup(spark, f"{tmp_path}/rollup"), "hits_week") == [
        (7,)
    ]

    run("expire-requests --archive @/archive --run-date 2026-01-12 --days-kept 7")
    assert rows(TableStore(spark, f"{tmp_path}/archive").read("summaries"), "hits") == [
        (2,),
        (5,),
    ]


def test_owners_are_stored_and_refreshed(spark, run, tmp_path):
    run("store-owners @/logs --owner-file @/owners.csv")
    write_files(tmp_path, {"owners.csv": OWNER_FILE.replace("Korea", "Other")})
    run("refresh-owners --owner-file @/owners.csv")
    changes_df = TableStore(spark, f"{tmp_path}/out").read("changes")
    assert rows(changes_df, "ip", "new_org") == [("192.0.2.1", "Other Telecom")]


def test_writes_blocklist(spark, run, tmp_path):
    run("blocklist @/logs --owner-file @/owners.csv --abuse-list @/list_50.csv --rpm 1")
    assert rows(spark.read.text(f"{tmp_path}/out/blocklist")) == [("203.0.113.5/32",)]


def test_runs_query_by_name(spark, run, tmp_path):
    run(f"query flag_threshold_sweep {data_dir('sf0.001')}")
    assert spark.read.parquet(f"{tmp_path}/out/flag_threshold_sweep").count() == 81


def test_invalid_input_exits_with_error_message(run, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("weekly @/table.csv")
    assert exc_info.value.code == 1
    assert "table.csv lacks first_seen,last_seen" in capsys.readouterr().err
