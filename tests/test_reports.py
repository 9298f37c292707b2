"""End-to-end tests for the daily, weekly and reputation jobs using synthetic input files."""

from datetime import date

import pytest

from tests.events import recorded_events, sum_task_metric
from tests.samples import ABUSE_LIST, IP_TABLE, OWNER_FILE, SUMMARY_FILES
from tests.support import (
    time_after_noon,
    read_csv_rows,
    collect_tuples,
    line,
    rows,
    write_files,
)
from trafficlens.plans import daily, reputation
from trafficlens.plans.abuse_review import select_listed_offenders, run_abuse_review
from trafficlens.plans.weekly import RejectedFilesError, run_weekly_report
from trafficlens.sinks.reports import draft, publish_table

RUN_DATE = date(2026, 1, 12)

FIRST_LOG = [
    line("203.0.113.5", 0),
    line("192.0.2.1", 5, status=404),
    line("192.0.2.1", 125),
]
FIRST_LOG += [line("10.1.***.***", 9), "junk", line().replace("Oct", "Foo")]


@pytest.fixture
def folder(tmp_path):
    contents = {
        "logs/20251004_access.log": "\n".join(FIRST_LOG),
        "logs/web 2/20251005_access.log": line("192.0.2.1", 7),
        "logs/error.log": "worker died",
        "logs/empty.log": "",
        "owners.csv": OWNER_FILE,
        "20251011_abuse50.csv": ABUSE_LIST,
        "table.csv": IP_TABLE,
    }
    write_files(tmp_path, contents)
    write_files(tmp_path / "week", SUMMARY_FILES)
    return tmp_path


def run_daily(spark, base_dir, logs="logs", owners="owners.csv"):
    paths = f"{base_dir}/{logs}", f"{base_dir}/{owners}"
    return daily.run_daily_report(spark, *paths, RUN_DATE, f"{base_dir}/out")


def run_reputation(spark, base_dir, table="table.csv"):
    paths = f"{base_dir}/20251011_abuse50.csv", f"{base_dir}/{table}"
    return reputation.run_reputation_report(spark, *paths, f"{base_dir}/out")


def test_daily_job_reports_each_log_separately(spark, folder):
    report = run_daily(spark, folder)

    def read_first_log_table(name):
        return (
            report.table(name)
            .where("log_file = '20251004_access.log'")
            .drop("log_file")
        )

    assert rows(report.table(daily.COUNTS)) == [
        ("20251004_access.log", 6, 5, 1, 1, 4, 4, 2, 2),
        ("empty.log", 0, 0, 0, 0, 0, 0, 0, 0),
        ("error.log", 1, 0, 1, 0, 0, 0, 0, 0),
        ("web 2/20251005_access.log", 1, 1, 0, 0, 1, 1, 0, 1),
    ]
    assert read_first_log_table(daily.FOREIGN_REQUESTS).where(
        "ASN > 0"
    ).first().asDict() == {
        "IP": "203.0.113.5",
        "Datetime": time_after_noon(0),
        "Method": "GET",
        "URL": "/",
        "Protocol": "HTTP/1.1",
        "Status": 200,
        "Bytes": 10,
        "ResponseTime(ms)": 5,
        "ASN": 64502,
        "Org": 'Far, "Away" Example',
    }
    assert [read_first_log_table(name).count() for name in daily.REQUEST_TABLES] == [
        4,
        2,
        2,
    ]
    expected_top_ips = [("192.0.2.1", 2), ("10.1.***.***", 1), ("203.0.113.5", 1)]
    assert (
        collect_tuples(read_first_log_table(daily.TOP_SUMMARY), "IP", "hits")
        == expected_top_ips
    )
    assert collect_tuples(read_first_log_table(daily.TOP_MINUTES), "IP", "minute") == [
        ("10.1.***.***", time_after_noon(0)),
        ("192.0.2.1", time_after_noon(0)),
        ("192.0.2.1", time_after_noon(120)),
        ("203.0.113.5", time_after_noon(0)),
    ]

    summary = read_csv_rows(
        folder / "out/summaries/week=2026W03/log_file=20251004_access.log"
    )
    assert [(row["IP"], int(row["hits"])) for row in summary] == expected_top_ips
    assert ",".join(summary[0].values()) == (
        "192.0.2.1,2,2025-10-04 12:00:05,2025-10-04 12:02:05,1,0,50.0,0.0,2.0,1.0"
    )


def test_daily_job_scans_written_requests_only_twice(spark, folder):
    # Synthetic log: one foreign and one domestic client, plus invalid timestamps and malformed lines.
    valid_lines = [line("203.0.113.5"), line("192.0.2.1")] * 2000
    invalid_lines = [log_line.replace("Oct", "Foo") for log_line in valid_lines[:4]] + [
        "junk",
        "junk",
        "",
    ]
    write_files(
        folder,
        {"busy/20251004_access.log": "\n".join(valid_lines + invalid_lines) + "\n"},
    )
    with recorded_events(spark, folder / "events") as events:
        report = run_daily(spark, folder, logs="busy")

    counts = rows(report.table(daily.COUNTS).drop("log_file"))
    assert counts == [(4007, 4004, 3, 4, 4000, 4000, 2000, 2000)]
    summary = read_csv_rows(
        folder / "out/summaries/week=2026W03/log_file=20251004_access.log"
    )
    assert [(row["IP"], row["hits"]) for row in summary] == [
        ("192.0.2.1", "2000"),
        ("203.0.113.5", "2000"),
    ]
    # Three scans: the raw text, then one for the summaries and one for the top IPs' per-minute counts.
    assert sum_task_metric(events, "Input Metrics", "Records Read") < 3.1 * len(
        valid_lines
    )


def test_daily_rerun_adds_report_and_overwrites_only_its_summary_partition(
    spark, folder
):
    first_report = run_daily(spark, folder)
    write_files(folder, {"logs/20251004_access.log": line("198.51.100.7")})
    second_report = run_daily(spark, folder, logs="logs/20251004_access.log")

    assert [
        report.table(daily.ALL_REQUESTS).count()
        for report in (first_report, second_report)
    ] == [5, 1]
    assert (first_report.folder / "_SUCCESS").exists()
    assert second_report.table(daily.DOMESTIC_REQUESTS).count() == 0
    assert rows(
        spark.read.csv(second_report.summaries.path, header=True), "log_file", "IP"
    ) == [
        ("20251004_access.log", "198.51.100.7"),
        ("web 2/20251005_access.log", "192.0.2.1"),
    ]


@pytest.mark.parametrize("picks", [["", "a/20260101_access.log"], ["a", "b", ""]])
def test_log_name_is_stable_across_input_paths(spark, tmp_path, picks):
    line_counts = {"a": 2, "b": 5}
    logs = {
        f"{server}/20260101_access.log": f"{line()}\n" * count
        for server, count in line_counts.items()
    }
    log_dir = write_files(tmp_path / "logs", logs)
    for subpath in picks:
        summaries = daily.write_daily_summaries(
            spark, f"{log_dir}/{subpath}", RUN_DATE, f"{tmp_path}/out"
        )
    rollup_df = run_weekly_report(
        spark, summaries.path, f"{tmp_path}/out", recursive=True
    ).read()
    assert rows(rollup_df, "hits_week", "days_active") == [(7, 1)]


def test_failed_publish_preserves_existing_report(spark, tmp_path):
    publish_table(spark.range(3), str(tmp_path), "report")
    with draft(spark, str(tmp_path)) as staging, pytest.raises(
        Exception, match="never_written"
    ):
        staging.publish("never_written", "report")
    assert spark.read.parquet(f"{tmp_path}/report").count() == 3


def test_daily_job_excludes_own_output_from_input(spark, folder):
    for _ in range(2):
        paths = f"{folder}/logs", f"{folder}/owners.csv"
        report = daily.run_daily_report(spark, *paths, RUN_DATE, f"{folder}/logs")
    assert report.table(daily.COUNTS).count() == 4


def test_failed_daily_job_publishes_nothing(spark, folder):
    with pytest.raises(FileNotFoundError, match="missing.csv"):
        run_daily(spark, folder, owners="missing.csv")
    for logs in ("logs/e*.log", "logs/empty.log"):
        with pytest.raises(daily.NothingParsedError):
            run_daily(spark, folder, logs=logs)
    assert not [path for path in folder.glob("out/**/*") if path.is_file()]


def test_weekly_job_sorts_output_and_excludes_it_from_input(spark, folder):
    week_dir = write_files(
        folder / "week", {".hidden.csv": "junk", "notes.txt": "junk"}
    )
    for _ in range(3):
        report = run_weekly_report(spark, week_dir, week_dir, recursive=True)
    output_rows = read_csv_rows(folder / "week/weekly_rollup")
    assert [(row["IP"][-1], row["hits_week"]) for row in output_rows] == [
        ("1", "1200"),
        ("2", "1000"),
        ("3", "32"),
        ("5", "10"),
        ("4", "0"),
    ]
    assert rows(report.read(), "rpm_week", "flags")[:2] == [
        (None, "SERVER_ERROR_FOCUS"),
        (0.0, ""),
    ]


def test_malformed_ips_round_trip_through_weekly_csv(spark, tmp_path):
    csv_text = 'IP,hits,first_seen,last_seen\n,1\n a ,2\n"b,""c""\r\nd",3\n#e\\,4\n'
    week_dir = write_files(tmp_path / "week", {"_odd.csv": csv_text})
    actual = rows(
        run_weekly_report(spark, week_dir, f"{tmp_path}/out").read(), "ip", "hits_week"
    )
    assert actual == [(None, 1), (" a ", 2), ("#e\\", 4), ('b,"c"\r\nd', 3)]


def test_weekly_job_reports_rejected_files_and_fails_unless_skipped(spark, folder):
    week_dir = write_files(
        folder / "week", {"short.csv": "IP,hits\na,1", "empty.csv": ""}
    )
    with pytest.raises(
        RejectedFilesError, match="short.csv lacks first_seen,last_seen"
    ):
        run_weekly_report(spark, week_dir, f"{folder}/out")
    assert not (folder / "out/weekly_rollup").exists()

    report = run_weekly_report(
        spark, f"{week_dir}/*.csv", f"{folder}/out", skip_refused=True
    )
    assert report.read().count() == 5
    assert rows(report.refused) == [
        ("empty.csv", "IP,hits,first_seen,last_seen"),
        ("short.csv", "first_seen,last_seen"),
    ]
    with pytest.raises(FileNotFoundError):
        run_weekly_report(spark, week_dir, f"{folder}/out", pattern="*.tsv")


def test_reputation_job_writes_matched_and_unmatched_rows_and_overwrites_on_rerun(
    spark, folder
):
    report = run_reputation(spark, folder)
    assert report.folder.path.endswith("/out/20251011_reputation")
    matched_df = report.table(reputation.MATCHED_TABLE)
    assert matched_df.columns[2:] == ["note_abuse", "hits", "Note_all", "rack.no"]
    assert collect_tuples(matched_df) == [
        ("2001:DB8::1", 100.0, "upper case", 700.0, "b", "2"),
        ("192.0.2.1", 100.0, "padded", 600.0, "a", "1"),
        ("192.0.2.1", 90.0, "two\nlines", 600.0, "a", "1"),
        ("192.0.2.2", None, "bad score", 5.0, "c", "3"),
    ]
    assert rows(report.table(reputation.ONLY_IN_ABUSE_TABLE), "key_ip") == [
        (None,),
        ("198.51.100.9",),
    ]
    assert rows(report.table(reputation.ONLY_IN_ALL_TABLE), "key_ip") == [
        (None,),
        ("203.0.113.5",),
    ]
    assert dict(rows(report.table(reputation.SUMMARY_TABLE))) == {
        "abuse_rows": 6,
        "all_rows": 5,
        "matched_rows": 4,
        "left_only_rows": 2,
        "right_only_rows": 2,
    }

    write_files(folder, {"table.csv": "IP\n"})
    counts = dict(rows(run_reputation(spark, folder).table(reputation.SUMMARY_TABLE)))
    assert (counts["matched_rows"], counts["left_only_rows"], len(counts)) == (0, 6, 5)
    assert report.table(reputation.MATCHED_TABLE).count() == 0


def test_reputation_job_requires_ip_column(spark, folder):
    with pytest.raises(ValueError, match="has no ip column"):
        run_reputation(spark, folder, table="owners.csv")


def test_abuse_review_rerun_does_not_double_count(spark, folder):
    paths = f"{folder}/logs", f"{folder}/20251011_abuse50.csv"
    for owner_file in (f"{folder}/owners.csv", None):
        report = run_abuse_review(spark, *paths, RUN_DATE, f"{folder}/out", owner_file)
        assert rows(select_listed_offenders(report)) == [
            ("192.0.2.1", "192.0.2.1", score, 3, 33.33, 0.0, 2, 1.0, "")
            for score in (90.0, 100.0)
        ]


def test_abuse_review_avoids_extra_scans_for_counts_and_sorts(spark, tmp_path):
    num_clients = 2000
    log_lines = (line(f"10.0.{i // 250}.{i % 250}") for i in range(num_clients))
    # Synthetic abuse list with a duplicate IP, an unmatched IP and an empty IP.
    abuse_csv = (
        "ipAddress,abuseConfidenceScore\n10.0.0.1,90\n10.0.0.1,90\n192.0.2.9,80\n,70\n"
    )
    base_dir = write_files(
        tmp_path,
        {"logs/20251004_access.log": "\n".join(log_lines), "list.csv": abuse_csv},
    )
    with recorded_events(spark, tmp_path / "events") as events:
        report = run_abuse_review(
            spark,
            f"{base_dir}/logs",
            f"{base_dir}/list.csv",
            RUN_DATE,
            f"{base_dir}/out",
        )

    summary_df = report.table(reputation.SUMMARY_TABLE)
    assert summary_df.dtypes == [("metric", "string"), ("value", "bigint")]
    assert collect_tuples(summary_df) == list(
        zip(reputation.METRICS, [4, num_clients, 2, 2, num_clients - 1])
    )
    assert spark.read.parquet(f"{base_dir}/out/refused_files").columns == [
        "file_path",
        "missing",
    ]
    # One scan of the log, two to sort the rollup, and five for the three reconciliation tables.
    assert sum_task_metric(events, "Input Metrics", "Records Read") < 8.5 * num_clients


@pytest.mark.parametrize("log", ["error.log", "empty.log"])
def test_abuse_review_publishes_nothing_without_parsed_requests(spark, folder, log):
    paths = f"{folder}/logs/{log}", f"{folder}/20251011_abuse50.csv"
    with pytest.raises(daily.NothingParsedError):
        run_abuse_review(spark, *paths, RUN_DATE, f"{folder}/out")
    assert not [path for path in folder.glob("out/**/*") if path.is_file()]
