"""Test table stores with late, duplicate and interrupted loads of synthetic data."""

from datetime import date

import pytest

from tests.support import (
    line,
    get_physical_plan,
    create_requests_df,
    rows,
    stop_before_commit,
    table,
    write_files,
)
from trafficlens.operators.owners import build_owner_lookup
from trafficlens.plans import (
    backfill,
    owner_store,
    reputation_store,
    request_store,
    retention,
    rollup_store,
)
from trafficlens.sinks.store import Change, TableStore

DAY = 86400


def test_multi_table_commit_is_atomic(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    with store.change() as change:
        change.append("a", spark.range(1))
        change.append("b", spark.range(1))
    with stop_before_commit(), store.change() as change:
        change.replace("a", spark.range(5))
        change.append("b", spark.range(5))

    for reader in (store, TableStore(spark, str(tmp_path))):
        assert (reader.version, rows(reader.read("a")), rows(reader.read("b"))) == (
            1,
            [(0,)],
            [(0,)],
        )
    assert len(store.unused_folders()) == 2
    with pytest.raises(FileNotFoundError):
        store.read("c")


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    second_writer = TableStore(spark, str(tmp_path))
    with first_writer.change() as change:
        change.append("a", spark.range(1))
    with pytest.raises(FileExistsError), second_writer.change() as change:
        change.append("a", spark.range(5))
    with pytest.raises(FileExistsError):
        second_writer.free_own_folders(grace_seconds=0)
    assert TableStore(spark, str(tmp_path)).read("a").count() == 1


def test_compaction_preserves_rows_and_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for batch_id in range(3):
        with store.change(batch_id=batch_id) as change:
            change.append(
                "a", table(spark, "n int, week string", [(1, "w"), (2, None)]), "week"
            )
    store.compact("a")
    assert rows(store.read("a")) == [(1, "w")] * 3 + [(2, None)] * 3
    assert (len(store.read("a").inputFiles()), store.batch_id) == (2, 2)


def test_compaction_merges_small_writes_and_skips_large_write(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("trafficlens.sinks.store.FOLD_WRITES", 3)
    store = TableStore(spark, str(tmp_path))

    def sum_counts(counts_df):
        return counts_df.groupBy("id").sum("n").toDF("id", "n")

    for num_rows in (1000, *[1] * 9):
        with store.change() as change:
            change.accumulate(
                "a",
                spark.range(num_rows).selectExpr("id", "1L AS n"),
                combine=sum_counts,
            )
        assert len(store.folders("a")) <= 4 and store.folders("a")[0].startswith(
            "write=1-"
        )
    assert rows(sum_counts(store.read("a")))[:2] == [(0, 10), (1, 1)]
    assert store.rows_written == 1012 and not list(tmp_path.glob("_staging/*"))

    other_run_dir = write_files(tmp_path / "a/write=0-of-another-run", {"part": ""})
    assert len(store.unused_folders()) == 10
    store.free_own_folders(grace_seconds=0)
    assert store.unused_folders() == [f"file:{other_run_dir}"]


def test_backfill_is_resumable_and_idempotent(spark, tmp_path):
    logs = {
        "a/1.log": f"{line()}\r{line()}\rjunk",
        "b/1.log": line(),
        "_2.txt": line("x"),
        "e": "",
    }
    source_dir = write_files(tmp_path, logs)
    output_dir = f"{tmp_path}/store"
    assert backfill.backfill_logs(spark, source_dir, output_dir, stop_after=1) == 1
    with stop_before_commit():
        backfill.backfill_logs(spark, source_dir, output_dir)
    assert (
        backfill.backfill_logs(spark, source_dir, output_dir, files_per_commit=2) == 3
    )
    assert backfill.backfill_logs(spark, source_dir, output_dir) == 0

    assert rows(
        backfill.read_summaries(spark, output_dir), "file_path", "ip", "hits"
    ) == [
        ("_2.txt", "x", 1),
        ("a/1.log", "192.0.2.1", 2),
        ("b/1.log", "192.0.2.1", 1),
    ]
    processed_files = rows(
        backfill.read_processed_files(spark, output_dir),
        "file_path",
        "total",
        "requests",
    )
    assert processed_files == [
        ("_2.txt", 1, 1),
        ("a/1.log", 3, 2),
        ("b/1.log", 1, 1),
        ("e", 0, 0),
    ]


def test_late_lines_are_partitioned_by_date_and_reload_overwrites_log(spark, tmp_path):
    store_dir = str(tmp_path)
    owners = build_owner_lookup(
        table(spark, "asn_blocks", [("192.0.2.0/24", "1", "KT")])
    )

    def load_lines(*lines):
        request_store.load_logs(table(spark, "access_log", lines), owners, store_dir)

    load_lines((1, "a", line()), (2, "a", line(second=-DAY)), (3, "a", "junk"))
    load_lines(
        (4, "b", line("x", DAY, size=-3)),
        (5, "b", line()),
        (6, "b", line()),
        (7, "b", ""),
    )
    load_lines((1, "a", line("x")), (3, "a", line().replace("Oct", "Foo")))

    stored_df = request_store.read_requests(spark, store_dir)
    assert rows(request_store.describe_requests(stored_df)) == [
        (date(2025, 10, 4), "a", 1, 1, 0, 1, 10),
        (date(2025, 10, 4), "b", 2, 1, 2, 0, 20),
        (date(2025, 10, 5), "b", 1, 1, 0, 1, -3),
    ]
    quarantined = rows(
        request_store.read_quarantine(spark, store_dir), "line_id", "reason"
    )
    assert quarantined == [(3, "bad_timestamp"), (7, "unparsed")]
    plan = get_physical_plan(stored_df.where("request_date = DATE '2025-10-05'"))
    assert (
        "= 2025-10-05"
        in plan.partition("PartitionFilters")[2].partition("PushedFilters")[0]
    )

    request_store.drop_superseded_loads(spark, store_dir)
    assert rows(request_store.read_requests(spark, store_dir)) == rows(stored_df)
    assert TableStore(spark, store_dir).read(request_store.LINES).count() == 6


def test_incomplete_load_is_not_committed(spark, tmp_path, monkeypatch):
    original_enrich = request_store.enrich_lines
    monkeypatch.setattr(
        request_store,
        "enrich_lines",
        lambda *args: original_enrich(*args).where("line_id = 1"),
    )
    lines_df = table(spark, "access_log", [(1, "a", line()), (2, "a", line())])
    with pytest.raises(request_store.IncompleteLoadError):
        request_store.load_logs(
            lines_df, build_owner_lookup(table(spark, "asn_blocks", [])), str(tmp_path)
        )
    assert TableStore(spark, str(tmp_path)).version == 0


def test_interrupted_retention_preserves_counts(spark, tmp_path, monkeypatch):
    dirs = (f"{tmp_path}/store", f"{tmp_path}/archive")
    owners = build_owner_lookup(table(spark, "asn_blocks", []))
    initial_lines = [(1, "a", line()), (2, "a", line(second=DAY)), (3, "a", "junk")]
    late_lines = [(4, "b", line(second=60))]

    def load_lines(lines):
        request_store.load_logs(table(spark, "access_log", lines), owners, dirs[0])

    def run_retention():
        retention.apply_retention(spark, *dirs, date(2025, 10, 12), days_kept=7)

    def read_daily_counts():
        return rows(retention.read_daily_traffic(spark, *dirs), "hits", "kept_requests")

    load_lines(initial_lines)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Change, "drop", lambda *args: 1 / 0)
        run_retention()
    assert read_daily_counts() == [(1, 0), (1, 1)]

    load_lines(late_lines + [(5, "b", line(second=DAY))])
    run_retention()
    load_lines(initial_lines)
    run_retention()
    store = TableStore(spark, dirs[0])
    run_retention()
    assert (
        read_daily_counts() == [(2, 0), (2, 2)]
        and TableStore(spark, dirs[0]).version == store.version
    )
    partitions_on_disk = [
        path.name for path in tmp_path.glob("store/lines/*/request_date=2*")
    ]
    assert partitions_on_disk == ["request_date=2025-10-05"]


def test_stored_rollup_reflects_merged_totals(spark, tmp_path):
    store_dir = str(tmp_path)

    def merge_summaries(*summaries):
        records = [(path, "dur_min", ip, hits) for path, ip, hits in summaries]
        rollup_store.merge_summaries(
            table(spark, "daily_summaries", records), store_dir
        )

    def read_rollup_rows():
        rollup_df = rollup_store.read_rollup(spark, store_dir)
        return rows(rollup_df, "week", "ip", "hits_week", "days_active", "flags")

    def list_week_49_files():
        return [
            f
            for f in rollup_store.read_rollup(spark, store_dir).inputFiles()
            if "2025W49" in f
        ]

    initial_batch = [
        ("x/20251124.csv", "a", "60"),
        ("x/20251201.csv", "a", "1"),
        ("today.csv", None, "2"),
    ]
    merge_summaries(*initial_batch)
    rows_before = read_rollup_rows()
    files_before = list_week_49_files()
    assert rows_before[1] == ("2025W48", "a", 60, 1, "HIGH_RPM")

    late_batch = [
        ("y/20251124.csv", "a", "1"),
        ("y/20251124.csv", "a", "1"),
        ("old.csv", None, "3"),
    ]
    with stop_before_commit():
        merge_summaries(*late_batch)
    assert read_rollup_rows() == rows_before
    merge_summaries(*late_batch, initial_batch[0])
    merge_summaries(*initial_batch)
    assert read_rollup_rows() == [
        (None, None, 5, 0, ""),
        ("2025W48", "a", 62, 1, ""),
        ("2025W49", "a", 1, 1, ""),
    ]
    assert list_week_49_files() == files_before


def test_upsert_keeps_latest_export_regardless_of_arrival_order(spark, tmp_path):
    store_dir = str(tmp_path)
    initial_scores = [("a", "100"), ("kept", "7"), (" ", "1")]
    newer_batch = [
        ("20251224_x.csv", " A", "junk", "1"),
        ("20251224_x.csv", "b", "9", "99"),
    ]
    newer_batch += [
        ("20251224_y.csv", "b", "10", "2"),
        ("20251224_y.csv", "b", "10", "10"),
    ]
    older_batch = [
        ("20251223_x.csv", "a", "99", "5"),
        ("latest.csv", "kept", "50", "5"),
    ]

    reputation_store.initialize_reputation_list(
        table(
            spark, "ip_address string, abuse_confidence_score string", initial_scores
        ),
        store_dir,
    )
    for batch in (newer_batch, older_batch, older_batch):
        reputation_store.merge_exports(
            table(spark, "reputation_updates", batch), store_dir
        )

    assert rows(reputation_store.read_reputation_list(spark, store_dir)) == [
        ("a", date(2025, 12, 24), None, 1.0),
        ("b", date(2025, 12, 24), 10.0, 10.0),
        ("kept", None, 7.0, None),
    ]
    quarantined = rows(
        reputation_store.read_quarantine(spark, store_dir), "export_file", "reason"
    )
    assert quarantined == [(None, "no_address"), ("latest.csv", "no_export_date")]


def test_release_updates_only_ips_with_changed_owner(spark, tmp_path):
    store_dir = str(tmp_path)
    requests = create_requests_df(
        spark, map(line, ["1.0.0.1", "2.0.0.1", "2.0.0.1", "3.0.0.1", "-"])
    )
    old_blocks_df = table(
        spark, "asn_blocks", [("1.0.0.0/8", "1", None), ("2.0.0.0/8", "2", "KT")]
    )
    new_blocks_df = table(
        spark, "asn_blocks", [("1.0.0.0/9", "1", None), ("3.0.0.0/8", "3", "SK")]
    )
    owner_store.store_owners(requests, old_blocks_df, store_dir)

    assert rows(owner_store.apply_release(new_blocks_df, store_dir)) == [
        ("2.0.0.1", 2, "KT", None, None, True, False, 2),
        ("3.0.0.1", None, None, 3, "SK", False, True, 1),
    ]
    assert rows(owner_store.apply_release(new_blocks_df, store_dir)) == []
    with pytest.raises(ValueError, match="no valid IPv4 block"):
        owner_store.apply_release(
            table(spark, "asn_blocks", [("::/0", "1", "Six")]), store_dir
        )
    stored_owners = rows(owner_store.read_owners(spark, store_dir), "ip", "asn")
    assert stored_owners == [
        ("-", None),
        ("1.0.0.1", 1),
        ("2.0.0.1", None),
        ("3.0.0.1", 3),
    ]
