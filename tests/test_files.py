"""Tests for file discovery and reading. Contents are synthetic and include intentionally invalid bytes."""

import bz2
import csv
import gzip
import io
import random
import zlib

import pyarrow as pa
import pyarrow.parquet
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tests.events import recorded_events
from tests.support import get_physical_plan, rows, write_files
from trafficlens.operators.summary_files import accepted_cells, validate_files
from trafficlens.sources import files, opener
from trafficlens.sources.exports import read_as_text, read_owner_blocks
from trafficlens.sources.logs import find_logs, read_numbered_lines
from trafficlens.sources.summaries import read_csv_records, read_summary_records

SPECIAL_FILE_NAMES = [
    "a b+c%20.log",
    "_under.log",
    ".dot",
    "_dir/서버.txt",
    "[x]{y}*.log",
    "k=v/12:00.log",
]
BOM = "\N{BYTE ORDER MARK}"
REPLACEMENT = "\N{REPLACEMENT CHARACTER}"


@pytest.mark.parametrize("other_files", [0, 1001])
def test_lines_are_identical_across_file_names_and_compression_codecs(
    spark, tmp_path, other_files
):
    content = (
        BOM.encode() + b" a\xff\xc3b \r\n\r\xea\xb0\x80\xea\xb0\x0b\xe2\x80\xa8\n\n"
    )
    content += REPLACEMENT.encode() + b"\xff\r\xff\nlast"
    contents = dict.fromkeys(
        [*SPECIAL_FILE_NAMES, "plain.log.gz", "_a=b", "9:00/_c"], content
    )
    contents |= dict.fromkeys(["old.gz", "_old.gz"], gzip.compress(content))
    contents |= {
        "old.deflate": zlib.compress(content),
        "old.bz2": bz2.compress(content),
    }
    extra_files = {f"more/{number}": b"x\r\n" for number in range(other_files)}
    logs = find_logs(
        spark,
        write_files(
            tmp_path / "my logs [1]", {**contents, **extra_files, "empty": b""}
        ),
    )

    lines = [" ab ", "", "가\x0b\N{LINE SEPARATOR}", "", REPLACEMENT, "", "last"]
    expected = [
        (name, number, text)
        for name in contents
        for number, text in enumerate(lines, 1)
    ]
    for small_file_bytes in (1000, 0)[: 1 if other_files else 2]:
        actual = rows(read_numbered_lines(logs, small_file_bytes))
        assert actual == sorted([*expected, *((name, 1, "x") for name in extra_files)])


def test_regular_files_use_native_spark_reader(spark, tmp_path):
    logs = find_logs(
        spark,
        write_files(
            tmp_path, {"a/1.log": "x", "b/2.log": "y", "b/_SUCCESS": "", "c": ""}
        ),
    )
    plan = get_physical_plan(logs.lines())
    assert "(1 paths)" in plan and "Arrow" not in plan


def test_file_listing_is_materialized(spark, tmp_path):
    listing = find_logs(
        spark, write_files(tmp_path, {"a/1.log": "x", "_b": "yy", "c": ""})
    ).listing
    assert rows(listing, "file_path", "size") == [("_b", 2), ("a/1.log", 1), ("c", 0)]
    assert listing.inputFiles() and "LocalTableScan" not in get_physical_plan(listing)


def test_reads_whole_directories_without_collecting_paths(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        files.listings, "full_paths", lambda *args: pytest.fail("paths were gathered")
    )
    logs = find_logs(
        spark, write_files(tmp_path, {"a/1.log": "x", "b/2.log": "y", "c": ""})
    )
    assert rows(logs.lines(), "file_path", "line_text") == [
        ("a/1.log", "x"),
        ("b/2.log", "y"),
    ]


def test_lines_are_numbered_across_splits(spark, tmp_path, settings, monkeypatch):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 100,
        }
    )
    monkeypatch.setattr(opener, "RANGE_BYTES", 999)
    text = "".join(f"{number}\r\n" for number in range(1, 2001))
    logs = find_logs(spark, write_files(tmp_path, {"_a.log": text, "b.log": text}))
    split_counts = (
        logs.lines()
        .select("file_path", "split_start")
        .distinct()
        .groupBy("file_path")
        .count()
    )
    assert rows(split_counts) == [("_a.log", 11), ("b.log", 11)]
    expected = [
        (name, n, str(n)) for name in ("_a.log", "b.log") for n in range(1, 2001)
    ]
    assert rows(read_numbered_lines(logs, small_file_bytes=1000)) == expected


def test_find_files_supports_directories_patterns_and_globs(spark, tmp_path):
    names = [
        "a.csv",
        "b.txt",
        "x/c.csv",
        "x/y/d.csv",
        "x/_SUCCESS",
        "x/_temporary/e.csv",
    ]
    input_dir = write_files(tmp_path, dict.fromkeys(names, ""))

    def find_paths(sources, *options):
        return [
            path
            for path, *_ in rows(files.find_files(spark, sources, *options).listing)
        ]

    assert find_paths(input_dir) == names[:4]
    assert find_paths(input_dir, "*.csv", False) == ["a.csv"]
    assert find_paths(f"{input_dir}/*/*.csv") == ["x/c.csv"]
    assert find_paths(f"{input_dir}/**/*.csv", "*", False) == [
        "a.csv",
        "x/c.csv",
        "x/y/d.csv",
    ]
    assert find_paths(
        [f"{input_dir}/x", f"{input_dir}/x/y", f"{input_dir}/x/c.csv"]
    ) == ["c.csv", "y/d.csv"]
    assert find_paths(f"{input_dir}/{{[!b].csv,x/?}}") == ["a.csv", "x/y/d.csv"]
    assert find_paths(f"{input_dir}/b.txt", "*.csv") == ["b.txt"]


@pytest.mark.parametrize("source", ["", "missing", "*.log"])
def test_find_logs_raises_when_no_files_match(spark, tmp_path, source):
    with pytest.raises(FileNotFoundError):
        find_logs(spark, str(tmp_path / source))


def test_large_and_small_summary_file_reads_match(spark, tmp_path, settings):
    header = "IP,hits,first_seen,last_seen"
    contents = {
        "long.csv": f"\ufeff{header}\r\n" + '"a,b",1\r\n\r\n' * 500 + header,
        "late.csv": f"\n \nnote,{header}\nx,c,2\n",
        "spanning.csv": f'note,{header}\n"two\n\nlines",d,3\n',
        "bare.csv": header,
        "blank.csv": "\n \n",
        "lacking.csv": "IP,hits\ne,4",
    }
    input_files = files.find_files(spark, write_files(tmp_path, contents))
    settings({"spark.sql.files.maxPartitionBytes": 1000})
    small = read_summary_records(input_files)
    large = read_summary_records(input_files, small_file_bytes=0)
    assert rows(validate_files(large)) == rows(validate_files(small))
    assert rows(accepted_cells(large)) == rows(accepted_cells(small))
    assert accepted_cells(large).count() == 503


def test_reads_parquet_summaries(spark, tmp_path):
    valid_summary = {
        "hits": [7],
        "IP": ["a"],
        "first_seen": ["x"],
        "last_seen": ["y"],
        "note": [1.5],
    }
    pyarrow.parquet.write_table(pa.table(valid_summary), tmp_path / "a.parquet")
    pyarrow.parquet.write_table(
        pa.table({"IP": ["b"], "dur_min": [2.0]}), tmp_path / "_b.parquet"
    )
    records = read_summary_records(files.find_files(spark, str(tmp_path)))
    assert rows(validate_files(records, "*"), "missing") == [
        ("",),
        ("hits,first_seen,last_seen",),
    ]
    assert rows(accepted_cells(records, "*")) == [
        (
            "a.parquet",
            "IP,hits,first_seen,last_seen",
            "a",
            "7",
            "x",
            "y",
            None,
            None,
            None,
        )
    ]


@pytest.mark.parametrize("name", ["a", "_a"])
def test_export_columns_are_read_as_strings(spark, tmp_path, name):
    record = '{"ipAddress": "a", "isTor": true, "n": 7, "tags": ["x"]}'
    write_files(
        tmp_path, {f"{name}.json": record, f"{name}.csv": "IP,,ip\na,,c,surplus"}
    )
    pyarrow.parquet.write_table(
        pa.table({"IP": ["a"], "hits.total": [7]}), tmp_path / f"{name}.parquet"
    )
    assert rows(read_as_text(spark, f"{tmp_path}/{name}.json", "json")) == [
        ("a", "true", "7", '["x"]')
    ]
    assert rows(read_as_text(spark, f"{tmp_path}/{name}.parquet", "parquet")) == [
        ("a", "7")
    ]
    assert read_as_text(spark, f"{tmp_path}/{name}.csv").first().asDict() == {
        "IP0": "a",
        "_c1": None,
        "ip2": "c",
    }
    with pytest.raises(ValueError, match="unknown format"):
        read_as_text(spark, f"{tmp_path}/{name}.json", "xlsx")


@pytest.mark.parametrize("small_file_bytes", [0, 1000])
def test_line_ending_and_blank_line_handling_is_independent_of_file_size(
    spark, tmp_path, small_file_bytes
):
    write_files(
        tmp_path, {"a.csv": f"{BOM}IP,note\r\n1,a\n   \n2,{REPLACEMENT}\r3,c\r\n"}
    )
    export = read_as_text(spark, f"{tmp_path}/a.csv", small_file_bytes=small_file_bytes)
    assert rows(export, "IP", "note") == [("1", "a"), ("2", REPLACEMENT), ("3", "c")]


def test_large_export_with_multiline_fields_is_splittable(spark, tmp_path, settings):
    settings(
        {
            "spark.sql.files.maxPartitionBytes": 700,
            "spark.sql.files.openCostInBytes": 10,
        }
    )
    choice = random.Random(3).choice
    notes = [
        "plain",
        '5" disk',
        '"a, ""b"""',
        '"two\nlines"',
        '"\r\n\n"",\n"',
        '"\n"x"y',
    ]
    text = "IP,note,more\n" + "".join(
        f"{n},{choice(notes)},{choice(notes)}" + choice(["\n", "\r\n"])
        for n in range(200)
    )
    text += 'long,"' + "many lines\n" * 200 + '",x\nlast,y,z'
    write_files(tmp_path, {"a.csv": text})

    input_files = files.find_files(spark, f"{tmp_path}/a.csv")
    assert input_files.lines("\n").select("split_start").distinct().count() > 5
    expected = list(csv.reader(io.StringIO(text, newline="")))[1:]
    assert rows(read_as_text(spark, f"{tmp_path}/a.csv", small_file_bytes=0)) == sorted(
        map(tuple, expected)
    )


def test_rejects_export_part_files_with_mismatched_headers(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"part-0": "IP,hits\na,1", "part-1": "hits,IP\n2,b", "part-2": ""}
    )
    with pytest.raises(PySparkException, match="different headers"):
        read_as_text(spark, input_dir).collect()


def test_rejects_owner_file_missing_required_column(spark, tmp_path):
    write_files(
        tmp_path, {"owners.csv": "network,autonomous_system_number\n10.0.0.0/8,1"}
    )
    with pytest.raises(ValueError, match="autonomous_system_organization"):
        read_owner_blocks(spark, f"{tmp_path}/owners.csv")


def test_skips_listing_scans_for_absent_file_types(spark, tmp_path):
    input_dir = write_files(tmp_path / "plain", {"a.csv": "n\n1\n", "b.csv": "n\n2\n"})
    with recorded_events(spark, tmp_path / "events") as events:
        records = read_csv_records(files.find_files(spark, input_dir))
    # Two SQL executions write the listing and one counts it.
    assert sum(event["Event"].endswith("SQLExecutionStart") for event in events) == 3
    assert "Scan parquet" not in get_physical_plan(records)
    assert rows(records, "file_path", "cells") == [("a.csv", ["1"]), ("b.csv", ["2"])]


@pytest.mark.parametrize("left_out", ["", "_under.csv", "large.csv", "empty.csv"])
def test_reads_every_file_in_filtered_mixed_listing(spark, tmp_path, left_out):
    contents = {
        "a.csv": "n\n1\n",
        "_under.csv": "n\n2\n",
        "large.csv": "n\n" + "3" * 20,
        "empty.csv": "",
    }
    subset = files.find_files(spark, write_files(tmp_path, contents)).where(
        col("file_path") != left_out
    )
    assert subset.has_larger_than(10) == (left_out != "large.csv")
    actual = rows(read_csv_records(subset, 10).select("file_path").distinct())
    assert actual == sorted((name,) for name in contents if name != left_out)
