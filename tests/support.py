"""Helpers for building test input and comparing results. All addresses and log lines are synthetic."""

import contextlib
import csv
import io
import math
import os
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trafficlens.filesystem import Location
from trafficlens.operators.parsing import parse_requests
from trafficlens.sources.tables import SCHEMAS

NOON = datetime(2025, 10, 4, 12)


def data_dir(name: str) -> str:
    """Return the path of a sample dataset under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def time_after_noon(seconds: float) -> datetime:
    """Return the Seoul local time ``seconds`` after :data:`NOON`."""
    return NOON + timedelta(seconds=seconds)


def line(ip="192.0.2.1", second=0, url="/", status=200, size=10, elapsed=5) -> str:
    """Build a well-formed access log line."""
    timestamp = f"{time_after_noon(second):%d/%b/%Y:%H:%M:%S} +0900"
    return f'{ip} [{timestamp}] "GET {url} HTTP/1.1" {status} {size} {elapsed}'


def table(spark: SparkSession, schema: str, values: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema or raw table name, padding short rows with nulls."""
    struct = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(_to_arrow_table(struct, values), struct)


def write_table(path: Path, table_name: str, values: Iterable[tuple]) -> None:
    """Atomically write a Parquet file with the schema of the named raw table."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pyarrow.parquet.write_table(
        _to_arrow_table(StructType.fromDDL(SCHEMAS[table_name]), values), temp_path
    )
    temp_path.rename(path)


def evaluate(
    spark: SparkSession, function: Callable[[Column], Column], texts: Iterable
) -> dict:
    """Apply a column function to each text and return a mapping from input to result."""
    df = table(spark, "text string", [(text,) for text in texts])
    return dict(df.select("text", function(df.text)).collect())


def create_log_df(
    spark: SparkSession,
    log_lines: Iterable[str],
    file_name: str = "20251004_access.log",
) -> DataFrame:
    """Create an ``access_log`` DataFrame for a single file, with lines numbered from 1."""
    return table(
        spark,
        "access_log",
        [(line_id, file_name, text) for line_id, text in enumerate(log_lines, 1)],
    )


def create_requests_df(spark: SparkSession, log_lines: Iterable[str]) -> DataFrame:
    """Parse log lines into a DataFrame of requests."""
    return parse_requests(create_log_df(spark, log_lines))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain()
    return stdout.getvalue()


def write_files(folder: Path, contents: dict[str, str | bytes]) -> str:
    """Write files by relative path and return the folder."""
    for name, content in contents.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode() if isinstance(content, str) else content)
    return str(folder)


@contextlib.contextmanager
def stop_before_commit() -> Iterator[None]:
    """Simulate a crash after the enclosed job writes its tables but before it commits them."""
    with mock.patch.object(Location, "move_to", side_effect=SystemExit), pytest.raises(
        SystemExit
    ):
        yield


def read_csv_rows(folder: Path) -> list[dict]:
    """Read the records from a folder of CSV part files, in file name order."""
    parts = (part.read_bytes().decode() for part in sorted(folder.glob("part-*")))
    return [
        row for text in parts for row in csv.DictReader(io.StringIO(text, newline=""))
    ]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, in the order Spark returns them."""
    return [tuple(row[name] for name in columns or df.columns) for row in df.collect()]


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    return sorted(collect_tuples(df, *columns), key=_sort_key)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match in any order, including duplicates, within floating-point tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_sql(statement: str, folder: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the raw tables in ``folder`` and return the column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(df: DataFrame, statement: str, folder: str) -> None:
    """Assert that the DataFrame has the same columns and rows as the SQL result."""
    columns, expected = run_sql(statement, folder)
    assert df.columns == columns, f"{df.columns} != {columns}"
    assert_same_rows(map(tuple, df.collect()), expected)


def _to_arrow_table(struct: StructType, values: Iterable[tuple]) -> pa.Table:
    records = [dict(zip(struct.names, row)) for row in values]
    return pa.Table.from_pylist(records, to_arrow_schema(struct))


def _values_equal(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, round(value, 6) if isinstance(value, float) else value)
        for value in row
    ]
