"""Readers for third-party exports: the network-owner file, abuse lists and per-IP tables."""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    assert_true,
    col,
    concat,
    get,
    isnotnull,
    lit,
    nullif,
    to_json,
)
from pyspark.sql.types import ArrayType, MapType, StructType

from trafficlens.execution import evaluate_once
from trafficlens.filesystem import Location, escape_glob
from trafficlens.functions.text import column_named
from trafficlens.sources.files import SMALL_FILE_BYTES, FileSet, find_files
from trafficlens.sources.listing import to_java_string_dataset
from trafficlens.sources.summaries import read_csv_records

OWNER_COLUMNS = (
    "network",
    "autonomous_system_number",
    "autonomous_system_organization",
)
FORMATS = ("csv", "json", "parquet")


def read_as_text(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    small_file_bytes: int = SMALL_FILE_BYTES,
) -> DataFrame:
    """Read CSV, JSON Lines or Parquet data with every column as a string.

    ``path`` may be a file of any name or a folder of part files. Quoted CSV fields may span lines,
    and empty CSV fields are read as null.
    """
    if file_format not in FORMATS:
        raise ValueError(f"unknown format {file_format!r}; choose from {FORMATS}")
    entry = Location(spark, path).entry()
    if entry is None:
        raise FileNotFoundError(f"{path} does not exist")
    if file_format == "parquet" and (
        entry.is_folder or not entry.name.startswith(("_", "."))
    ):
        return _cast_columns_to_string(spark.read.parquet(escape_glob(entry.path)))

    files = find_files(spark, path)
    if entry.is_folder:
        files = files.where(~col("file_path").rlike("(?<![^/])[_.]"))
    if file_format == "csv":
        return _read_csv(files, small_file_bytes)
    if file_format == "parquet":
        return _cast_columns_to_string(files.parquet_rows().drop("file_path"))
    reader = spark.read.options(primitivesAsString=True, mode="FAILFAST")
    return _cast_columns_to_string(
        DataFrame(
            reader._jreader.json(
                to_java_string_dataset(files.lines().select("line_text"))
            ),
            spark,
        )
    )


def read_owner_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read a network-owner CSV file and select its three required columns by header name."""
    df = read_as_text(spark, path)
    if missing := [name for name in OWNER_COLUMNS if name not in df.columns]:
        raise ValueError(f"the owner file {path} lacks the columns {missing}")
    return df.select(*OWNER_COLUMNS)


def _read_csv(files: FileSet, small_file_bytes: int) -> DataFrame:
    """Read CSV part files, whose headers must match. Empty or duplicate names get an index suffix."""
    records = read_csv_records(files, small_file_bytes).where(
        col("header") != array(lit(""))
    )
    first_row = records.select("header").first()
    header = first_row.header if first_row else []
    error_msg = concat(
        lit(f"the parts in {files.base} have different headers, such as "), "file_path"
    )
    validated_df = records.where(
        assert_true(col("header") == lit(header), error_msg).isNull()
    )

    name_counts = Counter(name.lower() for name in header if name)
    names = (
        name if name_counts[name.lower()] == 1 else f"{name or '_c'}{i}"
        for i, name in enumerate(header)
    )
    columns = (
        nullif(get("cells", i), lit("")).alias(name) for i, name in enumerate(names)
    )
    return (
        evaluate_once(validated_df, "cells", col("cells"))
        .where(isnotnull("cells"))
        .select(*columns)
    )


def _cast_columns_to_string(df: DataFrame) -> DataFrame:
    columns = []
    for field in df.schema:
        column = column_named(field.name)
        is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        columns.append(
            (to_json(column) if is_nested else column.cast("string")).alias(field.name)
        )
    return df.select(*columns)
