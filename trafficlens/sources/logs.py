"""Find and read raw log files."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id, posexplode

from trafficlens.execution import prepare_lookup_table, materialize
from trafficlens.functions.filenames import whole_file_path
from trafficlens.functions.text import (
    drop_byte_order_mark,
    drop_invalid_bytes,
    split_lines,
)
from trafficlens.sources.files import SMALL_FILE_BYTES, FileSet, find_files
from trafficlens.sources.naming import Naming


def find_logs(spark: SparkSession, paths: str | Sequence[str]) -> FileSet:
    """Find logs with any extension in the given files, folders or globs, raising if there are none."""
    files = find_files(spark, paths)
    if files.is_empty():
        raise FileNotFoundError(f"no log file in {paths}")
    return files


def read_logs(files: FileSet, naming: Naming | None = None) -> DataFrame:
    """Read lines as ``log_file`` and ``line_text``, dropping invalid UTF-8 bytes."""
    return files.lines().select(log_name(naming), "line_text")


def log_name(naming: Naming | None = None) -> Column:
    """Derive ``log_file`` from ``file_path``. Part files under ``log_file=<name>`` belong to that log."""
    path = whole_file_path(col("file_path"))
    return (naming.name(path) if naming else path).alias("log_file")


def read_numbered_lines(
    files: FileSet, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Read all lines, including blank ones, as ``file_path``, 1-based ``line_no`` and ``line_text``.

    Small files are read as a single row and exploded into lines; larger files are read in splits.
    """
    is_large = col("size") > small_file_bytes
    lines = split_lines(drop_byte_order_mark(col("file_text")))
    numbered_lines = (
        files.where(~is_large)
        .raw_texts()
        .select("file_path", posexplode(lines).alias("line_no", "line_text"))
        .withColumn("line_no", col("line_no").cast("long") + 1)
        .withColumn("line_text", drop_invalid_bytes(col("line_text")))
    )
    large_files = files.where(is_large)
    return (
        numbered_lines
        if large_files.is_empty()
        else numbered_lines.union(_number_lines_in_splits(large_files))
    )


def _number_lines_in_splits(files: FileSet) -> DataFrame:
    """Produce the output of :func:`read_numbered_lines` for files of any size.

    Lines are numbered within each split, then offset by the line count of the preceding splits.
    This avoids shuffling the text or reading an entire large file in one task.
    """
    lines = materialize(files.lines().withColumn("_id", monotonically_increasing_id()))
    split_keys = ["file_path", "split_start"]
    cumulative_window = Window.partitionBy("file_path").orderBy("split_start")
    offsets = (
        lines.groupBy(*split_keys)
        .agg(count("*").alias("_lines"), F.max("_id").alias("_last_id"))
        .select(
            *split_keys,
            (F.sum("_lines").over(cumulative_window) - col("_last_id")).alias(
                "_offset"
            ),
        )
    )
    return lines.join(prepare_lookup_table(offsets), split_keys).select(
        "file_path", (col("_id") + col("_offset")).alias("line_no"), "line_text"
    )
