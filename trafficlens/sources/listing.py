"""File listings built from Spark's file index, supplemented with the files that Spark ignores.

A listing is a DataFrame with one row of ``file_path`` and ``size`` per file, so it can be joined
against previously loaded files. It is materialized to a scratch folder, and regular file names are
never collected into Python.
"""

import re
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, regexp_replace, substr

from trafficlens.execution import materialize_with_metrics, session_settings
from trafficlens.filesystem import (
    GLOB_CHARACTERS,
    DirectoryEntry,
    Location,
    escape_glob,
)
from trafficlens.functions.filenames import percent_decode

ROOT_RECORD = "_input_root"

# File and folder names that Spark's file sources ignore.
_PASSED_OVER_FILE = r"(?<![^/])(?:_[^/=]*|\.[^/]*)$"
_PASSED_OVER_FOLDER = r"(?<![^/])(?:_(?!metadata|common_metadata)[^/=]*|\.[^/]*)$"

# Metadata and temporary paths that Spark, Hadoop and these jobs write alongside data files.
_BOOKKEEPING = rf"(?<![^/])(?:_SUCCESS|_temporary|_spark_metadata|{ROOT_RECORD}|\.[^/]*\.crc)(?![^/])"


class FileSearch(NamedTuple):
    """Root files and folders to scan, with a glob filter on file names."""

    roots: Sequence[str]
    name_glob: str = "*"

    def load(self, reader: DataFrameReader) -> DataFrame:
        roots = [escape_glob(root) for root in self.roots]
        return reader.load(
            roots, recursiveFileLookup=True, pathGlobFilter=self.name_glob
        )


def list_indexed_files(base: Location, search: FileSearch) -> tuple[DataFrame, int]:
    """Return Spark's file listing and indexed file count. Empty files are indexed but yield no scan rows."""
    spark = base.spark
    with limit_listing_parallelism(spark):
        scan = search.load(spark.read.format("binaryFile"))
    uris = scan._jdf.inputFiles()
    listing, non_empty_count = materialize_listing(
        scan.select(relative_path(base), "length").toDF("file_path", "size")
    )
    if non_empty_count < len(uris):
        uri_seq = getattr(
            spark._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(uris)
        uri_df = DataFrame(
            spark._jsparkSession.createDataset(
                uri_seq, _get_string_encoder(spark)
            ).toDF(),
            spark,
        )
        all_files = uri_df.select(
            relative_path(base, regexp_replace("value", ":///", ":/")), lit(0)
        )
        listing = (
            listing.union(all_files)
            .groupBy("file_path")
            .agg(F.max("size").alias("size"))
        )
    return listing.where(~has_ignored_name()), len(uris)


def materialize_listing(listing: DataFrame) -> tuple[DataFrame, int]:
    """Materialize the listing and return it with its row count."""
    materialized, metrics = materialize_with_metrics(listing, files=count("*"))
    return materialized, metrics["files"]


def find_ignored_paths(root: Location) -> tuple[list[DirectoryEntry], list[str]]:
    """Find the files and folders at or under ``root`` that Spark ignores because of their names.

    Spark does scan an ignored folder if it is passed explicitly as a root.
    """
    root_entry, files, folders = root.entry(), [], []
    for entry in root.entries_below("[_.]*") if root_entry.is_folder else [root_entry]:
        if re.search(_BOOKKEEPING, root.relative(entry.path)):
            continue
        if entry.is_folder and re.search(_PASSED_OVER_FOLDER, entry.name):
            folders.append(entry.path)
        elif not entry.is_folder and re.search(_PASSED_OVER_FILE, entry.name):
            files.append(entry)
    return files, folders


def has_ignored_name() -> Column:
    """Check whether Spark ignores ``file_path`` even when it is passed explicitly."""
    return col("file_path").rlike(_PASSED_OVER_FILE)


def build_listing(base: Location, files: Sequence[DirectoryEntry]) -> DataFrame:
    """Build a listing from directory entries."""
    paths = pa.array([base.relative(file.path) for file in files], pa.string())
    sizes = pa.array([file.size for file in files], pa.int64())
    return base.spark.createDataFrame(pa.table({"file_path": paths, "size": sizes}))


def full_paths(base: Location, listing: DataFrame):
    """Collect the glob-escaped full paths as a Java array, so a reader can use them within the JVM."""
    path = concat(lit(base.prefix), "file_path")
    return to_java_string_dataset(
        listing.select(regexp_replace(path, GLOB_CHARACTERS, r"\\$0"))
    ).collect()


def to_java_string_dataset(df: DataFrame):
    """Convert a DataFrame with a single string column to a Java ``Dataset<String>``."""
    return getattr(df._jdf, "as")(_get_string_encoder(df.sparkSession))


def relative_path(base: Location, uri: Column | None = None) -> Column:
    """Convert a URI to a percent-decoded path relative to ``base``. Defaults to the file being scanned."""
    # This runs for every line, and slicing bytes is much faster than slicing characters.
    path_bytes = percent_decode(
        col("_metadata.file_path") if uri is None else uri
    ).cast("binary")
    return substr(path_bytes, lit(len(base.prefix.encode()) + 1)).cast("string")


def limit_listing_parallelism(spark: SparkSession):
    """Return a context manager that limits file listing to one task per core instead of one per path."""
    num_cores = spark.sparkContext.defaultParallelism
    return session_settings(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": num_cores}
    )


def _get_string_encoder(spark: SparkSession):
    return getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
