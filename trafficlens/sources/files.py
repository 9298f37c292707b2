"""File discovery and readers that tag each row with its relative file path.

Identical content produces identical rows, regardless of file size or which other files are read.
A file is decompressed only if its extension and magic bytes both indicate compression. Text is
decoded as UTF-8, dropping a leading byte-order mark and any invalid bytes.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count_if, explode, lit, when

from trafficlens.execution import observe_metrics
from trafficlens.filesystem import Location
from trafficlens.functions.text import (
    drop_byte_order_mark,
    drop_invalid_bytes,
    split_lines,
)
from trafficlens.sources import listing as listings
from trafficlens.sources import opener
from trafficlens.sources.listing import FileSearch, relative_path

# A file up to this size is not worth splitting, and its text fits in one row.
SMALL_FILE_BYTES = 8 * 1024 * 1024

_GLOB_PARTS = {"**/": "(?:.*/)?", "*": "[^/]*", "?": "[^/]"}


@dataclass(frozen=True)
class FileSet:
    """Files under ``base``, listed with their ``file_path``, ``size`` and ``needs_opener`` flag.

    As long as the set contains all ``indexed`` files from its ``search``, Spark reads the folders
    instead of individual paths. The last three fields are statistics collected when the listing is
    materialized. They remain valid bounds for any subset, so checks for file types or sizes that
    cannot be present can be skipped.
    """

    base: Location
    listing: DataFrame
    search: FileSearch | None = None
    indexed: int = 0
    may_need_opener: bool = True
    min_size: int = 0
    max_size: float = math.inf

    @classmethod
    def listed(cls, base: Location, listing: DataFrame) -> FileSet:
        """Build a file set from a listing, checking the magic bytes of files with a codec extension."""
        has_unsupported_name = listings.has_ignored_name() | col("file_path").rlike(
            r":[^/]*\z"
        )
        has_codec_extension = opener.has_codec_extension()
        listing, observation = observe_metrics(
            listing.withColumn("needs_opener", has_unsupported_name),
            packed=count_if(has_codec_extension),
            refused=count_if("needs_opener"),
            min_size=F.min("size"),
            max_size=F.max("size"),
        )
        listing, _ = listings.materialize_listing(listing)
        metrics = observation.get
        if metrics["packed"]:
            checked = opener.with_codec_mismatch_flag(
                base, listing.where(has_codec_extension)
            )
            checked = checked.select(
                "file_path", "size", has_unsupported_name | col("misnamed")
            )
            listing, _ = listings.materialize_listing(
                listing.where(~has_codec_extension).union(checked)
            )
        return cls(
            base,
            listing,
            may_need_opener=bool(metrics["refused"] or metrics["packed"]),
            min_size=metrics["min_size"] or 0,
            max_size=metrics["max_size"] or 0,
        )

    def is_empty(self) -> bool:
        return self.listing.isEmpty()

    def has_larger_than(self, size: int) -> bool:
        """Return True if any file is larger than ``size`` bytes."""
        return self.max_size > size and not self.where(col("size") > size).is_empty()

    def where(self, condition: Column) -> FileSet:
        """Filter the files by a condition on ``file_path`` and ``size``."""
        return replace(self, listing=self.listing.where(condition))

    def without(self, known_files: DataFrame, join_key: Column) -> FileSet:
        """Exclude files whose ``join_key`` matches a ``file_path`` in ``known_files``."""
        known_paths = known_files.select(col("file_path").alias("known"))
        listing, _ = listings.materialize_listing(
            self.listing.join(known_paths, join_key == col("known"), "left_anti")
        )
        return replace(self, listing=listing)

    def outside(self, *folders: Location) -> FileSet:
        """Exclude files under any of the given folders."""
        files = self
        path = concat(lit(self.base.prefix), "file_path")
        for folder in folders:
            files = files.where(~path.startswith(folder.prefix))
        return files

    def lines(self, separator: str | None = None) -> DataFrame:
        """Read lines as ``file_path``, ``split_start`` and ``line_text``, splitting large files across tasks.

        Without a ``separator``, LF, CRLF and a lone CR are all line terminators. Line order is
        preserved within each split.
        """
        reader = self.base.spark.read.format("text")
        value = col("value")
        lines = self._scan(reader.option("lineSep", separator) if separator else reader)
        if self._needs_opener():
            blocks = opener.read_blocks(
                self.base, opener.split_into_byte_ranges(self._opened)
            )
            text = when(col("split_start") == 0, drop_byte_order_mark(value)).otherwise(
                value
            )
            lines = lines.unionByName(
                blocks.withColumn("value", explode(split_lines(text, separator)))
            )
        return lines.select(
            "file_path", "split_start", drop_invalid_bytes(value).alias("line_text")
        )

    def raw_texts(self) -> DataFrame:
        """Read each file, including empty ones, as one row of ``file_path`` and raw ``file_text``."""
        texts = self._scan(
            self.base.spark.read.format("text").option("wholetext", True)
        )
        if self._needs_opener():
            bounds = {"split_start": lit(0), "split_end": col("size")}
            ranges = self._opened.where("size > 0").withColumns(bounds)
            texts = texts.unionByName(opener.read_blocks(self.base, ranges, whole=True))
        texts = texts.select("file_path", col("value").alias("file_text"))
        empty_files = self.listing.where("size = 0").select("file_path", lit(""))
        return texts if self.min_size else texts.union(empty_files)

    def parquet_rows(self) -> DataFrame:
        """Read Parquet files with a merged schema plus ``file_path``. Requires at least one file."""
        dfs = []
        if not self.where(~col("needs_opener")).is_empty():
            reader = self.base.spark.read.format("parquet").option("mergeSchema", True)
            dfs.append(self._scan(reader).drop("split_start"))
        if self._needs_opener():
            schema = opener.infer_parquet_schema(self.base, self._opened)
            dfs.append(
                opener.read_row_groups(
                    self.base, opener.split_into_byte_ranges(self._opened), schema
                )
            )
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)

    @property
    def _opened(self) -> DataFrame:
        return self.listing.where("needs_opener")

    def _needs_opener(self) -> bool:
        return self.may_need_opener and not self._opened.isEmpty()

    def _scan(self, reader: DataFrameReader) -> DataFrame:
        spark = self.base.spark
        readable_files = self.listing.where("NOT needs_opener")
        with listings.limit_listing_parallelism(spark):
            if self.search and readable_files.count() == self.indexed:
                df = self.search.load(reader)
            else:
                paths = listings.full_paths(self.base, readable_files)
                df = DataFrame(
                    reader.option("recursiveFileLookup", True)._jreader.load(paths),
                    spark,
                )
        split_start = col("_metadata.file_block_start")
        return df.withColumns(
            {"file_path": relative_path(self.base), "split_start": split_start}
        )


def find_files(
    spark: SparkSession,
    sources: str | Sequence[str],
    pattern: str = "*",
    recursive: bool = True,
) -> FileSet:
    """List the distinct files in one or more sources, raising if a source matches nothing.

    A source is a file, a folder or a glob, in which ``/**/`` may precede the file name. Folders are
    searched for names that match ``pattern``. Paths are relative to the sources' deepest common
    folder before any wildcard.
    """
    sources = [sources] if isinstance(sources, (str, os.PathLike)) else sources
    file_regex = _glob_to_regex(f"/**/{pattern}" if recursive else f"/{pattern}")
    source_roots, path_regexes = set(), []
    for location in (Location(spark, source) for source in sources):
        if entry := location.entry():
            source_roots.add(location.prefix if entry.is_folder else location.path)
            path_regexes.append(
                re.escape(location.path.rstrip("/")) + file_regex * entry.is_folder
            )
        elif Location(spark, location.path.partition("/**/")[0]).has_matches():
            source_roots.add(re.match(r"[^*?\[{]*/", location.path)[0])
            path_regexes.append(f"{_glob_to_regex(location.path)}(?:{file_regex})?")
        else:
            raise FileNotFoundError(f"nothing matches {location}")
    base = Location(
        spark, os.path.commonprefix(list(source_roots)).rpartition("/")[0] + "/"
    )

    ignored_files, roots = set(), set(source_roots)
    for source_root in source_roots:
        files, folders = listings.find_ignored_paths(Location(spark, source_root))
        ignored_files.update(files)
        roots.update(folders)
    only_folders = all(regex.endswith(file_regex) for regex in path_regexes)
    search = FileSearch(
        sorted(roots - {file.path for file in ignored_files}),
        pattern if only_folders else "*",
    )
    listing, indexed_count = listings.list_indexed_files(base, search)
    if ignored_files:
        listing = listing.union(listings.build_listing(base, sorted(ignored_files)))
    matches_source = concat(lit(base.prefix), "file_path").rlike(
        rf"(?s)\A(?:{'|'.join(path_regexes)})\z"
    )
    return replace(
        FileSet.listed(base, listing.where(matches_source)),
        search=search,
        indexed=indexed_count,
    )


def _glob_to_regex(glob: str) -> str:
    """Convert a path glob to a regular expression."""

    def translate_token(token: re.Match) -> str:
        if token["choices"] is not None:
            return f"(?:{'|'.join(map(_glob_to_regex, token['choices'].split(',')))})"
        if token["set"]:
            return f"[{re.sub('^!', '^', token['set'])}]"
        return _GLOB_PARTS.get(token[0]) or re.escape(token[0][-1])

    return re.sub(
        r"(?s)\*\*/|\{(?P<choices>[^{}]*)\}|\[(?P<set>[^\]]+)\]|\\?.",
        translate_token,
        glob,
    )
