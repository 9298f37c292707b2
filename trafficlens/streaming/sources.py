"""Streaming sources that watch folders for new files.

Files must arrive atomically, for example by being moved in. Dot-prefixed files are treated as still
being written; all other files are processed. ``options`` are passed to Spark's file source, where
``maxBytesPerTrigger`` limits the batch size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType

from trafficlens.execution import scratch_scope
from trafficlens.filesystem import Location, escape_glob
from trafficlens.functions.filenames import is_hidden
from trafficlens.sources import listing as listings
from trafficlens.sources import opener
from trafficlens.sources.files import FileSet
from trafficlens.sources.logs import read_logs
from trafficlens.sources.tables import SCHEMAS

# By default Spark ignores files a week older than the newest one, but late files must be processed.
_DEFAULT_READ_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Each task adds driver overhead and by default reads at most 32 files, however small. Block locations
# would also be sent to the driver with every listing, although most listings only need file names.
_MANY_FILES_SETTINGS = {
    "spark.sql.files.openCostInBytes": 256 * 1024,
    "spark.sql.sources.ignoreDataLocality": True,
}

# Keep partitions small: a task's aggregation state is many times the size of its compressed input.
_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 16 * 1024 * 1024,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 16 * 1024 * 1024,
}


class IgnoredFileTracker:
    """Tracks files that Spark's file source ignores, such as ``_*``, so a job can still process them.

    Each :meth:`refresh` records new files in a table under the job's folder. The job streams that table
    alongside the watched folder, so Spark's checkpoint ensures they are processed exactly once.
    """

    def __init__(self, job_dir: Location):
        self.job = job_dir
        self._searches: list[tuple[Location, Callable[[], DataFrame | None]]] = []

    def stream(
        self, schema: str, discover_files: Callable[[], DataFrame | None]
    ) -> DataFrame:
        """Register ``discover_files`` and return a stream that emits each discovered row once."""
        table = self.job / f"relay/{len(self._searches)}"
        table.make_folder()
        self._searches.append((table, discover_files))
        return _open_file_stream(table, "parquet", schema=schema)

    def refresh(self) -> None:
        with scratch_scope(self.job / "_staging", "relay"):
            for table, discover_files in self._searches:
                if (discovered := discover_files()) is not None:
                    new_files = discovered.join(
                        table.read_parquet(discovered.schema),
                        discovered.columns,
                        "left_anti",
                    )
                    # Write the first file even if empty, so the job gets a batch to initialize its tables.
                    if not table.size() or not new_files.isEmpty():
                        new_files.write.mode("append").parquet(table.path)


@dataclass(frozen=True)
class StreamSource:
    """A streaming input: ``watch`` opens the stream, and ``read`` converts each micro-batch into rows.

    While the job runs, ``settings`` provide defaults for config keys not set on the session.
    """

    spark: SparkSession
    watch: Callable[[IgnoredFileTracker], DataFrame]
    read: Callable[[DataFrame], DataFrame] | None = None
    settings: Mapping[str, object] = field(default_factory=dict)

    def transform(self, func: Callable[..., DataFrame], *args) -> StreamSource:
        """Apply a row-wise transformation, such as ``parse_requests``."""
        if self.read:
            return replace(self, read=lambda batch: func(self.read(batch), *args))
        return replace(self, watch=lambda tracker: func(self.watch(tracker), *args))

    def select(self, *columns: str) -> StreamSource:
        return self.transform(lambda df: df.select(*columns))


def stream_table(
    spark: SparkSession, folder: str, schema: str, **options
) -> StreamSource:
    """Stream rows from the Parquet files under ``folder``."""
    base_dir = Location(spark, folder)

    def open_stream(tracker: IgnoredFileTracker) -> DataFrame:
        def discover_file_splits() -> DataFrame | None:
            files = _list_ignored_files(base_dir, tracker.job, empty_too=False)
            return None if files is None else opener.split_into_byte_ranges(files)

        byte_ranges = tracker.stream(
            "file_path string, split_start bigint, split_end bigint",
            discover_file_splits,
        )
        ignored_file_rows = opener.read_row_groups(
            base_dir, byte_ranges, StructType.fromDDL(schema)
        ).drop("file_path")
        return _open_file_stream(base_dir, "parquet", schema=schema, **options).union(
            ignored_file_rows
        )

    return StreamSource(spark, open_stream, settings=_SMALL_TASK_SETTINGS)


def stream_log_lines(spark: SparkSession, folder: str, **options) -> StreamSource:
    """Stream ``line_id``, ``log_file`` and ``line_text`` from the Parquet files under ``folder``."""
    return stream_table(spark, folder, SCHEMAS["access_log"], **options)


def stream_log_files(spark: SparkSession, folder: str, **options) -> StreamSource:
    """Stream raw text logs under ``folder`` with the ``stream_log_lines`` schema and a null ``line_id``."""

    def read_log_lines(files: FileSet) -> DataFrame:
        return read_logs(files).select(lit(None).cast("long").alias("line_id"), "*")

    return stream_files(spark, folder, read_log_lines, **options)


def stream_files(
    spark: SparkSession,
    folder: str,
    read: Callable[[FileSet], DataFrame],
    empty_too: bool = False,
    **options,
) -> StreamSource:
    """Stream new files under ``folder``, loading each batch with ``read``.

    Only the file listing is streamed, so file contents are read exactly as in a batch job.
    """
    base_dir = Location(spark, folder)

    def open_stream(tracker: IgnoredFileTracker) -> DataFrame:
        file_stream = _open_file_stream(
            base_dir, "binaryFile", schema=_BINARY_FILE_SCHEMA, **options
        )
        listing = file_stream.select(listings.relative_path(base_dir), "length").toDF(
            "file_path", "size"
        )
        ignored_files = tracker.stream(
            listing.schema.toDDL(),
            lambda: _list_ignored_files(base_dir, tracker.job, empty_too),
        )
        return _exclude_job_files(
            listing.where("size > 0"), base_dir, tracker.job
        ).union(ignored_files)

    return StreamSource(
        spark,
        open_stream,
        lambda listing: read(FileSet.listed(base_dir, listing)),
        _MANY_FILES_SETTINGS,
    )


def _list_ignored_files(
    base_dir: Location, job_dir: Location, empty_too: bool
) -> DataFrame | None:
    """List non-hidden files that Spark's file source ignores, or return None if there are no candidates."""
    files, folders = listings.find_ignored_paths(base_dir)
    listing = listings.build_listing(base_dir, files) if files else None
    for roots, predicate in (
        (folders, "true"),
        ([base_dir.path] * empty_too, "size = 0"),
    ):
        if roots := [root for root in roots if not root.startswith(job_dir.prefix)]:
            matched_files = listings.list_indexed_files(
                base_dir, listings.FileSearch(roots)
            )[0].where(predicate)
            listing = (
                matched_files
                if listing is None
                else listing.union(matched_files).distinct()
            )
    return (
        None
        if listing is None
        else _exclude_job_files(
            listing.where(~is_hidden(col("file_path"))), base_dir, job_dir
        )
    )


def _exclude_job_files(
    listing: DataFrame, base_dir: Location, job_dir: Location
) -> DataFrame:
    return listing.where(
        ~concat(lit(base_dir.prefix), "file_path").startswith(job_dir.prefix)
    )


def _open_file_stream(folder: Location, file_format: str, **options) -> DataFrame:
    return folder.spark.readStream.load(
        escape_glob(folder.path), file_format, **_DEFAULT_READ_OPTIONS | options
    )
