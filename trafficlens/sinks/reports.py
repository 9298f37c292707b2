"""Stage and publish report folders so that readers never see a partial write."""

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from trafficlens.execution import partitioned_writer, scratch_scope
from trafficlens.filesystem import Location
from trafficlens.functions.text import column_named

STAGING_DIR = "_staging"
BACKUP_DIR = "_replaced"

MAX_CONCURRENT_RENAMES = 16

# Maps request column names to report file headers.
REPORT_HEADERS = {
    "ip": "IP",
    "datetime": "Datetime",
    "method": "Method",
    "url": "URL",
    "protocol": "Protocol",
    "status": "Status",
    "bytes": "Bytes",
    "response_time_ms": "ResponseTime(ms)",
    "asn": "ASN",
    "org": "Org",
}

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def with_report_headers(df: DataFrame) -> DataFrame:
    """Rename columns to their report file headers."""
    return df.withColumnsRenamed(REPORT_HEADERS)


def restore_column_names(df: DataFrame) -> DataFrame:
    """Restore internal column names, reversing :func:`with_report_headers`."""
    return df.withColumnsRenamed(
        {header: name for name, header in REPORT_HEADERS.items()}
    )


def write_parquet(location: Location, df: DataFrame, *partition_by: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame backed by the written files."""
    df.write.partitionBy(*partition_by).parquet(location.path)
    return location.read_parquet(df.schema)


class StagedOutput:
    """The results of one run, held in a staging folder until they are published."""

    def __init__(self, folder: Location, output: Location):
        self.folder = folder
        self.output = output
        self._archive = output / BACKUP_DIR / folder.path.rpartition("/")[2]

    def write_parquet(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Stage a Parquet table and read it back. The DataFrame is valid until the table is published."""
        return write_parquet(self.folder / name, df, *partition_by)

    def write_csv(self, name: str, df: DataFrame, *partition_by: str) -> None:
        """Write CSV part files with headers, preserving whitespace and sort order across parts."""
        string_df = df.select(
            *(column_named(c).cast("string").alias(c) for c in df.columns)
        )
        string_df.write.partitionBy(*partition_by).options(**_CSV_OPTIONS).csv(
            (self.folder / name).path
        )

    def write_lines(self, name: str, df: DataFrame) -> None:
        """Write a DataFrame with a single string column as text, one value per line."""
        df.write.text((self.folder / name).path)

    def publish(self, name: str, target: str | None = None) -> Location:
        """Move a staged result into the output folder, replacing any existing result of that name.

        The previous result is backed up under ``_replaced`` for the operator to restore or expire.
        It is restored automatically if the move fails.
        """
        target = target or name
        destination = self.output / target
        backup = self._archive / target
        try:
            if destination.exists():
                destination.move_to(backup)
            (self.folder / name).move_to(destination)
        finally:
            if not destination.exists() and backup.exists():
                backup.move_to(destination)
        return destination

    def publish_parts(self, name: str, target: str) -> Location:
        """Publish each subfolder of a staged result, leaving the target's other subfolders unchanged."""
        if not (self.output / target).exists():
            return self.publish(name, target)
        subdirs = [subdir.name for subdir in (self.folder / name).folders()]
        with ThreadPoolExecutor(MAX_CONCURRENT_RENAMES) as pool:
            list(
                pool.map(
                    lambda subdir: self.publish(
                        f"{name}/{subdir}", f"{target}/{subdir}"
                    ),
                    subdirs,
                )
            )
        return self.output / target


@contextmanager
def draft(spark: SparkSession, output_folder: str) -> Iterator[StagedOutput]:
    """Open a staging area for the output folder. Unpublished results are discarded on exit."""
    output = Location(spark, output_folder)
    run_timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ")
    with scratch_scope(output / STAGING_DIR, run_timestamp) as staging_dir:
        yield StagedOutput(staging_dir, output)


def get_output_locations(
    spark: SparkSession, output_folder: str, *names: str
) -> list[Location]:
    """Return all locations a job writes to for the named results, to exclude from input discovery."""
    return [
        Location(spark, output_folder) / name
        for name in (*names, STAGING_DIR, BACKUP_DIR)
    ]


def publish_table(
    df: DataFrame, output_folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Publish a Parquet table to the output folder and return a DataFrame backed by its files."""
    with draft(df.sparkSession, output_folder) as staged:
        with partitioned_writer(df, *partition_by) as writer:
            writer.parquet((staged.folder / name).path)
        published_df = staged.publish(name).read_parquet(df.schema)
    return published_df.select(*map(column_named, df.columns))
