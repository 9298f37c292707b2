"""Executor-side fallback readers for files that Spark cannot read because of their names.

This covers names that start with an underscore or a dot or contain a colon, and uncompressed files
with a codec extension. Tasks only fetch byte ranges; Spark handles decoding and line splitting.
"""

import io
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from trafficlens.filesystem import Location
from trafficlens.session import ship_library

RANGE_BYTES = 8 * 1024 * 1024

# Magic bytes for each extension that Spark uses to select a compression codec.
SIGNATURES = {
    "gz": (b"\x1f\x8b",),
    "gzip": (b"\x1f\x8b",),
    "bz2": (b"BZh",),
    "zst": (b"\x28\xb5\x2f\xfd",),
    "zstd": (b"\x28\xb5\x2f\xfd",),
    "deflate": (b"\x78\x01", b"\x78\x5e", b"\x78\x9c", b"\x78\xda"),
    "lz4": (b"\x00", b"\x04\x22\x4d\x18"),
    "snappy": (b"\x00", b"\xff\x06\x00\x00"),
}
_ARROW_CODECS = {
    "gz": "gzip",
    "gzip": "gzip",
    "bz2": "bz2",
    "zst": "zstd",
    "zstd": "zstd",
}


def has_codec_extension() -> Column:
    """Check whether Spark would decompress ``file_path`` based on its extension."""
    return col("file_path").rlike(rf"(?i)\.(?:{'|'.join(SIGNATURES)})\z")


def with_codec_mismatch_flag(base: Location, listing: DataFrame) -> DataFrame:
    """For files with a codec extension, add a ``misnamed`` flag that is true if the magic bytes do not match."""

    def check_magic_bytes(file: pa.NativeFile, row: dict) -> Iterator[dict]:
        yield {
            "size": [row["size"]],
            "misnamed": [_detect_codec(file, row["file_path"]) is None],
        }

    num_cores = base.spark.sparkContext.defaultParallelism
    return _map_files(
        base,
        listing.repartition(num_cores, "file_path"),
        check_magic_bytes,
        "size bigint, misnamed boolean",
    )


def split_into_byte_ranges(listing: DataFrame) -> DataFrame:
    """Split files into byte ranges (``split_start``, ``split_end``) and repartition them across tasks."""
    start_offsets = sequence(lit(0), col("size") - 1, lit(RANGE_BYTES))
    ranges = listing.where("size > 0").select(
        "file_path", explode(start_offsets).alias("split_start")
    )
    num_cores = listing.sparkSession.sparkContext.defaultParallelism
    repartitioned = ranges.repartition(num_cores, "file_path", "split_start")
    return repartitioned.withColumn("split_end", col("split_start") + RANGE_BYTES)


def read_blocks(base: Location, ranges: DataFrame, whole: bool = False) -> DataFrame:
    """Read the lines that start in each byte range into a raw ``value`` column.

    Compressed files are not splittable, so the first range reads the entire file, either in
    line-aligned blocks or, if ``whole`` is set, as a single block.
    """

    def read_range(file: pa.NativeFile, row: dict) -> Iterator[dict]:
        codec = _detect_codec(file, row["file_path"])
        if codec is None:
            start, end = (
                _find_line_start(file, row[bound])
                for bound in ("split_start", "split_end")
            )
            yield {
                "split_start": [row["split_start"]],
                "value": [file.read_at(end - start, start)],
            }
        elif codec not in _ARROW_CODECS:
            raise ValueError(
                f"rename {row['file_path']}: Spark reads its codec, but not under this name"
            )
        elif row["split_start"] == 0:
            file.seek(0)
            decompressed = io.BufferedReader(
                pa.CompressedInputStream(file, _ARROW_CODECS[codec])
            )
            while block := decompressed.read(-1 if whole else RANGE_BYTES):
                yield {"split_start": [0], "value": [block + decompressed.readline()]}

    blocks = _map_files(base, ranges, read_range, "split_start bigint, value binary")
    return blocks.withColumn("value", col("value").cast("string"))


def read_row_groups(base: Location, ranges: DataFrame, schema: StructType) -> DataFrame:
    """Read the Parquet row groups that start in each byte range, filling missing columns with nulls."""
    arrow_schema = to_arrow_schema(schema)

    def read_range(file: pa.NativeFile, row: dict) -> Iterator[dict]:
        parquet_file = pyarrow.parquet.ParquetFile(file)
        for group_index in range(parquet_file.num_row_groups):
            start = (
                parquet_file.metadata.row_group(group_index).column(0).data_page_offset
            )
            if row["split_start"] <= start < row["split_end"]:
                for batch in parquet_file.iter_batches(row_groups=[group_index]):
                    columns, nulls = dict(
                        zip(batch.column_names, batch.columns)
                    ), pa.nulls(len(batch))
                    yield {
                        field.name: columns.get(field.name, nulls).cast(field.type)
                        for field in arrow_schema
                    }

    return _map_files(base, ranges, read_range, schema.toDDL())


def infer_parquet_schema(base: Location, listing: DataFrame) -> StructType:
    """Return the merged schema of the listed Parquet files."""

    def read_schema(file: pa.NativeFile, row: dict) -> Iterator[dict]:
        yield {
            "schema": [
                pyarrow.parquet.read_schema(file)
                .remove_metadata()
                .serialize()
                .to_pybytes()
            ]
        }

    schema_rows = (
        _map_files(base, listing, read_schema, "schema binary")
        .select("schema")
        .distinct()
        .collect()
    )
    schemas = [pa.ipc.read_schema(pa.py_buffer(row["schema"])) for row in schema_rows]
    return from_arrow_schema(
        pa.unify_schemas([pa.schema([]), *schemas]), prefer_timestamp_ntz=True
    )


def _map_files(
    base: Location,
    rows: DataFrame,
    read: Callable[[pa.NativeFile, dict], Iterator[dict]],
    schema: str,
) -> DataFrame:
    """Open each row's file, apply ``read`` and return the resulting columns with ``file_path``."""
    ship_library(base.spark)
    uri = base.arrow_uri

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, folder = pyarrow.fs.FileSystem.from_uri(uri)
        for row in (row for batch in batches for row in batch.to_pylist()):
            with filesystem.open_input_file(f"{folder}/{row['file_path']}") as file:
                for output_batch in map(pa.record_batch, read(file, row)):
                    yield output_batch.add_column(
                        0, "file_path", pa.repeat(row["file_path"], len(output_batch))
                    )

    return rows.mapInArrow(process_partition, f"file_path string, {schema}")


def _detect_codec(file: pa.NativeFile, path: str) -> str | None:
    """Return the file's codec extension if its magic bytes match, otherwise None."""
    extension = path.rpartition(".")[2].lower()
    return (
        extension
        if file.read_at(4, 0).startswith(SIGNATURES.get(extension, ()))
        else None
    )


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first position at or after ``offset`` that follows an LF or is the file's start or end."""
    while 0 < offset < file.size():
        chunk = file.read_at(1 << 16, offset - 1)
        if b"\n" in chunk:
            return offset + chunk.index(b"\n")
        offset += len(chunk)
    return min(offset, file.size())
