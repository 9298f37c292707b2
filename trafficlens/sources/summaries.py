"""Read CSV files and daily summaries into the record format of ``operators.csv_records``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat_ws, count, split, when

from trafficlens.execution import prepare_lookup_table
from trafficlens.functions.text import drop_invalid_bytes
from trafficlens.operators.csv_records import records_from_lines, split_records
from trafficlens.operators.summary_files import KNOWN_COLUMNS
from trafficlens.sources.files import SMALL_FILE_BYTES, FileSet


def read_csv_records(
    files: FileSet, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Read each CSV data record together with its file's header. Headers may differ between files.

    Small files are read as a single row and larger files in splits; both produce the same records.
    """
    is_large = col("size") > small_file_bytes
    texts = files.where(~is_large).raw_texts()
    records = split_records(
        texts.withColumn("file_text", drop_invalid_bytes(col("file_text")))
    )
    if not files.has_larger_than(small_file_bytes):
        return records
    large_files = files.where(is_large)
    return records.unionByName(
        records_from_lines(large_files.lines("\n"), large_files.listing)
    )


def read_summary_records(
    files: FileSet, small_file_bytes: int = SMALL_FILE_BYTES
) -> DataFrame:
    """Read summary records with their headers. Files are parsed as CSV unless they end in ``.parquet``."""
    is_parquet = col("file_path").endswith(".parquet")
    records = read_csv_records(files.where(~is_parquet), small_file_bytes)
    parquet_files = files.where(is_parquet)
    return (
        records
        if parquet_files.is_empty()
        else records.unionByName(_read_parquet_records(parquet_files))
    )


def _read_parquet_records(files: FileSet) -> DataFrame:
    """Read Parquet rows as records, inferring each file's header from its columns with any non-null value."""
    df = files.parquet_rows()
    column_names = [name for name in KNOWN_COLUMNS if name in df.columns]
    header_fields = (when(count(name) > 0, name).otherwise("") for name in column_names)
    headers = df.groupBy("file_path").agg(
        concat_ws(",", *header_fields).alias("_header")
    )
    return df.join(prepare_lookup_table(headers), "file_path").select(
        "file_path",
        split("_header", ",").alias("header"),
        array(*(col(name).cast("string") for name in column_names)).alias("cells"),
    )
