"""Helpers for the corpus tables in a data directory, each stored as ``<name>.parquet``.

* ``documents``: ``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``.
* ``labels``: ``doc_id``, plus 0/1 ``quality`` and ``toxic`` labels, for a subset of the documents.
* ``pages``: ``page_id``, ``url``, ``html``.
* ``embeddings``: ``vec_id``, ``embedding``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, lit

from trafficlens.execution import prepare_lookup_table
from trafficlens.filesystem import Location

SMALL_FILE_BYTES = 64 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning a single small file that would otherwise use only one core."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    entry = Location(spark, path).entry()
    if entry is None or entry.is_folder or entry.size > SMALL_FILE_BYTES:
        return df
    return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])


def with_label(
    docs: DataFrame, labels: DataFrame, label_col: str, condition: Column
) -> DataFrame:
    """Add the boolean ``label_col``, true if any of the document's ``labels`` rows meets ``condition``."""
    matched_df = (
        labels.where(condition)
        .select("doc_id")
        .distinct()
        .withColumn(label_col, lit(True))
    )
    joined_df = docs.drop(label_col).join(
        prepare_lookup_table(matched_df), "doc_id", "left"
    )
    return joined_df.withColumn(label_col, isnotnull(label_col))
