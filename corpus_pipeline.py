"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns, regardless of their names. Nulls in columns other than
``text`` pass through, and empty input produces empty output.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from trafficlens.execution import materialize
from trafficlens.llm import jaccard_join, language, personal_data, queries
from trafficlens.llm.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or match none of the languages in ``lang``."""
    model = language.fit_languages(docs)
    return _filter_documents(
        docs, lambda df: language.identify_languages(df, model), ~col("rejected")
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, too short, repetitive, or unlike the high-quality examples in ``labels``."""
    labels = read_table(spark, sf_dir, "labels")
    return _filter_documents(
        docs, lambda df: queries.score_quality_from_labels(df, labels), col("kept")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop duplicate rows and exact or near-duplicate texts, keeping the lowest ``doc_id`` per group."""
    return jaccard_join.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped."""
    return personal_data.redact_personal_data(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all document pieces into 2,048-token sequences. Null text is treated as empty."""
    return queries.pack_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _filter_documents(
    docs: DataFrame, score_fn: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Return the rows whose scores meet ``condition``, unchanged. A struct prevents column name collisions."""
    wrapped_df = docs.select("doc_id", "text", struct("*").alias("original"))
    return score_fn(wrapped_df).where(condition).select("original.*")
