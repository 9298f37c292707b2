"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets are deduplicated to a single representative.
2. An LSH forest over the representatives finds the subtrees that contain candidate pairs.
3. Candidate pairs are verified by exact similarity, and the resulting links are counted.
4. The similarity classes are the connected components of the link graph.
"""

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, isnotnull, lit, when

from trafficlens.execution import (
    prepare_lookup_table,
    materialize,
    materialize_with_metrics,
    unique_column_name,
)
from trafficlens.functions.text import column_named
from trafficlens.llm.batches import bounded_slices, prepare_workers, sanitize_utf8
from trafficlens.llm.lsh_forest import find_candidate_subtrees
from trafficlens.llm.shingles import (
    minhash_signature,
    permutation_multipliers,
    shingle_sets,
)
from trafficlens.llm.verification import SimilarityJoinConfig, verify_candidates
from trafficlens.operators.graph import connected_components


def compute_similarity_classes(
    docs: DataFrame,
    config: SimilarityJoinConfig = SimilarityJoinConfig(),
    *,
    key: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Return the integer ``key``, ``class_id`` and ``n_links`` for each input row.

    ``n_links`` counts the other rows at or above the similarity threshold, including exact
    duplicates. A class is a connected component, identified by its minimum key. Shingles cover the
    whole text and are compared by 64-bit hashes of their lowercased words; a text shorter than the
    shingle width forms a single shingle.

    A row with a null key, a null text or no words has no links, and its ``class_id`` is its key.
    Repeated rows count as exact duplicates. Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    texts = docs.select(
        column_named(key).cast("long").alias("id"), sanitize_utf8(text).alias("text")
    )
    sketches = materialize(_compute_sketches(texts, config))
    representatives, metrics = materialize_with_metrics(
        _deduplicate_sketches(sketches), sets=count("*")
    )

    signatures = representatives.select("id", "size", "copies", "signature")
    subtrees = find_candidate_subtrees(
        signatures, metrics["sets"], config.forest, config.threshold
    )
    verified_links = materialize(verify_candidates(texts, subtrees, config))

    edges = verified_links.select(col("id").alias("a"), col("root").alias("b"))
    components = materialize(connected_components(edges).toDF("id", "component"))
    class_ids = components.groupBy("component").agg(F.min("id").alias("class_id"))
    link_counts = verified_links.groupBy("id").agg(F.sum("links").alias("links"))
    class_assignments = components.join(
        prepare_lookup_table(class_ids), "component"
    ).join(link_counts, "id")
    classes_by_digest = representatives.join(class_assignments, "id", "left").select(
        "digest",
        coalesce("class_id", "id").alias("class_id"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
    return sketches.join(
        prepare_lookup_table(classes_by_digest.where("n_links > 0")), "digest", "left"
    ).select(
        col("id").alias(key),
        coalesce("class_id", "id").alias("class_id"),
        coalesce("n_links", lit(0)).alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SimilarityJoinConfig = SimilarityJoinConfig(),
    *,
    key: str = "doc_id",
    text: str = "text"
) -> DataFrame:
    """Keep a single row with the minimum key from each similarity class, preserving all columns.

    Rows with a null key are kept. See :func:`compute_similarity_classes` for other edge cases.
    """
    texts = docs.select(column_named(key).alias("id"), column_named(text).alias("text"))
    classes = compute_similarity_classes(texts, config, key="id").where(isnotnull("id"))
    duplicate_ids = materialize(
        classes.groupBy("id")
        .agg(
            count("*").alias("rows"),
            bool_or(col("id") == col("class_id")).alias("leads"),
        )
        .where((col("rows") > 1) | ~col("leads"))
    )
    join_key = unique_column_name(docs, "listed")

    def filter_by_ids(ids: DataFrame, how: str) -> DataFrame:
        lookup_table = prepare_lookup_table(ids.select(col("id").alias(join_key)))
        return docs.join(lookup_table, column_named(key) == col(join_key), how)

    unique_docs = filter_by_ids(duplicate_ids, "anti")
    repeated_canonical_ids = duplicate_ids.where("leads")
    if repeated_canonical_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(repeated_canonical_ids, "semi").dropDuplicates([key])
    )


def _compute_sketches(texts: DataFrame, config: SimilarityJoinConfig) -> DataFrame:
    """Compute the ``size``, ``digest`` and MinHash ``signature`` of each row's shingle set.

    Excluded rows have size 0 and use their ID as the digest to avoid a hot join key.
    """
    multipliers = permutation_multipliers(config.forest.trees * config.forest.depth)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(batch["text"]):
                doc_shingles = shingle_sets(batch["text"][row_slice], config.width)
                yield pa.record_batch(
                    {
                        "id": batch["id"][row_slice],
                        "size": [len(shingles) for shingles in doc_shingles],
                        "digest": [
                            xxhash.xxh3_128_digest(shingles)
                            for shingles in doc_shingles
                        ],
                        "signature": [
                            minhash_signature(shingles, multipliers).tobytes()
                            for shingles in doc_shingles
                        ],
                    }
                )

    masked_texts = texts.withColumn(
        "text", when(isnotnull("id"), col("text")).otherwise("")
    )
    sketches = masked_texts.mapInArrow(
        sketch_batches, "id bigint, size bigint, digest binary, signature binary"
    )
    fallback_digest = col("id").cast("string").cast("binary")
    return sketches.withColumn(
        "digest", when(col("size") > 0, col("digest")).otherwise(fallback_digest)
    )


def _deduplicate_sketches(sketches: DataFrame) -> DataFrame:
    return (
        sketches.where("size > 0")
        .groupBy("digest", "size", "signature")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
    )
