"""Language identification using a nearest-centroid classifier over TF-IDF vectors.

Each text is represented as a unit vector of hashed character n-grams. Each language has several
centroids to cover different scripts or styles. A text is assigned the language of the centroid with
the highest cosine similarity, and is rejected if that similarity is too low.
"""

import json
import sys
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    from_json,
    isnotnull,
    lit,
    xxhash64,
)

from trafficlens.functions.text import column_named
from trafficlens.llm.arrays import lengths_to_offsets, row_sums, run_starts
from trafficlens.llm.batches import (
    bounded_slices,
    prepare_workers,
    sanitize_utf8,
    with_computed_columns,
)
from trafficlens.operators.ordering import top_per_group

UNDETERMINED = "und"
LONGEST_NGRAM = 4
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
KMEANS_ITERATIONS = 8
# Extra rows to draw so that even a sample of size 1 does not fall short by chance.
OVERSAMPLE_MARGIN = 30
SLICE_BYTES = 1 << 17
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_WORD_SEPARATOR = ord(" ")


class Vectors(NamedTuple):
    """Sparse vectors in CSR layout, one per text."""

    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def weighted(self, idf: np.ndarray) -> "Vectors":
        """Convert counts to L2-normalised TF-IDF vectors. Square-root TF downweights repeated words."""
        values = np.sqrt(self.values, dtype=np.float32) * idf[self.buckets]
        norms = np.sqrt(row_sums(values * values, self.offsets), dtype=np.float32)
        return self._replace(values=values / np.repeat(norms, np.diff(self.offsets)))

    def compact(self) -> "Vectors":
        """Downcast bucket indices to the smallest integer type that fits, to save memory."""
        return self._replace(
            buckets=self.buckets.astype(np.min_scalar_type(BUCKETS - 1))
        )

    def dot(self, centroids: np.ndarray) -> np.ndarray:
        """Return the dot products, with one row per text and one column per centroid."""
        products = (self.values * centroid[self.buckets] for centroid in centroids)
        return np.column_stack(
            [row_sums(product, self.offsets) for product in products]
        )


@dataclass(frozen=True)
class LanguageModel:
    """The IDF of each bucket, and the language, unit vector and spread of each centroid.

    A text with ``n`` n-grams has a cosine similarity of about ``sqrt(n / (n + spread))`` to its
    centroid, so short texts score lower even when they are equally typical of the language.
    """

    idf: np.ndarray
    languages: np.ndarray
    centroids: np.ndarray
    spreads: np.ndarray

    def classify(
        self, texts: pa.Array, min_similarity_ratio: float
    ) -> tuple[np.ndarray, ...]:
        """Return the predicted language, cosine similarity and rejection flag for each text."""
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(False)
        if not len(self.languages):
            return np.full(len(texts), UNDETERMINED), np.zeros(len(texts)), ~has_letters
        counts = ngram_counts(texts)
        similarities = counts.weighted(self.idf).dot(self.centroids)
        nearest = similarities.argmax(axis=1)
        score = similarities.max(axis=1).clip(0, 1) * has_letters
        num_ngrams = row_sums(counts.values, counts.offsets)
        expected_score = np.sqrt(
            num_ngrams / np.maximum(num_ngrams + self.spreads[nearest], 1)
        )
        language = np.where(has_letters, self.languages[nearest], UNDETERMINED)
        return (
            language,
            score,
            ~has_letters | (score < min_similarity_ratio * expected_score),
        )


def fit_languages(
    examples: DataFrame,
    *,
    text: str = "text",
    label: str = "lang",
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    max_languages: int = 250,
) -> LanguageModel:
    """Fit a model on the labelled rows that contain at least one letter; other rows are ignored.

    Document frequencies are computed over all usable rows. Each language is clustered in its own
    task, using up to ``sample_per_language`` distinct texts with the lowest hashes, so the sample is
    independent of row order and duplicates. With no usable rows, the model has no languages. Each
    centroid takes 256 KB, so more than ``max_languages`` distinct labels raises ``ValueError``.
    """
    spark = examples.sparkSession
    prepare_workers(spark)
    examples = examples.select(
        column_named(label).cast("string").alias("lang"),
        sanitize_utf8(text).alias("text"),
    ).where(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    num_texts, distinct_counts = _count_texts(examples, max_languages)
    idf = (
        1 + np.log((1 + num_texts) / (1 + _compute_document_frequencies(examples)))
    ).astype(np.float32)

    def fit_centroids(group: pa.Table) -> pa.Table:
        texts = group["text"].combine_chunks().sort()
        centroids, spreads = _fit_spherical_kmeans(texts, idf, centroids_per_language)
        labels = [group["lang"][0].as_py()] * len(spreads)
        return pa.table(
            {"lang": labels, "spread": spreads, "centroid": list(centroids)}
        )

    schema = "lang string, spread double, centroid array<float>"
    sample = _sample_by_hash(examples, distinct_counts, sample_per_language)
    fitted = (
        sample.groupBy("lang")
        .applyInArrow(fit_centroids, schema)
        .toArrow()
        .sort_by("lang")
    )
    centroids = pc.list_flatten(fitted["centroid"]).to_numpy().reshape(-1, BUCKETS)
    return LanguageModel(
        idf, fitted["lang"].to_numpy(), centroids, fitted["spread"].to_numpy()
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    *,
    text: str = "text",
    min_similarity_ratio: float = 0.3,
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` columns.

    A text is rejected if its score is below ``min_similarity_ratio`` times the expected score for its
    length; ``lang_pred`` still holds the nearest language. A text that is null or has no letters is
    labelled ``und``, scores 0 and is rejected. An empty model labels every text ``und`` and rejects
    only those without letters. Texts are not truncated, ties are broken alphabetically by language,
    and duplicate rows are classified independently.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return with_computed_columns(
        docs,
        sanitize_utf8(text),
        lambda texts: broadcast_model.value.classify(texts, min_similarity_ratio),
        "lang_pred string, score double, rejected boolean",
        SLICE_BYTES,
    )


def ngram_counts(texts: pa.Array) -> Vectors:
    """Count hashed character n-grams over lowercased letters, with a single space between words."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = _letter_table()[
        np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    ]
    offsets = lengths_to_offsets([len(text) for text in padded])
    keep_mask = code_points != _WORD_SEPARATOR
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[offsets[:-1]] = True
    code_points = code_points[keep_mask]

    key_type = np.min_scalar_type((len(texts) + 1) << BUCKET_BITS)
    row_start_keys = np.arange(len(texts) + 1, dtype=key_type) << BUCKET_BITS
    row_prefixes = np.repeat(row_start_keys[:-1], row_sums(keep_mask, offsets))
    hashes = code_points * _HASH_MULTIPLIER
    keys = [
        (row_prefixes | hashes >> (32 - BUCKET_BITS))[code_points != _WORD_SEPARATOR]
    ]
    for shift in range(1, LONGEST_NGRAM):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[shift:]
        ) * _HASH_MULTIPLIER
        within_text = row_prefixes[shift:] == row_prefixes[:-shift]
        keys.append((row_prefixes[shift:] | hashes >> (32 - BUCKET_BITS))[within_text])

    sorted_keys = np.sort(np.concatenate(keys))
    starts = run_starts(sorted_keys)
    unique_keys = sorted_keys[starts]
    counts = np.diff(starts, append=len(sorted_keys)).astype(np.float32)
    return Vectors(
        (unique_keys % BUCKETS).astype(np.intp),
        counts,
        np.searchsorted(unique_keys, row_start_keys),
    )


@cache
def _letter_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and marks and maps the rest to a space."""
    code_points = (
        (
            ord(char.lower()[0])
            if unicodedata.category(char)[0] in "LM"
            else _WORD_SEPARATOR
        )
        for char in map(chr, range(sys.maxunicode + 1))
    )
    return np.fromiter(code_points, np.uint32)


def _count_texts(examples: DataFrame, max_languages: int) -> tuple[int, dict[str, int]]:
    """Return the total number of texts and the approximate distinct count per language."""
    distinct_count = approx_count_distinct("text").alias("distinct")
    counts = (
        examples.groupBy("lang")
        .agg(count("*").alias("texts"), distinct_count)
        .take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"the labels name more than {max_languages} languages")
    return sum(row.texts for row in counts), {row.lang: row.distinct for row in counts}


def _compute_document_frequencies(examples: DataFrame) -> np.ndarray:
    """Compute each bucket's document frequency. Each task pre-aggregates to one count per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for row_slice in bounded_slices(batch["text"], SLICE_BYTES):
                np.add.at(counts, ngram_counts(batch["text"][row_slice]).buckets, 1)
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "texts": counts[nonempty_buckets]}
        )

    partial_counts = examples.select("text").mapInArrow(
        count_partition, "bucket bigint, texts bigint"
    )
    total_counts = (
        partial_counts.groupBy("bucket").agg(F.sum("texts").alias("texts")).toArrow()
    )
    return np.bincount(
        total_counts["bucket"].to_numpy(), total_counts["texts"].to_numpy(), BUCKETS
    )


def _sample_by_hash(
    examples: DataFrame, distinct_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample distinct texts by hash, shuffling only about twice ``sample_size`` texts per language.

    Duplicates have the same hash, so the sampling fraction is based on the distinct count.
    """
    uniform_hash = xxhash64("text") / 2.0**64 + 0.5
    distinct_count = from_json(lit(json.dumps(distinct_counts)), "map<string, bigint>")[
        col("lang")
    ]
    candidates = examples.where(
        uniform_hash * distinct_count < 2 * sample_size + OVERSAMPLE_MARGIN
    ).distinct()
    return top_per_group(candidates, ["lang"], [uniform_hash], sample_size)


def _fit_spherical_kmeans(
    texts: pa.Array, idf: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit centroids and their spreads using spherical k-means with round-robin initialisation.

    Texts are weighted by their distinct n-gram count, so short or repetitive texts have little
    influence. Vectors are processed in slices, so only six bytes per n-gram are retained and no
    full-size intermediate arrays are allocated.
    """
    vector_batches, ngram_totals = [], []
    for row_slice in bounded_slices(texts, SLICE_BYTES):
        counts = ngram_counts(texts[row_slice])
        ngram_totals.append(row_sums(counts.values, counts.offsets))
        vector_batches.append((row_slice, counts.weighted(idf).compact()))

    assignments = np.arange(len(texts)) % num_clusters
    for _ in range(KMEANS_ITERATIONS):
        sums = np.zeros(num_clusters * BUCKETS)
        for row_slice, vectors in vector_batches:
            distinct_counts = np.diff(vectors.offsets)
            flat_indices = (
                np.repeat(assignments[row_slice] * BUCKETS, distinct_counts)
                + vectors.buckets
            )
            np.add.at(
                sums,
                flat_indices,
                vectors.values * np.repeat(distinct_counts, distinct_counts),
            )
        sums = sums.reshape(num_clusters, BUCKETS)
        centroids = (sums / np.linalg.norm(sums, axis=1)[:, None].clip(1e-12)).astype(
            np.float32
        )
        similarities = np.vstack(
            [vectors.dot(centroids) for _, vectors in vector_batches]
        )
        assignments = similarities.argmax(axis=1)

    spreads = np.concatenate(ngram_totals) * (
        similarities.max(axis=1).clip(1e-6, 1) ** -2 - 1
    )
    used_clusters = np.unique(assignments)
    return centroids[used_clusters], np.array(
        [np.median(spreads[assignments == index]) for index in used_clusters]
    )
