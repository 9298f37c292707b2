"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are trained: a target model on the target documents and a background model on the
whole corpus. They share the same vocabulary, order and smoothing, and background counts are scaled
to the target's size, so differences in loss reflect only the content of the training data.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from trafficlens.functions.text import column_named
from trafficlens.llm import ngram_counts
from trafficlens.llm.arrays import row_sums
from trafficlens.llm.batches import sanitize_utf8
from trafficlens.llm.ngram_counts import Chunk, Sharding


@dataclass(frozen=True)
class ModelSettings:
    """Settings shared by the target and background models.

    Words occurring fewer than ``min_word_count`` times in the corpus map to a single unknown token.
    Each order is smoothed towards the next lower order by a Dirichlet prior of ``prior`` pseudo-counts.
    ``chunk_bytes`` and ``ngrams_per_shard`` limit task memory and do not affect the result.
    """

    order: int = 2
    min_word_count: int = 2
    prior: float = 500.0
    chunk_bytes: int = 4 << 20
    ngrams_per_shard: int = 4_000_000


def cross_entropy_difference(
    docs: DataFrame,
    in_target: Column,
    settings: ModelSettings = ModelSettings(),
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each row's integer ``key``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score``.

    Losses are in bits per token, including the end-of-text token. The score is the target loss minus
    the background loss; lower means more similar to the target. Scoring is leave-one-out: a
    document's own n-grams are excluded from the counts, so target membership gives it no advantage.

    A null ``in_target`` is treated as false, and all scores are 0 if the target is empty. A null or
    empty text has only the end-of-text token. Texts are not truncated. Duplicate rows and null keys
    are counted and scored normally, other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        column_named(key).cast("long").alias("id"),
        sanitize_utf8(text).alias("text"),
        coalesce(in_target, lit(False)).alias("in_target"),
    )
    corpus = ngram_counts.store_chunks(texts, settings.chunk_bytes)
    num_shards = ngram_counts.shard_count(
        corpus, settings.order, settings.ngrams_per_shard
    )
    vocabulary = ngram_counts.build_shared_vocabulary(
        corpus, settings.min_word_count, num_shards
    )
    sharding = Sharding(settings.order, vocabulary.id_limit, num_shards)
    chunks = ngram_counts.with_word_ids(corpus, vocabulary)
    models = _ScoringModels(
        sharding,
        vocabulary.outcomes,
        corpus.target_tokens,
        corpus.all_tokens,
        settings.prior,
    )

    def score_chunk(chunk_row: pa.Table, shard_counts: pa.Table) -> pa.Table:
        return models.losses(chunk_row, shard_counts.sort_by("shard"))

    counts = ngram_counts.count_corpus_ngrams(chunks, sharding)
    schema = "id bigint, n_tokens bigint, target_loss double, background_loss double"
    losses = (
        chunks.groupBy("chunk")
        .cogroup(counts.groupBy("chunk"))
        .applyInArrow(score_chunk, schema)
    )
    loss_difference = col("target_loss") - col("background_loss")
    return losses.withColumn("score", loss_difference).withColumnRenamed("id", key)


@dataclass(frozen=True)
class _ScoringModels:
    """Model parameters a task needs to score a chunk, in addition to the chunk's n-gram counts."""

    sharding: Sharding
    outcomes: int
    target_tokens: int
    all_tokens: int
    prior: float

    def losses(self, chunk_row: pa.Table, shard_counts: pa.Table) -> pa.Table:
        chunk = Chunk(chunk_row, self.sharding)
        lengths = np.diff(chunk.offsets)
        doc_counts = [
            _count_occurrences(chunk.owners * chunk.size + codes)
            for codes in chunk.codes
        ]

        def compute_loss(
            totals: np.ndarray, num_tokens: int, in_model: np.ndarray | bool
        ) -> np.ndarray:
            scale = self.target_tokens / max(num_tokens, 1)
            counts = [
                scale * (totals[codes] - count * in_model)
                for codes, count in zip(chunk.codes, doc_counts)
            ]
            probs = (counts[0] + 1) / (
                scale * (num_tokens - lengths[chunk.owners] * in_model) + self.outcomes
            )
            for history_length in range(1, self.sharding.order):
                context_counts = counts[history_length - 1][chunk.before]
                smoothed_probs = (counts[history_length] + self.prior * probs) / (
                    context_counts + self.prior
                )
                probs = np.where(
                    chunk.has_history(history_length), smoothed_probs, probs
                )
            return row_sums(-np.log2(probs), chunk.offsets) / lengths

        target_counts, background_counts = (
            ngram_counts.unpack_all(shard_counts[name]) for name in ("target", "all")
        )
        return pa.table(
            {
                "id": chunk_row["ids"][0].values,
                "n_tokens": lengths - 1,
                "target_loss": compute_loss(
                    target_counts, self.target_tokens, chunk.in_target
                ),
                "background_loss": compute_loss(
                    background_counts, self.all_tokens, True
                ),
            }
        )


def _count_occurrences(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the number of times its value occurs in the array."""
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.bincount(codes).astype(np.int32)[codes]
