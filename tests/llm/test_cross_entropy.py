"""Test cross-entropy difference against reference n-gram models rebuilt for each document."""

import math
import re
import string
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, rows, table
from trafficlens.llm import ngram_counts
from trafficlens.llm.cross_entropy import ModelSettings, cross_entropy_difference

PUNCTUATION = re.escape(string.punctuation)


def brute_force_cross_entropy(texts, in_target, settings):
    tokenized = [
        [
            *re.findall(rf"[{PUNCTUATION}]+|[^\s{PUNCTUATION}]+", text or "", re.ASCII),
            "<end>",
        ]
        for text in texts
    ]
    target_ids = [doc_id for doc_id in range(len(texts)) if in_target(doc_id)]
    corpus_counts = Counter(word for words in tokenized for word in words)
    target_counts = Counter(word for doc_id in target_ids for word in tokenized[doc_id])
    vocabulary = {"<end>", "<unknown>"} | {
        word for word, count in corpus_counts.items() if count > 1
    }
    padded = [
        ("<end>", *(word if word in vocabulary else "<unknown>" for word in words))
        for words in tokenized
    ]

    def get_ngrams(words, end):
        return [
            words[start:end]
            for start in range(end - 1, max(end - settings.order, 0) - 1, -1)
        ]

    def compute_loss(held_out_id, doc_ids):
        scale = target_counts.total() / sum(
            len(tokenized[doc_id]) for doc_id in doc_ids
        )
        training_docs = [padded[doc_id] for doc_id in doc_ids if doc_id != held_out_id]
        counts = Counter(
            ngram
            for words in training_docs
            for end in range(2, len(words) + 1)
            for ngram in get_ngrams(words, end)
        )
        bits = 0
        for end in range(2, len(padded[held_out_id]) + 1):
            unigram, *higher_order_ngrams = get_ngrams(padded[held_out_id], end)
            probability = (scale * counts[unigram] + 1) / (
                scale * sum(len(words) - 1 for words in training_docs) + len(vocabulary)
            )
            for ngram in higher_order_ngrams:
                probability = (scale * counts[ngram] + settings.prior * probability) / (
                    scale * counts[ngram[:-1]] + settings.prior
                )
            bits -= math.log2(probability)
        return bits / len(tokenized[held_out_id])

    losses = [
        (compute_loss(doc_id, target_ids), compute_loss(doc_id, range(len(texts))))
        for doc_id in range(len(texts))
    ]
    return [
        (
            doc_id,
            len(tokenized[doc_id]) - 1,
            target_loss,
            corpus_loss,
            target_loss - corpus_loss,
        )
        for doc_id, (target_loss, corpus_loss) in enumerate(losses)
    ]


@pytest.mark.parametrize("order", [1, 2, 3])
def test_losses_from_sharded_counts_match_brute_force(spark, order):
    texts = [prose(seed, 30, "ab") for seed in range(25)] + [
        None,
        "",
        " ",
        "é,é!! aa",
        "é,é!! aa",
        "aa " * 3000,
    ]
    settings = ModelSettings(order, prior=3.0, chunk_bytes=300, ngrams_per_shard=500)
    docs = with_conflicting_columns(create_documents_df(spark, texts))
    scores = cross_entropy_difference(
        docs, when(col("doc_id") % 3 == 1, True), settings
    )
    assert_same_rows(
        rows(scores),
        brute_force_cross_entropy(texts, lambda doc_id: doc_id % 3 == 1, settings),
    )


def test_word_seen_twice_in_a_million_tokens_is_in_vocabulary(spark):
    texts = ["aa bb", "aa " * 1_100_000, "rare once", "rare"]
    settings = ModelSettings(order=1)
    scores = cross_entropy_difference(
        create_documents_df(spark, texts), col("doc_id") == 0, settings
    )
    assert_same_rows(
        rows(scores),
        brute_force_cross_entropy(texts, lambda doc_id: doc_id == 0, settings),
    )


@pytest.mark.parametrize("repeated", [1000, 600_000])
def test_vocabulary_grows_with_corpus(spark, repeated):
    text_expr = f"concat('twice', id % {repeated}, ' once', id) AS text"
    texts_df = spark.range(2 * repeated).selectExpr(
        "id", text_expr, "false AS in_target"
    )
    corpus = ngram_counts.store_chunks(texts_df, 1 << 20)
    assert (
        ngram_counts.build_shared_vocabulary(
            corpus, ModelSettings().min_word_count, 5
        ).size
        == repeated
    )


def test_long_words_are_distinct_vocabulary_entries(spark):
    texts = ["x" * 200 + suffix for suffix in ("a", "a b", "a", "b", "b b", "c", "d")]
    scores = cross_entropy_difference(
        create_documents_df(spark, texts), col("doc_id") < 2
    )
    assert_same_rows(
        rows(scores),
        brute_force_cross_entropy(texts, lambda doc_id: doc_id < 2, ModelSettings()),
    )


def test_ngrams_too_wide_for_one_integer_are_counted_exactly(spark):
    texts = [
        f"{prose(seed, 12)} {prose(seed % 3, 15)} {prose(seed // 2, 12)}"
        for seed in range(24)
    ]
    settings = ModelSettings(
        order=18, prior=3.0, chunk_bytes=300, ngrams_per_shard=5000
    )
    scores = cross_entropy_difference(
        create_documents_df(spark, texts), col("doc_id") < 9, settings
    )
    assert_same_rows(
        rows(scores),
        brute_force_cross_entropy(texts, lambda doc_id: doc_id < 9, settings),
    )


def test_null_and_blank_texts_are_scored(spark):
    texts = [None, "", " "]
    scores = cross_entropy_difference(
        create_documents_df(spark, texts), col("doc_id") == 0
    )
    assert_same_rows(
        rows(scores),
        brute_force_cross_entropy(texts, lambda doc_id: doc_id == 0, ModelSettings()),
    )


def test_scores_are_zero_without_target_documents(spark):
    docs = table(
        spark,
        DOCUMENTS_SCHEMA,
        [(None, "a b"), (1, "a"), (1, "a"), (2, "x" * 1_000_000)],
    )
    scores = cross_entropy_difference(docs, lit(False))
    assert rows(scores, "doc_id", "n_tokens", "score") == [
        (None, 2, 0.0),
        (1, 1, 0.0),
        (1, 1, 0.0),
        (2, 1, 0.0),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        rows(cross_entropy_difference(create_documents_df(spark, []), lit(True))) == []
    )
