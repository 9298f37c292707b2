"""Document quality filtering using text statistics and a hashed n-gram log-likelihood ratio.

Trusted documents and the raw corpus are each modelled as a multinomial over hashed unigrams and
bigrams. A document's score is the mean log ratio over its n-grams, which is negative when they are
underrepresented in trusted documents. Only built-in SQL functions are used, and no text is shuffled.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    inline,
    least,
    length,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from trafficlens.execution import evaluate_once, unique_column_name
from trafficlens.functions.text import column_named

SYMBOL_PATTERN = "[#*$%&|<>]"
WINDOW_WORDS = 5
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_TOKEN_PATTERN = r"[^\s\p{Punct}]+|\p{Punct}+"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter.

    ``min_log_ratio`` is in nats per n-gram. It is negative because good documents score around 0
    when the whole corpus is as good as its trusted subset.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    min_log_ratio: float = -0.2


def fit_log_ratios(
    docs: DataFrame,
    is_trusted: Column,
    *,
    text: str = "text",
    buckets: int = 16_384,
    pseudocount: float = 100.0,
) -> list[float]:
    """Return each hash bucket's log probability ratio of trusted documents to the full corpus.

    All n-grams are counted in one pass; each task shuffles one row per bucket. A null ``is_trusted``
    is treated as false. Both multinomials get the same proportion of additive smoothing,
    ``pseudocount`` raw n-grams per bucket, which shrinks sparse buckets towards 0. Without any
    trusted text, all log ratios are 0 and reject nothing.
    """
    weight = coalesce(is_trusted, lit(False)).cast("long").alias("trusted")
    tokens_df = docs.select(weight, _tokenize(_text_or_empty(text)).alias("token"))
    next_tokens = F.slice("token", 2, size("token")).alias("following")
    ngrams_df = tokens_df.select(
        "trusted", inline(arrays_zip("token", next_tokens))
    ).select(
        "trusted",
        explode(array(*_ngram_hashes(col("token"), col("following")))).alias("ngram"),
    )
    counts = (
        ngrams_df.groupBy(pmod("ngram", lit(buckets)).alias("bucket"))
        .agg(F.sum("trusted").alias("trusted"), F.count("*").alias("raw"))
        .collect()
    )
    log_ratios = [0.0] * buckets
    if any(row.trusted for row in counts):
        trusted_fraction = sum(row.trusted for row in counts) / sum(
            row.raw for row in counts
        )
        for row in counts:
            scaled_count = row.trusted / trusted_fraction
            log_ratios[row.bucket] = math.log(
                (scaled_count + pseudocount) / (row.raw + pseudocount)
            )
    return log_ratios


def score_quality(
    docs: DataFrame,
    log_ratios: Sequence[float],
    rules: QualityRules = QualityRules(),
    *,
    text: str = "text",
) -> DataFrame:
    """Add the :func:`text_statistics` columns, ``log_ratio``, ``base_failed`` and ``kept``.

    ``base_failed`` flags too few words or too many repeated words. ``kept`` also requires a
    ``log_ratio`` at or above the threshold. Null or empty text has zero counts, scores 0 and fails.
    Text is never truncated, results are deterministic, and existing output columns are overwritten.
    """
    stats_col = unique_column_name(docs, "measured")
    score_col = unique_column_name(docs, "score")
    docs = evaluate_once(docs, stats_col, text_statistics(_text_or_empty(text)))
    docs = evaluate_once(
        docs, score_col, _mean_log_ratio(_text_or_empty(text), log_ratios)
    )
    stats = {name: col(stats_col)[name].cast("long") for name in STATISTICS}
    base_failed = (stats["n_words"] < rules.min_words) | (
        100 * stats["n_repeat_words"] > rules.max_repeat_percent * stats["n_words"]
    )
    passes_filter = ~base_failed & (col(score_col) >= rules.min_log_ratio)
    result_cols = {
        "base_failed": base_failed,
        "kept": passes_filter,
        "log_ratio": col(score_col),
    }
    return docs.withColumns(stats | result_cols).drop(stats_col, score_col)


def text_statistics(text: Column) -> Column:
    """Return a struct of text statistics, with words delimited by ASCII whitespace.

    * ``n_words`` and ``word_chars``: word count and total word length in code points.
    * ``n_symbols``: characters matching :data:`SYMBOL_PATTERN`.
    * ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    * ``n_repeat_words``: words covered by a 5-gram that occurs more than once.
    """
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
    n_dup_lines = _bind_once(lines, lambda arr: size(arr) - size(array_distinct(arr)))

    def compute_stats(words: Column) -> Column:
        counts = (
            size(words),
            length(array_join(words, "")),
            regexp_count(text, lit(SYMBOL_PATTERN)),
            n_dup_lines,
            when(size(words) > WINDOW_WORDS, _count_repeated_words(words)).otherwise(0),
        )
        return struct(*(count.alias(name) for count, name in zip(counts, STATISTICS)))

    return _bind_once(regexp_extract_all(text, lit(_WORD_PATTERN), 0), compute_stats)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    A hash check rules out most texts. For the rest, n-grams are sorted and compared as strings.
    """
    starts = sequence(lit(0), size(words) - WINDOW_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def to_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = get(sorted_ngrams, index - 1)
            next_ngram = get(sorted_ngrams, index + 1)
            return (ngram["words"] == prev_ngram["words"]) | (
                ngram["words"] == next_ngram["words"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(sorted_starts: Column) -> Column:
        def count_new_words(start: Column, index: Column) -> Column:
            return least(start - get(sorted_starts, index - 1), lit(WINDOW_WORDS))

        return aggregate(
            transform(sorted_starts, count_new_words), lit(0), lambda acc, n: acc + n
        )

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    all_distinct = size(array_distinct(hashes)) == size(words) - WINDOW_WORDS + 1
    duplicate_starts = _bind_once(
        sort_array(transform(starts, to_ngram_struct)), find_duplicate_starts
    )
    return when(all_distinct, 0).otherwise(
        _bind_once(duplicate_starts, count_covered_words)
    )


def _tokenize(text: Column) -> Column:
    """Split text into words and punctuation runs. Case is preserved, as all caps signals low quality."""
    return regexp_extract_all(text, lit(_TOKEN_PATTERN), 0)


def _ngram_hashes(token: Column, next_token: Column) -> tuple[Column, Column]:
    """Return the unigram and bigram hashes. ``next_token`` is null at the end of a text."""
    return xxhash64(token), xxhash64(token, lit(0), next_token)


def _mean_log_ratio(text: Column, log_ratios: Sequence[float]) -> Column:
    # Use one literal that the optimizer constant-folds into an array, not an expression per bucket.
    lookup = split(lit(" ".join(f"{ratio:.4f}" for ratio in log_ratios)), " ").cast(
        "array<double>"
    )

    def compute_mean(tokens: Column) -> Column:
        def add_log_ratios(acc: Column, index: Column) -> Column:
            hashes = _ngram_hashes(tokens[index], get(tokens, index + 1))
            unigram, bigram = (
                lookup[pmod(ngram, lit(len(log_ratios)))] for ngram in hashes
            )
            return acc + unigram + bigram

        n_tokens = size(tokens)
        total = aggregate(sequence(lit(0), n_tokens - 1), lit(0.0), add_log_ratios)
        return when(n_tokens > 0, total / (2.0 * n_tokens)).otherwise(0.0)

    return _bind_once(_tokenize(text), compute_mean)


def _text_or_empty(col_name: str) -> Column:
    return coalesce(column_named(col_name).cast("string"), lit(""))


def _bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row, however often ``body`` and its nested lambdas reference it."""
    return transform(array(value), body)[0]
