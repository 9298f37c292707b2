"""Test text statistics against a Python reference, and quality filtering on synthetic texts."""

import random
import re
from collections import Counter

from pyspark.sql.functions import col, lit, when

from tests.llm.corpus import (
    create_documents_df,
    prose,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows
from trafficlens.llm.quality import STATISTICS, fit_log_ratios, score_quality


def compute_reference_statistics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text)
    base_failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        base_failed,
    )


def test_statistics_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a ",
        "a ",
        "a ",
        "b ",
        "ab",
        "\n",
        "\n",
        "\r\n",
        "\t",
        "\x0b",
        "\x0c",
        "\xa0",
        "\x85",
        "😀",
        "<#",
        "|",
    ]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(4, 16)], k=rng.randint(0, 60)))
        for _ in range(600)
    ]
    texts += [
        *read_sample_column("documents", "text"),
        None,
        "",
        "a " * 5,
        "a " * 6,
        f"{prose(0, 50_000)} " * 2,
    ]
    texts.append(f"{prose(1, 5)} {prose(2, 40)} {prose(1, 5)}")
    scored_df = score_quality(
        with_conflicting_columns(create_documents_df(spark, texts)), [0.0]
    )
    expected = [
        (doc_id, *compute_reference_statistics(text or ""), "mine")
        for doc_id, text in enumerate(texts)
    ]
    assert rows(scored_df, "doc_id", *STATISTICS, "base_failed", "score") == expected
    assert scored_df.where("kept = base_failed").isEmpty()


def test_rejects_low_quality_texts_unlike_trusted_examples(spark):
    clean = [prose(seed) for seed in range(60)]
    low_quality = [
        prose(seed).replace(" ", separator)
        for seed, separator in enumerate(["!! ", " | ", "$$$ "] * 5)
    ]
    docs = create_documents_df(spark, clean + low_quality)
    scored_df = score_quality(
        docs, fit_log_ratios(docs, when(col("doc_id") < 25, True))
    )
    assert [kept for _, kept in rows(scored_df, "doc_id", "kept")] == [True] * 60 + [
        False
    ] * 15
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(scored_df))


def test_keeps_all_clean_documents_regardless_of_trusted_subset(spark):
    docs = create_documents_df(spark, map(prose, range(60)))
    for is_trusted in (lit(False), col("doc_id") < 20):
        assert (
            score_quality(docs, fit_log_ratios(docs, is_trusted)).where("kept").count()
            == 60
        )


def test_empty_input_returns_no_rows(spark):
    docs = create_documents_df(spark, [])
    assert rows(score_quality(docs, fit_log_ratios(docs, lit(True)))) == []
