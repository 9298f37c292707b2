"""Test language identification on synthetic languages."""

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    prose,
    with_conflicting_columns,
)
from tests.support import rows, table
from trafficlens.llm.language import fit_languages, identify_languages, ngram_counts

# The second language is written in two scripts.
ALPHABETS = [("one", "aeionrst"), ("two", "aeuklmpz"), ("two", "аеклмноп")]


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (seed, prose(seed, 80, letters), lang)
        for lang, letters in ALPHABETS
        for seed in range(40)
    ]
    examples += [(0, prose(0), "one")] * 60 + [
        (0, None, "three"),
        (0, "123", "three"),
        (0, "unlabelled", None),
    ]
    return fit_languages(
        with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, examples)),
        sample_per_language=50,
    )


def test_identifies_language_of_unseen_texts_of_any_length(spark, model):
    cases = [
        (lang, prose(99, num_words, letters))
        for lang, letters in ALPHABETS
        for num_words in (3, 3, 60, 50_000)
    ]
    docs = with_conflicting_columns(
        create_documents_df(spark, [text.upper() for _, text in cases])
    )
    predictions = rows(
        identify_languages(docs, model), "doc_id", "lang_pred", "rejected", "score"
    )
    assert [row[1:3] for row in predictions] == [(lang, False) for lang, _ in cases]
    assert (
        all(0 < row[3] <= 1 for row in predictions)
        and predictions[0][3] == predictions[1][3]
    )
    assert set(model.languages) == {"one", "two"} and len(model.languages) > 2


def test_rejects_unknown_languages_and_texts_without_letters(spark, model):
    texts = [None, "", "12 + 3 😀", prose(0, 60, "αβγδεζηθ"), prose(0, 60, "bcdfghjq")]
    predictions = rows(
        identify_languages(create_documents_df(spark, texts), model),
        "doc_id",
        "lang_pred",
        "score",
        "rejected",
    )
    assert [row[1:] for row in predictions[:3]] == [("und", 0.0, True)] * 3
    assert all(lang != "und" and rejected for _, lang, _, rejected in predictions[3:])


def test_ngram_vector_is_independent_of_other_texts_in_batch():
    single = ngram_counts(pa.array(["Ab, c"]))
    batch = ngram_counts(pa.array(["xy", "", " ab  c!", "z"]))
    row_slice = slice(*batch.offsets[2:4])
    assert (batch.buckets[row_slice].tolist(), batch.values[row_slice].tolist()) == (
        single.buckets.tolist(),
        single.values.tolist(),
    )


def test_empty_model_predicts_und_and_rejects_only_texts_without_letters(spark):
    empty_model = fit_languages(create_documents_df(spark, []))
    predictions_df = identify_languages(
        create_documents_df(spark, ["word", "1"]), empty_model
    )
    assert rows(predictions_df, "doc_id", "lang_pred", "rejected") == [
        (0, "und", False),
        (1, "und", True),
    ]
    assert rows(identify_languages(create_documents_df(spark, []), empty_model)) == []


def test_learns_languages_despite_duplicate_training_texts(spark):
    examples = [
        (seed, prose(seed, 40, letters), lang)
        for lang, letters in ALPHABETS[:2]
        for seed in range(8)
    ]
    baseline_model, duplicates_model = (
        fit_languages(
            table(spark, DOCUMENTS_SCHEMA, examples * num_copies), sample_per_language=3
        )
        for num_copies in (1, 500)
    )
    assert (
        duplicates_model.languages.tolist()
        == baseline_model.languages.tolist()
        == ["one"] * 3 + ["two"] * 3
    )
    assert ((duplicates_model.centroids > 0) == (baseline_model.centroids > 0)).all()
