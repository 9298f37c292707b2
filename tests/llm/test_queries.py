"""Tests for the corpus queries on the sample tables."""

import hashlib
import math
import re
import zlib

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from tests.llm.test_personal_data import plain_base_spans
from tests.support import assert_same_rows, data_dir, rows
from trafficlens.llm import queries
from trafficlens.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def beside_documents(spark, folder):
    """Return a function that runs a query and joins the result to the documents and labels."""
    docs, labels = (
        pd.read_parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")
    )

    def run_query(query):
        result = query(spark, folder).toArrow().to_pandas()
        assert set(result.doc_id) == set(docs.doc_id)
        return result.merge(docs, on="doc_id").merge(labels, "left", "doc_id")

    return run_query


def test_nearest_embeddings_match_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/embeddings.parquet").create_view(
            "embeddings"
        )
        expected = connection.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall()
    result_df = queries.nearest_embeddings(spark, folder)
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(rows(result_df), expected)


def test_encoding_round_trips_every_document(beside_documents):
    assert beside_documents(queries.sentence_piece_ids).round_trip.all()


def test_personal_data_digests(beside_documents):
    for row in beside_documents(queries.personal_data_spans).itertuples():
        spans = [":".join(map(str, span)) for span in plain_base_spans(row.text)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_low_quality_text_has_higher_cross_entropy_score(beside_documents):
    result = beside_documents(queries.cross_entropy_scores)
    high_quality_scores, low_quality_scores = (
        result.score[result.quality == label].to_numpy() for label in (1, 0)
    )
    assert (low_quality_scores[:, None] > high_quality_scores).mean() > 0.93


def test_quality_verdicts_match_labels(beside_documents):
    result = beside_documents(queries.quality_verdicts).query("not base_failed")
    assert (
        result.kept[result.quality == 1].all()
        and result.kept[result.quality == 0].mean() < 0.1
    )
    assert result.kept[
        result.quality.isna() & ~result.text.str.contains(r"[|#$%&*!]")
    ].all()


def test_duplicates_share_class_id(beside_documents):
    result = beside_documents(queries.near_duplicate_classes)
    assert (result.groupby("text").class_id.nunique() == 1).all()
    assert result.class_id.nunique() < result.text.nunique()


def test_page_texts_exclude_boilerplate(spark):
    for _, _, text, char_count in rows(
        queries.extract_page_texts(spark, data_dir("sf0.001"))
    ):
        assert 0 < char_count == len(text) and not re.search("©|<|track", text)


def test_packed_chunks_have_valid_checksums_and_fill_sequences(beside_documents):
    result = beside_documents(queries.packed_sequences)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.PACKING_TOKENIZER))
    for row in result.itertuples():
        ids = np.array([*tokenizer.encode(row.text).ids, 0], "<u4")
        assert row.ids_crc32 == zlib.crc32(ids[row.start : row.start + row.length])
    assert result.sequence_id.nunique() <= math.ceil(result.length.sum() / 2048) + 1


def test_detects_declared_licenses(beside_documents):
    result = beside_documents(queries.license_findings)
    assert (
        (result.n_licenses > 0) == result.text.str.contains("icense|rights reserved")
    ).all()
    assert set(result.licenses) == {
        "",
        "Apache-2.0",
        "MIT",
        "GPL-3.0",
        "CC-BY-NC-4.0",
        "All-Rights-Reserved",
    }


def test_predicts_languages_of_held_out_documents(beside_documents):
    result = beside_documents(queries.predicted_languages)
    assert result.held_out.tolist() == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in result.doc_id
    ]
    assert (result.lang_pred == result.lang)[result.held_out].mean() > 0.98
    assert not result.rejected[result.quality == 1].any()
