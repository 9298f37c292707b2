"""Test the corpus pipeline on synthetic documents. All PII is fictitious."""

import pytest
from pyspark.sql.functions import col

import corpus_pipeline
from tests.llm.corpus import DOCUMENTS_SCHEMA, prose, with_conflicting_columns
from tests.support import rows, table
from trafficlens.execution import materialize

LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


@pytest.fixture
def folder(spark, tmp_path):
    labels = [(doc_id, 1, 0) for doc_id in range(20)] + [(None, 1, 0), (30, None, None)]
    table(spark, LABELS_SCHEMA, labels).write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_each_stage_drops_only_expected_rows(spark, folder):
    clean = [(doc_id, prose(doc_id, 120), "one") for doc_id in range(40)]
    clean += [(40, f"{prose(40)} ann@example.org"), (41, prose(41, 30_000)), clean[0]]
    unknown_language = [(50, None), (51, ""), (52, prose(0, 60, "αβγδεζηθ"))]
    low_quality = [
        (60, prose(60, 9)),
        *((doc_id, prose(doc_id).replace(" ", "$$$ ")) for doc_id in range(61, 66)),
    ]
    duplicates = [(70, clean[1][1]), (71, f"{clean[2][1]} more")]
    docs = with_conflicting_columns(
        table(
            spark, DOCUMENTS_SCHEMA, clean + unknown_language + low_quality + duplicates
        )
    )
    input_columns = docs.columns

    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (_, stage), expected_rows in zip(
        cleaning_stages,
        (clean + low_quality + duplicates, clean + duplicates, clean[:-1], clean[:-1]),
    ):
        docs = materialize(stage(spark, docs, folder))
        assert docs.columns == input_columns
        assert rows(docs, "doc_id", "score", "kept") == sorted(
            (row[0], "mine", "mine") for row in expected_rows
        )

    assert rows(docs.where("doc_id = 40"), "text", "n_chars") == [
        (f"{prose(40)} [EMAIL]", len(prose(40)) + 8)
    ]
    pieces = pack(spark, docs, folder)
    assert rows(pieces.where("piece = 0"), "doc_id") == [
        (doc_id,) for doc_id in range(42)
    ]
    assert pieces.where(col("offset") + col("length") > 2048).isEmpty()


def test_empty_corpus_produces_no_sequences(spark, folder):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    assert rows(corpus_pipeline.run(spark, folder)) == []
