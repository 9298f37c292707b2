"""Queries that run each corpus operator over its full input table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_sort,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from trafficlens.llm import (
    cross_entropy,
    jaccard_join,
    language,
    licenses,
    packing,
    personal_data,
    quality,
    sentence_pieces,
    vector_search,
)
from trafficlens.llm.pages import extraction
from trafficlens.llm.tables import read_table, with_label
from trafficlens.llm.tokenizing import resolve_tokenizer_path

PACKING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
HOLDOUT_MODULUS = 5

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE embedding IS NOT NULL AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id
    WHERE q.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 5
"""


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by quantised inner product."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", vector_search.quantize(col("embedding"), 256).alias("embedding")
    )
    return vector_search.top_inner_products(
        vectors.where(col("vec_id") % 50 == 0), vectors, 5
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    docs = read_table(spark, data_dir, "documents")
    tokenized_df = sentence_pieces.encode_and_decode(
        docs, resolve_tokenizer_path(PIECE_MODEL)
    )
    return tokenized_df.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == coalesce("text", lit(""))).alias("round_trip"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts by type and a digest of the base spans."""

    def format_spans(spans: Column) -> Column:
        def format_span(span: Column) -> Column:
            return concat_ws(":", span["kind"], span["start"], span["end"])

        return array_join(transform(spans, format_span), ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    pii_df = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    return pii_df.select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        sha2(format_spans(F.filter("spans", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        array_max("spans.score").alias("top_score"),
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document against those labelled high-quality and non-toxic; lower is more similar."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_target = (col("quality") == 1) & (col("toxic") == 0)
    labelled_df = with_label(docs, labels, "in_target", is_target)
    return cross_entropy.cross_entropy_difference(labelled_df, col("in_target"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_join.compute_similarity_classes(
        read_table(spark, data_dir, "documents")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality score and whether it passes the filter."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored_df = score_quality_from_labels(docs, labels)
    return scored_df.select(
        "doc_id", *quality.STATISTICS, "base_failed", "kept", "log_ratio"
    )


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    extracted_df = extraction.extract_main_text(pages, extraction.fit_labeller(pages))
    return extracted_df.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the position of each chunk."""
    return pack_with_checksums(read_table(spark, data_dir, "documents"))


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the most restrictive licence family."""
    findings_df = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    license_names = array_sort(array_distinct("licenses.name"))
    return findings_df.select(
        "doc_id",
        array_join(license_names, ",").alias("licenses"),
        size(license_names).cast("long").alias("n_licenses"),
        licenses.strictest_family(col("licenses")).alias("strictest_family"),
        array_join("sentence_ids", ",").alias("sentence_ids"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents")
    is_holdout = crc32(col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0
    predictions_df = language.identify_languages(
        docs, language.fit_languages(docs.where(~is_holdout))
    )
    return predictions_df.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score", "rejected"
    )


def score_quality_from_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score quality, using documents whose ``quality`` label is 1 as the trusted set."""
    labelled_df = with_label(
        docs.select("doc_id", "text"), labels, "trusted", col("quality") == 1
    )
    return quality.score_quality(
        docs, quality.fit_log_ratios(labelled_df, col("trusted"))
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack document chunks into sequences, replacing their token ids with a CRC-32 checksum."""
    chunks_df = packing.split_documents(docs, resolve_tokenizer_path(PACKING_TOKENIZER))
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )
