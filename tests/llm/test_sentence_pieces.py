"""Tests comparing the transducer with the SentencePiece library. The small models are built by hand."""

import random
import struct
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from tests.llm.corpus import (
    generate_edge_case_texts,
    create_documents_df,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support import rows, table
from trafficlens.llm.arrays import lengths_to_offsets
from trafficlens.llm.piece_model import PieceType, PieceModel
from trafficlens.llm.piece_transducer import PieceTransducer
from trafficlens.llm.queries import PIECE_MODEL
from trafficlens.llm.sentence_pieces import decode_ids, encode_texts
from trafficlens.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="module")
def published():
    return Path(resolve_tokenizer_path(PIECE_MODEL)).read_bytes()


def encode_protobuf_field(field_number: int, value: int | bytes) -> bytes:
    def encode_varint(n):
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def build_small_model(algorithm: int, normalizer_spec: bytes, extra_pieces=()) -> bytes:
    rng = random.Random(4)
    vocab = "▁ a b c f i ▁a ab ba bc abc aa aaa ▁ab cab fi ▁▁".split()
    pieces = [
        ("<unk>", PieceType.UNKNOWN),
        ("<s>", PieceType.CONTROL),
        *((text, PieceType.NORMAL) for text in vocab),
        *extra_pieces,
    ]
    entries = (
        encode_protobuf_field(1, text.encode())
        + b"\x15"
        + struct.pack("<f", -rng.uniform(1, 9))
        + encode_protobuf_field(3, int(piece_type))
        for text, piece_type in pieces
    )
    return (
        b"".join(encode_protobuf_field(1, entry) for entry in entries)
        + encode_protobuf_field(2, encode_protobuf_field(3, algorithm))
        + encode_protobuf_field(3, normalizer_spec)
    )


def encoded(model_proto: bytes, texts: list[str]) -> list[list[int]]:
    ids, offsets = PieceTransducer(PieceModel.parse(model_proto)).encode(
        pa.array(texts)
    )
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


def test_shortest_path_matches_bpe_segmentation(published):
    texts = [
        *read_sample_column("documents", "text"),
        *generate_edge_case_texts(3000),
        "a" * 20_001,
        " " * 3000,
    ]
    assert encoded(published, texts) == SentencePieceProcessor(
        model_proto=published
    ).encode(texts)


@pytest.mark.parametrize("algorithm", [1, 2])
@pytest.mark.parametrize(("prefix", "squeeze"), [(0, 0), (0, 1), (1, 0), (1, 1)])
@pytest.mark.parametrize("mapped", [False, True])
def test_encoding_matches_sentencepiece_across_models_and_normalizers(
    algorithm, prefix, squeeze, mapped
):
    rules = (
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_normalizer_spec()
        if mapped
        else b""
    )
    model_proto = build_small_model(
        algorithm,
        rules
        + encode_protobuf_field(3, prefix)
        + encode_protobuf_field(4, squeeze)
        + encode_protobuf_field(5, 1),
    )
    rng = random.Random(algorithm)
    texts = [
        "".join(rng.choices("aabbc   xﬁ\nａ", k=rng.randint(0, 16))) for _ in range(500)
    ]
    actual = encoded(model_proto, texts)
    expected = SentencePieceProcessor(model_proto=model_proto).encode(texts)
    # Ignore order for unigram models, where permutations of the same pieces have equal scores.
    canonicalize = sorted if algorithm == 1 else list
    assert list(map(canonicalize, actual)) == list(map(canonicalize, expected))


def test_decoding_random_ids_matches_sentencepiece(published):
    rng = random.Random(2)
    candidate_ids = [0, 1, 2, 35, 259, 261, 262, 28705, *range(131, 259, 7)]
    sequences = [rng.choices(candidate_ids, k=rng.randint(0, 6)) for _ in range(2000)]
    ids = np.array([token_id for ids in sequences for token_id in ids])
    decoded = PieceTransducer(PieceModel.parse(published)).decode(
        ids, lengths_to_offsets(list(map(len, sequences)))
    )
    processor = SentencePieceProcessor(model_proto=published)
    assert decoded == [processor.decode(ids) if ids else "" for ids in sequences]


def test_rejects_unsupported_models():
    for model_proto in (
        build_small_model(3, b""),
        build_small_model(1, b"", [("<x>", PieceType.USER_DEFINED)]),
    ):
        with pytest.raises(ValueError, match="supported"):
            PieceModel.parse(model_proto)


def test_dataframe_encode_decode_round_trip(spark):
    texts = [None, "", " two  spaces ", "한😀", "한😀", "word " * 100_000]
    model_path = resolve_tokenizer_path(PIECE_MODEL)
    decoded_df = decode_ids(
        encode_texts(
            with_conflicting_columns(create_documents_df(spark, texts)), model_path
        ),
        model_path,
    )
    assert rows(decoded_df, "doc_id", "decoded", "result") == [
        (doc_id, text or "", "mine") for doc_id, text in enumerate(texts)
    ]
    assert rows(encode_texts(create_documents_df(spark, []), model_path)) == []


def test_decodes_null_and_out_of_range_ids(spark):
    ids_df = table(spark, "ids array<bigint>", [(None,), ([None, 2**40, -1],)])
    assert rows(decode_ids(ids_df, resolve_tokenizer_path(PIECE_MODEL)), "decoded") == [
        ("",),
        (" ⁇ " * 3,),
    ]
