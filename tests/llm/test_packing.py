"""Test packing plans and the round trip between texts and packed sequences."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    generate_edge_case_texts,
    create_documents_df,
    prose,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support import rows, table
from trafficlens.llm.packing import assemble_sequences, split_documents, pack_pieces
from trafficlens.llm.packing_plan import (
    PackingPattern,
    find_best_fit_patterns,
    find_exact_patterns,
    plan_sequences,
)
from trafficlens.llm.queries import PACKING_TOKENIZER
from trafficlens.llm.tokenizing import TextEncoder, resolve_tokenizer_path


def sequences(patterns):
    return sum(pattern.sequences for pattern in patterns)


@settings(max_examples=200, deadline=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12)))
def test_plan_packs_each_piece_once_and_best_fit_matches_reference(counts):
    packed_counts = Counter()
    for pattern in plan_sequences(counts, 30):
        assert sum(pattern.lengths) <= 30
        packed_counts.update(pattern.lengths * pattern.sequences)
    assert packed_counts == counts

    remaining_capacities = []
    for length in sorted(packed_counts.elements(), reverse=True):
        best_fit = min(
            (capacity for capacity in remaining_capacities if capacity >= length),
            default=None,
        )
        if best_fit:
            remaining_capacities.remove(best_fit)
        remaining_capacities.append((best_fit or 30) - length)
    assert sequences(find_best_fit_patterns(counts, 30)) == len(remaining_capacities)


def test_exact_patterns_respect_available_piece_counts():
    assert find_exact_patterns({4: 1, 3: 1}, 10) == ([], {4: 1, 3: 1})
    assert find_exact_patterns({7: 2, 1: 4}, 10) == (
        [PackingPattern((7, 1, 1, 1), 1)],
        {7: 1, 1: 1},
    )


def test_exact_patterns_outperform_best_fit_at_scale():
    counts = {51: 6 * 10**9, 27: 6 * 10**9, 26: 6 * 10**9, 23: 12 * 10**9}
    assert sequences(find_best_fit_patterns(counts, 100)) == 11 * 10**9
    assert sequences(plan_sequences(counts, 100)) == 9 * 10**9


def test_packing_is_near_optimal_for_typical_lengths():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(6.3, 1)) % 2048 + 1 for _ in range(20_000)]
    assert (
        sequences(plan_sequences(Counter(lengths), 2048))
        <= math.ceil(sum(lengths) / 2048) * 1.001
    )


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "word_bpe_49k.json"])
def test_cached_encoding_matches_tokenizer(name, monkeypatch):
    monkeypatch.setattr("trafficlens.llm.word_cache.CACHED_WORDS", 1000)
    path = resolve_tokenizer_path(name)
    encoder = TextEncoder(Path(path).read_text(encoding="utf-8"))
    tokenizer = Tokenizer.from_file(path)
    for texts in (
        generate_edge_case_texts(4000),
        read_sample_column("documents", "text"),
        [""],
        ["a"],
        ["a"],
    ):
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected


def test_documents_round_trip_through_packed_sequences(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    texts = [
        None,
        "",
        " a" * 63,
        " a" * 64,
        " a" * 127,
        prose(0, 20_000),
        *(prose(n, n % 30) for n in range(200)),
    ]
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    docs = with_conflicting_columns(create_documents_df(spark, texts))
    placements_df = pack_pieces(split_documents(docs, path, capacity=64), capacity=64)
    packed = {
        sequence_id: np.frombuffer(ids, "<u4").tolist()
        for sequence_id, ids, _ in rows(assemble_sequences(placements_df))
    }

    restored = defaultdict(list)
    sequence_lengths = Counter()
    for doc_id, piece, start, length, _, sequence_id, offset in rows(placements_df):
        assert start == len(restored[doc_id]) and (piece == 0 or length == 64)
        restored[doc_id] += packed[sequence_id][offset : offset + length]
        sequence_lengths[sequence_id] += length
    tokenizer = Tokenizer.from_file(path)
    assert list(restored.values()) == [
        [*tokenizer.encode(text or "").ids, 0] for text in texts
    ]
    assert (
        sequence_lengths
        == {sequence_id: len(ids) for sequence_id, ids in packed.items()}
        and max(sequence_lengths.values()) == 64
    )


def test_handles_duplicate_rows_null_keys_and_empty_input(spark):
    path = resolve_tokenizer_path(PACKING_TOKENIZER)
    docs = table(spark, DOCUMENTS_SCHEMA, [(1, "a"), (1, "a"), (None, "a")])
    assert rows(
        pack_pieces(split_documents(docs, path)), "doc_id", "sequence_id", "offset"
    ) == [(None, 0, 0), (1, 0, 2), (1, 0, 4)]
    assert (
        rows(pack_pieces(split_documents(create_documents_df(spark, []), path))) == []
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_lengths(length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        plan_sequences({length: 1}, 10)
