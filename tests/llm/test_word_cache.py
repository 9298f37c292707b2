"""Tests for word cache correctness and the tokenizer fast path. All texts are synthetic."""

import json
import random
import sys
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import prose
from trafficlens.llm.arrays import flatten_bytes
from trafficlens.llm.queries import PACKING_TOKENIZER
from trafficlens.llm.tokenizing import TextEncoder, resolve_tokenizer_path
from trafficlens.llm.word_cache import WordCache


@pytest.fixture
def definition():
    return Path(resolve_tokenizer_path(PACKING_TOKENIZER)).read_text(encoding="utf-8")


def count_cache_misses(cache, texts):
    """Encode the texts as code points, check the round trip and return the number of cache misses."""
    missed_words = []

    def encode_code_points(words):
        missed_words.extend(words)
        return (word.decode().encode("utf-32-le") for word in words)

    data, offsets = flatten_bytes(pa.array(texts))
    ids, id_offsets = cache.encode(
        data, offsets, data[1:] == ord(" "), encode_code_points
    )
    assert [
        ids[start:end].tobytes().decode("utf-32-le")
        for start, end in pairwise(id_offsets)
    ] == texts
    return len(missed_words)


def test_caches_words_without_per_word_objects():
    cache = WordCache()
    texts = [" ".join(map(str, range(20_000)))]
    count_cache_misses(cache, ["a"])
    blocks_before = sys.getallocatedblocks()
    assert count_cache_misses(cache, texts) == 20_000
    assert sys.getallocatedblocks() - blocks_before < 2000
    assert count_cache_misses(cache, texts) < 1000


@pytest.mark.parametrize("slots", [1, 7, 300])
def test_slot_collisions_and_evictions_do_not_corrupt_results(monkeypatch, slots):
    monkeypatch.setattr("trafficlens.llm.word_cache.CACHED_WORDS", slots)
    cache, rng = WordCache(), random.Random(slots)
    words = [
        f" {'a' * length}{suffix}"
        for length in range(36)
        for suffix in ("", "\0", "b", "é")
    ]
    for _ in range(300):
        count_cache_misses(
            cache, ["".join(rng.choices(words, k=rng.choice([0, 1, 3, 200]))), ""]
        )


def test_plain_words_skip_pre_tokenizer(definition, monkeypatch):
    encoder = TextEncoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    original_tokenize = encoder._ask
    pre_tokenizer_inputs = []

    def tokenize_spy(texts):
        pre_tokenizer_inputs.extend(texts if encoder._tokenizer.pre_tokenizer else [])
        return original_tokenize(texts)

    monkeypatch.setattr(encoder, "_ask", tokenize_spy)
    text = f" {prose(0, 200)} café {prose(1, 200)} b2b"
    assert encoder.encode(pa.array([text]))[0].tolist() == tokenizer.encode(text).ids
    assert "".join(pre_tokenizer_inputs) == " café b2b"


def test_merges_do_not_cross_word_boundaries(definition):
    config = json.loads(definition)
    config["model"]["vocab"]["aĠ"] = len(config["model"]["vocab"])
    config["model"]["merges"].insert(0, ["a", "Ġ"])
    modified_definition = json.dumps(config)
    text = " a banana split"
    expected = Tokenizer.from_str(modified_definition).encode(text).ids
    assert (
        TextEncoder(modified_definition).encode(pa.array([text]))[0].tolist()
        == expected
    )
