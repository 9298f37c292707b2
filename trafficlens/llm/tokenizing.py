"""Token ids from a ``tokenizers`` file."""

import json
import os
import re
import string
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from trafficlens.llm.arrays import to_binary_array, flatten_bytes, lengths_to_offsets
from trafficlens.llm.batches import sanitize_utf8, with_computed_columns
from trafficlens.llm.word_cache import ID_TYPE, WordCache, byte_pair_indices

WORDS_PER_CALL = 64

# First bytes of the UTF-8 characters that cannot be white space.
_NON_SPACE_BYTES = bytes((*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)))
# Where a text can be cut at a pair of bytes.
_BEFORE, _BETWEEN = 1, 2

_PLAIN_WORD_PATTERN = r"\A [A-Za-z]+\z"
# How a byte-level vocabulary spells a space.
_SPACE_MARKER = "\N{LATIN CAPITAL LETTER G WITH DOT ABOVE}"


def resolve_tokenizer_path(name: str) -> str:
    """The file of that name in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Gives the same ids as the tokenizer alone, without asking it twice about a frequent word.

    A byte-level tokenizer starts afresh at the last white space before a visible character, and at
    punctuation after a letter, so texts are cut there. Any other kind is given whole texts.
    """

    def __init__(self, definition: str):
        self._definition = definition
        self._cache = WordCache()
        settings = json.loads(definition)
        splitter = settings["pre_tokenizer"] or {}
        added = settings["added_tokens"]
        self._is_byte_level = (
            splitter.get("type") == "ByteLevel"
            and splitter.get("use_regex", True)
            and not (splitter["add_prefix_space"] or settings["normalizer"])
            and not any(
                token["lstrip"] or token["rstrip"] or token["single_word"]
                for token in added
            )
            and all(token["content"].split() == [token["content"]] for token in added)
        )
        self._keeps_words_apart = self._is_byte_level and _keeps_words_apart(settings)
        self._cuts = np.zeros((256, 256), np.uint8)
        self._cuts[np.ix_(list(b" \n"), list(_NON_SPACE_BYTES))] = _BEFORE
        self._cuts[
            np.ix_(
                list(string.ascii_letters.encode()), list(string.punctuation.encode())
            )
        ] = _BETWEEN
        for spelled in (list(token["content"].encode()) for token in added):
            self._cuts[:, spelled[0]] = self._cuts[spelled[:-1], spelled[1:]] = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, and each text's offsets."""
        if not self._is_byte_level:
            return self._ask(texts.to_pylist())
        data, offsets = flatten_bytes(texts)
        cuts = self._cuts.take(byte_pair_indices(data))
        gaps = cuts == _BETWEEN
        before = cuts == _BEFORE
        before[offsets[(offsets > 0) & (offsets < len(data))] - 1] = False
        gaps[:-1] |= before[1:]
        return self._cache.encode(data, offsets, gaps, self._encode_words)

    def _ask(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found = [
            one.ids
            for one in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        return np.fromiter(chain.from_iterable(found), ID_TYPE), lengths_to_offsets(
            list(map(len, found))
        )

    def _encode_words(self, words: list[bytes]) -> np.ndarray:
        spelled = pa.array(words, pa.large_binary())
        encoded = np.empty(len(words), object)
        plain = (
            pc.match_substring_regex(spelled, _PLAIN_WORD_PATTERN).to_numpy(False)
            & self._keeps_words_apart
        )
        for chosen, ask in ((plain, self._ask_model), (~plain, self._ask_in_rows)):
            data, borders = flatten_bytes(spelled.filter(chosen))
            ids = ask(data, borders)
            # The words' ids are told apart again by the number of bytes that each stands for.
            places = np.searchsorted(
                lengths_to_offsets(self._token_bytes[ids]), borders
            )
            encoded[chosen] = to_binary_array(
                ids.view(np.uint8), places * ID_TYPE.itemsize
            ).to_numpy(False)
        return encoded

    def _ask_in_rows(self, data: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """A call costs more than a word, so words that start afresh anyway are asked about in a row."""
        first = data[borders[:-1]]
        second = data[np.minimum(borders[:-1] + 1, borders[1:] - 1)]
        joins = self._cuts[first, second] == _BEFORE
        joins[::WORDS_PER_CALL] = False
        runs = pairwise(borders[np.append(~joins, True)].tolist())
        return self._ask([data[start:end].tobytes().decode() for start, end in runs])[0]

    def _ask_model(self, data: np.ndarray, borders: np.ndarray) -> np.ndarray:
        """A space and ASCII letters are never split, so such words are spared the costly splitter."""
        runs = pairwise([*borders[:-1:WORDS_PER_CALL].tolist(), len(data)])
        text = data.tobytes().decode()
        splitter, self._tokenizer.pre_tokenizer = self._tokenizer.pre_tokenizer, None
        try:
            return self._ask(
                [text[start:end].replace(" ", _SPACE_MARKER) for start, end in runs]
            )[0]
        finally:
            self._tokenizer.pre_tokenizer = splitter

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        sizes = {
            number: len(token) for token, number in self._tokenizer.get_vocab().items()
        }
        for number, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[number] = len(token.content.encode())
        return np.array([sizes.get(number, 0) for number in range(max(sizes) + 1)])


def _keeps_words_apart(settings: dict) -> bool:
    """True if the model only merges pairs, and never a letter with the space that follows it."""
    model = settings["model"]
    spanning = re.compile(f"[A-Za-z]{_SPACE_MARKER}")
    by_word = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        model.get("type") == "BPE"
        and not any(map(model.get, by_word))
        and not any(map(spanning.search, model["vocab"]))
        and not any(
            _SPACE_MARKER in token["content"] for token in settings["added_tokens"]
        )
    )


def with_token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    longest: int,
    end_id: int,
    *,
    text: str = "text",
) -> DataFrame:
    """Add ``pieces``: the text's ids and ``end_id``, cut into runs of ``longest`` ids.

    Only the first run may be shorter. Each is a binary of little-endian unsigned 32-bit numbers.
    """
    encoder = TextEncoder(Path(tokenizer_path).read_text(encoding="utf-8"))
    shared = docs.sparkSession.sparkContext.broadcast(encoder)

    def cut(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = shared.value.encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        counts = -(-np.diff(offsets) // longest)
        firsts = lengths_to_offsets(counts)
        following = np.repeat(firsts[1:], counts) - 1 - np.arange(firsts[-1])
        borders = np.append(0, np.repeat(offsets[1:], counts) - longest * following)
        pieces = to_binary_array(ids.view(np.uint8), borders * ID_TYPE.itemsize)
        return [pa.ListArray.from_arrays(firsts.astype(np.int32), pieces)]

    return with_computed_columns(docs, sanitize_utf8(text), cut, "pieces array<binary>")
