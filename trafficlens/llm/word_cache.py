"""Tokenize each distinct word once and reassemble each text's token ids from the cached results."""

from collections.abc import Callable, Iterable
from functools import cached_property

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from trafficlens.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

ID_TYPE = np.dtype("<u4")
CACHED_WORDS = 650_000
CACHED_IDS_PER_WORD = 6
MAX_CACHED_WORD_BYTES = 32

EncodeWords = Callable[[list[bytes]], Iterable[bytes]]

# A cache entry: the zero-padded word, its byte length, and the count and start offset of its token ids.
_ENTRY_DTYPE = np.dtype(
    [
        ("key", "u8", MAX_CACHED_WORD_BYTES // 8),
        ("size", "i4"),
        ("count", "i4"),
        ("start", "i8"),
    ]
)
_MASKS = (
    np.tri(MAX_CACHED_WORD_BYTES + 1, MAX_CACHED_WORD_BYTES, -1, np.uint8) * 0xFF
).view(np.uint64)
_HASH_MULTIPLIERS = (
    np.random.default_rng(0).integers(
        1 << 64, size=MAX_CACHED_WORD_BYTES // 8, dtype=np.uint64
    )
    | 1
)


def byte_pair_indices(data: np.ndarray) -> np.ndarray:
    """Return the index of each adjacent byte pair in a flattened 256 x 256 lookup table."""
    return data[:-1].astype(np.uint16) << 8 | data[1:]


class WordCache:
    """A fixed-size, direct-mapped cache from words to token ids, with vectorized lookups.

    Each word hashes to a single slot and evicts any previous entry; lookups compare the full key.
    Token ids are stored in a ring buffer, and a word whose ids were overwritten is a cache miss.
    """

    def __init__(self):
        self._written = 0

    def encode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        split_mask: np.ndarray,
        encode_words: EncodeWords,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of UTF-8 texts and each text's offsets.

        ``split_mask`` marks the adjacent byte pairs that can be split without changing the token
        ids. A word is the span between two split points. ``encode_words`` encodes uncached words
        as :data:`ID_TYPE` bytes.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()
        id_bytes, byte_offsets = flatten_bytes(
            self._look_up(words.dictionary, encode_words).take(words.indices)
        )
        return (
            id_bytes.view(ID_TYPE),
            byte_offsets[np.searchsorted(word_offsets, offsets)] // ID_TYPE.itemsize,
        )

    def _look_up(self, words: pa.Array, encode_words: EncodeWords) -> pa.Array:
        keys, sizes = _build_cache_keys(words)
        slots = ((keys @ _HASH_MULTIPLIERS >> 32) * len(self._entries) >> 32).astype(
            np.intp
        )
        entries = self._entries.take(slots)
        is_hit = (entries["size"] == sizes) & (
            entries["start"] >= self._written - len(self._ring)
        )
        for cached_part, lookup_part in zip(entries["key"].T, keys.T):
            is_hit &= cached_part == lookup_part
        hits = np.flatnonzero(is_hit)
        misses = np.flatnonzero(~is_hit)

        counts = entries["count"][hits]
        ids = self._ring.take(
            concat_ranges(entries["start"][hits] % len(self._ring), counts), mode="wrap"
        )
        cached = to_binary_array(
            ids.view(np.uint8), lengths_to_offsets(counts) * ID_TYPE.itemsize
        )
        encoded = pa.array(
            encode_words(words.take(misses).to_numpy(False).tolist()), pa.large_binary()
        )
        is_cacheable = sizes[misses] <= MAX_CACHED_WORD_BYTES
        cacheable = misses[is_cacheable]
        self._remember(
            slots[cacheable],
            keys[cacheable],
            sizes[cacheable],
            encoded.filter(is_cacheable),
        )

        order = np.empty(len(words), np.intp)
        order[np.concatenate((hits, misses))] = np.arange(len(words))
        return pa.concat_arrays([cached, encoded]).take(order)

    def _remember(
        self, slots: np.ndarray, keys: np.ndarray, sizes: np.ndarray, encoded: pa.Array
    ) -> None:
        data, offsets = flatten_bytes(encoded)
        offsets //= ID_TYPE.itemsize
        entries = np.empty(len(slots), _ENTRY_DTYPE)
        entries["key"], entries["size"] = keys, sizes
        entries["count"], entries["start"] = (
            np.diff(offsets),
            self._written + offsets[:-1],
        )
        self._entries.put(slots, entries)
        self._written += int(offsets[-1])
        ids = data.view(ID_TYPE)[-len(self._ring) :]
        self._ring[
            np.arange(self._written - len(ids), self._written) % len(self._ring)
        ] = ids

    @cached_property
    def _entries(self) -> np.ndarray:
        return np.zeros(CACHED_WORDS, _ENTRY_DTYPE)

    @cached_property
    def _ring(self) -> np.ndarray:
        return np.zeros(CACHED_WORDS * CACHED_IDS_PER_WORD, ID_TYPE)


def _build_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's zero-padded prefix as uint64 values, and its full length in bytes."""
    data, offsets = flatten_bytes(words)
    sizes = np.diff(offsets)
    prefixes = sliding_window_view(
        np.pad(data, (0, MAX_CACHED_WORD_BYTES)), MAX_CACHED_WORD_BYTES
    )[offsets[:-1]]
    return prefixes.view(np.uint64) & _MASKS.take(sizes, axis=0, mode="clip"), sizes
