"""A SentencePiece model compiled into weighted finite-state transducers.

A text is encoded by the shortest path, in the tropical semiring, through the composition

    text . normaliser . (pieces | byte fallback)* . pair filter

which is expanded lazily. In a unigram model, a piece's weight is its negated score. BPE scores are
merge ranks and cannot be summed. However, a sequence of pieces is a valid BPE tokenization if and
only if every adjacent pair is (Berglund, Martens and van der Merwe, 2024), so for BPE the pair
filter gives invalid pairs infinite weight, leaving exactly one finite path.
"""

import math
import re
import struct
from collections.abc import Iterator
from functools import cached_property, lru_cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trafficlens.llm.arrays import flatten_bytes
from trafficlens.llm.piece_model import SPACE_MARK, PieceType, PieceModel
from trafficlens.llm.word_cache import WordCache, byte_pair_indices

UNKNOWN_PENALTY = 10.0
PAIR_CACHE_SIZE = 1 << 18
# Start-of-text sentinel. This byte never occurs in valid UTF-8.
TEXT_START = 0xFF
_START, _WORD, _GAP = range(3)
_EMIT = "emit"
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class Normaliser:
    """Applies the model's character map, then a three-state machine to escape and collapse spaces."""

    def __init__(self, model: PieceModel):
        prefix = SPACE_MARK * model.adds_prefix
        if model.squeezes_spaces:
            on_space = [("", _START), ("", _GAP), ("", _GAP)]
        else:
            on_space = [
                (prefix + SPACE_MARK, _WORD),
                (SPACE_MARK, _WORD),
                (SPACE_MARK, _WORD),
            ]
        # Indexed by state: (output, next state) for a space, and the prefix for any other character.
        self._on_space = on_space
        self._before_others = (prefix, "", SPACE_MARK)
        trie_end = 4 + int.from_bytes(model.character_map[:4], "little")
        self._units = np.frombuffer(model.character_map[4:trie_end], "<u4").tolist()
        self._replacements = model.character_map[trie_end:]

    def apply(self, word: bytes) -> str:
        """Normalise a segment that either starts a text or is not preceded by a space.

        Non-space characters are copied through, so each run of them is processed in one step.
        """
        state = _START if word[0] == TEXT_START else _WORD
        output = ""
        word = word[state == _START :]
        runs = (
            (b"".join(self._mapped(word)) if self._units else word).decode().split(" ")
        )
        for follows_space, run in enumerate(runs):
            if follows_space:
                emitted, state = self._on_space[state]
                output += emitted
            if run:
                output += self._before_others[state] + run
                state = _WORD
        return output

    def _mapped(self, word: bytes) -> Iterator[bytes]:
        """Apply the character map by longest match. It is stored as a double-array trie over bytes."""

        def child_offset(unit: int) -> int:
            return unit >> 10 << ((unit & 0x200) >> 6)

        start = 0
        while start < len(word):
            state = child_offset(self._units[0])
            end = start + 1
            output = word[start : start + 1]
            for pos in range(start, len(word)):
                unit = self._units[state ^ word[pos]]
                if unit & 0x800000FF != word[pos]:
                    break
                state ^= word[pos] ^ child_offset(unit)
                if unit & 0x100:
                    offset = self._units[state] & 0x7FFFFFFF
                    end = pos + 1
                    output = self._replacements[
                        offset : self._replacements.index(0, offset)
                    ]
            yield output
            start = end


class Lexicon:
    """A trie of pieces whose final states emit a token id and return to the root.

    An out-of-vocabulary character takes the fallback arc from the root, which emits its byte ids,
    or the unknown id if the model has no byte pieces.
    """

    def __init__(self, model: PieceModel):
        self._root = {}
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        for piece_id, piece in enumerate(model.pieces):
            if piece.kind == PieceType.NORMAL:
                state = self._root
                for char in piece.text:
                    state = state.setdefault(char, {})
                state[_EMIT] = (piece.text, 0.0 if model.merges_pairs else -piece.score)
                self._ids[piece.text], self._scores[piece.text] = piece_id, piece.score
            elif piece.kind == PieceType.BYTE:
                self._byte_ids[piece.byte] = piece_id
            elif piece.kind == PieceType.UNKNOWN:
                self._unknown_id = piece_id
        self._longest = max(map(len, self._ids), default=1)
        if model.merges_pairs:
            self._fallback_weight = 0.0
            self._pair_weight = lru_cache(PAIR_CACHE_SIZE)(
                partial(_merge_penalty, self._scores)
            )
        else:
            self._fallback_weight = UNKNOWN_PENALTY - min(
                self._scores.values(), default=0.0
            )
            self._pair_weight = lambda before, piece: 0.0

    def shortest_path(self, word: str) -> list[int]:
        """Return the token ids on the minimum-weight path for a normalised word.

        The composition is acyclic, so one pass relaxes all arcs. The filter's state is the last
        piece, and since each prefix has a single finite path, one state per position is enough.
        """
        pair_weight = self._pair_weight
        distance = [0.0] + [math.inf] * len(word)
        last_pieces = [""] * (len(word) + 1)
        for start, first_char in enumerate(word):
            prefix_weight = distance[start]
            prev_piece = last_pieces[start]
            state = self._root
            end = start
            if first_char not in self._ids:
                state = {
                    first_char: {
                        **state.get(first_char, {}),
                        _EMIT: (first_char, self._fallback_weight),
                    }
                }
            for char in word[start : start + self._longest]:
                if char not in state:
                    break
                state, end = state[char], end + 1
                if _EMIT in state:
                    piece, weight = state[_EMIT]
                    weight += prefix_weight
                    if weight < distance[end]:
                        weight += pair_weight(prev_piece, piece)
                    if weight < distance[end]:
                        distance[end], last_pieces[end] = weight, piece
        return self._read_back(last_pieces)

    def _read_back(self, last_pieces: list[str]) -> list[int]:
        ids, end = [], len(last_pieces) - 1
        while end:
            piece = last_pieces[end]
            if piece in self._ids:
                ids.append(self._ids[piece])
            elif self._byte_ids:
                ids.extend(self._byte_ids[byte] for byte in reversed(piece.encode()))
            elif ids[-1:] != [self._unknown_id]:
                ids.append(self._unknown_id)
            end -= len(piece)
        return ids[::-1]


class PieceTransducer:
    """Batch encoder and decoder. It is serialized uncompiled and compiled lazily on each worker."""

    def __init__(self, model: PieceModel):
        self._model, self._cache = model, WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets. Each distinct word is encoded once."""
        data, offsets = flatten_bytes(pc.replace_substring(texts, SPACE_MARK, " "))
        delimited = np.insert(data, offsets[:-1], TEXT_START)
        split_mask = self._meeting_points.take(byte_pair_indices(delimited))
        return self._cache.encode(
            delimited, offsets + np.arange(len(offsets)), split_mask, self._encode_words
        )

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode token ids into texts. Out-of-vocabulary ids map to the unknown piece."""
        piece_bytes, has_prefix, unknown_id = self._inverse
        ids = np.where((ids >= 0) & (ids < len(piece_bytes)), ids, unknown_id)
        data, piece_offsets = flatten_bytes(piece_bytes.take(ids))
        text_offsets = piece_offsets[offsets]
        first_nonempty = (
            np.searchsorted(piece_offsets, text_offsets[:-1], side="right") - 1
        )
        skip_prefix = np.append(has_prefix[ids], False)[first_nonempty]
        # Control pieces emit no bytes, but a multi-byte character must not span one.
        control_offsets = piece_offsets[:-1][np.diff(piece_offsets) == 0]
        splits_by_text = np.split(
            control_offsets,
            np.searchsorted(control_offsets, text_offsets[1:-1], side="right"),
        )
        texts = []
        for start, splits, end in zip(
            text_offsets[:-1] + skip_prefix, splits_by_text, text_offsets[1:]
        ):
            segments = pairwise([start, *splits[splits > start], end])
            texts.append(
                "".join(_decode_utf8(data[lo:hi].tobytes()) for lo, hi in segments)
            )
        return texts

    def _encode_words(self, words: list[bytes]) -> Iterator[bytes]:
        normaliser, lexicon = self._compiled
        for word in words:
            ids = lexicon.shortest_path(normaliser.apply(word))
            yield struct.pack(f"<{len(ids)}I", *ids)

    @cached_property
    def _compiled(self) -> tuple[Normaliser, Lexicon]:
        return Normaliser(self._model), Lexicon(self._model)

    @cached_property
    def _meeting_points(self) -> np.ndarray:
        """Mask of byte pairs that are safe split points, where all paths converge on one state.

        A split is safe when no piece contains the pair and the normaliser has no pending output.
        """
        model = self._model
        can_split = np.ones((256, 256), bool)
        space = ord(" ")
        for piece in model.pieces:
            if piece.kind == PieceType.NORMAL:
                for pair in pairwise(piece.text.replace(SPACE_MARK, " ").encode()):
                    can_split[pair] = False
        if model.character_map or all(
            piece.kind != PieceType.BYTE for piece in model.pieces
        ):
            # Characters may be remapped or merged as unknown, so only split at an in-vocabulary space.
            space_in_vocab = any(piece.text == SPACE_MARK for piece in model.pieces)
            space_resets_state = not model.character_map or (
                model.squeezes_spaces and model.adds_prefix
            )
            space_starts_words = np.delete(can_split[:, space], space).all()
            can_split[:] = False
            can_split[:, space] = (
                space_in_vocab and space_resets_state and space_starts_words
            )
        can_split[:, 0x80:0xC0] = can_split[TEXT_START] = can_split[space] = False
        return can_split

    @cached_property
    def _inverse(self) -> tuple[pa.Array, np.ndarray, int]:
        """Decoding tables: bytes per id, whether each id has a strippable prefix space, and the unknown id."""
        model, piece_bytes = self._model, []
        special_texts = {PieceType.CONTROL: "", PieceType.UNKNOWN: model.unknown_text}
        for piece in model.pieces:
            text = special_texts.get(piece.kind, piece.text.replace(SPACE_MARK, " "))
            piece_bytes.append(
                bytes([piece.byte]) if piece.kind == PieceType.BYTE else text.encode()
            )
        strip_prefix = model.adds_prefix or model.squeezes_spaces
        has_prefix = np.array(
            [
                strip_prefix and piece.text.startswith(SPACE_MARK)
                for piece in model.pieces
            ]
        )
        unknown_id = [piece.kind for piece in model.pieces].index(PieceType.UNKNOWN)
        return pa.array(piece_bytes, pa.large_binary()), has_prefix, unknown_id


def _merge_penalty(scores: dict[str, float], before: str, piece: str) -> float:
    """Return 0 if running BPE on the concatenated pieces reproduces them, otherwise infinity."""
    symbols = list(before + piece)
    while len(symbols) > 1:
        merge_scores = [
            scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
        ]
        if max(merge_scores) == -math.inf:
            break
        best = merge_scores.index(max(merge_scores))
        symbols[best : best + 2] = [symbols[best] + symbols[best + 1]]
    return 0.0 if symbols == ([before, piece] if before else [piece]) else math.inf


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub(
            "\N{REPLACEMENT CHARACTER}", data.decode(errors="surrogateescape")
        )
