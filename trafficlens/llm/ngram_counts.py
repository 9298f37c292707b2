"""Compute exact corpus-wide n-gram counts and look them up for the documents containing each n-gram.

The vocabulary and the counts grow with the corpus, so they are never collected or broadcast. As in
Brants et al. (2007), they are sharded and queried in batches:

1. Documents are stored in chunks of about a million tokens, each with its own word dictionary.
2. Each chunk sends every shard one request with the words that hash to it, and receives their ids.
3. Each chunk counts its n-grams of ids and sends them to the shards in the same way.
4. Each shard sums the counts across requests and responds to each with the totals, in request order.

One shuffle therefore handles both aggregation and lookup, and even the most frequent word or n-gram
is sent only once per chunk.
"""

import hashlib
import math
import string
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    collect_list,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from trafficlens.execution import materialize_with_metrics
from trafficlens.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from trafficlens.llm.batches import bounded_slices, prepare_workers

UNKNOWN_ID, END_ID, FIRST_WORD_ID = 1, 2, 3
_MAX_UNHASHED_WORD_BYTES = 64
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SPACE, _PUNCTUATION, _LETTER = range(3)
_BYTE_CLASSES = np.full(256, _LETTER, np.uint8)
_BYTE_CLASSES[list(string.whitespace.encode())] = _SPACE
_BYTE_CLASSES[list(string.punctuation.encode())] = _PUNCTUATION


@dataclass(frozen=True)
class Corpus:
    """The materialized ``chunks`` and each model's token count, including end-of-document tokens."""

    chunks: DataFrame
    target_tokens: int
    all_tokens: int


@dataclass(frozen=True)
class Vocabulary:
    """The ``size`` words shared by both models. ``table`` maps each ``chunk`` to its ``word_ids``."""

    table: DataFrame
    size: int
    id_limit: int

    @property
    def outcomes(self) -> int:
        """The number of tokens a model can predict: all words plus the unknown and end tokens."""
        return self.size + 2


@dataclass(frozen=True)
class Sharding:
    """Key encoding and number of ``shards`` for n-grams up to ``order``.

    An n-gram is encoded in base ``id_limit`` as ``width`` integers of up to ``digits`` ids each.
    """

    order: int
    id_limit: int
    shards: int

    def __post_init__(self):
        if self.order < 1:
            raise ValueError(f"there are no n-grams of order {self.order}")

    @property
    def digits(self) -> int:
        return 63 // (self.id_limit - 1).bit_length()

    @property
    def width(self) -> int:
        return math.ceil(self.order / self.digits)


class Chunk:
    """The n-gram index of a stored chunk that has been joined with its word ids.

    The columns of ``ngrams`` are the distinct n-grams, sorted by shard and value. ``codes[k, p]`` is the
    column index of the ``k + 1`` tokens ending at position ``p``. ``before[p]`` is the position of the
    previous token; for a document's first token it wraps around to the end token, which doubles as the
    start token.
    """

    def __init__(self, row: pa.RecordBatch | pa.Table, sharding: Sharding):
        ids = np.concatenate([[END_ID], *map(unpack, row["word_ids"][0].values)])
        tokens = ids[unpack(row["tokens"][0])]
        self.offsets = lengths_to_offsets(unpack(row["lengths"][0]))
        self.owners = offsets_to_row_indices(self.offsets)
        self.in_target = unpack(row["in_target"][0]).astype(bool)[self.owners]
        self.depth = np.arange(len(tokens)) - self.offsets[self.owners]
        self.before = np.arange(len(tokens)) - 1
        self.before[self.offsets[:-1]] = self.offsets[1:] - 1

        keys = np.zeros((sharding.width, sharding.order, len(tokens)), np.int64)
        for history_length in range(sharding.order):
            part_index, digit = divmod(history_length, sharding.digits)
            keys[part_index, history_length:] += tokens * sharding.id_limit**digit
            keys[:, history_length] *= self.has_history(history_length)
            tokens = tokens[self.before]
        ngrams, codes = _distinct_columns(keys.reshape(sharding.width, -1))
        self.size = ngrams.shape[1]
        value_order = (
            np.argsort(ngrams[0]) if sharding.width == 1 else np.lexsort(ngrams)
        )
        hashes = np.zeros(self.size, np.uint64)
        for key_part in ngrams:
            hashes = (hashes + key_part[value_order].view(np.uint64)) * _HASH_MULTIPLIER
        shard_ids = (hashes >> 32) % sharding.shards
        shard_order = np.argsort(
            shard_ids.astype(np.min_scalar_type(sharding.shards)), kind="stable"
        )
        ranks = np.empty(self.size, np.int32)
        ranks[value_order[shard_order]] = np.arange(self.size)
        self.ngrams = ngrams[:, value_order[shard_order]]
        self.shards = shard_ids[shard_order].astype(np.int64)
        self.codes = ranks[codes].reshape(sharding.order, -1)

    def has_history(self, num_tokens: int) -> np.ndarray:
        """Return a mask of positions preceded by at least ``num_tokens`` tokens, counting the start token."""
        return self.depth + 1 >= num_tokens


def split_tokens(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the case-preserved tokens (words and ASCII punctuation runs) and each text's token offsets."""
    data, offsets = flatten_bytes(texts)
    classes = _BYTE_CLASSES[data]
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(classes[1:], classes[:-1], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = classes[boundaries[:-1]] != _SPACE
    tokens = to_binary_array(data, boundaries).filter(is_token).dictionary_encode()
    return tokens, np.searchsorted(boundaries[:-1][is_token], offsets)


def store_chunks(texts_df: DataFrame, slice_bytes: int) -> Corpus:
    """Tokenize texts and materialize one row per ``chunk`` with its document ``ids``, ``words`` and ``tokens``.

    Words are sorted by hash, so each shard gets a contiguous range. A token is the 1-based index of
    its word, or 0 for the end token appended to each document.
    """
    prepare_workers(texts_df.sparkSession)

    def encode_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _iter_slices(batches, slice_bytes):
            tokens, offsets = split_tokens(batch["text"])
            words = _word_keys(tokens.dictionary)
            hash_order = np.argsort(_hash_words(words))
            ranks = np.empty(len(words), np.int64)
            ranks[hash_order] = np.arange(len(words))
            codes = ranks[tokens.indices.to_numpy()]
            in_target = batch["in_target"].to_numpy(False)
            lengths = np.diff(offsets) + 1
            yield pa.record_batch(
                {
                    "ids": pa.ListArray.from_arrays([0, len(batch)], batch["id"]),
                    "in_target": [pack(in_target)],
                    "lengths": [pack(lengths)],
                    "tokens": [pack(np.insert(codes + 1, offsets[1:], 0))],
                    "words": [_pack_words(words[hash_order])],
                    "counts": [pack(np.bincount(codes))],
                    "target": [lengths[in_target].sum()],
                    "all": [lengths.sum()],
                }
            )

    schema = (
        "ids array<bigint>, in_target binary, lengths binary, tokens binary, words binary, counts binary, "
        "target bigint, all bigint"
    )
    chunks_df = texts_df.mapInArrow(encode_chunks, schema).withColumn(
        "chunk", monotonically_increasing_id()
    )
    chunks_df, metrics = materialize_with_metrics(
        chunks_df, target=F.sum("target"), all=F.sum("all")
    )
    return Corpus(
        chunks_df.drop("target", "all"), metrics["target"] or 0, metrics["all"] or 0
    )


def build_shared_vocabulary(
    corpus: Corpus, min_count: int, num_shards: int
) -> Vocabulary:
    """Assign a unique id to every word occurring at least ``min_count`` times, with no vocabulary size limit."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_single_rows(batches):
            if words := _unpack_words(row["words"][0]):
                shard_ids, starts = np.unique(
                    (_hash_words(words) >> 32) * num_shards >> 32, return_index=True
                )
                shard_slices, counts = list(
                    map(slice, starts, [*starts[1:], None])
                ), unpack(row["counts"][0])
                yield pa.record_batch(
                    {
                        "chunk": pa.repeat(row["chunk"][0], len(shard_ids)),
                        "shard": shard_ids.astype(np.int64),
                        "words": [
                            _pack_words(words[shard_slice])
                            for shard_slice in shard_slices
                        ],
                        "counts": [
                            pack(counts[shard_slice]) for shard_slice in shard_slices
                        ],
                    }
                )

    def assign_word_ids(requests: pa.Table) -> pa.Table:
        # Sort so that a retried task assigns the same ids regardless of the order in which requests arrive.
        requests = requests.sort_by("chunk")
        chunk_words = [
            pa.array(_unpack_words(words), pa.large_binary())
            for words in requests["words"]
        ]
        codes = pa.concat_arrays(chunk_words).dictionary_encode().indices.to_numpy()
        totals = np.bincount(codes, unpack_all(requests["counts"]))
        # Frequent words get small ids, which compress well.
        vocab_codes = np.argsort(-totals, kind="stable")[
            : np.count_nonzero(totals >= min_count)
        ]
        ids = np.full(len(totals), UNKNOWN_ID)
        ids[vocab_codes] = (
            FIRST_WORD_ID
            + np.arange(len(vocab_codes)) * num_shards
            + requests["shard"][0].as_py()
        )
        return pa.table(
            {
                "chunk": requests["chunk"],
                "shard": requests["shard"],
                "ids": list(
                    map(
                        pack,
                        np.split(
                            ids[codes],
                            lengths_to_offsets(list(map(len, chunk_words)))[1:-1],
                        ),
                    )
                ),
                "known": [len(vocab_codes)] + [0] * (len(requests) - 1),
                "last_id": np.full(len(requests), ids.max()),
            }
        )

    words_df = corpus.chunks.select("chunk", "words", "counts")
    requests_df = words_df.mapInArrow(
        build_requests, "chunk bigint, shard bigint, words binary, counts binary"
    )
    schema = "chunk bigint, shard bigint, ids binary, known bigint, last_id bigint"
    responses_df = requests_df.groupBy("shard").applyInArrow(assign_word_ids, schema)
    word_ids_df = (
        responses_df.repartition("chunk")
        .groupBy("chunk")
        .agg(
            sort_array(collect_list(struct("shard", "ids")))["ids"].alias("word_ids"),
            F.sum("known").alias("known"),
            F.max("last_id").alias("last_id"),
        )
    )
    vocab_df, metrics = materialize_with_metrics(
        word_ids_df, size=F.sum("known"), last_id=F.max("last_id")
    )
    id_limit = max((metrics["last_id"] or 0) + 1, FIRST_WORD_ID)
    return Vocabulary(
        vocab_df.select("chunk", "word_ids"), metrics["size"] or 0, id_limit
    )


def with_word_ids(corpus: Corpus, vocabulary: Vocabulary) -> DataFrame:
    """Replace each chunk's words with ``word_ids``. A chunk with only empty texts gets an empty array."""
    chunks_df = corpus.chunks.drop("words", "counts").join(
        vocabulary.table.hint("merge"), "chunk", "left"
    )
    return chunks_df.withColumn("word_ids", coalesce("word_ids", array()))


def count_corpus_ngrams(chunks_df: DataFrame, sharding: Sharding) -> DataFrame:
    """Return the corpus-wide ``target`` and ``all`` counts of the n-grams in each ``chunk`` and ``shard``."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_single_rows(batches):
            chunk = Chunk(row, sharding)
            shard_ids, starts = np.unique(chunk.shards, return_index=True)
            target_counts = np.bincount(
                chunk.codes[:, chunk.in_target].ravel(), minlength=chunk.size
            )
            shard_ngrams = np.split(chunk.ngrams, starts[1:], axis=1)
            yield pa.record_batch(
                {
                    "chunk": pa.repeat(row["chunk"][0], len(shard_ids)),
                    "shard": shard_ids,
                    "steps": [
                        pack(np.diff(ngrams, prepend=0).ravel())
                        for ngrams in shard_ngrams
                    ],
                    "target": list(map(pack, np.split(target_counts, starts[1:]))),
                    "all": list(
                        map(
                            pack, np.split(np.bincount(chunk.codes.ravel()), starts[1:])
                        )
                    ),
                }
            )

    def aggregate_counts(requests: pa.Table) -> pa.Table:
        chunk_ngrams = [
            unpack(deltas).reshape(sharding.width, -1).cumsum(axis=1)
            for deltas in requests["steps"]
        ]
        _, codes = _distinct_columns(np.concatenate(chunk_ngrams, axis=1))
        boundaries = lengths_to_offsets([ngrams.shape[1] for ngrams in chunk_ngrams])[
            1:-1
        ]
        responses = requests.select(["chunk", "shard"])
        for name in ("target", "all"):
            totals = np.bincount(codes, unpack_all(requests[name]))[codes]
            responses = responses.append_column(
                name, pa.array(map(pack, np.split(totals, boundaries)))
            )
        return responses

    requests_df = chunks_df.mapInArrow(
        build_requests,
        "chunk bigint, shard bigint, steps binary, target binary, all binary",
    )
    schema = "chunk bigint, shard bigint, target binary, all binary"
    return requests_df.groupBy("shard").applyInArrow(aggregate_counts, schema)


def shard_count(corpus: Corpus, order: int, ngrams_per_shard: int) -> int:
    """Return the number of shards needed for about ``ngrams_per_shard`` each, assuming all n-grams are distinct."""
    return max(math.ceil(corpus.all_tokens * order / ngrams_per_shard), 1)


def pack(numbers: np.ndarray) -> bytes:
    """Compress integers with Zstandard, byte-shuffling them first so their many zero bytes compress well."""
    return zstandard.compress(
        numbers.astype("<i8").view(np.uint8).reshape(-1, 8).T.tobytes(), 1
    )


def unpack(packed: pa.BinaryScalar) -> np.ndarray:
    """Decompress integers encoded by :func:`pack`."""
    byte_planes = np.frombuffer(zstandard.decompress(packed.as_buffer()), np.uint8)
    return np.ascontiguousarray(byte_planes.reshape(8, -1).T).view("<i8").ravel()


def unpack_all(column: pa.ChunkedArray) -> np.ndarray:
    """Unpack every value in a column and concatenate the results."""
    return np.concatenate(list(map(unpack, column)))


def _word_keys(words: pa.Array) -> np.ndarray:
    """Return words as bytes, replacing long ones with ``#`` plus a digest, which cannot collide with a token."""
    keys = words.to_numpy(False, writable=True)
    for i in np.flatnonzero(
        pc.binary_length(words).to_numpy() > _MAX_UNHASHED_WORD_BYTES
    ):
        keys[i] = b"#" + hashlib.sha256(keys[i]).hexdigest().encode()
    return keys


def _hash_words(words: Collection[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def _pack_words(words: Collection[bytes]) -> bytes:
    return zstandard.compress(b" ".join(words), 1)


def _unpack_words(packed: pa.BinaryScalar) -> list[bytes]:
    return zstandard.decompress(packed.as_buffer()).split()


def _distinct_columns(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct columns of a matrix and each input column's index into them."""
    encoded = pa.array(keys[0]).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()[None]
    for row in keys[1:]:
        encoded_row = pa.array(row).dictionary_encode()
        pairs = (
            encoded.indices.to_numpy().astype(np.int64) * len(encoded_row.dictionary)
            + encoded_row.indices.to_numpy()
        )
        encoded = pa.array(pairs).dictionary_encode()
        prefix_codes, row_codes = np.divmod(
            encoded.dictionary.to_numpy(), len(encoded_row.dictionary)
        )
        distinct = np.vstack(
            [distinct[:, prefix_codes], encoded_row.dictionary.to_numpy()[row_codes]]
        )
    return distinct, encoded.indices.to_numpy()


def _iter_single_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch.slice(i, 1) for batch in batches for i in range(len(batch)))


def _iter_slices(
    batches: Iterator[pa.RecordBatch], slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in bounded_slices(batch["text"], slice_bytes)
    )
