"""SentencePiece encoding and decoding of DataFrames using :mod:`~trafficlens.llm.piece_transducer`.

The model file is read once and broadcast. Rows are processed independently, without shuffling or
truncation, so duplicate rows get identical results. Existing output columns are overwritten.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from trafficlens.functions.text import column_named
from trafficlens.llm.arrays import lengths_to_offsets
from trafficlens.llm.batches import sanitize_utf8, with_computed_columns
from trafficlens.llm.piece_model import PieceModel
from trafficlens.llm.piece_transducer import PieceTransducer


def encode_texts(docs: DataFrame, model_path: str, *, text: str = "text") -> DataFrame:
    """Add an ``ids`` column of token ids. Null or empty text yields an empty array."""
    transducer = _broadcast_transducer(docs, model_path)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        return [_to_list_array(*transducer.value.encode(texts))]

    return with_computed_columns(
        docs, sanitize_utf8(text), encode_batch, "ids array<int>"
    )


def decode_ids(df: DataFrame, model_path: str, *, ids: str = "ids") -> DataFrame:
    """Add a ``decoded`` column with the text decoded from the token ids.

    A null array is treated as empty. Null or out-of-vocabulary ids map to the unknown piece, control
    pieces produce no text, and invalid UTF-8 bytes become U+FFFD.
    """
    transducer = _broadcast_transducer(df, model_path)

    def decode_batch(id_lists: pa.Array) -> list[list[str]]:
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return [
            transducer.value.decode(
                id_lists.flatten().fill_null(-1).to_numpy(), offsets
            )
        ]

    return with_computed_columns(df, column_named(ids), decode_batch, "decoded string")


def encode_and_decode(
    docs: DataFrame, model_path: str, *, text: str = "text"
) -> DataFrame:
    """Add both ``ids`` and ``decoded`` in one pass, to check how well each text round-trips."""
    transducer = _broadcast_transducer(docs, model_path)

    def round_trip_batch(texts: pa.Array) -> list:
        ids, offsets = transducer.value.encode(texts)
        return [_to_list_array(ids, offsets), transducer.value.decode(ids, offsets)]

    schema = "ids array<int>, decoded string"
    return with_computed_columns(docs, sanitize_utf8(text), round_trip_batch, schema)


def _broadcast_transducer(df: DataFrame, model_path: str) -> Broadcast:
    model = PieceModel.parse(Path(model_path).read_bytes())
    return df.sparkSession.sparkContext.broadcast(PieceTransducer(model))


def _to_list_array(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids.astype(np.int32))
