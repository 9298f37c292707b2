"""Pack documents into training sequences, splitting only those that exceed the sequence capacity.

Spark counts the pieces of each length. That histogram, which has at most one row per possible
length, is all that :mod:`~trafficlens.llm.packing_plan` needs. Each piece is then assigned to a slot
in the plan by its row number among pieces of the same length.
"""

from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    greatest,
    lit,
    posexplode,
    sort_array,
    struct,
)

from trafficlens.execution import materialize
from trafficlens.functions.text import column_named
from trafficlens.llm.packing_plan import PackingPattern, plan_sequences
from trafficlens.llm.tokenizing import with_token_pieces
from trafficlens.llm.word_cache import ID_TYPE
from trafficlens.operators.ordering import with_running_sum

CAPACITY = 2048


def split_documents(
    docs_df: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = CAPACITY,
    end_id: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize and split documents into rows of ``key``, ``piece`` (0-based), ``start``, ``length`` and ``ids``.

    Each text is tokenized in full and ``end_id`` is appended; a null or empty text yields only that id.
    Documents longer than ``capacity`` are split into full-length pieces, except that the first may be
    shorter. ``ids`` holds little-endian unsigned 32-bit integers. Rows with a null or duplicate key are
    processed normally, and all other columns are dropped.
    """
    docs_df = docs_df.select(
        column_named(key).alias("key"), column_named(text).alias("text")
    )
    pieces_df = with_token_pieces(docs_df, tokenizer_path, capacity, end_id).select(
        "key",
        (F.length(col("pieces")[0]) / ID_TYPE.itemsize).cast("long").alias("first"),
        "pieces",
    )
    pieces_df = pieces_df.select(
        "key", "first", posexplode("pieces").alias("piece", "ids")
    )
    start = greatest(col("first") + (col("piece").cast("long") - 1) * capacity, lit(0))
    length = (F.length("ids") / ID_TYPE.itemsize).cast("long")
    return pieces_df.select(
        col("key").alias(key),
        "piece",
        start.alias("start"),
        length.alias("length"),
        "ids",
    )


def pack_pieces(
    pieces_df: DataFrame,
    *,
    capacity: int = CAPACITY,
    order: Sequence[str] = ("doc_id", "piece"),
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``, replacing any existing columns with those names.

    A ``length`` outside 1 to ``capacity`` raises ``ValueError``. Sequences are numbered from 0 and
    filled contiguously from offset 0. ``order`` breaks ties between pieces of equal length, so the
    result does not depend on partitioning. Duplicate rows each get their own slot. Row numbering for
    a frequent length is spread across tasks. Empty input produces an empty result.
    """
    passthrough_cols = [
        name
        for name in pieces_df.columns
        if name.lower() not in ("sequence_id", "offset")
    ]
    materialized_df = materialize(
        pieces_df.select(
            col("length").cast("long"),
            struct(*map(column_named, passthrough_cols)).alias("piece"),
        )
    )
    counts = dict(materialized_df.groupBy("length").count().collect())
    slots_df = pieces_df.sparkSession.createDataFrame(
        _build_slot_table(plan_sequences(counts, capacity))
    )

    order_cols = [col("piece")[name] for name in order]
    numbered_df = with_running_sum(
        materialized_df, "number", lit(1), ["length"], order_cols
    )
    slot_index = col("number") - 1 - col("pieces_before")
    assigned_df = numbered_df.join(broadcast(slots_df), "length").where(
        slot_index.between(0, col("pieces") - 1)
    )
    return assigned_df.select(
        *(col("piece")[name].alias(name) for name in passthrough_cols),
        (col("first_sequence") + call_function("div", slot_index, col("each"))).alias(
            "sequence_id"
        ),
        (col("first_offset") + slot_index % col("each") * col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and its pieces' start ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    concatenated_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        assigned_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            col("pieces.offset").alias("offsets"),
        )
    )


def _build_slot_table(patterns: Sequence[PackingPattern]) -> pa.Table:
    """Map ranges of piece numbers to sequences and offsets, with one row per pattern and length."""
    rows = []
    assigned_counts = Counter()
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, per_sequence in Counter(pattern.lengths).items():
            rows.append(
                (
                    length,
                    assigned_counts[length],
                    per_sequence * pattern.sequences,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            assigned_counts[length] += per_sequence * pattern.sequences
            offset += per_sequence * length
        sequence_id += pattern.sequences
    column_names = [
        "length",
        "pieces_before",
        "pieces",
        "each",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(rows, np.int64).reshape(-1, len(column_names)).T), column_names
    )
