"""Apply vectorised functions to a column in Arrow slices of bounded size."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from trafficlens.execution import evaluate_once, unique_column_name
from trafficlens.functions.text import column_named
from trafficlens.session import ship_library

SLICE_SIZE = 1 << 20

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 8 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to Python workers and cap the Arrow batch size unless already configured.

    By default, a batch would hold 10,000 documents in memory in both the JVM and the Python worker.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def sanitize_utf8(column_name: str) -> Column:
    """Cast a column to valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column_named(column_name).cast("string"), lit("")))


def bounded_slices(values: pa.Array, slice_size: int = SLICE_SIZE) -> Iterator[slice]:
    """Return row slices of at most ``slice_size`` bytes or list elements, plus at most one extra row."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    row_sizes = length_fn(values).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((row_sizes.cumsum() - row_sizes) // slice_size, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(values)])


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of ``source``.

    Only ``source`` is serialised to Python, and no shuffle is needed. Existing columns with the same
    names are replaced; all others are preserved.
    """
    prepare_workers(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Python workers are reused, and their memory pools retain memory freed by earlier tasks.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
        for batch in batches:
            for row_slice in bounded_slices(batch, slice_size):
                columns = zip(compute(batch[row_slice]), fields, strict=True)
                arrays = [pa.array(column, field.type) for column, field in columns]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    result_col = unique_column_name(df, "result")
    computed_df = evaluate_once(
        df, result_col, arrow_udf(compute_batches, return_type)(source)
    )
    return computed_df.withColumns(
        {name: col(result_col)[name] for name in return_type.names}
    ).drop(result_col)
