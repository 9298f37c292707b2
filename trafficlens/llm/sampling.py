"""Bounded sampling for model fitting, independent of row order and partitioning."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64


def bottom_k_sample(df: DataFrame, size: int) -> pa.Table:
    """Return the ``size`` distinct rows with the smallest hashes, ordered by hash.

    The hash threshold is computed first and then used to filter rows. Ranking full rows directly
    would send ``size`` rows from every task to a single node.
    """
    row_hash = xxhash64(*df.columns)
    bottom_k_df = (
        df.select(row_hash.alias("draw")).distinct().orderBy("draw").limit(size)
    )
    threshold = bottom_k_df.agg(F.max("draw")).first()[0]
    return (
        df.where(row_hash <= lit(threshold))
        .distinct()
        .orderBy(row_hash)
        .limit(size)
        .toArrow()
    )
