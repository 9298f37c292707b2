"""Ranking and running sums over groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lit,
    row_number,
    spark_partition_id,
)

from trafficlens.execution import materialize


def top_per_group(
    df: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based rank in ``position``.

    Spark pushes a small rank limit down to the map tasks, so each task shuffles at most ``n`` rows
    per group regardless of group size.
    """
    position = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= n)


def with_running_sum(
    df: DataFrame,
    output_column: str,
    value: Column,
    by: Sequence[str],
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add the running sum of ``value`` within each group, including the current row.

    Rows are range-partitioned evenly, regardless of group size. Each partition computes a local
    running sum, offset by the group's total in the preceding partitions. The partitions are
    materialized because their boundaries are sampled and must match in both uses. Sampling adds a
    scan of ``df``, so it should be cheap to recompute. Group keys must not be null.
    """
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn("_slice", spark_partition_id())
    )
    keys = [*by, "_slice"]
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*keys)
        .agg(F.sum(value).alias("_carry"))
        .withColumn("_carry", F.sum("_carry").over(preceding_window))
        .where(isnotnull("_carry"))
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.withColumn(output_column, F.sum(value).over(running_window))
        .join(offsets, keys, "left")
        .select(
            *df.columns,
            (col(output_column) + coalesce("_carry", lit(0))).alias(output_column)
        )
    )
