"""Compare two releases of the network-owner file across the entire IPv4 address space."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    least,
    lit,
    struct,
    when,
)

from trafficlens.operators.owners import (
    WIDE_BITS,
    address_bucket,
    disjoint_ranges,
    overlapping_buckets,
)

_BUCKET_SIZE = 2**WIDE_BITS
_OWNER_COLUMNS = ("old_asn", "old_org", "new_asn", "new_org")


def diff_releases(old_blocks: DataFrame, new_blocks: DataFrame) -> DataFrame:
    """Return the maximal address ranges whose owner was added, removed or changed.

    Owners are compared per address, so splitting or reformatting a block is not a change.
    A sweep line processes the range boundaries of both releases within each bucket. Only ranges
    touching a bucket edge, at most two per bucket, are then sorted together to merge across buckets.
    """
    start = col("range_start")
    end = col("range_end")
    old_owner = struct(*_OWNER_COLUMNS[:2])
    new_owner = struct(*_OWNER_COLUMNS[2:])
    changed_segments = _sweep_boundaries(old_blocks, new_blocks).where(
        old_owner != new_owner
    )
    is_interior = (start % _BUCKET_SIZE != 0) & ((end + 1) % _BUCKET_SIZE != 0)
    ranges = _merge_adjacent_ranges(changed_segments, col("bucket"))
    ranges = _merge_adjacent_ranges(
        ranges, when(is_interior, address_bucket("range_start"))
    )
    change_type = (
        when(isnull("old_asn") & isnull("old_org"), "added")
        .when(isnull("new_asn") & isnull("new_org"), "removed")
        .otherwise("changed")
    )
    size = (end - start + 1).alias("addresses")
    return ranges.select(start, end, size, *_OWNER_COLUMNS, change_type.alias("change"))


def _range_boundaries(blocks: DataFrame, release: str) -> DataFrame:
    """Emit start and end events for each range per bucket. A start compares greater than an end."""
    bucket_start = col("bucket") * _BUCKET_SIZE
    is_start = col("begins")
    boundary = when(is_start, greatest("range_start", bucket_start)).otherwise(
        least(col("range_end") + 1, bucket_start + _BUCKET_SIZE)
    )
    owner = struct(
        is_start, *(when(is_start, col(name)).alias(name) for name in ("asn", "org"))
    )
    return (
        disjoint_ranges(blocks)
        .withColumn("bucket", explode(overlapping_buckets()))
        .withColumn("begins", explode(lit([True, False])))
        .select("bucket", boundary.alias("range_start"), owner.alias(release))
    )


def _sweep_boundaries(old_blocks: DataFrame, new_blocks: DataFrame) -> DataFrame:
    """Return the segments between consecutive boundaries, each with its owner in both releases."""
    bucket_window = Window.partitionBy("bucket").orderBy("range_start")
    owner_cols = [
        last(release, ignorenulls=True)
        .over(bucket_window)[name]
        .alias(f"{release}_{name}")
        for release in ("old", "new")
        for name in ("asn", "org")
    ]
    end = (lead("range_start").over(bucket_window) - 1).alias("range_end")
    return (
        _range_boundaries(old_blocks, "old")
        .unionByName(_range_boundaries(new_blocks, "new"), allowMissingColumns=True)
        .repartition("bucket")
        .groupBy("bucket", "range_start")
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .select("bucket", "range_start", end, *owner_cols)
        .where(isnotnull("range_end"))
    )


def _merge_adjacent_ranges(ranges: DataFrame, partition_key: Column) -> DataFrame:
    """Merge adjacent ranges that share the same partition key, old owner and new owner."""
    start = col("range_start")
    owners = struct(*_OWNER_COLUMNS)
    window = Window.partitionBy("area").orderBy(start)
    is_adjacent = lag("range_end").over(window) + 1 == start
    extends_previous = is_adjacent & (lag(owners).over(window) == owners)
    return (
        ranges.withColumn("area", partition_key)
        .withColumn("opens", when(extends_previous, None).otherwise(start))
        .withColumn("range_start", F.max("opens").over(window))
        .groupBy("area", start, *_OWNER_COLUMNS)
        .agg(F.max("range_end").alias("range_end"))
    )
