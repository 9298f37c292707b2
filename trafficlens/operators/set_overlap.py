"""Exact set-similarity joins that avoid comparing every pair of sets.

The input has ``set`` and ``item`` columns; the output has pairs ``set_a < set_b`` with ``size_a``,
``size_b`` and ``shared``. Four optimizations keep the cost proportional to the output size:

* Identical sets are deduplicated before comparison and expanded again at the end.
* Two sets that must share ``k`` items share one that is not among either's ``k - 1`` most common,
  so only rare items generate candidates (prefix filtering; Chaudhuri, Ganti and Kaushik, 2006).
* Per-set bitmaps bound a candidate pair's overlap, so most candidates are pruned before a shuffle.
* Large sets are hash-partitioned into chunks, and join keys with many matches are salted.

Spark estimates table size from compressed file size, which is unreliable for item arrays and
ignores the rows exploded from them. Such tables use sort-merge joins, so they are never collected
on the driver for a broadcast.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from trafficlens.execution import prepare_lookup_table, materialize

ITEMS_PER_CHUNK = 4096
PARTNERS_PER_SLICE = 256


def jaccard_pairs(members: DataFrame, threshold: float, min_size: int = 1) -> DataFrame:
    """Return set pairs whose Jaccard similarity (intersection over union) is at least ``threshold``."""

    def meets_threshold(
        overlap: Column, small_size: Column, large_size: Column
    ) -> Column:
        return overlap / (small_size + large_size - overlap) >= threshold

    return _find_overlapping_pairs(
        members, min_size, 2 * threshold / (1 + threshold), threshold, meets_threshold
    )


def containment_pairs(
    members: DataFrame, threshold: float, min_size: int = 1
) -> DataFrame:
    """Return set pairs whose overlap, as a fraction of the smaller set, is at least ``threshold``."""

    def meets_threshold(
        overlap: Column, small_size: Column, large_size: Column
    ) -> Column:
        return overlap / small_size >= threshold

    return _find_overlapping_pairs(members, min_size, threshold, 0.0, meets_threshold)


def _find_overlapping_pairs(
    members: DataFrame,
    min_size: int,
    min_fraction_small: float,
    min_fraction_large: float,
    meets_threshold: Callable[[Column, Column, Column], Column],
) -> DataFrame:
    members = materialize(members.select("set", "item").distinct())
    sets = materialize(_group_equal_sets(members, min_size))
    distinct_sets = sets.where(col("set") == col("original")).drop("original")
    chunks = materialize(
        _chunk_shared_items(members.join(distinct_sets.hint("merge"), "set"))
    )

    sizes = col("small.size"), col("large.size")
    raw_candidates = _generate_candidate_pairs(
        chunks, min_fraction_small, min_fraction_large
    )
    candidates = raw_candidates.where(
        meets_threshold(_overlap_upper_bound(), *sizes)
    ).distinct()
    pairs = _count_shared_items(candidates, chunks).where(
        meets_threshold(col("shared"), *sizes)
    )
    self_pairs = distinct_sets.where(col("copies") > 1).select(
        _set_sort_key(), _set_sort_key(), "size"
    )
    return _expand_duplicate_sets(pairs.union(self_pairs), sets)


def _set_sort_key() -> Column:
    """Return a struct that identifies a set and sorts smaller sets first."""
    return struct("size", "set", "copies", "bitmap")


def _overlap_upper_bound() -> Column:
    """Return an upper bound on a pair's overlap. Each bit in only one bitmap implies an unshared item."""

    def bound_for_side(side: str, other_side: str) -> Column:
        exclusive_bits = col(f"{side}.bitmap").bitwiseAND(
            bitwise_not(f"{other_side}.bitmap")
        )
        return col(f"{side}.size") - bit_count(exclusive_bits)

    return least(bound_for_side("small", "large"), bound_for_side("large", "small"))


def _group_equal_sets(members: DataFrame, min_size: int) -> DataFrame:
    """Return each set's ``size`` and ``bitmap``, with the lowest ID and count of its identical sets."""
    fingerprint_cols = ["size", "hash_1", "hash_2"]
    sets = (
        members.groupBy("set")
        .agg(
            count("*").alias("size"),
            bit_or(expr("shiftleft(1L, pmod(hash(item), 64))")).alias("bitmap"),
            *(
                bit_xor(xxhash64(lit(seed), "item")).alias(f"hash_{seed}")
                for seed in (1, 2)
            ),
        )
        .where(col("size") >= min_size)
    )
    groups = sets.groupBy(*fingerprint_cols).agg(
        F.min("set").alias("original"), count("*").alias("copies")
    )
    return sets.join(groups, fingerprint_cols).select(
        "set", "size", "bitmap", "original", "copies"
    )


def _chunk_count(size: Column) -> Column:
    """Return a power of two, so each chunk of a larger set maps to exactly one chunk of a smaller set."""
    return F.pow(lit(2), greatest(ceil(log2(size / ITEMS_PER_CHUNK)), lit(0))).cast(
        "int"
    )


def _chunk_shared_items(members: DataFrame) -> DataFrame:
    """Assign IDs to items found in multiple sets and collect them per set and chunk, rarest first."""
    shared_items = (
        members.groupBy("item")
        .agg(count("*").alias("holders"))
        .where(col("holders") > 1)
        .withColumn("id", monotonically_increasing_id())
    )
    chunk = pmod(F.hash("id"), _chunk_count(col("size")))
    return (
        members.join(prepare_lookup_table(shared_items), "item")
        .groupBy(_set_sort_key().alias("owner"), chunk.alias("chunk"))
        .agg(sort_array(collect_list(struct("holders", "id"))).alias("items"))
    )


def _generate_candidate_pairs(
    chunks: DataFrame, min_fraction_small: float, min_fraction_large: float
) -> DataFrame:
    """Generate candidate ``small`` and ``large`` pairs, with one row per shared prefix item.

    At least one chunk of the smaller set must contain its proportional share of the overlap. A
    larger set with multiple chunks skips prefix filtering, because its chunks do not follow the
    global item order.
    """
    size = col("owner.size")
    num_chunks = _chunk_count(col("owner.size"))

    def explode_prefix(side: str, min_overlap: Column) -> DataFrame:
        suffix_length = greatest(ceil(min_overlap - 1e-9), lit(1)) - 1
        prefix_length = greatest(F.size("items") - suffix_length, lit(0)).cast("int")
        return chunks.select(
            col("owner").alias(side), inline(F.slice("items", 1, prefix_length))
        )

    small = explode_prefix("small", size * min_fraction_small / num_chunks)
    large = explode_prefix("large", when(num_chunks == 1, size * min_fraction_large))
    size_filter = col("small.size") >= col("large.size") * min_fraction_large - 1e-9
    return (
        _salted_join(small, large, key="id", partners="holders")
        .where((col("small") < col("large")) & size_filter)
        .select("small", "large")
    )


def _count_shared_items(candidates: DataFrame, chunks: DataFrame) -> DataFrame:
    def select_chunks(side: str) -> DataFrame:
        return (
            chunks.select("owner", "chunk", "items.id")
            .toDF(side, "chunk", f"{side}_ids")
            .hint("merge")
        )

    chunk_indices = sequence(lit(0), _chunk_count(col("large.size")) - 1)
    return (
        candidates.withColumn("chunk", explode(chunk_indices))
        .join(select_chunks("large"), ["large", "chunk"])
        .withColumn("chunk", col("chunk") % _chunk_count(col("small.size")))
        .join(select_chunks("small"), ["small", "chunk"])
        .groupBy("small", "large")
        .agg(F.sum(F.size(array_intersect("small_ids", "large_ids"))).alias("shared"))
    )


def _expand_duplicate_sets(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    for side in ("small", "large"):
        copies = sets.select(
            "original", "copies", struct("set", "size").alias(f"{side}_copy")
        )
        keyed_pairs = pairs.withColumns(
            {"original": pairs[side]["set"], "copies": pairs[side]["copies"]}
        )
        pairs = _salted_join(keyed_pairs, copies, key="original", partners="copies")
    small_copy = col("small_copy")
    large_copy = col("large_copy")
    set_a = least(small_copy, large_copy)
    set_b = greatest(small_copy, large_copy)
    return pairs.where(
        (col("small") != col("large")) | (small_copy < large_copy)
    ).select(
        set_a["set"].alias("set_a"),
        set_b["set"].alias("set_b"),
        set_a["size"].alias("size_a"),
        set_b["size"].alias("size_b"),
        "shared",
    )


def _salted_join(
    left: DataFrame, right: DataFrame, key: str, partners: str
) -> DataFrame:
    """Run a many-to-many join, salting each key by its match count (``partners``, on both sides).

    The partition count is fixed because Spark sizes tasks by input, and the output can be far larger.
    """
    num_salts = ceil(col(partners) / PARTNERS_PER_SLICE)
    salted = left.withColumn("slice", pmod(xxhash64(*left.columns), num_salts))
    salted = salted.repartition(
        left.sparkSession.sparkContext.defaultParallelism, key, "slice"
    )
    replicated = right.withColumn("slice", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated.drop(partners).hint("merge"), [key, "slice"]).drop(
        key, partners, "slice"
    )
