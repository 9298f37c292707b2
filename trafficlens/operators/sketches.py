"""Approximations using bounded-size sketches, where exact results would shuffle every value."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from trafficlens.execution import prepare_lookup_table, materialize_with_metrics
from trafficlens.functions.addresses import address_join_key
from trafficlens.functions.requests import request_date, request_path, status_class
from trafficlens.functions.times import iso_week
from trafficlens.operators.reputation import JOIN_KEY
from trafficlens.operators.site_health import PERCENTILES

# Base-2 logarithms of HyperLogLog register counts, for standard errors of 0.8 and 1.6 percent.
CLIENT_SKETCH_BITS = 14
PATH_SKETCH_BITS = 12

# The relative rank error of a percentile is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 2000

# Per-task frequent-item sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 64

# These Bloom filter parameters give a false positive rate of about 1 in 1,000.
BLOOM_BITS_PER_KEY = 16
_BLOOM_WORD_COLUMNS = tuple(f"word_{i}" for i in range(8))


def daily_client_sketches(enriched: DataFrame) -> DataFrame:
    """Compute exact hits and a client HLL sketch of at most 16 KB per date and domestic flag."""
    return enriched.groupBy(request_date(), "is_domestic").agg(
        count("*").alias("hits"),
        hll_sketch_agg("ip", CLIENT_SKETCH_BITS).alias("clients"),
    )


def estimate_distinct_ips(sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per date, per ISO week and overall, using only the daily sketches."""
    day = col("request_date")
    periods = array(day.cast("string"), iso_week(day), lit("all"))
    return (
        sketches.withColumn("period", explode(periods))
        .groupBy("period", "is_domestic")
        .agg(
            F.sum("hits").alias("hits"),
            hll_sketch_estimate(hll_union_agg("clients")).alias("approx_ips"),
        )
    )


def estimate_latency_percentiles(requests: DataFrame) -> DataFrame:
    """Estimate response-time percentiles per date and status class, with exact count and maximum."""
    latency = col("response_time_ms")
    estimates = percentile_approx(
        latency, [percent / 100 for percent in PERCENTILES], RANK_ACCURACY
    )
    # Cap at the exact maximum: the sketch stores doubles, which may round very large values up.
    capped = {
        f"p{p}_ms": least(estimates[i], F.max(latency))
        for i, p in enumerate(PERCENTILES)
    }
    return (
        requests.where(latency.isNotNull())
        .groupBy(request_date(), status_class())
        .agg(
            count("*").alias("timed"),
            *(estimate.alias(name) for name, estimate in capped.items()),
            F.max(latency).alias("max_ms"),
        )
    )


def estimate_heavy_hitters(requests: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find IPs and paths with at least ``min_share`` of all requests, and none below half of that.

    The sketches track enough items to keep the error within a quarter of ``min_share``, so the
    cutoff is three quarters of it. The requests are scanned once, and only sketches are shuffled.
    """
    max_tracked = math.ceil(16 / min_share)
    top_k = math.ceil(2 / min_share)
    items = requests.select(
        pmod(spark_partition_id(), lit(MERGE_GROUPS)).alias("group"),
        "ip",
        request_path(),
    ).unpivot("group", ["ip", "path"], "kind", "item")
    combine_expr = f"approx_top_k_combine(sketch, {max_tracked})"
    return (
        items.groupBy("kind", "group")
        .agg(
            expr(f"approx_top_k_accumulate(item, {max_tracked})").alias("sketch"),
            count("*").alias("hits"),
        )
        .groupBy("kind")
        .agg(
            expr(f"approx_top_k_estimate({combine_expr}, {top_k})").alias("top"),
            F.sum("hits").alias("total_requests"),
        )
        .select("kind", inline("top").alias("item", "approx_hits"), "total_requests")
        .where(col("approx_hits") >= 0.75 * min_share * col("total_requests"))
    )


def estimate_path_breadth(requests: DataFrame) -> DataFrame:
    """Return exact hits and approximate counts of distinct paths and distinct 404 paths per client."""

    def estimate_distinct(value: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(value, PATH_SKETCH_BITS))

    # Hash paths first: sketches ignore empty strings, but an empty path must still be counted.
    path_hash = col("path")
    hashed = requests.select("ip", "status", xxhash64(request_path()).alias("path"))
    return hashed.groupBy("ip").agg(
        count("*").alias("hits"),
        estimate_distinct(path_hash).alias("approx_paths"),
        estimate_distinct(when(col("status") == 404, path_hash)).alias(
            "approx_missing_paths"
        ),
    )


def build_bloom_filter(list_entries: DataFrame) -> DataFrame:
    """Build a split-block Bloom filter of the listed keys, as a table with one row per 512-bit block.

    All bits of a key fall in one block, so a membership test is a single equi-join regardless of
    list size. Every row includes the number of ``blocks``, so the stored table is self-contained.
    """
    keys, metrics = materialize_with_metrics(
        list_entries.select(JOIN_KEY), keys=count("*")
    )
    num_blocks = lit(
        max(1, math.ceil(metrics["keys"] * BLOOM_BITS_PER_KEY / 512))
    ).cast("long")
    words = (
        bit_or(mask).alias(word)
        for word, mask in _bloom_bit_masks(col(JOIN_KEY)).items()
    )
    block = pmod(xxhash64(JOIN_KEY), num_blocks).alias("block")
    return keys.groupBy(block).agg(*words, num_blocks.alias("blocks"))


def apply_bloom_filter(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Keep the rows whose ``ip`` may be listed. False positives are possible; false negatives are not."""
    metadata = bloom_filter.select("blocks").first()
    join_condition = pmod(
        xxhash64("_key"), lit(metadata.blocks if metadata else 1)
    ) == col("block")
    for word, mask in _bloom_bit_masks(col("_key")).items():
        join_condition &= mask.bitwiseAND(col(word)) != 0
    keyed = df.withColumn("_key", address_join_key(col("ip")))
    return keyed.join(
        prepare_lookup_table(bloom_filter.drop("blocks")), join_condition, "left_semi"
    ).drop("_key")


def _bloom_bit_masks(key: Column) -> dict[str, Column]:
    """Return the key's bit mask for each word. Only the low six bits of the shift amount are used."""
    one = lit(1).cast("long")
    return {
        word: call_function("shiftleft", one, F.hash(key, lit(seed)))
        for seed, word in enumerate(_BLOOM_WORD_COLUMNS)
    }
