"""Aggregate traffic and blocklists by IP prefix. Only strict IPv4 clients are included."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    least,
    length,
    lit,
    pmod,
    shiftright,
    substring_index,
    when,
)

from trafficlens.execution import materialize_with_metrics
from trafficlens.functions.addresses import (
    block_prefix_length,
    block_size,
    cidr_text,
    ipv4_to_long,
    is_ipv4,
)
from trafficlens.functions.requests import request_date
from trafficlens.operators.flags import Thresholds, behaviour_flags
from trafficlens.operators.traffic import (
    count_hits,
    count_traffic,
    merge_traffic,
    with_rates,
)

PREFIX_LENGTHS = (32, 28, 24, 20, 16, 12, 8, 4, 0)


def subnet_flags(
    requests: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Compute behaviour flags per date and /24 subnet, treating each subnet as a single client."""
    subnet = concat(substring_index("ip", ".", 3), lit(".0/24")).alias("subnet")
    subnets = merge_traffic(
        count_traffic(requests.where(is_ipv4(col("ip"))), [request_date(), "ip"]),
        ["request_date", subnet],
        count("*").alias("ips"),
        F.max("hits").alias("top_ip_hits"),
    )
    metrics = ("ips", "top_ip_hits", "hits", "pct_4xx", "pct_5xx", "rpm")
    flags = behaviour_flags(thresholds).alias("flags")
    return with_rates(subnets).select("request_date", "subnet", *metrics, flags)


def find_heavy_hitter_prefixes(requests: DataFrame, one_in: int = 1000) -> DataFrame:
    """Find hierarchical heavy hitters: the longest prefixes with at least ``1 / one_in`` of requests.

    Prefixes are processed from longest to shortest. ``own_hits`` excludes requests already
    attributed to a more specific reported prefix, so no request is counted twice.
    """
    hits = count_hits(requests.where(is_ipv4(col("ip"))), "ip")
    clients, totals = materialize_with_metrics(
        hits.select(ipv4_to_long(col("ip")).alias("number"), "hits"), hits=F.sum("hits")
    )

    def is_heavy_hitter(hit_count: Column) -> Column:
        return hit_count * one_in >= (totals["hits"] or 0)

    ip_number = col("number")
    prefix_length = col("prefix_length")
    start = col("start")
    # At most ``one_in`` prefixes of each length pass the filter, so the result fits in one partition.
    prefixes = (
        clients.withColumn("prefix_length", explode(lit(list(PREFIX_LENGTHS))))
        .groupBy(
            prefix_length,
            (ip_number - ip_number % block_size(prefix_length)).alias("start"),
        )
        .agg(F.sum("hits").alias("total_hits"), count("*").alias("ips"))
        .where(is_heavy_hitter(col("total_hits")))
        .repartition(1)
        .withColumn("own_hits", lit(0))
    )
    for bits in PREFIX_LENGTHS:
        attributed_hits = F.sum("own_hits").over(
            Window.partitionBy(shiftright(start, 32 - bits))
        )
        residual = col("total_hits") - attributed_hits
        own_hits = when(
            (prefix_length == bits) & is_heavy_hitter(residual), residual
        ).otherwise(col("own_hits"))
        prefixes = prefixes.withColumn("own_hits", own_hits)
    return prefixes.where(col("own_hits") > 0).select(
        cidr_text(start, prefix_length).alias("cidr"),
        prefix_length,
        "own_hits",
        "total_hits",
        "ips",
    )


def collapse_to_cidr_blocks(clients: DataFrame) -> DataFrame:
    """Collapse distinct IPs into the fewest aligned CIDR blocks covering exactly them, summing hits.

    Addresses are merged within their /16, and complete /16 networks are then merged with each
    other. Neither step sorts more than 65,536 rows in one partition.
    """
    blocks = clients.select(
        ipv4_to_long(col("ip")).alias("range_start"), lit(1).alias("addresses"), "hits"
    )
    for host_bits in (0, 16):
        blocks = _merge_cidr_blocks(blocks, host_bits)
    start = col("range_start")
    end = start + col("addresses") - 1
    cidr = cidr_text(start, block_prefix_length(start, end))
    return blocks.select(
        cidr.alias("cidr"), start, end.alias("range_end"), "addresses", "hits"
    )


def _merge_cidr_blocks(blocks: DataFrame, host_bits: int) -> DataFrame:
    """Merge blocks of size ``2**host_bits`` into supernets up to 16 bits wider; others are unchanged."""
    start = col("range_start")
    size = col("addresses")
    partition_key = when(
        size == 2**host_bits, shiftright(start, host_bits + 16)
    ).otherwise(-1 - start)
    row_number = F.row_number().over(Window.partitionBy("_area").orderBy(start))
    runs = blocks.withColumn("_area", partition_key).withColumn(
        "_run", start - row_number * size
    )

    # An aligned block containing ``start`` excludes an address if its size is at most start XOR address.
    # It must exclude the addresses just below and above the contiguous run; 2**32 represents -1.
    run_window = Window.partitionBy("_area", "_run")
    lower_bound = pmod(F.min(start).over(run_window) - 1, lit(2**32 + 1))
    upper_bound = F.max(start + size).over(run_window)
    max_size = least(start.bitwiseXOR(lower_bound), start.bitwiseXOR(upper_bound))
    return (
        runs.withColumn("addresses", block_size(33 - length(F.bin(max_size))))
        .groupBy((start - start % size).alias("range_start"), size)
        .agg(F.sum("hits").alias("hits"))
    )
