"""Traffic reports by network owner, and audits of owner attribution.

Requests are aggregated by IP address first, so each address is looked up once.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    lower,
    struct,
    when,
)

from trafficlens.execution import prepare_lookup_table, materialize_with_metrics
from trafficlens.functions.addresses import block_prefix_length, ipv4_to_long, is_ipv4
from trafficlens.functions.metrics import long_sum, wide_sum
from trafficlens.functions.requests import request_hour
from trafficlens.functions.times import HOUR, clock_seconds
from trafficlens.operators.ordering import top_per_group
from trafficlens.operators.owners import (
    DOMESTIC_KEYWORDS,
    NARROW_BITS,
    WIDE_BITS,
    address_bucket,
    asn_ranges,
    join_ranges,
    only_domestic,
    build_owner_lookup,
    owner_precedence,
    with_buckets,
    with_owner,
)
from trafficlens.operators.reputation import with_list_score
from trafficlens.operators.traffic import busiest_ip, count_hits, count_traffic


def owner_traffic(
    requests: DataFrame, owners: DataFrame, abuse_entries: DataFrame
) -> DataFrame:
    """Aggregate traffic, errors and abuse-listed IPs by owner. All unknown owners share one row."""
    clients = count_traffic(requests, ["ip"], wide_sum("bytes").alias("bytes"))
    is_listed = col("is_listed")
    owner_stats = (
        with_list_score(with_owner(clients, owners), abuse_entries)
        .groupBy("asn", "org", "is_domestic")
        .agg(
            count("*").alias("ips"),
            F.sum("hits").alias("hits"),
            long_sum("bytes").alias("bytes"),
            F.sum("cnt_4xx").alias("cnt_4xx"),
            F.sum("cnt_5xx").alias("cnt_5xx"),
            count_if(is_listed).alias("listed_ips"),
            F.sum(when(is_listed, col("hits")).otherwise(0)).alias("listed_hits"),
        )
    )
    owner_stats, totals = materialize_with_metrics(owner_stats, hits=F.sum("hits"))
    return owner_stats.withColumn("hit_share", col("hits") / lit(totals["hits"]))


def audit_domestic_keywords(
    requests: DataFrame, blocks: DataFrame, keywords: Sequence[str] = DOMESTIC_KEYWORDS
) -> DataFrame:
    """Report the owners excluded by the domestic filter and the keywords they matched.

    ``whole_word`` is false if every match is inside a longer word, indicating a false positive.
    """
    org_name = lower("org")
    lower_keywords = [keyword.lower() for keyword in keywords]
    keyword_pattern = "|".join(rf"\Q{keyword}\E" for keyword in lower_keywords)
    matched_keywords = concat_ws(
        ",", *(when(org_name.contains(keyword), keyword) for keyword in lower_keywords)
    )
    is_whole_word = org_name.rlike(rf"(?<![a-z])(?:{keyword_pattern})(?![a-z])")
    return (
        only_domestic(
            with_owner(count_hits(requests, "ip"), build_owner_lookup(blocks, keywords))
        )
        .groupBy("org")
        .agg(count("*").alias("ips"), F.sum("hits").alias("hits"))
        .select(
            "org",
            matched_keywords.alias("keywords"),
            is_whole_word.alias("whole_word"),
            "ips",
            "hits",
        )
    )


def longest_prefix_owners(requests: DataFrame, blocks: DataFrame) -> DataFrame:
    """Resolve IPv4 owners by longest prefix match; ``differs`` flags mismatches with the standard lookup."""
    clients = count_hits(requests.where(is_ipv4(col("ip"))), "ip")
    standard_owners = with_owner(clients, build_owner_lookup(blocks)).select(
        "ip",
        "hits",
        ipv4_to_long(col("ip")).alias("ip_number"),
        struct("asn", "org").alias("standard"),
    )
    # Deduplicate to one owner per block, so an address matches at most 33 blocks.
    ranges = top_per_group(
        asn_ranges(blocks), ["range_start", "range_end"], owner_precedence(), 1
    )
    buckets = array(
        *(address_bucket("ip_number", bits) for bits in (WIDE_BITS, NARROW_BITS))
    )
    bucketed_clients = standard_owners.withColumn("searched", explode(buckets))
    matches = join_ranges(
        bucketed_clients,
        prepare_lookup_table(with_buckets(ranges)),
        "ip_number",
        col("searched"),
    )
    return top_per_group(matches, ["ip"], owner_precedence(), 1).select(
        "ip",
        "asn",
        "org",
        block_prefix_length(col("range_start"), col("range_end")).alias(
            "prefix_length"
        ),
        (struct("asn", "org") != col("standard")).alias("differs"),
        "hits",
    )


def owner_traffic_spikes(
    requests: DataFrame,
    owners: DataFrame,
    min_hits: int = 60,
    spike_factor: int = 5,
    lookback_hours: int = 24,
) -> DataFrame:
    """Find hours in which an AS sent at least ``spike_factor`` times its baseline traffic.

    The baseline is the mean over the preceding ``lookback_hours``, counting hours without traffic
    as zero. The window runs over one row per AS and hour.
    """
    hits = col("hits")
    hourly_traffic = (
        with_owner(count_hits(requests, request_hour(), "ip"), owners)
        .where(isnotnull("asn"))
        .groupBy("asn", "hour")
        .agg(
            F.sum(hits).alias("hits"),
            count("*").alias("ips"),
            busiest_ip(hits).alias("top_ip"),
            F.max(hits).alias("top_ip_hits"),
        )
    )
    asn_window = Window.partitionBy("asn").orderBy(clock_seconds(col("hour")))
    lookback_hits = coalesce(
        F.sum(hits).over(asn_window.rangeBetween(-lookback_hours * HOUR, -HOUR)), lit(0)
    )
    baseline = (col("before") / lookback_hours).alias("baseline")
    return (
        hourly_traffic.withColumn("before", lookback_hits)
        .where(
            (hits >= min_hits) & (hits * lookback_hours >= spike_factor * col("before"))
        )
        .select("asn", "hour", hits, baseline, "ips", "top_ip", "top_ip_hits")
    )
