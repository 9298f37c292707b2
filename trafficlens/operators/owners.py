"""Map IP addresses to network owners and classify the owners as domestic or foreign."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bitwise_not,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    lower,
    sequence,
    shiftright,
    struct,
    substring_index,
    when,
)

from trafficlens.execution import evaluate_once, prepare_lookup_table
from trafficlens.functions.addresses import ipv4_to_long, network_size
from trafficlens.functions.text import to_whole_number

# Substrings of Korean ISP names.
DOMESTIC_KEYWORDS = (
    "korea telecom",
    "kt",
    "sk",
    "sk broadband",
    "sktelecom",
    "lg",
    "hanaro",
    "boranet",
    "kornet",
)

# Assigning ranges to the buckets they overlap turns a range join into hash joins. Wide ranges use
# /18 buckets, which adds fewer than 2^18 rows if they are disjoint, and narrow ranges use /26
# buckets. In both cases a bucket holds at most 65 disjoint ranges.
WIDE_BITS = 14
NARROW_BITS = 6
MIN_WIDE_ADDRESSES = 256


def asn_ranges(blocks: DataFrame) -> DataFrame:
    """Convert the valid IPv4 blocks of an owner file to inclusive numeric ranges.

    Host bits are cleared. IPv6 and malformed networks are dropped. Duplicate blocks, overlapping
    blocks and blocks with an invalid ASN are retained.
    """
    network = col("network")
    parsed_block = struct(
        ipv4_to_long(substring_index(network, "/", 1)).alias("address"),
        network_size(network).alias("size"),
    )
    address = col("_block.address")
    size = col("_block.size")
    start = address - address % size
    return (
        evaluate_once(blocks, "_block", parsed_block)
        .where(start.isNotNull())
        .select(
            network,
            start.alias("range_start"),
            (start + size - 1).alias("range_end"),
            to_whole_number(col("autonomous_system_number")).alias("asn"),
            col("autonomous_system_organization").alias("org"),
        )
    )


def owner_precedence() -> list[Column]:
    """Return the sort order for conflicting blocks: narrowest range, then lowest ASN, then name."""
    width = col("range_end") - col("range_start")
    return [asc_nulls_last(sort_key) for sort_key in (width, "asn", "org")]


def address_bucket(col_name: str, bits: int = WIDE_BITS) -> Column:
    """Return the bucket ID for a numeric address column. Narrow buckets have negative IDs."""
    bucket_id = shiftright(col_name, bits)
    return bucket_id if bits == WIDE_BITS else bitwise_not(bucket_id)


def overlapping_buckets(bits: int = WIDE_BITS) -> Column:
    """Return the IDs of all buckets spanned by ``range_start`` through ``range_end``."""
    return sequence(
        address_bucket("range_start", bits), address_bucket("range_end", bits)
    )


def with_buckets(ranges: DataFrame) -> DataFrame:
    """Explode each range into one row per ``bucket`` it is assigned to."""
    is_wide = col("range_end") - col("range_start") >= MIN_WIDE_ADDRESSES - 1
    buckets = when(is_wide, overlapping_buckets(WIDE_BITS)).otherwise(
        overlapping_buckets(NARROW_BITS)
    )
    return ranges.withColumn("bucket", explode(buckets))


def is_domestic(org: Column, keywords: Sequence[str] = DOMESTIC_KEYWORDS) -> Column:
    """Check whether the owner name contains any keyword as a case-insensitive substring."""
    org_name = lower(org)
    return reduce(
        or_, (org_name.contains(keyword.lower()) for keyword in keywords), lit(False)
    )


def disjoint_ranges(blocks: DataFrame) -> DataFrame:
    """Build non-overlapping ranges so that every IPv4 address has at most one owner.

    An address belongs to the block with the nearest start at or before it, if that block contains
    it. Each block is therefore truncated where the next one starts, and an address inside an outer
    block but past a nested one has no owner.

    The next start is first resolved within each /18. Only the first and last block of each /18
    are then sorted in a single partition, whose size is bounded by the address space.
    """
    start = col("range_start")
    start_bucket = address_bucket("range_start")
    bucket_window = Window.partitionBy("_home").orderBy(start, *owner_precedence())
    deduplicated = (
        asn_ranges(blocks)
        .withColumn("_home", start_bucket)
        .withColumn("_previous", lag(start).over(bucket_window))
        .where(~start.eqNullSafe(col("_previous")))
        .withColumn("_next", lead(start).over(bucket_window))
    )
    is_interior = isnotnull("_previous") & isnotnull("_next")
    cross_bucket_window = Window.partitionBy(when(is_interior, start_bucket)).orderBy(
        start
    )
    next_start = coalesce("_next", lead(start).over(cross_bucket_window))
    end = least("range_end", next_start - 1).alias("range_end")
    return deduplicated.select(start, end, "asn", "org")


def build_owner_index(
    blocks: DataFrame, keywords: Sequence[str] = DOMESTIC_KEYWORDS
) -> DataFrame:
    """Build a bucketed index of an owner file's disjoint ranges with an ``is_domestic`` flag."""
    domestic_flag = is_domestic(col("org"), keywords)
    return with_buckets(
        disjoint_ranges(blocks).withColumn("is_domestic", domestic_flag)
    )


def build_owner_lookup(
    blocks: DataFrame, keywords: Sequence[str] = DOMESTIC_KEYWORDS
) -> DataFrame:
    """Materialize the owner index with a known size, to enrich requests without shuffling them."""
    return prepare_lookup_table(build_owner_index(blocks, keywords))


def join_ranges(
    df: DataFrame, ranges: DataFrame, ip_number_col: str, bucket: Column
) -> DataFrame:
    """Left-join each row to the ranges in ``bucket`` that contain its numeric address."""
    in_range = col(ip_number_col).between(col("range_start"), col("range_end"))
    return df.join(ranges, (bucket == col("bucket")) & in_range, "left").drop("bucket")


def with_owner(df: DataFrame, owner_index: DataFrame, address: str = "ip") -> DataFrame:
    """Add ``asn``, ``org`` and ``is_domestic`` without changing the row count.

    Addresses that are not strict IPv4 have no owner and count as foreign. Pass the result of
    :func:`build_owner_lookup`, whose size is known, to avoid shuffling all of them to one task.
    """
    enriched = df.withColumn("_number", ipv4_to_long(col(address)))
    for col_name, bits in (("_wide", WIDE_BITS), ("_narrow", NARROW_BITS)):
        owner = struct("asn", "org", "is_domestic").alias(col_name)
        ranges = owner_index.select("bucket", "range_start", "range_end", owner)
        enriched = join_ranges(
            enriched, ranges, "_number", address_bucket("_number", bits)
        )
        enriched = enriched.drop("range_start", "range_end")
    owner = coalesce("_wide", "_narrow")
    return enriched.select(
        *df.columns,
        owner["asn"].alias("asn"),
        owner["org"].alias("org"),
        coalesce(owner["is_domestic"], lit(False)).alias("is_domestic"),
    )


def ip_owners(requests: DataFrame, owner_index: DataFrame) -> DataFrame:
    """Return each distinct client IP with its numeric value and owner."""
    clients = (
        requests.select("ip")
        .distinct()
        .withColumn("ip_number", ipv4_to_long(col("ip")))
    )
    return with_owner(clients, owner_index).drop("is_domestic")


def exclude_domestic(df: DataFrame) -> DataFrame:
    """Filter to foreign rows, including those with an unknown owner."""
    return df.where(~col("is_domestic"))


def only_domestic(df: DataFrame) -> DataFrame:
    """Filter to domestic rows, the exact complement of :func:`exclude_domestic`."""
    return df.where(col("is_domestic"))


def domestic_split_counts(
    enriched: DataFrame, by: Sequence[str] = ("log_file",)
) -> DataFrame:
    """Count total requests, and the requests and IPs retained and removed by the domestic filter."""
    domestic_flag = col("is_domestic")
    hits = col("count")
    clients = enriched.groupBy(*by, "ip", "is_domestic").count()
    return clients.groupBy(*by).agg(
        F.sum(hits).alias("before_rows"),
        F.sum(when(domestic_flag, 0).otherwise(hits)).alias("after_rows"),
        F.sum(when(domestic_flag, hits).otherwise(0)).alias("domestic_rows"),
        count_if(~domestic_flag).alias("after_ips"),
        count_if(domestic_flag).alias("domestic_ips"),
    )
