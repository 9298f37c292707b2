"""IP address expressions: IPv4 integer conversion, CIDR blocks, join keys and normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bit_count,
    concat,
    format_string,
    length,
    lit,
    lower,
    lpad,
    overlay,
    regexp_extract,
    repeat,
    shiftright,
    split,
    substring_index,
    transform,
    when,
)

from trafficlens.functions.text import strip

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"\A{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
_HEX_GROUPS = r"[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,7}"
_IPV6 = rf"\A(?:{_HEX_GROUPS}|(?:{_HEX_GROUPS})?::(?:{_HEX_GROUPS})?)\z"


def address_join_key(address: Column) -> Column:
    """Trim and lowercase an address for use as a join key across sources."""
    return lower(strip(address))


def is_ipv4(text: Column) -> Column:
    """Check for four decimal octets from 0 to 255, without leading zeros or padding."""
    return text.rlike(_IPV4)


def ipv4_to_long(text: Column) -> Column:
    """Convert a strict IPv4 address to its unsigned integer value; null for any other text."""
    a, b, c, d = (
        substring_index(substring_index(text, ".", position), ".", -1).try_cast("long")
        for position in (1, 2, 3, 4)
    )
    return when(is_ipv4(text), ((a * 256 + b) * 256 + c) * 256 + d)


def cidr_text(start: Column, prefix_length: Column) -> Column:
    """Format a block's start address and prefix length in CIDR notation, e.g. ``10.1.2.8/30``."""
    octets = [shiftright(start, bits) % 256 for bits in (24, 16, 8, 0)]
    return format_string("%d.%d.%d.%d/%d", *octets, prefix_length)


def block_size(prefix_length: Column) -> Column:
    """Return the number of addresses in a block with this prefix length."""
    return F.pow(lit(2), 32 - prefix_length).cast("long")


def block_prefix_length(start: Column, end: Column) -> Column:
    """Return the prefix length of the aligned block from ``start`` to ``end``."""
    return 32 - bit_count(end - start)


def network_size(network: Column) -> Column:
    """Return the number of addresses in a network; null if its mask is invalid.

    The mask after the slash is parsed as a prefix length, a dotted netmask or a dotted host mask,
    in that order. An address without a slash has size 1.
    """
    mask = regexp_extract(network, r"(?s)/(.*)", 1)
    mask_value = ipv4_to_long(mask)
    netmask_size = 2**32 - mask_value
    hostmask_size = mask_value + 1
    return (
        when(~network.contains("/"), 1)
        .when(
            mask.rlike(r"\A0*(?:[12]?[0-9]|3[0-2])\z"), block_size(mask.try_cast("int"))
        )
        .when(bit_count(netmask_size) == 1, netmask_size)
        .when(bit_count(hostmask_size) == 1, hostmask_size)
    )


def to_hex_groups(key: Column) -> Column:
    """Rewrite the dotted IPv4 suffix of an address key as two hex groups.

    Plain IPv4 becomes IPv4-mapped IPv6 (``::ffff:``). Text without a strict IPv4 suffix is unchanged.
    """
    suffix = substring_index(key, ":", -1)
    prefix = when(key == suffix, "::ffff:").otherwise(
        regexp_extract(key, r"(?s)\A.*:", 0)
    )
    digits = format_string("%08x", ipv4_to_long(suffix))
    groups = overlay(digits, lit(":"), 5, 0)
    return when(is_ipv4(suffix), concat(prefix, groups)).otherwise(key)


def ipv6_digits(groups: Column) -> Column:
    """Expand lowercase IPv6 hex groups, with at most one ``::``, to 32 digits; null if invalid."""

    def pad_groups(part: Column) -> Column:
        non_empty_groups = array_remove(split(part, ":"), "")
        return array_join(
            transform(non_empty_groups, lambda group: lpad(group, 4, "0")), ""
        )

    head = pad_groups(substring_index(groups, "::", 1))
    tail = pad_groups(substring_index(groups, "::", -1))
    zero_count = 32 - length(head) - length(tail)
    expanded = when(zero_count > 0, concat(head, repeat(lit("0"), zero_count), tail))
    uncompressed = when(length(head) == 32, head)
    return when(
        groups.rlike(_IPV6),
        when(groups.contains("::"), expanded).otherwise(uncompressed),
    )
