"""Abuse queries at the subnet and CIDR block level."""

from pyspark.sql import DataFrame, SparkSession

from trafficlens.execution import create_scratch_folder
from trafficlens.operators import prefixes
from trafficlens.plans.blocklist import export_blocklist
from trafficlens.queries import inputs, sql
from trafficlens.queries.flags import CALENDAR_WEEK_FLAGS_SQL
from trafficlens.queries.logs import DATED_REQUESTS_SQL
from trafficlens.queries.owners import CLIENT_HITS_SQL
from trafficlens.queries.reputation import REPUTATION_CLEAN_SQL
from trafficlens.sources.tables import read_table


def blocklist_cidrs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collapse flagged foreign IPs into a minimal set of CIDR blocks for a firewall blocklist."""
    return export_blocklist(
        inputs.load_requests(spark, data_dir),
        inputs.owners(spark, data_dir),
        read_table(spark, data_dir, "reputation"),
        create_scratch_folder(spark, "blocklist"),
    )


BLOCKLIST_CIDRS_SQL = f"""
WITH blocked AS (
    SELECT {sql.ipv4("ip")} AS number, sum(hits_week) AS hits
    FROM ({CALENDAR_WEEK_FLAGS_SQL})
    ANTI JOIN ({REPUTATION_CLEAN_SQL}) ON key_ip = ip AND is_whitelisted = 1
    WHERE NOT is_domestic AND number IS NOT NULL GROUP BY number HAVING max(flags) <> ''),
filled AS (
    SELECT bits, number >> bits << bits AS range_start, count(*) AS addresses, sum(hits) AS hits
    FROM blocked, range(33) AS all_bits(bits)
    GROUP BY bits, range_start HAVING addresses = 1::BIGINT << bits)
SELECT {sql.cidr("range_start", "(32 - bits)")} AS cidr, range_start,
       range_start + addresses - 1 AS range_end, addresses, hits::BIGINT AS hits
FROM filled block ANTI JOIN filled parent
ON parent.bits = block.bits + 1
   AND parent.range_start = block.range_start >> (block.bits + 1) << (block.bits + 1)"""


def subnet_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute behaviour flags per /24 subnet to detect abuse distributed across neighbouring IPs."""
    return prefixes.subnet_flags(inputs.load_requests(spark, data_dir))


SUBNET_FLAGS_SQL = f"""
WITH requests AS (
    SELECT *, regexp_replace(ip, '[0-9]+$', '0/24') AS subnet,
           count(*) OVER (PARTITION BY request_date, ip) AS sent
    FROM ({DATED_REQUESTS_SQL}) WHERE {sql.ipv4("ip")} IS NOT NULL),
members AS (
    SELECT request_date, subnet, count(DISTINCT ip) AS ips, max(sent) AS top_ip_hits
    FROM requests GROUP BY ALL)
SELECT members.*, hits, pct_4xx, pct_5xx, rpm, {sql.flags()} AS flags
FROM members JOIN ({sql.summary("requests", "request_date, subnet")}) USING (request_date, subnet)"""


def heavy_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most specific heavy-hitter IP prefixes without double-counting requests."""
    return prefixes.find_heavy_hitter_prefixes(inputs.load_requests(spark, data_dir))


HEAVY_PREFIXES_SQL = f"""
WITH RECURSIVE clients AS (
    SELECT *, sum(hits) OVER () AS everything FROM ({CLIENT_HITS_SQL}) WHERE ip_number IS NOT NULL),
unclaimed AS (
    SELECT 0 AS bits, ip_number, hits, everything, hits::HUGEINT AS own FROM clients
    UNION ALL
    SELECT bits + 4, ip_number, hits, everything,
           sum(hits) OVER (PARTITION BY ip_number >> (bits + 4))
    FROM unclaimed WHERE bits < 32 AND 1000 * own < everything),
reported AS (
    SELECT DISTINCT bits, ip_number >> bits << bits AS start, own
    FROM unclaimed WHERE 1000 * own >= everything)
SELECT {sql.cidr("start", "(32 - bits)")} AS cidr, 32 - bits AS prefix_length,
       own::BIGINT AS own_hits, sum(hits)::BIGINT AS total_hits, count(*) AS ips
FROM reported JOIN clients ON ip_number >= start AND ip_number < start + (1::BIGINT << bits)
GROUP BY ALL"""
