"""Queries that attribute traffic to network owners (ASN and organisation)."""

from pyspark.sql import DataFrame, SparkSession

from trafficlens.execution import create_scratch_folder
from trafficlens.operators import owner_reports, owners
from trafficlens.operators.releases import diff_releases
from trafficlens.plans import owner_store
from trafficlens.plans.ingest import split_domestic
from trafficlens.queries import inputs, sql
from trafficlens.queries.logs import PARSE_REQUESTS_SQL
from trafficlens.queries.reputation import LIST_ENTRIES_SQL
from trafficlens.sources.tables import read_access_log, read_table

_KEYWORDS = "|".join(owners.DOMESTIC_KEYWORDS)


def _ranges_sql(table: str) -> str:
    return f"""
    WITH sizes AS (SELECT bits, 1::BIGINT << (32 - bits) AS size FROM range(33) AS all_bits(bits)),
    masks AS (
        SELECT mask, first(size ORDER BY preference) AS size
        FROM (SELECT 4294967296 - size AS mask, size, 1 AS preference FROM sizes
              UNION ALL SELECT size - 1, size, 2 FROM sizes) GROUP BY mask),
    parts AS (
        SELECT *, split_part(network, '/', 1) AS head, regexp_extract(network, '/(.*)', 1) AS tail,
               {sql.ipv4("head")} AS address, {sql.ipv4("tail")} AS mask,
               try_cast(regexp_extract(if(head = network, '32', tail), '^[0-9]+$') AS INT) AS bits,
               {sql.number("autonomous_system_number")} AS number
        FROM {table}),
    sized AS (
        SELECT parts.*, coalesce(sizes.size, masks.size) AS size
        FROM parts LEFT JOIN sizes USING (bits) LEFT JOIN masks USING (mask))
    SELECT network, address // size * size AS range_start, range_start + size - 1 AS range_end,
           CASE WHEN number = trunc(number) THEN try_cast(number AS BIGINT) END AS asn,
           autonomous_system_organization AS org
    FROM sized WHERE range_start IS NOT NULL"""


def with_owner_sql(
    rows: str, ip_number_expr: str = sql.ipv4("ip"), table: str = "asn_blocks"
) -> str:
    """Build SQL that adds each IP's owner via an as-of join on the nearest block start at or below it."""
    return f"""
    SELECT *, coalesce(regexp_matches(lower(org), '{_KEYWORDS}'), false) AS is_domestic
    FROM (SELECT given.* EXCLUDE (place), if(place <= nearest.range_end, asn, NULL) AS asn,
                 if(place <= nearest.range_end, org, NULL) AS org
          FROM (SELECT *, coalesce({ip_number_expr}, -1) AS place FROM {rows}) given
          ASOF LEFT JOIN (SELECT DISTINCT ON (range_start) * FROM ({_ranges_sql(table)})
                          ORDER BY range_end, asn NULLS LAST, org NULLS LAST) nearest
          ON place >= nearest.range_start)"""


def asn_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert ASN blocks to numeric IPv4 ranges, dropping IPv6 and invalid blocks."""
    return owners.asn_ranges(inputs.blocks(spark, data_dir))


ASN_RANGES_SQL = _ranges_sql("asn_blocks")


def ip_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct client IP with its network owner."""
    return owners.ip_owners(
        inputs.load_requests(spark, data_dir), inputs.owners(spark, data_dir)
    )


CLIENT_HITS_SQL = f"""
SELECT ip, {sql.ipv4("ip")} AS ip_number, count(*) AS hits FROM ({PARSE_REQUESTS_SQL}) GROUP BY ip"""

CLIENT_OWNERS_SQL = with_owner_sql(f"({CLIENT_HITS_SQL})")

IP_OWNERS_SQL = f"SELECT ip, ip_number, asn, org FROM ({CLIENT_OWNERS_SQL})"


def enriched_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every request with its network owner and ``is_domestic`` flag."""
    return inputs.load_enriched_requests(spark, data_dir)


ENRICHED_REQUESTS_SQL = with_owner_sql(f"({PARSE_REQUESTS_SQL})")


def domestic_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write foreign and domestic requests separately and return counts of both per log file."""
    lines_df = read_access_log(spark, data_dir)
    blocks_df = inputs.blocks(spark, data_dir)
    return split_domestic(
        lines_df, blocks_df, create_scratch_folder(spark, "domestic_split")
    )


DOMESTIC_SPLIT_SQL = f"""
SELECT log_file, count(*) AS before_rows, count(*) FILTER (NOT is_domestic) AS after_rows,
       count(*) FILTER (is_domestic) AS domestic_rows,
       count(DISTINCT ip) FILTER (NOT is_domestic) AS after_ips,
       count(DISTINCT ip) FILTER (is_domestic) AS domestic_ips
FROM ({ENRICHED_REQUESTS_SQL}) GROUP BY ALL"""


def owner_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, errors and abuse list matches per network owner."""
    requests_df = inputs.load_requests(spark, data_dir)
    owner_lookup = inputs.owners(spark, data_dir)
    return owner_reports.owner_traffic(
        requests_df, owner_lookup, inputs.entries(spark, data_dir)
    )


OWNER_TRAFFIC_SQL = f"""
SELECT asn, org, is_domestic, count(DISTINCT ip) AS ips, count(*) AS hits,
       sum(bytes)::BIGINT AS bytes, count(*) FILTER (status // 100 = 4) AS cnt_4xx,
       count(*) FILTER (status // 100 = 5) AS cnt_5xx,
       count(DISTINCT ip) FILTER (key_ip IS NOT NULL) AS listed_ips, count(key_ip) AS listed_hits,
       count(*) / sum(count(*)) OVER () AS hit_share
FROM ({ENRICHED_REQUESTS_SQL}) LEFT JOIN ({LIST_ENTRIES_SQL}) ON key_ip = lower(ip)
GROUP BY asn, org, is_domestic"""


def domestic_keyword_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List owners filtered as domestic and their matched keywords, to expose substring false positives."""
    requests_df = inputs.load_requests(spark, data_dir)
    return owner_reports.audit_domestic_keywords(
        requests_df, inputs.blocks(spark, data_dir)
    )


DOMESTIC_KEYWORD_AUDIT_SQL = f"""
SELECT org,
       array_to_string([word FOR word IN split('{_KEYWORDS}', '|') IF contains(lower(org), word)],
                       ',') AS keywords,
       regexp_matches(lower(org), '(^|[^a-z])({_KEYWORDS})($|[^a-z])') AS whole_word,
       count(*) AS ips, sum(hits)::BIGINT AS hits
FROM ({CLIENT_OWNERS_SQL}) WHERE is_domestic GROUP BY org"""


def longest_prefix_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's longest prefix match and whether nested blocks make the standard lookup differ."""
    requests_df = inputs.load_requests(spark, data_dir)
    return owner_reports.longest_prefix_owners(
        requests_df, inputs.blocks(spark, data_dir)
    )


LONGEST_PREFIX_OWNERS_SQL = f"""
SELECT DISTINCT ON (ip) ip, block.asn, block.org,
       (32 - log2(range_end - range_start + 1))::INT AS prefix_length,
       block.asn IS DISTINCT FROM client.asn OR block.org IS DISTINCT FROM client.org AS differs, hits
FROM ({CLIENT_OWNERS_SQL}) client
LEFT JOIN ({ASN_RANGES_SQL}) block ON ip_number BETWEEN range_start AND range_end
WHERE ip_number IS NOT NULL
ORDER BY prefix_length DESC, block.asn NULLS LAST, block.org NULLS LAST"""


def owner_traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hours in which an ASN's traffic far exceeded its trailing 24-hour average."""
    requests_df = inputs.load_requests(spark, data_dir)
    return owner_reports.owner_traffic_spikes(
        requests_df, inputs.owners(spark, data_dir)
    )


OWNER_TRAFFIC_SPIKES_SQL = f"""
WITH clients AS (
    SELECT asn, date_trunc('hour', datetime) AS hour, ip, count(*) AS sent
    FROM ({ENRICHED_REQUESTS_SQL}) WHERE asn IS NOT NULL GROUP BY ALL),
hours AS (
    SELECT asn, hour, sum(sent)::BIGINT AS hits, count(*) AS ips,
           first(ip ORDER BY sent DESC, ip) AS top_ip, max(sent) AS top_ip_hits
    FROM clients GROUP BY ALL),
compared AS (
    SELECT *, (SELECT coalesce(sum(past.hits), 0) FROM hours past
               WHERE past.asn = hours.asn AND past.hour < hours.hour
                 AND past.hour >= hours.hour - INTERVAL 24 HOURS) AS earlier
    FROM hours WHERE hits >= 60)
SELECT asn, hour, hits, earlier / 24 AS baseline, ips, top_ip, top_ip_hits
FROM compared WHERE 24 * hits >= 5 * earlier"""


def asn_release_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP ranges whose owner changes between the current and next ASN releases."""
    next_blocks_df = read_table(spark, data_dir, "asn_blocks_next")
    return diff_releases(inputs.blocks(spark, data_dir), next_blocks_df)


ASN_RELEASE_CHANGES_SQL = f"""
WITH borders AS (
    SELECT DISTINCT unnest([range_start, range_end + 1]) AS border
    FROM (({_ranges_sql("asn_blocks")}) UNION ALL ({_ranges_sql("asn_blocks_next")}))),
turns AS (
    SELECT border, was.asn AS old_asn, was.org AS old_org, now.asn AS new_asn, now.org AS new_org
    FROM ({with_owner_sql("borders", "border")}) was
    JOIN ({with_owner_sql("borders", "border", "asn_blocks_next")}) now USING (border)
    QUALIFY (was.asn, was.org, now.asn, now.org)
        IS DISTINCT FROM lag((was.asn, was.org, now.asn, now.org)) OVER (ORDER BY border))
SELECT border AS range_start, lead(border) OVER (ORDER BY border) - 1 AS range_end,
       range_end - range_start + 1 AS addresses, old_asn, old_org, new_asn, new_org,
       CASE WHEN old_asn IS NULL AND old_org IS NULL THEN 'added'
            WHEN new_asn IS NULL AND new_org IS NULL THEN 'removed' ELSE 'changed' END AS change
FROM turns QUALIFY old_asn IS DISTINCT FROM new_asn OR old_org IS DISTINCT FROM new_org"""


def owner_refresh_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store client owners, apply the next ASN release, and return the clients whose owner changed."""
    store_folder = create_scratch_folder(spark, "owner_store")
    requests_df = inputs.load_requests(spark, data_dir)
    blocks_df = inputs.blocks(spark, data_dir)
    owner_store.store_owners(requests_df, blocks_df, store_folder)
    return owner_store.apply_release(
        read_table(spark, data_dir, "asn_blocks_next"), store_folder
    )


OWNER_REFRESH_MERGE_SQL = f"""
WITH clients AS ({CLIENT_HITS_SQL})
SELECT ip, was.asn AS old_asn, was.org AS old_org, now.asn AS new_asn, now.org AS new_org,
       was.is_domestic AS was_domestic, now.is_domestic, now.hits
FROM ({with_owner_sql("clients")}) was
JOIN ({with_owner_sql("clients", table="asn_blocks_next")}) now USING (ip)
WHERE old_asn IS DISTINCT FROM new_asn OR old_org IS DISTINCT FROM new_org"""
