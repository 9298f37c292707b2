"""Queries for scanner detection, tool similarity and campaign clustering."""

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import scanners
from trafficlens.queries import inputs, sql
from trafficlens.queries.logs import DATED_REQUESTS_SQL
from trafficlens.queries.reputation import LIST_ENTRIES_SQL
from trafficlens.sources.tables import read_table


def _load_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return scanners.find_probes(read_table(spark, data_dir, "access_log"))


PROBES_SQL = f"SELECT DISTINCT ip, path FROM ({DATED_REQUESTS_SQL}) WHERE status = 404"


def scanner_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paths probed by scanner-like clients, with counts of successful probes."""
    return scanners.scanner_targets(inputs.load_requests(spark, data_dir))


SCANNER_TARGETS_SQL = f"""
WITH requests AS ({DATED_REQUESTS_SQL}),
clients AS (SELECT ip, pct_4xx >= 70 AS scans FROM ({sql.summary("requests", "ip")}))
SELECT path, count(DISTINCT ip) FILTER (scans) AS scanner_ips,
       count(*) FILTER (scans) AS scanner_hits,
       count(*) FILTER (scans AND status // 100 = 2) AS scanner_2xx,
       min(datetime) FILTER (scans) AS first_probe, max(datetime) FILTER (scans) AS last_probe,
       count(*) FILTER (NOT scans) AS other_hits
FROM requests JOIN clients USING (ip) GROUP BY path HAVING scanner_hits > 0"""


def similar_scanners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IP pairs that probably run the same tool, by Jaccard similarity of their probed paths."""
    return scanners.find_similar_scanners(_load_probes(spark, data_dir))


SIMILAR_SCANNERS_SQL = f"""
WITH probes AS (
    SELECT *, count(*) OVER (PARTITION BY ip) AS size FROM ({PROBES_SQL}) QUALIFY size >= 8)
SELECT a.ip AS ip_a, b.ip AS ip_b, count(*) AS shared_paths,
       shared_paths / (a.size + b.size - shared_paths) AS similarity
FROM probes a JOIN probes b USING (path) WHERE a.ip < b.ip
GROUP BY a.ip, b.ip, a.size, b.size HAVING similarity >= 0.5"""


def scanner_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group IPs into campaigns: connected components of IPs linked by shared rare probe paths."""
    return scanners.find_scanner_campaigns(_load_probes(spark, data_dir))


SCANNER_CAMPAIGNS_SQL = f"""
WITH RECURSIVE rare AS (
    SELECT * FROM ({PROBES_SQL}) QUALIFY count(*) OVER (PARTITION BY path) <= 10),
linked AS (
    SELECT a.ip, b.ip AS other FROM rare a JOIN rare b USING (path) WHERE a.ip <> b.ip
    GROUP BY ALL HAVING count(*) >= 3),
reached AS (
    SELECT ip, ip AS origin FROM linked
    UNION SELECT other, origin FROM reached JOIN linked USING (ip))
SELECT ip, min(origin) AS campaign, count(*) AS members, links
FROM reached JOIN (SELECT ip, count(*) AS links FROM linked GROUP BY ip) USING (ip) GROUP BY ALL"""


def abuse_risk_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate known abuse scores to unlisted IPs that probe the same paths."""
    return scanners.propagate_abuse_risk(
        _load_probes(spark, data_dir), inputs.entries(spark, data_dir)
    )


ABUSE_RISK_SPREAD_SQL = f"""
WITH RECURSIVE spread AS (
    SELECT 0 AS step, ip, path, least(greatest(list_score / 100, 0), 1) AS seed, seed AS risk
    FROM ({PROBES_SQL}) LEFT JOIN ({LIST_ENTRIES_SQL}) ON key_ip = lower(ip)
    UNION ALL
    SELECT step + 1, ip, path, seed, seed / 2 + avg(path_risk) OVER (PARTITION BY ip) / 2
    FROM (SELECT *, avg(risk) OVER (PARTITION BY path) AS path_risk FROM spread WHERE step < 10))
SELECT ip, count(*) AS paths, seed, max(risk) AS risk FROM spread WHERE step = 10 GROUP BY ALL"""


def probe_path_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of 404 paths, which serve as signatures of scanning tools."""
    return scanners.find_frequent_path_sets(_load_probes(spark, data_dir))


PROBE_PATH_SETS_SQL = f"""
WITH probes AS ({PROBES_SQL}),
pairs AS (
    SELECT ip, a.path AS path_1, b.path AS path_2
    FROM probes a JOIN probes b USING (ip) WHERE a.path < b.path),
signatures AS (
    SELECT path_1, path_2, path AS path_3 FROM pairs JOIN probes USING (ip) WHERE path_2 < path
    UNION ALL SELECT path_1, path_2, NULL FROM pairs)
SELECT path_1, path_2, path_3, count(*) AS ips, count(*) / probers AS support
FROM signatures, (SELECT count(DISTINCT ip) AS probers FROM probes)
GROUP BY path_1, path_2, path_3, probers HAVING ips >= 3 AND 100 * ips >= probers"""
