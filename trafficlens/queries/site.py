"""Site-wide queries: visitors, outages, endpoint health and traffic totals."""

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import site_health
from trafficlens.queries import inputs, sql
from trafficlens.queries.logs import DATED_REQUESTS_SQL
from trafficlens.queries.owners import ENRICHED_REQUESTS_SQL
from trafficlens.sources.tables import read_table


def new_and_returning_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the IPs per day that are new, returning, or already in the summary archive."""
    archive = read_table(spark, data_dir, "daily_summaries")
    return site_health.new_and_returning_ips(
        inputs.load_requests(spark, data_dir), archive
    )


NEW_AND_RETURNING_IPS_SQL = f"""
WITH seen AS (SELECT DISTINCT request_date, lower(ip) AS key_ip FROM ({DATED_REQUESTS_SQL})),
archive AS (SELECT {sql.address_key("ip")} FROM daily_summaries WHERE ip IS NOT NULL),
classed AS (
    SELECT *, request_date > min(request_date) OVER (PARTITION BY key_ip) AS is_back,
           key_ip IN (FROM archive) AS is_known
    FROM seen)
SELECT request_date, count(*) AS ips, count(*) FILTER (is_back) AS returning_ips,
       count(*) FILTER (NOT is_back AND is_known) AS archived_ips,
       count(*) FILTER (NOT is_back AND NOT is_known) AS new_ips,
       (SELECT count(DISTINCT key_ip) FROM seen
        WHERE classed.request_date - seen.request_date BETWEEN 0 AND 6) AS ips_7d
FROM classed GROUP BY request_date"""


def server_error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find site-wide 5xx incidents, to distinguish outages from client-triggered errors."""
    return site_health.server_error_incidents(inputs.load_requests(spark, data_dir))


SERVER_ERROR_INCIDENTS_SQL = f"""
WITH requests AS (
    SELECT ip, time_bucket(INTERVAL 5 MINUTES, datetime) AS slot, status // 100 = 5 AS failed
    FROM ({DATED_REQUESTS_SQL})),
failing AS (
    SELECT slot, slot - to_minutes(5 * row_number() OVER (ORDER BY slot)) AS incident
    FROM requests GROUP BY slot
    HAVING count(*) FILTER (failed) >= 5 AND 10 * count(*) FILTER (failed) >= count(*)),
inside AS (
    SELECT *, count(*) FILTER (failed) OVER (PARTITION BY incident, ip) AS errors
    FROM requests JOIN failing USING (slot))
SELECT min(slot) AS started_at, max(slot) + INTERVAL 5 MINUTES AS ended_at, count(*) AS hits,
       count(*) FILTER (failed) AS cnt_5xx, count(DISTINCT ip) FILTER (failed) AS affected_ips,
       first(ip ORDER BY errors DESC, ip) AS top_ip, max(errors) AS top_ip_5xx
FROM inside GROUP BY incident"""


def path_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute traffic, errors, bytes and exact response-time percentiles per URL path."""
    return site_health.path_health(inputs.load_requests(spark, data_dir))


PATH_HEALTH_SQL = f"""
SELECT * EXCLUDE (times), times[(50 * timed + 99) // 100] AS p50_ms,
       times[(95 * timed + 99) // 100] AS p95_ms, times[(99 * timed + 99) // 100] AS p99_ms,
       times[timed] AS max_ms
FROM (SELECT path, count(*) AS hits, count(DISTINCT ip) AS ips,
             count(*) FILTER (status // 100 = 4) AS cnt_4xx,
             count(*) FILTER (status // 100 = 5) AS cnt_5xx, sum(bytes)::BIGINT AS bytes,
             count(response_time_ms) AS timed,
             list(response_time_ms ORDER BY response_time_ms NULLS LAST) AS times
      FROM ({DATED_REQUESTS_SQL}) GROUP BY path)"""


def traffic_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard totals as a cube over date, domestic flag and status class."""
    requests = inputs.load_requests(spark, data_dir)
    return site_health.traffic_breakdown(requests, inputs.owners(spark, data_dir))


TRAFFIC_BREAKDOWN_SQL = f"""
SELECT datetime::DATE AS request_date, is_domestic, status // 100 AS status_class, count(*) AS hits,
       count(DISTINCT ip) AS ips, sum(bytes)::BIGINT AS bytes, avg(response_time_ms) AS mean_ms
FROM ({ENRICHED_REQUESTS_SQL})
GROUP BY CUBE (request_date, is_domestic, status_class) HAVING hits > 0"""
