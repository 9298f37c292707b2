"""Per-client traffic queries: request counts, rates, bursts, sessions and periodicity."""

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import rhythm, sessions, traffic
from trafficlens.queries import inputs, sql
from trafficlens.queries.logs import DATED_REQUESTS_SQL


def ip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-IP hits, first/last seen, error rates and mean RPM across all logs, busiest first."""
    return traffic.ip_summary(inputs.load_requests(spark, data_dir)).orderBy(
        *traffic.summary_sort_order()
    )


IP_SUMMARY_SQL = sql.summary(f"({DATED_REQUESTS_SQL})", "ip")
LOG_SUMMARY_SQL = sql.summary(f"({DATED_REQUESTS_SQL})", "log_file, ip")
DATE_SUMMARY_SQL = sql.summary(f"({DATED_REQUESTS_SQL})", "request_date, ip")


def top_ip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 IPs by hits in each log file, with all summary metrics."""
    summary = traffic.ip_summary(inputs.load_requests(spark, data_dir), ["log_file"])
    top_ips = traffic.top_ips(summary, traffic.TOP_SUMMARY_IPS, ["log_file"])
    return top_ips.select("log_file", "ip", "position", *traffic.SUMMARY_COLUMNS)


TOP_IP_SUMMARY_SQL = f"""
SELECT log_file, ip,
       (row_number() OVER (PARTITION BY log_file ORDER BY hits DESC, ip))::INT AS position,
       * EXCLUDE (log_file, ip)
FROM ({LOG_SUMMARY_SQL}) QUALIFY position <= 30"""


def per_minute_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per IP and clock minute."""
    return traffic.per_minute_hits(inputs.load_requests(spark, data_dir))


PER_MINUTE_HITS_SQL = f"""
SELECT ip, minute, count(*) AS hits_per_min FROM ({DATED_REQUESTS_SQL}) GROUP BY ALL"""


def per_minute_top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per minute for the top 50 IPs by hits in each log file."""
    return traffic.per_minute_top_ips(
        inputs.load_requests(spark, data_dir), by=["log_file"]
    )


PER_MINUTE_TOP_IPS_SQL = f"""
WITH requests AS ({DATED_REQUESTS_SQL}),
busiest AS (
    SELECT log_file, ip FROM requests GROUP BY log_file, ip
    QUALIFY row_number() OVER (PARTITION BY log_file ORDER BY count(*) DESC, ip) <= 50)
SELECT log_file, ip, minute, count(*) AS hits_per_min
FROM requests JOIN busiest USING (log_file, ip) GROUP BY ALL"""


def peak_request_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's peak request count over a 60-second sliding window."""
    return rhythm.peak_request_rates(inputs.load_requests(spark, data_dir))


PEAK_REQUEST_RATE_SQL = f"""
WITH requests AS ({DATED_REQUESTS_SQL}),
peaks AS (
    SELECT DISTINCT ON (ip) ip, datetime AS peak_start,
           count(*) OVER (PARTITION BY ip ORDER BY datetime
                          RANGE BETWEEN CURRENT ROW AND INTERVAL 59 SECONDS FOLLOWING) AS peak_hits
    FROM requests ORDER BY peak_hits DESC, peak_start)
SELECT ip, hits, rpm, peak_hits, peak_start, peak_hits >= 60 AND rpm < 60 AS hidden_burst
FROM peaks JOIN ({sql.summary("requests", "ip")}) USING (ip)"""


def burst_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request bursts and return the start, end and peak of each."""
    return rhythm.find_burst_episodes(inputs.load_requests(spark, data_dir))


BURST_EPISODES_SQL = f"""
WITH hot AS (
    SELECT *, minute - to_minutes(row_number() OVER (PARTITION BY ip ORDER BY minute)) AS episode
    FROM ({sql.summary(f"({DATED_REQUESTS_SQL})", "ip, minute")}) WHERE hits >= 60)
SELECT ip, min(minute) AS first_minute, max(minute) AS last_minute, count(*) AS minutes,
       sum(hits)::BIGINT AS hits, sum(cnt_5xx)::BIGINT AS cnt_5xx, max(hits) AS peak_per_min,
       first(minute ORDER BY hits DESC, minute) AS peak_minute
FROM hot GROUP BY ip, episode"""


def client_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's requests so that rates are measured over active time only."""
    return sessions.sessionize_requests(inputs.load_requests(spark, data_dir))


CLIENT_SESSIONS_SQL = f"""
WITH paused AS (
    SELECT *, epoch(datetime - lag(datetime) OVER client) > 1800 AS opens
    FROM ({DATED_REQUESTS_SQL}) WINDOW client AS (PARTITION BY ip ORDER BY datetime, line_id)),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY ip ORDER BY datetime, line_id) AS visit
    FROM paused),
routes AS (
    SELECT ip, visit, count(DISTINCT path) AS paths,
           first(path ORDER BY datetime, line_id) AS entry_path,
           last(path ORDER BY datetime, line_id) AS exit_path
    FROM numbered GROUP BY ALL)
SELECT ip, first_seen, last_seen, hits, cnt_4xx, cnt_5xx, dur_min, rpm, paths, entry_path, exit_path
FROM ({sql.summary("numbered", "ip, visit")}) JOIN routes USING (ip, visit)"""


def periodic_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find automated clients that poll at regular intervals and so stay below all rate thresholds."""
    return rhythm.find_periodic_clients(inputs.load_requests(spark, data_dir))


PERIODIC_CLIENTS_SQL = f"""
WITH calls AS (
    SELECT *, epoch(datetime - lag(datetime) OVER (PARTITION BY ip ORDER BY datetime))::BIGINT AS gap
    FROM (SELECT DISTINCT ip, datetime FROM ({DATED_REQUESTS_SQL}))),
periods AS (
    SELECT ip, count(gap) AS gaps, list(gap ORDER BY gap)[(gaps + 1) // 2] AS period_seconds
    FROM calls GROUP BY ip)
SELECT ip, gaps, period_seconds,
       count(*) FILTER (10 * abs(gap - period_seconds) <= period_seconds) AS regular_gaps,
       min(datetime) AS first_seen, max(datetime) AS last_seen
FROM calls JOIN periods USING (ip) WHERE gaps >= 20 AND period_seconds >= 10
GROUP BY ip, gaps, period_seconds HAVING 5 * regular_gaps >= 4 * gaps"""
