"""Queries that compare observed IPs with the abuse list."""

from pyspark.sql import DataFrame, SparkSession

from trafficlens.execution import repartition_small_scan
from trafficlens.operators import reputation, reputation_review
from trafficlens.queries import inputs, sql
from trafficlens.queries.logs import DATED_REQUESTS_SQL
from trafficlens.sources.tables import read_table


def _text_columns_sql(*names: str) -> str:
    return ", ".join(f"{sql.strip_whitespace(name)} AS {name}" for name in names)


def _numeric_columns_sql(*names: str) -> str:
    return ", ".join(f"{sql.number(name)} AS {name}" for name in names)


def _flag_column_sql(name: str) -> str:
    return f"""CASE lower({sql.strip_whitespace(name)}) WHEN 'true' THEN 1 WHEN 'false' THEN 0
               ELSE {sql.number(name)} END AS {name}"""


def _load_observed_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return reputation.clean_ip_table(read_table(spark, data_dir, "ip_table"))


CLEAN_IP_TABLE_SQL = f"""
SELECT {_text_columns_sql("ip")}, {_numeric_columns_sql("hits")}, {_text_columns_sql("first_seen", "last_seen", "cnt_4xx", "cnt_5xx")},
       {_numeric_columns_sql("pct_4xx", "pct_5xx", "dur_min", "rpm")}, {_text_columns_sql("note")},
       {sql.address_key("ip")} AS key_ip
FROM ip_table"""

DATED_UPDATES_SQL = f"""
SELECT {sql.address_key("ip_address")} AS key_ip,
       {sql.parse_compact_date(f"split_part({sql.stem('export_file')}, '_', 1)")} AS export_date,
       {_numeric_columns_sql("abuse_confidence_score", "total_reports")}
FROM reputation_updates WHERE key_ip <> '' AND export_date IS NOT NULL"""


def reputation_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim and cast the abuse list's columns and add the join key, without dropping any rows."""
    return reputation.clean_reputation(read_table(spark, data_dir, "reputation"))


REPUTATION_CLEAN_SQL = f"""
SELECT {_text_columns_sql("ip_address")}, {_flag_column_sql("is_public")}, {_numeric_columns_sql("ip_version")},
       {_flag_column_sql("is_whitelisted")}, {_numeric_columns_sql("abuse_confidence_score")},
       {_text_columns_sql("country_code", "usage_type", "isp", "domain_name")}, {_flag_column_sql("is_tor")},
       {_numeric_columns_sql("total_reports", "num_distinct_users")}, {_text_columns_sql("last_reported_at", "note")},
       {sql.address_key("ip_address")} AS key_ip
FROM reputation"""

LIST_ENTRIES_SQL = f"""
SELECT key_ip, max(abuse_confidence_score) AS list_score
FROM ({REPUTATION_CLEAN_SQL}) WHERE key_ip <> '' GROUP BY ALL"""

FIRST_LISTINGS_SQL = f"""
SELECT key_ip, min(export_date) AS first_listed
FROM (SELECT key_ip, export_date, abuse_confidence_score AS score FROM ({DATED_UPDATES_SQL})
      UNION ALL SELECT key_ip, DATE '{inputs.LIST_EXPORT_DATE}', list_score FROM ({LIST_ENTRIES_SQL}))
WHERE score >= 50 GROUP BY ALL"""


def reputation_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join observed IPs to the abuse list, keeping both sides' columns, most abusive first."""
    observed_df = repartition_small_scan(_load_observed_ips(spark, data_dir))
    matched_df = reputation.matched_rows(reputation_clean(spark, data_dir), observed_df)
    return reputation.sort_matched(reputation.drop_observed_address(matched_df))


REPUTATION_MATCHED_SQL = f"""
SELECT listed.* EXCLUDE (note, key_ip), listed.note AS note_abuse,
       observed.* EXCLUDE (ip, note, key_ip), observed.note AS note_all
FROM ({REPUTATION_CLEAN_SQL}) listed JOIN ({CLEAN_IP_TABLE_SQL}) observed USING (key_ip)
WHERE key_ip <> ''"""


def reputation_only_in_abuse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return abuse list rows whose IP was not observed."""
    return reputation.unmatched_rows(
        reputation_clean(spark, data_dir), _load_observed_ips(spark, data_dir)
    )


REPUTATION_ONLY_IN_ABUSE_SQL = f"""
SELECT * FROM ({REPUTATION_CLEAN_SQL})
ANTI JOIN (SELECT key_ip FROM ({CLEAN_IP_TABLE_SQL}) WHERE key_ip <> '') USING (key_ip)"""


def reputation_only_in_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observed IPs that are not on the abuse list."""
    return reputation.unmatched_rows(
        _load_observed_ips(spark, data_dir), reputation_clean(spark, data_dir)
    )


REPUTATION_ONLY_IN_ALL_SQL = f"""
SELECT * FROM ({CLEAN_IP_TABLE_SQL}) ANTI JOIN ({LIST_ENTRIES_SQL}) USING (key_ip)"""


def reputation_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each client's daily traffic to its latest abuse score as of that day."""
    requests_df = inputs.load_requests(spark, data_dir)
    return reputation_review.reputation_as_of(
        requests_df, inputs.load_abuse_scores(spark, data_dir)
    )


REPUTATION_AS_OF_SQL = f"""
WITH days AS (SELECT request_date, ip, count(*) AS hits FROM ({DATED_REQUESTS_SQL}) GROUP BY ALL)
SELECT DISTINCT ON (request_date, ip) days.*, export_date, abuse_confidence_score,
       (request_date - export_date)::INT AS age_days
FROM days LEFT JOIN ({DATED_UPDATES_SQL}) ON key_ip = lower(ip) AND export_date <= request_date
ORDER BY export_date DESC, abuse_confidence_score DESC NULLS LAST"""


def reputation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each IP's abuse score history as validity periods (SCD Type 2)."""
    return reputation_review.reputation_history(
        inputs.load_abuse_scores(spark, data_dir)
    )


REPUTATION_HISTORY_SQL = f"""
WITH scores AS (
    SELECT key_ip, export_date, max(abuse_confidence_score) AS score
    FROM ({DATED_UPDATES_SQL}) WHERE abuse_confidence_score IS NOT NULL GROUP BY ALL),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY key_ip ORDER BY export_date)
              - row_number() OVER (PARTITION BY key_ip, score ORDER BY export_date) AS run
    FROM scores)
SELECT key_ip, min(export_date) AS valid_from,
       lead(min(export_date)) OVER (PARTITION BY key_ip ORDER BY min(export_date)) AS valid_to,
       score AS abuse_confidence_score, count(*) AS exports
FROM runs GROUP BY key_ip, score, run"""


def canonical_address_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed clients that a string join misses because their IP is formatted differently."""
    observed_df = read_table(spark, data_dir, "ip_table")
    return reputation_review.canonical_address_matches(
        observed_df, inputs.entries(spark, data_dir)
    )
