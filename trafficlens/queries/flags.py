"""Queries that track flagged clients over time and compare them with the abuse list."""

from pyspark.sql import DataFrame, SparkSession

from trafficlens.execution import create_scratch_folder
from trafficlens.operators import flag_review
from trafficlens.operators.owners import with_owner
from trafficlens.plans.evidence import export_evidence
from trafficlens.queries import inputs, sql
from trafficlens.queries.logs import CLASSIFIED_LINES_SQL
from trafficlens.queries.owners import with_owner_sql
from trafficlens.queries.reputation import LIST_ENTRIES_SQL
from trafficlens.queries.summaries import DAILY_ROWS_SQL, WEEKLY_ROLLUP_SQL
from trafficlens.queries.traffic import DATE_SUMMARY_SQL, PER_MINUTE_HITS_SQL
from trafficlens.sources.tables import read_access_log

_DATED_ROWS = (
    f"(SELECT * FROM ({DAILY_ROWS_SQL}) WHERE file_date IS NOT NULL AND ip IS NOT NULL)"
)

SCORED_ROLLUP_SQL = f"""
SELECT *, key_ip IS NOT NULL AS is_listed
FROM ({WEEKLY_ROLLUP_SQL}) LEFT JOIN ({LIST_ENTRIES_SQL}) ON key_ip = {sql.address_key("ip")}"""


def calendar_week_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's flags and owner per calendar week directly from the raw logs."""
    weekly_flags_df = flag_review.calendar_week_flags(
        inputs.load_requests(spark, data_dir)
    )
    return with_owner(weekly_flags_df, inputs.owners(spark, data_dir))


CALENDAR_WEEK_FLAGS_SQL = f"""
WITH days AS (SELECT *, request_date AS file_date FROM ({DATE_SUMMARY_SQL})),
weeks AS ({sql.rollup("days", f"{sql.iso_week('file_date')} AS week, ip")})
{with_owner_sql("weeks")}"""


def abuse_evidence_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw log lines that support an abuse report for each flagged foreign IP."""
    lines_df = read_access_log(spark, data_dir)
    owner_lookup = inputs.owners(spark, data_dir)
    return export_evidence(
        lines_df, owner_lookup, create_scratch_folder(spark, "evidence")
    ).evidence


ABUSE_EVIDENCE_EXPORT_SQL = f"""
WITH lines AS (
    SELECT line_id, log_file, line_text, ip, datetime, code::INT AS status, {sql.iso_week("datetime")} AS week
    FROM ({CLASSIFIED_LINES_SQL}) WHERE datetime IS NOT NULL)
SELECT line_id, week, asn, org, ip, flags, hits_week, log_file, datetime, status, line_text
FROM lines JOIN ({CALENDAR_WEEK_FLAGS_SQL}) USING (week, ip)
WHERE NOT is_domestic AND asn IS NOT NULL
  AND (flags LIKE '%HIGH_RPM%' OR (flags LIKE '%SCANNER_LIKE%' AND status // 100 = 4)
       OR (flags LIKE '%SERVER_ERROR_FOCUS%' AND status // 100 = 5))"""


def foreign_top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily security report: the top 30 foreign IPs by request count per date."""
    requests_df = inputs.load_requests(spark, data_dir)
    owner_lookup = inputs.owners(spark, data_dir)
    return flag_review.foreign_top_ips(
        requests_df, owner_lookup, inputs.entries(spark, data_dir)
    )


FOREIGN_TOP_IPS_SQL = f"""
WITH peaks AS (
    SELECT minute::DATE AS request_date, ip, max(hits_per_min) AS peak_per_min
    FROM ({PER_MINUTE_HITS_SQL}) GROUP BY ALL)
SELECT request_date, ip,
       (row_number() OVER (PARTITION BY request_date ORDER BY hits DESC, ip))::INT AS position,
       hits, pct_4xx, pct_5xx, rpm, peak_per_min, asn, org, list_score
FROM ({with_owner_sql(f"({DATE_SUMMARY_SQL})")}) JOIN peaks USING (request_date, ip)
LEFT JOIN ({LIST_ENTRIES_SQL}) ON key_ip = lower(ip)
WHERE NOT is_domestic QUALIFY position <= 30"""


def flag_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which IPs gained, kept or lost each flag week over week."""
    return flag_review.flag_changes(inputs.load_daily_summaries(spark, data_dir))


FLAG_CHANGES_SQL = f"""
WITH weeks AS ({sql.rollup(_DATED_ROWS, "date_trunc('week', file_date)::DATE AS monday, ip")}),
earlier AS (SELECT monday + 7 AS monday, ip, hits_week AS hits_before, flags AS held FROM weeks),
pairs AS (
    SELECT *, unnest(list_distinct(split(concat_ws(',', flags, held), ','))) AS flag
    FROM weeks FULL JOIN earlier USING (monday, ip))
SELECT {sql.iso_week("monday")} AS week, ip, flag,
       CASE WHEN contains(flags, flag) THEN if(contains(held, flag), 'kept', 'raised')
            ELSE if(flags IS NULL, 'gone', 'cleared') END AS change, hits_before, hits_week
FROM pairs
WHERE flag <> '' AND monday IN (SELECT monday FROM weeks INTERSECT SELECT monday FROM earlier)"""


def repeat_offenders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IPs that were flagged on three or more consecutive days."""
    return flag_review.find_repeat_offenders(
        inputs.load_daily_summaries(spark, data_dir)
    )


REPEAT_OFFENDERS_SQL = f"""
WITH days AS (
    SELECT *, file_date - (row_number() OVER (PARTITION BY ip ORDER BY file_date))::INT AS streak
    FROM ({sql.rollup(_DATED_ROWS, "ip, file_date")}) WHERE flags <> '')
SELECT ip, min(file_date) AS first_date, max(file_date) AS last_date, count(*) AS days,
       sum(hits_week)::BIGINT AS hits,
       array_to_string(list_sort(list_distinct(split(string_agg(flags), ','))), ',') AS flags
FROM days GROUP BY ip, streak HAVING count(*) >= 3"""


def flag_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged IPs and their overlap with the abuse list for 81 threshold combinations."""
    rollup_df = inputs.load_rollup(spark, data_dir)
    abuse_list_df = inputs.entries(spark, data_dir)
    return flag_review.threshold_sweep(rollup_df, abuse_list_df)


FLAG_THRESHOLD_SWEEP_SQL = f"""
WITH tried AS (
    SELECT *, coalesce(rpm_week >= rpm_th OR pct_4xx_week >= p4_th OR pct_5xx_week >= p5_th
                       OR cnt_5xx_week >= c5_cnt, false) AS flagged
    FROM (FROM unnest([30, 60, 120]) a(rpm_th), unnest([50, 70, 90]) b(p4_th),
               unnest([5, 10, 20]) c(p5_th), unnest([25, 50, 100]) d(c5_cnt))
    LEFT JOIN ({SCORED_ROLLUP_SQL}) ON true)
SELECT rpm_th, p4_th, p5_th, c5_cnt, count(*) FILTER (flagged) AS flagged_ips,
       sum(if(flagged, hits_week, 0))::BIGINT AS flagged_hits,
       count(*) FILTER (flagged AND is_listed) AS flagged_listed,
       count(*) FILTER (NOT flagged AND is_listed) AS missed_listed
FROM tried GROUP BY ALL"""


def flag_reputation_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate behaviour flags and abuse score bands to show where they agree."""
    rollup_df = inputs.load_rollup(spark, data_dir)
    abuse_list_df = inputs.entries(spark, data_dir)
    return flag_review.flag_reputation_agreement(rollup_df, abuse_list_df)


FLAG_REPUTATION_AGREEMENT_SQL = f"""
SELECT flags,
       CASE WHEN list_score >= 50 THEN '50_or_more' WHEN list_score < 50 THEN 'below_50'
            WHEN is_listed THEN 'unscored' ELSE 'unlisted' END AS band,
       count(*) AS ips, sum(hits_week)::BIGINT AS hits,
       count(*) / sum(count(*)) OVER (PARTITION BY flags) AS share
FROM ({SCORED_ROLLUP_SQL}) GROUP BY flags, band"""


def unlisted_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flagged foreign IPs that are not yet on the abuse list."""
    rollup_df = inputs.load_rollup(spark, data_dir)
    owner_lookup = inputs.owners(spark, data_dir)
    return flag_review.find_unlisted_suspects(
        rollup_df, owner_lookup, inputs.entries(spark, data_dir)
    )


UNLISTED_SUSPECTS_SQL = f"""
WITH suspects AS (
    SELECT *, {sql.strip_whitespace("ip")} AS address
    FROM ({SCORED_ROLLUP_SQL}) WHERE flags <> '' AND NOT is_listed AND address <> '')
SELECT ip, asn, org, hits_week, days_active, last_seen_week, flags
FROM ({with_owner_sql("suspects", sql.ipv4("address"))}) WHERE NOT is_domestic"""
