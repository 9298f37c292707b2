"""Queries that validate, clean and roll up daily summary files."""

from pyspark.sql import DataFrame, SparkSession

from trafficlens.operators import data_quality, rollup
from trafficlens.operators.csv_records import split_records
from trafficlens.operators.summary_files import validate_files
from trafficlens.queries import inputs, sql
from trafficlens.sources.tables import read_table


def summary_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate summary files for the rollup, reporting status, missing columns and file name date."""
    return validate_files(split_records(read_table(spark, data_dir, "summary_files")))


# Parse each file into CSV records and fields. This query assumes one record per line.
SUMMARY_FILE_RECORDS_SQL = rf"""
SELECT file_path,
       [[if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
         FOR cell IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)]
        FOR line IN regexp_split_to_array(ltrim(file_text, chr(65279)), '[\r\n]')
        IF {sql.strip_whitespace("line")} <> ''] AS records,
       [name FOR name IN ['IP', 'hits', 'first_seen', 'last_seen']
        IF NOT coalesce(list_contains(records[1], name), false)] AS lacking,
       CASE WHEN file_path NOT LIKE '%.csv' OR '/' || file_path LIKE '%/.%' THEN 'ignored'
            WHEN len(lacking) > 0 THEN 'refused' ELSE 'accepted' END AS verdict
FROM summary_files"""

SUMMARY_FILE_CHECK_SQL = f"""
SELECT file_path, {sql.stem("file_path")} AS source, {sql.file_date("file_path")} AS file_date,
       {sql.iso_week("file_date")} AS week, verdict,
       if(verdict = 'ignored', NULL, coalesce(array_to_string(lacking, ','), '')) AS missing,
       if(verdict = 'accepted', len(records) - 1, NULL) AS data_rows
FROM ({SUMMARY_FILE_RECORDS_SQL})"""


def daily_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, cleaned rows of all archived daily summaries."""
    return inputs.load_daily_summaries(spark, data_dir)


def _time_sql(expr: str) -> str:
    pattern = r"'^\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d+)?)?)?$'"
    return f"try_cast(regexp_extract({sql.strip_whitespace(expr)}, {pattern}) AS TIMESTAMP)"


def daily_rows_sql(raw_table: str) -> str:
    """Build SQL that casts and cleans the string columns of a raw summary table."""
    count_exprs = ", ".join(
        f"coalesce({sql.truncate_to_bigint(name)}, 0) AS {name}"
        for name in ("hits", "cnt_4xx", "cnt_5xx")
    )
    return f"""
    SELECT file_path, {sql.file_date("file_path")} AS file_date, ip, {count_exprs},
           began AS first_seen, ended AS last_seen,
           if(list_contains(split(file_header, ','), 'dur_min'),
              greatest({sql.number("dur_min")}, 1), {sql.duration_minutes("began", "ended")}) AS dur_min
    FROM (SELECT *, {_time_sql("first_seen")} AS began, {_time_sql("last_seen")} AS ended
          FROM {raw_table})"""


DAILY_ROWS_SQL = daily_rows_sql("daily_summaries")


def summary_row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each summary file that need cleaning or are internally inconsistent."""
    return data_quality.audit_summary_rows(
        read_table(spark, data_dir, "daily_summaries")
    )


SUMMARY_ROW_AUDIT_SQL = f"""
SELECT file_path, count(*) AS data_rows, count(*) - count(nullif(address, '')) AS no_address,
       count(*) FILTER (address <> ip AND address <> '') AS padded_address,
       count(*) - count(*) FILTER (whole[1] > 0) AS bad_hits,
       count(*) FILTER (whole[2] IS NULL OR whole[3] IS NULL) AS bad_error_count,
       count(*) FILTER (list_bool_or([n <> trunc(n) FOR n IN exact])) AS truncated_count,
       count(*) FILTER (list_min(whole) < 0) AS negative_count,
       count(*) FILTER (coalesce(list_sum(whole[2:]), 0) > whole[1]) AS excess_errors,
       count(*) - count(ended - began) AS bad_times, count(*) FILTER (began > ended) AS swapped_times,
       count(*) FILTER (stated AND minutes IS NULL) AS bad_duration,
       count(*) FILTER (stated AND minutes < 1) AS raised_duration,
       count(*) FILTER (NOT stated) AS derived_duration
FROM (SELECT *, {sql.strip_whitespace("ip")} AS address, {sql.number("dur_min")} AS minutes,
             [{sql.number("cell")} FOR cell IN [hits, cnt_4xx, cnt_5xx]] AS exact,
             [try_cast(trunc(n) AS BIGINT) FOR n IN exact] AS whole,
             list_contains(split(file_header, ','), 'dur_min') AS stated,
             {_time_sql("first_seen")} AS began, {_time_sql("last_seen")} AS ended
      FROM daily_summaries)
GROUP BY file_path"""


def weekly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-IP rollup with flags, using the sum of daily durations."""
    return rollup.sort_rollup(inputs.load_rollup(spark, data_dir))


WEEKLY_ROLLUP_SQL = sql.rollup(f"({DAILY_ROWS_SQL})", "ip")


def weekly_rollup_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-IP rollup with flags. Duration spans first to last seen, including idle time."""
    rules = rollup.RollupRules(duration_mode="span")
    return rollup.sort_rollup(
        rollup.weekly_rollup(inputs.load_daily_summaries(spark, data_dir), rules=rules)
    )


WEEKLY_ROLLUP_SPAN_SQL = sql.rollup(
    f"({DAILY_ROWS_SQL})",
    "ip",
    sql.duration_minutes("min(first_seen)", "max(last_seen)"),
)


def duplicate_summary_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fully or partially duplicated summary files that would be double-counted."""
    return data_quality.find_duplicate_summary_files(
        read_table(spark, data_dir, "daily_summaries")
    )


DUPLICATE_SUMMARY_FILES_SQL = """
WITH content AS (
    SELECT *, count(*) OVER (PARTITION BY file_path) AS size
    FROM (SELECT DISTINCT file_path, ip, hits, first_seen, last_seen FROM daily_summaries)
    WHERE ip || hits || first_seen || last_seen IS NOT NULL)
SELECT a.file_path AS file_a, b.file_path AS file_b, a.size AS rows_a, b.size AS rows_b,
       count(*) AS shared_rows, shared_rows = rows_a AND shared_rows = rows_b AS identical
FROM content a JOIN content b USING (ip, hits, first_seen, last_seen)
WHERE file_a < file_b
GROUP BY file_a, file_b, rows_a, rows_b HAVING 2 * shared_rows >= least(rows_a, rows_b)"""
