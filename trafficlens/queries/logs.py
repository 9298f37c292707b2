"""Access log parsing and data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from trafficlens.execution import create_scratch_folder
from trafficlens.models.templates import learn_line_formats
from trafficlens.operators import data_quality
from trafficlens.plans.ingest import check_parsing
from trafficlens.queries import inputs, sql
from trafficlens.sources.tables import read_access_log, read_table

_GAP = f"[{sql.WHITE_SPACE}]+"
_WORD = f"([^{sql.WHITE_SPACE}]+)"
_LINE = (
    rf'{_WORD}{_GAP}\[([^\]]+)\]{_GAP}"([A-Z]+){_GAP}([^"]+?){_GAP}([^"]+)"'
    rf"{_GAP}([0-9]{{3}}){_GAP}{_WORD}(?:{_GAP}{_WORD})?"
)
_TIME = r"^(\d\d?/[A-Za-z]{3}/\d{4}:(?:[01]?\d|2[0-3])(?::[0-5]?\d){2}) (?:Z|([+-])(\d\d):?([0-5]\d))$"

CLASSIFIED_LINES_SQL = f"""
WITH matched AS (
    SELECT *, unnest(regexp_extract(line_text, '{_LINE}',
               ['ip', 'time', 'method', 'url', 'protocol', 'code', 'size', 'elapsed']))
    FROM access_log),
timed AS (
    SELECT *, regexp_extract(time, '{_TIME}', ['clock', 'sign', 'hours', 'minutes']) AS part,
           try_strptime(part['clock'], '%d/%b/%Y:%H:%M:%S') AS clock,
           coalesce(try_cast(part['hours'] AS INT) * 60 + try_cast(part['minutes'] AS INT), 0) AS shift,
           clock - to_minutes(if(part['sign'] = '-', -shift, shift)) AS utc
    FROM matched)
SELECT *, CASE WHEN shift <= 18 * 60 AND year(clock) BETWEEN 1678 AND 2261
               THEN timezone('Asia/Seoul', timezone('UTC', utc)) END AS datetime
FROM timed"""


def parse_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed log line with a valid timestamp into a typed request in Seoul time."""
    return inputs.load_requests(spark, data_dir)


PARSE_REQUESTS_SQL = f"""
SELECT line_id, log_file, ip, datetime, method, url, protocol, try_cast(code AS INT) AS status,
       coalesce(try_cast(regexp_extract(size, '^[+-]?[0-9]+$') AS BIGINT), 0) AS bytes,
       {sql.truncate_to_bigint("elapsed")} AS response_time_ms
FROM ({CLASSIFIED_LINES_SQL}) WHERE datetime IS NOT NULL"""

DATED_REQUESTS_SQL = f"""
SELECT *, datetime::DATE AS request_date, date_trunc('hour', datetime) AS hour,
       date_trunc('minute', datetime) AS minute, split_part(url, '?', 1) AS path
FROM ({PARSE_REQUESTS_SQL})"""


def parse_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, parsed, skipped and bad-timestamp lines per log, and quarantine invalid lines."""
    return check_parsing(
        read_access_log(spark, data_dir), create_scratch_folder(spark, "parse_stats")
    )


PARSE_STATS_SQL = f"""
SELECT log_file, count(*) AS total, count(*) FILTER (ip <> '') AS parsed,
       count(*) FILTER (ip = '') AS skipped,
       count(*) FILTER (ip <> '' AND datetime IS NULL) AS bad_timestamp, count(datetime) AS requests
FROM ({CLASSIFIED_LINES_SQL}) GROUP BY ALL"""


def log_date_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each log's filename date with its request dates and measure late-arriving lines."""
    return data_quality.log_date_drift(inputs.load_requests(spark, data_dir))


LOG_DATE_DRIFT_SQL = f"""
WITH requests AS (
    SELECT *, epoch(max(datetime) OVER (PARTITION BY log_file ORDER BY line_id) - datetime) AS late
    FROM ({DATED_REQUESTS_SQL})),
main AS (
    SELECT DISTINCT ON (log_file) log_file, request_date AS main_date
    FROM requests GROUP BY ALL ORDER BY count(*) DESC, main_date)
SELECT log_file, count(*) AS requests, {sql.file_date("log_file")} AS file_date, main_date,
       coalesce(file_date = main_date, false) AS name_matches,
       count(*) FILTER (request_date <> main_date) AS other_date_requests,
       count(*) FILTER (late > 60) AS late_requests, max(late)::BIGINT AS max_late_seconds
FROM requests JOIN main USING (log_file) GROUP BY log_file, main_date"""


def replayed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate log lines, which inflate a client's request counts."""
    return data_quality.find_duplicate_lines(read_table(spark, data_dir, "access_log"))


REPLAYED_LINES_SQL = f"""
SELECT min(line_id) AS first_line_id, max(line_id) AS last_line_id, ip, datetime,
       count(*) AS copies, count(DISTINCT log_file) AS log_files
FROM ({CLASSIFIED_LINES_SQL}) WHERE datetime IS NOT NULL
GROUP BY line_text, ip, datetime HAVING copies > 1"""


def hidden_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clients whose requests are misattributed to ``-`` or a proxy due to the log line format."""
    return data_quality.find_misattributed_clients(
        read_table(spark, data_dir, "access_log")
    )


HIDDEN_CLIENTS_SQL = f"""
WITH lines AS (
    SELECT ip AS logged_ip, datetime, code::INT AS status,
           regexp_split_to_array({sql.strip_whitespace("line_text")}, '[,{sql.WHITE_SPACE}]+') AS words
    FROM ({CLASSIFIED_LINES_SQL}) WHERE datetime IS NOT NULL),
hidden AS (
    SELECT * FROM lines
    WHERE {sql.ipv4("words[1]")} IS NOT NULL AND words[2][1] <> '[' AND words[1] <> logged_ip)
SELECT ip, logged_ip, hits, first_seen, last_seen, cnt_4xx, cnt_5xx
FROM ({sql.summary("hidden", "words[1] AS ip, logged_ip")})"""


def unparsed_line_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring formats among unparsed lines to show which parser patterns are missing."""
    return learn_line_formats(read_access_log(spark, data_dir))
