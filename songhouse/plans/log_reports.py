"""Reports over the raw client log table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import logs
from ..sources.tables import read_table
from ..sources.warehouse import Warehouse
from .ingest import store_quarantine


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "client_log")


def split_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept log line as archive day, event type and payload."""
    return logs.split_log_lines(_lines(spark, tables_dir))


def count_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines per archive day and event type, with the day's number of types."""
    return logs.count_event_types(_lines(spark, tables_dir))


def late_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines per archive day by how many days they arrived after their own day."""
    return logs.late_log_lines(_lines(spark, tables_dir))


def machine_log_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per logged machine id: first and last archive day, kept lines and play lines."""
    return logs.machine_log_activity(_lines(spark, tables_dir))


def parse_play_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every play line of all days with its ten fields and whether its payload is an object."""
    return logs.parse_play_payloads(_lines(spark, tables_dir))


def quarantine_log_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stores every unusable line with its reason per archive day and returns the stored rows."""
    wh = Warehouse.for_sources(spark, tables_dir)
    lines = _lines(spark, tables_dir)
    days = [row[0] for row in lines.select("archive_dt").distinct().collect()]
    store_quarantine(wh, lines, days)
    stored = wh.read_runs("quarantine", "line string, reason string, data_dt string", days)
    return stored.select(stored["data_dt"].alias("archive_dt"), "line", "reason")


# Reference SQL of the log reports. Fields: drop trailing '&', split on '&', keep six fields.
_FIELDS_SQL = "string_split(regexp_replace(line, '&+$', ''), '&')"

SPLIT_LOG_LINES_SQL = f"""
SELECT archive_dt, f[3] AS event_type, f[4] AS payload
FROM (SELECT archive_dt, {_FIELDS_SQL} AS f FROM client_log) WHERE len(f) = 6
"""

COUNT_EVENT_TYPES_SQL = f"""
WITH k AS (SELECT archive_dt, f[3] AS event_type FROM (SELECT archive_dt, {_FIELDS_SQL} AS f FROM client_log) WHERE len(f) = 6)
SELECT archive_dt, event_type, count(*) AS lines,
       (SELECT count(DISTINCT event_type) FROM k k2 WHERE k2.archive_dt = k.archive_dt) AS types_in_day
FROM k GROUP BY archive_dt, event_type
"""

LATE_LOG_LINES_SQL = f"""
WITH k AS (SELECT archive_dt, f[1] AS e FROM (SELECT archive_dt, {_FIELDS_SQL} AS f FROM client_log) WHERE len(f) = 6),
t AS (SELECT archive_dt, CAST(e AS BIGINT) AS epoch FROM k WHERE regexp_full_match(e, '[0-9]+') AND length(e) <= 18)
SELECT archive_dt,
       CAST(date_diff('day', DATE '1970-01-01', strptime(archive_dt, '%Y%m%d')::DATE) - (epoch + 28800) // 86400 AS INTEGER) AS lag_days,
       count(*) AS lines
FROM t GROUP BY 1, 2
"""

MACHINE_LOG_ACTIVITY_SQL = f"""
WITH k AS (SELECT archive_dt, f[2] AS mid, f[3] AS event_type FROM (SELECT archive_dt, {_FIELDS_SQL} AS f FROM client_log) WHERE len(f) = 6)
SELECT mid, min(archive_dt) AS first_dt, max(archive_dt) AS last_dt, count(*) AS lines,
       count(*) FILTER (WHERE event_type = 'MINIK_CLIENT_SONG_PLAY_OPERATE_REQ') AS play_lines
FROM k GROUP BY mid
"""

_PLAY_KEYS = ["songid", "mid", "optrate_type", "uid", "consume_type", "dur_time", "session_id", "songname", "pkg_id", "order_id"]

PARSE_PLAY_PAYLOADS_SQL = f"""
WITH k AS (SELECT archive_dt, f[4] AS p FROM (SELECT archive_dt, {_FIELDS_SQL} AS f FROM client_log)
           WHERE len(f) = 6 AND f[3] = 'MINIK_CLIENT_SONG_PLAY_OPERATE_REQ'),
o AS (SELECT archive_dt, p, coalesce(json_valid(p), false) AND CASE WHEN json_valid(p) THEN json_type(p) = 'OBJECT' ELSE false END AS ok FROM k)
SELECT archive_dt, ok AS payload_ok,
       {", ".join(f"CASE WHEN ok THEN json_extract_string(p, '$.\"{c}\"') END AS {c}" for c in _PLAY_KEYS)}
FROM o
"""

QUARANTINE_LOG_LINES_SQL = f"""
WITH f AS (SELECT archive_dt, line, {_FIELDS_SQL} AS f FROM client_log)
SELECT archive_dt, line, CASE WHEN len(f) <> 6 THEN 'fields' ELSE 'payload' END AS reason FROM f
WHERE len(f) <> 6 OR (f[3] = 'MINIK_CLIENT_SONG_PLAY_OPERATE_REQ'
      AND NOT (coalesce(json_valid(f[4]), false) AND CASE WHEN json_valid(f[4]) THEN json_type(f[4]) = 'OBJECT' ELSE false END))
"""

# Reference SQL of each log report, by report name.
LOG_REPORT_SQL = {
    "split_log_lines": SPLIT_LOG_LINES_SQL,
    "count_event_types": COUNT_EVENT_TYPES_SQL,
    "late_log_lines": LATE_LOG_LINES_SQL,
    "machine_log_activity": MACHINE_LOG_ACTIVITY_SQL,
    "parse_play_payloads": PARSE_PLAY_PAYLOADS_SQL,
    "quarantine_log_lines": QUARANTINE_LOG_LINES_SQL,
}
