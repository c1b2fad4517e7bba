"""Dashboard report jobs with the parameters the dashboard uses by default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchcredit.jobs.common import STAGED_ROWS_SQL, TOUCH_ORDER_DESC_SQL, TOUCH_ORDER_SQL, staged_from_raw, stored_staged
from touchcredit.operators import attribution as attr
from touchcredit.operators import reports as rep

REPORT_START = "2026-03-17"
REPORT_DAYS = 14
AS_OF = "2026-03-29"
TOP_N = 25
PANEL_LIMIT = 50


def _marts(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    attributed = attr.click_attribution(staged_from_raw(spark, data_dir))
    return attributed, attr.first_click_mart(attributed), attr.last_click_mart(attributed)


def daily_first_last_series(spark: SparkSession, data_dir: str) -> DataFrame:
    _, first, last = _marts(spark, data_dir)
    return rep.daily_first_last_series(first, last, REPORT_START, REPORT_DAYS)


def first_last_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.first_last_totals(daily_first_last_series(spark, data_dir))


def channel_first_last_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, first, last = _marts(spark, data_dir)
    return rep.channel_first_last_counts(first, last, REPORT_START)


def top_channels_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.top_channels(channel_first_last_counts(spark, data_dir), TOP_N)


def trailing_window_series(spark: SparkSession, data_dir: str) -> DataFrame:
    _, first, last = _marts(spark, data_dir)
    return rep.trailing_window_series(first, last, AS_OF, REPORT_DAYS)


def lookback_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = staged_from_raw(spark, data_dir)
    first = attr.first_click_lookback(staged, 30)
    last = attr.last_click_lookback(staged, 30)
    return rep.daily_first_last_series(first, last, REPORT_START, REPORT_DAYS)


def first_last_channel_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    attributed, _, _ = _marts(spark, data_dir)
    return rep.first_last_channel_matrix(attributed)


def campaign_first_last_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, first, last = _marts(spark, data_dir)
    return rep.campaign_first_last_counts(first, last, REPORT_START)


def recent_events_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.recent_events(stored_staged(spark, data_dir), PANEL_LIMIT)


def live_panel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return rep.live_panel_stats(recent_events_panel(spark, data_dir))


# Reference SQL (DuckDB) for the reports.

_MARTS_SQL = STAGED_ROWS_SQL + f"""
, fr AS (SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY {TOUCH_ORDER_SQL}) AS r FROM touches)
, lr AS (SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY {TOUCH_ORDER_DESC_SQL}) AS r FROM touches)
, first_mart AS (SELECT user_key, traffic_source AS src, traffic_medium AS med, campaign AS camp,
                        event_ts AS ts FROM fr WHERE r = 1)
, last_mart AS (SELECT user_key, traffic_source AS src, traffic_medium AS med, campaign AS camp,
                       event_ts AS ts FROM lr WHERE r = 1)
"""


def _series_sql(start: str, days: int, marts_sql: str = _MARTS_SQL) -> str:
    return marts_sql + f"""
, spine AS (SELECT CAST(d AS DATE) AS day
            FROM generate_series(DATE '{start}', DATE '{start}' + INTERVAL {days - 1} DAY, INTERVAL 1 DAY) t(d))
SELECT s.day,
       (SELECT count(*) FROM first_mart f WHERE CAST(f.ts AS DATE) = s.day) AS first_count,
       (SELECT count(*) FROM last_mart l WHERE CAST(l.ts AS DATE) = s.day) AS last_count
FROM spine s
"""


DAILY_SERIES_SQL = _series_sql(REPORT_START, REPORT_DAYS)
TRAILING_SERIES_SQL = _series_sql("2026-03-16", REPORT_DAYS)
TOTALS_SQL = f"""
SELECT CAST(sum(first_count) AS BIGINT) AS total_first, CAST(sum(last_count) AS BIGINT) AS total_last
FROM ({DAILY_SERIES_SQL})
"""

CHANNEL_COUNTS_SQL = _MARTS_SQL + f"""
, f AS (SELECT coalesce(src, '(unknown)') AS source, coalesce(med, '') AS medium, count(*) AS n
        FROM first_mart WHERE CAST(ts AS DATE) >= DATE '{REPORT_START}' GROUP BY ALL)
, l AS (SELECT coalesce(src, '(unknown)') AS source, coalesce(med, '') AS medium, count(*) AS n
        FROM last_mart WHERE CAST(ts AS DATE) >= DATE '{REPORT_START}' GROUP BY ALL)
SELECT coalesce(f.source, l.source) AS source, coalesce(f.medium, l.medium) AS medium,
       coalesce(f.n, 0) AS first_count, coalesce(l.n, 0) AS last_count
FROM f FULL OUTER JOIN l ON f.source = l.source AND f.medium = l.medium
"""

TOP_CHANNELS_SQL = f"""
SELECT * FROM ({CHANNEL_COUNTS_SQL})
ORDER BY first_count + last_count DESC, source, medium LIMIT {TOP_N}
"""

CAMPAIGN_COUNTS_SQL = _MARTS_SQL + f"""
, f AS (SELECT camp, count(*) AS n FROM first_mart WHERE CAST(ts AS DATE) >= DATE '{REPORT_START}' GROUP BY camp)
, l AS (SELECT camp, count(*) AS n FROM last_mart WHERE CAST(ts AS DATE) >= DATE '{REPORT_START}' GROUP BY camp)
SELECT coalesce(f.camp, l.camp) AS campaign, coalesce(f.n, 0) AS first_count, coalesce(l.n, 0) AS last_count
FROM f FULL OUTER JOIN l ON f.camp IS NOT DISTINCT FROM l.camp
"""

CHANNEL_MATRIX_SQL = _MARTS_SQL + """
SELECT coalesce(f.src, '(unknown)') AS first_source, coalesce(f.med, '') AS first_medium,
       coalesce(l.src, '(unknown)') AS last_source, coalesce(l.med, '') AS last_medium,
       count(*) AS purchasers
FROM first_mart f JOIN last_mart l USING (user_key) GROUP BY ALL
"""

LOOKBACK_SERIES_SQL = _series_sql(REPORT_START, REPORT_DAYS, STAGED_ROWS_SQL + f"""
, fc AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.user_key ORDER BY {TOUCH_ORDER_SQL}) AS r
  FROM touches t JOIN anchors a USING (user_key)
  WHERE t.event_timestamp BETWEEN a.anchor - 30 * 86400000000 AND a.anchor
), lc AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.user_key ORDER BY
           CASE WHEN t.event_timestamp < a.anchor THEN 0 ELSE 1 END, {TOUCH_ORDER_DESC_SQL}) AS r
  FROM touches t JOIN anchors a USING (user_key)
  WHERE (t.event_timestamp < a.anchor AND t.event_timestamp >= a.anchor - 30 * 86400000000)
     OR (t.event_name = 'purchase' AND t.event_timestamp = a.anchor)
)
, first_mart AS (SELECT event_ts AS ts FROM fc WHERE r = 1)
, last_mart AS (SELECT event_ts AS ts FROM lc WHERE r = 1)
""")

_PANEL_ORDER_SQL = ", ".join(f"{c} DESC NULLS LAST" for c in rep.PANEL_ORDER)
RECENT_EVENTS_SQL = f"""
SELECT make_timestamp(event_timestamp) AS event_ts, user_pseudo_id, user_id, event_name,
       traffic_source, traffic_medium, campaign, event_id
FROM staged_events ORDER BY {_PANEL_ORDER_SQL.replace('event_ts DESC', 'event_timestamp DESC')} LIMIT {PANEL_LIMIT}
"""

LIVE_PANEL_STATS_SQL = f"""
SELECT max(event_ts) AS latest_event_ts, count(DISTINCT user_pseudo_id) AS active_devices
FROM ({RECENT_EVENTS_SQL})
"""
