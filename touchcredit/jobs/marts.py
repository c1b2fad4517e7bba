"""Attribution jobs: staging, sequencing and the first/last-click marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchcredit.jobs.common import STAGED_ROWS_SQL, TOUCH_ORDER_DESC_SQL, TOUCH_ORDER_SQL, staged_from_raw
from touchcredit.operators import attribution as attr
from touchcredit.functions import user_key
from touchcredit.operators.sequence import event_sequence, gap_sessions as sessionize
from touchcredit.plans.tables import materialize
from touchcredit.session import new_run_dir


def build_marts(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """Write staged, sequence and the combined attribution table; return the latter."""
    staged = materialize(staged_from_raw(spark, data_dir), f"{run}/staged_events", ["event_date"])
    seq = materialize(event_sequence(staged), f"{run}/event_sequence")
    return materialize(attr.click_attribution(seq), f"{run}/click_attribution")


def first_click_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stage, sequence, then replace the first-click mart; returns the mart."""
    run = out_dir or new_run_dir(spark, "first_click_mart")
    attributed = build_marts(spark, data_dir, run)
    return materialize(attr.first_click_mart(attributed), f"{run}/mart_attribution_first")


def last_click_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    run = out_dir or new_run_dir(spark, "last_click_mart")
    attributed = build_marts(spark, data_dir, run)
    return materialize(attr.last_click_mart(attributed), f"{run}/mart_attribution_last")


def purchasing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.purchasers(staged_from_raw(spark, data_dir))


def purchaser_touch_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.purchaser_journeys(staged_from_raw(spark, data_dir)).select(*attr.JOURNEY_COLUMNS)


def touch_order_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.touch_order_ranks(staged_from_raw(spark, data_dir))


def first_click_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.first_click_lookback(staged_from_raw(spark, data_dir), 30)


def last_click_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.last_click_lookback(staged_from_raw(spark, data_dir), 30)


def last_touch_before_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.last_click_lookback(staged_from_raw(spark, data_dir), None)


def unattributable_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return attr.unattributable_purchases(staged_from_raw(spark, data_dir))


def build_event_sequence(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Full refresh of the sequence table over all staged rows."""
    run = out_dir or new_run_dir(spark, "build_event_sequence")
    return materialize(event_sequence(staged_from_raw(spark, data_dir)), f"{run}/event_sequence")


def gap_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions of every identity, split where more than 30 minutes pass without an event."""
    staged = staged_from_raw(spark, data_dir)
    return sessionize(staged.select(user_key().alias("user_key"), "event_timestamp"), 30)


# Reference SQL (DuckDB) for the jobs above, over views ga_events and staged_events.

FLATTENED_EVENTS_SQL = STAGED_ROWS_SQL + """
SELECT event_date, event_timestamp, user_id, user_pseudo_id, event_name, traffic_source,
       traffic_medium, campaign, event_value, event_bundle_sequence_id, event_previous_timestamp, event_id
FROM staged
"""

PURCHASING_USERS_SQL = STAGED_ROWS_SQL + """
SELECT DISTINCT user_key FROM keyed WHERE event_name = 'purchase'
"""

PURCHASER_JOURNEYS_SQL = STAGED_ROWS_SQL + """
SELECT user_key, event_name, traffic_source, traffic_medium, campaign, event_ts FROM touches
"""

def click_select_sql(prefix: str, order_sql: str, touches: str = "touches") -> str:
    """One mart row per purchaser: its first touch in ``order_sql``."""
    return f"""
SELECT user_key, event_name, traffic_source AS {prefix}_click_source, traffic_medium AS {prefix}_click_medium,
       campaign AS {prefix}_click_campaign, event_ts AS {prefix}_click_ts
FROM (SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY {order_sql}) AS r FROM {touches})
WHERE r = 1
"""


FIRST_CLICK_SQL = STAGED_ROWS_SQL + click_select_sql("first", TOUCH_ORDER_SQL)
LAST_CLICK_SQL = STAGED_ROWS_SQL + click_select_sql("last", TOUCH_ORDER_DESC_SQL)

TOUCH_RANKS_SQL = STAGED_ROWS_SQL + f"""
SELECT user_key, event_name, traffic_source, traffic_medium, campaign, event_ts,
       row_number() OVER (PARTITION BY user_key ORDER BY {TOUCH_ORDER_SQL}) AS first_rank,
       count(*) OVER (PARTITION BY user_key) + 1
         - row_number() OVER (PARTITION BY user_key ORDER BY {TOUCH_ORDER_SQL}) AS last_rank
FROM touches
"""

FIRST_CLICK_LOOKBACK_SQL = STAGED_ROWS_SQL + f"""
, ranked AS (
  SELECT t.*, row_number() OVER (PARTITION BY t.user_key ORDER BY {TOUCH_ORDER_SQL}) AS r
  FROM touches t JOIN anchors a USING (user_key)
  WHERE t.event_timestamp BETWEEN a.anchor - 30 * 86400000000 AND a.anchor
)
SELECT user_key, event_name, traffic_source AS first_click_source, traffic_medium AS first_click_medium,
       campaign AS first_click_campaign, event_ts AS first_click_ts
FROM ranked WHERE r = 1
"""


def _last_before_anchor_sql(lower_bound: str) -> str:
    return STAGED_ROWS_SQL + f"""
, cand AS (
  SELECT t.*, CASE WHEN t.event_timestamp < a.anchor {lower_bound} THEN 0 ELSE 1 END AS fallback
  FROM touches t JOIN anchors a USING (user_key)
  WHERE (t.event_timestamp < a.anchor {lower_bound})
     OR (t.event_name = 'purchase' AND t.event_timestamp = a.anchor)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY fallback, {TOUCH_ORDER_DESC_SQL}) AS r FROM cand
)
SELECT user_key, event_name, traffic_source AS last_click_source, traffic_medium AS last_click_medium,
       campaign AS last_click_campaign, event_ts AS last_click_ts
FROM ranked WHERE r = 1
"""


LAST_CLICK_LOOKBACK_SQL = _last_before_anchor_sql("AND t.event_timestamp >= a.anchor - 30 * 86400000000")
LAST_TOUCH_BEFORE_PURCHASE_SQL = _last_before_anchor_sql("")

UNATTRIBUTABLE_PURCHASES_SQL = STAGED_ROWS_SQL + """
SELECT event_date, event_timestamp, user_id, user_pseudo_id, event_name, traffic_source,
       traffic_medium, campaign, event_value, event_bundle_sequence_id, event_previous_timestamp, event_id
FROM staged WHERE event_name = 'purchase' AND user_id IS NULL AND user_pseudo_id IS NULL
"""

def sequence_select_sql(keyed: str = "keyed") -> str:
    """The sequence table over a CTE of keyed staged rows (user_key, event_ts added)."""
    return f"""
SELECT user_id, user_pseudo_id, traffic_source, traffic_medium, campaign, event_name, event_ts,
       next_event_raw,
       CAST(trunc((next_event_raw - event_timestamp) / 60000000) AS BIGINT) AS diff_minutes,
       rn, user_key || '_' || CAST(event_timestamp AS VARCHAR) AS session_id
FROM (
  SELECT *, row_number() OVER w AS rn, lead(event_timestamp) OVER w AS next_event_raw
  FROM {keyed} WINDOW w AS (PARTITION BY user_key ORDER BY {TOUCH_ORDER_SQL})
)
"""


EVENT_SEQUENCE_SQL = STAGED_ROWS_SQL + sequence_select_sql()

# Sessions: distinct times per identity, a start where the gap to the previous
# distinct time exceeds 30 minutes, session number by running sum of starts.
GAP_SESSIONS_SQL = STAGED_ROWS_SQL + """
, times AS (
  SELECT user_key, event_timestamp AS t, count(*) AS n FROM keyed WHERE user_key IS NOT NULL GROUP BY ALL
), flagged AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY user_key ORDER BY t) <= 1800000000 THEN 0 ELSE 1 END AS s
  FROM times
), numbered AS (
  SELECT *, sum(s) OVER (PARTITION BY user_key ORDER BY t ROWS UNBOUNDED PRECEDING) AS sid FROM flagged
)
SELECT user_key, make_timestamp(min(t)) AS session_start, make_timestamp(max(t)) AS session_end,
       CAST(sum(n) AS BIGINT) AS n_events
FROM numbered GROUP BY user_key, sid
"""
