"""Analysis jobs over all raw events: multi-touch credit, conversion lags, funnels,
channel overlap, paths, revenue, daily activity and approximate sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchcredit.jobs.common import STAGED_ROWS_SQL, TOUCH_ORDER_SQL, raw_events, staged_from_raw
from touchcredit.jobs.marts import LAST_CLICK_SQL
from touchcredit.operators import analysis as an
from touchcredit.operators import attribution as attr
from touchcredit.operators import multitouch as mt
from touchcredit.operators.reach import daily_device_sketches, rolling_reach
from touchcredit.operators.sequence import event_sequence
from touchcredit.plans.tables import materialize
from touchcredit.session import new_run_dir

LOOKBACK_DAYS = 30


def linear_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.linear_credit(staged_from_raw(spark, data_dir), LOOKBACK_DAYS)


def position_based_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.position_credit(staged_from_raw(spark, data_dir), LOOKBACK_DAYS)


def time_decay_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.time_decay_credit(staged_from_raw(spark, data_dir), LOOKBACK_DAYS, 7.0)


def assisted_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    return mt.assisted_conversions(staged_from_raw(spark, data_dir), LOOKBACK_DAYS)


def time_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.time_to_conversion(staged_from_raw(spark, data_dir))


def purchaser_journey_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.journey_summary(staged_from_raw(spark, data_dir))


def channel_overlap_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.channel_overlap(attr.purchaser_journeys(staged_from_raw(spark, data_dir)))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.conversion_funnel(raw_events(spark, data_dir))


def revenue_by_last_click_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    staged = staged_from_raw(spark, data_dir)
    return an.revenue_by_last_click(staged, attr.last_click_mart(attr.click_attribution(staged)))


def daily_active_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.daily_active(raw_events(spark, data_dir))


def channel_conversion_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.channel_conversion_rates(staged_from_raw(spark, data_dir))


def top_conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.top_paths(an.conversion_paths(staged_from_raw(spark, data_dir), LOOKBACK_DAYS), 20)


def approx_channel_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.channel_touch_counts(staged_from_raw(spark, data_dir), 0.01)


def approx_channel_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.channel_reach(staged_from_raw(spark, data_dir))


def approx_daily_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.daily_visitors(staged_from_raw(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return an.gap_quantiles(event_sequence(staged_from_raw(spark, data_dir)))


def rolling_device_reach(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store a device sketch per day, then answer every 7, 14 and 30 days from the sketches."""
    path = f"{out_dir or new_run_dir(spark, 'rolling_device_reach')}/daily_devices"
    return rolling_reach(materialize(daily_device_sketches(raw_events(spark, data_dir)), path))


# Reference SQL (DuckDB) over a view named ga_events.

_CREDITED = STAGED_ROWS_SQL + f"""
, credited AS (
  SELECT t.*, a.anchor, coalesce(t.traffic_source, '(unknown)') AS source,
         coalesce(t.traffic_medium, '') AS medium,
         row_number() OVER (PARTITION BY t.user_key ORDER BY {TOUCH_ORDER_SQL}) AS pos,
         count(*) OVER (PARTITION BY t.user_key) AS n
  FROM touches t JOIN anchors a USING (user_key)
  WHERE t.event_timestamp BETWEEN a.anchor - 30 * 86400000000 AND a.anchor
)
"""

LINEAR_SQL = _CREDITED + """
SELECT source, medium, sum(1.0 / n) AS credit, count(*) AS touches FROM credited GROUP BY ALL
"""

POSITION_SQL = _CREDITED + """
SELECT source, medium,
       sum(CASE WHEN n = 1 THEN 1.0 WHEN n = 2 THEN 0.5
                WHEN pos = 1 OR pos = n THEN 0.4 ELSE 0.2 / (n - 2) END) AS credit,
       count(*) AS touches
FROM credited GROUP BY ALL
"""

TIME_DECAY_SQL = _CREDITED + """
, w AS (SELECT *, pow(2.0, -(anchor - event_timestamp) / (7.0 * 86400000000)) AS w FROM credited)
, s AS (SELECT *, w / sum(w) OVER (PARTITION BY user_key) AS share FROM w)
SELECT source, medium, sum(share) AS credit, count(*) AS touches FROM s GROUP BY ALL
"""

ASSISTED_SQL = _CREDITED + """
, per AS (
  SELECT user_key, source, medium, bool_or(pos = n) AS closes, bool_or(pos < n) AS assists
  FROM credited GROUP BY ALL
)
SELECT source, medium, count(*) FILTER (WHERE closes) AS last_click, count(*) FILTER (WHERE assists) AS assisted,
       CASE WHEN count(*) FILTER (WHERE closes) > 0
            THEN count(*) FILTER (WHERE assists) / count(*) FILTER (WHERE closes) END AS ratio
FROM per GROUP BY ALL
"""

TOP_PATHS_SQL = _CREDITED + """
, runs AS (
  SELECT *, lag(source) OVER (PARTITION BY user_key ORDER BY pos) AS prev FROM credited
), paths AS (
  SELECT user_key, string_agg(source, ' > ' ORDER BY pos) AS path
  FROM runs WHERE prev IS NULL OR prev <> source GROUP BY user_key
), counts AS (
  SELECT path, count(*) AS purchasers FROM paths GROUP BY path
)
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY purchasers DESC, CAST(path AS BLOB)) AS rank, path, purchasers FROM counts
) WHERE rank <= 20
"""

TIME_TO_CONVERSION_SQL = STAGED_ROWS_SQL + """
, f AS (
  SELECT user_key, min(event_timestamp) FILTER (WHERE event_name = 'purchase') AS fp,
         min(event_timestamp) FILTER (WHERE event_name IN ('page_view', 'purchase')) AS ft,
  FROM keyed WHERE user_key IS NOT NULL GROUP BY user_key HAVING fp IS NOT NULL
)
SELECT f.user_key, make_timestamp(ft) AS first_touch_ts, make_timestamp(fp) AS first_purchase_ts,
       CAST((fp - ft) // 60000000 AS BIGINT) AS minutes_to_convert,
       (SELECT count(*) FROM keyed k WHERE k.user_key = f.user_key
          AND k.event_name IN ('page_view', 'purchase') AND k.event_timestamp < f.fp) AS touches_before
FROM f
"""

JOURNEY_SUMMARY_SQL = STAGED_ROWS_SQL + """
SELECT t.user_key, make_timestamp(min(t.event_timestamp)) AS first_touch_ts, make_timestamp(a.anchor) AS anchor_ts,
       count(*) FILTER (WHERE t.event_name = 'purchase') AS purchases,
       count(*) FILTER (WHERE t.event_timestamp <= a.anchor) AS touches_to_anchor,
       CAST((a.anchor - min(t.event_timestamp)) // 1000000 AS BIGINT) AS lag_seconds
FROM touches t JOIN anchors a USING (user_key) GROUP BY t.user_key, a.anchor
"""

CHANNEL_OVERLAP_SQL = STAGED_ROWS_SQL + """
, s AS (SELECT DISTINCT user_key, coalesce(traffic_source, '(unknown)') AS src FROM touches)
SELECT a.src AS source_a, b.src AS source_b, count(*) AS purchasers
FROM s a JOIN s b ON a.user_key = b.user_key AND CAST(a.src AS BLOB) <= CAST(b.src AS BLOB)
GROUP BY ALL
"""

FUNNEL_SQL = """
WITH r AS (
  SELECT coalesce(user_id, user_pseudo_id) AS k, event_name, event_timestamp AS t FROM ga_events
  WHERE coalesce(user_id, user_pseudo_id) IS NOT NULL
), s1 AS (SELECT k, min(t) AS t FROM r WHERE event_name = 'page_view' GROUP BY k
), s2 AS (SELECT r.k, min(r.t) AS t FROM r JOIN s1 USING (k) WHERE event_name = 'view_item' AND r.t >= s1.t GROUP BY r.k
), s3 AS (SELECT r.k, min(r.t) AS t FROM r JOIN s2 USING (k) WHERE event_name = 'add_to_cart' AND r.t >= s2.t GROUP BY r.k
), s4 AS (SELECT r.k, min(r.t) AS t FROM r JOIN s3 USING (k) WHERE event_name = 'begin_checkout' AND r.t >= s3.t GROUP BY r.k
), s5 AS (SELECT r.k, min(r.t) AS t FROM r JOIN s4 USING (k) WHERE event_name = 'purchase' AND r.t >= s4.t GROUP BY r.k
), c AS (
  SELECT 1 AS step, 'page_view' AS event_name, (SELECT count(*) FROM s1) AS users UNION ALL
  SELECT 2, 'view_item', (SELECT count(*) FROM s2) UNION ALL
  SELECT 3, 'add_to_cart', (SELECT count(*) FROM s3) UNION ALL
  SELECT 4, 'begin_checkout', (SELECT count(*) FROM s4) UNION ALL
  SELECT 5, 'purchase', (SELECT count(*) FROM s5)
)
SELECT step, event_name, users,
       CASE WHEN (SELECT users FROM c WHERE step = 1) > 0 THEN users / (SELECT users FROM c WHERE step = 1) END AS rate
FROM c
"""

REVENUE_SQL = f"""
WITH mart AS ({LAST_CLICK_SQL}),
staged_all AS ({STAGED_ROWS_SQL} SELECT DISTINCT * EXCLUDE (user_key, event_ts) FROM keyed),
rev AS (
  SELECT coalesce(user_id, user_pseudo_id) AS user_key, coalesce(sum(event_value), 0) AS rev
  FROM staged_all WHERE event_name = 'purchase' GROUP BY 1
)
SELECT coalesce(last_click_source, '(unknown)') AS source, coalesce(last_click_medium, '') AS medium,
       count(*) AS purchasers, CAST(coalesce(sum(rev), 0) AS BIGINT) AS revenue
FROM mart LEFT JOIN rev USING (user_key) GROUP BY ALL
"""

DAILY_ACTIVE_SQL = """
SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS day,
       count(DISTINCT coalesce(user_id, user_pseudo_id)) AS users, count(DISTINCT user_pseudo_id) AS devices,
       count(DISTINCT coalesce(user_id, user_pseudo_id)) FILTER (WHERE event_name = 'purchase') AS purchasers,
       count(*) AS events
FROM ga_events GROUP BY ALL
"""

CONVERSION_RATES_SQL = STAGED_ROWS_SQL + f"""
, t AS (SELECT * FROM keyed WHERE user_key IS NOT NULL AND event_name IN ('page_view', 'purchase')),
firsts AS (
  SELECT user_key, coalesce(traffic_source, '(unknown)') AS source, coalesce(traffic_medium, '') AS medium
  FROM (SELECT *, row_number() OVER (PARTITION BY user_key ORDER BY {TOUCH_ORDER_SQL}) AS r FROM t) WHERE r = 1
)
SELECT source, medium, count(*) AS users, count(b.user_key) AS purchasers, count(b.user_key) / count(*) AS rate
FROM firsts f LEFT JOIN buyers b USING (user_key) GROUP BY ALL
"""

HEAVY_HITTERS_SQL = STAGED_ROWS_SQL + """
, c AS (
  SELECT coalesce(traffic_source, '(unknown)') AS source, coalesce(traffic_medium, '') AS medium, count(*) AS n
  FROM keyed WHERE event_name IN ('page_view', 'purchase') GROUP BY ALL
)
SELECT source, medium, CAST(n AS DOUBLE) AS approx_touches FROM c WHERE n >= 0.01 * (SELECT sum(n) FROM c)
"""


#: Exact figures that the estimates of ``rolling_device_reach`` are near.
EXACT_REACH_SQL = """
WITH seen AS (SELECT DISTINCT CAST(make_timestamp(event_timestamp) AS DATE) AS day, user_pseudo_id FROM ga_events)
SELECT d.day, CAST(w AS INTEGER) AS window_days, CAST(count(DISTINCT user_pseudo_id) AS DOUBLE) AS devices
FROM (SELECT DISTINCT day FROM seen) d, (VALUES (7), (14), (30)) v(w), seen s
WHERE s.day BETWEEN d.day - CAST(w - 1 AS INTEGER) AND d.day GROUP BY ALL
"""
