"""Jobs on what acquired visitors do: weekly cohorts and sessions by channel."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.jobs.common import STAGED_ROWS_SQL, TOUCH_ORDER_SQL, staged_from_raw
from touchcredit.operators import acquisition
from touchcredit.operators.propensity import learn_propensity, purchase_chances
from touchcredit.session import new_run_dir, stored

# The moment up to which behaviour is known when chances to buy are asked for.
PROPENSITY_CUT = dt.datetime(2026, 3, 23, tzinfo=dt.timezone.utc)


def acquisition_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly activity, purchasers and revenue of the visitors that each channel brought."""
    return acquisition.cohort_value(staged_from_raw(spark, data_dir))


def session_acquisition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, bounces, purchases and revenue by the channel that brought each session."""
    return acquisition.session_report(staged_from_raw(spark, data_dir))


def purchase_propensity(spark: SparkSession, data_dir: str, cut: dt.datetime = PROPENSITY_CUT,
                        out_dir: str | None = None) -> DataFrame:
    """Chance of every identity seen before ``cut`` to buy in the seven days from then on; stores the fitted model."""
    path = f"{out_dir or new_run_dir(spark, 'purchase_propensity')}/propensity_model"
    moment = int(cut.timestamp()) * 1_000_000
    # Each step of the fit reads the events again, so repeated ones are left out once, before it.
    staged = stored(staged_from_raw(spark, data_dir).where(F.col("event_timestamp") < moment).distinct()
                    .select("user_id", "user_pseudo_id", "event_name", "event_timestamp"), "events-to-learn-from")
    learn_propensity(staged, moment).write().overwrite().save(path)
    return purchase_chances(staged, PipelineModel.load(path), moment)


# Reference SQL (DuckDB) over a view named ga_events.

COHORT_VALUE_SQL = STAGED_ROWS_SQL + f"""
, visits AS (
  SELECT DISTINCT * FROM keyed WHERE user_key IS NOT NULL AND event_name IN ('page_view', 'purchase')
), firsts AS (
  SELECT user_key, coalesce(traffic_source, '(unknown)') AS source, coalesce(traffic_medium, '') AS medium,
         CAST(date_trunc('week', event_ts) AS DATE) AS cohort_week
  FROM visits QUALIFY row_number() OVER (PARTITION BY user_key ORDER BY {TOUCH_ORDER_SQL}) = 1
), sizes AS (SELECT source, medium, cohort_week, count(*) AS cohort_size FROM firsts GROUP BY ALL)
SELECT f.source, f.medium, f.cohort_week,
       CAST(date_diff('day', f.cohort_week, CAST(date_trunc('week', event_ts) AS DATE)) // 7 AS INT) AS week_no,
       any_value(cohort_size) AS cohort_size, count(DISTINCT user_key) AS active_users,
       count(DISTINCT user_key) FILTER (WHERE event_name = 'purchase') AS purchasers,
       CAST(coalesce(sum(event_value) FILTER (WHERE event_name = 'purchase'), 0) AS BIGINT) AS revenue
FROM visits JOIN firsts f USING (user_key) JOIN sizes s USING (source, medium, cohort_week) GROUP BY ALL
"""

SESSION_REPORT_SQL = STAGED_ROWS_SQL + f"""
, visits AS (SELECT DISTINCT * FROM keyed WHERE user_key IS NOT NULL
), flagged AS (
  SELECT *, CASE WHEN event_timestamp - lag(event_timestamp) OVER (PARTITION BY user_key ORDER BY event_timestamp)
                      <= 1800000000 THEN 0 ELSE 1 END AS starts FROM visits
), numbered AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_key ORDER BY event_timestamp, starts DESC ROWS UNBOUNDED PRECEDING) AS sid
  FROM flagged
), named AS (
  SELECT user_key, sid, traffic_source, traffic_medium FROM numbered WHERE traffic_source IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_key, sid ORDER BY {TOUCH_ORDER_SQL}) = 1
), sessions AS (
  SELECT user_key, sid, count(*) FILTER (WHERE event_name = 'page_view') AS views,
         count(*) FILTER (WHERE event_name = 'purchase') AS buys,
         sum(event_value) FILTER (WHERE event_name = 'purchase') AS revenue
  FROM numbered GROUP BY ALL
)
SELECT coalesce(traffic_source, '(unknown)') AS source, coalesce(traffic_medium, '') AS medium, count(*) AS sessions,
       count(*) FILTER (WHERE views = 1 AND buys = 0) AS bounces, count(*) FILTER (WHERE buys > 0) AS purchase_sessions,
       count(*) FILTER (WHERE buys > 0) / count(*) AS purchase_rate,
       CAST(coalesce(sum(revenue), 0) AS BIGINT) AS revenue
FROM sessions LEFT JOIN named USING (user_key, sid) GROUP BY ALL
"""
