"""Input helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchcredit.session import prepare
from touchcredit.sources import read_raw_events, read_staged, table_path
from touchcredit.operators.staging import stage_events

RAW_TABLE = "ga_events"
STAGED_TABLE = "staged_events"
FEED_TABLE = "event_feed"


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_raw_events(spark, table_path(data_dir, RAW_TABLE))


def staged_from_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged rows of every raw event (the flattening applied to the whole export)."""
    return stage_events(raw_events(spark, data_dir))


def stored_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """The staged table as it stands from earlier loads."""
    prepare(spark)
    return read_staged(spark, table_path(data_dir, STAGED_TABLE))


# Reference SQL (DuckDB dialect) for the staged rows of every raw event, over a
# view named ga_events.  ``staged_rows_sql`` wraps any query of staged rows in
# the common start of the reference queries that the tests compare the jobs
# with: identity, purchasers, touches of purchasers and purchase anchors.
FLATTEN_SELECT = """
  SELECT event_date, event_timestamp, user_id, user_pseudo_id, event_name,
         list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value AS traffic_source,
         list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS traffic_medium,
         list_filter(event_params, lambda p: p.key = 'campaign')[1].value.string_value AS campaign,
         list_filter(event_params, lambda p: p.key = 'value')[1].value.int_value AS event_value,
         event_bundle_sequence_id, event_previous_timestamp,
         user_pseudo_id || '_' || CAST(event_timestamp AS VARCHAR) || '_' || event_name AS event_id
  FROM ga_events
"""


def staged_rows_sql(staged_query: str = FLATTEN_SELECT) -> str:
    return f"""
WITH staged AS ({staged_query}), keyed AS (
  SELECT *, coalesce(user_id, user_pseudo_id) AS user_key,
         make_timestamp(event_timestamp) AS event_ts
  FROM staged
), buyers AS (
  SELECT DISTINCT user_key FROM keyed WHERE event_name = 'purchase' AND user_key IS NOT NULL
), touches AS (
  SELECT k.* FROM keyed k JOIN buyers b USING (user_key)
  WHERE k.event_name IN ('page_view', 'purchase')
), anchors AS (
  SELECT user_key, max(event_timestamp) AS anchor FROM keyed
  WHERE event_name = 'purchase' AND user_key IS NOT NULL GROUP BY user_key
)
"""


STAGED_ROWS_SQL = staged_rows_sql()

# Touch order in the reference SQL: ascending with NULLs first, and its reverse.
TOUCH_ORDER_SQL = ("event_ts ASC NULLS FIRST, event_name ASC NULLS FIRST, user_pseudo_id ASC NULLS FIRST, "
                   "traffic_source ASC NULLS FIRST, traffic_medium ASC NULLS FIRST, "
                   "campaign ASC NULLS FIRST, user_id ASC NULLS FIRST")
TOUCH_ORDER_DESC_SQL = ("event_ts DESC NULLS LAST, event_name DESC NULLS LAST, user_pseudo_id DESC NULLS LAST, "
                        "traffic_source DESC NULLS LAST, traffic_medium DESC NULLS LAST, "
                        "campaign DESC NULLS LAST, user_id DESC NULLS LAST")

# Reference SQL for the events of the live feed: the lines of a view named event_feed
# whose JSON fields have their types, as a CTE named parsed.
PARSED_FEED_SQL = """
WITH j AS (
  SELECT feed_offset, batch_no, line, coalesce(json_type(js) = 'OBJECT', false) AS is_obj, js
  FROM (SELECT *, CASE WHEN json_valid(line) THEN line END AS js FROM event_feed)
), v AS (
  SELECT *, is_obj
     AND coalesce(json_type(js, '$.event_timestamp') IN ('BIGINT', 'UBIGINT'), false)
     AND coalesce(json_type(js, '$.event_value') IN ('BIGINT', 'UBIGINT', 'NULL'), true)
     AND coalesce(json_type(js, '$.event_date') IN ('VARCHAR', 'NULL'), true)
     AND coalesce(json_type(js, '$.user_id') IN ('VARCHAR', 'NULL'), true)
     AND coalesce(json_type(js, '$.user_pseudo_id') IN ('VARCHAR', 'NULL'), true)
     AND coalesce(json_type(js, '$.event_name') IN ('VARCHAR', 'NULL'), true)
     AND coalesce(json_type(js, '$.traffic_source') IN ('VARCHAR', 'NULL'), true)
     AND coalesce(json_type(js, '$.traffic_medium') IN ('VARCHAR', 'NULL'), true)
     AND coalesce(json_type(js, '$.campaign') IN ('VARCHAR', 'NULL'), true)
     AND coalesce(json_type(js, '$.event_id') IN ('VARCHAR', 'NULL'), true) AS valid
  FROM j
), parsed AS (
  SELECT feed_offset, batch_no,
         line->>'$.event_date' AS event_date,
         CAST(line->>'$.event_timestamp' AS BIGINT) AS event_timestamp,
         make_timestamp(CAST(line->>'$.event_timestamp' AS BIGINT)) AS event_ts,
         line->>'$.user_id' AS user_id, line->>'$.user_pseudo_id' AS user_pseudo_id,
         line->>'$.event_name' AS event_name, line->>'$.traffic_source' AS traffic_source,
         line->>'$.traffic_medium' AS traffic_medium, line->>'$.campaign' AS campaign,
         CAST(line->>'$.event_value' AS BIGINT) AS event_value,
         coalesce(line->>'$.event_id',
                  (line->>'$.user_pseudo_id') || '_' ||
                  CAST(CAST(line->>'$.event_timestamp' AS BIGINT) // 1000 AS VARCHAR)) AS event_id
  FROM v WHERE valid
)
"""
