"""Loading jobs: incremental staging, partition backfill, upsert by key, incremental
sequence and the whole batch build.

The jobs never modify the tables of a data set in place: each run first copies
the stored staged table into its own run folder (one partitioned write), then
loads into that copy.  On a cluster the run folder lies under the shared
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.jobs.common import (
    FEED_TABLE, FLATTEN_SELECT, PARSED_FEED_SQL, RAW_TABLE, TOUCH_ORDER_DESC_SQL, TOUCH_ORDER_SQL, raw_events,
    staged_from_raw, staged_rows_sql, stored_staged,
)
from touchcredit.jobs.marts import click_select_sql, sequence_select_sql
from touchcredit.jobs.quality import DEDUPE_ORDER_SQL
from touchcredit.jobs.reports import REPORT_START
from touchcredit.operators.quality import clean_channels
from touchcredit.operators.reports import dashboard_panels
from touchcredit.operators.sequence import event_sequence
from touchcredit.operators.staging import stage_events, stage_with_address_tags
from touchcredit.plans import tables
from touchcredit.plans.build import BuildResult, batch_build, joined_marts, load_into_marts, write_marts
from touchcredit.session import new_run_dir, stored
from touchcredit.sources import read_feed, scan_event_shards, table_path
from touchcredit.streaming.feed import as_staged, parsed_events

# The month of shards an incremental staging run reads.
LOAD_START, LOAD_END = "20260301", "20260331"
# The shard range a backfill re-stages.
BACKFILL_START, BACKFILL_END = "20260301", "20260303"
# Target and delta of the upsert: two loads that overlap on two shards.
UPSERT_TARGET_BEFORE, UPSERT_DELTA_FROM = "20260316", "20260314"
# The first incremental sequence run takes events before this UTC time.
SEQUENCE_FIRST_RUN_BEFORE = dt.datetime(2026, 3, 16, tzinfo=dt.timezone.utc)
# The last shard of the stored sequence that the repair starts from.
SEQUENCE_STORED_UNTIL = "20260315"


def _micros(t: dt.datetime) -> int:
    return int(t.timestamp()) * 1_000_000


def _copy_stored_staged(spark: SparkSession, data_dir: str, run: str) -> str:
    path = f"{run}/staged_events"
    tables.write_staged(stored_staged(spark, data_dir), path, "overwrite")
    return path


def _month_of_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_event_shards(spark, table_path(data_dir, RAW_TABLE), LOAD_START, LOAD_END)


def incremental_stage_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Append the month's staged rows newer than the stored table's latest event."""
    run = out_dir or new_run_dir(spark, "incremental_stage_load")
    target = _copy_stored_staged(spark, data_dir, run)
    return tables.incremental_stage(spark, target, _month_of_shards(spark, data_dir))


def backfill_stage_partitions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Re-stage three shards and replace only their date partitions."""
    run = out_dir or new_run_dir(spark, "backfill_stage_partitions")
    target = _copy_stored_staged(spark, data_dir, run)
    raw = tables.read_table(spark, table_path(data_dir, RAW_TABLE), schemas.RAW_EVENT)
    return tables.backfill_partitions(spark, target, raw, BACKFILL_START, BACKFILL_END)


def upsert_staged_by_event_id(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge a re-exported batch into a staged table by event id.

    The target is the staged rows of the shards before the 16th, the delta those
    from the 14th on.
    """
    target_path = f"{out_dir or new_run_dir(spark, 'upsert_staged_by_event_id')}/staged_events"
    staged = staged_from_raw(spark, data_dir)
    tables.write_staged(staged.where(F.col("event_date") < F.lit(UPSERT_TARGET_BEFORE)), target_path)
    return tables.upsert_partitions(spark, target_path, staged.where(F.col("event_date") >= F.lit(UPSERT_DELTA_FROM)))


def incremental_sequence_load(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two runs of the incremental sequence load: early events, then all events."""
    run = out_dir or new_run_dir(spark, "incremental_sequence_load")
    path = f"{run}/event_sequence"
    staged = staged_from_raw(spark, data_dir)
    cut = _micros(SEQUENCE_FIRST_RUN_BEFORE)
    tables.incremental_sequence(spark, path, staged.where(F.col("event_timestamp") < F.lit(cut)))
    return tables.incremental_sequence(spark, path, staged)


def attribution_batch_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Incremental staging of the month, sequence rebuild, both marts and both audits."""
    run = out_dir or new_run_dir(spark, "attribution_batch_build")
    target = _copy_stored_staged(spark, data_dir, run)
    result = batch_build(spark, _month_of_shards(spark, data_dir), target, run)
    return result.both_marts()


def _live_build(spark: SparkSession, data_dir: str, run: str) -> BuildResult:
    """The batch build with the feed's events, which are stored in a folder of their own first."""
    target = _copy_stored_staged(spark, data_dir, run)
    streamed = f"{run}/streamed_events"
    tables.write_staged(as_staged(parsed_events(read_feed(spark, table_path(data_dir, FEED_TABLE)))), streamed)
    return batch_build(spark, _month_of_shards(spark, data_dir), target, run, streamed)


def live_batch_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole build over batch and live events, so that live purchases earn credit."""
    return _live_build(spark, data_dir, out_dir or new_run_dir(spark, "live_batch_build")).both_marts()


def dashboard_refresh(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store both marts once, then replace the dashboard's panels from them."""
    run = out_dir or new_run_dir(spark, "dashboard_refresh")
    build = _live_build(spark, data_dir, run)
    return tables.materialize(dashboard_panels(build.first_mart, build.last_mart, REPORT_START), f"{run}/dashboard_panels")


def skipped_event_recovery(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the shards day by day, then add the late rows that those loads skip; returns the added rows."""
    target = _copy_stored_staged(spark, data_dir, out_dir or new_run_dir(spark, "skipped_event_recovery"))
    return tables.recover_skipped(spark, target, tables.load_daily_shards(spark, target, raw_events(spark, data_dir)))


def utm_channel_fill(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the staged table, with missing channels taken from the campaign tags of page addresses."""
    staged = stage_with_address_tags(raw_events(spark, data_dir))
    return tables.materialize(staged, f"{out_dir or new_run_dir(spark, 'utm_channel_fill')}/staged_events", ["event_date"])


def channel_cleanup_apply(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the staged table with cleaned channel spellings and rebuild both marts on it."""
    run = out_dir or new_run_dir(spark, "channel_cleanup_apply")
    cleaned = tables.materialize(clean_channels(staged_from_raw(spark, data_dir)), f"{run}/staged_events", ["event_date"])
    return joined_marts(*write_marts(cleaned, run))


def incremental_attribution_marts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the daily shards one by one, bringing both marts up to date from the shard and the stored state alone."""
    run = out_dir or new_run_dir(spark, "incremental_attribution_marts")
    raw = raw_events(spark, data_dir)
    marts = None
    for (shard,) in raw.select("event_date").distinct().orderBy("event_date").collect():
        marts = load_into_marts(stage_events(raw.where(F.col("event_date") == shard)), run)
    return joined_marts(*(marts or load_into_marts(stage_events(raw), run)))


def sequence_repair(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two loads of the sequence table that lose late rows, then its repair; returns the repair's changes."""
    path = f"{out_dir or new_run_dir(spark, 'sequence_repair')}/event_sequence"
    staged = stored(staged_from_raw(spark, data_dir), "staged-rows")
    tables.write_sequence(event_sequence(staged.where(F.col("event_date") <= SEQUENCE_STORED_UNTIL)), path)
    tables.incremental_sequence(spark, path, staged)
    return tables.repair_sequence(spark, path, staged)


# Reference SQL (DuckDB) over views ga_events, staged_events and event_feed.

_COLS = ", ".join(schemas.STAGED_COLUMNS)

_MONTH_SQL = FLATTEN_SELECT + f"  WHERE event_date BETWEEN '{LOAD_START}' AND '{LOAD_END}'\n"

_LOADED_SQL = f"""
  SELECT {_COLS} FROM staged_events
  UNION ALL
  SELECT {_COLS} FROM ({_MONTH_SQL}) m
  WHERE event_timestamp > coalesce((SELECT max(event_timestamp) FROM staged_events), -9223372036854775808)
"""

INCREMENTAL_STAGE_SQL = _LOADED_SQL

BACKFILL_SQL = f"""
SELECT {_COLS} FROM staged_events WHERE NOT (event_date BETWEEN '{BACKFILL_START}' AND '{BACKFILL_END}')
UNION ALL
SELECT {_COLS} FROM ({FLATTEN_SELECT}) s WHERE event_date BETWEEN '{BACKFILL_START}' AND '{BACKFILL_END}'
"""

UPSERT_SQL = f"""
WITH s AS ({FLATTEN_SELECT}),
t AS (SELECT * FROM s WHERE event_date < '{UPSERT_TARGET_BEFORE}'),
d AS (SELECT * FROM s WHERE event_date >= '{UPSERT_DELTA_FROM}')
SELECT {_COLS} FROM t
WHERE event_id IS NULL OR event_id NOT IN (SELECT event_id FROM d WHERE event_id IS NOT NULL)
UNION ALL
SELECT {_COLS} FROM d
"""

INCREMENTAL_SEQUENCE_SQL = staged_rows_sql() + f"""
, early AS (SELECT * FROM keyed WHERE event_timestamp < {_micros(SEQUENCE_FIRST_RUN_BEFORE)})
, run1 AS ({sequence_select_sql("early")})
, run2 AS ({sequence_select_sql("keyed")})
SELECT * FROM run1
UNION ALL
SELECT * FROM run2 WHERE event_ts > (SELECT max(event_ts) FROM run1)
"""

SEQUENCE_REPAIR_SQL = staged_rows_sql() + f"""
, early AS (SELECT * FROM keyed WHERE event_date <= '{SEQUENCE_STORED_UNTIL}')
, run1 AS ({sequence_select_sql("early")})
, due AS ({sequence_select_sql("keyed")})
, kept AS (SELECT * FROM run1 UNION ALL SELECT * FROM due WHERE event_ts > (SELECT max(event_ts) FROM run1))
SELECT 'remove', * FROM (SELECT * FROM kept EXCEPT ALL SELECT * FROM due)
UNION ALL
SELECT 'add', * FROM (SELECT * FROM due EXCEPT ALL SELECT * FROM kept)
"""


_MARTS_SQL = f"""
, first_mart AS ({click_select_sql("first", TOUCH_ORDER_SQL)})
, last_mart AS ({click_select_sql("last", TOUCH_ORDER_DESC_SQL)})
"""

_BOTH_MARTS_SQL = _MARTS_SQL + """
SELECT f.user_key, f.event_name AS first_event_name, f.first_click_source, f.first_click_medium,
       f.first_click_campaign, f.first_click_ts, l.event_name AS last_event_name, l.last_click_source,
       l.last_click_medium, l.last_click_campaign, l.last_click_ts
FROM first_mart f JOIN last_mart l USING (user_key)
"""

INCREMENTAL_MARTS_SQL = staged_rows_sql() + _BOTH_MARTS_SQL

BATCH_BUILD_SQL = staged_rows_sql(_LOADED_SQL) + _BOTH_MARTS_SQL

_WITH_LIVE_SQL = _LOADED_SQL + f"""
  UNION ALL
  SELECT * FROM ({PARSED_FEED_SQL}
    SELECT event_date, event_timestamp, user_id, user_pseudo_id, event_name, traffic_source, traffic_medium,
           campaign, event_value, NULL, NULL, event_id FROM parsed)
"""

LIVE_BUILD_SQL = staged_rows_sql(_WITH_LIVE_SQL) + _BOTH_MARTS_SQL

DASHBOARD_SQL = staged_rows_sql(_WITH_LIVE_SQL) + _MARTS_SQL + f"""
, clicks AS (
  SELECT CAST(first_click_ts AS DATE) AS day, coalesce(first_click_source, '(unknown)') AS source,
         coalesce(first_click_medium, '') AS medium, 1 AS f, 0 AS l FROM first_mart
  UNION ALL
  SELECT CAST(last_click_ts AS DATE), coalesce(last_click_source, '(unknown)'), coalesce(last_click_medium, ''), 0, 1
  FROM last_mart
), series AS (
  SELECT w AS window_days, CAST(DATE '{REPORT_START}' + CAST(i AS INT) AS DATE) AS day,
         (SELECT coalesce(sum(f), 0) FROM clicks c WHERE c.day = DATE '{REPORT_START}' + CAST(i AS INT)) AS first_count,
         (SELECT coalesce(sum(l), 0) FROM clicks c WHERE c.day = DATE '{REPORT_START}' + CAST(i AS INT)) AS last_count
  FROM (VALUES (7), (14), (30)) v(w), range(30) r(i) WHERE i < w
), channels AS (
  SELECT source, medium, sum(f) AS first_count, sum(l) AS last_count FROM clicks WHERE day >= DATE '{REPORT_START}'
  GROUP BY ALL ORDER BY count(*) DESC, source, medium LIMIT 25
)
SELECT 'series', window_days, day, NULL, NULL, CAST(first_count AS BIGINT), CAST(last_count AS BIGINT) FROM series
UNION ALL
SELECT 'totals', window_days, NULL, NULL, NULL, CAST(sum(first_count) AS BIGINT), CAST(sum(last_count) AS BIGINT)
FROM series GROUP BY window_days
UNION ALL
SELECT 'channels', NULL, NULL, source, medium, CAST(first_count AS BIGINT), CAST(last_count AS BIGINT) FROM channels
"""

RECOVERY_SQL = f"""
WITH s AS ({FLATTEN_SELECT}), marks AS (
  SELECT event_date, greatest((SELECT max(event_timestamp) FROM staged_events), max(max(event_timestamp)) OVER (
           ORDER BY event_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS mark
  FROM s GROUP BY event_date
), judged AS (
  SELECT s.*, coalesce(event_timestamp <= mark, false) AS skipped FROM s JOIN marks USING (event_date)
), missing AS (
  SELECT {_COLS} FROM judged WHERE skipped AND (event_id IS NULL OR event_id NOT IN (
    SELECT event_id FROM staged_events WHERE event_id IS NOT NULL
    UNION ALL SELECT event_id FROM judged WHERE NOT skipped AND event_id IS NOT NULL))
)
SELECT * FROM missing WHERE event_id IS NULL
UNION ALL
SELECT * FROM (SELECT * FROM missing WHERE event_id IS NOT NULL
               QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {DEDUPE_ORDER_SQL}) = 1)
"""


def _address_tag_sql(name: str) -> str:
    written = f"list_filter(tags, lambda x: x[1] = '{name}')[1][2]"
    return f"""CASE WHEN {written} <> '' THEN
      CASE WHEN regexp_matches({written}, '%([^0-9A-Fa-f]|.[^0-9A-Fa-f]|.?$)') THEN {written}
           ELSE url_decode(replace({written}, '+', ' ')) END END"""


CHANNEL_FILL_SQL = f"""
WITH addresses AS (
  SELECT *, split_part(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '#', 1) AS address
  FROM ga_events
), tagged AS (
  SELECT *, list_transform(string_split(substr(address, strpos(address, '?') + 1), '&'),
                           lambda x: [split_part(x, '=', 1), substr(x, length(split_part(x, '=', 1)) + 2)]) AS tags
  FROM addresses
), s AS ({FLATTEN_SELECT.replace("AS event_id", "AS event_id, tags").replace("FROM ga_events", "FROM tagged")}
), t AS (SELECT *, coalesce(traffic_source, traffic_medium, campaign) IS NULL AS bare FROM s)
SELECT event_date, event_timestamp, user_id, user_pseudo_id, event_name,
       CASE WHEN bare THEN {_address_tag_sql("utm_source")} ELSE traffic_source END AS traffic_source,
       CASE WHEN bare THEN {_address_tag_sql("utm_medium")} ELSE traffic_medium END AS traffic_medium,
       CASE WHEN bare THEN {_address_tag_sql("utm_campaign")} ELSE campaign END AS campaign,
       event_value, event_bundle_sequence_id, event_previous_timestamp, event_id
FROM t
"""
