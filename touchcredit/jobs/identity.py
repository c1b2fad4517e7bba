"""Identity and model jobs: stitched persons, shared devices, daily mart changes and
data-driven channel credit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.jobs.common import (
    FLATTEN_SELECT, TOUCH_ORDER_DESC_SQL, TOUCH_ORDER_SQL, raw_events, staged_from_raw, stored_staged,
    staged_rows_sql,
)
from touchcredit.jobs.marts import click_select_sql
from touchcredit.functions import touch_struct
from touchcredit.operators import attribution as attr
from touchcredit.operators import identity as ident
from touchcredit.operators import models
from touchcredit.operators.staging import stage_events
from touchcredit.plans.tables import materialize
from touchcredit.session import new_run_dir

# The shard whose load the mart-change review looks at.
CHANGE_SHARD = "20260316"


def _components(spark: SparkSession, data_dir: str) -> DataFrame:
    members, edges = ident.identity_links(raw_events(spark, data_dir), stored_staged(spark, data_dir))
    return ident.connected_components(members, edges)


def identity_stitch_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return _components(spark, data_dir)


def stitched_first_click(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """First touch per purchasing person, after building the identity components."""
    run = out_dir or new_run_dir(spark, "stitched_first_click")
    persons = materialize(_components(spark, data_dir), f"{run}/identity_components")
    rows = ident.person_of_rows(attr.touch_rows(staged_from_raw(spark, data_dir)), persons)
    touch = F.when(attr.is_touch(), touch_struct())
    per = rows.groupBy("person_id").agg(F.max(attr.is_purchase().cast("int")).alias("b"), F.min(touch).alias("f"))
    return per.where(F.col("b") == 1).select(
        "person_id", F.col("f.event_name").alias("event_name"), F.col("f.traffic_source").alias("source"),
        F.col("f.traffic_medium").alias("medium"), F.col("f.campaign").alias("campaign"),
        F.col("f.event_ts").alias("click_ts"))


def shared_device_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ident.shared_devices(raw_events(spark, data_dir))


def mart_changes(earlier: DataFrame, added: DataFrame) -> DataFrame:
    """Purchasers whose first- or last-click credit is new or differs once ``added`` is loaded after ``earlier``.

    Credit is the touch's event name, channel, campaign and time; which device
    or login it came from does not count.  Every row is read once: the states of
    both loads merge into the credit before and after.
    """
    states = attr.touch_state(earlier).withColumn("before", F.lit(True)) \
        .unionByName(attr.touch_state(added).withColumn("before", F.lit(False)))
    before = lambda c: F.when(F.col("before"), F.col(c))
    merged = states.groupBy("user_key").agg(
        F.max("buys").alias("buys"), F.max(before("buys")).alias("bought"),
        F.min("first").alias("new_first"), F.max("last").alias("new_last"),
        F.min(before("first")).alias("old_first"), F.max(before("last")).alias("old_last")).where("buys")
    credit = lambda model: F.struct(F.lit(model).alias("model"), F.when(F.col("bought"), F.col(f"old_{model}")).alias("o"),
                                    F.col(f"new_{model}").alias("n"))
    both = merged.select("user_key", F.inline(F.array(credit("first"), credit("last"))))
    fields = ("event_name", "traffic_source", "traffic_medium", "campaign", "event_ts")
    differs = ~F.struct(*(F.col(f"o.{c}") for c in fields)).eqNullSafe(F.struct(*(F.col(f"n.{c}") for c in fields)))
    change = F.when(F.col("o").isNull(), F.lit("new")).when(differs, F.lit("changed"))
    return both.select("model", "user_key", change.alias("change"),
                       F.col("o.traffic_source").alias("old_source"), F.col("o.traffic_medium").alias("old_medium"),
                       F.col("o.event_ts").alias("old_ts"), F.col("n.traffic_source").alias("new_source"),
                       F.col("n.traffic_medium").alias("new_medium"), F.col("n.event_ts").alias("new_ts")) \
        .where(F.col("change").isNotNull())


def attribution_mart_changes(spark: SparkSession, data_dir: str, shard: str = CHANGE_SHARD) -> DataFrame:
    """Credit changes when the shard ``shard`` is loaded on top of all earlier shards."""
    raw = raw_events(spark, data_dir)
    return mart_changes(stage_events(raw.where(F.col("event_date") < F.lit(shard))),
                        stage_events(raw.where(F.col("event_date") == F.lit(shard))))


def markov_chain_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.markov_removal_effects(staged_from_raw(spark, data_dir))


def shapley_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.shapley_credit(staged_from_raw(spark, data_dir))


def data_driven_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.fitted_channel_credit(staged_from_raw(spark, data_dir))


def attribution_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit of every channel under six attribution models."""
    return models.compared_models(staged_from_raw(spark, data_dir))


# Reference SQL (DuckDB) over views ga_events and staged_events.

_MEMBER_ROWS = """
  SELECT user_pseudo_id, user_id FROM ga_events UNION ALL SELECT user_pseudo_id, user_id FROM staged_events
"""

COMPONENTS_SQL = f"""
WITH RECURSIVE r AS ({_MEMBER_ROWS}),
members AS (
  SELECT 'd:' || user_pseudo_id AS m FROM r WHERE user_pseudo_id IS NOT NULL
  UNION SELECT 'u:' || user_id FROM r WHERE user_id IS NOT NULL
), links AS (
  SELECT DISTINCT 'd:' || user_pseudo_id AS a, 'u:' || user_id AS b FROM r
  WHERE user_pseudo_id IS NOT NULL AND user_id IS NOT NULL
), edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reach(m, x) AS (
  SELECT m, m FROM members
  UNION
  SELECT reach.m, edges.b FROM reach JOIN edges ON reach.x = edges.a
)
SELECT m AS member, min(CAST(x AS BLOB))::VARCHAR AS person_id FROM reach GROUP BY m
"""

STITCHED_FIRST_CLICK_SQL = f"""
WITH persons AS ({COMPONENTS_SQL}),
staged AS ({FLATTEN_SELECT}),
rows AS (
  SELECT s.*, make_timestamp(s.event_timestamp) AS event_ts, p.person_id FROM staged s JOIN persons p
  ON p.member = CASE WHEN s.user_id IS NOT NULL THEN 'u:' || s.user_id ELSE 'd:' || s.user_pseudo_id END
), buyers AS (SELECT DISTINCT person_id FROM rows WHERE event_name = 'purchase'),
t AS (SELECT r.* FROM rows r JOIN buyers USING (person_id) WHERE event_name IN ('page_view', 'purchase'))
SELECT person_id, event_name, traffic_source AS source, traffic_medium AS medium, campaign, event_ts AS click_ts
FROM (SELECT *, row_number() OVER (PARTITION BY person_id ORDER BY {TOUCH_ORDER_SQL}) AS rk FROM t) WHERE rk = 1
"""

SHARED_DEVICE_SQL = """
SELECT user_pseudo_id, count(DISTINCT user_id) AS logins, count(*) AS events,
       count(*) FILTER (WHERE user_id IS NULL) AS anonymous_events,
       make_timestamp(min(event_timestamp)) AS first_ts, make_timestamp(max(event_timestamp)) AS last_ts
FROM ga_events WHERE user_pseudo_id IS NOT NULL GROUP BY user_pseudo_id HAVING count(DISTINCT user_id) >= 2
"""


def _marts_sql(where: str) -> str:
    head = staged_rows_sql(FLATTEN_SELECT + f" WHERE event_date {where}")
    return head + f"""
, f AS ({click_select_sql("first", TOUCH_ORDER_SQL)}), l AS ({click_select_sql("last", TOUCH_ORDER_DESC_SQL)})
SELECT 'first' AS model, user_key, event_name, first_click_source AS source, first_click_medium AS medium,
       first_click_campaign AS campaign, first_click_ts AS ts FROM f
UNION ALL
SELECT 'last', user_key, event_name, last_click_source, last_click_medium, last_click_campaign, last_click_ts FROM l
"""


MART_CHANGES_SQL = f"""
WITH o AS ({_marts_sql(f"< '{CHANGE_SHARD}'")}), n AS ({_marts_sql(f"<= '{CHANGE_SHARD}'")})
SELECT n.model, n.user_key, CASE WHEN o.user_key IS NULL THEN 'new' ELSE 'changed' END AS change,
       o.source AS old_source, o.medium AS old_medium, o.ts AS old_ts,
       n.source AS new_source, n.medium AS new_medium, n.ts AS new_ts
FROM n LEFT JOIN o ON n.model = o.model AND n.user_key = o.user_key
WHERE o.user_key IS NULL OR o.event_name IS DISTINCT FROM n.event_name OR o.source IS DISTINCT FROM n.source
   OR o.medium IS DISTINCT FROM n.medium OR o.campaign IS DISTINCT FROM n.campaign OR o.ts IS DISTINCT FROM n.ts
"""
