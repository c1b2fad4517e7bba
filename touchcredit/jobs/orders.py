"""Jobs that credit every order, instead of every purchaser."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchcredit.jobs.common import STAGED_ROWS_SQL, TOUCH_ORDER_DESC_SQL, TOUCH_ORDER_SQL, raw_events, staged_from_raw
from touchcredit.operators import orders
from touchcredit.operators.analysis import ranked_paths
from touchcredit.plans.tables import materialize
from touchcredit.session import new_run_dir


def order_attribution_mart(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the order mart: first and last click within 30 days before every order."""
    mart = orders.order_attribution(staged_from_raw(spark, data_dir))
    return materialize(mart, f"{out_dir or new_run_dir(spark, 'order_attribution_mart')}/mart_attribution_order")


def product_channel_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units and revenue of every product by the last click before its order."""
    return orders.product_channel_sales(raw_events(spark, data_dir))


def top_conversion_paths_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 channel paths whose orders bring the most revenue."""
    return ranked_paths(orders.order_paths(staged_from_raw(spark, data_dir)), "revenue", 20)


def order_value_ledger(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the order ledger, and the report of orders that have no usable value."""
    run = out_dir or new_run_dir(spark, "order_value_ledger")
    ledger = materialize(orders.order_ledger(raw_events(spark, data_dir)), f"{run}/order_ledger")
    materialize(ledger.where("order_value IS NULL"), f"{run}/orders_without_value")
    return ledger


# Reference SQL (DuckDB) over a view named ga_events.

CLICKS_SQL = f"""
, visits AS (SELECT DISTINCT * FROM touches), purchases AS (SELECT * FROM visits WHERE event_name = 'purchase')
, times AS (SELECT DISTINCT user_key, event_timestamp AS ordered FROM purchases)
, before AS (
  SELECT v.*, ordered FROM visits v JOIN times USING (user_key)
  WHERE event_timestamp BETWEEN ordered - 30 * 86400000000 AND ordered
), f AS (
  SELECT * FROM before QUALIFY row_number() OVER (PARTITION BY user_key, ordered ORDER BY {TOUCH_ORDER_SQL}) = 1
), l AS (
  SELECT * FROM before WHERE event_timestamp < ordered
  QUALIFY row_number() OVER (PARTITION BY user_key, ordered ORDER BY {TOUCH_ORDER_DESC_SQL}) = 1
)
"""

_ORDERS_SQL = STAGED_ROWS_SQL + CLICKS_SQL

CREDITED_ORDERS_SQL = """
SELECT p.user_key, p.event_id, p.event_ts AS order_ts, p.event_value AS order_value,
       f.traffic_source AS first_click_source, f.traffic_medium AS first_click_medium,
       f.campaign AS first_click_campaign, f.event_ts AS first_click_ts,
       CASE WHEN l.ordered IS NULL THEN p.traffic_source ELSE l.traffic_source END AS last_click_source,
       CASE WHEN l.ordered IS NULL THEN p.traffic_medium ELSE l.traffic_medium END AS last_click_medium,
       CASE WHEN l.ordered IS NULL THEN p.campaign ELSE l.campaign END AS last_click_campaign,
       coalesce(l.event_ts, p.event_ts) AS last_click_ts
FROM purchases p JOIN f ON f.user_key = p.user_key AND f.ordered = p.event_timestamp
LEFT JOIN l ON l.user_key = p.user_key AND l.ordered = p.event_timestamp
"""

ORDER_ATTRIBUTION_SQL = _ORDERS_SQL + CREDITED_ORDERS_SQL

PRODUCT_SALES_SQL = _ORDERS_SQL + """
, raw AS (SELECT DISTINCT * FROM ga_events WHERE event_name = 'purchase'
), sold AS (
  SELECT row_number() OVER () AS order_no, coalesce(r.user_id, r.user_pseudo_id) AS user_key, r.event_timestamp, r.items,
         list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value AS own_source,
         list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS own_medium
  FROM raw r WHERE coalesce(r.user_id, r.user_pseudo_id) IS NOT NULL
), entries AS (
  SELECT order_no, unnest(items) AS item,
         coalesce(CASE WHEN l.ordered IS NULL THEN own_source ELSE l.traffic_source END, '(unknown)') AS source,
         coalesce(CASE WHEN l.ordered IS NULL THEN own_medium ELSE l.traffic_medium END, '') AS medium
  FROM sold s LEFT JOIN l ON l.user_key = s.user_key AND l.ordered = s.event_timestamp
)
SELECT item.item_id AS item_id, source, medium, count(DISTINCT order_no) AS orders,
       CAST(coalesce(sum(item.quantity), 0) AS BIGINT) AS quantity,
       coalesce(sum(item.quantity * item.price), 0.0) AS revenue
FROM entries WHERE item IS NOT NULL GROUP BY ALL
"""

WEIGHTED_PATHS_SQL = _ORDERS_SQL + f"""
, steps AS (
  SELECT *, coalesce(traffic_source, '(unknown)') AS source,
         row_number() OVER (PARTITION BY user_key, ordered ORDER BY {TOUCH_ORDER_SQL}) AS pos
  FROM before b WHERE event_timestamp > coalesce(
    (SELECT max(t.ordered) FROM times t WHERE t.user_key = b.user_key AND t.ordered < b.ordered), -1)
), turns AS (
  SELECT *, lag(source) OVER (PARTITION BY user_key, ordered ORDER BY pos) AS previous FROM steps
), paths AS (
  SELECT user_key, ordered, string_agg(source, ' > ' ORDER BY pos) AS path
  FROM turns WHERE previous IS DISTINCT FROM source GROUP BY ALL
), sums AS (
  SELECT path, count(*) AS orders, CAST(coalesce(sum(event_value), 0) AS BIGINT) AS revenue
  FROM purchases p JOIN paths s ON s.user_key = p.user_key AND s.ordered = p.event_timestamp GROUP BY path
)
SELECT row_number() OVER (ORDER BY revenue DESC, CAST(path AS BLOB)) AS rank, * FROM sums QUALIFY rank <= 20
"""

ORDER_LEDGER_SQL = _ORDERS_SQL + """
, raw AS (
  SELECT DISTINCT *, list_filter(event_params, lambda p: p.key = 'transaction_id')[1].value.string_value AS transaction_id,
         list_filter(event_params, lambda p: p.key = 'currency')[1].value.string_value AS currency,
         list_filter(event_params, lambda p: p.key = 'value')[1].value AS v
  FROM ga_events WHERE event_name = 'purchase'
), sold AS (
  SELECT *, coalesce(user_id, user_pseudo_id) AS user_key,
         list_filter(event_params, lambda p: p.key = 'source')[1].value.string_value AS own_source,
         list_filter(event_params, lambda p: p.key = 'medium')[1].value.string_value AS own_medium,
         CASE WHEN isfinite(v.double_value) THEN v.double_value END AS d,
         CASE WHEN isfinite(v.float_value) THEN v.float_value END AS f,
         CASE WHEN regexp_full_match(trim(v.string_value), '-?[0-9]+([.][0-9]+)?') THEN CAST(trim(v.string_value) AS DOUBLE) END AS s
  FROM raw QUALIFY transaction_id IS NULL OR row_number() OVER (
    PARTITION BY transaction_id ORDER BY event_date DESC NULLS LAST, event_timestamp DESC NULLS LAST,
      event_bundle_sequence_id DESC NULLS LAST, user_id DESC NULLS LAST, user_pseudo_id DESC NULLS LAST) = 1
)
SELECT transaction_id, r.user_key, make_timestamp(r.event_timestamp) AS order_ts, currency,
       coalesce(CAST(v.int_value AS DOUBLE), d, f, s) AS order_value,
       CASE WHEN v.int_value IS NOT NULL THEN 'int' WHEN d IS NOT NULL THEN 'double' WHEN f IS NOT NULL THEN 'float'
            WHEN s IS NOT NULL THEN 'string' END AS value_field,
       CASE WHEN r.user_key IS NOT NULL THEN
         coalesce(CASE WHEN l.ordered IS NULL THEN own_source ELSE l.traffic_source END, '(unknown)') END AS source,
       CASE WHEN r.user_key IS NOT NULL THEN
         coalesce(CASE WHEN l.ordered IS NULL THEN own_medium ELSE l.traffic_medium END, '') END AS medium
FROM sold r LEFT JOIN l ON l.user_key = r.user_key AND l.ordered = r.event_timestamp
"""
