"""Attribution per order: the clicks before every single purchase, its path and its products.

The touch before a purchase, and the first one of its lookback, are found in one
ordering of touches and questions ("what comes before this time?"), cut into
pieces that spread a busy identity over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.functions import (
    channel_medium, channel_source, event_ts, is_purchase, is_touch, touch_struct, user_key,
)
from touchcredit.operators.attribution import MICROS_PER_DAY, touch_rows
from touchcredit.operators.sequence import ordered_within
from touchcredit.operators.staging import stage_events


def clicks_before(ordered: DataFrame, touches: DataFrame, lookback_days: int = 30) -> DataFrame:
    """(user_key, order_t, first, last) for every (user_key, order_t) of ``ordered``.

    ``first`` is the first of ``touches`` (user_key, t, touch) from ``lookback_days``
    before the order up to its time; ``last`` the last one in that time strictly
    before it.  Either is NULL without such a touch.
    """
    reach = lookback_days * MICROS_PER_DAY
    # A question has no touch, so it sorts before the touches of its own time.
    asked = ordered.distinct().select("user_key", "order_t", F.explode(F.array(F.col("order_t") - reach, "order_t")).alias("t"))
    answers = ordered_within(touches.unionByName(asked, allowMissingColumns=True), "user_key", ["t", "touch"],
                             following=["touch"], preceding=["touch"]).where(F.col("order_t").isNotNull())
    at_order = F.col("t") == F.col("order_t")
    in_time = F.unix_micros("following_touch.event_ts") <= F.col("order_t")
    near = F.unix_micros("preceding_touch.event_ts") >= F.col("order_t") - reach
    return answers.groupBy("user_key", "order_t").agg(
        F.max(F.when(~at_order & in_time, F.col("following_touch"))).alias("first"),
        F.max(F.when(at_order & near, F.col("preceding_touch"))).alias("last"))


def keyed_touches(staged: DataFrame) -> DataFrame:
    """(user_key, t, touch) of every touch that has an identity."""
    return touch_rows(staged.where(is_touch())).where(F.col("user_key").isNotNull()) \
        .select("user_key", "t", touch_struct().alias("touch"))


def order_clicks(staged: DataFrame, lookback_days: int = 30) -> DataFrame:
    """The clicks before every time at which an identity orders, see ``clicks_before``.

    Copies of a row change neither click.
    """
    touches = keyed_touches(staged)
    ordered = touches.where(F.col("touch.event_name") == "purchase").select("user_key", F.col("t").alias("order_t"))
    return clicks_before(ordered, touches, lookback_days)


def _with_clicks(orders: DataFrame, staged: DataFrame, lookback_days: int) -> DataFrame:
    """Order rows with ``first`` and ``last``; an order without an earlier touch is its own last click."""
    keyed = orders.withColumns({"user_key": user_key(), "order_t": F.col("event_timestamp"), "event_ts": event_ts()})
    return keyed.join(order_clicks(staged, lookback_days), ["user_key", "order_t"]) \
        .withColumn("last", F.coalesce("last", touch_struct()))


def _click(name: str) -> list[Column]:
    fields = {"source": "traffic_source", "medium": "traffic_medium", "campaign": "campaign", "ts": "event_ts"}
    return [F.col(f"{name}.{field}").alias(f"{name}_click_{short}") for short, field in fields.items()]


def order_mart(orders: DataFrame) -> DataFrame:
    """The columns of the order mart, from order rows with their identity, time and clicks."""
    return orders.select("user_key", "event_id", F.col("event_ts").alias("order_ts"), F.col("event_value").alias("order_value"),
                         *_click("first"), *_click("last"))


def order_attribution(staged: DataFrame, lookback_days: int = 30) -> DataFrame:
    """One row per distinct order with its value and the first and last click before it."""
    orders = staged.where(is_purchase() & user_key().isNotNull()).distinct()
    return order_mart(_with_clicks(orders, staged, lookback_days))


def product_channel_sales(raw: DataFrame, lookback_days: int = 30) -> DataFrame:
    """Orders, units and revenue of every product by the last click before its order."""
    orders = stage_events(raw.where(is_purchase() & user_key().isNotNull()).distinct(), "items")
    sold = _with_clicks(orders, stage_events(raw), lookback_days).select(
        channel_source("last.traffic_source").alias("source"), channel_medium("last.traffic_medium").alias("medium"),
        F.filter("items", lambda x: x.isNotNull()).alias("items"))
    # Entries of one product are summed within the order, so that each row is one order of it.
    entries = sold.select("source", "medium", "items", F.posexplode("items").alias("at", "item"))
    repeated = F.exists(F.slice("items", F.lit(1), F.col("at")), lambda x: x["item_id"].eqNullSafe(F.col("item.item_id")))
    return entries.groupBy("item.item_id", "source", "medium").agg(
        F.count(F.when(~repeated, 1)).alias("orders"),
        F.coalesce(F.sum("item.quantity"), F.lit(0)).alias("quantity"),
        F.coalesce(F.sum(F.col("item.quantity") * F.col("item.price")), F.lit(0.0)).alias("revenue"))


def order_paths(staged: DataFrame, lookback_days: int = 30, bucket: int = 4096) -> DataFrame:
    """Per path of sources that led to an order: the number of orders and their revenue.

    An order's path holds the touches since the identity's purchase before it,
    ``lookback_days`` back at most.  So every touch belongs to the next purchase,
    and a path is spelled from stretches of at most ``bucket`` positions.
    """
    touches = staged.where(is_touch() & user_key().isNotNull()).distinct() \
        .select(user_key().alias("user_key"), F.col("event_timestamp").alias("t"), event_ts().alias("event_ts"), "*") \
        .select("user_key", "t", touch_struct().alias("touch"), channel_source().alias("source"),
                F.when(is_purchase(), F.col("event_timestamp")).alias("bought"), "event_value")
    # At one time page views sort before purchases, so they lead to the purchase of that time.
    rows = ordered_within(touches, "user_key", ["t", "touch"], number="at", lag=["t", "source", "bought"],
                          following=["bought"])
    since = F.col("following_bought") - lookback_days * MICROS_PER_DAY
    same_path = (F.col("lag_t") >= since) & (F.col("lag_bought").isNull() | (F.col("lag_t") == F.col("t")))
    goes_on = F.coalesce(same_path & (F.col("lag_source") == F.col("source")), F.lit(False))

    def spelled(where: Column, at: str, text: str) -> Column:
        parts = F.sort_array(F.collect_list(F.when(where, F.struct(at, text))))
        return F.when(F.size(parts) > 0, F.array_join(F.transform(parts, lambda x: x[text]), " > "))

    stretches = rows.where(F.col("t") >= since).withColumn("new", ~goes_on) \
        .groupBy("user_key", "following_bought", F.floor(F.col("at") / bucket).alias("stretch")).agg(
            spelled(F.col("new"), "at", "source").alias("text"), F.count("bought").alias("orders"),
            F.sum(F.when(F.col("bought").isNotNull(), F.col("event_value"))).alias("revenue"))
    return stretches.groupBy("user_key", "following_bought").agg(
        spelled(F.col("text").isNotNull(), "stretch", "text").alias("path"), F.sum("orders").alias("orders"),
        F.sum("revenue").alias("revenue")) \
        .groupBy("path").agg(F.sum("orders").alias("orders"), F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))


def order_ledger(raw: DataFrame, lookback_days: int = 30) -> DataFrame:
    """One clean row per order: id, buyer, time, currency, value and last-click channel.

    Rows that share a transaction id are one order; the one exported last counts,
    so a corrected value replaces the first.  Without an id, identical rows are one
    order.  The value may be stored as a whole number, a number or a text that is a
    plain decimal; ``value_field`` tells which, and is NULL with the value if none is.
    """
    def parameter(key: str) -> Column:
        return F.get(F.filter("event_params", lambda p: p["key"] == F.lit(key)), F.lit(0))["value"]

    bought = raw.where(is_purchase()).withColumn("transaction_id", parameter("transaction_id")["string_value"])
    latest = ["event_date", "event_timestamp", "event_bundle_sequence_id", "user_id", "user_pseudo_id"]
    with_id = bought.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id") \
        .agg(F.max_by(F.struct(*raw.columns), F.struct(*latest)).alias("row")).select("row.*", "transaction_id")
    orders = with_id.unionByName(bought.where(F.col("transaction_id").isNull()).distinct())

    value, finite = F.col("value"), lambda c: F.when(~F.isnan(c) & (F.abs(c) < float("inf")), c)
    text = F.trim(value["string_value"])
    usable = {"int": value["int_value"].cast("double"), "double": finite(value["double_value"]),
              "float": finite(value["float_value"]),
              "string": F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), finite(text.try_cast("double")))}
    rows = stage_events(orders, "transaction_id", parameter("currency")["string_value"].alias("currency"),
                        parameter("value").alias("value")) \
        .withColumns({"order_value": F.coalesce(*usable.values()),
                      "value_field": F.coalesce(*[F.when(v.isNotNull(), F.lit(k)) for k, v in usable.items()])})
    known = _with_clicks(rows.where(user_key().isNotNull()), stage_events(raw), lookback_days).withColumns(
        {"source": channel_source("last.traffic_source"), "medium": channel_medium("last.traffic_medium")})
    unknown = rows.where(user_key().isNull()).withColumn("event_ts", event_ts())
    columns = ["transaction_id", "user_key", F.col("event_ts").alias("order_ts"), "currency", "order_value", "value_field",
               "source", "medium"]
    nothing = F.lit(None).cast("string")
    return known.select(*columns).unionByName(
        unknown.withColumns({"user_key": nothing, "source": nothing, "medium": nothing}).select(*columns))
