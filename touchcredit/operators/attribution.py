"""Single-touch attribution: purchasers, journeys, first/last click and lookbacks.

All per-purchaser choices are aggregates (``min``/``max`` of the touch-order
struct, ``max`` of the purchase time), which Spark combines map-side before the
shuffle on ``user_key``.  No identity's rows are ever gathered in one place, so
a device holding a large share of all events costs no more than its row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.functions import (
    TOUCH_ORDER_COLUMNS, event_micros, is_purchase, is_touch, touch_struct, user_key,
)
from touchcredit.operators.sequence import ordered_within

MICROS_PER_DAY = 86_400_000_000

JOURNEY_COLUMNS = ["user_key", "event_name", "traffic_source", "traffic_medium", "campaign", "event_ts"]


def touch_rows(rows: DataFrame) -> DataFrame:
    """Normalize staged or sequence rows to the columns attribution reads.

    Accepts either ``event_timestamp`` (microseconds) or ``event_ts``.  Adds
    ``user_key``, ``event_ts`` and ``t`` (microseconds).
    """
    if "event_timestamp" in rows.columns:
        t = F.col("event_timestamp")
        ts = F.timestamp_micros(t)
    else:
        t = event_micros(F.col("event_ts"))
        ts = F.col("event_ts")
    return rows.select(user_key().alias("user_key"), "user_id", "user_pseudo_id", "event_name",
                       "traffic_source", "traffic_medium", "campaign",
                       ts.alias("event_ts"), t.alias("t"))


def purchasers(rows: DataFrame) -> DataFrame:
    """Distinct ``user_key`` with a purchase; one NULL row if a purchase has no identity."""
    return touch_rows(rows).where(is_purchase()).select("user_key").distinct()


def purchaser_journeys(rows: DataFrame) -> DataFrame:
    """Every touch (page view or purchase) of every purchaser, copies and later touches kept.

    A left-semi join against the purchasers; NULL keys never match.  Adaptive
    execution splits a hot key's partition on the touch side.
    """
    r = touch_rows(rows).where(F.col("user_key").isNotNull())
    buyers = r.where(is_purchase()).select("user_key").distinct()
    return r.where(is_touch()).join(buyers, "user_key", "left_semi")


def touch_order_ranks(rows: DataFrame) -> DataFrame:
    """Purchaser journeys with ``first_rank`` (touch order) and ``last_rank`` (its reverse)."""
    j = purchaser_journeys(rows)
    ranked = ordered_within(j, "user_key", TOUCH_ORDER_COLUMNS, number="first_rank")
    sizes = j.groupBy("user_key").agg(F.count(F.lit(1)).alias("_n"))
    return (ranked.join(sizes, "user_key")
            .select(*JOURNEY_COLUMNS, "first_rank",
                    (F.col("_n") + 1 - F.col("first_rank")).cast("long").alias("last_rank")))


def touch_state(rows: DataFrame) -> DataFrame:
    """(user_key, buys, first, last) of every identity with a touch: its first and last one, and whether it has bought.

    States of parts of the rows can be merged with ``merged_touch_state``, in any order and more than once.
    """
    # A purchase is a touch too, so no other event is needed to tell who buys.
    r = touch_rows(rows.where(is_touch())).where(F.col("user_key").isNotNull())
    return r.groupBy("user_key").agg(F.max(is_purchase()).alias("buys"), F.min(touch_struct()).alias("first"),
                                     F.max(touch_struct()).alias("last"))


def merged_touch_state(states: DataFrame) -> DataFrame:
    """One state per identity from the states of several loads."""
    return states.groupBy("user_key").agg(F.max("buys").alias("buys"), F.min("first").alias("first"),
                                          F.max("last").alias("last"))


def credited(states: DataFrame) -> DataFrame:
    """(user_key, first, last) of the identities that have bought."""
    return states.where("buys").drop("buys")


def click_attribution(rows: DataFrame) -> DataFrame:
    """Per purchaser, its first and last touch over all history, in one aggregation.

    Returns (user_key, first, last) where ``first``/``last`` are touch structs.
    The last touch may follow the purchase: the purchase itself or a later page
    view can win, and a NULL source is kept rather than skipped.
    """
    return credited(touch_state(rows))


def _mart(col: str, prefix: str, name_col: str = "event_name") -> list[Column]:
    s = F.col(col)
    return [s["event_name"].alias(name_col),
            s["traffic_source"].alias(f"{prefix}_click_source"),
            s["traffic_medium"].alias(f"{prefix}_click_medium"),
            s["campaign"].alias(f"{prefix}_click_campaign"),
            s["event_ts"].alias(f"{prefix}_click_ts")]


def first_click_mart(attributed: DataFrame) -> DataFrame:
    """Mart columns from ``click_attribution`` (or any frame with a ``first`` struct)."""
    return attributed.select("user_key", *_mart("first", "first"))


def last_click_mart(attributed: DataFrame) -> DataFrame:
    return attributed.select("user_key", *_mart("last", "last"))


def both_marts(attributed: DataFrame) -> DataFrame:
    """Both marts side by side, one row per purchaser."""
    return attributed.select("user_key", *_mart("first", "first", "first_event_name"),
                             *_mart("last", "last", "last_event_name"))


def purchase_anchors(rows: DataFrame) -> DataFrame:
    """Per purchaser (non-NULL key), the time of its latest purchase as ``anchor`` (micros)."""
    r = touch_rows(rows) if "t" not in rows.columns else rows
    return (r.where(F.col("user_key").isNotNull() & is_purchase())
            .groupBy("user_key").agg(F.max("t").alias("anchor")))


def anchored_touches(rows: DataFrame) -> DataFrame:
    """Touches of purchasers with their ``anchor``; an equi-join on a per-key table."""
    r = touch_rows(rows).where(F.col("user_key").isNotNull())
    return r.where(is_touch()).join(purchase_anchors(r), "user_key", "inner")


def credited_touches(rows: DataFrame, lookback_days: int | None = 30) -> DataFrame:
    """Touches in [anchor - lookback, anchor], both ends inclusive (no lower bound if None)."""
    a = anchored_touches(rows)
    cond = F.col("t") <= F.col("anchor")
    if lookback_days is not None:
        cond = cond & (F.col("t") >= F.col("anchor") - F.lit(lookback_days * MICROS_PER_DAY))
    return a.where(cond)


def first_click_lookback(rows: DataFrame, lookback_days: int | None = 30) -> DataFrame:
    """Earliest touch within the lookback before the latest purchase; the anchor always qualifies."""
    c = credited_touches(rows, lookback_days)
    return first_click_mart(c.groupBy("user_key").agg(F.min(touch_struct()).alias("first")))


def last_click_lookback(rows: DataFrame, lookback_days: int | None = 30) -> DataFrame:
    """Latest touch strictly before the latest purchase within the lookback.

    Falls back to the last purchase row at the anchor (in touch order) when the
    window holds no earlier touch.  Touches after the anchor never count.
    """
    a = anchored_touches(rows)
    before = F.col("t") < F.col("anchor")
    if lookback_days is not None:
        before = before & (F.col("t") >= F.col("anchor") - F.lit(lookback_days * MICROS_PER_DAY))
    at_anchor = is_purchase() & (F.col("t") == F.col("anchor"))
    agg = a.groupBy("user_key").agg(
        F.coalesce(F.max(F.when(before, touch_struct())),
                   F.max(F.when(at_anchor, touch_struct()))).alias("last"))
    return last_click_mart(agg)


def unattributable_purchases(staged: DataFrame) -> DataFrame:
    """Purchase rows with neither a login nor a device id; they reach no mart."""
    return staged.where(is_purchase() & F.col("user_id").isNull() & F.col("user_pseudo_id").isNull())
