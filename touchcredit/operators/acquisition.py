"""What acquired visitors do later: weekly cohorts and sessions by channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions import (
    channel_medium, channel_source, event_ts, is_purchase, is_touch, touch_struct, user_key,
)
from touchcredit.operators.sequence import session_rows


def _distinct_rows(staged: DataFrame) -> DataFrame:
    return staged.where(user_key().isNotNull()).distinct() \
        .withColumns({"user_key": user_key(), "event_ts": event_ts(), "t": F.col("event_timestamp")})


def cohort_value(staged: DataFrame) -> DataFrame:
    """Per channel, week of the first touch and week since: active identities, purchasers, revenue.

    An identity is first reduced to one row per week, so the windows below see
    weeks, never events.
    """
    weeks = _distinct_rows(staged.where(is_touch())) \
        .groupBy("user_key", F.to_date(F.date_trunc("week", "event_ts")).alias("week")) \
        .agg(F.min(touch_struct()).alias("touch"), F.max(is_purchase().cast("int")).alias("buys"),
             F.sum(F.when(is_purchase(), F.col("event_value"))).alias("revenue"))
    of_key = Window.partitionBy("user_key")
    known = weeks.withColumns({"first": F.min("touch").over(of_key), "cohort_week": F.min("week").over(of_key)})
    cohort = ["source", "medium", "cohort_week"]
    values = known.groupBy(channel_source("first.traffic_source").alias("source"),
                           channel_medium("first.traffic_medium").alias("medium"), "cohort_week",
                           (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no")) \
        .agg(F.count(F.lit(1)).alias("active_users"), F.sum("buys").alias("purchasers"),
             F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
    # Every member of a cohort is active in its first week.
    size = F.max(F.when(F.col("week_no") == 0, F.col("active_users"))).over(Window.partitionBy(*cohort))
    return values.select(*cohort, "week_no", size.alias("cohort_size"), "active_users", "purchasers", "revenue")


def session_report(staged: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per channel: sessions, those left after one page, those with a purchase, and revenue.

    A session belongs to the first source it names, in touch order.
    """
    views = F.count(F.when(F.col("event_name") == "page_view", 1))
    sessions = session_rows(_distinct_rows(staged), gap_minutes).groupBy("user_key", "session_start").agg(
        F.min(F.when(F.col("traffic_source").isNotNull(), touch_struct())).alias("named"), views.alias("views"),
        F.max(is_purchase().cast("int")).alias("buys"),
        F.sum(F.when(is_purchase(), F.col("event_value"))).alias("revenue"))
    return sessions.groupBy(channel_source("named.traffic_source").alias("source"),
                            channel_medium("named.traffic_medium").alias("medium")) \
        .agg(F.count(F.lit(1)).alias("sessions"),
             F.count(F.when((F.col("views") == 1) & (F.col("buys") == 0), 1)).alias("bounces"),
             F.sum("buys").alias("purchase_sessions"), F.avg("buys").alias("purchase_rate"),
             F.coalesce(F.sum("revenue"), F.lit(0)).alias("revenue"))
