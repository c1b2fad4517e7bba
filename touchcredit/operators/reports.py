"""Dashboard reports over the attribution marts and the staged table.

Counts are aggregated before any join (two-phase aggregation), the date spine
is a generated frame of ``days`` rows, and top-k reports use a total order so
that ``orderBy().limit()`` plans as a single TakeOrderedAndProject.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.functions import channel_medium, channel_source


def _date(value: str | dt.date):
    return F.lit(str(value)).cast("date")


def daily_counts(mart: DataFrame, ts_col: str, start, end=None, name: str = "n") -> DataFrame:
    """Mart rows per UTC date of ``ts_col``, from ``start`` (and up to ``end`` if given)."""
    day = F.to_date(F.col(ts_col))
    cond = day >= _date(start)
    if end is not None:
        cond = cond & (day <= _date(end))
    return mart.where(cond).groupBy(day.alias("day")).agg(F.count(F.lit(1)).alias(name))


def day_spine(spark: SparkSession, start, days: int) -> DataFrame:
    """Exactly ``days`` consecutive dates from ``start``."""
    first = _date(start)
    return spark.range(1).select(
        F.explode(F.sequence(first, F.date_add(first, days - 1))).alias("day"))


def daily_first_last_series(first_mart: DataFrame, last_mart: DataFrame, start, days: int = 14,
                            first_ts: str = "first_click_ts", last_ts: str = "last_click_ts") -> DataFrame:
    """Purchasers credited per day by first and by last click, zero-filled over ``days``.

    Days after the window are cut off; days without credit give 0.  Purchasers
    are counted on the date of the credited touch, so the columns need not agree.
    """
    end = (dt.date.fromisoformat(str(start)) + dt.timedelta(days=days - 1)).isoformat()
    spine = day_spine(first_mart.sparkSession, start, days)
    f = daily_counts(first_mart, first_ts, start, end, "first_count")
    lst = daily_counts(last_mart, last_ts, start, end, "last_count")
    return (spine.join(f, "day", "left").join(lst, "day", "left")
            .select("day", F.coalesce("first_count", F.lit(0)).cast("long").alias("first_count"),
                    F.coalesce("last_count", F.lit(0)).cast("long").alias("last_count"))
            .orderBy("day"))


def trailing_window_series(first_mart: DataFrame, last_mart: DataFrame, as_of, days: int = 14) -> DataFrame:
    """The daily series for the ``days`` ending on ``as_of``."""
    start = dt.date.fromisoformat(str(as_of)) - dt.timedelta(days=days - 1)
    return daily_first_last_series(first_mart, last_mart, start.isoformat(), days)


def first_last_totals(series: DataFrame) -> DataFrame:
    """Sum of the daily series: (total_first, total_last), 0 when empty."""
    return series.agg(F.coalesce(F.sum("first_count"), F.lit(0)).cast("long").alias("total_first"),
                      F.coalesce(F.sum("last_count"), F.lit(0)).cast("long").alias("total_last"))


def _since(mart: DataFrame, ts_col: str, start) -> DataFrame:
    return mart.where(F.to_date(F.col(ts_col)) >= _date(start))


def channel_first_last_counts(first_mart: DataFrame, last_mart: DataFrame, start) -> DataFrame:
    """Purchasers per normalized (source, medium) by first and last click since ``start``."""
    f = (_since(first_mart, "first_click_ts", start)
         .groupBy(channel_source("first_click_source").alias("source"),
                  channel_medium("first_click_medium").alias("medium"))
         .agg(F.count(F.lit(1)).alias("first_count")))
    lst = (_since(last_mart, "last_click_ts", start)
           .groupBy(channel_source("last_click_source").alias("source"),
                    channel_medium("last_click_medium").alias("medium"))
           .agg(F.count(F.lit(1)).alias("last_count")))
    return (f.join(lst, ["source", "medium"], "full")
            .select("source", "medium",
                    F.coalesce("first_count", F.lit(0)).cast("long").alias("first_count"),
                    F.coalesce("last_count", F.lit(0)).cast("long").alias("last_count")))


def top_channels(channel_counts: DataFrame, top_n: int = 25) -> DataFrame:
    """The ``top_n`` channels by first + last credit; ties by source, then medium."""
    total = F.col("first_count") + F.col("last_count")
    return channel_counts.orderBy(total.desc(), F.col("source").asc(), F.col("medium").asc()).limit(top_n)


def dashboard_panels(first_mart: DataFrame, last_mart: DataFrame, start, windows: tuple[int, ...] = (7, 14, 30),
                     top_n: int = 25) -> DataFrame:
    """The daily series and totals of every window length, and the top channels, one row per figure.

    ``panel`` names what a row belongs to; columns that a panel does not use are NULL.
    """
    daily = daily_first_last_series(first_mart, last_mart, start, max(windows))
    series = daily.select("*", F.explode(F.array(*map(F.lit, windows))).alias("window_days")) \
        .where(F.datediff("day", _date(start)) < F.col("window_days"))
    totals = series.groupBy("window_days").agg(F.sum("first_count").alias("first_count"),
                                               F.sum("last_count").alias("last_count"))
    channels = top_channels(channel_first_last_counts(first_mart, last_mart, start), top_n)
    named = [f.withColumn("panel", F.lit(n)) for n, f in (("series", series), ("totals", totals), ("channels", channels))]
    return named[0].unionByName(named[1], allowMissingColumns=True).unionByName(named[2], allowMissingColumns=True) \
        .select("panel", "window_days", "day", "source", "medium", "first_count", "last_count")


def campaign_first_last_counts(first_mart: DataFrame, last_mart: DataFrame, start) -> DataFrame:
    """Purchasers per exact campaign (NULL is one group) by first and last click since ``start``."""
    f = (_since(first_mart, "first_click_ts", start)
         .groupBy(F.col("first_click_campaign").alias("campaign"))
         .agg(F.count(F.lit(1)).alias("first_count")))
    lst = (_since(last_mart, "last_click_ts", start)
           .groupBy(F.col("last_click_campaign").alias("l_campaign"))
           .agg(F.count(F.lit(1)).alias("last_count")))
    return (f.join(lst, f["campaign"].eqNullSafe(lst["l_campaign"]), "full")
            .select(F.coalesce("campaign", "l_campaign").alias("campaign"),
                    F.coalesce("first_count", F.lit(0)).cast("long").alias("first_count"),
                    F.coalesce("last_count", F.lit(0)).cast("long").alias("last_count")))


def first_last_channel_matrix(attributed: DataFrame) -> DataFrame:
    """Purchasers by (first-click channel, last-click channel), from ``click_attribution``."""
    return (attributed
            .groupBy(F.coalesce(F.col("first.traffic_source"), F.lit("(unknown)")).alias("first_source"),
                     F.coalesce(F.col("first.traffic_medium"), F.lit("")).alias("first_medium"),
                     F.coalesce(F.col("last.traffic_source"), F.lit("(unknown)")).alias("last_source"),
                     F.coalesce(F.col("last.traffic_medium"), F.lit("")).alias("last_medium"))
            .agg(F.count(F.lit(1)).alias("purchasers")))


PANEL_COLUMNS = ["event_ts", "user_pseudo_id", "user_id", "event_name", "traffic_source",
                 "traffic_medium", "campaign", "event_id"]
PANEL_ORDER = ["event_ts", "event_name", "user_pseudo_id", "traffic_source", "traffic_medium",
               "campaign", "user_id", "event_id"]


def panel_rows(staged: DataFrame) -> DataFrame:
    cols = [F.col(c) for c in PANEL_COLUMNS if c != "event_ts"]
    ts = F.col("event_ts") if "event_ts" in staged.columns else F.timestamp_micros("event_timestamp")
    return staged.select(ts.alias("event_ts"), *cols)


def recent_events(staged: DataFrame, limit: int = 50) -> DataFrame:
    """The newest ``limit`` events, newest first, by a total order (copies stay separate)."""
    return (panel_rows(staged)
            .orderBy(*[F.col(c).desc_nulls_last() for c in PANEL_ORDER])
            .limit(limit))


def live_panel_stats(panel: DataFrame) -> DataFrame:
    """Latest event time and distinct devices among the panel rows (NULL and 0 when empty)."""
    return panel.agg(F.max("event_ts").alias("latest_event_ts"),
                     F.count_distinct("user_pseudo_id").cast("long").alias("active_devices"))
