"""Conversion analysis: lags, funnels, channel overlap, paths, revenue and daily activity.

The per-identity figures are aggregates combined map-side (``min``, ``max``,
counts), joined back to a per-identity table only where a figure depends on
another one (touches before the first purchase).  The approximate reports use
sketches with fixed memory (HyperLogLog++ and the Greenwald-Khanna quantile
summary) so that their cost does not grow with the number of identities.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions import (
    channel_medium, channel_source, gap_minutes, is_purchase, is_touch, touch_struct, user_key,
)
from touchcredit.operators.attribution import credited_touches, touch_rows
from touchcredit.operators.sequence import ordered_within

FUNNEL_STEPS = ("page_view", "view_item", "add_to_cart", "begin_checkout", "purchase")


def _keyed(rows: DataFrame) -> DataFrame:
    return touch_rows(rows).where(F.col("user_key").isNotNull())


def time_to_conversion(rows: DataFrame) -> DataFrame:
    """Per purchaser: first touch, first purchase, whole minutes between, touches before it."""
    r = _keyed(rows)
    firsts = r.groupBy("user_key").agg(
        F.min(F.when(is_purchase(), F.col("t"))).alias("fp"),
        F.min(F.when(is_touch(), F.col("t"))).alias("ft")).where(F.col("fp").isNotNull())
    before = (r.where(is_touch()).join(firsts.select("user_key", "fp"), "user_key")
              .where(F.col("t") < F.col("fp")).groupBy("user_key").agg(F.count(F.lit(1)).alias("nb")))
    return (firsts.join(before, "user_key", "left")
            .select("user_key", F.timestamp_micros("ft").alias("first_touch_ts"),
                    F.timestamp_micros("fp").alias("first_purchase_ts"),
                    gap_minutes(F.col("fp"), F.col("ft")).alias("minutes_to_convert"),
                    F.coalesce(F.col("nb"), F.lit(0)).cast("bigint").alias("touches_before")))


def journey_summary(rows: DataFrame) -> DataFrame:
    """Per purchaser: first touch, latest purchase, purchases, touches up to it, lag in seconds."""
    t = credited_touches(rows, None)
    agg = t.groupBy("user_key").agg(
        F.min("t").alias("ft"), F.max("anchor").alias("anchor"),
        F.count(F.when(is_purchase(), 1)).alias("purchases"),
        F.count(F.lit(1)).alias("touches_to_anchor"))
    lag = F.col("anchor") - F.col("ft")
    return agg.select("user_key", F.timestamp_micros("ft").alias("first_touch_ts"),
                      F.timestamp_micros("anchor").alias("anchor_ts"),
                      F.col("purchases").cast("bigint"), F.col("touches_to_anchor").cast("bigint"),
                      ((lag - lag % F.lit(1_000_000)) / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"))


def channel_overlap(journeys: DataFrame) -> DataFrame:
    """Purchasers per unordered pair of sources that they both touched.

    Each purchaser is reduced to its sorted set of sources, purchasers are
    counted per distinct set, and pairs are expanded once per distinct set
    (weighted by its count), never once per purchaser.
    """
    sets = (journeys.select("user_key", channel_source().alias("s")).distinct()
            .groupBy("user_key").agg(F.sort_array(F.collect_list("s")).alias("set"))
            .groupBy("set").agg(F.count(F.lit(1)).alias("k")))
    a = sets.select("set", "k", F.posexplode("set").alias("i", "source_a"))
    pairs = a.select("k", "source_a", F.posexplode("set").alias("j", "source_b"), "i").where(F.col("j") >= F.col("i"))
    return pairs.groupBy("source_a", "source_b").agg(F.sum("k").cast("bigint").alias("purchasers"))


def conversion_funnel(rows: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Identities reaching each step with step times that never decrease.

    The earliest qualifying time of each step is found greedily: step k takes
    the first row of its event at or after the time chosen for step k-1, which
    reaches a step whenever any ordered choice does.  One row per identity
    carries the times from step to step, so each step's rows are read once.
    """
    base = rows.select(user_key().alias("user_key"), "event_name", F.col("event_timestamp").alias("t")) \
        .where(F.col("user_key").isNotNull() & F.col("event_name").isin(*steps))
    times = [f"t{k}" for k in range(len(steps))]
    reached = base.where(F.col("event_name") == steps[0]).groupBy("user_key").agg(F.min("t").alias(times[0]))
    for k, name in enumerate(steps[1:], start=1):
        step_rows = base.where(F.col("event_name") == name).select("user_key", "t")
        reached = reached.join(step_rows, "user_key", "left").groupBy("user_key", *times[:k]) \
            .agg(F.min(F.when(F.col("t") >= F.col(times[k - 1]), F.col("t"))).alias(times[k]))
    users = reached.agg(*[F.count(t).alias(t) for t in times])
    lines = [F.struct(F.lit(k + 1).alias("step"), F.lit(name).alias("event_name"), F.col(times[k]).alias("users"),
                      F.when(F.col(times[0]) > 0, F.col(times[k]) / F.col(times[0])).alias("rate"))
             for k, name in enumerate(steps)]
    return users.select(F.inline(F.array(*lines)))


def revenue_by_last_click(staged: DataFrame, last_mart: DataFrame) -> DataFrame:
    """Order revenue of each purchaser credited to its last-click channel.

    Revenue sums ``event_value`` over a purchaser's distinct purchase rows (rows
    equal in all staged columns count once).
    """
    purchases = staged.where(is_purchase()).distinct().select(user_key().alias("user_key"), "event_value") \
        .where(F.col("user_key").isNotNull())
    revenue = purchases.groupBy("user_key").agg(F.coalesce(F.sum("event_value"), F.lit(0)).alias("rev"))
    m = last_mart.join(revenue, "user_key", "left")
    return (m.groupBy(channel_source("last_click_source").alias("source"),
                      channel_medium("last_click_medium").alias("medium"))
            .agg(F.count(F.lit(1)).alias("purchasers"),
                 F.coalesce(F.sum("rev"), F.lit(0)).cast("bigint").alias("revenue")))


def daily_active(rows: DataFrame) -> DataFrame:
    """Exact distinct identities, devices and purchasers, and rows, per UTC day of the event."""
    r = rows.select(F.to_date(F.timestamp_micros("event_timestamp")).alias("day"),
                    user_key().alias("k"), "user_pseudo_id", "event_name")
    return r.groupBy("day").agg(
        F.count_distinct("k").alias("users"), F.count_distinct("user_pseudo_id").alias("devices"),
        F.count_distinct(F.when(is_purchase(), F.col("k"))).alias("purchasers"),
        F.count(F.lit(1)).alias("events"))


def channel_conversion_rates(rows: DataFrame) -> DataFrame:
    """Per first-touch channel: identities it acquired, how many purchased, and the share."""
    r = _keyed(rows)
    first = F.min(F.when(is_touch(), F.struct(touch_struct().alias("o"), channel_source().alias("source"),
                                               channel_medium().alias("medium"))))
    per_key = r.groupBy("user_key").agg(first.alias("f"), F.max(is_purchase().cast("int")).alias("buys")) \
        .where(F.col("f").isNotNull())
    out = per_key.groupBy(F.col("f.source").alias("source"), F.col("f.medium").alias("medium")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("buys").cast("bigint").alias("purchasers"))
    return out.select("source", "medium", "users", "purchasers",
                      (F.col("purchasers") / F.col("users")).alias("rate"))


def conversion_paths(rows: DataFrame, lookback_days: int | None = 30, bucket: int = 4096) -> DataFrame:
    """Per purchaser, the sources of its credited touches in touch order, runs collapsed.

    Order and the previous source come from the piece-wise ordering, so a hot
    identity is split over many tasks.  The path is then spelled in two steps:
    run starts are joined into segments of at most ``bucket`` positions (groups
    of bounded size, spread over tasks), and a purchaser's segments are joined
    in position order; only the finished text of one path is ever in one place.
    """
    t = credited_touches(rows, lookback_days).withColumn("src", channel_source())
    order = ["event_ts", "event_name", "user_pseudo_id", "traffic_source", "traffic_medium", "campaign", "user_id"]
    seq = ordered_within(t, "user_key", order, number="pos", lag=["src"])
    starts = seq.where(F.col("lag_src").isNull() | (F.col("lag_src") != F.col("src")))
    spell = lambda items, field: F.array_join(
        F.transform(F.sort_array(F.collect_list(items)), lambda x: x[field]), " > ")
    segments = starts.groupBy("user_key", (F.col("pos") / F.lit(bucket)).cast("long").alias("b")) \
        .agg(spell(F.struct("pos", "src"), "src").alias("seg"))
    return segments.groupBy("user_key").agg(spell(F.struct("b", "seg"), "seg").alias("path"))


def ranked_paths(paths: DataFrame, by: str, top_n: int) -> DataFrame:
    """The ``top_n`` rows with the greatest ``by``, ties by path in binary order, ranked without gaps."""
    order = [F.col(by).desc(), F.col("path").cast("binary").asc()]
    return paths.orderBy(*order).limit(top_n) \
        .select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), *paths.columns)


def top_paths(paths: DataFrame, top_n: int = 20) -> DataFrame:
    """The ``top_n`` paths by purchasers."""
    return ranked_paths(paths.groupBy("path").agg(F.count(F.lit(1)).alias("purchasers")), "purchasers", top_n)


def channel_touch_counts(staged: DataFrame, share: float = 0.01) -> DataFrame:
    """Channels carrying at least ``share`` of all touches, with their touch counts.

    Counts are exact: a per-channel count combines map-side into one row per
    channel and partition, which is one pass whatever the data size.
    """
    per = (staged.where(is_touch())
           .groupBy(channel_source().alias("source"), channel_medium().alias("medium"))
           .agg(F.count(F.lit(1)).alias("n")))
    total = F.sum("n").over(Window.partitionBy())
    return (per.select("*", total.alias("total")).where(F.col("n") >= F.lit(share) * F.col("total"))
            .select("source", "medium", F.col("n").cast("double").alias("approx_touches")))


def channel_reach(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct devices per channel (HyperLogLog++)."""
    return (staged.groupBy(channel_source().alias("source"), channel_medium().alias("medium"))
            .agg(F.approx_count_distinct("user_pseudo_id", rsd).cast("double").alias("approx_devices")))


def daily_visitors(staged: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct identities per UTC day of the event (HyperLogLog++)."""
    return (staged.groupBy(F.to_date(F.timestamp_micros("event_timestamp")).alias("day"))
            .agg(F.approx_count_distinct(user_key(), rsd).cast("double").alias("approx_users")))


def gap_quantiles(sequence: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of the minute gaps of the sequence table."""
    q = F.percentile_approx("diff_minutes", [0.5, 0.9, 0.99], accuracy)
    return sequence.agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("p50"), F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"))
