"""Multi-touch attribution over each purchaser's credited touches.

Credited touches are a purchaser's page views and purchases in the lookback
before its latest purchase (``credited_touches``).  Every model first reduces a
purchaser to one row per channel (touch count, first and last touch, weight
sum), combined map-side, and takes the purchaser's totals from those rows.  So
the touches are read once, and a device with a large share of all events costs
only its partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions import channel_medium, channel_source, touch_struct
from touchcredit.operators.attribution import credited_touches

MICROS_PER_DAY = 86_400_000_000
CHANNEL = ["source", "medium"]


def _channel_touches(rows: DataFrame, lookback_days: int | None) -> DataFrame:
    return credited_touches(rows, lookback_days).select(
        "*", channel_source().alias("source"), channel_medium().alias("medium"))


def _per_purchaser_channel(touches: DataFrame, *extra: Column) -> DataFrame:
    return touches.groupBy("user_key", *CHANNEL).agg(F.count(F.lit(1)).alias("c"), *extra)


def _of_purchaser(total: Column) -> Column:
    """An aggregate over one purchaser's channels, never over its touches."""
    return total.over(Window.partitionBy("user_key"))


def _credit(per_channel: DataFrame, share: Column) -> DataFrame:
    return per_channel.withColumn("share", share).groupBy(*CHANNEL) \
        .agg(F.sum("share").alias("credit"), F.sum("c").cast("bigint").alias("touches"))


def linear_credit(rows: DataFrame, lookback_days: int | None = 30) -> DataFrame:
    """Each of a purchaser's n credited touches earns 1/n."""
    per = _per_purchaser_channel(_channel_touches(rows, lookback_days))
    return _credit(per, F.col("c") / _of_purchaser(F.sum("c")))


def position_credit(rows: DataFrame, lookback_days: int | None = 30,
                    first_share: float = 0.4, last_share: float = 0.4) -> DataFrame:
    """40% to the first and 40% to the last touch, the rest shared by the middle touches.

    One touch takes all the credit, two touches take half each.  Copies of the
    first touch are middle touches: only one row is first.
    """
    per = _per_purchaser_channel(_channel_touches(rows, lookback_days), F.min(touch_struct()).alias("lo"),
                                 F.max(touch_struct()).alias("hi")) \
        .withColumns({"n": _of_purchaser(F.sum("c")),
                      "is_first": F.col("lo").eqNullSafe(_of_purchaser(F.min("lo"))).cast("int"),
                      "is_last": F.col("hi").eqNullSafe(_of_purchaser(F.max("hi"))).cast("int")})
    middle = (1.0 - first_share - last_share) / (F.col("n") - 2)
    ends = F.col("is_first") + F.col("is_last")
    return _credit(per, F.when(F.col("n") <= 2, F.col("c") / F.col("n"))
                   .otherwise(F.col("is_first") * first_share + F.col("is_last") * last_share
                              + (F.col("c") - ends) * middle))


def time_decay_credit(rows: DataFrame, lookback_days: int | None = 30, half_life_days: float = 7.0) -> DataFrame:
    """Weight 2^-(anchor - t)/half_life per touch, scaled to sum to 1 per purchaser."""
    weight = F.pow(F.lit(2.0), -(F.col("anchor") - F.col("t")) / F.lit(half_life_days * MICROS_PER_DAY))
    per = _per_purchaser_channel(_channel_touches(rows, lookback_days), F.sum(weight).alias("w"))
    return _credit(per, F.col("w") / _of_purchaser(F.sum("w")))


def assisted_conversions(rows: DataFrame, lookback_days: int | None = 30) -> DataFrame:
    """Per channel: purchasers it closed (last credited touch) and purchasers it assisted.

    A channel assists a purchaser when it holds a credited touch other than the
    closing row; a copy of the closing row is such a touch.
    """
    per = _per_purchaser_channel(_channel_touches(rows, lookback_days), F.max(touch_struct()).alias("hi")) \
        .withColumn("closes", F.col("hi").eqNullSafe(_of_purchaser(F.max("hi"))))
    assists = F.col("c") > F.col("closes").cast("int")
    out = per.groupBy(*CHANNEL).agg(F.count(F.when(F.col("closes"), 1)).alias("last_click"),
                                    F.count(F.when(assists, 1)).alias("assisted"))
    return out.select(*CHANNEL, "last_click", "assisted",
                      F.when(F.col("last_click") > 0, F.col("assisted") / F.col("last_click"))
                      .alias("ratio"))
