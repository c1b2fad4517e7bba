"""Distinct devices over any range of days, from one small sketch per day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2 ** 14 registers: a standard error of 0.8 % in 8 KB a day.
SKETCH_BITS = 14


def daily_device_sketches(raw: DataFrame) -> DataFrame:
    """(day, devices): a HyperLogLog sketch of the devices of every UTC day of event time."""
    day = F.to_date(F.timestamp_micros("event_timestamp"))
    return raw.groupBy(day.alias("day")).agg(F.hll_sketch_agg("user_pseudo_id", SKETCH_BITS).alias("devices"))


def rolling_reach(sketches: DataFrame, windows: Sequence[int] = (7, 14, 30)) -> DataFrame:
    """Devices reached in the days up to each stored day: (day, window_days, approx_devices)."""
    lengths = F.explode(F.array(*[F.lit(n) for n in windows]))
    reached = sketches.select("*", lengths.alias("window_days")) \
        .withColumn("later", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1))) \
        .select(F.date_add("day", F.col("later")).alias("day"), "window_days", "devices")
    return reached.join(sketches.select("day"), "day").groupBy("day", "window_days") \
        .agg(F.hll_sketch_estimate(F.hll_union_agg("devices")).cast("double").alias("approx_devices"))
