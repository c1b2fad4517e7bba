"""Erasing people from event tables, and keeping them out of later loads.

What is erased is stored as a table of ids: the requested logins, and the devices
that only people who asked for erasure have logged in on.  Loads that follow filter
their rows with the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def erased_ids(events: DataFrame, requested: DataFrame) -> DataFrame:
    """(user_id, user_pseudo_id) to erase: one of the two is set.

    ``requested`` has the ``user_id`` of everybody who asked.  A device that
    somebody else has logged in on, such as a shared kiosk, is not erased.
    """
    asked = requested.select("user_id").where(F.col("user_id").isNotNull()).distinct()
    pairs = events.select("user_id", "user_pseudo_id").where("user_id IS NOT NULL AND user_pseudo_id IS NOT NULL").distinct()
    devices = pairs.join(asked.withColumn("asked", F.lit(True)), "user_id", "left").groupBy("user_pseudo_id") \
        .agg(F.every(F.coalesce("asked", F.lit(False))).alias("alone")).where("alone")
    return asked.unionByName(devices.select("user_pseudo_id"), allowMissingColumns=True)


def without_erased(events: DataFrame, erased: DataFrame) -> DataFrame:
    """The events of everybody else.  Anonymous rows of an erased device go, rows without any id stay."""
    logins = erased.select("user_id").where(F.col("user_id").isNotNull())
    devices = erased.select(F.col("user_pseudo_id").alias("device")).where(F.col("device").isNotNull())
    kept = events.join(logins, "user_id", "left_anti").select(*events.columns)
    return kept.join(devices, F.col("user_id").isNull() & (F.col("user_pseudo_id") == F.col("device")), "left_anti")
