"""Readers with declared schemas.

A table is addressed by a folder (the data set) and a name; the reader accepts
either a single Parquet file ``<name>.parquet`` or a folder of that name, which
is how the jobs write partitioned tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw_events(spark: SparkSession, path: str) -> DataFrame:
    """The raw nested export, read with its declared schema (nothing inferred)."""
    return spark.read.schema(schemas.RAW_EVENT).parquet(path)


def scan_event_shards(spark: SparkSession, path: str, start: str, end: str) -> DataFrame:
    """Raw events of the daily shards whose ``yyyyMMdd`` suffix is in [start, end].

    The range is on ``event_date`` compared as text, which is the shard the row
    was exported in; a late row belongs to its export shard.  On a table
    partitioned by ``event_date`` this prunes folders; on a flat file the bound
    is pushed to the Parquet reader and skips row groups by their statistics.
    """
    return (read_raw_events(spark, path)
            .where(F.col("event_date").between(F.lit(start), F.lit(end))))


def shard_times(raw: DataFrame) -> DataFrame:
    """The time index of the daily shards: the oldest and newest event of each."""
    return raw.groupBy("event_date").agg(F.min("event_timestamp").alias("oldest"), F.max("event_timestamp").alias("newest"))


def scan_event_times(spark: SparkSession, path: str, times: DataFrame, since: int, until: int) -> DataFrame:
    """Raw events that happened in [since, until), in microseconds, whenever they were exported.

    Events arrive up to some days late, so the shard's name does not tell; only
    shards whose index entry in ``times`` meets the range are read.
    """
    near = times.where((F.col("newest") >= since) & (F.col("oldest") < until)).select("event_date").collect()
    return read_raw_events(spark, path).where(F.col("event_date").isin(*[r[0] for r in near])
                                              & (F.col("event_timestamp") >= since) & (F.col("event_timestamp") < until))


def read_staged(spark: SparkSession, path: str, *more_paths: str) -> DataFrame:
    """The staged table; extra paths (such as the streamed-rows folder) are unioned."""
    frames = [spark.read.schema(schemas.STAGED_EVENT).parquet(p).select(*schemas.STAGED_COLUMNS)
              for p in (path, *more_paths)]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """The live feed as a static table of JSON lines."""
    return spark.read.schema(schemas.FEED_LINE).parquet(path)
