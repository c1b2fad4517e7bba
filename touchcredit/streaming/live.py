"""Live reports kept current from the deduplicated live rows.

Each report is its own streaming query over the streamed-rows folder that the
deduplicating ingest writes.  That folder is read through the file sink's
commit log, so no directory is listed.

The queries hold no state in Spark.  A micro-batch is summed up into a part
(per window and device, per stretch of activity of an identity, per purchaser, or
as its newest rows), and the part goes into a running table, which merges parts
as it grows.  So a row counts however late it comes, the result does not depend
on how many deliveries a micro-batch takes, and a reader always finds one
snapshot and a few parts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchcredit import schemas
from touchcredit.functions import channel_medium, channel_source, user_key
from touchcredit.operators.attribution import credited, merged_touch_state, touch_state
from touchcredit.plans.running import RunningTable
from touchcredit.streaming.settings import checkpoint_files

# A session window closes at its gap, so a pause of exactly 30 minutes needs a longer one.
SESSION_GAP = "30 minutes 1 microsecond"
SESSION_GAP_MICROS = 30 * 60_000_000
# How far the newest event must be past a session's end before the session counts as closed:
# the gap, and the hour that the ingest waits for late rows.
CLOSED_AFTER = "90 minutes"
# Length and step of the sliding windows; the length is a multiple of the step.
WINDOW, SLIDE = "1 hour", "15 minutes"
# How often a continuously running report refreshes (the live panel's default refresh).
REFRESH = "5 seconds"
PANEL_ORDER = ["event_ts", "event_name", "user_pseudo_id", "traffic_source", "traffic_medium",
               "campaign", "user_id", "event_id"]
PANEL_COLUMNS = ["event_ts", "user_pseudo_id", "user_id", "event_name", "traffic_source",
                 "traffic_medium", "campaign", "event_id"]


def _with_event_ts(rows: DataFrame) -> DataFrame:
    return rows.select(*schemas.STAGED_COLUMNS, F.timestamp_micros("event_timestamp").alias("event_ts"))


def read_kept_rows(spark: SparkSession, rows_path: str, files_per_trigger: int = 64) -> DataFrame:
    """The deduplicated live rows as a stream, with ``event_ts``."""
    return _with_event_ts(spark.readStream.schema(schemas.STAGED_EVENT)
                          .option("maxFilesPerTrigger", files_per_trigger).parquet(rows_path))


def trigger(writer, available_now: bool, every: str = REFRESH):
    """Run to the end of what has landed, or keep running and trigger every ``every``."""
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)


@dataclass(frozen=True)
class LiveReport:
    """A report as the part that one micro-batch adds, the merge of parts into one, and what readers see of it."""
    part: Callable[[DataFrame], DataFrame]
    merge: Callable[[DataFrame], DataFrame]
    shown: Callable[[DataFrame], DataFrame]

    def table(self, spark: SparkSession, path: str, every: int = 32) -> RunningTable:
        nothing = _with_event_ts(spark.createDataFrame([], schemas.STAGED_EVENT))
        return RunningTable(path, self.part(nothing).schema, self.merge, every)


def _summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*[c for c in parts.columns if c != "n"]).agg(F.sum("n").alias("n"))


def _hourly_parts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.date_trunc("hour", "event_ts").alias("window_start"), channel_source().alias("source"),
                        channel_medium().alias("medium"), "event_name", "user_pseudo_id") \
        .agg(F.count(F.lit(1)).alias("n"))


def _counted(parts: DataFrame, *by) -> DataFrame:
    return parts.groupBy(*by).agg(F.sum("n").alias("events"), F.count_distinct("user_pseudo_id").alias("devices"))


def _slot_parts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.window("event_ts", SLIDE).start.alias("slot"), "user_pseudo_id") \
        .agg(F.count(F.lit(1)).alias("n"))


def _sliding_merged(parts: DataFrame) -> DataFrame:
    return _counted(parts, F.window("slot", WINDOW, SLIDE).alias("w")) \
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "events", "devices")


def _session_parts(rows: DataFrame) -> DataFrame:
    return rows.select(user_key().alias("user_key"), "event_ts").where(F.col("user_key").isNotNull()) \
        .groupBy("user_key", F.session_window("event_ts", SESSION_GAP)) \
        .agg(F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"),
             F.count(F.lit(1)).alias("n_events")).drop("session_window")


def _sessions_merged(parts: DataFrame) -> DataFrame:
    """Join an identity's stretches no more than 30 minutes apart; a busy one has few a micro-batch."""
    so_far = Window.partitionBy("user_key").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros("session_start") - F.unix_micros(reached)
    numbered = parts.withColumn("new", F.when(gap <= SESSION_GAP_MICROS, 0).otherwise(1)) \
        .withColumn("session", F.sum("new").over(so_far.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return numbered.groupBy("user_key", "session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
        F.sum("n_events").alias("n_events")).drop("session")


def _marts(states: DataFrame) -> DataFrame:
    fields = {"source": "traffic_source", "medium": "traffic_medium", "campaign": "campaign", "ts": "event_ts"}
    return credited(states).select("user_key", *[F.col(f"{end}.{field}").alias(f"{end}_click_{short}")
                                                 for end in ("first", "last") for short, field in fields.items()])


#: Rows and distinct devices per event hour, source, medium and event name.
HOURLY_CHANNEL_COUNTS = LiveReport(
    _hourly_parts, _summed, lambda parts: _counted(parts, "window_start", "source", "medium", "event_name"))
#: Rows and distinct devices in sliding windows of event time.
ACTIVE_DEVICE_WINDOWS = LiveReport(_slot_parts, _summed, _sliding_merged)
#: Sessions per identity, split where more than 30 minutes pass without an event.
LIVE_SESSIONS = LiveReport(_session_parts, _sessions_merged, _sessions_merged)
#: First and last click of every purchaser.
LIVE_ATTRIBUTION = LiveReport(touch_state, merged_touch_state, lambda parts: _marts(merged_touch_state(parts)))


def start_report(rows: DataFrame, report: LiveReport, out_path: str, checkpoint: str, available_now: bool = True,
                 merge_every: int = 32) -> StreamingQuery:
    """Keep the report at ``out_path`` current with every micro-batch of ``rows``."""
    table = report.table(rows.sparkSession, out_path, merge_every)
    w = rows.writeStream.foreachBatch(lambda batch, batch_id: table.add(report.part(batch), batch_id))
    with checkpoint_files(rows.sparkSession, checkpoint):
        return trigger(w.option("checkpointLocation", checkpoint), available_now).start()


def current_report(spark: SparkSession, report: LiveReport, out_path: str) -> DataFrame:
    """The report over all rows read so far, windows and sessions still open included."""
    return report.shown(report.table(spark, out_path).rows(spark))


def closed_sessions(spark: SparkSession, out_path: str) -> DataFrame:
    """The live sessions that no event in time can extend any more, as they close while the feed goes on."""
    sessions = current_report(spark, LIVE_SESSIONS, out_path)
    newest = sessions.agg((F.max("session_end") - F.expr(f"INTERVAL {CLOSED_AFTER}")).alias("closed_before"))
    return sessions.join(newest, F.col("session_end") < F.col("closed_before")).drop("closed_before")


# The live panel: the newest rows, refreshed after every micro-batch.

def newest_rows(df: DataFrame, limit: int) -> DataFrame:
    """The ``limit`` newest rows in panel order; copies stay separate rows."""
    order = [F.col(c).desc_nulls_last() for c in PANEL_ORDER]
    return df.select(*PANEL_COLUMNS).orderBy(*order).limit(limit)


def panel_stats(panel: DataFrame) -> DataFrame:
    """Latest event time and distinct devices among the panel's rows."""
    return panel.agg(F.max("event_ts").alias("latest_event_ts"),
                     F.count_distinct("user_pseudo_id").alias("active_devices"))


def live_panel(limit: int = 50) -> LiveReport:
    """The ``limit`` newest rows."""
    def newest(rows: DataFrame) -> DataFrame:
        return newest_rows(rows, limit)

    return LiveReport(newest, newest, newest)


def current_panel_stats(spark: SparkSession, out_path: str, limit: int = 50) -> DataFrame:
    return panel_stats(current_report(spark, live_panel(limit), out_path))
