"""Live ingest: append parsed feed events to the streamed part of the staged table.

The streamed rows live in their own folder, partitioned by ``event_date`` and
written by Spark's file sink, whose commit log makes every micro-batch land
exactly once even when the query is stopped and restarted from its checkpoint.
They are kept apart from batch-loaded rows so that live times never move the
batch high-water mark; readers of the staged table union both folders.

The deduplicating ingest has a one-hour event-time watermark: a row whose event time is more than an hour behind the newest event of earlier
micro-batches is late (the query runs with the current watermark as its late
bound, see ``settings.INGEST_SETTINGS``).  Late rows with an id are dropped (and can be captured
by ``start_late_rows``), rows without an id always pass, and of the rest only
the first row of each ``event_id`` is kept.  An id is remembered for good, since
a resend may carry a newer event time; the ids lie in RocksDB on the executors'
disks, with a copy in the checkpoint, so they take no heap.  The rows of a
micro-batch are ordered by id and feed position before they meet the known ids,
so the first row is the earliest line, into however many splits a delivery file
is cut.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchcredit.streaming.feed import as_staged, parsed_events, read_deliveries, rejected_lines
from touchcredit.plans.tables import table_exists, write_table
from touchcredit.streaming.settings import INGEST_SETTINGS, live_session

WATERMARK = "1 hour"
WATERMARK_MICROS = 3_600_000_000
# The least event time there can be.
NO_TIME = -(1 << 63)


def _file_sink(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
               available_now: bool = True) -> StreamingQuery:
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="5 seconds")
    return w.start(path)


def _dealt_to_state(rows: DataFrame, key: str) -> DataFrame:
    """The rows in the partitions of a stateful step.

    A single partition needs no shuffle, which saves a stage per micro-batch.  If the
    checkpoint has more partitions than the session, Spark deals the ordered rows out itself.
    """
    if rows.sparkSession.conf.get("spark.sql.shuffle.partitions") == "1":
        return rows.coalesce(1)
    return rows.repartition(key)


def dedup_live_rows(parsed: DataFrame, delay: str = WATERMARK) -> DataFrame:
    """Drop late rows by the event-time watermark, and all but the first row of each event id.

    The watermark sees every parsed row; rows without an id bypass the stateful
    step, so they are never dropped, late or not.  The order within partitions has
    the expressions and the partitions of the stateful step, so it reaches it as it is.
    """
    marked = parsed.withWatermark("event_ts", delay)
    # The time is read after the stateful step: a column that nobody needs is pruned, and its watermark with it.
    with_id = _dealt_to_state(marked.where(F.col("event_id").isNotNull()), "event_id") \
        .sortWithinPartitions("event_id", "feed_offset").dropDuplicates(["event_id"]) \
        .withColumn("event_timestamp", F.unix_micros("event_ts"))
    without_id = marked.where(F.col("event_id").isNull())
    return with_id.unionByName(without_id)


@dataclass
class IngestRun:
    """The queries of one live ingest and the folders they write."""
    rows: StreamingQuery
    rejects: StreamingQuery | None
    rows_path: str
    rejects_path: str

    def _queries(self) -> list[StreamingQuery]:
        return [q for q in (self.rows, self.rejects) if q is not None]

    def await_end(self) -> None:
        for q in self._queries():
            q.awaitTermination()

    def stop(self) -> None:
        for q in self._queries():
            q.stop()


def start_ingest(spark: SparkSession, landing: str, out_dir: str, dedup: bool = True,
                 available_now: bool = True, files_per_trigger: int = 1, with_rejects: bool = True) -> IngestRun:
    """Start the live writer over a landing folder of delivery files.

    Writes ``<out_dir>/streamed_events`` (staged columns, partitioned by
    ``event_date``) and ``<out_dir>/feed_rejects``; checkpoints live under
    ``<out_dir>/_checkpoints``.  Starting again with the same ``out_dir``
    resumes where the last run stopped.  ``with_rejects=False`` leaves the
    rejects query out, for callers that only consume the kept rows.
    """
    rows_path, rejects_path = f"{out_dir}/streamed_events", f"{out_dir}/feed_rejects"
    ckpt = f"{out_dir}/_checkpoints"
    session = live_session(spark, ckpt, INGEST_SETTINGS if dedup else {})
    parsed = parsed_events(read_deliveries(session, landing, files_per_trigger))
    kept = dedup_live_rows(parsed) if dedup else parsed
    rows = _file_sink(as_staged(kept), rows_path, f"{ckpt}/rows", ["event_date"], available_now)
    rejects = (start_rejects(spark, landing, rejects_path, f"{ckpt}/rejects", available_now, files_per_trigger)
               if with_rejects else None)
    return IngestRun(rows, rejects, rows_path, rejects_path)


def start_rejects(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                  available_now: bool = True, files_per_trigger: int = 1) -> StreamingQuery:
    """Quarantine lines that are not valid events in a rejects table; the stream carries on."""
    lines = read_deliveries(live_session(spark, checkpoint), landing, files_per_trigger)
    return _file_sink(rejected_lines(lines), out_path, checkpoint, None, available_now)


def start_parse(spark: SparkSession, landing: str, out_path: str, checkpoint: str,
                files_per_trigger: int = 1) -> StreamingQuery:
    """Write every parsed row (with its feed position) to a table, resent copies included."""
    parsed = parsed_events(read_deliveries(live_session(spark, checkpoint), landing, files_per_trigger))
    return _file_sink(parsed, out_path, checkpoint)


class _LateRowWriter:
    """foreachBatch sink that keeps the newest event time of earlier micro-batches.

    The running maximum is stored per micro-batch under ``<state>/marks`` so that
    a restarted query continues from the last committed batch, and each batch's
    late rows replace the ``batch_id`` partition they belong to, which makes a
    replayed batch idempotent.
    """

    def __init__(self, spark: SparkSession, out_path: str, state: str):
        self.out_path, self.marks = out_path, f"{state}/marks"
        self.spark = spark
        self.newest: int | None = None
        self.last_batch = -1
        last = []
        if table_exists(spark, self.marks):
            last = spark.read.parquet(self.marks).orderBy(F.col("batch_id").desc()).limit(1).collect()
        if last:
            self.newest, self.last_batch = last[0]["newest"], last[0]["batch_id"]

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        newest_before = self.newest
        if batch_id <= self.last_batch:
            newest_before = (self.spark.read.parquet(self.marks)
                             .where(F.col("batch_id") < batch_id)
                             .agg(F.max("newest")).first()[0])
        # Nothing is late in the first micro-batch, but the table exists from then on.
        late_before = NO_TIME if newest_before is None else max(NO_TIME, newest_before - WATERMARK_MICROS)
        behind = F.lit(newest_before).cast("bigint") - F.col("event_timestamp")
        seen = Observation()
        late = batch.observe(seen, F.max("event_timestamp").alias("newest")) \
            .where(F.col("event_id").isNotNull() & (F.col("event_timestamp") < F.lit(late_before).cast("bigint")))
        write_table(late.select("feed_offset", "batch_no", "event_id", "event_ts",
                                F.floor(behind / F.lit(1_000_000)).cast("bigint").alias("lateness_seconds"),
                                F.lit(batch_id).cast("bigint").alias("batch_id")),
                    self.out_path, ["batch_id"], only_partitions=True)
        newest = max((v for v in (newest_before, seen.get["newest"]) if v is not None), default=None)
        mark = self.spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"),
                                          F.lit(newest).cast("bigint").alias("newest"))
        write_table(mark.coalesce(1), self.marks, ["batch_id"], only_partitions=True)
        self.newest, self.last_batch = newest, batch_id


def start_late_rows(spark: SparkSession, landing: str, out_path: str, state: str) -> StreamingQuery:
    """Capture the rows the one-hour watermark drops, with how late each one is.

    One micro-batch per delivery file, as in the ingest, so lateness is measured
    against the same newest time the ingest's watermark uses.
    """
    parsed = parsed_events(read_deliveries(live_session(spark, state), landing, 1))
    writer = parsed.writeStream.foreachBatch(_LateRowWriter(spark, out_path, state)) \
        .option("checkpointLocation", f"{state}/checkpoint").trigger(availableNow=True)
    return writer.start()
