"""Settings that a streaming query fixes when it first starts."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import is_instance_of
from pyspark.sql import SparkSession


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Start queries inside this block with ``settings``; the session's values come back after."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


# With several stateful operators allowed, Spark drops late rows against the
# watermark of the micro-batch before the previous one, so that chained
# operators agree.  The ingest has a single stateful step and its rule is the
# newest event of all earlier micro-batches, which is the current watermark.
# Ids that are remembered for good stay on disk, not in the executors' heap.
# Spark refuses to sort a stream, since it cannot order all of it; the ingest only
# orders each micro-batch within its partitions, which the check does not tell apart.
INGEST_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # A micro-batch stores its changes only, not the files of the whole store.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
    "spark.sql.streaming.unsupportedOperationCheck": "false",
}

PLAIN_FILES = {
    "spark.sql.streaming.checkpointFileManagerClass":
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager",
}
# Spark adds a checksum file of its own to every state file.  Each file made on a plain
# file system costs a process, and a file system that keeps checksums has one already.
ONE_CHECKSUM = {"spark.sql.streaming.checkpoint.fileChecksum.enabled": "false"}


# Spark lists the folders of its file logs several times per micro-batch and keeps
# every file in them for ten minutes, so a run over many deliveries gets slower with
# each.  A log may drop a file as soon as later ones hold its entries; the last
# micro-batches always stay.
SHORT_LOGS = {
    "spark.sql.streaming.fileSource.log.cleanupDelay": "0",
    "spark.sql.streaming.fileSink.log.cleanupDelay": "0",
    "spark.sql.streaming.minBatchesToRetain": "20",
}


def _file_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """The way to write checkpoint files that suits ``checkpoint``.

    Spark's default renames files through Hadoop's ``FileContext``, which on a
    plain file system starts a process per file to look for links; that took a
    quarter of a small micro-batch.  There, a rename by ``FileSystem`` is as
    atomic.  Other file systems keep the default.
    """
    sc = spark.sparkContext
    files = sc._jvm.org.apache.hadoop.fs.Path(checkpoint).getFileSystem(sc._jsc.hadoopConfiguration())
    if files.getUri().getScheme() != "file":
        return {}
    checked = is_instance_of(sc._gateway, files, "org.apache.hadoop.fs.ChecksumFileSystem")
    return PLAIN_FILES | (ONE_CHECKSUM if checked else {})


@contextmanager
def checkpoint_files(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Start queries inside this block with the way to write checkpoint files that suits ``checkpoint``."""
    with session_settings(spark, _file_settings(spark, checkpoint)):
        yield


def live_session(spark: SparkSession, checkpoint: str, settings: dict[str, str] | None = None) -> SparkSession:
    """A session for one query of many small micro-batches: that of ``spark``, with ``settings`` and those above.

    A query reads some settings when it starts and others later, when its own
    thread sets up the source, so they have to stay as they are.
    """
    session = spark.newSession()
    fresh = session.conf.getAll
    changed = {k: v for k, v in spark.conf.getAll.items() if fresh.get(k) != v}
    for k, v in {**changed, **SHORT_LOGS, **_file_settings(spark, checkpoint), **(settings or {})}.items():
        session.conf.set(k, v)
    return session


@contextmanager
def state_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Start queries inside this block with ``n`` shuffle (and state) partitions.

    A stateful query keeps the partition count of its first start in its
    checkpoint, and every micro-batch commits one state store per partition, so
    the count should follow the feed's volume, not a batch job's setting.
    ``None`` keeps the session's value.  Restarted queries keep their
    checkpointed count whatever is set here.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def partitions_for_volume(spark: SparkSession, feed, target_bytes: int = 64 * 1024 * 1024) -> int:
    """State partitions for a feed: one per ``target_bytes`` of an average delivery.

    Measured on a stored part of the feed (``feed_offset, arrival_ts, batch_no,
    line``) with one aggregate; at least 1 and at most the session's default
    parallelism.  Small deliveries get few partitions, so each micro-batch
    commits few state stores; large ones spread over the cluster.
    """
    from pyspark.sql import functions as F

    row = feed.agg(F.sum(F.length("line")).alias("b"), F.count_distinct("batch_no").alias("n")).first()
    if not row["n"]:
        return 1
    per_delivery = row["b"] / row["n"]
    wanted = -(-int(per_delivery) // target_bytes)
    return max(1, min(spark.sparkContext.defaultParallelism, wanted))
