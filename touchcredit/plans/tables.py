"""Writing tables and the incremental loading rules of the staged and sequence tables.

Tables are plain Parquet folders.  A job replaces a table by overwriting its
folder, appends new partitions, or overwrites only the date partitions it
rebuilds (dynamic partition overwrite).  There is no transaction log: a failed
append is recovered by a full refresh of the affected table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit import schemas
from touchcredit.operators.quality import dedupe_events
from touchcredit.operators.sequence import event_sequence
from touchcredit.operators.staging import stage_events
from touchcredit.session import stored


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "overwrite", only_partitions: bool = False, compression: str | None = None) -> None:
    """Write a table; an overwrite replaces all of it, or only the partitions that ``df`` has."""
    writer = df.write.mode(mode).option("partitionOverwriteMode", "dynamic" if only_partitions else "static")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table with a declared schema, columns in the declared order."""
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def materialize(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return a scan of what was written.

    The scan cuts the lineage: later steps read the stored rows, not the plan.
    """
    schema = df.schema
    write_table(df, path, partition_by, "overwrite")
    return read_table(df.sparkSession, path, schema)


def table_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def high_water_mark(target: DataFrame, col: str):
    """The greatest value of ``col`` in the target, or None for an empty table (first run)."""
    return target.agg(F.max(col).alias("m")).first()["m"]


def filter_new_rows(df: DataFrame, mark, col: str) -> DataFrame:
    """Rows strictly above the mark; all rows when there is no mark."""
    if mark is None:
        return df
    return df.where(F.col(col) > F.lit(mark))


def write_staged(df: DataFrame, path: str, mode: str = "overwrite", only_partitions: bool = False) -> None:
    """Write staged rows by date; their long ids of digits take much less room in zstd than in Spark's default codec."""
    write_table(df.select(*schemas.STAGED_COLUMNS), path, ["event_date"], mode, only_partitions, "zstd")


def read_staged_table(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, schemas.STAGED_EVENT)


def incremental_stage(spark: SparkSession, target_path: str, raw: DataFrame) -> DataFrame:
    """Append the staged rows of ``raw`` newer than the target's latest event.

    The mark is the greatest ``event_timestamp`` stored in the batch-loaded
    table (streamed rows live in their own folder and never move it).  Rows at
    or before the mark are dropped even when the target lacks them; an empty or
    missing target counts as a first run.  A rerun on the same input appends
    nothing.  Returns the whole target after the load.
    """
    mark = None
    if table_exists(spark, target_path):
        mark = high_water_mark(read_staged_table(spark, target_path), "event_timestamp")
    new_rows = filter_new_rows(stage_events(raw), mark, "event_timestamp")
    write_staged(new_rows, target_path, "append")
    return read_staged_table(spark, target_path)


def backfill_partitions(spark: SparkSession, target_path: str, raw: DataFrame,
                        start: str, end: str) -> DataFrame:
    """Re-stage the raw shards in [start, end] and replace only those date partitions.

    Target rows dated in the range are replaced whatever their time, with no
    high-water mark; partitions outside the range are not rewritten (dynamic
    partition overwrite).  Running it twice gives the same table.  A date in
    the range for which the raw export has no rows is left without rows.
    """
    in_range = F.col("event_date").between(F.lit(start), F.lit(end))
    restaged = stage_events(raw.where(in_range))
    stored = read_staged_table(spark, target_path).where(in_range).select("event_date").distinct()
    emptied = [r[0] for r in stored.join(restaged.select("event_date").distinct(), "event_date", "left_anti").collect()]
    write_staged(restaged, target_path, "overwrite", only_partitions=True)
    empty_dates(restaged, target_path, emptied)
    return read_staged_table(spark, target_path)


def load_daily_shards(spark: SparkSession, target_path: str, raw: DataFrame) -> DataFrame:
    """Append what incremental loads of one shard a day would append; return the staged rows they skip.

    The mark of a shard is the newest event of the target and of all earlier
    shards.  Only one row per shard is needed to find it, so the marks go to the
    staged rows, which stay where they are.
    """
    stored_mark = high_water_mark(read_staged_table(spark, target_path), "event_timestamp")
    earlier = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, -1)
    marks = raw.groupBy("event_date").agg(F.max("event_timestamp").alias("newest")) \
        .select("event_date", F.greatest(F.max("newest").over(earlier), F.lit(stored_mark).cast("long")).alias("mark"))
    staged = stage_events(raw).join(F.broadcast(marks), "event_date")
    loads = F.col("mark").isNull() | (F.col("event_timestamp") > F.col("mark"))
    write_staged(staged.where(loads), target_path, "append")
    return staged.where(~loads).select(*schemas.STAGED_COLUMNS)


def recover_skipped(spark: SparkSession, target_path: str, skipped: DataFrame) -> DataFrame:
    """Append the skipped rows whose event the target lacks, one per event id, and return them."""
    known = read_staged_table(spark, target_path).select("event_id")
    missing = stored(dedupe_events(skipped).join(known, "event_id", "left_anti").select(*schemas.STAGED_COLUMNS),
                     "recovered-events")
    write_staged(missing, target_path, "append")
    return missing


def upsert_by_key(target: DataFrame, delta: DataFrame, key: str) -> DataFrame:
    """Replace target rows whose key occurs in the delta, insert every delta row.

    NULL keys never match, so NULL-key rows of both sides are all kept.  A
    matched key removes all its target rows; repeated keys in the delta are all
    inserted.
    """
    keys = delta.where(F.col(key).isNotNull()).select(key).distinct()
    kept = target.join(keys, key, "left_anti")
    return kept.unionByName(delta)


def upsert_partitions(spark: SparkSession, path: str, delta: DataFrame, key: str = "event_id") -> DataFrame:
    """``upsert_by_key`` into the staged table at ``path``, writing only the dates that it changes.

    The key column alone tells which dates hold rows to replace.  The merged rows
    are written beside the old ones and take their place at the end, so each is
    written once.
    """
    delta = stored(delta.select(*schemas.STAGED_COLUMNS), "upsert-rows")
    target = read_staged_table(spark, path)
    keys = delta.select(key).where(F.col(key).isNotNull()).distinct().withColumn("replaced", F.lit(True))
    by_date = target.select("event_date", key).join(keys, key, "left").groupBy("event_date") \
        .agg(F.count("replaced").alias("replaced"), F.count(F.lit(1)).alias("rows")).where("replaced > 0").collect()
    arriving = {r[0] for r in delta.select("event_date").distinct().collect()}
    dates = arriving | {r.event_date for r in by_date}
    merged = upsert_by_key(target.where(F.col("event_date").isin(*dates)), delta, key)
    write_staged(merged, path, only_partitions=True)
    empty_dates(delta, path, [r.event_date for r in by_date if r.replaced == r.rows and r.event_date not in arriving])
    return read_staged_table(spark, path)


def empty_dates(staged: DataFrame, path: str, dates: list[str]) -> None:
    """Replace the partitions of dates that have no rows any more."""
    for date in dates:
        write_table(staged.select(*[c for c in schemas.STAGED_COLUMNS if c != "event_date"]).limit(0), f"{path}/event_date={date}")


def write_sequence(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    write_table(df.select(*schemas.SEQUENCE_COLUMNS), path, None, mode)


SEQUENCE_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("traffic_source", T.StringType()), T.StructField("traffic_medium", T.StringType()),
    T.StructField("campaign", T.StringType()), T.StructField("event_name", T.StringType()),
    T.StructField("event_ts", T.TimestampType()), T.StructField("next_event_raw", T.LongType()),
    T.StructField("diff_minutes", T.LongType()), T.StructField("rn", T.LongType()),
    T.StructField("session_id", T.StringType()),
])


def incremental_sequence(spark: SparkSession, target_path: str, staged: DataFrame) -> DataFrame:
    """Append sequence rows strictly after the latest stored ``event_ts``.

    Appended rows carry ranks over all of the staged input, late rows included, but
    only they are ordered; the history is counted.  Stored rows are never revised
    (the last stored row of an identity keeps a NULL next time): that is what
    ``repair_sequence`` is for.
    """
    mark = None
    if table_exists(spark, target_path):
        mark = high_water_mark(read_table(spark, target_path, SEQUENCE_SCHEMA), "event_ts")
    write_sequence(event_sequence(staged, mark), target_path, "append")
    return read_table(spark, target_path, SEQUENCE_SCHEMA)


def repair_sequence(spark: SparkSession, target_path: str, staged: DataFrame) -> DataFrame:
    """Make the stored sequence what ``event_sequence`` gives for the staged rows; return the changes.

    A change has the sequence columns and ``change``: 'remove' for a stored row
    that is stale or not due, 'add' for one that was missing.  Copies count one
    by one.  A second repair finds nothing and writes nothing.
    """
    due = stored(event_sequence(staged), "due-sequence")
    signed = read_table(spark, target_path, SEQUENCE_SCHEMA).withColumn("n", F.lit(-1)) \
        .unionByName(due.withColumn("n", F.lit(1)))
    differing = signed.groupBy(*schemas.SEQUENCE_COLUMNS).agg(F.sum("n").cast("int").alias("n")).where("n <> 0")
    change = F.when(F.col("n") < 0, "remove").otherwise("add")
    changes = stored(differing.withColumn("change", F.explode(F.array_repeat(change, F.abs("n"))))
                     .select("change", *schemas.SEQUENCE_COLUMNS), "sequence-changes")
    if not changes.isEmpty():
        write_sequence(due, target_path)
    return changes
