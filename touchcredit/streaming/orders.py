"""Every live purchase with its first and last click, credited as it arrives.

The query follows the rows that the live ingest appends, late and resent ones
included.  In a micro-batch, new orders look for their clicks among all stored
touches, and new touches correct the orders that were credited before.  Both
give rows of one kind, an order with a first and a last click; the earliest first
and the latest last click of an order hold.  So these rows merge in any order,
and a resent line or a repeated micro-batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from touchcredit import schemas
from touchcredit.functions import event_ts, is_purchase, is_touch, touch_struct, user_key
from touchcredit.operators.attribution import MICROS_PER_DAY
from touchcredit.operators.orders import clicks_before, keyed_touches, order_mart
from touchcredit.plans.running import RunningTable
from touchcredit.sources import read_staged
from touchcredit.streaming.live import read_kept_rows, trigger
from touchcredit.streaming.settings import checkpoint_files


def _merged(credits: DataFrame) -> DataFrame:
    """One row per order, with the earliest first and the latest last click found so far."""
    return credits.groupBy(*schemas.STAGED_COLUMNS).agg(F.min("first").alias("first"), F.max("last").alias("last"))


def order_credits(spark: SparkSession, path: str, every: int = 32) -> RunningTable:
    """The table of credited orders at ``path``."""
    nothing = spark.createDataFrame([], schemas.STAGED_EVENT).withColumn("event_ts", event_ts())
    schema = nothing.select(*schemas.STAGED_COLUMNS, touch_struct().alias("first"), touch_struct().alias("last")).schema
    return RunningTable(path, schema, _merged, every)


def new_credit(batch: DataFrame, credits: DataFrame, stored: DataFrame, lookback_days: int = 30) -> DataFrame:
    """What the staged rows ``batch`` add to ``credits``: new orders, and earlier ones that get a better click.

    ``stored`` has all staged rows known so far.  Only those within
    ``lookback_days`` before a new order are read, of identities that order now.
    """
    reach = lookback_days * MICROS_PER_DAY
    came = batch.where(is_touch() & user_key().isNotNull()).select(*schemas.STAGED_COLUMNS, user_key().alias("user_key"))
    t, bought = F.col("event_timestamp"), F.when(is_purchase(), F.col("event_timestamp"))
    span = came.agg(F.min(t), F.max(t), F.min(bought), F.max(bought)).first()
    since, until, first_order, last_order = (0 if at is None else at for at in span)

    new = came.where(is_purchase()).distinct()
    near = _merged(credits.where(t.between(since, until + reach))).withColumn("user_key", user_key())
    known = near.withColumnsRenamed({"first": "known_first", "last": "known_last"}) \
        .join(came.select("user_key").distinct(), "user_key", "left_semi")
    orders = new.unionByName(known, allowMissingColumns=True).withColumn("order_t", t)
    before = keyed_touches(stored.where(t.between(first_order - reach, last_order))) \
        .join(new.select("user_key").distinct(), "user_key", "left_semi")
    clicks = clicks_before(orders.select("user_key", "order_t"), before.unionByName(keyed_touches(came)), lookback_days)

    better = F.col("known_first").isNull() | F.coalesce(F.col("first") < F.col("known_first"), F.lit(False)) \
        | (F.col("last").isNotNull() & F.coalesce(F.col("last") > F.col("known_last"), F.lit(True)))
    return orders.join(clicks, ["user_key", "order_t"]).where(better).select(*schemas.STAGED_COLUMNS, "first", "last")


def start_order_attribution(spark: SparkSession, rows_path: str, history_path: str, out_path: str, checkpoint: str,
                            lookback_days: int = 30, available_now: bool = True, files_per_trigger: int = 64,
                            merge_every: int = 32) -> StreamingQuery:
    """Keep the credited orders at ``out_path`` current with the live rows at ``rows_path``.

    ``history_path`` is the staged table of earlier loads.  What is loaded there
    later counts for the orders that arrive after it.
    """
    table = order_credits(spark, out_path, merge_every)

    def credit(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.persist()
        stored = read_staged(session, history_path, rows_path)
        table.add(new_credit(batch, table.rows(session, batch_id), stored, lookback_days), batch_id)
        batch.unpersist()

    writer = read_kept_rows(spark, rows_path, files_per_trigger).writeStream.foreachBatch(credit)
    with checkpoint_files(spark, checkpoint):
        return trigger(writer.option("checkpointLocation", checkpoint), available_now).start()


def credited_orders(spark: SparkSession, out_path: str) -> DataFrame:
    """One row per live order so far, with its value and both clicks; without an earlier touch it is its own last click."""
    orders = order_credits(spark, out_path).current(spark).withColumns({"user_key": user_key(), "event_ts": event_ts()})
    return order_mart(orders.withColumn("last", F.coalesce("last", touch_struct())))
