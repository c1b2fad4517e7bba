"""Per-identity ordering that survives hot keys: ordinals, next/previous rows, sessions.

A plain ``Window.partitionBy(user_key)`` sends every row of one identity to one
task.  The shared kiosk device, the NULL identity, or a burst of copies can hold
a large share of all rows, so the sequence is computed in *pieces* instead:

1. rows are range-partitioned on (key, order, row tag), which splits one hot
   key over several partitions (the row tag even splits identical copies);
2. window functions run within (piece, key), each piece a bounded slice;
3. a small per-(piece, key) summary carries the row count, the first and the
   last row of each piece to its neighbours, and is joined back.

The result equals the single-window computation, because pieces are
consecutive ranges of one total order.

The sequence table cuts only its large groups into pieces; the others, mostly all
of them, take the plain window, which moves each row once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.functions import TOUCH_ORDER_COLUMNS, gap_minutes, session_key, user_key
from touchcredit.session import checkpoint_root, stored

PIECE = "_piece"
TIE = "_row_tag"
KEY_NULL = "_key_is_null"
KEY_VAL = "_key_value"

# Groups of more rows than this are cut into pieces.
LARGE_GROUP = 100_000


def _pieces(df: DataFrame, key: str, order: Sequence[str], n_pieces: int | None) -> DataFrame:
    spark = df.sparkSession
    n = n_pieces or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.withColumn(KEY_NULL, F.col(key).isNull())
                .withColumn(KEY_VAL, F.coalesce(F.col(key), F.lit("")))
                .withColumn(TIE, F.monotonically_increasing_id()))
    ranged = tagged.repartitionByRange(
        n, F.col(KEY_NULL), F.col(KEY_VAL), *[F.col(c).asc_nulls_first() for c in order], F.col(TIE))
    # The pieces feed two branches (the windows and the per-piece summary).  A
    # range shuffle samples its bounds per execution, so both branches must read
    # one stored copy: a reliable checkpoint in the shared checkpoint folder,
    # which also cuts the lineage if an executor is lost later.
    checkpoint_root(spark)
    return ranged.withColumn(PIECE, F.spark_partition_id()).checkpoint(eager=True)


def ordered_within(df: DataFrame, key: str, order: Sequence[str], *, n_pieces: int | None = None,
                   **wanted) -> DataFrame:
    """Add per-key order information, computed without one task per key.

    ``order`` columns sort ascending with NULLs first; rows equal in all of them
    are interchangeable.  NULL keys form one group.  ``wanted`` names the
    columns to add, see ``_within``.
    """
    return _within(_pieces(df, key, order, n_pieces), order, **wanted).drop(PIECE, TIE, KEY_NULL, KEY_VAL)


def _within(pieces: DataFrame, order: Sequence[str], *, number: str | None = None, lead: Sequence[str] = (),
            lag: Sequence[str] = (), following: Sequence[str] = (), preceding: Sequence[str] = ()) -> DataFrame:
    """Order information for rows that ``_pieces`` has dealt out.

    Adds ``number`` (1-based position), ``lead_<c>`` (value of ``c`` on the next
    row, NULL on the last), ``lag_<c>`` (value on the previous row),
    ``following_<c>`` (first value that is not NULL from this row on) and
    ``preceding_<c>`` (last value that is not NULL up to this row).
    """
    w = Window.partitionBy(PIECE, KEY_NULL, KEY_VAL).orderBy(*[F.col(c).asc_nulls_first() for c in order], TIE)
    # A running value over the reverse order costs one step a row; a frame up to the end would be quadratic.
    back = Window.partitionBy(PIECE, KEY_NULL, KEY_VAL) \
        .orderBy(*[F.col(c).desc_nulls_last() for c in order], F.col(TIE).desc())
    running = (Window.unboundedPreceding, Window.currentRow)
    local = pieces.select(
        "*", F.row_number().over(w).alias("_local_rn"),
        *[F.lead(c).over(w).alias(f"_local_lead_{c}") for c in lead],
        *[F.lag(c).over(w).alias(f"_local_lag_{c}") for c in lag],
        *[F.last(c, ignorenulls=True).over(w.rowsBetween(*running)).alias(f"_local_preceding_{c}") for c in preceding],
        *[F.last(c, ignorenulls=True).over(back.rowsBetween(*running)).alias(f"_local_following_{c}")
          for c in following])

    order_struct = F.struct(*[F.col(c) for c in order], F.col(TIE))
    filled = lambda c: F.when(F.col(c).isNotNull(), F.struct(order_struct.alias("o"), F.col(c)))
    summary = pieces.groupBy(PIECE, KEY_NULL, KEY_VAL).agg(
        F.count(F.lit(1)).alias("_piece_rows"),
        F.min(F.struct(order_struct.alias("o"), *[F.col(c) for c in lead])).alias("_piece_first"),
        F.max(F.struct(order_struct.alias("o"), *[F.col(c) for c in lag])).alias("_piece_last"),
        *[F.max(filled(c)).alias(f"_last_{c}") for c in preceding],
        *[F.min(filled(c)).alias(f"_first_{c}") for c in following])
    ws = Window.partitionBy(KEY_NULL, KEY_VAL).orderBy(PIECE)
    before = ws.rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(KEY_NULL, KEY_VAL).orderBy(F.col(PIECE).desc()) \
        .rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        PIECE, KEY_NULL, KEY_VAL, "_piece_rows",
        F.coalesce(F.sum("_piece_rows").over(before), F.lit(0)).alias("_offset"),
        F.lead("_piece_first").over(ws).alias("_next_first"),
        F.lag("_piece_last").over(ws).alias("_prev_last"),
        *[F.last(f"_last_{c}", ignorenulls=True).over(before).alias(f"_carried_preceding_{c}") for c in preceding],
        *[F.last(f"_first_{c}", ignorenulls=True).over(after).alias(f"_carried_following_{c}") for c in following])

    joined = local.join(carry, [PIECE, KEY_NULL, KEY_VAL], "inner")
    extra = []
    if number:
        extra.append((F.col("_local_rn") + F.col("_offset")).cast("long").alias(number))
    for c in lead:
        extra.append(F.when(F.col("_local_rn") == F.col("_piece_rows"), F.col("_next_first")[c])
                     .otherwise(F.col(f"_local_lead_{c}")).alias(f"lead_{c}"))
    for c in lag:
        extra.append(F.when(F.col("_local_rn") == 1, F.col("_prev_last")[c])
                     .otherwise(F.col(f"_local_lag_{c}")).alias(f"lag_{c}"))
    for side, columns in (("following", following), ("preceding", preceding)):
        extra += [F.coalesce(F.col(f"_local_{side}_{c}"), F.col(f"_carried_{side}_{c}")[c]).alias(f"{side}_{c}")
                  for c in columns]
    return joined.select(*pieces.columns, *extra)


def ordered_by_size(df: DataFrame, key: str, order: Sequence[str], number: str, lead: Sequence[str],
                    large: int = LARGE_GROUP) -> DataFrame:
    """``ordered_within`` for rows that are cheap to read again: only groups of over ``large`` rows are cut into pieces.

    The groups are counted first, which reads the key alone.
    """
    counts = df.groupBy(F.col(key).alias("_large")).agg(F.count(F.lit(1)).alias("n"))
    large_keys = stored(counts.where(F.col("n") > large).select("_large"), "large-groups")
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])

    def windowed(rows: DataFrame) -> DataFrame:
        return rows.select("*", F.row_number().over(w).cast("long").alias(number),
                           *[F.lead(c).over(w).alias(f"lead_{c}") for c in lead])

    if large_keys.isEmpty():
        return windowed(df)
    is_large = F.col(key).eqNullSafe(F.col("_large"))
    small, rest = (df.join(F.broadcast(large_keys), is_large, how) for how in ("left_anti", "left_semi"))
    return windowed(small).unionByName(ordered_within(rest, key, order, number=number, lead=lead))


def event_sequence(staged: DataFrame, after: dt.datetime | None = None, large_group: int = LARGE_GROUP) -> DataFrame:
    """The sequence table: every staged row with its identity's order information.

    ``rn`` is the 1-based position in touch order among the rows of the same
    ``user_key`` (NULL keys form one group), ``next_event_raw`` the next row's
    microseconds, ``diff_minutes`` the truncated whole minutes until it, and
    ``session_id`` is ``<user_key>_<micros>`` (it may repeat).

    With ``after``, only the rows later than that time are returned, and only they
    are ordered: the rows up to it are counted per identity.
    """
    base = staged.select(
        "user_id", "user_pseudo_id", "traffic_source", "traffic_medium", "campaign", "event_name",
        "event_timestamp", F.timestamp_micros("event_timestamp").alias("event_ts"),
        user_key().alias("user_key"), session_key().alias("session_id"))
    if after is not None:
        old = F.coalesce(F.col("event_ts") <= F.lit(after), F.lit(True))
        earlier = base.where(old).groupBy(F.col("user_key").alias("owner")).agg(F.count(F.lit(1)).alias("earlier"))
        base = base.where(~old)
    seq = ordered_by_size(base, "user_key", TOUCH_ORDER_COLUMNS, "rn", ["event_timestamp"], large_group)
    if after is not None:
        seq = seq.join(earlier, F.col("user_key").eqNullSafe(F.col("owner")), "left") \
            .withColumn("rn", F.col("rn") + F.coalesce("earlier", F.lit(0)))
    return seq.select(
        "user_id", "user_pseudo_id", "traffic_source", "traffic_medium", "campaign", "event_name",
        "event_ts", F.col("lead_event_timestamp").alias("next_event_raw"),
        gap_minutes(F.col("lead_event_timestamp"), F.col("event_timestamp")).alias("diff_minutes"),
        "rn", "session_id")


def gap_sessions(rows: DataFrame, gap_minutes_limit: int = 30, key_col: str = "user_key",
                 micros_col: str = "event_timestamp") -> DataFrame:
    """Sessions per key: a row more than ``gap`` after the previous one starts a new session.

    A gap of exactly the limit does not split.  Rows need ``key_col`` and
    ``micros_col``; NULL keys are skipped.  Returns (user_key, session_start,
    session_end, n_events).  Only session-starting rows go through the second
    ordering step, and each session is described by its start and the row
    before the next start, so no session is ever collected.
    """
    gap = gap_minutes_limit * 60_000_000
    base = rows.where(F.col(key_col).isNotNull()).select(
        F.col(key_col).alias("k"), F.col(micros_col).alias("t"))
    seq = ordered_within(base, "k", ["t"], number="rn", lag=["t"])
    starts = seq.where(F.col("lag_t").isNull() | ((F.col("t") - F.col("lag_t")) > F.lit(gap))) \
        .select("k", "t", "rn", F.col("lag_t").alias("prev_end"))
    totals = base.groupBy("k").agg(F.count(F.lit(1)).alias("n"), F.max("t").alias("t_max"))
    chained = ordered_within(starts, "k", ["t"], lead=["rn", "prev_end"])
    return (chained.join(totals, "k")
            .select(F.col("k").alias("user_key"),
                    F.timestamp_micros("t").alias("session_start"),
                    F.timestamp_micros(F.coalesce(F.col("lead_prev_end"), F.col("t_max"))).alias("session_end"),
                    (F.coalesce(F.col("lead_rn"), F.col("n") + 1) - F.col("rn")).cast("long").alias("n_events")))


def session_rows(rows: DataFrame, gap_minutes_limit: int = 30) -> DataFrame:
    """Rows with an identity, each with the ``session_start`` (microseconds) of its session.

    Rows need ``user_key`` and ``t`` (microseconds); sessions are those of ``gap_sessions``.
    """
    pieces = _pieces(rows.where(F.col("user_key").isNotNull()), "user_key", ["t"], None)
    gaps = _within(pieces, ["t"], lag=["t"])
    new = F.col("lag_t").isNull() | (F.col("t") - F.col("lag_t") > gap_minutes_limit * 60_000_000)
    return _within(gaps.withColumn("start", F.when(new, F.col("t"))), ["t"], preceding=["start"]) \
        .select(*rows.columns, F.col("preceding_start").alias("session_start"))
