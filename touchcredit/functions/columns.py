"""Column builders for identity, parameters, ids, times and touch order.

Each function returns a ``Column`` so that the same expression is used by the
batch jobs and the streaming queries, and stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Event names that count as marketing touches, and the one that converts.
TOUCH_EVENTS = ("page_view", "purchase")
CONVERSION = "purchase"

# Columns of the deterministic touch order, most significant first.
TOUCH_ORDER_COLUMNS = ("event_ts", "event_name", "user_pseudo_id", "traffic_source",
                       "traffic_medium", "campaign", "user_id")

MICROS_PER_MINUTE = 60_000_000


def user_key() -> Column:
    """Identity of a row: the login id when present, else the device id."""
    return F.coalesce(F.col("user_id"), F.col("user_pseudo_id"))


def event_ts(micros: str = "event_timestamp") -> Column:
    """Microseconds since the epoch as a UTC timestamp."""
    return F.timestamp_micros(F.col(micros))


def event_micros(ts: Column) -> Column:
    """A timestamp as the microseconds since the epoch that event tables store."""
    return F.unix_micros(ts)


def as_utc(ts: Column) -> Column:
    """A time without a zone, taken as UTC whatever the session's zone is."""
    return F.make_timestamp(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts),
                            F.date_part(F.lit("SECOND"), ts), F.lit("UTC"))


def event_date_text(micros: Column) -> Column:
    """The UTC date of an event time in microseconds, as ``yyyyMMdd``."""
    days = F.floor(micros / F.lit(24 * 60 * MICROS_PER_MINUTE)).cast("int")
    return F.replace(F.date_from_unix_date(days).cast("string"), F.lit("-"), F.lit(""))


def is_touch() -> Column:
    return F.col("event_name").isin(*TOUCH_EVENTS)


def is_purchase() -> Column:
    return F.col("event_name") == F.lit(CONVERSION)


def event_param(key: str, field: str, params: str = "event_params") -> Column:
    """Look up one field of the parameter entry whose key equals ``key``.

    NULL when the array is NULL or empty, the key is absent or the field is
    NULL.  Repeats of other keys are harmless, but the looked-up key occurring
    twice is ambiguous and fails the job, as a scalar lookup would.
    """
    matches = F.filter(F.col(params), lambda p: p["key"] == F.lit(key))
    return (F.when(F.size(matches) > 1,
                   F.raise_error(F.lit(f"event_params holds key '{key}' more than once")))
            .otherwise(F.get(matches, 0)["value"][field]))


def event_param_map(keys: tuple[str, ...], params: str = "event_params") -> Column:
    """The entries of ``keys`` as a map from key to value struct, in one pass over the array.

    NULL when the array is NULL.  One of the keys occurring twice in a row fails
    the job (other keys may repeat), as ``event_param`` does.
    """
    wanted = F.filter(F.col(params), lambda p: p["key"].isin(*keys))
    names = F.transform(wanted, lambda p: p["key"])
    return (F.when(F.size(names) != F.size(F.array_distinct(names)),
                   F.raise_error(F.lit(f"event_params holds one of {', '.join(keys)} more than once")))
            .otherwise(F.map_from_entries(wanted)))


def _key_equals(key: str):
    """A one-argument predicate on parameter entries (a default argument would
    make Spark read the lambda as the (element, index) form)."""
    return lambda p: p["key"] == F.lit(key)


def repeated_lookup_key(params: str = "event_params",
                        keys: tuple[str, ...] = ("source", "medium", "campaign", "value")) -> Column:
    """True when any of the looked-up keys occurs more than once in a row."""
    checks = [F.size(F.filter(F.col(params), _key_equals(k))) > 1 for k in keys]
    out = checks[0]
    for c in checks[1:]:
        out = out | c
    return F.coalesce(out, F.lit(False))


def batch_event_id() -> Column:
    """``<user_pseudo_id>_<micros>_<event_name>``; NULL when any part is NULL."""
    return F.concat(F.col("user_pseudo_id"), F.lit("_"), F.col("event_timestamp").cast("string"),
                    F.lit("_"), F.col("event_name"))


def feed_event_id() -> Column:
    """``<user_pseudo_id>_<milliseconds>``, the id format of live rows.

    Milliseconds are the microseconds divided by 1000 and rounded down.
    """
    millis = F.expr("(event_timestamp - pmod(event_timestamp, 1000)) div 1000")
    return F.concat(F.col("user_pseudo_id"), F.lit("_"), millis.cast("string"))


def session_key() -> Column:
    """``<user_key>_<micros>``: the event key of the sequence table; may repeat."""
    return F.concat(user_key(), F.lit("_"), F.col("event_timestamp").cast("string"))


def gap_minutes(later_micros: Column, earlier_micros: Column) -> Column:
    """Whole minutes elapsed between two microsecond times, truncated toward zero.

    Integer arithmetic only: the remainder is removed before dividing, so the
    quotient is exact (00:00:59 to 00:01:01 gives 0).
    """
    diff = later_micros - earlier_micros
    return ((diff - diff % F.lit(MICROS_PER_MINUTE)) / F.lit(MICROS_PER_MINUTE)).cast("long")


def touch_order(descending: bool = False, time_col: str = "event_ts") -> list[Column]:
    """Total order on touches: time, then the text columns, NULLs first.

    The descending order is the exact reverse (NULLs last), so the first row in
    one order is the last row in the other.
    """
    cols = (time_col,) + TOUCH_ORDER_COLUMNS[1:]
    if descending:
        return [F.col(c).desc_nulls_last() for c in cols]
    return [F.col(c).asc_nulls_first() for c in cols]


def touch_struct(time_col: str = "event_ts") -> Column:
    """The touch-order columns packed into a struct.

    Struct comparison is field by field with NULL below any value, so ``min``
    of this struct is the first touch in ascending NULLS FIRST order and ``max``
    the first in the exact reverse.  As aggregates they combine map-side, which
    keeps a hot identity from landing whole in one task.
    """
    cols = (time_col,) + TOUCH_ORDER_COLUMNS[1:]
    return F.struct(*[F.col(c).alias(c) for c in cols])


def channel_source(col: str = "traffic_source") -> Column:
    """Report form of a source: NULL becomes ``(unknown)``, other text exact."""
    return F.coalesce(F.col(col), F.lit("(unknown)"))


def channel_medium(col: str = "traffic_medium") -> Column:
    """Report form of a medium: NULL becomes the empty string."""
    return F.coalesce(F.col(col), F.lit(""))
