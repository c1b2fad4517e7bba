"""Flattening of raw nested events into the staged table, with its checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit import schemas
from touchcredit.functions import (
    as_utc, batch_event_id, event_date_text, event_micros, event_param_map, repeated_lookup_key,
)

# Parameter keys lifted into staged columns, and the value field read from each.
LOOKUPS = (
    ("traffic_source", "source", "string_value"),
    ("traffic_medium", "medium", "string_value"),
    ("campaign", "campaign", "string_value"),
    ("event_value", "value", "int_value"),
)


def staged_projection() -> list[Column]:
    """The staged columns; the four parameter lookups share one pass over ``event_params``."""
    found = F.col("_lookups")
    lifted = {out: found[key][field].alias(out) for out, key, field in LOOKUPS}
    cols = {
        "event_date": F.col("event_date"),
        "event_timestamp": F.col("event_timestamp"),
        "user_id": F.col("user_id"),
        "user_pseudo_id": F.col("user_pseudo_id"),
        "event_name": F.col("event_name"),
        **lifted,
        "event_bundle_sequence_id": F.col("event_bundle_sequence_id"),
        "event_previous_timestamp": F.col("event_previous_timestamp"),
        "event_id": batch_event_id().alias("event_id"),
    }
    return [cols[c].alias(c) for c in schemas.STAGED_COLUMNS]


def stage_events(raw: DataFrame, *more: Column | str) -> DataFrame:
    """One flat staged row per raw row, copies kept.

    Source, medium and campaign are the ``string_value`` of the matching
    parameter; the order value is the ``int_value`` of ``value`` only (a double
    or string never fills it).  A row holding one of these keys twice fails the
    job; ``stage_with_quarantine`` sets such rows aside instead.  ``more`` names
    raw columns to keep beside the staged ones.
    """
    keys = tuple(key for _, key, _ in LOOKUPS)
    return raw.select("*", event_param_map(keys).alias("_lookups")).select(*staged_projection(), *more)


def encode_event_time(rows: DataFrame, time_column: str = "ts") -> DataFrame:
    """Add ``event_date`` and ``event_timestamp``, as event tables store them, from a column of times.

    Times without a zone are UTC.  NULL gives NULL in both.
    """
    ts = rows[time_column]
    zoned = isinstance(rows.schema[time_column].dataType, T.TimestampType)
    micros = event_micros(ts if zoned else as_utc(ts))
    return rows.withColumn("event_timestamp", micros).withColumn("event_date", event_date_text(F.col("event_timestamp")))


def page_address_tag(address: Column, name: str) -> Column:
    """The decoded value of a query parameter of a page address, NULL when absent or empty.

    The first parameter of that exact name counts.  A value with broken escapes,
    or whose bytes are not UTF-8, stays as written.
    """
    query = F.regexp_extract(F.substring_index(address, "#", 1), r"(?s)\?(.*)$", 1)
    written = F.regexp_extract(query, f"(?s)^(?:.*?&)??{name}(?:=([^&]*))?(?:&|$)", 1)
    decoded = F.try_url_decode(written)
    # The decoder puts U+FFFD in place of bytes that are not UTF-8.
    lost = F.regexp_count(decoded, F.lit("\ufffd")) > F.regexp_count(written, F.lit("\ufffd|(?i:%EF%BF%BD)"))
    broken = written.rlike("%(?![0-9A-Fa-f]{2})") | decoded.isNull() | lost
    return F.when(written != "", F.when(broken, written).otherwise(decoded))


def stage_with_address_tags(raw: DataFrame) -> DataFrame:
    """Staged rows; those without any channel take it from the campaign tags of their page address."""
    entry = F.get(F.filter("event_params", lambda p: p["key"] == F.lit("page_location")), F.lit(0))
    staged = stage_events(raw, entry["value"]["string_value"].alias("_address"))
    tags = {"traffic_source": "utm_source", "traffic_medium": "utm_medium", "campaign": "utm_campaign"}
    bare = F.coalesce(*tags).isNull()
    return staged.withColumns({c: F.when(bare, page_address_tag(F.col("_address"), tag)).otherwise(F.col(c))
                               for c, tag in tags.items()}).select(*schemas.STAGED_COLUMNS)


def split_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(stageable raw rows, raw rows with a repeated lookup key)."""
    bad = repeated_lookup_key()
    return raw.where(~bad), raw.where(bad)


def stage_with_quarantine(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(staged rows of the clean raw rows, quarantined raw rows unchanged)."""
    clean, quarantined = split_quarantine(raw)
    return stage_events(clean), quarantined.select(*schemas.RAW_COLUMNS)


# Checks applied to raw rows before staging, as (reason, failing-row predicate).
def validation_checks() -> list[tuple[str, Column]]:
    params = F.col("event_params")
    utc_day = event_date_text(F.col("event_timestamp"))
    value_not_int = F.exists(params, lambda p: (p["key"] == F.lit("value")) & p["value"]["int_value"].isNull())
    return [
        ("no_identity", F.col("user_id").isNull() & F.col("user_pseudo_id").isNull()),
        ("no_params", params.isNull() | (F.size(params) == 0)),
        ("shard_mismatch", F.col("event_date") != utc_day),
        ("repeated_key", repeated_lookup_key()),
        ("value_not_integer", (F.col("event_name") == F.lit("purchase")) & F.coalesce(value_not_int, F.lit(False))),
    ]


def validate_raw_events(raw: DataFrame) -> DataFrame:
    """One row per (raw row, failed check), copies giving copies.

    All checks are evaluated in a single pass: each row carries the array of
    its failed reasons, which is then exploded.
    """
    reasons = F.array_compact(F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in validation_checks()
    ]))
    return (raw.select("event_date", "event_timestamp", "user_pseudo_id", "event_name",
                       "event_bundle_sequence_id", F.explode(reasons).alias("reason")))


def event_param_catalog(raw: DataFrame) -> DataFrame:
    """Per (event_name, key): entries, rows holding the key, and value-type counts.

    An entry is counted toward ``events`` only at the first position its key
    occurs in the row, so the count needs no per-row id or distinct and
    combines map-side.
    """
    first_of_key = ~F.exists(F.slice(F.col("event_params_prefix"), 1, F.col("pos")),
                             lambda q: q.isNotNull() & q["key"].eqNullSafe(F.col("p")["key"]))
    v = F.col("p")["value"]
    fields = ["string_value", "int_value", "double_value", "float_value"]
    all_null = v[fields[0]].isNull()
    for f in fields[1:]:
        all_null = all_null & v[f].isNull()
    empty = v.isNull() | all_null
    with_prefix = (raw.select("event_name", F.col("event_params").alias("event_params_prefix"),
                              F.posexplode("event_params").alias("pos", "p"))
                   .where(F.col("p").isNotNull()))
    return (with_prefix
            .select("event_name", F.col("p")["key"].alias("key"),
                    F.when(first_of_key, 1).otherwise(0).alias("first"),
                    *[F.when(v[f].isNotNull(), 1).otherwise(0).alias(f) for f in fields],
                    F.when(empty, 1).otherwise(0).alias("empty"))
            .groupBy("event_name", "key")
            .agg(F.count(F.lit(1)).alias("entries"),
                 F.sum("first").cast("long").alias("events"),
                 F.sum("string_value").cast("long").alias("string_values"),
                 F.sum("int_value").cast("long").alias("int_values"),
                 F.sum("double_value").cast("long").alias("double_values"),
                 F.sum("float_value").cast("long").alias("float_values"),
                 F.sum("empty").cast("long").alias("empty_values")))
