"""Declared schemas of every table the package reads or writes.

Nothing is inferred: raw exports are read with RAW_EVENT, so a drifting file
fails loudly instead of silently changing a column type.
"""

from pyspark.sql import types as T

PARAM_VALUE = T.StructType([
    T.StructField("string_value", T.StringType()),
    T.StructField("int_value", T.LongType()),
    T.StructField("float_value", T.DoubleType()),
    T.StructField("double_value", T.DoubleType()),
])

EVENT_PARAM = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", PARAM_VALUE),
])

ITEM = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("item_name", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("price", T.DoubleType()),
])

# The raw daily export: one nested row per logged event.
RAW_EVENT = T.StructType([
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("event_params", T.ArrayType(EVENT_PARAM)),
    T.StructField("event_previous_timestamp", T.LongType()),
    T.StructField("event_bundle_sequence_id", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("platform", T.StringType()),
    T.StructField("device", T.StructType([
        T.StructField("category", T.StringType()),
        T.StructField("operating_system", T.StringType()),
        T.StructField("language", T.StringType()),
    ])),
    T.StructField("geo", T.StructType([
        T.StructField("country", T.StringType()),
        T.StructField("city", T.StringType()),
    ])),
    T.StructField("items", T.ArrayType(ITEM)),
])

RAW_COLUMNS = [f.name for f in RAW_EVENT.fields]

# The flat staged table: one row per event, channel parameters lifted out.
STAGED_EVENT = T.StructType([
    T.StructField("event_date", T.StringType()),
    T.StructField("event_timestamp", T.LongType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("user_pseudo_id", T.StringType()),
    T.StructField("event_name", T.StringType()),
    T.StructField("traffic_source", T.StringType()),
    T.StructField("traffic_medium", T.StringType()),
    T.StructField("campaign", T.StringType()),
    T.StructField("event_value", T.LongType()),
    T.StructField("event_bundle_sequence_id", T.LongType()),
    T.StructField("event_previous_timestamp", T.LongType()),
    T.StructField("event_id", T.StringType()),
])

STAGED_COLUMNS = [f.name for f in STAGED_EVENT.fields]

# The event sequence table: staged rows with per-identity order information.
SEQUENCE_COLUMNS = [
    "user_id", "user_pseudo_id", "traffic_source", "traffic_medium", "campaign",
    "event_name", "event_ts", "next_event_raw", "diff_minutes", "rn", "session_id",
]

# The live feed: one JSON line per delivered event.
FEED_LINE = T.StructType([
    T.StructField("feed_offset", T.LongType()),
    T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("batch_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

# Fields a feed line carries, with the JSON type each must have when present.
FEED_FIELDS = {
    "event_date": "STRING",
    "event_timestamp": "BIGINT",
    "user_id": "STRING",
    "user_pseudo_id": "STRING",
    "event_name": "STRING",
    "traffic_source": "STRING",
    "traffic_medium": "STRING",
    "campaign": "STRING",
    "event_value": "BIGINT",
    "event_id": "STRING",
}
