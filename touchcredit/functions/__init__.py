"""Column expressions shared by batch and streaming code."""

from touchcredit.functions.columns import (
    CONVERSION, TOUCH_EVENTS, TOUCH_ORDER_COLUMNS, as_utc, batch_event_id, channel_medium,
    channel_source, event_date_text, event_micros, event_param, event_param_map, event_ts, feed_event_id, gap_minutes, is_purchase, is_touch,
    repeated_lookup_key, session_key, touch_order, touch_struct, user_key,
)

__all__ = [
    "CONVERSION", "TOUCH_EVENTS", "TOUCH_ORDER_COLUMNS", "as_utc", "batch_event_id", "channel_medium",
    "channel_source", "event_date_text", "event_micros", "event_param", "event_param_map", "event_ts", "feed_event_id", "gap_minutes", "is_purchase",
    "is_touch", "repeated_lookup_key", "session_key", "touch_order", "touch_struct", "user_key",
]
