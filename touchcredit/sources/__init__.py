"""Readers for the raw export, the staged table and the live feed."""

from touchcredit.sources.tables import (
    read_feed, read_raw_events, read_staged, scan_event_shards, scan_event_times, shard_times, table_path,
)

__all__ = ["read_feed", "read_raw_events", "read_staged", "scan_event_times", "shard_times",
           "table_path"]
