"""Runnable jobs: each takes a session and the folder of input tables.

A data folder holds ``ga_events.parquet`` (raw export), ``staged_events.parquet``
(the staged table as loaded so far) and ``event_feed.parquet`` (live lines).
Jobs that write tables put them in a fresh folder under the shared checkpoint
root (``spark.checkpoint.dir``) and return a DataFrame over the result.
"""
