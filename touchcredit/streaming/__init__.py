"""Structured Streaming jobs over the live feed of JSON event lines.

``feed`` parses and validates lines, ``ingest`` appends them to the streamed
part of the staged table (with or without the watermark-bounded dedup), and
``live`` keeps the live reports current from the deduplicated rows.  ``orders``
credits every live purchase to its first and last click.
"""
