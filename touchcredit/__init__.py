"""touchcredit: marketing attribution over web analytics events, built on Spark.

The package flattens nested event exports, resolves identities, sequences and
sessionizes journeys, credits purchasers to channels (first/last click, lookback
windows, multi-touch and data-driven models), audits the staged data and runs
the live feed through Structured Streaming.  Everything is expressed with the
DataFrame API so that Catalyst and adaptive execution plan the work.
"""

__all__ = ["schemas"]
