"""Audits and clean-up of the staged table, and checks of the raw export.

Every audit is an aggregation or a filter, so it runs as one scan with
map-side combining; a key repeated millions of times costs one partial count
per task, never one task for all of its rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit import schemas
from touchcredit.session import stored


def audit_unique(staged: DataFrame, key: str = "event_id") -> DataFrame:
    """Keys seen more than once with their counts; NULL keys form one group."""
    return (staged.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 1))


def audit_not_null(staged: DataFrame, key: str = "event_id") -> DataFrame:
    """Whole rows whose key is NULL (an empty string is not NULL)."""
    return staged.where(F.col(key).isNull())


def quality_summary(staged: DataFrame) -> DataFrame:
    """One row: rows, NULL ids, repeated ids, extra rows of repeated ids, exact copies."""
    cols = [F.col(c) for c in schemas.STAGED_COLUMNS]
    # Count each distinct full row once; the copies of a row are its count minus one.
    per_row = staged.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_id = (staged.where(F.col("event_id").isNotNull())
              .groupBy("event_id").agg(F.count(F.lit(1)).alias("n")))
    id_stats = per_id.agg(F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).alias("n_repeated_ids"),
                          F.sum(F.col("n") - 1).alias("n_extra_rows"))
    row_stats = per_row.agg(F.sum("copies").alias("n_rows"),
                            F.sum(F.col("copies") - 1).alias("n_exact_copies"),
                            F.sum(F.when(F.col("event_id").isNull(), F.col("copies")).otherwise(0)).alias("n_null_id"))
    return row_stats.crossJoin(id_stats).select(
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("n_rows", "n_null_id", "n_repeated_ids", "n_extra_rows", "n_exact_copies")])


def conflicting_ids(staged: DataFrame) -> DataFrame:
    """Non-NULL ids whose rows are not all identical: rows, distinct variants, distinct values.

    Distinct full rows are found by grouping on (id, row) first, so the second
    aggregation sees one row per variant and needs no distinct set per id.
    """
    others = [c for c in schemas.STAGED_COLUMNS if c != "event_id"]
    variants = (staged.where(F.col("event_id").isNotNull())
                .groupBy("event_id", *others).agg(F.count(F.lit(1)).alias("copies")))
    return (variants.groupBy("event_id")
            .agg(F.sum("copies").cast("long").alias("rows"),
                 F.count(F.lit(1)).cast("long").alias("variants"),
                 F.count_distinct("event_value").cast("long").alias("values"))
            .where(F.col("variants") > 1))


# Preference among rows sharing an event id: earliest time, then the text columns.
DEDUPE_ORDER = ["event_timestamp", "event_name", "user_pseudo_id", "traffic_source", "traffic_medium",
                "campaign", "user_id", "event_bundle_sequence_id", "event_value", "event_date",
                "event_previous_timestamp"]


def dedupe_events(staged: DataFrame) -> DataFrame:
    """One row per non-NULL event id (the first by ``DEDUPE_ORDER``); NULL-id rows all kept.

    ``min`` of a struct of the preference columns picks the first row and
    combines map-side, so an id repeated without bound never gathers in one task.
    """
    first = (staged.where(F.col("event_id").isNotNull())
             .groupBy("event_id")
             .agg(F.min(F.struct(*[F.col(c) for c in DEDUPE_ORDER])).alias("r"))
             .select(*[F.col(f"r.{c}").alias(c) if c != "event_id" else F.col("event_id")
                       for c in schemas.STAGED_COLUMNS]))
    return first.unionByName(staged.where(F.col("event_id").isNull()).select(*schemas.STAGED_COLUMNS))


def shard_lateness(raw: DataFrame) -> DataFrame:
    """Per export shard: rows, rows exported after their UTC event day, and the largest lag."""
    shard_day = F.to_date(F.col("event_date"), "yyyyMMdd")
    event_day = F.to_date(F.timestamp_micros(F.col("event_timestamp")))
    lag = F.datediff(shard_day, event_day)
    return (raw.select("event_date", lag.alias("lag"))
            .groupBy("event_date")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum(F.when(F.col("lag") > 0, 1).otherwise(0)).cast("long").alias("n_late"),
                 F.max("lag").cast("long").alias("max_lag_days")))


def canonical_text(s: str | None) -> str | None:
    """NFKC form, outer white space removed, inner runs made one space, case-folded.

    Case folding can undo the normal form of a few letters, so the steps are
    repeated until the text stays as it is.
    """
    before = None
    while s != before:
        before, s = s, " ".join(unicodedata.normalize("NFKC", s).split()).casefold()
    return s


@F.pandas_udf(T.StringType())
def canonical_channel(values: pd.Series) -> pd.Series:
    return values.map(canonical_text)


def channel_value_variants(staged: DataFrame) -> DataFrame:
    """Each raw source spelling with its canonical form and row count.

    Spellings are counted first, so the Python normalization runs once per
    distinct spelling, not once per row.
    """
    counts = (staged.where(F.col("traffic_source").isNotNull())
              .groupBy(F.col("traffic_source").alias("source_raw"))
              .agg(F.count(F.lit(1)).alias("rows")))
    return counts.select("source_raw", canonical_channel("source_raw").alias("canonical"), "rows")


def clean_channels(staged: DataFrame) -> DataFrame:
    """Staged rows with every source and medium in its canonical form.

    Only the spellings that change go through Python, once each, and into the
    table that is joined back; NULL stays NULL.
    """
    spellings = staged.select(F.explode(F.array("traffic_source", "traffic_medium")).alias("raw")) \
        .where(F.col("raw").isNotNull()).distinct().select("raw", canonical_channel("raw").alias("clean"))
    changed = stored(spellings, "channel-spellings").where(F.col("raw") != F.col("clean"))
    for name in ("traffic_source", "traffic_medium"):
        staged = staged.join(changed.select(F.col("raw").alias(name), F.col("clean").alias(f"_{name}")), name, "left") \
            .withColumn(name, F.coalesce(f"_{name}", name)).drop(f"_{name}")
    return staged.select(*schemas.STAGED_COLUMNS)
