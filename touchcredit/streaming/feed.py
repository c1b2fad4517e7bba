"""Reading delivery files of the live feed and turning JSON lines into typed events.

A delivery file holds the lines that arrived in one five-minute window
(``feed_offset``, ``arrival_ts``, ``batch_no``, ``line``), rows in arrival
order.  The stream reads one file per micro-batch, oldest first, so that the
event-time watermark advances exactly as deliveries arrive.

Lines are validated without any Python: each is parsed into a map of VARIANT
values, and the JSON type of every listed field is checked with ``schema_of_variant``.
A line is valid when it is one complete JSON object, ``event_timestamp`` is a
JSON integer, ``event_value`` is an integer when present and not null, and the
other listed fields are strings when present and not null.  Unknown fields are
ignored.  Every line is either parsed or rejected, never both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.functions import feed_event_id

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
STRING_FIELDS = [k for k, t in schemas.FEED_FIELDS.items() if t == "STRING"]
INTEGER_FIELDS = [k for k, t in schemas.FEED_FIELDS.items() if t == "BIGINT"]

PARSED_COLUMNS = ["feed_offset", "batch_no", "event_date", "event_timestamp", "event_ts", "user_id",
                  "user_pseudo_id", "event_name", "traffic_source", "traffic_medium", "campaign",
                  "event_value", "event_id"]
REJECT_COLUMNS = ["feed_offset", "batch_no", "line"]


def read_deliveries(spark: SparkSession, landing: str, files_per_trigger: int = 1) -> DataFrame:
    """The landing folder of delivery files as a stream, with the declared feed schema."""
    return (spark.readStream.schema(schemas.FEED_LINE)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def line_fields(line: Column) -> Column:
    """The fields of a line that holds exactly one JSON object, else null.

    The parser ignores what follows a complete value, so the line is put into a
    list and into an object: only a single value fits both.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"v":'), line, F.lit("}")))
    alone = F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1
    return F.when(alone, F.try_variant_get(held, "$.v", "map<string,variant>"))


def fields_are_valid(fields: Column) -> Column:
    """True for the fields of an object whose listed fields have their types."""
    def all_of(names: list[str], *types: str) -> Column:
        kind = lambda name: F.coalesce(F.schema_of_variant(fields[name]), F.lit("VOID"))
        return F.forall(F.array(*map(F.lit, names)), lambda name: kind(name).isin("VOID", *types))

    ok = F.schema_of_variant(fields["event_timestamp"]).isin(*INTEGER_TYPES) \
        & all_of(INTEGER_FIELDS, *INTEGER_TYPES) & all_of(STRING_FIELDS, "STRING")
    return F.coalesce(ok, F.lit(False))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add ``_valid`` and the decoded event columns to feed rows (works on streams and tables).

    Exploding a list of one keeps the parsed line a column of its own.  Otherwise
    Spark would put the parser into every place that reads a field, and a live
    query, which is planned anew for each micro-batch, would mostly be planning.
    """
    parsed = lines.select("feed_offset", "batch_no", "line", F.explode(F.array(line_fields(F.col("line")))).alias("_fields"))
    fields = F.col("_fields")
    return parsed.select("feed_offset", "batch_no", "line", fields_are_valid(fields).alias("_valid"),
                         *[fields[k].try_cast("string").alias(k) for k in STRING_FIELDS],
                         *[fields[k].try_cast("bigint").alias(k) for k in INTEGER_FIELDS])


def parsed_events(lines: DataFrame) -> DataFrame:
    """One typed row per valid line: the parsed rows every live job starts from.

    ``event_id`` is the line's own id when present and not null, else derived
    from the device id and the event time in milliseconds.
    """
    p = parse_lines(lines).where(F.col("_valid"))
    return p.select(
        "feed_offset", "batch_no", "event_date", "event_timestamp",
        F.timestamp_micros("event_timestamp").alias("event_ts"),
        "user_id", "user_pseudo_id", "event_name", "traffic_source", "traffic_medium", "campaign",
        "event_value", F.coalesce(F.col("event_id"), feed_event_id()).alias("event_id"))


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The lines that are not valid, exactly as stored."""
    return parse_lines(lines).where(~F.col("_valid")).select(*REJECT_COLUMNS)


def as_staged(parsed: DataFrame) -> DataFrame:
    """Parsed rows in the 12 staged columns; the two batch-only columns stay NULL."""
    return parsed.select(
        "event_date", "event_timestamp", "user_id", "user_pseudo_id", "event_name", "traffic_source",
        "traffic_medium", "campaign", "event_value",
        F.lit(None).cast("bigint").alias("event_bundle_sequence_id"),
        F.lit(None).cast("bigint").alias("event_previous_timestamp"), "event_id")
