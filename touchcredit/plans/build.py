"""The whole batch build: incremental staging, sequence rebuild, marts and audits.

Each step reads the table the previous step wrote, so a failure part-way leaves
the earlier tables complete and the build can simply be run again: the staging
append is guarded by its high-water mark and every later table is replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.operators import attribution as attr
from touchcredit.operators import quality as q
from touchcredit.operators.privacy import erased_ids, without_erased
from touchcredit.operators.sequence import event_sequence
from touchcredit.plans.running import RunningTable
from touchcredit.plans.tables import (
    empty_dates, incremental_stage, materialize, read_staged_table, write_staged, write_table,
)
from touchcredit.session import stored


@dataclass
class BuildResult:
    staged: DataFrame
    sequence: DataFrame
    first_mart: DataFrame
    last_mart: DataFrame
    duplicate_ids: DataFrame
    missing_ids: DataFrame

    def both_marts(self) -> DataFrame:
        return joined_marts(self.first_mart, self.last_mart)


def write_marts(rows: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Replace the first- and last-click marts under ``out_dir`` from staged or sequence rows."""
    attributed = materialize(attr.click_attribution(rows), f"{out_dir}/click_attribution")
    return (materialize(attr.first_click_mart(attributed), f"{out_dir}/mart_attribution_first"),
            materialize(attr.last_click_mart(attributed), f"{out_dir}/mart_attribution_last"))


def load_into_marts(staged: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Bring both marts under ``out_dir`` up to date with the staged rows of one load.

    Reads these rows and a stored row per identity (first touch, last touch,
    whether it has bought), not the history.  Loads may come in any order and
    more than once.
    """
    spark, states = staged.sparkSession, attr.touch_state(staged)
    table = RunningTable(f"{out_dir}/touch_state", states.schema, attr.merged_touch_state, every=1)
    table.add(states, table.next_number(spark))
    buyers = attr.credited(table.rows(spark))
    return (materialize(attr.first_click_mart(buyers), f"{out_dir}/mart_attribution_first"),
            materialize(attr.last_click_mart(buyers), f"{out_dir}/mart_attribution_last"))


def erase_people(spark: SparkSession, staged_path: str, requested: DataFrame, out_dir: str) -> DataFrame:
    """Erase all events of the people in ``requested`` (user_id) from the staged table and both marts.

    The erased ids are added to ``erased_ids``, with which later loads keep these
    people out (``without_erased``); ``erasure_report`` says how many rows went.
    Only the dates that held such rows are written again.  Returns the table.
    """
    staged = read_staged_table(spark, staged_path)
    ids = stored(erased_ids(staged, requested), "erased-ids")
    write_table(ids, f"{out_dir}/erased_ids", mode="append")
    kept = without_erased(staged, ids)
    before, after = (rows.groupBy("event_date").count() for rows in (staged, kept))
    report = materialize(before.withColumnRenamed("count", "rows").join(after, "event_date", "left").select(
        "event_date", (F.col("rows") - F.coalesce("count", F.lit(0))).alias("erased"), F.coalesce("count", F.lit(0)).alias("left")),
        f"{out_dir}/erasure_report")
    changed = {r.event_date: r.left for r in report.where("erased > 0").collect()}
    write_staged(kept.where(F.col("event_date").isin(*changed)), staged_path, only_partitions=True)
    empty_dates(staged, staged_path, [date for date, left in changed.items() if not left])
    staged = read_staged_table(spark, staged_path)
    write_marts(staged, out_dir)
    return staged


def joined_marts(first: DataFrame, last: DataFrame) -> DataFrame:
    """Both marts joined on ``user_key``, one row per purchaser."""
    return first.withColumnRenamed("event_name", "first_event_name") \
        .join(last.withColumnRenamed("event_name", "last_event_name"), "user_key")


def batch_build(spark: SparkSession, raw: DataFrame, staged_path: str, out_dir: str,
                streamed_path: str | None = None) -> BuildResult:
    """Run the build over the raw shards in ``raw`` into the staged table at ``staged_path``.

    ``streamed_path`` may name the folder of a live ingest: its rows join the
    sequence, the marts and the audits, but never decide which batch rows load.

    Tables written under ``out_dir``: ``event_sequence``, ``click_attribution``,
    ``mart_attribution_first``, ``mart_attribution_last`` (all replaced) and the
    audit results ``audit_unique_event_id`` and ``audit_not_null_event_id``.
    Audit failures are reported in those tables and never stop the build.
    """
    staged = incremental_stage(spark, staged_path, raw)
    if streamed_path:
        staged = staged.unionByName(read_staged_table(spark, streamed_path))
    seq = materialize(event_sequence(staged), f"{out_dir}/event_sequence")
    first, last = write_marts(seq, out_dir)
    dup = materialize(q.audit_unique(staged), f"{out_dir}/audit_unique_event_id")
    missing = materialize(q.audit_not_null(staged), f"{out_dir}/audit_not_null_event_id")
    return BuildResult(staged, seq, first, last, dup, missing)
