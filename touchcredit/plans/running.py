"""Tables that grow by parts and are merged as they grow.

A load or a micro-batch adds a part.  Every so many parts, all rows are merged
into a new snapshot, which takes over from the one before.  Parts and snapshots
lie in a fixed number of slots that are written over in turn, so the table never
has more folders, nothing is deleted, and a reader takes one snapshot and the few
parts that follow it.  Adding a part again, as a restarted query does, replaces
what it left.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchcredit.plans.tables import table_exists, write_table

SLOT, PART = "table_slot", "part_no"


@dataclass(frozen=True)
class RunningTable:
    """A table at ``path`` whose rows ``merge`` can sum up at any time, and again later.

    Parts are numbered from 0 on without a gap.  Merging needs rows in, and gives rows of, ``schema``.
    """
    path: str
    schema: T.StructType
    merge: Callable[[DataFrame], DataFrame]
    every: int = 32

    def add(self, rows: DataFrame, number: int) -> None:
        """Store part ``number``, or the next snapshot if it completes one."""
        rows = rows.select(*self.schema.names)
        if (number + 1) % self.every:
            self._write(rows, "parts", number, number % (2 * self.every))
        else:
            earlier = self.rows(rows.sparkSession, number)
            self._write(self.merge(earlier.unionByName(rows)), "merged", number, number // self.every % 2)

    def _write(self, rows: DataFrame, kind: str, number: int, slot: int) -> None:
        marked = rows.withColumns({PART: F.lit(number).cast("long"), SLOT: F.lit(slot)})
        write_table(marked, f"{self.path}/{kind}", [SLOT], only_partitions=True)

    def _read(self, spark: SparkSession, kind: str, before: int | None) -> DataFrame:
        path, schema = f"{self.path}/{kind}", T.StructType([*self.schema, T.StructField(PART, T.LongType())])
        if not table_exists(spark, path):
            return spark.createDataFrame([], schema)
        # A slot that is being written over holds nothing that is still needed.
        rows = spark.read.schema(schema).option("ignoreMissingFiles", "true").parquet(path).select(*schema.names)
        return rows if before is None else rows.where(F.col(PART) < before)

    def rows(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """The latest snapshot and the parts after it, not merged; ``before`` leaves out later parts."""
        merged, parts = self._read(spark, "merged", before), self._read(spark, "parts", before)
        last = merged.agg(F.max(PART)).first()[0]
        last = -1 if last is None else last
        return merged.where(F.col(PART) == last).unionByName(parts.where(F.col(PART) > last)).select(*self.schema.names)

    def current(self, spark: SparkSession) -> DataFrame:
        """The table as it stands, merged."""
        return self.merge(self.rows(spark))

    def next_number(self, spark: SparkSession) -> int:
        """The number of the next part, for loads that do not count themselves."""
        both = self._read(spark, "merged", None).select(PART).unionByName(self._read(spark, "parts", None).select(PART))
        last = both.agg(F.max(PART)).first()[0]
        return 0 if last is None else last + 1
