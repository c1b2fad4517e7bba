"""Helpers that several text operators share."""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_BYTES = 4 << 20
T = TypeVar("T")


def partitions(frame: DataFrame) -> int:
    """The number of partitions to deal packed rows to: the session's shuffle partitions."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def bounded_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """At most about ``per_label`` rows of each label, chosen by a hash of their key.

    Only a count per label reaches the driver; every row decides for itself.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    share: Column = F.lit(0.0)
    for value, n in counts.items():
        share = F.when(F.col(label) == F.lit(value), F.lit(min(1.0, per_label / n))).otherwise(share)
    draw = F.pmod(F.xxhash64(F.col(key), F.lit(17)), F.lit(1_000_000)) / 1_000_000
    return rows.where(F.col(label).isNotNull() & (draw < share))


def text_slices(batch: pa.RecordBatch, column: str, limit: int = BATCH_BYTES):
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes together."""
    sizes = pa.compute.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
    start, total = 0, 0
    for i, n in enumerate(sizes):
        if i > start and total + n > limit:
            yield batch.slice(start, i - start)
            start, total = i, 0
        total += int(n)
    if start < len(sizes):
        yield batch.slice(start)


_kept: dict[object, object] = {}


def kept_in_process(key: object, make: Callable[[], T]) -> T:
    """``make()``, kept for the next tasks of this process until they ask for something else.

    Processes outlive the queries that they work for, so what one operator has
    remembered must go when another one needs the memory.
    """
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


def forget_kept() -> None:
    """Free what ``kept_in_process`` holds, for operators that keep nothing and need the memory."""
    _kept.clear()
    pa.default_memory_pool().release_unused()


class WordCache(dict):
    """Remembers a value per word, of the last ``limit`` to ``2 * limit`` distinct words used."""

    def __init__(self, compute, limit: int = 250_000):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, word):
        value = self.older.pop(word, None)
        if value is None:
            value = self.compute(word)
        if len(word) <= 64:
            if len(self) >= self.limit:
                self.older = dict(self)
                self.clear()
            self[word] = value
        return value
