"""Quality rules: figures of each text, and lines that a host repeats across its documents.

Lines are compared in a normalised form (lower case, single spaces, digits as
0).  A line that too many documents of one host carry is taken as boilerplate
and removed; a document that has lost most of its characters that way is
rejected, as is one that fails the rules on its own text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.session import stored


SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
NORMAL = bytes(48 if 48 <= b < 58 else b + 32 if 65 <= b < 91 else b for b in range(256))


@dataclass(frozen=True)
class LineRules:
    """Limits of the rules.

    A line is boilerplate when more than ``host_share`` of a host's documents,
    and at least ``host_documents`` of them, carry it.  A document is depleted
    when less than ``left_share`` of its characters in lines remain.
    """

    min_words: int = 50
    repeated_percent: int = 50
    host_share: float = 0.02
    host_documents: int = 10
    left_share: float = 0.3


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    twice = np.fromiter((times[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), dtype=bool)
    for shift in range(3):
        covered[shift:shift + len(windows)] |= twice
    return int(covered.sum())


def _figures(text: str) -> tuple[tuple[int, ...], dict[int, int]]:
    """The figures of a text, and the characters in each distinct normalised line by its hash."""
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    sizes: dict[int, int] = {}
    for line in lines:
        plain = b" ".join(line.translate(NORMAL).split())
        key = xxhash.xxh3_64_intdigest(plain) - (1 << 63)
        sizes[key] = sizes.get(key, 0) + len(plain)
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words)), sizes


FIGURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def line_figures(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 host_column: str = "source") -> DataFrame:
    """(id, row_key, host, figures, lines): one row per document with its distinct lines."""
    rows = documents.select(id_column, F.monotonically_increasing_id().alias("row_key"),
                            F.coalesce(F.col(host_column).cast("string"), F.lit("")).alias("host"),
                            documents[text_column].alias("_text"))
    line = pa.struct([("line", pa.int64()), ("chars", pa.int64())])

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_figures(t.as_py() or "") for t in batch.column(3)]
            ends = np.concatenate([[0], np.cumsum([len(lines) for _, lines in found])]).astype(np.int32)
            keys = np.fromiter((k for _, lines in found for k in lines), np.int64, ends[-1])
            sizes = np.fromiter((n for _, lines in found for n in lines.values()), np.int64, ends[-1])
            lines = pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([keys, sizes], fields=list(line)))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], *(pa.array([f[i] for f, _ in found], pa.int64()) for i in range(len(FIGURES))),
                 lines], names=[id_column, "row_key", "host", *FIGURES, "lines"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(measure, f"`{id_column}` {kind}, row_key long, host string, "
                           + ", ".join(f"{c} long" for c in FIGURES) + ", lines array<struct<line: long, chars: long>>")


def apply_line_rules(documents: DataFrame, rules: LineRules = LineRules(), id_column: str = "doc_id",
                     text_column: str = "text", host_column: str = "source") -> DataFrame:
    """Figures and verdict of every document.

    Returns (id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, line_chars, removed_chars, kept).  A null text has no words
    and fails; documents without a host count as one host; repeated rows are
    judged each and count each.
    """
    figures = stored(line_figures(documents, id_column, text_column, host_column), "line-figures")
    lines = figures.select("host", "row_key", F.inline("lines"))
    limits = figures.groupBy("host").agg(F.greatest(F.lit(rules.host_documents - 1), rules.host_share
                                                    * F.count(F.lit(1))).alias("most"))
    counted = lines.groupBy("host", "line").agg(F.count(F.lit(1)).alias("documents")) \
        .where(F.col("documents") >= rules.host_documents)
    common = stored(counted.join(limits, "host").where(F.col("documents") > F.col("most"))
                    .select("host", "line"), "common-lines")
    removed = lines.join(common, ["host", "line"]).groupBy("row_key").agg(F.sum("chars").alias("removed_chars"))
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda n, x: n + x["chars"])
    base_failed = (F.col("n_words") < rules.min_words) \
        | (100 * F.col("n_repeat_words") > rules.repeated_percent * F.col("n_words"))
    return (figures.withColumn("line_chars", total).drop("lines").join(removed, "row_key", "left")
            .withColumn("removed_chars", F.coalesce("removed_chars", F.lit(0).cast("long")))
            .withColumn("base_failed", base_failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("line_chars") - F.col("removed_chars")
                                                         >= rules.left_share * F.col("line_chars")))
            .select(id_column, *FIGURES, "base_failed", "line_chars", "removed_chars", "kept"))
