"""Packing token streams into sequences that hold every source in its target share.

Sources are queues served by deficit round robin: each round grants a source
its share of one sequence, and a slice of a document goes out in the first
round whose grants, with what earlier rounds left unspent, cover it.  That
round follows from the running total of the source alone, so no task has to
walk the queues: sums per block give every slice its round and its place, and
deficits carry over from sequence to sequence and from partition to partition.
The ordered slices are then cut every ``length`` tokens; only the last
sequence can be shorter.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.llm.common import kept_in_process, text_slices
from touchcredit.session import stored

#: Running totals are summed within blocks first; the number of blocks is fixed.
BLOCKS = 1024
#: Text that is encoded at once; words that recur in it are looked up once.
ENCODED_BYTES = 8 << 20
#: Ids of words that a Python process remembers.
CACHED_WORDS = 1_000_000


class WordTokenizer:
    """Token ids of whole texts, each distinct word of a batch being encoded once.

    Holds for tokenizers that never join text across a space or a line end.  Texts
    that hold a special mark, such as the one for the end of a text, are encoded whole.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.marks = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.known: dict[str, bytes] = {}
        highest = max(self.tokenizer.get_vocab(with_added_tokens=True).values())
        self.kind = np.dtype("<u2" if highest < 1 << 16 else "<u4")

    def _ids(self, words: list[str]) -> list[bytes]:
        """The packed ids of each word."""
        known = self.known
        found = list(map(known.get, words))
        missing = [i for i, ids in enumerate(found) if ids is None]
        encoded = self.tokenizer.encode_batch_fast([words[i] for i in missing], add_special_tokens=False)
        for i, one in zip(missing, encoded):
            found[i] = array(self.kind.char, one.ids).tobytes()
            if len(known) < CACHED_WORDS and len(words[i]) <= 64:
                known[words[i]] = found[i]
        return found

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, ``end`` after each, and where each text's ids end."""
        marked = np.zeros(len(texts), dtype=bool)
        for mark in self.marks:  # in any case, since the words are put into lower case
            found = pc.match_substring(texts, mark, ignore_case=True)
            marked |= pc.fill_null(found, False).to_numpy(zero_copy_only=False)
        if not marked.any():
            return self._encode_words(texts, end)
        flat, ends = self._encode_words(pc.if_else(pa.array(marked), None, texts), end)
        ids = np.split(flat, ends[:-1])
        for i in np.flatnonzero(marked):
            whole = self.tokenizer.encode(texts[i].as_py(), add_special_tokens=False).ids
            ids[i] = np.array([*whole, end], dtype=self.kind)
        return np.concatenate(ids), np.cumsum([len(one) for one in ids])

    def _encode_words(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        plain = pc.replace_substring(pc.ascii_lower(pc.fill_null(texts, "")), "\n", " ")
        split = pc.split_pattern(plain, " ")
        words = pc.dictionary_encode(split.flatten())
        codes = words.indices.to_numpy(zero_copy_only=False)
        ids = [*self._ids(words.dictionary.to_pylist()), array(self.kind.char, [end]).tobytes()]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // self.kind.itemsize
        starts = np.cumsum(sizes) - sizes
        word_ends = np.asarray(split.offsets)[1:] - int(split.offsets[0].as_py())
        codes = np.insert(codes, word_ends, len(ids) - 1)
        counts = sizes[codes]
        ends = np.cumsum(counts)
        flat = np.frombuffer(b"".join(ids), dtype=self.kind)[np.repeat(starts[codes] - (ends - counts), counts) + np.arange(ends[-1])]
        return flat, ends[word_ends + np.arange(len(texts))]


def encode_documents(documents: DataFrame, tokenizer: str, end: int, id_column: str = "doc_id",
                     text_column: str = "text", source_column: str = "source") -> DataFrame:
    """(id, row_key, queue, doc_tokens, ids), with the id ``end`` after each document.

    Ids take 16 bits each, or 32 if the vocabulary has higher ones.
    """
    rows = documents.select(id_column, F.monotonically_increasing_id().alias("row_key"),
                            F.coalesce(F.col(source_column).cast("string"), F.lit("")).alias("queue"),
                            documents[text_column].alias("_text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = kept_in_process(("word tokens", tokenizer), lambda: WordTokenizer(tokenizer))
        for whole in batches:
            for batch in text_slices(whole, "_text", ENCODED_BYTES):
                ids, ends = words.encode(batch.column(3), end)
                sizes = np.diff(ends, prepend=0)
                offsets = pa.py_buffer(np.concatenate([[0], ends * ids.itemsize]).astype(np.int32))
                packed = pa.Array.from_buffers(pa.binary(), len(ends), [None, offsets, pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(sizes), packed],
                                                 names=[id_column, "row_key", "queue", "doc_tokens", "ids"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(encode, f"`{id_column}` {kind}, row_key long, queue string, doc_tokens long, ids binary")


def plan_sequences(documents: DataFrame, length: int = 4096, shares: Mapping[str, float] | None = None,
                   slice_tokens: int | None = None) -> DataFrame:
    """Where every slice of every document goes: (row_key, start, length, sequence_id, offset).

    ``documents`` has row_key, queue and doc_tokens.  ``shares`` maps a source
    to its target share of each sequence; by default sources are mixed as they
    occur.  A source without a share waits until the others are empty.
    """
    slice_tokens = slice_tokens or max(1, length // 4)
    rows = documents.select("row_key", "queue", "doc_tokens",
                            F.pmod(F.xxhash64("row_key"), F.lit(BLOCKS)).alias("block"))
    blocks = rows.groupBy("queue", "block").agg(F.sum("doc_tokens").alias("tokens"))
    by_queue = Window.partitionBy("queue").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = blocks.groupBy("queue").agg(F.sum("tokens").alias("queue_tokens"))
    total = whole.agg(F.sum("queue_tokens")).first()[0] or 0
    if shares is None:
        grant = F.col("queue_tokens") * length / F.lit(float(max(1, total)))
    else:
        grant = F.lit(1e-9)
        for name, share in shares.items():
            grant = F.when(F.col("queue") == name, F.lit(max(1e-9, share * length))).otherwise(grant)
    whole = whole.withColumn("grant", grant)
    last_round = whole.agg(F.max(F.ceil(F.col("queue_tokens") / F.col("grant")))).first()[0] or 1
    before = blocks.select("queue", "block", F.coalesce(F.sum("tokens").over(by_queue), F.lit(0)).alias("before")) \
        .join(whole.select("queue", "grant"), "queue")

    in_block = Window.partitionBy("queue", "block").orderBy("row_key").rowsBetween(Window.unboundedPreceding, 0)
    placed = rows.withColumn("upto", F.sum("doc_tokens").over(in_block)).join(before, ["queue", "block"])
    slices = placed.select(
        "row_key", "queue", "doc_tokens", "grant", (F.col("before") + F.col("upto") - F.col("doc_tokens")).alias("first"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("doc_tokens") - 1, F.lit(slice_tokens).cast("long")))
        .alias("start"))
    slices = slices.withColumn("size", F.least(F.lit(slice_tokens).cast("long"), F.col("doc_tokens") - F.col("start"))) \
        .withColumn("round", F.ceil((F.col("first") + F.col("start") + F.col("size")) / F.col("grant"))) \
        .withColumn("stretch", F.floor(F.col("round") / F.lit(last_round + 1.0) * BLOCKS)) \
        .select("row_key", "queue", "start", "size", "round", "stretch")
    stretches = slices.groupBy("stretch").agg(F.sum("size").alias("tokens"))
    in_order = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)  # at most BLOCKS + 1 rows
    stretches = stretches.select("stretch", F.coalesce(F.sum("tokens").over(in_order), F.lit(0)).alias("base"))
    served = Window.partitionBy("stretch").orderBy("round", "queue", "row_key", "start") \
        .rowsBetween(Window.unboundedPreceding, 0)
    at = slices.withColumn("upto", F.sum("size").over(served)).join(stretches, "stretch") \
        .withColumn("at", F.col("base") + F.col("upto") - F.col("size"))
    cut = at.select("row_key", "start", "size", "at", F.explode(F.sequence(
        F.floor(F.col("at") / length), F.floor((F.col("at") + F.col("size") - 1) / length))).alias("sequence_id"))
    begin = F.greatest("at", F.col("sequence_id") * length)
    end = F.least(F.col("at") + F.col("size"), (F.col("sequence_id") + 1) * length)
    return cut.select("row_key", (F.col("start") + begin - F.col("at")).alias("start"), (end - begin).alias("length"),
                      "sequence_id", (begin - F.col("sequence_id") * length).alias("offset"))


def pack_documents(documents: DataFrame, tokenizer: str, end: int = 2, length: int = 4096,
                   shares: Mapping[str, float] | None = None, id_column: str = "doc_id", text_column: str = "text",
                   source_column: str = "source") -> DataFrame:
    """Pack whole documents into sequences of ``length`` tokens.

    Returns a row per piece: (id, start, length, sequence_id, offset,
    doc_tokens, ids), ids being little-endian unsigned 32-bit token ids.  A
    null text is packed as an empty one: its only token is ``end``.  Documents
    without a source share one queue; repeated rows are packed each.
    """
    encoded = stored(encode_documents(documents, tokenizer, end, id_column, text_column, source_column), "token-ids")
    pieces = plan_sequences(encoded.select("row_key", "queue", "doc_tokens"), length, shares) \
        .groupBy("row_key").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("pieces")).hint("merge")
    rows = encoded.select(id_column, "row_key", "doc_tokens", "ids").join(pieces, "row_key") \
        .select(id_column, "doc_tokens", "ids", "pieces")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "ids"):
                pieces = batch.column(3)
                parent = pc.list_parent_indices(pieces)
                start, size, sequence, offset = (pc.struct_field(pieces.flatten(), i) for i in range(4))
                documents = [np.frombuffer(x.as_buffer(), dtype=f"<u{len(x.as_buffer()) // n}")
                             for x, n in zip(batch.column(2), batch.column(1).to_pylist())]
                ids = [documents[p][s:s + n].astype("<u4").tobytes() for p, s, n in
                       zip(parent.to_pylist(), start.to_pylist(), size.to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(parent), start, size, sequence, offset, batch.column(1).take(parent),
                     pa.array(ids, pa.binary())],
                    names=[id_column, "start", "length", "sequence_id", "offset", "doc_tokens", "ids"])

    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(cut, f"`{id_column}` {kind}, start long, length long, sequence_id long, offset long, "
                                "doc_tokens long, ids binary")
