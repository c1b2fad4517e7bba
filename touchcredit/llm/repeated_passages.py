"""Removal of every passage that also occurs earlier in the corpus.

The corpus is parsed prefix-free: in each stretch of ``length`` bytes the
``TRIGGER``-byte string with the smallest rolling hash is its trigger, so equal
stretches have equal triggers wherever they lie.  The starts that share a
trigger form a phrase, which reaches ``length`` - 1 bytes into the next one.

* The parse is the list of all phrases.  Its suffixes are ordered by their first
  phrase, equal ones by place; more is not needed, as a phrase holds all that
  follows its starts within ``length`` bytes.  The first place of each phrase
  enters the dictionary, all later places are repeats as a whole.
* Different phrases of the dictionary may still share a part if they have the
  same trigger.  Suffix arrays of such phrases, ``length`` bytes deep, bring
  equal stretches together, and the order of the parse tells which comes first.

A trigger with very many phrases would be one task's work.  Its stretches are
dealt out by their hashes instead.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.common import forget_kept, partitions, text_slices
from touchcredit.llm.hashing import RangeHashes, byte_chunks, first_of_each, mixed, packed, unpacked
from touchcredit.session import stored

#: Length of a trigger, in bytes.
TRIGGER = 24
CHUNK = 1 << 19
PHRASE = {"key": "<u8", "text": "<u8", "id": "<i8", "start": "<i8", "size": "<i4"}
PACKED = "part int, key binary, text binary, id binary, start binary, size binary, repeated boolean"
PLACES = "id long, start long, size int, key long, phrases long"
#: Triggers with more phrases than this are not left to one task.
FREQUENT = 4000


def phrases(texts: list[bytes], length: int) -> dict[str, np.ndarray]:
    """The phrases of whole texts: trigger and text hashes, row, first start and number of starts."""
    low = np.uint64(0xFFFFFFFF)
    found = []
    for data, rows, ends, places in byte_chunks(texts, CHUNK, length - 1):
        if len(data) < length:
            continue
        hashes = RangeHashes(data, 1)
        triggers = hashes.all_of(TRIGGER)
        least = (triggers & ~low) | np.arange(len(triggers), dtype=np.uint64)
        wide, width = 1, length - TRIGGER + 1
        while 2 * wide <= width:
            least = np.minimum(least[:-wide], least[wide:])
            wide *= 2
        least = np.minimum(least[:len(data) - length + 1], least[width - wide:])
        at = (least & low).astype(np.int64)
        # Of the stretches at the joints between texts none counts.
        counts = np.maximum(0, np.diff(ends) - length + 1)
        part = np.repeat(np.arange(len(rows)), counts)
        start = np.arange(len(part)) - np.repeat(np.cumsum(counts) - counts, counts) + ends[part]
        at = at[start]
        first = np.flatnonzero(first_of_each(at, part))
        size = np.diff(np.append(first, len(part)))
        begin, part = start[first], part[first]
        found.append((triggers[at[first]], RangeHashes(data, 2)(begin, begin + size + (length - 1)), rows[part],
                      begin - ends[part] + places[part], size))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, dtype=np.int64)] * 5
    return dict(zip(PHRASE, columns))


def _dealt(columns: dict[str, np.ndarray], parts: int) -> Iterator[pa.RecordBatch]:
    """Pack phrases by trigger, keeping only the first place of each text; the others go as repeats."""
    columns = {c: np.asarray(v).astype(PHRASE[c]) for c, v in columns.items()}
    order = np.lexsort((columns["start"], columns["id"], columns["text"], columns["key"]))
    columns = {c: v[order] for c, v in columns.items()}
    later = repeats(columns)
    for repeated, rows in ((False, ~later), (True, later)):
        chosen = {c: v[rows] for c, v in columns.items()}
        by = mixed(chosen["id"].astype(np.uint64)) if repeated else chosen["key"]
        if len(by):
            yield packed(chosen, (by >> np.uint64(33)).astype(np.int64) % parts, repeated=repeated)


def repeats(columns: dict[str, np.ndarray]) -> np.ndarray:
    """Of sorted phrases, those whose text also starts at an earlier place."""
    new = first_of_each(columns["key"], columns["text"])
    first = np.flatnonzero(new)[np.cumsum(new) - 1] if len(new) else np.zeros(0, dtype=np.int64)
    return (columns["id"] != columns["id"][first]) | (columns["start"] != columns["start"][first])


def _places(columns: dict[str, np.ndarray], phrases: np.ndarray) -> Iterator[pa.RecordBatch]:
    for at in range(0, len(phrases), 100_000):
        rows = slice(at, at + 100_000)
        yield pa.RecordBatch.from_arrays(
            [pa.array(columns["id"][rows]), pa.array(columns["start"][rows]), pa.array(columns["size"][rows]),
             pa.array(columns["key"][rows].astype(np.int64)), pa.array(phrases[rows])],
            names=["id", "start", "size", "key", "phrases"])


def _resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeats among all places of a phrase, and first places whose trigger has other phrases too.

    The latter come with the number of phrases of their trigger, repeats with 0.
    """
    held = list(batches)
    for repeated in (True, False):
        columns = unpacked([b.filter(pc.equal(b.column("repeated"), repeated)) for b in held], PHRASE)
        if repeated:
            yield from _places(columns, np.zeros(len(columns["id"]), dtype=np.int64))
            continue
        order = np.lexsort((columns["start"], columns["id"], columns["text"], columns["key"]))
        columns = {c: v[order] for c, v in columns.items()}
        later = repeats(columns)
        group = np.cumsum(first_of_each(columns["key"])) - 1
        texts = np.bincount(group[first_of_each(columns["key"], columns["text"])], minlength=1)
        phrases = np.where(later, 0, texts[group] if len(group) else 0)
        chosen = phrases != 1
        yield from _places({c: v[chosen] for c, v in columns.items()}, phrases[chosen])


def suffix_ranks(data: np.ndarray, length: int) -> np.ndarray:
    """Rank of every suffix of ``data`` by its first ``length`` bytes, by prefix doubling; equal ones share a rank."""
    ranks, reach = data.astype(np.uint64), 1
    while reach < length:
        step = min(reach, length - reach)
        ranks = ranks[:-step] * np.uint64(int(ranks.max()) + 1) + ranks[step:]
        reach += step
        if reach > 4:  # up to four bytes are numbers below 2**32, small enough for the next pairs
            ranks = np.unique(ranks, return_inverse=True)[1].astype(np.uint64)
    return ranks


def _shared_stretches(rows: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Runs of starts in dictionary phrases that also occur before; rows are in corpus order within each trigger."""
    ids, start, size = (rows.column(c).to_numpy() for c in ("id", "start", "size"))
    size = size.astype(np.int64)
    ranks = suffix_ranks(np.frombuffer(b"".join(rows.column("text").to_pylist()), dtype=np.uint8), length)
    row = np.repeat(np.arange(len(size)), size)
    step = np.arange(len(row)) - np.repeat(np.cumsum(size) - size, size)
    begin = np.cumsum(size + (length - 1)) - size - (length - 1)
    _, first, same = np.unique(ranks[begin[row] + step], return_index=True, return_inverse=True)
    ids, start = ids[row], start[row] + step
    later = (ids != ids[first[same]]) | (start != start[first[same]])
    ids, start = ids[later], start[later]
    first = np.flatnonzero(first_of_each(ids, start - np.arange(len(start))))
    runs = {"id": ids[first], "start": start[first], "size": np.diff(np.append(first, len(ids))).astype(np.int32),
            "key": np.zeros(len(first), dtype=np.int64)}
    yield from _places(runs, np.zeros(len(first), dtype=np.int64))


def _shared_in_frequent(phrases: DataFrame, length: int) -> DataFrame:
    """The same for triggers with very many phrases: every stretch by a 128-bit hash, the first one from an aggregate."""
    def stretch(i):
        text = F.substring("text", i + 1, F.lit(length))
        return F.struct((F.col("start") + i).alias("start"), F.xxhash64(text).alias("a"), F.xxhash64(F.lit(1), text).alias("b"))

    starts = phrases.select("id", F.inline(F.transform(F.sequence(F.lit(0), F.col("size") - 1), stretch)))
    first = starts.groupBy("a", "b").agg(F.min(F.struct("id", "start")).alias("first"))
    return starts.join(first, ["a", "b"]).where(F.struct("id", "start") != F.col("first")) \
        .select("id", "start", F.lit(1).alias("size"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("phrases"))


def _by_document(places: DataFrame) -> DataFrame:
    """The places in each document; they grow with the corpus, so they are never broadcast to its texts."""
    return places.groupBy("id").agg(F.collect_list(F.struct("start", "size", "key", "phrases")).alias("places")).hint("merge")


def find_repeats(texts: DataFrame, length: int) -> DataFrame:
    """Runs of starts whose ``length`` bytes also start earlier: id, start, size; ``texts`` has id and text."""
    parts = partitions(texts)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_kept()
        for whole in batches:
            for batch in text_slices(whole, "text", 8 * CHUNK):
                found = phrases([x.as_buffer().to_pybytes() for x in batch.column(1)], length)
                found["id"] = batch.column(0).to_numpy()[found["id"]]
                yield from _dealt(found, parts)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compare the phrases of whole triggers, about CHUNK bytes at a time."""
        held = None
        for whole in batches:
            for batch in text_slices(whole, "text", CHUNK):
                held = batch if held is None else pa.concat_batches([held, batch])
                keys = held.column("key").to_numpy()
                complete = int(np.searchsorted(keys, keys[-1]))
                if complete:
                    yield from _shared_stretches(held.slice(0, complete), length)
                    held = held.slice(complete)
        if held is not None:
            yield from _shared_stretches(held, length)

    rows = texts.where(F.col("id").isNotNull() & (F.length("text") >= length)).select("id", "text")
    places = stored(rows.mapInArrow(parse, PACKED).repartitionById(parts, "part").mapInArrow(_resolve, PLACES), "phrases")
    with_text = F.transform("places", lambda p: F.struct(
        p["start"].alias("start"), p["size"].alias("size"), p["key"].alias("key"), p["phrases"].alias("phrases"),
        F.substring("text", (p["start"] + 1).cast("int"), p["size"] + (length - 1)).alias("text")))
    dictionary = stored(rows.join(_by_document(places.where("phrases > 0")), "id").select("id", F.inline(with_text)),
                        "dictionary")
    ordered = dictionary.where(F.col("phrases") <= FREQUENT).repartition(parts, "key").sortWithinPartitions("key", "id", "start")
    return places.where("phrases = 0").unionByName(ordered.mapInArrow(compare, PLACES)) \
        .unionByName(_shared_in_frequent(dictionary.where(F.col("phrases") > FREQUENT), length))


def removed_spans(starts: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Maximal runs of covered bytes, as rows (start, end)."""
    order = np.argsort(starts, kind="stable")
    starts, ends = starts[order], np.maximum.accumulate((starts + sizes + (length - 1))[order])
    new = np.ones(len(starts), dtype=bool)
    new[1:] = starts[1:] > ends[:-1]
    first = np.flatnonzero(new)
    return np.stack([starts[first], ends[np.append(first[1:], len(starts)) - 1]], axis=1)


def remove_repeats(documents: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Cut out every byte that lies in a ``length``-byte string which also starts earlier.

    Earlier means in a document with a smaller id, or at an earlier place of the
    same one; matches never cross documents.  Returns (id, n_bytes, spans,
    kept_bytes, *keep): the removed runs and the remaining UTF-8 bytes.  A null
    text counts as empty.  Rows that repeat an id are taken as one document:
    what is removed from one is removed from all.  Rows without an id are kept
    as they are and do not count as earlier places.
    """
    kind = documents.schema[id_column].dataType.simpleString()
    texts = documents.select(documents[id_column].cast("long").alias("id"),
                             F.coalesce(F.encode(documents[text_column], "UTF-8"), F.lit(b"")).alias("text"),
                             *(documents[c].alias(f"keep_{c}") for c in keep))
    rows = texts.join(_by_document(find_repeats(texts, length)), "id", "left")
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, "text", 8 * CHUNK):
                sizes, spans, left = [], [], []
                for text, places in zip(batch.column("text"), batch.column("places")):
                    raw = text.as_buffer()
                    sizes.append(len(raw))
                    if not places.is_valid:
                        spans.append([])
                        left.append(raw.to_pybytes())
                        continue
                    start, size = (pc.struct_field(places.values, i).to_numpy().astype(np.int64) for i in (0, 1))
                    gone = np.minimum(removed_spans(start, size, length), len(raw))
                    spans.append([{"start": a, "end": b} for a, b in gone.tolist() if a < b])
                    edges = [0, *gone.ravel().tolist(), len(raw)]
                    left.append(b"".join(bytes(raw[a:b]) for a, b in zip(edges[::2], edges[1::2])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(span)),
                     pa.array(left, pa.binary()), *(batch.column(f"keep_{c}") for c in keep)],
                    names=[id_column, "n_bytes", "spans", "kept_bytes", *keep])

    more = "".join(f", `{c}` {documents.schema[c].dataType.simpleString()}" for c in keep)
    return rows.mapInArrow(cut, f"`{id_column}` long, n_bytes long, spans array<struct<start: long, end: long>>, "
                                f"kept_bytes binary{more}").withColumn(id_column, F.col(id_column).cast(kind))
