"""Exact join of texts whose word shingles overlap, with signature trees.

Two texts are linked when the Jaccard similarity of their shingle sets reaches
a threshold.  Texts that may be linked are brought together first: the hash
range is cut into more segments than two linked sets can differ in, so they
agree in at least one whole segment, and sets with an equal segment become
candidates.  Candidates are then compared in signature trees, whose nodes hold
the combined bitmap and the range of sizes of the sets below them: pairs of
nodes that cannot reach the threshold are cut off, and so are pairs that other
links have connected already.

Large groups are dealt to blocks.  A few leaders go to every block and tie the
blocks together.  A second pass compares the texts that have a segment in common
and are still apart, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.llm.common import forget_kept, partitions, text_slices
from touchcredit.llm.hashing import RangeHashes, first_of_each, mixed, packed, unpacked
from touchcredit.operators.identity import connected_components
from touchcredit.session import stored

CHUNK = 1 << 19
BITS = 2048
#: The largest number of shingles that a segment may be required to hold.
MOST_HELD = 8
#: Texts of a candidate group that one task compares, and those that go to every block of a larger group.
BLOCK, LEADERS = 1_000, 16
BLANKS = b" \t\n\x0b\x0c\r"
_kinds = np.arange(256, dtype=np.uint8)
LOWER = np.where((_kinds >= 65) & (_kinds <= 90), _kinds + 32, _kinds).astype(np.uint8)
IS_BLANK = np.isin(_kinds, np.frombuffer(BLANKS, dtype=np.uint8))


def _stretches(text: bytes, size: int) -> Iterator[bytes]:
    """The text in stretches of about ``size`` bytes that end between words."""
    at = 0
    while len(text) - at > size:
        end = max(text.rfind(bytes([b]), at + 1, at + size) for b in BLANKS)
        if end < 0:
            end = min((e for e in (text.find(bytes([b]), at + size) for b in BLANKS) if e >= 0), default=len(text))
        yield text[at:end]
        at = end
    yield text[at:]


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, A-Z in lower case, and the text that each belongs to."""
    hashes, rows, held, total = [], [], [], 0

    def flush() -> None:
        data = LOWER[np.frombuffer(b" ".join(x for _, x in held) + b" ", dtype=np.uint8)]
        blank = np.concatenate([[True], IS_BLANK[data]])
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        start, end = edges[::2], edges[1::2]
        hashes.append(RangeHashes(data, 5)(start, end))
        ends = np.cumsum([len(x) + 1 for _, x in held])
        rows.append(np.array([r for r, _ in held])[np.searchsorted(ends, start, side="right")])

    for row, text in enumerate(texts):
        for stretch in _stretches(text, CHUNK):
            held.append((row, stretch))
            total += len(stretch)
            if total >= CHUNK:
                flush()
                held, total = [], 0
    if held:
        flush()
    return (np.concatenate(hashes), np.concatenate(rows)) if hashes else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def shingle_sets(texts: list[bytes], words: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of runs of ``words`` words, sorted within each text, and the set sizes.

    A text with fewer words has one shingle, its whole sequence; one without
    words has none.
    """
    hashes, rows = word_hashes(texts)
    counts = np.bincount(rows, minlength=len(texts))
    first = np.cumsum(counts) - counts
    take = np.where(counts >= words, counts - words + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(len(texts)), take)
    start = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(take) - take, take)
    shingles = RangeHashes(hashes)(start, np.minimum(start + words, (first + counts)[row]))
    order = np.lexsort((shingles, row))
    row, shingles = row[order], shingles[order]
    new = first_of_each(row, shingles)
    return shingles[new], np.bincount(row[new], minlength=len(texts))


@lru_cache
def size_classes(percent: int, most: int) -> np.ndarray:
    """The largest size of each class; linked sets are of one class or of neighbouring ones."""
    ends, start = [0], 1
    while start <= most:
        ends.append(max(start * 100 // percent, start + start // 64))
        start = ends[-1] + 1
    return np.array(ends)


def segment_signatures(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(signature, row) of every segment of every set.

    Linked sets differ in at most (100 - percent) / percent times the smaller
    size.  The number of segments follows from the size class of the smaller
    set, so a set is also cut as its smaller partners are.

    Segments with few shingles agree by chance, so each set leaves out those
    with fewer than h, h being as large as it can be with more segments left
    than linked sets can differ in.  Of two linked sets, the one with the larger
    h still has a segment that agrees, and the other one has it too.
    """
    ends = size_classes(percent, 1 << int(sizes.max(initial=1)).bit_length())
    kinds = np.searchsorted(ends, sizes)
    lower = (sizes * percent + 99) // 100 <= ends[np.maximum(kinds - 1, 0)]
    found, owners = [], []
    every = np.repeat(np.arange(len(sizes)), sizes)
    for down in (0, 1):
        kind = kinds - down
        chosen = (sizes > 0) & (kind > 0) & (lower if down else True)
        smaller = ends[kind.clip(0)]
        segments = ((100 - percent) * smaller // percent + 1) * 5 // 4 + 1
        used = chosen[every]
        row, hashes = every[used], shingles[used]
        if not len(row):
            continue
        segment = ((hashes >> np.uint64(32)) * segments[row].astype(np.uint64)) >> np.uint64(32)
        first = np.flatnonzero(first_of_each(row, segment))
        content = np.add.reduceat(mixed(hashes), first)
        owner, place, filled = row[first], segment[first], np.diff(np.append(first, len(row)))
        differing = (100 - percent) * np.minimum(sizes, smaller) // percent
        least = np.zeros(len(sizes), dtype=np.int64)
        for held in range(1, MOST_HELD + 1):
            least[np.bincount(owner[filled >= held], minlength=len(sizes)) > differing] = held
        full = filled >= least[owner]
        owner, place, content = owner[full], place[full], content[full]
        for one in np.flatnonzero(chosen & (least == 0)):
            empty = np.setdiff1d(np.arange(segments[one], dtype=np.uint64), place[owner == one])
            owner, place = np.append(owner, np.full(len(empty), one)), np.append(place, empty)
            content = np.append(content, np.zeros(len(empty), dtype=np.uint64))
        mark = place * np.uint64(1 << 16) + kind[owner].astype(np.uint64)
        found.append(mixed(content + mixed(mark)))
        owners.append(owner)
    return (np.concatenate(found), np.concatenate(owners)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64))


def _stars(signature: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For sorted pairs: which come first of their signature, and the distinct links to the first."""
    new = first_of_each(signature)
    first = ids[new][np.cumsum(new) - 1] if len(ids) else ids
    apart = ids != first
    links = np.unique(np.stack([ids[apart], first[apart]], axis=1), axis=0)
    return new, links[:, 0], links[:, 1]


def linked_groups(ids: np.ndarray, sets: list[np.ndarray], percent: int, known: np.ndarray | None = None) -> np.ndarray:
    """The smallest id linked with each set, directly or through others, found in a signature tree.

    ``known`` may give labels of sets that are connected already.
    """
    n = len(ids)
    sizes = np.array([len(s) for s in sets])
    order = np.lexsort((ids, sizes))
    parent = list(range(n))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    if known is not None:
        _, one, label = np.unique(known, return_index=True, return_inverse=True)
        parent = one[label].tolist()
    width = 1 << max(0, (n - 1).bit_length())
    maps = np.zeros((2 * width, BITS // 64), dtype=np.uint64)
    low, high = np.full(2 * width, 1 << 60), np.zeros(2 * width, dtype=np.int64)
    extra = np.zeros(2 * width, dtype=np.int64)
    for leaf, i in enumerate(order, width):
        bits = np.zeros(BITS, dtype=bool)
        bits[(sets[i] & np.uint64(BITS - 1)).astype(np.int64)] = True
        maps[leaf] = np.packbits(bits).view(np.uint64)
        low[leaf] = high[leaf] = sizes[i]
        extra[leaf] = sizes[i] - bits.sum()
    for at in range(width - 1, 0, -1):
        a, b = 2 * at, 2 * at + 1
        maps[at] = maps[a] | maps[b]
        low[at], high[at], extra[at] = min(low[a], low[b]), max(high[a], high[b]), max(extra[a], extra[b])
    low, high, extra = low.tolist(), high.tolist(), extra.tolist()
    whole = [False] * (2 * width)

    def only(at: int) -> int:
        """The one component below a node, or -1."""
        if at >= width:
            return find(int(order[at - width])) if at - width < n else -2
        if not whole[at]:
            a, b = only_known(2 * at), only_known(2 * at + 1)
            if a == -1 or b == -1 or (a != b and -2 not in (a, b)):
                return -1
            whole[at] = True
        return only_known(2 * at)

    def only_known(at: int) -> int:
        while at < width:
            if not whole[at]:
                return -1
            at *= 2
        return find(int(order[at - width])) if at - width < n else -2

    waiting = [(1, 1, False)]
    while waiting:
        a, b, done = waiting.pop()
        if done:
            only(a)
            continue
        if a == b:
            if a < width:
                waiting += [(a, a, True), (2 * a, 2 * a + 1, False), (2 * a + 1, 2 * a + 1, False), (2 * a, 2 * a, False)]
            continue
        if 100 * high[a] < percent * low[b] or 100 * high[b] < percent * low[a] or not (high[a] and high[b]):
            continue
        one = only(a)
        if one >= 0 and one == only(b):
            continue
        most = int(np.bitwise_count(maps[a] & maps[b]).sum()) + min(extra[a], extra[b])
        if (100 + percent) * most < percent * (low[a] + low[b]):
            continue
        if a >= width:
            x, y = int(order[a - width]), int(order[b - width])
            both = len(np.intersect1d(sets[x], sets[y], assume_unique=True))
            if 100 * both >= percent * (len(sets[x]) + len(sets[y]) - both):
                parent[find(x)] = find(y)
        else:
            waiting += [(2 * a + i, 2 * b + j, False) for i in (0, 1) for j in (0, 1)]
    roots = np.array([find(i) for i in range(n)])
    least = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(least, roots, ids)
    return least[roots]


def _compared(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (id, root) that a signature tree finds in every group of members."""
    def compare(table: pa.Table) -> pa.Table:
        ids, one = np.unique(table["id"].to_numpy(), return_index=True)
        table = table.take(pa.array(one))
        shingles, sizes = shingle_sets([x.as_buffer().to_pybytes() for x in table["text"]], words)
        known = table["label"].to_numpy()
        roots = linked_groups(ids, np.split(shingles, np.cumsum(sizes)[:-1]), percent, known)
        # What was connected before needs no link again: one between the old labels is enough.
        links = np.unique(np.stack([known, known[np.searchsorted(ids, roots)]], axis=1), axis=0)
        return pa.table({"id": links[:, 0], "root": links[:, 1]})

    return members.select("cluster", "block", "chunk", "id", "label", "text").groupBy("cluster", "block", "chunk") \
        .applyInArrow(compare, "id long, root long").where(F.col("id") != F.col("root"))


def _components(links: DataFrame) -> DataFrame:
    """(id, label) of all ends of the links (id, root)."""
    both = links.select(F.col("id").alias("a"), F.col("root").alias("b"))
    both = both.unionByName(both.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    return connected_components(both.select(F.col("a").alias("member")).distinct(), both) \
        .select(F.col("member").alias("id"), F.col("person_id").alias("label"))


def _open_groups(texts: DataFrame, labels: DataFrame, words: int, percent: int) -> DataFrame:
    """(id, label, cluster, block, chunk) of texts that are still to be compared with each other.

    Texts that may be linked have a segment in common, so only the texts of segments
    that are not all connected yet are compared.  Small segments share clusters, those
    with the same first text the same one.  The texts of large ones are taken together,
    and those apart from their main component are compared with every block.
    """
    texts = texts.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    apart = texts.groupBy("cluster").agg(F.min("label").alias("one"), F.max("label").alias("other")).where("one <> other")
    texts = stored(texts.join(apart.select("cluster"), "cluster", "left_semi"), "open-texts")

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_kept()
        for whole in batches:
            for batch in text_slices(whole, "text", 8 * CHUNK):
                shingles, sizes = shingle_sets([x.as_buffer().to_pybytes() for x in batch.column(1)], words)
                signature, row = segment_signatures(shingles, sizes, percent)
                yield pa.RecordBatch.from_arrays([*(pa.array(batch.column(c).to_numpy()[row]) for c in ("id", "label")),
                                                  pa.array(signature.view(np.int64))], names=["id", "label", "segment"])

    held = stored(texts.select("id", "text", "label").mapInArrow(sign, "id long, label long, segment long").distinct(), "segments")
    mixed_ones = held.groupBy("segment").agg(F.min("label").alias("one"), F.max("label").alias("other"),
                                             F.min("id").alias("first"), F.count(F.lit(1)).alias("members")).where("one <> other")
    held = stored(held.join(mixed_ones.select("segment", "first", "members"), "segment"), "open-segments")
    small = held.where(F.col("members") <= BLOCK // 4)
    shared = max(1, small.select("id", "first").distinct().count() * 2 // BLOCK)
    small = small.select("id", "label", F.pmod(F.xxhash64("first"), F.lit(shared)).alias("cluster")).distinct() \
        .withColumns({"block": F.lit(-1), "chunk": F.lit(0)})

    large = held.where(F.col("members") > BLOCK // 4).select("id", "label").distinct().join(texts.select("id", "cluster"), "id")
    main = large.groupBy("cluster", "label").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("cluster").agg(F.max_by("label", F.struct("n", "label")).alias("main"), F.sum("n").alias("all"), F.max("n").alias("most")) \
        .select("cluster", "main", _groups(F.col("all"), BLOCK).alias("blocks"), _groups(F.col("all") - F.col("most"), BLOCK).alias("chunks"))
    large = large.join(main, "cluster")
    home = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    at_home = large.withColumn("block", home).withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
    visiting = large.where(F.col("label") != F.col("main")) \
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))) \
        .withColumn("chunk", F.pmod(F.xxhash64("id", F.lit(2)), F.col("chunks")).cast("int"))
    columns = ["id", "label", "cluster", "block", "chunk"]
    return small.select(*columns).unionByName(at_home.select(*columns)).unionByName(visiting.select(*columns)).distinct()


def _groups(count: Column, size: int) -> Column:
    """How many groups of about ``size`` hold ``count`` rows."""
    return F.greatest(F.lit(1), F.ceil(count / size)).cast("int")


def similar_documents(documents: DataFrame, words: int = 5, percent: int = 80, id_column: str = "doc_id",
                      text_column: str = "text") -> DataFrame:
    """Groups of texts that links of at least ``percent`` % similarity connect.

    Returns (id, n_shingles, component_id): the size of a text's set of
    ``words``-word shingles and the smallest id that links lead to, its own
    included.  A null text, or one without words, has no shingles and no links.
    Ids are whole numbers; rows that repeat one are taken as one text, rows
    without one are left out.
    """
    parts = partitions(documents)
    rows = documents.select(documents[id_column].cast("long").alias("id"),
                            F.coalesce(F.encode(documents[text_column], "UTF-8"), F.lit(b"")).alias("text")) \
        .where(F.col("id").isNotNull())

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_kept()
        for whole in batches:
            for batch in text_slices(whole, "text", 8 * CHUNK):
                ids = batch.column(0).to_numpy()
                shingles, sizes = shingle_sets([x.as_buffer().to_pybytes() for x in batch.column(1)], words)
                signature, row = segment_signatures(shingles, sizes, percent)
                owner = ids[row]
                order = np.lexsort((owner, signature))
                signature, owner = signature[order], owner[order]
                new, one, other = _stars(signature, owner)
                order = np.lexsort((signature[new], owner[new]))
                signature, owner = signature[new][order], owner[new][order]
                for kind, a, b, by in (("set", ids, sizes, ids), ("link", one, other, one), ("segment", owner, signature, signature)):
                    if len(a):
                        part = (mixed(by.astype(np.uint64)) >> np.uint64(33)).astype(np.int64) % parts
                        yield packed({"id": a.astype(np.int64), "value": b.astype(np.uint64)}, part, kind=kind)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        for kind in ("set", "link", "segment"):
            found = unpacked([b.filter(pc.equal(b.column("kind"), kind)) for b in held], {"id": "<i8", "value": "<u8"})
            ids, value = found["id"], found["value"]
            if kind == "segment":
                order = np.lexsort((ids, value))
                _, ids, value = _stars(value[order], ids[order])
            for at in range(0, len(ids), 100_000):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[at:at + 100_000]), pa.array(value[at:at + 100_000].astype(np.int64)),
                     pa.array([kind == "set"] * len(ids[at:at + 100_000]))], names=["id", "root", "is_set"])

    found = stored(rows.mapInArrow(sign, "part int, id binary, value binary, kind string")
                   .repartitionById(parts, "part").mapInArrow(pair, "id long, root long, is_set boolean"), "candidates")
    clusters = _components(found.where(~F.col("is_set")))
    sizes = clusters.groupBy("label").agg(_groups(F.count(F.lit(1)), BLOCK).alias("blocks"), F.count(F.lit(1)).alias("members"))
    clusters = clusters.join(sizes, "label").select("id", F.col("label").alias("cluster"), "members", "blocks")
    # Candidates grow in number with the corpus, so they are never broadcast to its texts.
    clusters = stored(rows.join(clusters.hint("merge"), "id"), "candidate-texts")
    home = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    leads = F.pmod(F.xxhash64("id", F.lit(1)), F.col("members")) < LEADERS
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    first = clusters.withColumn("block", F.explode(F.when(leads, everywhere).otherwise(F.array(home)))) \
        .withColumn("chunk", F.lit(0)).withColumn("label", F.col("id"))
    links = stored(_compared(first, words, percent), "links")
    labels = _components(links)

    large = clusters.where("blocks > 1")
    if not large.isEmpty():
        open_groups = stored(_open_groups(large.select("id", "text", "cluster"), labels, words, percent), "open-groups")
        more = _compared(large.select("id", "text").join(open_groups, "id"), words, percent)
        labels = _components(links.unionByName(stored(more, "more-links")))
    return found.where("is_set").groupBy("id").agg(F.max("root").alias("n_shingles")).join(labels, "id", "left") \
        .select(F.col("id").alias(id_column), "n_shingles", F.coalesce("label", "id").alias("component_id"))
