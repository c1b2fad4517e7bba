"""The prefix trie of conversations, built with ROLLUP over columns of turn ids.

The turns of a conversation are laid out in blocks of a few columns.  One ROLLUP
over the columns sums up every prefix within a block; what came before the
block is part of the grouping key, so long conversations go on in further
blocks of the same query and nothing is walked turn by turn.

A node's key combines the ids of all turns on the way to it, two 64-bit hashes
each, so a node knows the key of its parent.  Sums over subtrees need no walk
either.  The smallest member of a node is also the smallest of one child at each
level below it, so what belongs to a conversation's own nodes is summed once
and rolled up over its prefixes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit.operators.sequence import ordered_within
from touchcredit.session import stored

#: Turns of a block, each in its own column.
WIDTH = 8
#: Running totals are taken within stretches of this many places, then over the stretches.
STRETCH = 4096
#: Ids that are joined to one text at a time.
IDS_AT_ONCE = 10_000
COLUMNS = [f"t{i}" for i in range(WIDTH)]
KEY = ["x", "y"]


def _with_earlier(rows: DataFrame, owner: str, place: str, totals: dict) -> DataFrame:
    """Add ``earlier_<name>``: the aggregate of a column over the owner's earlier places, 0 without any."""
    rows = rows.withColumn("stretch", F.floor(F.col(place) / STRETCH))
    up_to = (Window.unboundedPreceding, -1)
    stretches = rows.groupBy(owner, "stretch").agg(*[total(name).alias(name) for name, total in totals.items()])
    over = Window.partitionBy(owner).orderBy("stretch").rowsBetween(*up_to)
    carried = stretches.select(owner, "stretch", *[F.coalesce(total(name).over(over), F.lit(0)).alias(f"carried_{name}")
                                                   for name, total in totals.items()])
    within = Window.partitionBy(owner, "stretch").orderBy(place).rowsBetween(*up_to)
    own = rows.select("*", *[F.coalesce(total(name).over(within), F.lit(0)).alias(f"own_{name}")
                             for name, total in totals.items()])
    both = own.join(carried, [owner, "stretch"])
    for name, total in totals.items():
        one, other = F.col(f"own_{name}"), F.col(f"carried_{name}")
        both = both.withColumn(f"earlier_{name}", one.bitwiseXOR(other) if total is F.bit_xor else one + other)
    return both.select(*[c for c in rows.columns if c != "stretch"], *[f"earlier_{name}" for name in totals])


def turn_blocks(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """(conv_id, block, t0.., x, y, earlier_x, earlier_y): a row per block of turns, or an empty one without turns."""
    text = {c: F.coalesce(turns[c], F.lit("")) for c in ("role", "text")}
    ids = turns.select(turns["conv_id"], turns["conv_id"].cast("string").alias("owner"), turns["turn"],
                       F.xxhash64(text["role"], text["text"]).alias("a"), F.xxhash64(text["text"], text["role"]).alias("b"),
                       F.length(text["text"]).alias("chars"))
    numbered = ordered_within(ids, "owner", ["turn", "a", "b"], number="depth")
    numbered = numbered.select("conv_id", "depth", "chars", F.xxhash64("depth", "a", "b").alias("x"),
                               F.xxhash64("b", "depth", "a").alias("y"))
    slot = F.pmod(F.col("depth") - 1, F.lit(WIDTH))
    blocks = numbered.groupBy("conv_id", F.floor((F.col("depth") - 1) / WIDTH).alias("block")).agg(
        *[F.max(F.when(slot == i, F.struct("x", "y", "chars"))).alias(t) for i, t in enumerate(COLUMNS)],
        F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    blocks = _with_earlier(blocks, "conv_id", "block", {"x": F.bit_xor, "y": F.bit_xor})
    if conversations is not None:
        silent = conversations.select("conv_id").distinct().join(blocks.select("conv_id").distinct(), "conv_id", "left_anti")
        zero = F.lit(0).cast("long")
        blocks = blocks.unionByName(silent.select("conv_id", *[zero.alias(c) for c in (
            "block", "x", "y", "earlier_x", "earlier_y")]), allowMissingColumns=True)
    return stored(blocks, "turn-blocks")


def _rolled_up(blocks: DataFrame, totals: str) -> DataFrame:
    """(x, y, last, depth, totals) of every prefix: ``last`` is its last turn."""
    columns = ", ".join(COLUMNS)
    sets = blocks.sparkSession.sql(f"""
        SELECT block, earlier_x, earlier_y, {columns}, {WIDTH} - bit_count(grouping_id()) AS level, {totals}
        FROM {{blocks}} GROUP BY block, earlier_x, earlier_y, ROLLUP({columns})""", blocks=blocks)
    last = F.coalesce(*[F.col(c) for c in reversed(COLUMNS)])
    reached = F.size(F.array_compact(F.array(*COLUMNS)))

    def key(name: str) -> Column:
        value = F.col(f"earlier_{name}")
        for c in COLUMNS:
            value = value.bitwiseXOR(F.coalesce(F.col(f"{c}.{name}"), F.lit(0).cast("long")))
        return value

    # A conversation that ends before a prefix does has no turn there; the empty prefix of a later block is no node.
    nodes = sets.where((F.col("level") == reached) & ((F.col("level") > 0) | (F.col("block") == 0)))
    return nodes.select(key("x").alias("x"), key("y").alias("y"), last.alias("last"),
                        (F.col("block") * WIDTH + F.col("level")).cast("long").alias("depth"),
                        *[c for c in sets.columns if c not in ("block", "earlier_x", "earlier_y", "level", *COLUMNS)])


def _digests_of_ends(blocks: DataFrame) -> DataFrame:
    """(x, y, ends_sha256) of nodes where conversations end: the SHA-256 of their ids, in order, with commas."""
    last = F.max_by(F.struct(F.col("x").bitwiseXOR(F.col("earlier_x")).alias("x"),
                             F.col("y").bitwiseXOR(F.col("earlier_y")).alias("y")), "block")
    parts = blocks.groupBy("conv_id").agg(last.alias("end")) \
        .groupBy("end.x", "end.y", F.floor(F.col("conv_id") / IDS_AT_ONCE).alias("part")) \
        .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, running = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if (x, y) != node:
                    if node:
                        done.append((*node, running.hexdigest()))
                    node, running = (x, y), hashlib.sha256(ids.encode())
                else:
                    running.update(b"," + ids.encode())
            yield from _as_batch(done)
        if node:
            yield from _as_batch([(*node, running.hexdigest())])

    return parts.repartition("x", "y").sortWithinPartitions("x", "y", "part").select("x", "y", "ids") \
        .mapInArrow(digest, "x long, y long, ends_sha256 string")


def _as_batch(rows: list[tuple[int, int, str]]) -> Iterator[pa.RecordBatch]:
    if rows:
        x, y, digest = zip(*rows)
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()), pa.array(y, pa.int64()), pa.array(digest)],
                                         names=["x", "y", "ends_sha256"])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations, from the empty one on: one row per node.

    ``turns`` has conv_id (a whole number), turn, role and text.  Turns are ordered by
    number, null first; turns of one number stand in an arbitrary but repeatable order.
    A null role or text counts as empty.  ``conversations`` may name further
    conversations, which have no turns and count at the root only.

    Returns conv_id (smallest member), depth, parent_conv_id (null at the root),
    n_convs (members), n_children, n_leaves (childless nodes from here on down),
    saved_tokens (characters of turns that members share, from here on down) and
    ends_sha256 (digest of the ids of the conversations that end here).  Without
    conversations there is no node.
    """
    blocks = turn_blocks(turns, conversations)
    nodes = _rolled_up(blocks, "count(*) AS n_convs, min(conv_id) AS conv_id").select(
        *KEY, "conv_id", "depth", "n_convs", F.col("x").bitwiseXOR(F.col("last.x")).alias("parent_x"),
        F.col("y").bitwiseXOR(F.col("last.y")).alias("parent_y"),
        ((F.col("n_convs") - 1) * F.coalesce("last.chars", F.lit(0))).alias("saved"))
    nodes = stored(nodes, "trie-nodes")
    children = nodes.where("depth > 0").groupBy(F.col("parent_x").alias("x"), F.col("parent_y").alias("y")) \
        .agg(F.count(F.lit(1)).alias("n_children"))
    nodes = stored(_with_earlier(nodes.join(children, KEY, "left").fillna(0, ["n_children"]), "conv_id", "depth",
                                 {"saved": F.sum}), "trie-nodes")

    own = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    below = _rolled_up(blocks.join(own, "conv_id"), "sum(saved) AS saved_below, sum(leaves) AS n_leaves") \
        .select(*KEY, "saved_below", "n_leaves")
    parents = nodes.where("n_children > 0").select(F.col("x").alias("parent_x"), F.col("y").alias("parent_y"),
                                                   F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(below, KEY).join(_digests_of_ends(blocks), KEY, "left") \
        .join(parents, ["parent_x", "parent_y"], "left").select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves",
            (F.col("saved_below") - F.col("earlier_saved")).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
