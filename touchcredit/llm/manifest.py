"""A Merkle manifest of a data set, with a proof for every record.

Every record is a leaf.  The leaves of a source form a tree in which 16 nodes in
a row become one, and the roots of the sources form a last tree of the same
kind.  Trees are cut into superblocks of three levels, up to 4,096 nodes.  On the way up a
superblock is reduced to one node; on the way down it meets the few nodes
outside it that its proofs need.  Cogrouped with them, one task finishes the
superblock's own levels, joins the proofs and folds every leaf up to the root.
So no task holds more than a superblock, however large a source is.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from touchcredit.operators.sequence import ordered_within
from touchcredit.session import stored

RUN = 16
#: Levels of a superblock.
LEVELS = 3
#: What a superblock must know of the nodes outside it: at each level from its node up, the siblings
#: before and after, each joined to one text; and the roots that it leads to.
OUTER = "tree string, at long, path array<string>, subroot string"


def record_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and its text; a null is a dash."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def joined_digest(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def reduced(nodes: pd.DataFrame, levels: int) -> list[list[str]]:
    """The levels over a superblock's nodes: all ``levels`` of it, or up to the root if it holds a whole tree."""
    built, whole = [nodes["digest"].tolist()], nodes["total"].iloc[0] <= RUN ** levels
    while len(built[-1]) > 1 if whole else len(built) <= levels:
        below = built[-1]
        built.append([joined_digest(below[i:i + RUN]) for i in range(0, len(below), RUN)])
    return built


def sibling_paths(levels: list[list[str]], outer: list[str]) -> list[list[str]]:
    """For every node of the lowest level, the siblings before and after it at each level, then those outside."""
    paths = [outer]
    for nodes in levels[-2::-1]:
        paths = [["".join(nodes[i - i % RUN:i]), "".join(nodes[i + 1:i - i % RUN + RUN]), *paths[i // RUN]]
                 for i in range(len(nodes))]
    return paths


def folded(digest: str, path: list[str]) -> str:
    """The root that a leaf and its siblings lead to."""
    for before, after in zip(path[::2], path[1::2]):
        digest = joined_digest([before, digest, after])
    return digest


def _grown(nodes: DataFrame, levels: int) -> list[DataFrame]:
    """Reduce (tree, at, digest, total) by superblocks until every tree has one node; all steps, the nodes first."""
    size = RUN ** levels

    def reduce_block(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        return pd.DataFrame({"tree": rows["tree"].iloc[:1], "at": rows["block"].iloc[:1],
                             "digest": reduced(rows, levels)[-1], "total": -(-rows["total"].iloc[:1] // size)})

    steps = [nodes]
    most = nodes.agg(F.max("total")).first()[0] or 1
    while most > 1:
        blocks = steps[-1].select("tree", "at", "digest", "total", F.floor(F.col("at") / size).alias("block")) \
            .groupBy("tree", "block").applyInPandas(reduce_block, "tree string, at long, digest string, total long")
        steps.append(stored(blocks, "tree-level"))
        most = -(-most // size)
    return steps


def _exchanged(nodes: DataFrame, outer: DataFrame, levels: int) -> PandasCogroupedOps:
    """The nodes cogrouped by superblock with what it must know, which is kept by the place of its node."""
    return nodes.withColumn("block", F.floor(F.col("at") / RUN ** levels)).groupBy("tree", "block") \
        .cogroup(outer.withColumnRenamed("at", "block").groupBy("tree", "block"))


def _opened(nodes: DataFrame, outer: DataFrame, levels: int) -> DataFrame:
    """What the superblocks one level down must know: a row for every node."""
    def open_block(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        paths = sibling_paths(reduced(rows, levels), list(above["path"].iloc[0]))
        return pd.DataFrame({"tree": rows["tree"], "at": rows["at"], "path": paths, "subroot": above["subroot"].iloc[0]})

    return _exchanged(nodes, outer, levels).applyInPandas(open_block, OUTER)


def manifest(records: DataFrame, id_column: str = "doc_id", source_column: str = "source", leaf_column: str = "leaf",
             received_column: str | None = None, levels: int = LEVELS) -> DataFrame:
    """Tree, proof and check of every record.

    ``records`` has an id, a source and a leaf, the digest of the record
    (``record_digest``).  ``received_column`` may name the digest of the record as
    it was received; by default that is the leaf itself.  Leaves are ordered by
    id, null first, those that repeat an id by digest; records without a source form a
    source of their own, the first one.

    Returns (id, leaf, subroot, root, proof_sha256, folded_root, verified):
    ``proof_sha256`` sums up all siblings on the way to the root, ``folded_root``
    is the root that the received record leads to.  ``levels`` sets the size of a
    superblock, 16 ** levels, and changes no result.
    """
    rows = records.select(records[id_column].alias("id"), records[source_column].cast("string").alias("tree"),
                          records[leaf_column].alias("digest"), records[received_column or leaf_column].alias("received"))
    placed = ordered_within(rows, "tree", ["id", "digest"], number="number").withColumn("at", F.col("number") - 1)
    sizes = rows.groupBy("tree").agg(F.count(F.lit(1)).alias("total")).withColumnRenamed("tree", "of")
    leaves = stored(placed.join(sizes, F.col("tree").eqNullSafe(F.col("of"))).drop("of", "number"), "leaves")
    steps = _grown(leaves, levels)

    subroots = steps[-1].select(F.lit("").alias("all"), F.col("tree").alias("source"), F.col("digest").alias("subroot"))
    sources = ordered_within(subroots, "all", ["source"], number="number").select(
        F.col("all").alias("tree"), (F.col("number") - 1).alias("at"), F.col("subroot").alias("digest"), "source") \
        .withColumn("total", F.lit(steps[-1].count()).cast("long"))
    sources = stored(sources, "sources")
    top = _grown(sources, levels)
    root = top[-1].select("digest").first()
    outer = top[-1].select("tree", "at", F.array().cast("array<string>").alias("path"), F.lit("").alias("subroot"))
    for nodes in top[-2::-1]:
        outer = _opened(nodes, outer, levels)
    outer = sources.select("at", "source", "digest").join(outer.select("at", "path"), "at").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("at"), "path", F.col("digest").alias("subroot"))
    for nodes in steps[-2:0:-1]:
        outer = _opened(nodes, outer, levels)

    def check_block(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("at")
        paths = sibling_paths(reduced(rows, levels), list(above["path"].iloc[0]))
        ends = [folded(digest, path) for digest, path in zip(rows["received"], paths)]
        return pd.DataFrame({"id": rows["id"], "leaf": rows["digest"], "subroot": above["subroot"].iloc[0],
                             "proof_sha256": [joined_digest(path) for path in paths], "folded_root": ends})

    kind = leaves.schema["id"].dataType.simpleString()
    checked = _exchanged(leaves, outer, levels).applyInPandas(
        check_block, f"id {kind}, leaf string, subroot string, proof_sha256 string, folded_root string")
    top_digest = F.lit(root[0] if root else None).cast("string")
    return checked.select(F.col("id").alias(id_column), "leaf", "subroot", top_digest.alias("root"), "proof_sha256",
                          "folded_root", (F.col("folded_root") == top_digest).alias("verified"))
