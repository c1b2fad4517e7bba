"""Exact copies of texts, found through an extendible-hash index in shared files.

The index has one entry per distinct text, stored under its address, a 64-bit
hash.  A bucket holds the addresses that share their leading bits.  While a
bucket is overfull the directory doubles, which adds one leading bit to it and
splits it in two.  Tasks own ranges of buckets: they chain the texts whose
addresses collide, and write the buckets in order.

Texts are compared byte by byte where they are grouped.  Copies are combined in
each task before they move, so a text that makes up much of the corpus costs one
row per task.
"""

from __future__ import annotations

import math
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.session import stored

#: Addresses that a bucket may hold, and by how many bits its depth may differ from the average.
BUCKET_SIZE, SPREAD = 4096, 3


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case; null becomes the empty text."""
    return F.translate(F.coalesce(text, F.lit("")), ascii_uppercase, ascii_lowercase)


def _addressed(documents: DataFrame, id_column: str, text_column: str, address_bits: int) -> DataFrame:
    rows = documents.select(documents[id_column].alias("id"), normalised(documents[text_column]).alias("text"))
    unused = 64 - address_bits
    return rows.withColumn("address", F.shiftleft(F.shiftright(F.xxhash64("text"), unused), unused))


def bucket_directory(addresses: DataFrame, size: int = BUCKET_SIZE) -> tuple[DataFrame, int]:
    """The directory over distinct addresses, and the number of leading bits that it reads.

    Returns (slot, depth, bucket) of every used slot: depth is the least number
    of leading bits by which at most ``size`` addresses agree with the slot's.
    Addresses that still agree in all the bits read stay in one overfull bucket.
    Addresses are hashes, so depths far from the average do not occur and are not tried.
    """
    average = max(0, math.ceil(math.log2(max(1, addresses.count()) / size)))
    bits = min(62, average + SPREAD)
    slots = addresses.groupBy(F.shiftrightunsigned("address", 64 - bits).alias("slot")).count()
    doubled = slots.withColumn("depth", F.explode(F.sequence(F.lit(max(0, average - SPREAD)), F.lit(bits)))) \
        .withColumn("bucket", F.expr(f"shiftright(slot, {bits} - depth)"))
    fitting = doubled.groupBy("depth", "bucket").agg(F.sum("count").alias("held")) \
        .where((F.col("held") <= size) | (F.col("depth") == bits)).select("depth", "bucket")
    return doubled.join(fitting, ["depth", "bucket"]).groupBy("slot").agg(F.min(F.struct("depth", "bucket")).alias("b")) \
        .select("slot", "b.depth", "b.bucket"), bits


def index_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                bucket_size: int = BUCKET_SIZE, address_bits: int = 64) -> DataFrame:
    """Write the index of all texts and return it: (depth, bucket, address, chain).

    ``chain`` has an entry for every distinct text at the address: its SHA-256,
    the largest id that has it and the number of its copies.  Fewer
    ``address_bits`` make addresses collide; this changes no result.
    """
    texts = _addressed(documents, id_column, text_column, address_bits).groupBy("address", "text") \
        .agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")) \
        .select("address", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    texts = stored(texts, "distinct-texts")
    directory, bits = bucket_directory(texts.select("address").distinct(), bucket_size)
    dealt = texts.withColumn("slot", F.shiftrightunsigned("address", 64 - bits)).join(directory, "slot")
    return stored(dealt.repartitionByRange("depth", "bucket", "address").groupBy("depth", "bucket", "address").agg(
        F.collect_list(F.struct("text_sha256", "keep_id", "group_size")).alias("chain")), "text-index")


def find_copies(documents: DataFrame, index: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                address_bits: int = 64) -> DataFrame:
    """Look every text up in an index: (id, keep_id, group_size, kept, text_sha256).

    The last of equal texts, the one with the largest id, is kept; rows that
    repeat this id are all kept.  The documents may be others than those indexed:
    a text that the index lacks is kept, with itself as its group.
    """
    rows = _addressed(documents, id_column, text_column, address_bits) \
        .select("id", "address", F.sha2("text", 256).alias("text_sha256"))
    same = F.filter("chain", lambda entry: entry["text_sha256"] == F.col("text_sha256"))
    found = rows.join(index.select("address", "chain"), "address", "left").withColumn("entry", F.get(same, F.lit(0)))
    known = F.col("entry").isNotNull()
    return found.select(
        F.col("id").alias(id_column), F.when(known, F.col("entry.keep_id")).otherwise(F.col("id")).alias("keep_id"),
        F.coalesce("entry.group_size", F.lit(1).cast("long")).alias("group_size"),
        (~known | F.col("entry.keep_id").eqNullSafe(F.col("id"))).alias("kept"), "text_sha256")


def exact_copies(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 bucket_size: int = BUCKET_SIZE, address_bits: int = 64) -> DataFrame:
    """Every document with the one that stays of all documents with its text.

    Texts are equal when they are identical after A-Z is lower-cased; null
    counts as the empty text.  Other columns are ignored, whatever their names.
    """
    index = index_texts(documents, id_column, text_column, bucket_size, address_bits)
    return find_copies(documents, index, id_column, text_column, address_bits)
