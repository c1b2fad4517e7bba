"""Exact copies, manifests and conversation tries against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from string import ascii_lowercase, ascii_uppercase

import pytest

from touchcredit.llm import conversation_trie as trie
from touchcredit.llm import manifest as merkle
from touchcredit.llm.exact_copies import bucket_directory, exact_copies, find_copies, index_texts
from touchcredit.llm.queries import EXACT_COPIES_SQL, copies_of_documents
from pyspark.sql import functions as F
from tests.conftest import assert_same_rows

LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long, address long, digest string"


def some_documents(count: int = 150) -> list[tuple]:
    """Documents with many copies, nulls everywhere and columns whose names the operators use inside."""
    draw = random.Random(5)
    texts = [None, "", "É a", "é a", "A b", "a B", "x" * 5000, *(f"Text {i}" for i in range(40))]
    return [(i * 3, draw.choice(texts[:6] if i % 3 == 0 else texts), draw.choice(["en", None]),
             draw.choice([None, "", "a", "b", "b", "b", "é"]), draw.choice([None, i]), 1, "clash") for i in range(count)]


@pytest.mark.parametrize("size,bits", [(4096, 64), (2, 64), (2, 3)])
def test_exact_copies_equal_brute_force(spark, size, bits):
    rows = some_documents()
    groups: dict[str, list[int]] = {}
    for i, text, *_ in rows:
        groups.setdefault((text or "").translate(LOWER), []).append(i)
    want = {i: (max(ids), len(ids), i == max(ids), sha(text)) for text, ids in groups.items() for i in ids}
    documents = spark.createDataFrame(rows, DOCUMENT).repartition(5)
    got = exact_copies(documents, bucket_size=size, address_bits=bits).collect()
    assert {r.doc_id: tuple(r)[1:] for r in got} == want and len(got) == len(rows)


def test_exact_copies_of_odd_rows(spark):
    assert exact_copies(spark.createDataFrame([], DOCUMENT)).count() == 0
    rows = spark.createDataFrame([(None, "a"), (2, "A"), (2, "a"), (None, "b")], "doc_id long, text string")
    got = sorted(tuple(r)[:4] for r in exact_copies(rows).fillna(-1).collect())
    assert got == [(-1, -1, 1, True), (-1, 2, 3, False), (2, 2, 3, True), (2, 2, 3, True)]


def test_new_texts_are_looked_up_in_an_index(spark):
    index = index_texts(spark.createDataFrame([(1, "a"), (5, "A")], "doc_id long, text string"))
    new = spark.createDataFrame([(8, "a"), (9, "c")], "doc_id long, text string")
    assert sorted(tuple(r)[:4] for r in find_copies(new, index).collect()) == [(8, 5, 2, False), (9, 9, 1, True)]


def test_full_buckets_split_and_share_leading_bits(spark):
    addresses = spark.range(3000).select(F.xxhash64("id").alias("address"))
    directory, bits = bucket_directory(addresses, 100)
    held: dict[tuple, int] = {}
    slots = {r.slot: r for r in directory.collect()}
    for r in addresses.collect():
        entry = slots[(r.address % 2**64) >> (64 - bits)]
        assert entry.bucket == entry.slot >> (bits - entry.depth)
        held[entry.depth, entry.bucket] = held.get((entry.depth, entry.bucket), 0) + 1
    assert max(held.values()) <= 100 and sum(held.values()) == 3000 and len(held) < 100
    for depth, bucket in held:  # its sibling would have fitted into one bucket with it otherwise
        both = sum(n for (d, b), n in held.items() if b >> (d - depth + 1) == bucket >> 1 and d >= depth)
        assert both > 100


def test_copies_of_stored_documents_equal_sql(spark, odd_dir):
    assert_same_rows(copies_of_documents(spark, odd_dir), EXACT_COPIES_SQL, odd_dir)


def plain_tree(digests: list[str]) -> tuple[str, list[list[str]]]:
    """The root over the digests and the siblings of each, in steps of (before, after)."""
    paths: list[list[str]] = [[] for _ in digests]
    under = [[i] for i in range(len(digests))]
    while len(digests) > 1:
        for i in range(len(digests)):
            run = i - i % 16
            for leaf in under[i]:
                paths[leaf] += ["".join(digests[run:i]), "".join(digests[i + 1:run + 16])]
        under = [sum(under[i:i + 16], []) for i in range(0, len(digests), 16)]
        digests = [sha("".join(digests[i:i + 16])) for i in range(0, len(digests), 16)]
    return digests[0], paths


@pytest.mark.parametrize("levels,count", [(1, 700), (3, 700), (1, 1), (3, 40)])
def test_manifest_equals_a_plain_tree(spark, levels, count):
    rows = some_documents(count)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {i: sha("".join(map(field, (i, source, lang, n, text)))) for i, text, lang, source, n, *_ in rows}
    sources: dict = {}
    for i, _, _, source, *_ in rows:
        sources.setdefault(source, []).append(i)
    trees = {s: plain_tree([leaves[i] for i in ids]) for s, ids in sources.items()}
    ordered = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    root, tops = plain_tree([trees[s][0] for s in ordered])
    want = {i: (leaves[i], trees[s][0], root, sha("".join(path + top)), i % 2 == 0)
            for s, top in zip(ordered, tops) for i, path in zip(sources[s], trees[s][1])}

    documents = spark.createDataFrame(rows, DOCUMENT).repartition(4)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")]
    received = F.when(F.col("doc_id") % 2 == 0, F.col("leaf")).otherwise(F.sha2("leaf", 256))
    records = documents.withColumn("leaf", merkle.record_digest(*fields)).withColumn("received", received)
    got = merkle.manifest(records, received_column="received", levels=levels).collect()
    assert {r.doc_id: (r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in got} == want
    assert len(got) == count and all((r.folded_root == r.root) == r.verified for r in got)


def test_manifest_without_records_and_with_repeated_ids(spark):
    kind = "doc_id long, source string, leaf string"
    assert merkle.manifest(spark.createDataFrame([], kind)).count() == 0
    rows = [(1, "a", "y"), (1, "a", "x"), (None, "a", "z")]
    got = merkle.manifest(spark.createDataFrame(rows, kind)).collect()
    assert {r.subroot for r in got} == {sha("zxy")} and all(r.verified for r in got)


def plain_trie(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    members: dict[tuple, list[int]] = {}
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    nodes = {}
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        childless = [n for n in below if not any(m[:-1] == n for m in members if m)]
        nodes[len(node), convs[0]] = (
            members[node[:-1]][0] if node else None, len(convs), sum(n[:-1] == node for n in members if n), len(childless),
            sum((len(members[n]) - 1) * len(n[-1][1]) for n in below if n),
            sha(",".join(str(c) for c in convs if len(conversations[c]) == len(node))))
    return nodes


@pytest.mark.parametrize("stretch,at_once", [(4096, 10_000), (1, 7)])
def test_trie_equals_brute_force(spark, monkeypatch, stretch, at_once):
    monkeypatch.setattr(trie, "STRETCH", stretch)
    monkeypatch.setattr(trie, "IDS_AT_ONCE", at_once)
    draw = random.Random(2)
    # Turns made up for the test: few different ones, so that many conversations begin alike.
    turn = lambda: (draw.choice([None, "user", "assistant"]), draw.choice([None, "", "a", "bb", "ccc"]))
    rows = {i * 3: [turn() for _ in range(draw.choice([1, 2, 3, 8, 9, 16, 17]))] for i in range(60)}
    rows[7] = rows[10] = rows[12] = rows[9][:1] * 26
    rows[500], rows[501] = [], []
    turns = [(c, None if n == 0 and c % 2 else n, *t, "clash") for c, all_turns in rows.items() for n, t in enumerate(all_turns)]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string, depth string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in rows], "conv_id long")
    got = trie.conversation_trie(frame, ids).collect()
    want = plain_trie({c: [(r or "", t or "") for r, t in all_turns] for c, all_turns in rows.items()})
    assert {(r.depth, r.conv_id): tuple(r)[2:] for r in got} == want and len(got) == len(want)
    empty = frame.limit(0)
    assert trie.conversation_trie(empty).count() == 0
    assert [tuple(r)[:6] for r in trie.conversation_trie(empty, ids).collect()] == [(0, 0, None, len(rows), 0, 1)]
