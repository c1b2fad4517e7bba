"""Text operators against plain row-by-row versions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from touchcredit.llm import repeated_passages, similarity_join
from touchcredit.llm.common import tokenizer_file
from touchcredit.llm.decontamination import contaminated_documents
from touchcredit.llm.labelled_urls import LABELLED_URLS
from touchcredit.llm.language import LanguageModel, identify_languages, train_language_model
from touchcredit.llm.line_rules import apply_line_rules
from touchcredit.llm.packing import pack_documents
from touchcredit.llm.quality_ranking import learn_quality, preference_pairs, score_quality
from touchcredit.llm.repeated_passages import remove_repeats
from touchcredit.llm.similarity_join import similar_documents
from touchcredit.llm.token_counts import PieceCounter, count_tokens
from touchcredit.llm.url_filter import UrlRule, filter_urls, train_url_model
from touchcredit.llm.vocabulary import WORD_START, read_pieces
from touchcredit.llm.warc import archive_pages, archived_pages, archived_payloads, read_archives

DOCUMENT = "doc_id long, text string, lang string, source string, `_text` string"
VOCABULARY = "piece_bpe_32k.model"


def make_texts(seed: int = 3, count: int = 40) -> list[tuple]:
    """Random texts with copies, near copies, shared passages and odd rows; the extra column's name clashes."""
    draw = random.Random(seed)
    words = ["".join(draw.choices("abcdefgàéñ", k=draw.randint(1, 9))) for _ in range(300)]
    texts: list[str | None] = []
    passage = " ".join(draw.choices(words, k=40))
    for i in range(count):
        text = draw.choices(words, k=draw.randint(1, 150))
        if i % 5 == 0 and texts and texts[-1]:
            text = texts[-1].split()
            text[draw.randrange(len(text))] = "changed"
        texts.append(" ".join(text) + (f"\n{passage} {passage[:130]}" if i % 4 == 0 else ""))
    texts += [None, "", " \t\n", "ab" * 400, "x", "x", texts[0], "one two three"]
    return [(i, t, "en" if i % 2 else None, None if i % 7 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    return make_texts()


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, DOCUMENT).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def greedy_length(word: str, pieces: set[str], longest: int) -> int:
    word, at, total = WORD_START + word, 0, 0
    while at < len(word):
        end = next((e for e in range(min(len(word), at + longest), at, -1) if word[at:e] in pieces), None)
        total += 1 if end else len(word[at].encode())
        at = end or at + 1
    return total


def test_token_counts_equal_greedy_longest_match(documents, rows, empty):
    path = tokenizer_file(VOCABULARY)
    pieces = set(read_pieces(path))
    longest = max(map(len, pieces))
    got = {r.doc_id: (r.n_words, r.n_tokens) for r in count_tokens(documents, path).collect()}
    for i, text, *_ in rows:
        words = (text or "").split()
        assert got[i] == (len(words), sum(greedy_length(w, pieces, longest) for w in words))
    assert count_tokens(empty, path).count() == 0


def test_piece_counter_on_a_small_vocabulary():
    pieces = {WORD_START, "a", "b", "ab", "abcd", "bcde", WORD_START + "ab"}
    counter = PieceCounter(pieces)
    for word in ("abcd", "abcx", "abcde", "bcd", "aaab", "日本", "abab", ""):
        assert counter.count(word) == greedy_length(word, pieces, 4), word


@pytest.mark.parametrize("frequent, chunk", [(4000, 1 << 19), (1, 1 << 19), (4000, 300)])
def test_repeated_bytes_equal_brute_force(documents, rows, empty, monkeypatch, frequent, chunk):
    monkeypatch.setattr(repeated_passages, "FREQUENT", frequent)
    monkeypatch.setattr(repeated_passages, "CHUNK", chunk)
    seen, want = set(), {}
    for i, text, *_ in rows:
        raw = (text or "").encode()
        covered = bytearray(len(raw))
        for at in range(len(raw) - 99):
            if raw[at:at + 100] in seen:
                covered[at:at + 100] = b"\1" * 100
            seen.add(raw[at:at + 100])
        want[i] = (len(raw), sum(covered), bytes(b for b, c in zip(raw, covered) if not c))
    got = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), bytes(r.kept_bytes))
           for r in remove_repeats(documents).collect()}
    assert got == want and sum(w[1] for w in want.values()) > 1000
    assert remove_repeats(empty).count() == 0


def test_suffix_ranks_follow_the_first_bytes():
    data = np.frombuffer("été abab abcabab\xff\0 ".encode() * 3, dtype=np.uint8)
    for length in (1, 3, 4, 7, 20):
        windows = [bytes(data[i:i + length]) for i in range(len(data) - length + 1)]
        order = {w: k for k, w in enumerate(sorted(set(windows)))}
        ranks = np.unique(repeated_passages.suffix_ranks(data, length), return_inverse=True)[1]
        assert ranks.tolist() == [order[w] for w in windows]


@pytest.mark.parametrize("block", [1_000, 2])
def test_similar_documents_equal_brute_force(documents, rows, empty, monkeypatch, block):
    monkeypatch.setattr(similarity_join, "BLOCK", block)
    monkeypatch.setattr(similarity_join, "LEADERS", 1 if block == 2 else 16)
    sets = {}
    for i, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k:k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(documents, 3, 80).collect()}
    assert got == {i: (len(s), label[i]) for i, s in sets.items()} and len(set(label.values())) < len(label) - 5
    assert similar_documents(empty).count() == 0


def test_forward_score_sums_all_segmentations():
    model = LanguageModel(["x"], {"a": (0.2,), "b": (0.3,), "ab": (0.1,), "ba": (0.05,)}, (0.01,), frozenset("ab"))
    # a|b|a, ab|a and a|ba
    assert np.exp(model.word_log_likelihoods("aba")[0]) == pytest.approx(0.2 * 0.3 * 0.2 + 0.1 * 0.2 + 0.2 * 0.05)


def test_long_words_of_rare_letters_keep_their_score():
    model = LanguageModel(["x", "y"], {"ab": (1e-9, 1e-10)}, (1e-6, 1e-5), frozenset("a"))
    x, y = model.word_log_likelihoods("c" * 64)
    assert x == pytest.approx(64 * np.log(1e-6)) and y == pytest.approx(64 * np.log(1e-5))
    assert model.word_log_likelihoods("ab" * 32)[0] == pytest.approx(32 * np.log(1e-9 + 1e-12))


def test_languages_of_unseen_sentences(spark, empty):
    pieces = read_pieces(tokenizer_file(VOCABULARY))
    model = train_language_model([("en", "the house and the garden with the old tree are there " * 3),
                                  ("de", "das Haus und der Garten mit dem alten Baum sind dort " * 3)], pieces)
    texts = spark.createDataFrame([(1, "the tree and the house"), (2, "der Baum und das Haus"), (3, None), (4, "12 + 3")],
                                  "doc_id long, text string")
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(texts, model).collect()}
    assert [got[i][0] for i in (1, 2, 3, 4)] == ["en", "de", "und", "und"] and got[1][1] > 0.5 and got[3][1] == 0
    assert identify_languages(empty, model).count() == 0


def test_quality_scores_rank_held_out_texts(spark, empty):
    draw = random.Random(1)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(400)]
    rows = [(i, " ".join(draw.choices(words, k=80)) + ". " if i % 3 else "### %%% ".join(draw.choices(words, k=60)))
            for i in range(150)]
    documents = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100)], "doc_id long, quality int")
    got = {r.doc_id: r for r in score_quality(documents, learn_quality(documents, labels)).collect()}
    assert all(got[i].predicted == int(i % 3 > 0) for i in range(100, 150))
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in got.values())


def test_every_labelled_text_is_in_a_preference_pair(spark):
    for n_good, n_poor in ((23_000, 7), (7, 23_000), (50, 49), (1, 1)):
        # The terms of a good text are its number, those of a poor one its number as a fraction.
        good = spark.range(n_good).select("id", F.array(F.col("id").cast("double")).alias("features"))
        poor = spark.range(n_poor).select("id", F.array((F.col("id") + 1) / 65_536).alias("features"))
        pairs = preference_pairs(*[x.withColumn("terms", F.col("features")) for x in (good, poor)], n_good, n_poor)
        got = pairs.select(F.ceil(F.col("difference")[0]).alias("good"), F.col("difference")[0].alias("x")) \
            .select("good", (F.col("good") - F.col("x")).alias("poor"))
        assert got.select("good").distinct().count() == n_good and got.select("poor").distinct().count() == n_poor


def test_reworded_benchmark_items(spark, documents, empty):
    item = "A train leaves Paris at 3 hours with 40 people and later Maria counts 40 tickets in the front car"
    benchmark = spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string")
    texts = spark.createDataFrame([
        (1, "So. " + item.replace("Paris", "Rome").replace("40", "70") + ". Bye"), (2, item.replace("40", "70", 1)),
        (3, None), (4, ""), (5, item), (5, item), (6, "nothing of that kind with 40 people")], "doc_id long, text string")
    got = {(r.doc_id, r.item_id, r.reworded) for r in contaminated_documents(texts, benchmark).collect()}
    assert got == {(1, 1, True), (5, 1, False)}
    assert contaminated_documents(documents, benchmark).count() == contaminated_documents(empty, benchmark).count() == 0


def test_benchmark_items_in_other_case_and_layout(spark):
    # A word problem made up for the test.
    item = ("On the way home Maria gives Peter 12 apples, and then Peter gives Clara 5 of them while Maria buys Clara "
            "7 pears at the market. How many pieces of fruit do Clara and Peter have after Maria has gone home")
    copies = [item, item.lower(), item.upper(), item.title(), item.replace(" ", "\n"), item.replace(" ", " \t "),
              item.lower().replace("12", "31"), item.replace("Maria", "Anna")]
    texts = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    found = contaminated_documents(texts, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r.doc_id: (r.coverage, r.reworded) for r in found} == {i: (1.0, i > 5) for i in range(len(copies))}


def test_each_copy_of_a_benchmark_item_is_checked(spark):
    # A word problem made up for the test.
    item = ("A shop sells 12 pens and 30 books in the morning, then 12 more pens at noon and 30 books in the evening. "
            "Each of the 12 pens costs 4 dollars and each of the 30 books costs 9 dollars, so how much money is in the till "
            "when the owner counts it at night and takes 4 dollars out for the bus ride home")
    words, altered = item.split(), item.replace("12", "15", 1)
    copies = [" ".join(words[:20] + ["really"] + words[20:]), " ".join(words[:33] + words[34:]), f"{altered}. {item}",
              " ".join(words[:len(words) * 6 // 10]) + " " + item, " ".join(words[:30] + ["aside"] * 60 + words[30:]), altered]
    texts = spark.createDataFrame(list(enumerate(copies)), "doc_id long, text string")
    found = contaminated_documents(texts, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.reworded) for r in found} == {(i, False) for i in range(5)}


def test_short_benchmark_items(spark):
    items = spark.createDataFrame([(1, "Maria has 5 apples and 3 pears"), (2, "What is love?"), (3, "?")], "item_id long, text string")
    texts = spark.createDataFrame([(1, "the question was Maria has 5 apples and 3 pears"), (2, "So what\nis LOVE"),
                                   (3, "what is this love"), (4, "what is lovely"), (5, "?")], "doc_id long, text string")
    found = contaminated_documents(texts, items).collect()
    assert {(r.doc_id, r.item_id, r.coverage, r.reworded) for r in found} == {(1, 1, 1.0, False), (2, 2, 1.0, False)}


def test_rows_that_repeat_an_id_are_judged_each(spark, tmp_path):
    draw = random.Random(5)
    a, b, c, leak = (" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(40)) for _ in range(4))
    rows = [(1, a), (2, b), (2, b), (3, a), (3, c), (4, leak), (4, c[::-1]), (None, b[::-1])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for stage in (corpus_pipeline.keep_one_of_similar, corpus_pipeline.cut_repeated_passages,
                  corpus_pipeline.drop_benchmark_leaks):
        docs = stage(spark, docs, str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in docs.collect()) == Counter(
        [(1, a), (2, b), (3, c), (4, c[::-1]), (None, b[::-1])])


def test_documents_without_any_language_label_are_an_error(spark):
    docs = spark.createDataFrame([(1, "some text", None, "s", 9)],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    with pytest.raises(ValueError, match="column lang"):
        corpus_pipeline.keep_known_languages(spark, docs, "")
    assert corpus_pipeline.keep_known_languages(spark, docs.limit(0), "").count() == 0


def test_line_rules(spark, empty):
    own = [" ".join(f"w{chr(97 + i)}{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60)) for i in range(20)]
    shared = " ".join(f"common{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(70))
    rows = [(i, f"{text}\n{shared}", "h") for i, text in enumerate(own)] + [
        (50, f"{shared}\n" + " ".join(f"other{chr(97 + k)}" for k in range(10)), "h"), (51, None, "h"), (52, "a b c " * 30, None)]
    got = {r.doc_id: r for r in apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
           .collect()}
    assert all(got[i].kept and got[i].removed_chars == len(shared) for i in range(20))
    assert not got[50].base_failed and not got[50].kept
    assert got[51].base_failed and got[51].n_words == 0
    assert got[52].n_repeat_words == 90 and got[52].base_failed
    assert apply_line_rules(empty).count() == 0


def test_url_rules_and_model(spark):
    rules = (UrlRule("com", "/", "allow"), UrlRule("example.com", "/en/", "block"), UrlRule("net", "/fr/", "block"))
    labelled = spark.createDataFrame([(f"http://casino-{k}.org/win", True) for k in range(9)]
                                     + [(f"http://library-{k}.org/books", False) for k in range(9)], "url string, blocked boolean")
    urls = ["HTTP://A.Example.COM/en/x?q#f", "http://example.com", "http://net/fr/", "http://xnet/fr/", "no address", None,
            "http://big-casino.org/win/1", "http://old-library.org/books"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.page_id: r for r in filter_urls(pages, rules, labelled).collect()}
    assert (got[0].host, got[0].path, got[0].rule, got[0].verdict) == ("a.example.com", "/en/x", "example.com/en/", "block")
    assert [got[i].rule for i in range(1, 6)] == [None, "net/fr/", None, None, None]
    assert (got[4].host, got[5].path) == ("", "") and (got[6].verdict, got[7].verdict) == ("block", "allow")
    assert [i for i in got if got[i].blocked_chance is None] == [0, 2]


def test_url_model_judges_addresses_it_has_not_seen():
    split = [(url.split("://")[1].partition("/"), blocked) for url, blocked in LABELLED_URLS]
    rows = [(host, slash + path.partition("?")[0], blocked) for (host, slash, path), blocked in split]
    right = 0
    for fold in range(5):
        model = train_url_model([r for i, r in enumerate(rows) if i % 5 != fold])
        right += sum((model.blocked_chance(h, p) >= 0.5) == blocked for h, p, blocked in rows[fold::5])
    assert right >= 0.8 * len(rows)


def test_packed_pieces_rebuild_every_document(documents, rows, empty):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    pieces = sorted(pack_documents(documents, path, length=64).collect(), key=lambda r: (r.doc_id, r.start))
    tokenizer = Tokenizer.from_file(path)
    for i, text, *_ in rows:
        want = np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [2], dtype="<u4").tobytes()
        own = [p for p in pieces if p.doc_id == i]
        assert b"".join(bytes(p.ids) for p in own) == want and {p.doc_tokens for p in own} == {len(want) // 4}
        assert zlib.crc32(bytes(own[0].ids)) == zlib.crc32(want[:4 * own[0].length])
    filled = Counter()
    for p in sorted(pieces, key=lambda r: (r.sequence_id, r.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert all(filled[k] == 64 for k in range(len(filled) - 1))
    assert pack_documents(empty, path).count() == 0


def test_archives_round_trip(spark, tmp_path):
    page = "<p>été</p>" * 30
    rows = [(1, "http://a/1", page), (2, "http://a/2\r\nX: y", page), (3, None, "short"), (4, "http://a/4", "short"), (5, "u", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r for r in archived_pages(pages).collect()}
    for i, _, html in rows:
        raw = (html or "").encode()
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(raw), hashlib.sha256(raw).hexdigest())
    assert [(got[i].record_type, got[i].refers_to) for i in range(1, 6)] == [
        ("response", None), ("revisit", 1), ("response", None), ("response", None), ("response", None)]
    archive_pages(pages, str(tmp_path / "archives"))
    one = read_archives(spark, str(tmp_path / "archives"), payload=True).where("record_id = 'urn:page:1'").collect()
    assert [bytes(r.payload).decode() for r in one] == [page]
    assert archived_pages(pages.limit(0)).count() == 0


def test_damaged_payloads_show_in_their_digest(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a/1", "sound"), (2, "http://a/2", "broken")], "page_id long, url string, html string")
    archive_pages(pages.coalesce(1), str(tmp_path / "archives"))
    for file in (tmp_path / "archives").glob("*.warc"):  # deliberately corrupted for the test
        file.write_bytes(file.read_bytes().replace(b"broken", b"brokem"))
    got = {r.id: r.payload_digest for r in archived_payloads(spark, str(tmp_path / "archives")).collect()}
    assert got == {"1": hashlib.sha256(b"sound").hexdigest(), "2": hashlib.sha256(b"brokem").hexdigest()}


def test_ids_of_large_vocabularies(spark, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    words = {f"w{i}": i for i in range(70_000)}
    tokenizer = Tokenizer(models.WordLevel(words, unk_token="w0"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "words.json"))
    rows = spark.createDataFrame([(1, "w5 w69999", "s"), (2, None, "s")], "doc_id long, text string, source string")
    got = {r.doc_id: np.frombuffer(r.ids, dtype="<u4").tolist() for r in pack_documents(rows, str(tmp_path / "words.json")).collect()}
    assert got == {1: [5, 69999, 2], 2: [2]}


def test_special_marks_are_encoded_as_the_tokenizer_does(spark):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = ["a <|endoftext|> b", "no mark", "x<|startoftext|>y<|endoftext|>", "<|ENDOFTEXT|> is none", None, "last"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'s' AS source")
    got = {r.doc_id: np.frombuffer(r.ids, dtype="<u4").tolist() for r in pack_documents(rows.coalesce(1), path).collect()}
    assert got == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 2] for i, t in enumerate(texts)}


def test_items_made_of_numbers_are_found_by_their_own_numbers(spark):
    sum_item = "12 + 7 + 30 + 45 + 9 + 3 + 8 + 11 + 2 + 5 = ?"
    documents = spark.createDataFrame(
        [(1, "The table lists 2001 2002 2003 2004 2005 2006 2007 2008 2009 2010 2011 and so on"), (2, f"Work out {sum_item} now")],
        "doc_id long, text string")
    items = spark.createDataFrame([("sum", sum_item)], "item_id string, text string")
    assert [r.doc_id for r in contaminated_documents(documents, items).collect()] == [2]
