"""Benchmark decontamination that also finds re-parameterised questions.

Texts are reduced to templates: numbers, names and units become typed
placeholders.  Windows of template words are hashed and joined with those of
the benchmark; each copy of an item that a document holds is then checked slot
by slot: each value of the item must stand for one value throughout the copy,
and the other way round.  Everything runs in DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.session import stored


#: Units that may follow a number, in the singular, the plural and as symbols.
UNITS = ("km", "m", "cm", "mm", "miles", "mile", "feet", "foot", "inches", "inch", "kg", "g", "mg", "tons", "pounds",
         "pound", "ounces", "litres", "litre", "liters", "liter", "ml", "hours", "hour", "minutes", "minute", "seconds",
         "second", "days", "day", "weeks", "week", "months", "month", "years", "year", "dollars", "dollar", "euros",
         "euro", "cents", "cent", "percent", "degrees", "degree", "mph", "kmh")
#: Placeholders; no other template word has a capital letter.
NUMBER, NAME, UNIT = "N", "P", "U"
WINDOW = 5
#: Items of fewer words are also found by all their words in a row: one changed window would cost them too much.
SHORT_ITEM = 10
#: The most benchmark windows that are sent to every task; more are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000


def plain_words(text: Column) -> Column:
    """Runs of letters and digits of a text, one space between them."""
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[^\p{L}\p{N}]+", " "))


def with_value(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once per row, even where ``use`` reads it in a lambda."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def templates(text: Column) -> Column:
    """The words of ``plain_words`` in lower case with placeholders for slots, then the same with names as words.

    A name is a capitalised word after a lower-case one.  Texts in other case
    than the benchmark agree with it in the second form, which is left out if
    there are no names.
    """
    marked = F.regexp_replace(text, r"(?<=[\p{Ll},;])[\s\p{Z}]+(\p{Lu}\p{Ll}+)(?![\p{L}\p{N}])", " 0name0$1")
    named = F.regexp_replace(F.lower(plain_words(marked)), r"(?<![^ ])0name0(?=\p{L})", NAME)
    numbered = F.regexp_replace(named, r"(?<![^ ])[^ ]*\p{N}[^ ]*", NUMBER)
    slotted = F.regexp_replace(numbered, rf"(?<={NUMBER} ){NAME}?(?:{'|'.join(UNITS)})(?![^ ])", UNIT)
    return with_value(slotted, lambda words: F.array_distinct(F.array(
        F.regexp_replace(words, f"{NAME}[^ ]+", NAME), F.replace(words, F.lit(NAME), F.lit("")))))


def each_window(text: Column, use: Callable[[Column], Column], size: int = WINDOW) -> Column:
    """``use`` of all windows of ``size`` words; null for a shorter text."""
    return with_value(F.split(text, " "), lambda words: F.when(F.size(words) >= size, F.transform(
        F.sequence(F.lit(1), F.size(words) - (size - 1)), lambda i: use(F.slice(words, i, size)))))


def window_hashes(template: Column, size: int = WINDOW) -> Column:
    """Hashes of all windows of ``size`` words; null for a shorter text."""
    return each_window(template, F.xxhash64, size)


def benchmark_windows(items: DataFrame) -> DataFrame:
    """(item_id, item_at, item_window, window): a window of an item may be found by either form of its words."""
    both = items.select("item_id", window_hashes(F.get("templates", F.lit(0))).alias("slotted"),
                        window_hashes(F.element_at("templates", -1)).alias("worded"))
    return both.select("item_id", F.posexplode(F.arrays_zip("slotted", "worded")).alias("item_at", "hashes")) \
        .select("item_id", "item_at", F.col("hashes.slotted").alias("item_window"),
                F.explode(F.array_distinct(F.array("hashes.slotted", "hashes.worded"))).alias("window"))


def short_items(documents: DataFrame, items: DataFrame) -> DataFrame | None:
    """Short items whose words a document holds as they are: (id, item_id, matched, coverage, reworded).

    None if the benchmark has no short items.
    """
    words = F.lower(plain_words(F.col("item_text")))
    short = items.select("item_id", words.alias("words"), F.size(F.split(words, " ")).alias("n_words")) \
        .where((F.col("words") != "") & (F.col("n_words") < SHORT_ITEM))
    sizes = [row["n_words"] for row in short.select("n_words").distinct().collect()]
    whole = short.select("item_id", F.xxhash64(F.split("words", " ")).alias("window"))
    if not sizes:
        return None
    small = whole.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS
    hashes = with_value(F.lower(plain_words(F.col("text"))), lambda text: F.array_distinct(F.flatten(F.array(
        *(F.coalesce(window_hashes(text, size), F.array().cast("array<bigint>")) for size in sizes)))))
    return documents.select("id", F.explode(hashes).alias("window")) \
        .join(F.broadcast(whole) if small else whole, "window") \
        .select("id", "item_id", F.lit(1).cast("long").alias("matched"), F.lit(1.0).alias("coverage"),
                F.lit(False).alias("reworded"))


def consistent_copies(texts: DataFrame, windows: DataFrame, items: DataFrame, coverage: float) -> DataFrame:
    """Copies whose slots stand for one value each: (id, item_id, matched, coverage, reworded).

    ``texts`` has (id, row, text), ``items`` (item_id, windows, n_words, slots).
    A match's shift is where its copy would start.  Matches are gathered around
    every shift, as far as half an item away, and once for the whole text, for
    copies with long insertions.  Of several matches the nearest one counts, and
    each slot is read from a window that holds it, so inserted and dropped words
    do no harm.
    """
    words = each_window(F.lower(plain_words(F.col("text"))), lambda window: window)
    reach = F.ceil(F.col("n_words") / 2)
    hits = texts.select("id", "row", words.alias("words"), F.explode(templates(F.col("text"))).alias("template")) \
        .select("id", "row", F.posexplode(F.arrays_zip(window_hashes(F.col("template")).alias("window"), "words"))
                .alias("at", "found")) \
        .select("id", "row", "at", F.col("found.window").alias("window"), F.col("found.words").alias("words")) \
        .join(windows, "window").join(items.select("item_id", "n_words"), "item_id") \
        .withColumn("shift", F.col("at") - F.col("item_at")).withColumn("place", F.floor(F.col("shift") / reach))
    near = F.explode(F.array(F.col("place") - 1, F.col("place"), F.col("place") + 1, F.lit(None)))
    gathered = hits.withColumn("place", near).groupBy("id", "row", "item_id", "place").agg(
        F.mode("shift", True).alias("main"), F.collect_set(F.struct("item_at", "shift", "item_window", "words")).alias("hits"))
    starts = F.when(F.col("place").isNull(), F.array("main")).otherwise(F.array_distinct(F.filter(
        F.transform("hits", lambda hit: hit["shift"]), lambda shift: F.floor(shift / reach) == F.col("place"))))
    copies = gathered.join(items, "item_id").withColumn("start", F.explode(starts)).withColumn("hits", F.filter(
        "hits", lambda hit: F.col("place").isNull() | (F.abs(hit["shift"] - F.col("start")) <= reach))) \
        .withColumn("matched", F.size(F.array_distinct(F.transform("hits", lambda hit: hit["item_window"]))).cast("long")) \
        .withColumn("coverage", F.col("matched") / F.col("windows")).where(F.col("coverage") >= coverage)

    def value(slot: Column) -> Column:
        holding = F.filter("hits", lambda hit: slot["at"].between(hit["item_at"], hit["item_at"] + (WINDOW - 1)))
        nearest = F.array_min(F.transform(holding, lambda hit: F.struct(
            F.abs(hit["shift"] - F.col("start")), F.get(hit["words"], slot["at"] - hit["item_at"]).alias("value"))))
        return nearest["value"]

    read = F.transform("slots", lambda slot: F.struct(slot["item"].alias("item"), value(slot).alias("found")))
    pairs = F.size(F.array_distinct("read"))
    return copies.withColumn("read", read).withColumn("read", F.filter("read", lambda s: s["found"].isNotNull())) \
        .where((pairs == F.size(F.array_distinct("read.item"))) & (pairs == F.size(F.array_distinct("read.found")))) \
        .select("id", "item_id", "matched", "coverage", F.exists("read", lambda s: s["item"] != s["found"]).alias("reworded"))


def _one_each(found: DataFrame, id_column: str) -> DataFrame:
    """One row per document and item."""
    return found.groupBy(F.col("id").alias(id_column), "item_id").agg(
        F.max("matched").alias("matched"), F.max("coverage").alias("coverage"), F.min("reworded").alias("reworded"))


def contaminated_documents(documents: DataFrame, benchmark: DataFrame, coverage: float = 0.8,
                           id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id",
                           item_text_column: str = "text") -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other slot values.

    Returns one row per document and item: (id, item_id, matched, coverage,
    reworded); it is reworded if no copy has the item's own values.
    ``coverage`` is the least share of the item's windows that the document must
    hold.  An item with fewer than ``WINDOW`` words besides its slots is found only
    with its own values.  Items of fewer than ``SHORT_ITEM`` words are also found by their plain
    words in a row.  Null and empty texts match nothing; repeated rows of a
    document are reported once.
    """
    items = benchmark.select(benchmark[item_column].alias("item_id"), benchmark[item_text_column].alias("item_text")) \
        .withColumn("templates", templates(F.col("item_text")))
    windows = stored(benchmark_windows(items), "benchmark-windows")
    small = windows.limit(BROADCAST_WINDOWS + 1).count() <= BROADCAST_WINDOWS
    sizes = windows.groupBy("item_id").agg(F.count_distinct("item_window").alias("windows"))
    texts = documents.where(documents[text_column].isNotNull()) \
        .select(documents[id_column].alias("id"), documents[text_column].alias("text"))
    short = short_items(texts, items)
    found = texts.select("id", F.explode(templates(F.col("text"))).alias("template")) \
        .select("id", F.posexplode(window_hashes(F.col("template"))).alias("at", "window")) \
        .join(F.broadcast(windows) if small else windows, "window")
    covered = found.select("id", "item_id", "item_window").distinct().groupBy("id", "item_id") \
        .agg(F.count(F.lit(1)).alias("matched")).join(sizes, "item_id") \
        .withColumn("coverage", F.col("matched") / F.col("windows")).where(F.col("coverage") >= coverage)
    covered = stored(covered.select("id", "item_id", "matched", "coverage"), "covered-items")

    kinds = F.split(F.get("templates", F.lit(0)), " ")
    values = F.split(F.lower(plain_words(F.col("item_text"))), " ")
    slots = F.filter(F.transform("kinds", lambda kind, i: F.struct(
        kind.alias("kind"), i.alias("at"), F.get("values", i).alias("item"))), lambda s: s["kind"].isin(NUMBER, NAME, UNIT))
    items = items.select("item_id", kinds.alias("kinds"), values.alias("values")) \
        .select("item_id", F.size("kinds").alias("n_words"), slots.alias("slots"))
    has_slots = F.size("slots") > 0
    plain = covered.join(items.where(~has_slots), "item_id", "left_semi").withColumn("reworded", F.lit(False))
    if short is not None:
        plain = plain.unionByName(short)
    to_check = covered.join(items.where(has_slots), "item_id", "left_semi").select("id").distinct()
    if not to_check.limit(1).count():
        return _one_each(plain, id_column)
    # Copies of items grow in number with the corpus, so they are not broadcast to its texts.
    texts = stored(texts.join(to_check.hint("merge"), "id", "left_semi")
                   .withColumn("row", F.monotonically_increasing_id()), "texts-to-check")
    checked = consistent_copies(texts, windows, items.where(has_slots).join(sizes, "item_id"), coverage)
    # Any numbers in a row fit an item that is little else, so only its own values tell it.
    telling = items.select("item_id", (F.col("n_words") - F.size("slots") >= WINDOW).alias("telling"))
    checked = checked.join(telling, "item_id").where(F.col("telling") | ~F.col("reworded")).drop("telling")
    return _one_each(plain.unionByName(checked), id_column)
