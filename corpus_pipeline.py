"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, sf_dir), where ``docs`` is what the stage before
it kept, and returns a frame with the columns of ``documents``; the last one
returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.common import tokenizer_file
from touchcredit.llm.decontamination import contaminated_documents
from touchcredit.llm.language import UNDETERMINED, identify_languages, learn_languages
from touchcredit.llm.packing import pack_documents
from touchcredit.llm.repeated_passages import remove_repeats
from touchcredit.llm.similarity_join import similar_documents
from touchcredit.session import stored
from touchcredit.sources import table_path

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
PIECES, WORD_TOKENS = "piece_bpe_32k.model", "word_bpe_49k.json"
#: The least posterior of a document's language.
LEAST_SCORE = 0.5


def with_row_keys(docs: DataFrame) -> DataFrame:
    """The documents with a ``row_key`` of their own, in the order of their ids; the id itself if it is unique."""
    if docs.groupBy("doc_id").count().where((F.col("count") > 1) | F.col("doc_id").isNull()).isEmpty():
        return docs.withColumn("row_key", F.col("doc_id"))
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last())
    return stored(ordered.withColumn("row_key", F.monotonically_increasing_id()), "keyed-documents")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or letters, and those whose language stays open.

    Languages are learned from the documents' own labels; without any, no
    document could be judged, which is an error.
    """
    model = learn_languages(docs, tokenizer_file(PIECES))
    if not model.languages and not docs.where(F.col("text").rlike(r"\p{L}")).isEmpty():
        raise ValueError("no document with text has a language in column lang, so languages cannot be learned")
    judged = identify_languages(docs, model, keep=COLUMNS[1:])
    return judged.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_SCORE)).select(*COLUMNS)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of similar ones."""
    docs = with_row_keys(docs)
    groups = similar_documents(docs, id_column="row_key")
    copies = groups.where(F.col("component_id") != F.col("row_key")).select("row_key")
    return docs.join(copies, "row_key", "left_anti").select(*COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out passages that an earlier document has; drop documents that consist of nothing else.

    A cut inside a character removes the whole character.
    """
    left = remove_repeats(with_row_keys(docs), id_column="row_key", keep=COLUMNS)
    text = F.when(F.size("spans") == 0, F.col("text")) \
        .otherwise(F.replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), F.lit("\ufffd"), F.lit("")))
    return left.withColumn("text", text).where((F.size("spans") == 0) | F.col("text").rlike(r"\S")) \
        .withColumn("n_chars", F.length("text").cast("long")).select(*COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    docs = with_row_keys(docs)
    leaks = contaminated_documents(docs, spark.read.parquet(table_path(sf_dir, "benchmark")), id_column="row_key")
    return docs.join(leaks.select("row_key").distinct(), "row_key", "left_anti").select(*COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into token sequences, mixed by source."""
    return pack_documents(docs, tokenizer_file(WORD_TOKENS))


STAGES = [
    ("language", keep_known_languages),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each stage's result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
