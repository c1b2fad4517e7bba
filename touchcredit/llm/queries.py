"""Each text operator applied to the whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchcredit.llm.common import tokenizer_file
from touchcredit.llm.decontamination import contaminated_documents
from touchcredit.llm.exact_copies import exact_copies
from touchcredit.llm.labelled_urls import LABELLED_URLS
from touchcredit.llm.language import identify_languages, learn_languages
from touchcredit.llm.line_rules import apply_line_rules
from touchcredit.llm.packing import pack_documents
from touchcredit.llm.quality_ranking import learn_quality, score_quality
from touchcredit.llm.repeated_passages import remove_repeats
from touchcredit.llm.similarity_join import similar_documents
from touchcredit.llm.token_counts import count_tokens
from touchcredit.llm.url_filter import UrlRule, filter_urls
from touchcredit.llm.warc import archived_pages
from touchcredit.sources import table_path

PIECES = "piece_bpe_32k.model"
WORD_TOKENS = "word_bpe_49k.json"

#: Hosts and paths whose pages are decided without the model.
URL_RULES = (
    UrlRule("com", "/", "allow"),
    UrlRule("example.com", "/en/", "block"),
    UrlRule("www.example.com", "/en/", "allow"),
    UrlRule("net", "/es/", "block"),
    UrlRule("net", "/fr/", "block"),
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def _fold(folds: int) -> Column:
    """The fold of a document: the CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and tokens of every document."""
    return count_tokens(_table(spark, data_dir, "documents"), tokenizer_file(PIECES))


def language_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from two of three folds."""
    documents = _table(spark, data_dir, "documents")
    model = learn_languages(documents.where(_fold(3) != 1), tokenizer_file(PIECES))
    return identify_languages(documents, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "lang_pred", "score")


def quality_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learned from three of four folds."""
    documents, labels = _table(spark, data_dir, "documents"), _table(spark, data_dir, "labels")
    model = learn_quality(documents, labels.where(_fold(4) != 2))
    return score_quality(documents, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", "predicted")


def rule_checked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text figures of every document and whether the quality rules keep it."""
    return apply_line_rules(_table(spark, data_dir, "documents"))


def filtered_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on every page address: that of the longest rule that fits, else that of the model."""
    labelled = spark.createDataFrame(LABELLED_URLS, "url string, blocked boolean")
    return filter_urls(_table(spark, data_dir, "pages"), URL_RULES, labelled).drop("blocked_chance")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of 4,096, mixed by source; one row per piece."""
    pieces = pack_documents(_table(spark, data_dir, "documents"), tokenizer_file(WORD_TOKENS))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, as it is or with other numbers, names and units."""
    return contaminated_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def archived_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to WARC archives and read back: size, digest and type of each record."""
    return archived_pages(_table(spark, data_dir, "pages"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document once strings of 100 bytes that occur earlier are removed."""
    rows = remove_repeats(_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return rows.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept_bytes", 256).alias("kept_sha256"))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their four-word shingles."""
    return similar_documents(_table(spark, data_dir, "documents"), words=4, percent=85)


def copies_of_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the last one of its exact copies, upper and lower case of A-Z being equal."""
    return exact_copies(_table(spark, data_dir, "documents"))


#: Reference SQL (DuckDB) of ``copies_of_documents``, over a view named documents.
EXACT_COPIES_SQL = """
WITH plain AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(text) AS text_sha256
FROM plain WINDOW same AS (PARTITION BY text)
"""
