"""Jobs over a folder of input tables, each (spark, data_dir) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamweave.llm.collocations import mine_phrases
from streamweave.llm.languages import identify_languages, learn_languages
from streamweave.llm.line_templates import drop_repeated_lines
from streamweave.llm.main_text import main_text
from streamweave.llm.near_vectors import link_near_vectors
from streamweave.llm.packing import pack_documents
from streamweave.llm.ranked_search import rank_documents
from streamweave.llm.repeated_passages import remove_repeats
from streamweave.llm.reply_trees import conversation_messages, format_replies, read_turns, unescape_control
from streamweave.llm.source_mix import mix_sources
from streamweave.llm.url_filter import judge_urls
from streamweave.llm.vector_search import nearest_vectors

WORD_COUNT = r"regexp_count(text, '[^\\x20\\x09-\\x0D]+')"
# (verdict, host, path); a path of `/` covers the host.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    return nearest_vectors(_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix with weights 3, 1, 2 takes of every document."""
    return mix_sources(_table(spark, data_dir, "documents"), WORD_COUNT)


def judged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to crawl, by the rules and by what they say about similar URLs."""
    return judge_urls(_table(spark, data_dir, "pages"), URL_RULES)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of 400 bytes that occur twice."""
    return remove_repeats(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token sequences of 4,096, one row per piece."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_path())


def near_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a label in common and a cosine of at least 0.98."""
    return link_near_vectors(_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the rest is held out."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    model = learn_languages(docs.where("not held_out"))
    return identify_languages(docs.drop("lang"), model).select("doc_id", "held_out", "lang_pred", "score", "shares")


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that many of them share."""
    return drop_repeated_lines(_table(spark, data_dir, "documents").select("doc_id", "text"))


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, read them back, and return digests of what was read.

    `rows` has columns conv_id, turn, role and text.
    """
    formatted = format_replies(conversation_messages(rows))
    turns = F.transform(read_turns(F.col("formatted")), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    parts = F.transform("loss", lambda s: unescape_control(F.substring("formatted", s["start"] + 1, s["length"])))
    return formatted.select("tree", "formatted", turns.alias("turns"), F.array_join(parts, "").alias("learned")).select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = _table(spark, data_dir, "pages").select("page_id", "url", main_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best, to find where its text has leaked."""
    return rank_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of every language whose words belong together most."""
    return mine_phrases(_table(spark, data_dir, "documents"))
