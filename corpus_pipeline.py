"""Prepare a table of documents for training a language model, stage by stage.

Each stage takes what the one before has written. `documents` has columns doc_id, text,
lang, source and n_chars; the result is one row per packed piece of a document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamweave.llm.bitmaps import split_by_keys
from streamweave.llm.languages import UNKNOWN, identify_languages, learn_languages
from streamweave.llm.line_templates import drop_repeated_lines
from streamweave.llm.packing import pack_documents
from streamweave.llm.queries import WORD_COUNT, tokenizer_path
from streamweave.llm.similar_texts import similar_components
from streamweave.llm.source_mix import mix_sources
from streamweave.llm.storage import stored


def identify(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a known language; where `lang` is null, it is filled in."""
    named = identify_languages(docs, learn_languages(docs)).where(F.col("lang_pred") != UNKNOWN)
    return named.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that many share; one goes if all its lines stand elsewhere."""
    left = drop_repeated_lines(docs).where((F.col("n_dropped") == 0) | (F.trim("text") != ""))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document, that with the least id, of each group of similar ones.

    Rows with the same id and text are one document, of which one row stays. Different texts
    that share an id are documents of their own, and those without an id come last in a group.
    """
    mark = F.xxhash64("doc_id", "text")
    rows = docs.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", mark.alias("mark")).alias("row"), "text")
    copies = stored(similar_components(rows, "row").where("row.mark <> component_id.mark").select("row.mark").distinct(), "near-copies")
    repeated = docs.groupBy(mark.alias("mark")).count().where("count > 1").select("mark")
    touched, others = split_by_keys(docs, mark, copies.unionByName(repeated), "mark")
    kept = touched.join(copies.alias("copies"), mark == F.col("copies.mark"), "left_anti").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(others)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, which is up to twice.

    Rows that share an id, or have none, are taken equally often.
    """
    times = mix_sources(docs, WORD_COUNT).where("taken > 0").groupBy("doc_id").agg(
        F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("times")).where("times > 0")
    taken = times.select("doc_id", F.explode(F.sequence(F.lit(1), "times"))).alias("taken")
    return docs.alias("docs").join(taken, F.expr("docs.doc_id <=> taken.doc_id")).select("docs.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens in sequences of equal length."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("language", identify),
    ("repeated lines", drop_lines),
    ("near copies", drop_near_copies),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table `documents` in `data_dir`."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
