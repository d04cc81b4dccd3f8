"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, folder of tables) and returns the documents it
keeps with all their columns; the last one returns where each document's tokens
are placed. ``run`` writes every stage as Parquet and reads it again for the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsieve.llm.decontamination import without_leaks
from revsieve.llm.jaccard_join import similar_documents
from revsieve.llm.language_id import identify_language
from revsieve.llm.packing import pack_documents
from revsieve.llm.quality_rules import judge_documents
from revsieve.llm.queries import vocabulary_path
from revsieve.llm.storage import stored
from revsieve.llm.subword import bucket


def _kept(docs: DataFrame, judge: Callable[..., DataFrame], condition: str) -> DataFrame:
    """Rows that fulfil a condition on the columns a judge adds, whatever the names of their own columns."""
    plain = [f"document_column_{i}" for i in range(len(docs.columns))]
    name = dict(zip(docs.columns, plain))
    judged = judge(docs.toDF(*plain), keep=plain, text=name["text"])
    return judged.filter(condition).select(*plain).toDF(*docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents whose language can't be told."""
    examples = docs.filter(bucket("doc_id", 5) != 0).select("doc_id", "text", "lang")

    def judge(rows: DataFrame, keep: list[str], text: str) -> DataFrame:
        learned = examples.select("doc_id", examples["text"].alias(text), "lang")
        return identify_language(rows, learned, keep=keep, text=text)

    return _kept(docs, judge, "not rejected")


def good_by_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that the quality rules reject."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").select("doc_id", "quality")
    key = f"document_column_{docs.columns.index('doc_id')}"

    def judge(rows: DataFrame, keep: list[str], text: str) -> DataFrame:
        return judge_documents(rows, labels.withColumnRenamed("doc_id", key), keep=keep, text=text, key=key)

    return _kept(docs, judge, "kept")


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keeps one row of each group of near copies, whatever the rows' doc_id."""
    row = "_".join(["row", *docs.columns])
    numbered = stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    copies = similar_documents(numbered, key=row).filter(F.col("component_id") != F.col(row)).select(row)
    return numbered.join(copies, row, "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drops documents that hold a test item of the benchmarks."""
    return without_leaks(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Places every document in training sequences."""
    return pack_documents(docs, vocabulary_path("word_bpe_49k.json"))


STAGES = [
    ("language identification", known_language),
    ("quality rules", good_by_rules),
    ("near copies", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; the last stage's rows."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
