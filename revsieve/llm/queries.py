"""Each operator applied to its whole table in a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsieve.llm.collocations import mine_collocations
from revsieve.llm.decontamination import contained_items
from revsieve.llm.jaccard_join import similar_documents
from revsieve.llm.language_id import identify_language
from revsieve.llm.language_model import score_texts
from revsieve.llm.packing import pack_documents
from revsieve.llm.quality_classifier import score_quality
from revsieve.llm.quality_rules import judge_documents
from revsieve.llm.slack_packing import fill_windows
from revsieve.llm.storage import stored
from revsieve.llm.subword import bucket
from revsieve.llm.token_alignment import align_tokens, link_agreement
from revsieve.llm.warc import archived_pages, write_archives
from revsieve.sources.workspace import new_run_folder


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """A file of the tokenizer folder, which TOKENIZER_DIR names unless it is given."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return contained_items(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def rule_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and verdict of the quality rules for each document."""
    return judge_documents(_table(spark, tables, "documents"), _table(spark, tables, "labels"))


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Learned quality score of each document; a quarter of the labels is held out."""
    learned = _table(spark, tables, "labels").filter(bucket("doc_id", 4) != 2)
    scores = score_quality(_table(spark, tables, "documents"), learned)
    return scores.select("doc_id", (bucket("doc_id", 4) == 2).alias("held_out"), "score", "predicted")


def text_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """Baseline and model likelihood of each document; a fifth of them is held out."""
    documents = _table(spark, tables, "documents")
    scores = score_texts(documents, bucket("doc_id", 5) != 1, vocabulary_path("word_bpe_49k.json"))
    return scores.select("doc_id", (bucket("doc_id", 5) == 1).alias("held_out"), *scores.columns[1:])


def archive_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Store all pages in web archives and list what the archives hold."""
    folder = new_run_folder(spark, "archives")
    write_archives(_table(spark, tables, "pages"), folder)
    return archived_pages(spark, folder)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Place of each document's pieces in training sequences of 4096 tokens."""
    return pack_documents(_table(spark, tables, "documents"), vocabulary_path("word_bpe_49k.json"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Group of near copies that each document belongs to."""
    return similar_documents(_table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predicted language of each document; a fifth of them is held out."""
    documents, held_out = _table(spark, tables, "documents"), bucket("doc_id", 5) == 0
    found = identify_language(documents, documents.filter(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), F.col("lang_pred"), "score", "rejected")


def filled_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Place of each document's pieces in full training sequences of 1024 tokens, with a checksum of their ids."""
    pieces = fill_windows(_table(spark, tables, "documents"), vocabulary_path("byte_bpe_50k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def aligned_vocabularies(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two vocabularies line up in each document, and how usual its links are among all documents."""
    paths = vocabulary_path("byte_bpe_50k.json"), vocabulary_path("piece_bpe_32k.model")
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokens(_table(spark, tables, "documents"), *paths).withColumn("groups_sha256", groups).drop("groups")
    numbers = ["doc_id", "n_a", "n_b", "n_groups", "n_links"]
    found = link_agreement(stored(aligned, "aligned-tokens"), [*numbers, "groups_sha256"])
    return found.select(*numbers, "n_best", "count_sum", "groups_sha256")


def frequent_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 strongest collocations of each language."""
    return mine_collocations(_table(spark, tables, "documents"))
