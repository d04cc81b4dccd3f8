"""Jobs around the stored table of curated reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from revsieve.operators.curate import review_history
from revsieve.operators.curated_reports import reviews_by_category, words_by_sentiment
from revsieve.plans import pipeline_queries as PQ
from revsieve.sources.curated_table import CuratedTable
from revsieve.sources.tables import review_exports
from revsieve.sources.workspace import new_run_folder


def merged_table(spark: SparkSession, tables_dir: str) -> CuratedTable:
    """A new curated table with the labelled reviews of every valid export file."""
    table = CuratedTable(spark, new_run_folder(spark, "curated"))
    files = [r["file_path"] for r in PQ.valid_export_files(spark, tables_dir).select("file_path").collect()]
    table.merge(PQ.labelled_by_file(spark, tables_dir), files)
    return table


def upsert_curated_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every valid file into a stored curated table and return its rows, one per review id."""
    return merged_table(spark, tables_dir).reviews()


def curated_review_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store when each curated review had which values, for training data as of any date."""
    history = review_history(merged_table(spark, tables_dir).versions())
    path = new_run_folder(spark, "curated-history")
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def retract_export_file(spark: SparkSession, tables_dir: str, export_file: str | None = None) -> DataFrame:
    """Merge all files, take one back out (the newest that the table names, unless given) and return the table."""
    table = merged_table(spark, tables_dir)
    if export_file is None:
        newest = table.newest_file()
        if newest is None:
            return table.reviews()
        export_file = newest
    table.retract(export_file)
    return table.reviews()


def category_review_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated reviews by sentiment at every level of the category tree, for a dashboard."""
    return reviews_by_category(PQ.upsert_curated_reviews(spark, tables_dir), review_exports(spark, tables_dir))


def sentiment_word_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which words go with which sentiment in the curated reviews."""
    curated = new_run_folder(spark, "curated-reviews")
    PQ.upsert_curated_reviews(spark, tables_dir).write.parquet(curated)
    return words_by_sentiment(spark.read.parquet(curated))
