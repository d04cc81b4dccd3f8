"""Clean, label, curate and profile jobs built on the pipeline stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revsieve.functions.tokens import word_count
from revsieve.operators.curate import upsert_curated
from revsieve.operators.preview import preview_rows
from revsieve.plans import pipelines
from revsieve.schema import PAYLOAD_COLUMNS
from revsieve.sources import landing
from revsieve.sources.selection import rows_of_file, rows_of_files
from revsieve.sources.tables import landing_files, review_exports
from revsieve.sources.workspace import shared_root

LABELLED_BY_FILE_COLUMNS = ["export_file", *pipelines.LABELLED_COLUMNS]


def latest_file_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows of the newest eligible file, ingested or not."""
    path = landing.latest_export_file(landing_files(spark, tables_dir)).first()["file_path"]
    return rows_of_file(review_exports(spark, tables_dir), path)


def clean_reviews_basic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Script clean stage on the latest export file."""
    rows = latest_file_rows(spark, tables_dir).select(*[c for c in pipelines.BASIC_COLUMNS if c != "suspicious_review"])
    return pipelines.clean_basic(rows).select(*pipelines.BASIC_COLUMNS)


def clean_stage_preview(spark: SparkSession, tables_dir: str, n: int = 5, show: bool = True) -> DataFrame:
    """Clean-stage entry point: report the schema and show a few cleaned rows; writes nothing."""
    cleaned = clean_reviews_basic(spark, tables_dir)
    sample = preview_rows(cleaned, n, key=["export_file", "row_in_file"])
    if show:
        cleaned.printSchema()
        sample.show(n, truncate=80)
    return sample


def clean_reviews_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full clean stage on the latest export file, with every column that survives it."""
    return pipelines.clean_full(latest_file_rows(spark, tables_dir).select(*PAYLOAD_COLUMNS))


def valid_export_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eligible export files whose header carries every required column."""
    listing = landing_files(spark, tables_dir)
    checked = landing.validate_landing_files(listing).where("picked")
    return landing.eligible_files(listing).join(checked.select("file_path"), "file_path", "left_semi")


def labelled_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full clean and label of every valid export file, each file alone.

    Keeps ``export_file`` and ``file_modified`` for downstream merging.
    """
    exports = review_exports(spark, tables_dir).select("export_file", "file_modified", *PAYLOAD_COLUMNS)
    rows = rows_of_files(exports, valid_export_files(spark, tables_dir))
    cleaned = pipelines.clean_full_per_file(rows, ["export_file", "file_modified"])
    return pipelines.label_full(cleaned)


def labelled_reviews_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship clean and label output for every valid export file at once."""
    return labelled_by_file(spark, tables_dir).select(*LABELLED_BY_FILE_COLUMNS)


def upsert_curated_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated table: one row per review id, the newest file's version winning."""
    return upsert_curated(labelled_by_file(spark, tables_dir))


def label_counts(labelled: DataFrame) -> DataFrame:
    return labelled.groupBy("export_file", "sentiment").agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("suspicious_review")).alias("suspicious")
    )


def label_counts_per_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled reviews per file and sentiment, with the suspicious ones counted."""
    return label_counts(labelled_by_file(spark, tables_dir))


def length_by_sentiment(labelled: DataFrame) -> DataFrame:
    n = word_count("review_content")
    return labelled.select("sentiment", n.alias("n")).groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.min("n").alias("min_words"),
        F.max("n").alias("max_words"),
        F.avg("n").alias("mean_words"),
    )


def text_length_by_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned review length by sentiment over every file's labelled output."""
    return length_by_sentiment(labelled_by_file(spark, tables_dir))


def sentiment_text_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a text classifier for sentiment on the curated reviews and score the held-out ones."""
    from revsieve.models.sentiment import train_and_score

    shared_root(spark)
    curated = upsert_curated_reviews(spark, tables_dir).checkpoint(eager=True)
    return train_and_score(curated)


def suspicious_rule_tuning(spark: SparkSession, tables_dir: str, most: int = 15) -> DataFrame:
    """What the classifier's accuracy says about the word limit of the suspicious-review rule.

    One row per limit from 1 to ``most``: the held-out reviews with at least so
    many words, and the share of them whose sentiment the classifier predicts.
    """
    from revsieve.models.sentiment import train_and_score

    shared_root(spark)
    curated = upsert_curated_reviews(spark, tables_dir).checkpoint(eager=True)
    words = curated.select("review_id", F.least(word_count("review_content"), F.lit(most)).alias("n"))
    scored = train_and_score(curated).join(words, "review_id").where("n > 0")
    right = F.avg((F.col("sentiment") == F.col("predicted")).cast("double"))
    limits = scored.withColumn("min_words", F.explode(F.sequence(F.lit(1), "n")))
    return limits.groupBy("min_words").agg(F.count("*").alias("reviews"), right.alias("accuracy"))
