"""Reports on curated reviews: sentiment by product category and by word."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsieve.functions.text import strip_non_ascii
from revsieve.functions.tokens import packed_names, words

SENTIMENTS = ["positive", "neutral", "negative"]


def _by_sentiment() -> list[Column]:
    return [F.count_if(F.col("sentiment") == s).alias(s) for s in SENTIMENTS]


def reviews_by_category(curated: DataFrame, exports: DataFrame) -> DataFrame:
    """Curated reviews by sentiment for every category path and every leading part of one.

    A review belongs to the categories of the export rows of its file that list
    its id. Each counts once per path, however many rows say so. The row of level
    0 covers all reviews, also those without a category.
    """
    listed = exports.where(F.col("category").isNotNull()).select(
        "export_file", "category", F.explode(F.array_distinct(packed_names(strip_non_ascii("review_id")))).alias("review_id")
    )
    facts = curated.select("export_file", "review_id", "sentiment", "suspicious_review")
    # Distinct before paths are taken apart: repeated rows and popular products shrink where they are read.
    placed = facts.join(listed.distinct(), ["export_file", "review_id"])
    levels = F.split("category", r"\|")
    path = lambda level: F.array_join(F.slice(levels, 1, level), "|")
    opened = placed.select(
        "review_id", "sentiment", "suspicious_review", F.explode(F.transform(F.sequence(F.lit(1), F.size(levels)), lambda n: F.struct(n.alias("level"), path(n).alias("path")))).alias("at")
    )
    once = opened.select("at.level", "at.path", "review_id", "sentiment", "suspicious_review").distinct()
    counts = [F.count("*").alias("reviews"), *_by_sentiment(), F.count_if("suspicious_review").alias("suspicious")]
    everything = facts.agg(*counts).select(F.lit(0).alias("level"), F.lit("").alias("path"), "*")
    return everything.unionByName(once.groupBy("level", "path").agg(*counts))


def words_by_sentiment(curated: DataFrame) -> DataFrame:
    """For each word the reviews of each sentiment that contain it, and how strongly it depends on sentiment.

    ``score`` is Pearson's chi-squared statistic of reviews with and without the
    word against the sentiments that occur, rounded to 6 decimals.
    """
    total = curated.agg(F.count("*").alias("all"), *_by_sentiment()).first()
    present = [s for s in SENTIMENTS if total[s]]
    found = curated.select("sentiment", F.explode(F.array_distinct(words("review_content"))).alias("word"))
    counts = found.groupBy("word").agg(*_by_sentiment(), F.count("*").cast("double").alias("with"))
    # Of a table with two rows, both rows' terms of a column add up to this.
    terms = [F.pow(F.col(s) * F.lit(float(total["all"])) - F.col("with") * total[s], 2) / F.lit(float(total[s])) for s in present]
    without = F.lit(float(total["all"])) - F.col("with")
    score = F.round(reduce(lambda a, b: a + b, terms, F.lit(0.0)) / (F.col("with") * without), 6)
    return counts.select("word", *SENTIMENTS, F.when((without > 0) & F.lit(len(present) > 1), score).otherwise(0.0).alias("score"))
