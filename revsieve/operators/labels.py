"""Sentiment labelling operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revsieve.functions.rating import sentiment, sentiment_script


def label_sentiment(df: DataFrame, rating_col: str = "rating", out: str = "sentiment") -> DataFrame:
    """Append the notebook label (NaN counts as positive); all columns kept."""
    return df.withColumn(out, sentiment(rating_col))


def label_sentiment_script(df: DataFrame, rating_col: str = "rating", out: str = "sentiment") -> DataFrame:
    """Append the script label (NaN counts as neutral)."""
    return df.withColumn(out, sentiment_script(rating_col))


def project_training_columns(df: DataFrame, text_col: str = "review_content", rating_col: str = "rating") -> DataFrame:
    """Label with the script rule and keep only the text and the label."""
    return label_sentiment_script(df, rating_col).select(text_col, "sentiment")
