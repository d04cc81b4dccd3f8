"""Quality flags.  Flags mark rows; they never remove them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsieve.functions.tokens import (
    distinct_word_count,
    suspicious_space,
    suspicious_whitespace,
    word_count,
)


def flag_short_text(df: DataFrame, column: str = "review_content", min_words: int = 5) -> DataFrame:
    """Add ``word_count`` and ``short`` (fewer than ``min_words`` words)."""
    return df.withColumn("word_count", word_count(column)).withColumn(
        "short", F.col("word_count") < F.lit(min_words)
    )


def flag_repetitive_text(df: DataFrame, column: str = "review_content") -> DataFrame:
    """Add ``distinct_words`` and ``repetitive`` (exactly one distinct word)."""
    return df.withColumn("distinct_words", distinct_word_count(column)).withColumn(
        "repetitive", F.col("distinct_words") == 1
    )


def flag_suspicious_space(df: DataFrame, column: str = "review_content", min_words: int = 5) -> DataFrame:
    """Add ``suspicious_review``, tokens split on single spaces."""
    return df.withColumn("suspicious_review", suspicious_space(column, min_words))


def flag_suspicious_whitespace(df: DataFrame, column: str = "review_content", min_words: int = 5) -> DataFrame:
    """Add ``suspicious_review``, words split on whitespace runs."""
    return df.withColumn("suspicious_review", suspicious_whitespace(column, min_words))
