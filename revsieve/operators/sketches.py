"""Approximate and heavy-hitter summaries: mergeable sketches, no collect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsieve.functions.rating import parse_rating
from revsieve.functions.tokens import packed_names, top_category


def approx_distinct_reviewers(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reviewer ids per top-level category (HyperLogLog++)."""
    ids = df.select(top_category("category").alias("top_category"), F.explode_outer(packed_names("user_id")).alias("uid"))
    return ids.groupBy("top_category").agg(F.approx_count_distinct("uid", rsd).alias("reviewers"))


def approx_rating_quantiles(df: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Quartiles of finite parsed ratings per top-level category (Greenwald-Khanna sketch)."""
    v = parse_rating("rating")
    finite = v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
    rated = df.select(top_category("category").alias("top_category"), v.alias("v")).where(finite)
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], accuracy)
    return (
        rated.groupBy("top_category")
        .agg(F.count(F.lit(1)).alias("rated"), q.alias("q"))
        .select("top_category", "rated", F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"))
    )


def frequent_products(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Products holding at least ``share`` of all rows, with their row counts.

    Counts are exact (a grouped count with map-side partial aggregation); the
    total is a scalar subquery, so nothing is collected to the driver.
    """
    total = df.select(F.count(F.lit(1))).scalar()
    counts = df.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.where(F.col("rows") >= total * F.lit(share))
