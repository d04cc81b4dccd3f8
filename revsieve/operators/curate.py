"""The curated review table: one row per review id, the newest file's version winning.

The winner rule is order-independent, so files can be merged in any order and
merging a file twice changes nothing.  It runs as two grouped aggregations and
no join: first the best row per (review id, file), then the newest file per
review id.  Both aggregate map-side, so a review id present in a large share
of the rows never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Within one file, ties go to the smallest value of these, in this order
# (``suspicious_review`` false before true).
WITHIN_FILE_ORDER = ["review_content", "review_title", "user_id", "user_name", "rating", "suspicious_review"]
CURATED_COLUMNS = [
    "review_id",
    "export_file",
    "rating",
    "suspicious_review",
    "user_id",
    "user_name",
    "review_title",
    "review_content",
    "sentiment",
]


def file_versions(labelled: DataFrame) -> DataFrame:
    """Best row per (review_id, export_file); needs ``file_modified`` on every row."""
    payload = [c for c in CURATED_COLUMNS if c not in ("review_id", "export_file")]
    ordered = F.struct(*WITHIN_FILE_ORDER, *[c for c in payload if c not in WITHIN_FILE_ORDER])
    return (
        labelled.where(F.col("review_id").isNotNull())
        .groupBy("review_id", "export_file", "file_modified")
        .agg(F.min(ordered).alias("v"))
        .select("review_id", "export_file", "file_modified", *[F.col(f"v.{c}").alias(c) for c in payload])
    )


def newest_versions(versions: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per review id: the version from the newest file (then greatest path), with any further columns to ``keep``."""
    payload = [c for c in CURATED_COLUMNS if c != "review_id"] + (keep or [])
    best = F.max_by(F.struct(*payload), F.struct("file_modified", "export_file"))
    return versions.groupBy("review_id").agg(best.alias("b")).select(
        "review_id", *[F.col(f"b.{c}").alias(c) for c in payload]
    )


def review_history(versions: DataFrame) -> DataFrame:
    """The periods in which each review had the same values, from its versions in all files.

    Files count from their modification time on; of those with the same time,
    the greatest path wins. ``valid_to`` is NULL while the values still hold.
    """
    values = [c for c in CURATED_COLUMNS if c not in ("review_id", "export_file")]
    at_once = versions.groupBy("review_id", "file_modified").agg(F.max_by(F.struct(*values), "export_file").alias("v"))
    in_time = Window.partitionBy("review_id").orderBy("file_modified")
    before = F.lag(F.struct("v")).over(in_time)
    changes = at_once.withColumn("before", before).where("before is null or not (before.v <=> v)")
    return changes.select(
        "review_id",
        F.col("file_modified").alias("valid_from"),
        F.lead("file_modified").over(in_time).alias("valid_to"),
        *[F.col(f"v.{c}").alias(c) for c in values],
    )


def upsert_curated(labelled: DataFrame) -> DataFrame:
    """The curated table from labelled rows of any number of files."""
    return newest_versions(file_versions(labelled)).select(*CURATED_COLUMNS)
