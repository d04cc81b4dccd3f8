"""Data-quality profiles and reports over export rows.

Every report is one or two grouped aggregations.  Spark aggregates partially on
the map side first, so a hot group (one file or one product holding a large
share of rows) costs one partial row per task, never one task for the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsieve.functions.rating import parse_rating, sentiment, sentiment_script
from revsieve.functions.text import WHITESPACE_CLASS, count_non_ascii, digest, has_markup, is_blank, strip_non_ascii
from revsieve.functions.tokens import packed_names, suspicious_whitespace
from revsieve.operators.filters import format_rule_checks
from revsieve.schema import PACKED_COLUMNS

LINK_ELEMENT_PATTERN = "(?i)<a[" + WHITESPACE_CLASS + ">]"
URL_PATTERN = "(?i)https?://"


def _unpivot(df: DataFrame, keep: list[str], structs: list[Column]) -> DataFrame:
    return df.select(*keep, F.inline(F.array(*structs)))


def packed_lengths(columns: list[str] = PACKED_COLUMNS) -> dict[str, Column]:
    """Item count of each packed list (split on ',', trimmed, empties dropped)."""
    return {c: F.size(packed_names(c)) for c in columns}


def is_misaligned(columns: list[str] = PACKED_COLUMNS) -> Column:
    sizes = list(packed_lengths(columns).values())
    same = sizes[0] == sizes[0]
    for s in sizes[1:]:
        same = same & (s == sizes[0])
    return ~same


def misaligned_rows(df: DataFrame, key: list[str]) -> DataFrame:
    """Rows whose packed lists do not all have the same length, with each length."""
    lengths = packed_lengths()
    return df.select(*key, *[v.alias(f"n_{c}") for c, v in lengths.items()]).where(
        ~F.expr(" AND ".join(f"n_{c} = n_{PACKED_COLUMNS[0]}" for c in PACKED_COLUMNS[1:]))
    )


def quality_counts(df: DataFrame, payload: list[str], group: str = "export_file") -> DataFrame:
    """Per group: rows, duplicates and the problem counts the cleaning stages act on.

    Stage one checks every row and counts copies by a digest of the payload, so
    only digests and outcomes are shuffled.  Stage two sums per group.
    """
    n = F.col("__n")
    checks = format_rule_checks(
        strip_non_ascii("discount_percentage"), strip_non_ascii("user_id"), strip_non_ascii("user_name")
    )

    problems = {
        **{f"fail_{name}": ~ok for name, ok in checks.items()},
        "blank_content": is_blank("review_content"),
        "unparsed_rating": parse_rating("rating").isNull(),
        "misaligned": is_misaligned(),
        "suspicious": suspicious_whitespace("review_content"),
    }
    checked = df.select(
        group, digest(payload).alias("__row"), *[F.coalesce(p, F.lit(False)).alias(name) for name, p in problems.items()]
    )
    distinct_rows = checked.groupBy(group, "__row", *problems).agg(F.count(F.lit(1)).alias("__n"))
    return distinct_rows.groupBy(group).agg(
        F.sum(n).cast("long").alias("rows"),
        (F.sum(n) - F.count(F.lit(1))).cast("long").alias("duplicate_rows"),
        *[F.sum(F.when(F.col(p), n).otherwise(F.lit(0))).cast("long").alias(p) for p in problems],
    )


def null_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: total rows, NULLs and blank (empty or whitespace-only) values."""
    counts = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"__null{i}") for i, c in enumerate(columns)],
        *[F.count_if(F.col(c).isNotNull() & is_blank(c)).alias(f"__blank{i}") for i, c in enumerate(columns)],
    )
    return _unpivot(
        counts,
        [],
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col("__rows").alias("rows"),
                F.col(f"__null{i}").alias("nulls"),
                F.col(f"__blank{i}").alias("blanks"),
            )
            for i, c in enumerate(columns)
        ],
    )


def non_ascii_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per column: cells holding non-ASCII characters and how many code points go."""
    counts = df.agg(
        *[F.count_if(count_non_ascii(c) > 0).alias(f"__cells{i}") for i, c in enumerate(columns)],
        *[F.coalesce(F.sum(count_non_ascii(c)), F.lit(0)).cast("long").alias(f"__chars{i}") for i, c in enumerate(columns)],
    )
    return _unpivot(
        counts,
        [],
        [
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"__cells{i}").alias("cells"),
                F.col(f"__chars{i}").alias("chars_removed"),
            )
            for i, c in enumerate(columns)
        ],
    )


def html_noise(df: DataFrame, column: str = "review_content", group: str = "export_file") -> DataFrame:
    """Per group: text cells, and those carrying markup, link elements or web addresses."""
    c = F.col(column)
    return (
        df.where(c.isNotNull())
        .groupBy(group)
        .agg(
            F.count(F.lit(1)).alias("cells"),
            F.count_if(has_markup(c)).alias("markup_cells"),
            F.count_if(c.rlike(LINK_ELEMENT_PATTERN)).alias("link_cells"),
            F.count_if(c.rlike(URL_PATTERN)).alias("url_cells"),
        )
    )


def duplicate_groups(df: DataFrame, payload: list[str]) -> DataFrame:
    """Groups of rows equal in every payload column, named by their first row.

    Two aggregations: per (payload, file) then per payload, so even a group
    of copies holding a large share of the table is combined map-side.  A digest
    stands for the payload in the shuffles.
    """
    rows = df.select("product_id", digest(payload).alias("__row"), "export_file", "row_in_file")
    per_file = rows.groupBy("product_id", "__row", "export_file").agg(
        F.count(F.lit(1)).alias("__n"), F.min("row_in_file").alias("__first")
    )
    groups = per_file.groupBy("product_id", "__row").agg(
        F.sum("__n").cast("long").alias("copies"),
        F.count(F.lit(1)).cast("long").alias("files"),
        F.min(F.struct("export_file", "__first")).alias("__head"),
    )
    return groups.where(F.col("copies") >= 2).select(
        F.col("__head.export_file").alias("export_file"),
        F.col("__head.__first").alias("row_in_file"),
        "product_id",
        "copies",
        "files",
    )


def review_id_conflicts(unpacked: DataFrame) -> DataFrame:
    """Review ids seen with more than one distinct text, and in how many files."""
    return (
        unpacked.where(F.col("review_id").isNotNull() & F.col("review_content").isNotNull())
        .groupBy("review_id")
        .agg(
            F.count_distinct("review_content").alias("versions"),
            F.count_distinct("export_file").alias("files"),
        )
        .where(F.col("versions") > 1)
    )


def rating_label_table(df: DataFrame) -> DataFrame:
    """Each distinct rating text with its count, parsed value and both labels."""
    return (
        df.groupBy("rating")
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(
            "rating",
            "rows",
            parse_rating("rating").alias("rating_value"),
            sentiment_script("rating").alias("script_label"),
            sentiment("rating").alias("notebook_label"),
        )
    )
