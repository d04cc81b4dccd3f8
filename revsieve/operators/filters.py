"""Row filters and NULL handling for review export rows.

The four format rules test the whole packed cell, so one bad item removes the
row.  Every rule rejects NULL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsieve.functions.text import clean_text, is_blank, strip_non_ascii

# Names of the format rules, in reporting order.
FORMAT_RULES = ["discount_format", "user_id_case", "user_id_length", "user_name_digits"]
MIN_USER_ID_LENGTH = 29


def discount_format_ok(c: Column | str = "discount_percentage") -> Column:
    """Ends with '%', or with '%' and one final line feed.  NULL fails."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.endswith("%") | c.endswith("%\n"), F.lit(False))


def user_id_case_ok(c: Column | str = "user_id") -> Column:
    """No lower-case ASCII letter anywhere in the packed cell.  NULL fails."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(~c.rlike("[a-z]"), F.lit(False))


def user_id_length_ok(c: Column | str = "user_id", min_length: int = MIN_USER_ID_LENGTH) -> Column:
    """At least ``min_length`` characters in the packed cell.  NULL fails."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.length(c) >= F.lit(min_length), F.lit(False))


def user_name_digits_ok(c: Column | str = "user_name") -> Column:
    """No ASCII digit in the packed names.  NULL fails."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(~c.rlike("[0-9]"), F.lit(False))


def format_rule_checks(
    discount: Column | str = "discount_percentage",
    user_id: Column | str = "user_id",
    user_name: Column | str = "user_name",
) -> dict[str, Column]:
    """Rule name -> passes? for the four format rules, in reporting order."""
    return {
        "discount_format": discount_format_ok(discount),
        "user_id_case": user_id_case_ok(user_id),
        "user_id_length": user_id_length_ok(user_id),
        "user_name_digits": user_name_digits_ok(user_name),
    }


def filter_discount_format(df: DataFrame, column: str = "discount_percentage") -> DataFrame:
    return df.where(discount_format_ok(column))


def filter_user_id_case(df: DataFrame, column: str = "user_id") -> DataFrame:
    return df.where(user_id_case_ok(column))


def filter_user_id_length(df: DataFrame, column: str = "user_id", min_length: int = MIN_USER_ID_LENGTH) -> DataFrame:
    return df.where(user_id_length_ok(column, min_length))


def filter_user_name_digits(df: DataFrame, column: str = "user_name") -> DataFrame:
    return df.where(user_name_digits_ok(column))


def strip_non_ascii_columns(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Delete non-ASCII characters from the given (default: all string) columns, in one projection."""
    if columns is None:
        columns = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    wanted = set(columns)
    return df.select(*[strip_non_ascii(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def apply_format_rules(df: DataFrame, payload: list[str]) -> DataFrame:
    """Strip non-ASCII from the payload columns, then keep rows passing all four rules."""
    stripped = strip_non_ascii_columns(df, [c for c in payload if c in df.columns])
    checks = format_rule_checks()
    return stripped.where(reduce(lambda a, b: a & b, checks.values()))


def failed_format_rules(stripped_discount: Column, stripped_user_id: Column, stripped_user_name: Column) -> Column:
    """Array of the rule names a row fails, in reporting order (empty if none)."""
    checks = format_rule_checks(stripped_discount, stripped_user_id, stripped_user_name)
    return F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks.items()]))


def drop_null_text(df: DataFrame, column: str = "review_content") -> DataFrame:
    """Replace the text by its cleaned value and drop rows where that is NULL."""
    return df.withColumn(column, clean_text(column)).where(F.col(column).isNotNull())


def drop_blank_text(df: DataFrame, column: str = "review_content") -> DataFrame:
    """Drop rows whose text is NULL, empty or whitespace only."""
    return df.where(~is_blank(column))


def drop_incomplete_rows(df: DataFrame) -> DataFrame:
    """Drop rows holding a NULL in any column."""
    return df.na.drop(how="any")


def columns_without_nulls(df: DataFrame, columns: list[str], group_by: list[str] | None = None) -> DataFrame:
    """Per group (or overall), the columns that hold no NULL.

    One aggregation pass counts the NULLs of every column at once (partial
    aggregation runs map-side, so a large group costs one row per task), then
    the counts are unpivoted to ``(group..., column_name, position)`` rows for
    the columns whose count is zero.  ``position`` is 1-based in ``columns``.
    """
    group_by = group_by or []
    counts = df.groupBy(*group_by).agg(
        *[F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(columns)]
    )
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.lit(i + 1).alias("position"), F.col(f"n{i}").alias("nulls"))
            for i, c in enumerate(columns)
        ]
    )
    return (
        counts.select(*group_by, F.inline(entries))
        .where(F.col("nulls") == 0)
        .select(*group_by, "column_name", "position")
    )


def drop_columns_with_nulls(df: DataFrame, protect: list[str] | None = None) -> DataFrame:
    """Drop every column that holds at least one NULL, except the protected ones.

    The surviving set depends on the data, so this runs one aggregate job and
    brings back a single row of counts.
    """
    protect = set(protect or [])
    candidates = [c for c in df.columns if c not in protect]
    if not candidates:
        return df
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in candidates]).first()
    keep = [c for c in df.columns if c in protect or row[c] == 0]
    return df.select(*keep)
