"""The clean and label stages of the review-curation pipeline.

Two cleaning paths are offered, as the workload defines them:

* the *basic* (script) stage: script text cleaning, drop NULL text, flag;
* the *full* (notebook) stage: strip non-ASCII, format rules, HTML cleaning,
  drop NULL-bearing columns and blank rows, flag, unpack the packed review
  lists, drop incomplete rows and de-duplicate.

Both take a DataFrame of export rows, so they run the same on a table, a
freshly ingested file or a streaming micro-batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsieve.functions import text as T
from revsieve.functions.tokens import suspicious_space, suspicious_whitespace
from revsieve.operators import filters, reshape
from revsieve.operators.labels import label_sentiment
from revsieve.schema import PACKED_COLUMNS, PAYLOAD_COLUMNS, REQUIRED_COLUMNS

BASIC_COLUMNS = [
    "export_file",
    "row_in_file",
    "product_id",
    "rating",
    "user_id",
    "user_name",
    "review_id",
    "review_title",
    "review_content",
    "suspicious_review",
]
# Columns the full stage never drops for holding NULLs.
PROTECTED_COLUMNS = ["rating", *PACKED_COLUMNS]
LABELLED_COLUMNS = ["rating", "suspicious_review", *PACKED_COLUMNS, "sentiment"]


def clean_basic(df: DataFrame, column: str = "review_content", min_words: int = 5) -> DataFrame:
    """Script clean stage: clean the text, drop rows whose text is NULL, flag.  No shuffle."""
    return filters.drop_null_text(df, column).withColumn("suspicious_review", suspicious_space(column, min_words))


def _clean_columns(kept: DataFrame) -> DataFrame:
    """Step 3 of the full stage: HTML cleaning of texts and titles, name normalising.

    These steps neither create nor remove NULLs, so the NULL counts that
    decide column dropping can be taken before them, and the costly text
    cleaning runs once.
    """
    return kept.withColumns(
        {
            "review_content": T.clean_text_if_html("review_content"),
            "review_title": T.clean_text_if_html("review_title"),
            "user_name": T.normalize_case_trim("user_name"),
        }
    )


def _flag_unpack_dedup(df: DataFrame) -> DataFrame:
    """Steps 5-8: drop blank text, flag, unpack, drop incomplete rows, de-duplicate."""
    flagged = filters.drop_blank_text(df, "review_content").withColumn(
        "suspicious_review", suspicious_whitespace("review_content")
    )
    others = [c for c in df.columns if c not in PACKED_COLUMNS]
    unpacked = reshape.zip_explode(flagged.select(*others, "suspicious_review", *PACKED_COLUMNS), PACKED_COLUMNS, mode="longest")
    complete = unpacked.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in PROTECTED_COLUMNS]))
    return complete.distinct()


def check_required_columns(columns: list[str], required: list[str] = REQUIRED_COLUMNS) -> None:
    missing = [c for c in required if c not in columns]
    if missing:
        raise ValueError(f"export is missing required columns: {', '.join(missing)}")


def clean_full(df: DataFrame) -> DataFrame:
    """Full clean stage over one batch of export rows (the payload columns).

    Which columns survive depends on the data: one aggregate pass counts the
    NULLs of every droppable column after the format rules, and the plan is
    finished with the survivors.  Output: surviving non-packed columns in
    table order, then ``suspicious_review`` and the five review columns.
    """
    payload = [c for c in PAYLOAD_COLUMNS if c in df.columns]
    check_required_columns(payload)
    kept = filters.apply_format_rules(df.select(*payload), payload)
    return _clean_survivors(filters.drop_columns_with_nulls(kept, protect=PROTECTED_COLUMNS))


def _clean_survivors(survivors: DataFrame) -> DataFrame:
    """Steps 3 and 5-8 of the full stage, over the columns that are kept."""
    non_packed = [c for c in survivors.columns if c not in PACKED_COLUMNS]
    out = _flag_unpack_dedup(_clean_columns(survivors))
    return out.select(*non_packed, "suspicious_review", *PACKED_COLUMNS)


def surviving_columns(df: DataFrame) -> DataFrame:
    """(export_file, columns): the payload columns that :func:`clean_full` keeps of each file with rows that pass the format rules."""
    kept = filters.apply_format_rules(df.select("export_file", *PAYLOAD_COLUMNS), PAYLOAD_COLUMNS)
    whole = lambda c: F.lit(True) if c in PROTECTED_COLUMNS else F.count_if(F.col(c).isNull()) == 0
    names = F.array_compact(F.array(*[F.when(whole(c), F.lit(c)) for c in PAYLOAD_COLUMNS]))
    return kept.groupBy("export_file").agg(names.alias("columns"))


def clean_full_alike(df: DataFrame, columns: list[str]) -> DataFrame:
    """:func:`clean_full` on each of several files of which the same ``columns`` survive; ``export_file`` comes first."""
    kept = filters.apply_format_rules(df.select("export_file", *PAYLOAD_COLUMNS), PAYLOAD_COLUMNS)
    return _clean_survivors(kept.select("export_file", *columns))


def clean_full_per_file(df: DataFrame, group: list[str] | None = None) -> DataFrame:
    """Full clean stage applied to every file alone, in one distributed job.

    Column dropping and de-duplication are per file (``group``, default
    ``export_file``; extra group columns such as ``file_modified`` must be
    constant within a file).  Instead of one job per file, a column dropped
    for a file is set to NULL on that file's rows: it is then constant within
    the file, so it affects neither the per-file de-duplication nor the NULL
    check (which only the protected columns can fail).  The per-file survivor
    flags are one row per file; Spark picks how to join them from their size.

    Returns ``group``, ``rating``, ``suspicious_review`` and the review columns.
    The other columns only tell rows apart, so one digest stands for them when
    reviews are unpacked and shuffled; rows that differ in them alone all stay.
    """
    group = group or ["export_file"]
    payload = [c for c in PAYLOAD_COLUMNS if c in df.columns]
    check_required_columns(payload)
    kept = filters.apply_format_rules(df.select(*group, *payload), payload)
    droppable = [c for c in payload if c not in PROTECTED_COLUMNS]
    keep = kept.groupBy(group[0]).agg(
        *[(F.count_if(F.col(c).isNull()) == 0).alias(f"__keep_{c}") for c in droppable]
    )
    masked = kept.join(keep, group[0]).select(
        *group,
        *PROTECTED_COLUMNS,
        T.digest([F.when(F.col(f"__keep_{c}"), F.col(c)) for c in droppable]).alias("__others"),
    )
    return _flag_unpack_dedup(_clean_columns(masked)).drop("__others")


def label_full(cleaned: DataFrame) -> DataFrame:
    """Append the notebook sentiment label to a full-stage result."""
    return label_sentiment(cleaned)
