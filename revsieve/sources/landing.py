"""Landing-zone rules: which files are exports, which are valid, which are pending.

The listing is a DataFrame with ``file_path, file_name, modified_at,
size_bytes`` (and ``landed_at``, ``header_line`` where needed); it can come
from a catalog table or from :func:`list_landing_folder`.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revsieve.functions.text import strip_whitespace
from revsieve.schema import REQUIRED_COLUMNS

SUCCEEDED, FAILED, UNFINISHED = "SUCCEEDED", "FAILED", "UNFINISHED"


def glob_to_regex(pattern: str) -> str:
    """A case-sensitive, whole-name regular expression for a ``*``/``?`` glob."""
    out = []
    for ch in pattern:
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def is_hidden(name: Column) -> Column:
    return name.startswith(".") | name.startswith("_")


def is_export_file(name: Column, size: Column, pattern: str = "*.csv") -> Column:
    """Matches the pattern, is not hidden and is not empty."""
    return name.rlike(glob_to_regex(pattern)) & ~is_hidden(name) & (size > 0)


def eligible_files(listing: DataFrame, pattern: str = "*.csv") -> DataFrame:
    return listing.where(is_export_file(F.col("file_name"), F.col("size_bytes"), pattern))


def newest_first() -> list[Column]:
    """The ingest order: newest modification time first, ties by path."""
    return [F.col("modified_at").desc(), F.col("file_path").asc()]


def latest_export_file(listing: DataFrame, pattern: str = "*.csv") -> DataFrame:
    """The eligible file with the greatest ``modified_at`` (ties: smallest path).

    Raises ``FileNotFoundError`` when no file qualifies.
    """
    latest = eligible_files(listing, pattern).orderBy(*newest_first()).limit(1).select("file_path", "modified_at")
    if not latest.take(1):
        raise FileNotFoundError(f"no landing file matches {pattern!r}")
    return latest


def header_names(header_line: Column) -> Column:
    """Column names of a header line, without outer spaces and quotes."""
    return F.transform(F.split(header_line, ","), lambda x: F.btrim(F.trim(x), F.lit('"')))


def missing_required(header_line: Column, required: list[str] = REQUIRED_COLUMNS) -> Column:
    """Required names absent from the header, in required order; NULL for a NULL header."""
    names = header_names(header_line)
    missing = F.filter(F.array(*[F.lit(c) for c in required]), lambda x: ~F.array_contains(names, x))
    return F.when(header_line.isNotNull(), missing)


def validate_landing_files(listing: DataFrame, required: list[str] = REQUIRED_COLUMNS) -> DataFrame:
    """Every listed file with the first reason it is skipped (or ``ok``)."""
    name = F.col("file_name")
    missing = missing_required(F.col("header_line"), required)
    reason = (
        F.when(is_hidden(name), "hidden")
        .when(~name.endswith(".csv"), "not_csv")
        .when(F.col("size_bytes") == 0, "empty")
        .when(F.col("header_line").isNull() | (F.size(missing) > 0), "bad_header")
        .otherwise("ok")
    )
    return listing.select(
        "file_path",
        reason.alias("reason"),
        (reason == "ok").alias("picked"),
        missing.alias("missing"),
    )


def normalized_status(status: Column) -> Column:
    return F.upper(strip_whitespace(status))


def succeeded_runs(log: DataFrame) -> DataFrame:
    return log.where(normalized_status(F.col("status")) == SUCCEEDED)


def pending_files(listing: DataFrame, log: DataFrame, pattern: str = "*.csv") -> DataFrame:
    """Eligible files without a succeeded run for the same name and modification time."""
    done = succeeded_runs(log).select("file_name", "modified_at").distinct()
    return eligible_files(listing, pattern).join(done, ["file_name", "modified_at"], "left_anti")


def last_run_status(log: DataFrame) -> DataFrame:
    """Per (file_name, modified_at): the status of the latest run by start time, then run id."""
    latest = F.max_by(
        F.struct("finished_at", "status"), F.struct("started_at", "run_id")
    )
    return (
        log.groupBy("file_name", "modified_at")
        .agg(latest.alias("last"))
        .select(
            "file_name",
            "modified_at",
            F.when(F.col("last.finished_at").isNull(), F.lit(UNFINISHED))
            .otherwise(normalized_status(F.col("last.status")))
            .alias("last_status"),
        )
    )


def list_landing_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """List a landing folder (no recursion, file contents not read).

    Spark's file listing already skips names starting with ``_`` or ``.``;
    ``size_bytes`` and ``modified_at`` come from the file system.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "false")
        .load(folder)
        .select("path", "modificationTime", "length")
    )
    return files.select(
        F.col("path").alias("file_path"),
        F.element_at(F.split("path", "/"), -1).alias("file_name"),
        F.col("modificationTime").alias("modified_at"),
        F.col("length").alias("size_bytes"),
    )
