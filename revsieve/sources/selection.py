"""Restricting export rows to a set of files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_of_file(exports: DataFrame, file_path: str) -> DataFrame:
    """Rows of one export file; the literal filter reaches the Parquet scan."""
    return exports.where(F.col("export_file") == F.lit(file_path))


def rows_of_files(exports: DataFrame, files: DataFrame, path_col: str = "file_path") -> DataFrame:
    """Rows of the listed files: a semi-join whose strategy Spark picks from the size of the list."""
    return exports.join(files.select(F.col(path_col).alias("export_file")), "export_file", "left_semi")
