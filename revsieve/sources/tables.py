"""Loading the review tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def review_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per data line of every landed export file, with provenance."""
    return read_table(spark, tables_dir, "review_exports")


def landing_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing of the landing folder."""
    return read_table(spark, tables_dir, "landing_files")


def ingest_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earlier ingest runs."""
    return read_table(spark, tables_dir, "ingest_log")
