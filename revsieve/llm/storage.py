"""Tables that a job writes once and reads several times, in the folder all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from revsieve.sources.workspace import new_run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows as Parquet and read them back: later steps neither repeat the work nor lose it with an executor."""
    spark, path = df.sparkSession, new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
