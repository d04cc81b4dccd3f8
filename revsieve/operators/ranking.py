"""Exact 1-based ranks over a global order without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revsieve.sources.workspace import shared_root


def rank_in_order(df: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: the row's 1-based position in ``order`` (which must be total).

    The rows are range-partitioned and sorted, the partition numbers are fixed
    by a reliable checkpoint, and each row's rank is its partition's offset (a
    running sum over one count per partition) plus its position inside the
    partition.  Only the per-partition counts are broadcast, and their number
    is bounded by the partition count, not by the data.
    """
    shared_root(df.sparkSession)
    tagged = df.orderBy(*order).withColumn("__part", F.spark_partition_id()).checkpoint(eager=True)
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    within = Window.partitionBy("__part").orderBy(*order)
    return (
        tagged.join(F.broadcast(offsets), "__part")
        .withColumn(name, (F.col("__offset") + F.row_number().over(within)).cast("int"))
        .drop("__part", "__offset")
    )
