"""A small look at a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame


def preview_rows(df: DataFrame, n: int = 5, key: list[str] | None = None) -> DataFrame:
    """Up to ``n`` distinct rows (distinct by ``key`` if given), in no defined order.

    Reads only as many rows as needed: it widens the look-ahead until ``n``
    distinct rows are found or the input is exhausted.
    """
    look = n
    while True:
        head = df.limit(look)
        distinct = head.dropDuplicates(key) if key else head.distinct()
        if distinct.count() >= n or head.count() < look:
            return distinct.limit(n)
        look *= 4
