"""Unpacking of cells that hold parallel lists."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsieve.functions.tokens import packed_names

MODES = ("longest", "shortest", "strict")


def zip_explode(
    df: DataFrame,
    columns: list[str],
    mode: str = "longest",
    sep: dict[str, str] | None = None,
    literal: dict[str, bool] | None = None,
    keep_other_cols: bool = True,
    position_col: str | None = None,
) -> DataFrame:
    """One row per position of the lists packed in ``columns``, in place of the packed cells.

    The number of positions is the length of the longest list (shorter ones give
    NULL), of the shortest, or for ``strict`` the length that all lists share and
    0 where they differ. ``position_col`` adds the position, from 1.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")
    given, plain = sep or {}, literal or {}
    separators = {c: re.escape(given[c]) if plain.get(c) and c in given else given.get(c, ",") for c in columns}
    others = [c for c in df.columns if c not in columns] if keep_other_cols else []
    lists = [packed_names(c, separators[c]).alias(c) for c in columns]
    packed = df.select(*others, F.struct(*lists).alias("__lists"))

    each = [F.col("__lists")[c] for c in columns]
    sizes = F.array(*map(F.size, each))
    most, least = F.array_max(sizes), F.array_min(sizes)
    positions = {"longest": most, "shortest": least, "strict": F.when(most == least, most).otherwise(0)}[mode]
    rows = F.slice(F.arrays_zip(*[e.alias(c) for e, c in zip(each, columns)]), F.lit(1), positions)
    opened = packed.select(*others, F.posexplode(rows).alias("__at", "__row"))
    place = [(F.col("__at") + 1).alias(position_col)] if position_col else []
    return opened.select(*others, *place, *[F.col("__row")[c].alias(c) for c in columns])
