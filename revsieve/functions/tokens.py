"""Tokenising expressions: packed-list splitting, words and quality flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revsieve.functions.text import WORD_PATTERN


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def packed_parts(cell: Column | str, separator: str = ",") -> Column:
    """What stands between the matches of a separator pattern, unchanged; one empty part for an empty or NULL cell."""
    return F.split(F.ifnull(_col(cell), F.lit("")), separator)


def packed_names(cell: Column | str, separator: str = ",") -> Column:
    """The names listed in a cell, without the spaces around them; nothing for an empty or NULL cell.

    Spaces around names count as separators of their own, so they never reach a
    name: those in front of one follow the last match, those behind one come
    before a separator or the end.
    """
    wide = rf"\G(?: *(?:{separator})| +)|(?<! )(?: *(?:{separator})| +\z)"
    return F.array_remove(packed_parts(cell, wide), "")


def words(c: Column | str) -> Column:
    """Maximal runs of non-whitespace characters; NULL for NULL."""
    return F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 0)


def word_count(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c.isNotNull(), F.size(words(c)))


def distinct_word_count(c: Column | str) -> Column:
    c = _col(c)
    return F.when(c.isNotNull(), F.size(F.array_distinct(words(c))))


def _suspicious(tokens: Column, c: Column, min_words: int) -> Column:
    return F.when(
        c.isNotNull(),
        (F.size(tokens) < F.lit(min_words)) | (F.size(F.array_distinct(tokens)) == 1),
    )


def suspicious_space(c: Column | str, min_words: int = 5) -> Column:
    """Script flag: split on single spaces; too few tokens or one distinct token."""
    c = _col(c)
    return _suspicious(F.split(c, " "), c, min_words)


def suspicious_whitespace(c: Column | str, min_words: int = 5) -> Column:
    """Notebook flag: words split on whitespace runs; too few or one distinct word."""
    c = _col(c)
    return _suspicious(words(c), c, min_words)


def top_category(c: Column | str = "category") -> Column:
    """The category path up to its first ``|`` (the whole value if none)."""
    return F.substring_index(_col(c), "|", 1)
