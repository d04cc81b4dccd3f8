"""Text cleaning expressions for review cells.

Everything here is a native Spark expression but for reading HTML: elements have
to be matched with their ends in one pass, and the named references need their
table. That is an Arrow-batched pandas UDF which only receives the cells that
contain ``<`` or ``&``.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# The characters Python's str.strip() and str.split() treat as whitespace:
# U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0, U+1680, U+2000-U+200A,
# U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE_CODE_POINTS = (
    list(range(0x09, 0x0E))
    + list(range(0x1C, 0x21))
    + [0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE_CHARS = "".join(chr(cp) for cp in WHITESPACE_CODE_POINTS)

# The same set as a Java regular-expression character class body.
WHITESPACE_CLASS = (
    r"\x09-\x0D\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# A word: a maximal run of non-whitespace characters.
WORD_PATTERN = "[^" + WHITESPACE_CLASS + "]+"

# "Looks like HTML": a '<' followed on the same line by a later '>'.
MARKUP_HINT_PATTERN = r"<[^<>\n]*>"
NON_ASCII_PATTERN = r"[^\x00-\x7F]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c: Column | str) -> Column:
    """Remove whitespace (the Python ``str.strip`` set) from both ends."""
    return F.btrim(_col(c), F.lit(WHITESPACE_CHARS))


def is_blank(c: Column | str) -> Column:
    """True for NULL, empty and whitespace-only values."""
    c = _col(c)
    return c.isNull() | (strip_whitespace(c) == F.lit(""))


def digest(columns: list[Column | str]) -> Column:
    """SHA-256 over several text values; equal only for rows equal in every one of them.

    Each value is preceded by its length, and NULL has a mark of its own, so
    neither a moved border between values nor an empty text looks like another row.
    """
    cells = [F.coalesce(F.concat(F.length(c), F.lit(":"), c), F.lit("-")) for c in map(_col, columns)]
    return F.unhex(F.sha2(F.concat(*cells), 256))


def strip_non_ascii(c: Column | str) -> Column:
    """Delete every character above U+007F; NULL stays NULL."""
    return F.regexp_replace(_col(c), NON_ASCII_PATTERN + "+", "")


def count_non_ascii(c: Column | str) -> Column:
    """Number of code points above U+007F (NULL for NULL)."""
    c = _col(c)
    return F.length(c) - F.length(F.regexp_replace(c, NON_ASCII_PATTERN + "+", ""))


def has_markup(c: Column | str) -> Column:
    """True when the value holds something that looks like an HTML tag."""
    return _col(c).rlike(MARKUP_HINT_PATTERN)


def _text_readers():
    # Defined in a closure so the functions ship to Python workers by value:
    # executors need not have this package installed.
    import html
    import re

    opening = re.compile(r"<(?:(!--)|(script|style)\b|(a)(?:\s[^>]*)?>|[a-z/!])", re.ASCII | re.IGNORECASE)
    closing = {
        "!--": re.compile("-->"),
        "script": re.compile(r"</script\s*>", re.ASCII | re.IGNORECASE),
        "style": re.compile(r"</style\s*>", re.ASCII | re.IGNORECASE),
        "a": re.compile(r"</a\s*>", re.ASCII | re.IGNORECASE),
    }

    def pieces(text: str, elements: tuple[str, ...], tags: bool) -> list[str]:
        """Text between the named elements, and between single tags if asked for.

        Every kind of end is searched for once beyond its last place, and nothing
        behind the last ``>`` can be markup, so the time grows with the length.
        """
        found, at, last, ends = [], 0, text.rfind(">") + 1, {}
        start = opening.search(text, 0, last)
        while start:
            kind = (start[1] or start[2] or start[3] or "").lower()
            stop = -1
            if kind in elements:
                if ends.get(kind, (0, 0))[0] < start.end() and ends.get(kind) != (last, -1):
                    end = closing[kind].search(text, start.end(), last)
                    ends[kind] = (end.start(), end.end()) if end else (last, -1)
                stop = ends[kind][1]
            if stop < 0 and tags:
                stop = text.index(">", start.start() + 2) + 1 if ">" != text[start.end() - 1] else start.end()
            if stop < 0:
                start = opening.search(text, start.start() + 1, last)
                continue
            found.append(text[at : start.start()])
            at = stop
            start = opening.search(text, at, last)
        return [*found, text[at:]]

    def keep_links(cell: str) -> str:
        shown = "".join(pieces(cell, ("!--", "script", "style"), tags=False))
        return html.unescape("".join(pieces(shown, (), tags=True)))

    def drop_links(cell: str) -> str:
        parts = map(str.strip, pieces(cell, ("!--", "script", "style", "a"), tags=True))
        return html.unescape(" ".join(filter(None, parts)))

    def on_batches(read):
        def read_batch(values: pd.Series) -> pd.Series:
            return values.map(lambda v: read(v) if isinstance(v, str) else v)

        # Marked non-deterministic only so the optimizer does not copy it into a
        # filter pushed below the projection, which would run the Python step twice.
        return F.pandas_udf(read_batch, StringType()).asNondeterministic()

    return on_batches(keep_links), on_batches(drop_links)


_read_with_links, _read_without_links = _text_readers()


def _read(c: Column, reader, otherwise: Column) -> Column:
    """Only cells with a tag or a character reference cross into Python."""
    needs = c.contains("<") | c.contains("&")
    return F.when(needs, reader(F.when(needs, c))).otherwise(otherwise)


def html_to_text(c: Column | str) -> Column:
    """Remove markup and keep all text, links included, joined with no separator.

    Comments, scripts and styles go with their content. Character references are decoded.
    """
    c = _col(c)
    return _read(c, _read_with_links, c)


def html_to_text_no_links(c: Column | str) -> Column:
    """Remove markup and link elements with their text; join text pieces with a space.

    Removed elements (comments, scripts, styles, links) and tags all separate
    text pieces. Each piece is stripped of whitespace, empty pieces are dropped,
    the rest joined with one space, references decoded and the result lower-cased.
    """
    c = _col(c)
    return F.lower(_read(c, _read_without_links, strip_whitespace(c)))


def clean_text(c: Column | str) -> Column:
    """Script cleaning: blank gives NULL, else HTML to text, lower-case, strip."""
    c = _col(c)
    return F.when(~is_blank(c), strip_whitespace(F.lower(html_to_text(c))))


def normalize_case_trim(c: Column | str) -> Column:
    """Strip outer whitespace, then lower-case (full Unicode mapping)."""
    return F.lower(strip_whitespace(c))


def clean_text_if_html(c: Column | str) -> Column:
    """Notebook cleaning: link-free HTML cleaning where a tag is seen, else case and trim."""
    c = _col(c)
    return F.when(has_markup(c), html_to_text_no_links(c)).otherwise(normalize_case_trim(c))
