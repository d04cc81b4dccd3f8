"""Shared pieces of the DuckDB statements that state job results."""

from __future__ import annotations

from revsieve.functions.text import WHITESPACE_CODE_POINTS

# DuckDB expression for the whitespace character set (Python's str.strip set).
WS_CHARS_SQL = "(" + " || ".join(f"chr({cp})" for cp in WHITESPACE_CODE_POINTS) + ")"
# DuckDB (RE2) pattern for one word: a run of non-whitespace characters.
WORD_RE_SQL = (
    r"'[^\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+'"
)
PAYLOAD_SQL = (
    "product_id, product_name, category, discounted_price, actual_price, discount_percentage, "
    "rating, rating_count, about_product, user_id, user_name, review_id, review_title, "
    "review_content, img_link, product_link, source_market"
)

# DuckDB expression: rating text trimmed of ASCII spaces and control characters.
RATING_TRIMMED_SQL = "trim(rating, (" + " || ".join(f"chr({cp})" for cp in range(0, 33)) + "))"
# DuckDB (RE2) pattern for the floating literals a tolerant double cast accepts:
# decimal and hexadecimal literals with optional d/f suffix, NaN and infinities.
FLOAT_LITERAL_RE_SQL = (
    "'^[+-]?((?i:nan|inf|infinity)"
    "|([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?"
    "|0[xX]([0-9a-fA-F]+[.]?[0-9a-fA-F]*|[.][0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?)$'"
)
