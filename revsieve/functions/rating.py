"""Rating parsing and sentiment labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revsieve.functions.text import strip_whitespace

POSITIVE, NEUTRAL, NEGATIVE = "positive", "neutral", "negative"
SENTIMENTS = [POSITIVE, NEUTRAL, NEGATIVE]

# Plain decimal numbers (ASCII digits, optional sign, point and exponent) and
# signed infinity: the inputs the script label accepts as numbers.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
INFINITY_PATTERN = r"^[+-]?(inf|infinity)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_rating(c: Column | str) -> Column:
    """Parse rating text to a double, NULL for junk (a tolerant cast).

    Accepts decimal and hexadecimal floating literals with optional ``d``/``f``
    suffix, ``NaN`` and infinities, after trimming ASCII spaces and controls.
    """
    return _col(c).try_cast("double")


def script_rating_value(c: Column | str) -> Column:
    """The number the script label reads: plain decimals and infinities only."""
    s = strip_whitespace(c)
    numeric = s.rlike(DECIMAL_PATTERN) | F.lower(s).rlike(INFINITY_PATTERN)
    return F.when(numeric, s.try_cast("double"))


def _label(v: Column, nan_is_positive: bool) -> Column:
    positive = v >= 4.0
    if nan_is_positive:
        positive = positive | F.isnan(v)
    else:
        positive = positive & ~F.isnan(v)
    return (
        F.when(positive, F.lit(POSITIVE))
        .when(~F.isnan(v) & (v <= 2.0), F.lit(NEGATIVE))
        .otherwise(F.lit(NEUTRAL))
    )


def sentiment_script(c: Column | str) -> Column:
    """Script label: positive from 4, negative up to 2, neutral otherwise (NaN included)."""
    return _label(script_rating_value(c), nan_is_positive=False)


def sentiment(c: Column | str) -> Column:
    """Notebook label: positive from 4 or NaN, negative up to 2, neutral otherwise."""
    return _label(parse_rating(c), nan_is_positive=True)
