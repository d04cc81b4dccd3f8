import re
from random import Random

import pytest
from pyspark.sql import functions as F

from revsieve.functions import rating as R
from revsieve.functions import tokens as K
from revsieve.operators import filters


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("s"))).collect()]


POSITIVE = ["4", " 4 ", "4e0", "5", "9", "inf"]
NEUTRAL = ["2.1", "3", "3.9"]
NEGATIVE = ["2", "1", "0", "-1", "-inf"]
JUNK = [None, "", "4,5", "junk", "|"]
SPECIAL = ["NaN", "4d", "0x1p2"]


def test_script_label(spark):
    values = POSITIVE + NEUTRAL + NEGATIVE + JUNK + SPECIAL
    expected = ["positive"] * 6 + ["neutral"] * 3 + ["negative"] * 5 + ["neutral"] * 5 + ["neutral"] * 3
    assert _apply(spark, values, R.sentiment_script) == expected


def test_notebook_label(spark):
    values = POSITIVE + NEUTRAL + NEGATIVE + JUNK + SPECIAL
    expected = ["positive"] * 6 + ["neutral"] * 3 + ["negative"] * 5 + ["neutral"] * 5 + ["positive"] * 3
    assert _apply(spark, values, R.sentiment) == expected


def test_script_label_agrees_with_python_float(spark):
    values = ["4", "+4.", ".5", "1e1", "1E-1", "-Infinity", "INF", "3.99", "2.0000", " 4\t", "１", "1_0", "nan"]

    def py(v):
        try:
            r = float(v)
        except Exception:
            return "neutral"
        if "_" in v or not v.strip().isascii():
            return "neutral"
        return "positive" if r >= 4 else "negative" if r <= 2 else "neutral"

    assert _apply(spark, values, R.sentiment_script) == [py(v) for v in values]


def test_parse_rating(spark):
    got = _apply(spark, ["4", " 4 ", "4.1", "4e0", "4d", "0x1p2", "|", "", "4,1", "junk", None, "9", "Infinity", "-inf"], R.parse_rating)
    assert got[:6] == [4.0, 4.0, 4.1, 4.0, 4.0, 4.0]
    assert got[6:11] == [None] * 5
    assert got[11:] == [9.0, float("inf"), float("-inf")]
    assert _apply(spark, ["NaN"], R.parse_rating)[0] != _apply(spark, ["NaN"], R.parse_rating)[0]


SUSPICIOUS = [
    ("a b c d", True, True),
    ("a b c d e", False, False),
    ("a a a a a", True, True),
    ("a a a a a.", False, False),
    ("a  b  c", False, True),
    ("a\nb\nc\nd\ne", True, False),
    ("", True, True),
    (None, None, None),
]


def test_suspicious_flags(spark):
    values = [s for s, _, _ in SUSPICIOUS]
    assert _apply(spark, values, K.suspicious_space) == [a for _, a, _ in SUSPICIOUS]
    assert _apply(spark, values, K.suspicious_whitespace) == [b for _, _, b in SUSPICIOUS]


def test_word_counts(spark):
    values = ["Good good", "a a a.", "", "  ", "ok,bad,fine", "x　y", None]
    assert _apply(spark, values, K.word_count) == [2, 3, 0, 0, 1, 2, None]
    assert _apply(spark, values, K.distinct_word_count) == [2, 2, 0, 0, 1, 2, None]


def test_packed_names_and_parts(spark):
    values = [" Ana , Zoë,Cy ", "Ana,,Cy", None, "", "a\t, b", ", ,x , ,", " " * 50_000 + "x"]
    assert _apply(spark, values, K.packed_names) == [["Ana", "Zoë", "Cy"], ["Ana", "Cy"], [], [], ["a\t", "b"], ["x"], ["x"]]
    assert _apply(spark, ["", None, " a,b "], K.packed_parts) == [[""], [""], [" a", "b "]]
    random = Random(6)
    cells = ["".join(random.choice(" ,|ab\t") for _ in range(random.randrange(12))) for _ in range(500)]
    for separator in (",", r"\|", ",|ab", " b"):
        expected = [[part.strip(" ") for part in re.split(separator, cell) if part.strip(" ")] for cell in cells]
        assert _apply(spark, cells, lambda c: K.packed_names(c, separator)) == expected


@pytest.mark.parametrize(
    "check,keeps,drops",
    [
        (filters.discount_format_ok, ["5%", "%", "abc%", "5%\n"], ["5", "5% ", None, "5%\n\n", "5%\r"]),
        (filters.user_id_case_ok, ["AB12,CD34", "", "ÀÉ"], ["AB12,cD34", None]),
        (filters.user_name_digits_ok, ["Ana,Bo", "", "Ana٣"], ["Ana,Bo 2", None]),
    ],
)
def test_format_rules(spark, check, keeps, drops):
    assert _apply(spark, keeps + drops, check) == [True] * len(keeps) + [False] * len(drops)


def test_user_id_length_counts_characters(spark):
    values = ["A" * 29, "A" * 28, "é" * 29, None]
    assert _apply(spark, values, filters.user_id_length_ok) == [True, False, True, False]
