import time

import pytest
from pyspark.sql import functions as F

from revsieve.functions import text as T
from tests import brute_text as ref


def _apply(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("s"))).collect()]


CASES = [
    None,
    "   ",
    "\t Good \n",
    "<br>",
    "A<br>B",
    'See <a href="/x">This</a> now',
    "Fish &amp; chips",
    "<b>Fish</b> &amp; chips",
    "see https://example.com/p",
    "a < b and c > d",
    "<script>x()</script>Hi<!-- note --> <style>p{}</style>there",
    "<P>Caf&eacute; &#169; &amp</P>",
    "Zoë 👍 ₹99",
]


def test_clean_text_table(spark):
    got = _apply(spark, CASES[:9], T.clean_text)
    assert got == [None, None, "good", "", "ab", "see this now", "fish & chips", "fish & chips", "see https://example.com/p"]


def test_html_to_text_no_links_table(spark):
    got = _apply(spark, CASES[:9], T.html_to_text_no_links)
    assert got == [None, "", "good", "", "a b", "see now", "fish & chips", "fish & chips", "see https://example.com/p"]


def test_clean_text_if_html_table(spark):
    got = _apply(spark, CASES[:9], T.clean_text_if_html)
    assert got == [None, "", "good", "", "a b", "see now", "fish &amp; chips", "fish & chips", "see https://example.com/p"]


@pytest.mark.parametrize(
    "fn,brute",
    [
        (T.html_to_text, ref.html_to_text),
        (T.clean_text, ref.clean_text),
        (T.html_to_text_no_links, ref.html_to_text_no_links),
        (T.clean_text_if_html, ref.clean_text_if_html),
    ],
)
def test_matches_python_statement_on_edge_cases(spark, fn, brute):
    assert _apply(spark, CASES, fn) == [brute(v) for v in CASES]


@pytest.mark.parametrize(
    "fn,brute",
    [
        (T.html_to_text, ref.html_to_text),
        (T.clean_text, ref.clean_text),
        (T.html_to_text_no_links, ref.html_to_text_no_links),
        (T.clean_text_if_html, ref.clean_text_if_html),
    ],
)
def test_matches_python_statement_on_table(spark, sf001, fn, brute):
    df = spark.read.parquet(f"{sf001}/review_exports.parquet").select("review_content", "review_title")
    rows = df.select("review_content", fn("review_content").alias("a"), "review_title", fn("review_title").alias("b")).collect()
    for r in rows:
        assert r.a == brute(r.review_content)
        assert r.b == brute(r.review_title)


def test_strip_non_ascii(spark):
    assert _apply(spark, ["Zoë 👍 ₹99", None, "é", "plain\n"], T.strip_non_ascii) == ["Zo  99", None, "", "plain\n"]


def test_strip_non_ascii_is_idempotent(spark):
    once = _apply(spark, CASES, T.strip_non_ascii)
    assert _apply(spark, once, T.strip_non_ascii) == once


def test_count_non_ascii_counts_code_points(spark):
    assert _apply(spark, ["Zoë 👍 ₹99", None, "abc"], T.count_non_ascii) == [3, None, 0]


def test_normalize_case_trim(spark):
    values = ["  Ana , ZOË ", "ΟΔΟΣ", "İ", None, "　x "]
    assert _apply(spark, values, T.normalize_case_trim) == [None if v is None else v.strip().lower() for v in values]
    once = _apply(spark, values, T.normalize_case_trim)
    assert _apply(spark, once, T.normalize_case_trim) == once


def test_is_blank_uses_python_whitespace(spark):
    values = [None, "", " ", " 　", ",,", "x"]
    assert _apply(spark, values, T.is_blank) == [True, True, True, True, False, False]
    assert set(T.WHITESPACE_CHARS) == set(ref.WS)


@pytest.mark.parametrize("unclosed", ["<a>x", "<!--x", "<a ", "<script>", "<a>x</a", "<"])
def test_time_grows_with_length_only(spark, unclosed):
    cell = unclosed * (100_000 // len(unclosed))
    df = spark.createDataFrame([(cell,), (cell + ">",)], "t string")
    df.select(T.clean_text("t")).limit(0).collect()
    began = time.monotonic()
    df.select(T.clean_text_if_html("t"), T.clean_text("t")).collect()
    assert time.monotonic() - began < 8
