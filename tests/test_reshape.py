from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from revsieve.operators.reshape import zip_explode


def _rows(spark, pairs, mode, **kw):
    df = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "i int, l string, r string")
    out = zip_explode(df, ["l", "r"], mode=mode, position_col="pos", **kw)
    return sorted((r.i, r.pos, r.l, r.r) for r in out.collect())


CASES = [("a, b", "x,y"), ("a,b", "x"), ("a,,c", "x,y,z"), (None, "x"), ("", None)]


def test_longest(spark):
    assert _rows(spark, CASES, "longest") == [
        (0, 1, "a", "x"), (0, 2, "b", "y"),
        (1, 1, "a", "x"), (1, 2, "b", None),
        (2, 1, "a", "x"), (2, 2, "c", "y"), (2, 3, None, "z"),
        (3, 1, None, "x"),
    ]


def test_shortest(spark):
    assert _rows(spark, CASES, "shortest") == [
        (0, 1, "a", "x"), (0, 2, "b", "y"), (1, 1, "a", "x"), (2, 1, "a", "x"), (2, 2, "c", "y"),
    ]


def test_strict(spark):
    assert _rows(spark, CASES, "strict") == [(0, 1, "a", "x"), (0, 2, "b", "y")]


def test_unknown_mode_is_an_error(spark):
    df = spark.createDataFrame([("a", "b")], "l string, r string")
    with pytest.raises(ValueError):
        zip_explode(df, ["l", "r"], mode="longst")


def test_per_column_separator_and_narrow_output(spark):
    df = spark.createDataFrame([("a|b|c", "x,y", "keep")], "l string, r string, o string")
    out = zip_explode(df, ["l", "r"], sep={"l": "|"}, literal={"l": True}, keep_other_cols=False, mode="longest")
    assert out.columns == ["l", "r"]
    assert [tuple(r) for r in out.collect()] == [("a", "x"), ("b", "y"), ("c", None)]


cell = st.one_of(st.none(), st.lists(st.sampled_from(["a", "b", " c ", "", "d e"]), max_size=5).map(",".join))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(cell, cell), min_size=1, max_size=8))
def test_modes_nest_and_count(spark, pairs):
    longest = Counter(_rows(spark, pairs, "longest"))
    shortest = Counter(_rows(spark, pairs, "shortest"))
    strict = Counter(_rows(spark, pairs, "strict"))
    assert not (strict - shortest) and not (shortest - longest)
    for i, (a, b) in enumerate(pairs):
        la = len([t for t in (a or "").split(",") if t.strip(" ")])
        lb = len([t for t in (b or "").split(",") if t.strip(" ")])
        assert sum(1 for r in longest if r[0] == i) == max(la, lb)
        assert sum(1 for r in shortest if r[0] == i) == min(la, lb)
