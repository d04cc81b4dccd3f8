import math
from collections import Counter, defaultdict

from revsieve.functions.rating import parse_rating
from revsieve.plans import pipeline_queries as PQ
from revsieve.plans import report_queries as RQ
from revsieve.plans import row_queries as Q
from revsieve.sources.tables import review_exports


def _rows(spark, path, *cols):
    return review_exports(spark, path).select(*cols).collect()


def _top(cat):
    return None if cat is None else cat.split("|", 1)[0]


def test_distinct_reviewers_within_five_percent(spark, sf001):
    exact = defaultdict(set)
    for r in _rows(spark, sf001, "category", "user_id"):
        exact[_top(r.category)].update(t.strip(" ") for t in (r.user_id or "").split(",") if t.strip(" "))
    got = {r.top_category: r.reviewers for r in RQ.approx_distinct_reviewers(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, ids in exact.items():
        assert abs(got[k] - len(ids)) <= 0.05 * len(ids)


def test_rating_quantiles_rank_within_one_percent(spark, sf001):
    df = review_exports(spark, sf001).select("category", parse_rating("rating").alias("v"))
    values = defaultdict(list)
    for r in df.collect():
        if r.v is not None and math.isfinite(r.v):
            values[_top(r.category)].append(r.v)
    got = {r.top_category: r for r in RQ.approx_rating_quantiles(spark, sf001).collect()}
    assert set(got) == set(values)
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[k].rated == n
        for p, q in [(0.25, got[k].q25), (0.5, got[k].q50), (0.75, got[k].q75)]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            assert ranks and min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_frequent_products(spark, sf001):
    rows = _rows(spark, sf001, "product_id")
    n = len(rows)
    counts = Counter(r.product_id for r in rows if r.product_id is not None)
    got = {r.product_id: r.rows for r in RQ.frequent_products(spark, sf001).collect()}
    for p, c in counts.items():
        if c >= 0.01 * n:
            assert p in got
        if c < 0.009 * n:
            assert p not in got
    for p, c in got.items():
        assert abs(c - counts[p]) <= 0.001 * n


def test_rating_label_table(spark, sf001):
    got = {r.rating: r for r in RQ.rating_label_table(spark, sf001).collect()}
    counts = Counter(r.rating for r in _rows(spark, sf001, "rating"))
    assert {k: v.rows for k, v in got.items()} == dict(counts)
    assert all(v.script_label == v.notebook_label or v.rating.strip() in ("NaN",) or "d" in v.rating.lower() or "x" in v.rating.lower() for v in got.values() if v.rating)


def test_preview_rows_are_distinct_table_rows(spark, sf001):
    sample = Q.preview_rows(spark, sf001).collect()
    assert len(sample) == 5
    keys = {(r.export_file, r.row_in_file) for r in sample}
    assert len(keys) == 5
    table = {(r.export_file, r.row_in_file): r for r in _rows(spark, sf001, "export_file", "row_in_file", "product_id", "rating", "review_content")}
    for r in sample:
        assert tuple(table[(r.export_file, r.row_in_file)]) == tuple(r)


def test_label_counts_per_file(spark, sf001):
    labelled = PQ.labelled_by_file(spark, sf001).collect()
    exp = Counter((r.export_file, r.sentiment) for r in labelled)
    sus = Counter((r.export_file, r.sentiment) for r in labelled if r.suspicious_review)
    got = {(r.export_file, r.sentiment): (r.reviews, r.suspicious) for r in PQ.label_counts_per_file(spark, sf001).collect()}
    assert got == {k: (v, sus[k]) for k, v in exp.items()}
