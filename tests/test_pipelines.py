from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from revsieve.functions.text import digest
from revsieve.plans import pipeline_queries as PQ
from revsieve.plans import pipelines
from revsieve.sources import landing
from revsieve.sources.tables import landing_files, review_exports
from tests import brute_pipeline as refp
from tests import brute_text as ref

LISTED = ["rating", "suspicious_review", *refp.PACKED]


def _exports_pdf(spark, path):
    return review_exports(spark, path).toPandas().astype(object).where(lambda d: d.notna(), None)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_full_clean_matches_brute_force(spark, data_root, scale):
    path = f"{data_root}/{scale}"
    latest = landing.latest_export_file(landing_files(spark, path)).first()["file_path"]
    pdf = _exports_pdf(spark, path)
    expected = refp.clean_full(pdf[pdf.export_file == latest])
    got = PQ.clean_reviews_full(spark, path)
    assert Counter(tuple(sorted(r.asDict().items())) for r in got.collect()) == Counter(
        tuple(sorted(r.items())) for r in expected
    )


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_basic_clean_and_its_preview_match_brute_force(spark, data_root, scale):
    path = f"{data_root}/{scale}"
    latest = landing.latest_export_file(landing_files(spark, path)).first()["file_path"]
    pdf = _exports_pdf(spark, path)
    cleaned = refp.clean_basic(pdf[pdf.export_file == latest].to_dict("records"))
    expected = Counter(tuple(r[c] for c in pipelines.BASIC_COLUMNS) for r in cleaned)
    assert Counter(map(tuple, PQ.clean_reviews_basic(spark, path).collect())) == expected
    preview = [tuple(r) for r in PQ.clean_stage_preview(spark, path, show=False).collect()]
    assert len(set(preview)) == len(preview) == min(5, len({t[:2] for t in expected}))
    assert set(preview) <= set(expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_backfill_equals_each_file_alone(spark, data_root, scale):
    path = f"{data_root}/{scale}"
    valid = [r.file_path for r in PQ.valid_export_files(spark, path).collect()]
    pdf = _exports_pdf(spark, path)
    expected = Counter()
    for f in valid:
        for r in refp.clean_full(pdf[pdf.export_file == f]):
            expected[(f, *[r[c] for c in LISTED], refp.label(r["rating"]))] += 1
    got = Counter(tuple(r) for r in PQ.labelled_reviews_backfill(spark, path).collect())
    assert got == expected


def test_curated_upsert_matches_brute_force(spark, sf001):
    labelled = PQ.labelled_by_file(spark, sf001).toPandas()
    best = {}
    for r in labelled.to_dict("records"):
        if r["review_id"] is None:
            continue
        order = (
            -pd.Timestamp(r["file_modified"]).value,
            tuple(-b for b in r["export_file"].encode()),
            *[r[c].encode() for c in ["review_content", "review_title", "user_id", "user_name", "rating"]],
            r["suspicious_review"],
        )
        cur = best.get(r["review_id"])
        if cur is None or order < cur[0]:
            best[r["review_id"]] = (order, r)
    got = {r.review_id: r for r in PQ.upsert_curated_reviews(spark, sf001).collect()}
    assert set(got) == set(best)
    for rid, (_, r) in best.items():
        g = got[rid]
        assert (g.export_file, g.review_content, g.review_title, g.user_id, g.rating, g.sentiment) == (
            r["export_file"], r["review_content"], r["review_title"], r["user_id"], r["rating"], r["sentiment"]
        )


def test_curated_upsert_is_order_independent_and_idempotent(spark, sf001):
    labelled = PQ.labelled_by_file(spark, sf001).cache()
    from revsieve.operators.curate import upsert_curated

    once = upsert_curated(labelled)
    twice = upsert_curated(labelled.unionByName(labelled.where(F.col("export_file") > "")))
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    labelled.unpersist()


def test_clean_basic_rows(spark):
    df = spark.createDataFrame(
        [("f", 1, "<br>"), ("f", 2, "   "), ("f", 3, None), ("f", 4, "A<br>B c d e"), ("f", 5, "Nice  one")],
        "export_file string, row_in_file long, review_content string",
    )
    got = {r.row_in_file: (r.review_content, r.suspicious_review) for r in pipelines.clean_basic(df).collect()}
    assert got == {1: ("", True), 4: ("ab c d e", True), 5: ("nice  one", True)}


def test_digest_tells_rows_apart(spark):
    rows = [("ab", "c"), ("a", "bc"), ("", None), (None, ""), (None, None), ("", ""), ("-", "-"), ("1:a", None), ("ab", "c")]
    df = spark.createDataFrame(rows, "a string, b string")
    assert df.select(digest(["a", "b"])).distinct().count() == len(set(rows))


def test_missing_required_column_is_an_error(spark):
    df = spark.createDataFrame([("x",)], "rating string")
    with pytest.raises(ValueError, match="discount_percentage"):
        pipelines.clean_full(df)


def test_length_by_sentiment(spark, sf001):
    labelled = PQ.labelled_by_file(spark, sf001).select("sentiment", "review_content").toPandas()
    import re

    labelled["n"] = labelled.review_content.map(lambda t: len(re.findall("[^" + re.escape(ref.WS) + "]+", t)))
    exp = labelled.groupby("sentiment").n.agg(["count", "min", "max", "mean"])
    got = {r.sentiment: r for r in PQ.text_length_by_sentiment(spark, sf001).collect()}
    for s, row in exp.iterrows():
        assert (got[s].reviews, got[s].min_words, got[s].max_words) == (row["count"], row["min"], row["max"])
        assert abs(got[s].mean_words - row["mean"]) < 1e-9
