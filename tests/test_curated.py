import re
from collections import Counter, defaultdict
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from revsieve.operators.curate import CURATED_COLUMNS, upsert_curated
from revsieve.plans import curated_queries as CQ
from revsieve.plans import pipeline_queries as PQ
from revsieve.sources.curated_table import CuratedTable
from revsieve.sources.tables import review_exports
from tests import brute_text as ref

VALUES = [c for c in CURATED_COLUMNS if c not in ("review_id", "export_file")]
LABELLED = "review_id string, export_file string, file_modified timestamp, " + ", ".join(
    f"{c} {'boolean' if c == 'suspicious_review' else 'string'}" for c in VALUES
)


def table_at(labelled, time=None, without=()):
    """The curated table from the files up to a time, as {review id: row}."""
    best = {}
    for r in labelled:
        if r.review_id is None or r.export_file in without or time and r.file_modified > time:
            continue
        text = [r[c].encode() for c in ("review_content", "review_title", "user_id", "user_name", "rating")]
        newer = (r.file_modified, r.export_file.encode())
        held = best.get(r.review_id)
        if held is None or newer > held[0] or newer == held[0] and (text, r.suspicious_review) < held[1]:
            best[r.review_id] = newer, (text, r.suspicious_review), r
    return {key: tuple(r[c] for c in CURATED_COLUMNS) for key, (*_, r) in best.items()}


def stored(table):
    rows = table.reviews().collect()
    assert len({r.review_id for r in rows}) == len(rows)
    return {r.review_id: tuple(r) for r in rows}


def made_up_files(spark):
    """Labelled rows of four files that share reviews; texts made up for the test."""
    rows = []
    for name, day, texts in [
        ("b", 2, {"r1": "old", "r2": "same", "r3": "gone later"}),
        ("a", 1, {"r1": "older", "r4": "only here"}),
        ("d", 3, {"r1": "new", "r2": "same"}),
        ("c", 3, {"r1": "same day, smaller path", "r5": "x"}),
    ]:
        for key, text in texts.items():
            rows.append((key, name, datetime(2026, 1, day), "4", False, "U", "n", "t", text, "positive"))
    rows.append((None, "a", datetime(2026, 1, 1), "4", False, "U", "n", "t", "no id", "positive"))
    return spark.createDataFrame(rows, LABELLED)


def test_merge_replay_and_retract(spark, tmp_path):
    labelled = made_up_files(spark)
    rows = labelled.collect()
    table = CuratedTable(spark, str(tmp_path / "table"), buckets=3)
    assert stored(table) == {}
    for name in ("d", "a", "c", "b", "a"):
        table.merge(labelled.where(F.col("export_file") == name), [name])
    assert stored(table) == table_at(rows)
    # File d comes again without r1: the review returns to the version of the next file.
    table.merge(labelled.where("export_file = 'd' and review_id = 'r2'"), ["d"])
    left = [r for r in rows if (r.export_file, r.review_id) != ("d", "r1")]
    assert stored(table) == table_at(left)
    table.merge(labelled, ["a", "b", "c", "d"])
    for _ in range(2):
        table.retract("d")
        assert stored(table) == table_at(rows, without="d")
    table.retract("never merged")
    table.merge(labelled, ["d", "a"])
    assert stored(table) == table_at(rows, without="d")
    for name in "abc":
        table.retract(name)
    assert stored(table) == {}


def test_newest_file_is_one_that_the_table_names(spark, tmp_path):
    labelled = made_up_files(spark)
    table = CuratedTable(spark, str(tmp_path / "table"))
    assert table.newest_file() is None
    # All reviews of file c except r5 are won by file d.
    for files, newest in ((["a", "b"], "b"), (["c"], "c"), (["d"], "d")):
        table.merge(labelled.where(F.col("export_file").isin(files)), files)
        assert table.newest_file() == newest


def test_a_failed_merge_leaves_the_table_as_it_was(spark, tmp_path):
    labelled = made_up_files(spark)
    table = CuratedTable(spark, str(tmp_path / "table"))
    table.merge(labelled, ["a", "b", "c", "d"])
    before = stored(table)
    broken = labelled.withColumn("rating", F.raise_error(F.lit("made to fail")).cast("string"))
    with pytest.raises(Exception, match="made to fail"):
        table.merge(broken, ["a", "b"])
    assert stored(table) == before


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_table_history_and_retraction_equal_brute_force(spark, data_root, scale):
    path = f"{data_root}/{scale}"
    labelled = PQ.labelled_by_file(spark, path).collect()
    whole = table_at(labelled)
    assert {r.review_id: tuple(r) for r in CQ.upsert_curated_reviews(spark, path).collect()} == whole

    history = defaultdict(list)
    for r in CQ.curated_review_history(spark, path).collect():
        history[r.review_id].append((r.valid_from, r.valid_to, tuple(r[c] for c in VALUES)))
    times = sorted({r.file_modified for r in labelled})
    expected = defaultdict(list)
    for time in times:
        for key, row in table_at(labelled, time).items():
            periods, values = expected[key], row[2:]
            if not periods or periods[-1][2] != values:
                if periods:
                    periods[-1] = (periods[-1][0], time, periods[-1][2])
                periods.append((time, None, values))
    assert {k: sorted(v, key=lambda p: p[0]) for k, v in history.items()} == dict(expected)

    newest = max((r.file_modified, r.export_file) for r in labelled if r.export_file in {row[1] for row in whole.values()})[1]
    got = {r.review_id: tuple(r) for r in CQ.retract_export_file(spark, path).collect()}
    assert got == table_at(labelled, without=[newest]) != whole


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_category_report_equals_brute_force(spark, data_root, scale):
    path = f"{data_root}/{scale}"
    curated = {(r.export_file, r.review_id): r for r in PQ.upsert_curated_reviews(spark, path).collect()}
    belongs = defaultdict(set)
    belongs[0, ""] = set(curated)
    for row in review_exports(spark, path).select("export_file", "category", "review_id").collect():
        ids = re.sub("[^\x00-\x7f]", "", row.review_id or "").split(",")
        for key in {(row.export_file, i.strip(" ")) for i in ids} & set(curated):
            levels = [] if row.category is None else row.category.split("|")
            for n in range(1, len(levels) + 1):
                belongs[n, "|".join(levels[:n])].add(key)
    expected = {}
    for place, keys in belongs.items():
        n = Counter(curated[k].sentiment for k in keys)
        suspicious = sum(curated[k].suspicious_review for k in keys)
        expected[place] = (len(keys), n["positive"], n["neutral"], n["negative"], suspicious)
    rows = CQ.category_review_report(spark, path).collect()
    assert len(rows) == len(expected) > 3
    assert {(r.level, r.path): tuple(r)[2:] for r in rows} == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_word_profile_equals_plain_computation(spark, data_root, scale):
    path = f"{data_root}/{scale}"
    reviews = [(r.sentiment, set(re.findall(f"[^{re.escape(ref.WS)}]+", r.review_content))) for r in PQ.upsert_curated_reviews(spark, path).collect()]
    total, held = Counter(s for s, _ in reviews), defaultdict(Counter)
    for sentiment, found in reviews:
        for word in found:
            held[word][sentiment] += 1
    rows = {r.word: r for r in CQ.sentiment_word_profile(spark, path).collect()}
    assert set(rows) == set(held)
    for word, n in held.items():
        score, number = 0.0, sum(n.values())
        for sentiment, all_of_it in total.items():
            for observed, share in ((n[sentiment], number), (all_of_it - n[sentiment], len(reviews) - number)):
                wanted = all_of_it * share / len(reviews)
                score += (observed - wanted) ** 2 / wanted if wanted else 0
        row = rows[word]
        assert (row.positive, row.neutral, row.negative) == (n["positive"], n["neutral"], n["negative"])
        assert row.score == pytest.approx(score if len(total) > 1 else 0, abs=1e-6)


def test_one_version_rule_for_stored_and_computed_tables(spark):
    labelled = made_up_files(spark)
    assert {r.review_id: tuple(r) for r in upsert_curated(labelled).collect()} == table_at(labelled.collect())
