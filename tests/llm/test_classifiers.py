import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa

from revsieve.llm.language_id import identify_language, least_score
from revsieve.llm.quality_classifier import score_quality
from revsieve.llm.subword import BUCKETS, TextModel, _features, bucket
from revsieve.llm.words import text_blocks


def test_language_of_held_out_documents(spark, data_root):
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet"))
        rows = identify_language(docs, docs.filter(bucket("doc_id", 5) != 0), ["doc_id", "text", "lang"], 100).collect()
        assert len(rows) == docs.count()
        for r in rows:
            empty = not any(map(str.isalpha, r.text or ""))
            assert (r.lang_pred == "und") == empty and (not empty or r.rejected) and 0 <= r.score <= 1
        known = [r for r in rows if r.lang and r.lang_pred != "und"]
        assert sum(r.lang == r.lang_pred for r in known) > 0.97 * len(known)
        assert sum(r.rejected for r in known) < 0.01 * len(known)


def test_quality_of_held_out_documents(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")).select("doc_id", "text")
    labels = spark.read.parquet(os.path.join(data_root, "sf0.1", "labels.parquet"))
    scores = score_quality(docs, labels.filter(bucket("doc_id", 4) != 2), per_class=400)
    rows = scores.join(labels, "doc_id").filter(bucket("doc_id", 4) == 2).collect()
    assert sum(r.predicted == r.quality for r in rows) > 0.97 * len(rows)
    assert all(r.predicted == (r.score >= 0.7) for r in rows)


def test_odd_rows_and_missing_labels(spark):
    r = random.Random(3)
    # Made-up texts of two alphabets.
    make = lambda letters: " ".join("".join(r.choice(letters) for _ in range(5)) for _ in range(30))
    rows = [(i, make("abcde") if i % 2 else make("vwxyz"), "ab" if i % 2 else "vz") for i in range(60)]
    df = spark.createDataFrame([*rows, (None, "vwx zyx", None), (61, None, "ab"), (62, "12 %", "ab")], "doc_id long, text string, lang string")
    got = {r.doc_id: r.lang_pred for r in identify_language(df, df).collect()}
    assert got[0] == "vz" and got[1] == "ab" and got[61] == got[62] == "und" and got[None] == "vz"
    assert {r.lang_pred for r in identify_language(df, df.limit(0)).collect()} == {"und"}
    assert identify_language(df.limit(0), df).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_quality(df, labels).collect()} == {0.5}
    assert score_quality(df.limit(0), labels).count() == 0


def test_many_languages(spark):
    r = random.Random(5)
    # Made-up languages: each has twelve words of its own.
    letters = "abcdefghijklmnopqrstuvwxyz"
    words = [["".join(r.choices(letters, k=6)) for _ in range(12)] for _ in range(250)]
    make = lambda n: " ".join(r.choices(words[n], k=30))
    rows = [(i, make(i % 250), f"l{i % 250}") for i in range(15_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_language(df.filter("doc_id < 250"), df.filter("doc_id >= 250")).collect()
    assert len(found) == 250 and all(x.lang_pred == f"l{x.doc_id}" for x in found)


def test_memory_does_not_grow_with_classes():
    random = np.random.default_rng(6)
    text = bytes(random.choice(np.frombuffer(b"abcdefgh  ", np.uint8), 500_000)).decode()
    (_, block), = text_blocks(pa.array([text]), fold_case=True)
    few, many = (
        TextModel(list(range(n)), random.random((BUCKETS + 1, n), np.float32), np.zeros(n, np.float32), 1.0, True) for n in (2, 200)
    )
    few.probabilities(block)
    tracemalloc.start()
    chances = many.probabilities(block)
    assert tracemalloc.get_traced_memory()[1] < 200e6
    tracemalloc.stop()
    ids = np.concatenate([ids for ids, _ in _features(block, True)])
    mean = many.table[ids].mean(axis=0, dtype=np.float64)
    assert np.allclose(chances[0], np.exp(mean) / np.exp(mean).sum())


def test_rejection_follows_the_scores_of_right_answers(spark):
    r = random.Random(4)
    # Made-up texts: two alphabets to learn, and a third one that must not pass as either.
    make = lambda letters: " ".join("".join(r.choice(letters) for _ in range(5)) for _ in range(30))
    rows = [(i, make("abcde") if i % 2 else make("vwxyz"), "ab" if i % 2 else "vz") for i in range(200)]
    df = spark.createDataFrame([*rows, *((i, make("klmno"), None) for i in range(200, 220))], "doc_id long, text string, lang string")
    got = identify_language(df, df).collect()
    assert all(x.rejected for x in got if x.doc_id >= 200)
    assert sum(x.rejected for x in got if x.doc_id < 200) <= 10
    close = spark.range(2000).selectExpr("'a' label", "'a' lang_pred", "0.35 + id / 4000 score")
    assert abs(least_score(close, "label") - 0.35) < 0.001
