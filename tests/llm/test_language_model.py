import math
import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from revsieve.llm import language_model
from revsieve.llm.attention import STRIDE, lay_out, train_attention
from revsieve.llm.language_model import score_texts
from revsieve.llm.subword import bucket


def test_scores_with_any_table_of_common_words(spark, data_root, vocabulary, monkeypatch):
    docs = spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet"))
    low = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    tokens = lambda t: [*re.findall(r"[^\x20\x09-\x0D]+", low(t)), None]
    counts = Counter()
    for r in docs.filter(bucket("doc_id", 5) != 1).collect():
        counts.update(tokens(r.text))
    total = sum(counts.values())
    want = {}
    for r in docs.collect():
        own = tokens(r.text)
        base = sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in own)
        want[r.doc_id] = (len(own), sum(counts[t] > 0 for t in own), total, base)
    scores = []
    for head in (1_000_000, 50):
        monkeypatch.setattr(language_model, "MAX_HEAD_WORDS", head)
        rows = score_texts(docs, bucket("doc_id", 5) != 1, vocabulary, sample_texts=60).collect()
        assert len(rows) == docs.count()
        for r in rows:
            assert tuple(r)[1:4] == want[r.doc_id][:3] and math.isclose(r.base_score, want[r.doc_id][3], rel_tol=1e-9)
            assert r.score < 0
        assert sum(r.score for r in rows) > 1.15 * sum(r.base_score for r in rows)
        scores.append({r.doc_id: r.score for r in rows})
    assert all(math.isclose(s, scores[1][k], rel_tol=1e-4) for k, s in scores[0].items())


def test_every_id_is_scored_once_from_ids_before_it():
    random = np.random.default_rng(0)
    texts = [random.integers(0, 50, n) for n in (1, 2, STRIDE, STRIDE + 1, 5 * STRIDE + 3)] * 6
    targets = lay_out(texts, 51)[2]
    assert np.array_equal(targets[targets >= 0], np.concatenate(texts))
    model = train_attention(texts, np.bincount(np.concatenate(texts), minlength=52), 51)
    start = texts[4][:20]
    every_next = [np.append(start, n) for n in range(52)]
    chances = model.log10_chances(every_next).reshape(52, -1)
    assert np.allclose(chances[:, :-1], model.log10_chances([start]), atol=1e-4)
    assert math.isclose((10 ** chances[:, -1]).sum(), 1, rel_tol=1e-3)


def test_context_beats_shares_of_ids():
    # Made-up ids in which every second one follows from the one before.
    random = np.random.default_rng(1)
    make = lambda: np.stack([x := random.integers(0, 40, 60), x + 40], axis=1).reshape(-1)
    texts = [make() for _ in range(400)]
    counts = np.bincount(np.concatenate(texts), minlength=82)
    model = train_attention(texts, counts, 81)
    fresh = [make() for _ in range(20)]
    shares = np.log10(counts[np.concatenate(fresh)] / counts.sum())
    assert model.log10_chances(fresh).mean() > shares.mean() + 0.25


def test_empty_table_and_nothing_to_learn(spark, vocabulary):
    df = spark.createDataFrame([(1, "a b"), (None, None)], "doc_id long, text string")
    assert score_texts(df.limit(0), F.lit(True), vocabulary).count() == 0
    assert [r.n_known for r in score_texts(df, F.lit(False), vocabulary).collect()] == [0, 0]


def test_a_very_long_word_leaves_other_texts_alone(spark, vocabulary):
    # A made-up text without spaces: one word of more subword ids than 16 bits can count.
    rows = [(1, "the cat sat on the mat"), (2, "\u6c34\u706b" * 20_000), (3, "the dog sat on the cat")]
    df = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    scores = lambda part: {r.doc_id: r.score for r in score_texts(part, F.col("doc_id") == 1, vocabulary).collect()}
    assert math.isclose(scores(df)[3], scores(df.filter("doc_id != 2"))[3], rel_tol=1e-4)


def test_all_texts_are_learned_from(spark, vocabulary):
    # Made-up texts in which every second word follows from the one before; the first fit sees about one of them.
    random = np.random.default_rng(4)
    one, two = ["red", "green", "blue", "white"], ["apple", "river", "stone", "cloud"]
    make = lambda: " ".join(f"{one[i]} {two[i]}" for i in random.integers(0, 4, 60))
    df = spark.createDataFrame([(i, make()) for i in range(600)], "doc_id long, text string").repartition(4)
    rows = score_texts(df, F.col("doc_id") >= 20, vocabulary, sample_texts=1).filter("doc_id < 20").collect()
    per_word = sum(r.score for r in rows) / sum(r.n_tokens for r in rows)
    # Eight equally common words: shares alone give log10(1/8).
    assert per_word > math.log10(1 / 8) + 0.3
