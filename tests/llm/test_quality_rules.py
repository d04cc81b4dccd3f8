import math
import os
import re
import time
from collections import Counter

from revsieve.llm.quality_rules import certified_cutoff, judge_documents, risk_bound


def brute_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {i + j for i in range(len(words) - 2) if runs[tuple(words[i : i + 3])] > 1 for j in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(again)


def test_counts_equal_plain_python(spark, data_root):
    for folder in ("sf0.001", "odd"):
        docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet"))
        labels = spark.read.parquet(os.path.join(data_root, folder, "labels.parquet"))
        texts = Counter((r.doc_id, *brute_counts(r.text)) for r in docs.collect())
        rows = judge_documents(docs, labels).collect()
        assert Counter(tuple(r)[:6] for r in rows) == texts
        for r in rows:
            failed = r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words
            assert r.base_failed == failed and not (failed and r.kept)


def test_odd_texts(spark):
    texts = [None, "", " \n\n ", "a b c a b c", "é|é\né|é\n x", "A\na\nA", "one\r\none", "x y z x y z " * 3000]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = {r.doc_id: tuple(r)[1:6] for r in judge_documents(rows, labels).collect()}
    assert got == {i: brute_counts(t) for i, t in enumerate(texts)}
    assert judge_documents(rows.limit(0), labels).count() == 0


def test_risk_bound_is_the_exact_binomial_one():
    assert math.isclose(risk_bound(0, 100, 0.05), 1 - 0.05 ** (1 / 100), rel_tol=1e-9)
    p = risk_bound(3, 200, 0.01)
    assert math.isclose(sum(math.comb(200, k) * p**k * (1 - p) ** (200 - k) for k in range(4)), 0.01, rel_tol=1e-6)


def test_risk_bound_of_many_labels_is_quick():
    start = time.perf_counter()
    bound = risk_bound(1_000_000, 100_000_000, 0.005)
    assert time.perf_counter() - start < 1
    # The binomial distribution is nearly normal here.
    assert math.isclose(bound, 0.01 + 2.5758 * math.sqrt(0.01 * 0.99 / 1e8), rel_tol=1e-5)


def test_rates_of_a_stratum_share_its_risk(spark):
    """Each rate alone could reject 1.2 % of the good texts, which is within 2 %; all three together could not."""
    words = lambda i: [f"w{i}x{j}" for j in range(80)]
    faults = [
        lambda w: " ".join(f"{x}%%" for x in w),
        lambda w: " ".join(w) + "\nsame\nsame\nsame\nsame",
        lambda w: " ".join(x * 5 for x in w),
    ]
    # Made-up texts: 3,000 good ones, of which each fault marks 36, and 3,000 poor ones with a fault each.
    good = [faults[i % 3](words(i)) if i < 108 else " ".join(words(i)) for i in range(3000)]
    poor = [faults[i % 3](words(i)) for i in range(3000, 6000)]
    docs = spark.createDataFrame(list(enumerate(good + poor)), "doc_id long, text string").repartition(4)
    labels = docs.selectExpr("doc_id", "int(doc_id < 3000) as quality")
    rejected = judge_documents(docs, labels).filter("not kept and doc_id < 3000").count()
    assert rejected <= 0.02 * len(good)


def test_cutoffs_stop_at_the_accepted_risk():
    assert certified_cutoff([3, 2, 1], [0, 0, 500], [10, 40, 90], 1000, 0.02, 0.01) == 2
    assert certified_cutoff([3, 2, 1], [0, 0, 0], [10, 40, 90], 50, 0.02, 0.01) is None


def test_certified_cutoffs_reject_marked_junk_only(spark):
    # Made-up texts: plain sentences, and the same with a symbol after every word.
    plain = [" ".join(f"w{i}x{j}" for j in range(80)) for i in range(800)]
    junk = [" ".join(f"w{i}x{j}%%" for j in range(80)) for i in range(200)]
    docs = spark.createDataFrame(list(enumerate(plain + junk)), "doc_id long, text string")
    labels = docs.selectExpr("doc_id", "int(doc_id < 800) as quality")
    assert {r.doc_id for r in judge_documents(docs, labels).filter("kept").collect()} == set(range(800))
