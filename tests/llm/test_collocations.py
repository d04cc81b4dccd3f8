import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from revsieve.llm.collocations import RANKED, count_pairs, cut_score, mine_collocations


def brute_force(rows, least=10, top=2000):
    """All phrases of up to three words counted in plain Python."""
    fold = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    count, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(fold)):
            found = tuple(re.findall("[^ \t]+", piece))
            words[lang] += len(found)
            for size in (1, 2, 3):
                count[lang].update(found[i : i + size] for i in range(len(found) - size + 1))
    result = {}
    for lang, f in count.items():
        chosen, longer = [], Counter()
        for phrase, a in f.items():
            if len(phrase) == 3 and a >= least:
                for inner in (phrase[:2], phrase[1:]):
                    longer[inner] = max(longer[inner], a)
        for phrase, a in f.items():
            if len(phrase) == 1 or a < least or 100 * longer[phrase] >= 50 * a:
                continue
            cuts = [(10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            chosen.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(chosen)[:top], 1):
            result[lang, rank] = (phrase.decode(), -a, left, right, words[lang], -score)
    return result


def found(df, **options):
    rows = mine_collocations(df, **options).collect()
    assert len(rows) == len({(r.lang, r.rank) for r in rows})
    return {(r.lang, r.rank): (r.phrase, r.a, r.l, r.r, r.n, r.score) for r in rows}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, data_root, folder):
    docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet")).repartition(4)
    want = brute_force([(r.lang, r.text) for r in docs.collect()])
    assert len(want) > 100
    assert found(docs) == want


def test_unranked_words_and_odd_texts(spark, words):
    random = np.random.default_rng(4)
    rows = [(None, None), ("en", ""), (None, "no phrase"), ("en", " . \t!"), ("xx", "É é a\x00b ") , ("xx", "É É É É É É É É É É É É")]
    rows += [(str(random.choice(["en", "de"])), " ".join(random.choice([*words[:5], "Of", "of,", "the\n"], 30))) for _ in range(60)] * 2
    df = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, text string, n int, id int").repartition(3)
    want = brute_force(rows, top=40)
    for ranked in (RANKED, 3, 0):
        assert found(df, ranked=ranked, top=40) == want
    assert found(df.limit(0)) == {}


def test_dense_and_thin_tiles():
    random = np.random.default_rng(5)
    left = np.concatenate((random.integers(0, 400, 90_000), random.integers(0, RANKED, 5000), random.integers(-9, 9, 5000)))
    right = np.concatenate((random.integers(0, 400, 90_000), random.integers(0, RANKED, 5000), random.integers(-9, 9, 5000)))
    a, b, n = count_pairs(left, right)
    assert len(a) == len({*zip(a.tolist(), b.tolist())})
    assert dict(zip(zip(a.tolist(), b.tolist()), n.tolist())) == Counter(zip(left.tolist(), right.tolist()))


def test_scores_are_exact_for_huge_counts(spark):
    cases = [(10, 10, 10), (3 * 10**12 + 7, 4 * 10**12 + 1, 3 * 10**12 + 11), (999_999_999_999, 10**12, 999_999_999_999)]
    rows = spark.createDataFrame(cases, "a long, l long, r long").select("a", "l", "r", cut_score("a", "l", "r").alias("s")).collect()
    assert [r.s for r in rows] == [10**6 * r.a * r.a // (r.l * r.r) for r in rows]
