import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from revsieve.llm import jaccard_join
from revsieve.llm.jaccard_join import similar_documents


def brute_components(rows):
    """All pairs compared on word tuples."""
    sets = {}
    for key, text in rows:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()
    smallest = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and smallest[b] < smallest[a]:
                    smallest[a], changed = smallest[b], True
    links = lambda a: sum(100 * len(sets[a] & s) >= 80 * len(sets[a] | s) > 0 for b, s in sets.items() if a != b)
    return {k: (len(sets[k]), smallest[k], links(k)) for k in sets}


def edited_copies(seed, n):
    """Made-up texts: chains of copies with a few words changed, a shared passage, odd rows."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(4))
    passage = " ".join(word() for _ in range(40))
    texts = []
    for _ in range(n):
        if texts and r.random() < 0.7:
            found = r.choice(texts).split(" ")
            for _ in range(r.randrange(0, 5)):
                found[r.randrange(len(found))] = word()
            texts.append(" ".join(found))
        else:
            texts.append(" ".join(word() for _ in range(r.randrange(20, 120))) + (" " + passage) * r.randrange(2))
    odd = [None, "", " \t\n", "one two", "One  TWO", "one two three four five", "Ünïcode", "x", "x " * 300]
    return list(enumerate([*texts, *odd, texts[0], texts[0].upper()]))


@pytest.mark.parametrize("block", [4000, 20])
def test_components_equal_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(jaccard_join, "BLOCK_CLASSES", block)
    rows = edited_copies(5, 150)
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.n_links) for r in got} == brute_components(rows)
    assert len(got) == len(rows)


def test_repeated_rows_null_keys_and_empty_table(spark):
    rows = [(3, "a b c d e f", 1), (3, "a b c d e f", 1), (None, "a b c d e f", 2), (None, "q r", 2), (5, None, 3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, component long")
    got = Counter(tuple(r) for r in similar_documents(df).collect())
    assert got == {(3, 2, 3, 2): 2, (None, 2, 3, 2): 1, (None, 1, None, 0): 1, (5, 0, 5, 0): 1}
    assert similar_documents(df.limit(0)).count() == 0


def test_tables_loaded_twice_and_near_copies_without_a_key(spark):
    """Every row is compared under a number of its own; a component then has its rows' smallest key."""
    rows = [(None if i % 3 == 0 else i // 2, text) for i, text in edited_copies(8, 90)] * 2
    want = brute_components([(number, text) for number, (_, text) in enumerate(rows)])
    keys = {}
    for number, (_, component, _) in want.items():
        keys.setdefault(component, []).append(rows[number][0])
    smallest = {c: min((k for k in found if k is not None), default=None) for c, found in keys.items()}
    expected = Counter((rows[i][0], n, smallest[c], links) for i, (n, c, links) in want.items())
    got = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(tuple(r) for r in got) == expected


def test_comparing_two_blocks_keeps_no_answers():
    """Made-up near copies, half on each side: what a comparison holds must not grow with their pairs."""
    r = np.random.default_rng(3)
    base = r.integers(0, 2**63, 40, dtype=np.uint64)
    peaks = []
    for n in (600, 1200):
        sets = [np.unique(np.where(r.random(40) < 0.1, r.integers(0, 2**63, 40, dtype=np.uint64), base)) for _ in range(n)]
        tracemalloc.start()
        jaccard_join.link_family(list(range(n)), sets, [1] * n, [i % 2 for i in range(n)], 80)
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
    assert peaks[1] < 2.5 * peaks[0]
