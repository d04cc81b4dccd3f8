import os
import re
from collections import Counter

from revsieve.llm import decontamination
from revsieve.llm.decontamination import contained_items, without_leaks


def shingles(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def brute_pairs(docs, items):
    sets = {(i, t): shingles(t) for i, t in items}
    out = Counter()
    for d, text in docs:
        own = shingles(text)
        for (i, _), wanted in sets.items():
            if wanted and 100 * len(own & wanted) >= 80 * len(wanted):
                out[d, i, len(wanted), len(own & wanted)] += 1
    return out


def test_equals_all_pairs_on_tables(spark, data_root, monkeypatch):
    monkeypatch.setattr(decontamination, "ITEMS_PER_BLOCK", 30)
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet"))
        items = spark.read.parquet(os.path.join(data_root, folder, "benchmark.parquet"))
        want = brute_pairs([(r.doc_id, r.text) for r in docs.collect()], {(r.item_id, r.text) for r in items.collect()})
        assert Counter(tuple(r) for r in contained_items(docs, items).collect()) == want and want
        leaked = {d for d, *_ in want}
        kept = without_leaks(docs, items)
        assert kept.columns == docs.columns
        assert Counter(r.doc_id for r in kept.collect()) == Counter(
            r.doc_id for r in docs.collect() if r.doc_id not in leaked
        )


def test_passages_at_any_place_and_odd_rows(spark, words):
    # Made-up passages of every length, inside a very long text.
    filler = [f"{w}{i}" for i in range(4000) for w in words]
    items = [(n, " ".join(f"q{n}x{j}" for j in range(n))) for n in (1, 4, 5, 6, 9, 13, 30, 77, 300)]
    items += [(500, None), (501, ""), (502, "q30x0 q30x1 q30x2 other")]
    docs = [(n, " ".join([*filler[: 97 * n], (text or "").upper(), *filler[97 * n :]])) for n, text in items]
    docs += [(900, None), (901, ""), (902, items[1][1]), (903, items[0][1]), (None, items[7][1])]
    docs_df = spark.createDataFrame(docs, "doc_id long, text string")
    items_df = spark.createDataFrame(items, "item_id long, text string")
    want = brute_pairs(docs, items)
    assert Counter(tuple(r) for r in contained_items(docs_df, items_df).collect()) == want
    assert {5, 6, 9, 13, 30, 77, 300, 902, 903, None} == {d for d, *_ in want}
    assert contained_items(docs_df.limit(0), items_df).count() == 0
    assert contained_items(docs_df, items_df.limit(0)).count() == 0
    assert without_leaks(docs_df, items_df.limit(0)).count() == len(docs)
