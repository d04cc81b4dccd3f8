import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from tokenizers import Tokenizer

from revsieve.llm.slack_packing import fill_windows, fullest_choice, plan_windows


@pytest.fixture(scope="module")
def byte_vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check_windows(rows, texts, vocabulary, capacity):
    """Every id of every document is placed once, and no sequence needs padding."""
    tokenizer = Tokenizer.from_file(vocabulary)
    want = Counter((key, *tokenizer.encode(text or "", add_special_tokens=False).ids, 0) for key, text in texts)
    tokens = sum((len(ids) - 1) * n for ids, n in want.items())
    sequences, pieces = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id, r.doc_tokens].append((r.start, ids))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end == capacity or end < capacity and end & (end - 1) == 0
    assert sum(len(ids) for parts in pieces.values() for _, ids in parts) == tokens
    if len(set(key for key, _ in texts)) == len(texts):
        got = Counter((key, *(i for _, ids in sorted(parts) for i in ids)) for (key, _), parts in pieces.items())
        assert got == want
    return len(sequences), tokens


def test_tables(spark, data_root, byte_vocabulary):
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet")).repartition(5)
        rows = fill_windows(docs, byte_vocabulary).collect()
        used, tokens = check_windows(rows, [(r.doc_id, r.text) for r in docs.collect()], byte_vocabulary, 1024)
        assert used <= tokens // 1024 + 10


def test_odd_texts(spark, byte_vocabulary):
    texts = [None, "", " \n", "İSTANBUL", "a <|endoftext|>  b's", "x  y\n\n z\t", "word " * 5000, "a" * 100_000, "x", "x", "日本  !"]
    df = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, length int, task int")
    check_windows(fill_windows(df, byte_vocabulary, capacity=16).collect(), list(enumerate(texts)), byte_vocabulary, 16)
    repeated = [(None, "no key"), (None, "no key"), (3, "x"), (3, "x")]
    df = spark.createDataFrame(repeated, "doc_id long, text string")
    check_windows(fill_windows(df, byte_vocabulary, capacity=4).collect(), repeated, byte_vocabulary, 4)
    assert fill_windows(df.limit(0), byte_vocabulary).count() == 0


def test_choice_is_the_fullest_one():
    r = random.Random(2)
    for _ in range(200):
        left = {r.randrange(1, 20): r.randrange(1, 4) for _ in range(4)}
        size = r.randrange(1, 40)
        used = fullest_choice(left, size)
        longest = max((n for n in left if n <= size), default=None)
        totals = [
            sum(n * c for n, c in zip(left, copies))
            for copies in product(*(range(c + 1) for c in left.values()))
            if longest is None or copies[list(left).index(longest)]
        ]
        assert all(0 < c <= left[n] for n, c in used.items())
        assert sum(n * c for n, c in used.items()) == (max(t for t in totals if t <= size) if longest else 0)


def test_plans_stay_small_for_any_number_of_pieces():
    r = random.Random(3)
    for _ in range(50):
        counts = {r.randrange(1, 1025): r.choice([1, 3, 100, 10**9]) for _ in range(20)}
        plan = plan_windows(counts, 1024)
        assert len(plan) < 20_000
    counts = {70: 3, 60: 10, 42: 9, 100: 2, 7: 5}
    plan = plan_windows(counts, 100)
    for length, number in counts.items():
        for rank in range(number):
            before = [r for r in plan.tolist() if r[0] == length and r[1] <= rank]
            parts = [(start, size) for _, first, start, size, *_ in before if first == before[-1][1]]
            assert sum(size for _, size in parts) == length
            assert [start for start, _ in parts] == [sum(size for _, size in parts[:i]) for i in range(len(parts))]
