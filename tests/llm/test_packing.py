import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from revsieve.llm.packing import pack_documents, plan_sequences


def check_packing(rows, texts, vocabulary, capacity):
    tokenizer = Tokenizer.from_file(vocabulary)
    want, lengths = Counter(), []
    for key, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            part = np.array(ids[start : start + capacity], "<u4")
            want[key, piece, start, len(part), zlib.crc32(part.tobytes())] += 1
            lengths.append(len(part))
    assert Counter(tuple(r)[:5] for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences), sum(lengths)


def test_tables(spark, data_root, vocabulary):
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(os.path.join(data_root, folder, "documents.parquet")).repartition(5)
        texts = [(r.doc_id, r.text) for r in docs.collect()]
        used, tokens = check_packing(pack_documents(docs, vocabulary).collect(), texts, vocabulary, 4096)
        assert used <= 1.01 * tokens / 4096 + 1


def test_odd_texts(spark, vocabulary):
    texts = [None, "", " \n", "İSTANBUL ΟΔΟΣ", "<|ENDOFTEXT|> x<|endoftext|>Y <|startoftext|><|endoftext|>", "it's <|endoftext|> a'b c é 1234", "word " * 50, "x", "x", "日本語 !?_"]
    rows = [*enumerate(texts), (None, "no key"), (7, "x")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, length int")
    check_packing(pack_documents(df, vocabulary, capacity=16).collect(), rows, vocabulary, 16)
    assert pack_documents(df.limit(0), vocabulary).count() == 0


def test_plans_use_every_length_and_few_sequences():
    r = random.Random(1)
    for make in (lambda: r.randrange(1, 101), lambda: r.randrange(30, 60), lambda: int(min(100, r.lognormvariate(3, 1) + 1))):
        for n in (1, 7, 3000):
            counts = Counter(make() for _ in range(n))
            plan = plan_sequences(counts, 100)
            got = Counter()
            for bins in plan:
                assert bins.free == 100 - sum(length * copies for length, copies in bins.items) >= 0
                for length, copies in bins.items:
                    got[length] += copies * bins.count
            assert got == counts
            bound = max(sum(k * v for k, v in counts.items()) / 100, sum(v for k, v in counts.items() if k > 50))
            assert sum(b.count for b in plan) <= 1.2 * bound + 1
