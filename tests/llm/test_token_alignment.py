import hashlib
import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from revsieve.llm.queries import aligned_vocabularies
from revsieve.llm.storage import stored
from revsieve.llm.token_alignment import align_tokens, link_agreement


@pytest.fixture(scope="module")
def vocabularies():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def brute_force(texts, vocabularies):
    """Groups and links of each text from the byte range of every token, and the corpus-wide figures from these."""
    tokenizer = Tokenizer.from_file(vocabularies[0])
    tokenizer.encode_special_tokens = True
    model = SentencePieceProcessor(model_file=vocabularies[1])
    byte_of = {c: b for b, c in enumerate_bytes()}
    found = []
    for text in texts:
        whole = b" " + (text or "").encode()
        a = [(i, bytes(byte_of[c] for c in tokenizer.id_to_token(i))) for i in tokenizer.encode(" " + (text or "")).ids]
        b = []
        for i in model.encode(text or ""):
            piece = model.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if piece.startswith("<0x") else piece.replace("▁", " ").encode()))
        if not text or b"".join(x for _, x in a) != whole or b"".join(x for _, x in b) != whole:
            found.append((0, 0, [], []))
            continue
        spans = [ranges(a), ranges(b)]
        cuts = sorted({end for _, _, end in spans[0]} & {end for _, _, end in spans[1]})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= cut) for side in spans))
            start = cut
        links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
        found.append((len(a), len(b), groups, links))
    count = Counter(link for *_, links in found for link in links)
    most = Counter()
    for (_, j), n in count.items():
        most[j] = max(most[j], n)
    return [
        (
            n_a, n_b, len(groups), len(links), sum(count[x] == most[x[1]] for x in links), sum(count[x] for x in links),
            hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "",
        )
        for n_a, n_b, groups, links in found
    ]


def enumerate_bytes():
    """Each byte with the letter that byte-level vocabularies write for it."""
    spare = 256
    for b in range(256):
        if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174:
            yield b, chr(b)
        else:
            yield b, chr(spare)
            spare += 1


def ranges(tokens):
    end, found = 0, []
    for i, piece in tokens:
        found.append((i, end, end + len(piece)))
        end += len(piece)
    return found


def test_equals_brute_force(spark, vocabularies):
    texts = [
        None, "", " ", "two  spaces\n\nand\ttabs ", "İstanbul 日本語 \U0001f600", "<s> <|endoftext|> </s>", "a▁b", "x\x00y",
        "unbelievably misaligned tokenisation", "same words here", "same words here", "nowhitespace" * 200,
    ]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_a int").repartition(3)
    want = dict(enumerate(brute_force(texts, vocabularies)))
    for common in (10**6, 5, 0):
        aligned = stored(align_tokens(df, *vocabularies), "aligned")
        rows = link_agreement(aligned, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"], common).collect()
        digest = lambda groups: hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        got = {r.doc_id: (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, digest(r.groups)) for r in rows}
        assert got == want
    assert link_agreement(stored(align_tokens(df.limit(0), *vocabularies), "none"), ["doc_id"]).count() == 0


def test_odd_table(spark, data_root, vocabularies):
    folder = os.path.join(data_root, "odd")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "text").collect()
    short = [(r.doc_id, r.text) for r in docs if len(r.text or "") < 1000]
    df = spark.createDataFrame(short, "doc_id long, text string")
    aligned = stored(align_tokens(df, *vocabularies), "aligned")
    rows = link_agreement(aligned, ["doc_id", "n_a", "n_b", "n_groups", "n_links"]).collect()
    want = [(key, *row[:6]) for (key, _), row in zip(short, brute_force([t for _, t in short], vocabularies))]
    assert Counter(map(tuple, rows)) == Counter(want)
    assert aligned_vocabularies(spark, folder).count() == len(docs)
