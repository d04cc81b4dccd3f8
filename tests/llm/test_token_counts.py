import os
import random

from revsieve.llm.token_counts import TokenTree, count_after_edits, token_counter


def test_every_edit_equals_a_full_count(words):
    counter = token_counter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    r = random.Random(4)
    bits = [*words, " ", "  ", "\n", " \n ", "'s", "it's", "42", "é", "!?", "\t", "日本", "'"]
    make = lambda n: "".join(r.choice(bits) + r.choice(["", " "]) for _ in range(n))
    for n in (0, 1, 5, 200, 3000):
        text = make(n)
        tree = TokenTree.of_text(text, counter)
        for _ in range(60):
            start, length = r.randrange(len(text) + 5), r.choice([0, 1, 3, 40, 900])
            text, read = tree.apply(text, start, length, make(r.choice([0, 0, 1, 3, 50])), counter)
            assert tree.tokens == len(counter.encoding.encode_ordinary(text))
            assert tree.sums[1, 0] == len(text)


def test_runs_stay_small_while_text_is_typed(words):
    counter = token_counter(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    r = random.Random(2)
    text = " ".join(r.choice(words) for _ in range(500))
    tree, at, most = TokenTree.of_text(text, counter), 1000, 0
    for _ in range(3000):
        word = " " + r.choice(words)
        text, read = tree.apply(text, at, 0, word, counter)
        at, most = at + len(word), max(most, read)
    assert tree.tokens == len(counter.encoding.encode_ordinary(text))
    assert most < 4 * 128 * 8
    again = TokenTree.of_leaves(tree.leaves)
    assert (again.sums[1] == tree.sums[1]).all()


def test_later_edits_start_from_stored_trees(spark, words):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    kind = "edits array<struct<start:long,length:long,insert:string>>"
    rows = [(i, " ".join(words * n), [(5, 3, "new words")]) for i, n in enumerate((0, 1, 400))] + [(None, None, None)]
    first = count_after_edits(spark.createDataFrame(rows, f"doc_id long, text string, {kind}"), ranks, with_text=True).collect()
    # The second row's tree belongs to another text, and the last one is missing.
    later = [(r.doc_id, r.edited, [3, 1] if r.doc_id == 1 else r.tree if r.doc_id is not None else None, [(9, 1, "!")]) for r in first]
    df = spark.createDataFrame(later, f"doc_id long, edited string, tree array<long>, {kind}")
    second = count_after_edits(df, ranks, text="edited", tree="tree", with_text=True).collect()
    encode = token_counter(ranks).encoding.encode_ordinary
    assert [r.tokens_before for r in second] == [r.tokens_after for r in first]
    assert [r.tokens_after for r in second] == [len(encode(r.edited)) for r in second]
    # A made-up token count in a stored tree shows that the text itself isn't counted again.
    length = len(first[2].edited)
    df = spark.createDataFrame([(2, first[2].edited, [length, 7], None)], df.schema)
    assert count_after_edits(df, ranks, text="edited", tree="tree").first().tokens_before == 7


def test_rows(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    edit = [(0, 3, "some"), (None, None, None), (10**6, 5, " end")]
    rows = [(1, "one two three", edit), (1, "one two three", edit), (None, None, edit), (4, "", None), (5, "a b", [None])]
    df = spark.createDataFrame(rows, "doc_id long, text string, edits array<struct<start:long,length:long,insert:string>>")
    got = count_after_edits(df, ranks, with_text=True).collect()
    assert [r.edited for r in got] == ["some two three end", "some two three end", "some end", "", "a b"]
    encode = token_counter(ranks).encoding.encode_ordinary
    assert all(r.tokens_after == len(encode(r.edited)) for r in got)
    assert [r.tokens_before for r in got] == [len(encode(t or "")) for _, t, _ in rows]
    assert count_after_edits(df.limit(0), ranks).count() == 0
