"""Scores whole texts with a word-frequency baseline and a causal attention model.

The attention model gives every subword id a probability from the ids before it.
A word's probability is the product over its ids, mixed with the share that the
word has of the corpus if it is known.

Both scores need the count of every word of the corpus. The most common words
fit a table of bounded size that every task gets; the others are joined to their
counts by a shuffle, each with the probability that the model gives it. Texts are encoded once and stored as subword ids, which then
serve the corpus counts of ids, the training of the model and the scoring.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsieve.llm.attention import GROUPS, AttentionModel, Training, follower_cells, train_attention
from revsieve.llm.encoding import word_encoder
from revsieve.llm.storage import stored
from revsieve.llm.words import Block, map_texts

#: Words in the table that every task gets, at most.
MAX_HEAD_WORDS = 1_000_000
#: Entries of the index to that table.
HEAD_SLOTS = 1 << 21
COUNTING_BLOCK_BYTES = 2 << 20
IDS_AT_ONCE = 400_000
#: Step size of the pass over all texts.
LEARNING_RATE = 0.005
#: Weight of the corpus shares in a word's probability (the rest is the attention model's), and the steps a factor of ten that they are rounded down to.
SHARE_WEIGHT = 0.1
SHARE_STEPS = 24
LN10 = math.log(10)


def _word_counts(block: Block) -> tuple[np.ndarray, list[np.ndarray]]:
    words, counts = np.unique(block.word_hash, return_counts=True)
    return np.zeros(len(words), np.int64), [words.view(np.int64), counts]


def _head(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The most common words (all that occur more than some number of times) and their counts, by hash."""
    by_count = counts.groupBy("c").count().orderBy(F.desc("c")).limit(MAX_HEAD_WORDS).toPandas()
    fits = by_count["count"].cumsum() <= MAX_HEAD_WORDS
    if not fits.any():
        return np.empty(0, np.int64), np.empty(0, np.int64)
    head = counts.filter(F.col("c") >= int(by_count["c"][fits].min())).toArrow()
    words, c = head.column("word").to_numpy(), head.column("c").to_numpy()
    order = np.argsort(words)
    return words[order], c[order]


def _head_slots(words: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For the last bits of a hash, the place of the most common word that has them."""
    slots, by_count = np.zeros(HEAD_SLOTS, np.int32), np.argsort(counts, kind="stable")
    slots[words[by_count] & (HEAD_SLOTS - 1)] = by_count
    return slots


def _places(own: np.ndarray, words: np.ndarray, slots: np.ndarray) -> np.ndarray:
    """Where each hash stands in the sorted ``words``, or would: most are found at once, the others by a search."""
    places = slots[own & (HEAD_SLOTS - 1)]
    others = np.flatnonzero(words[places] != own)
    places[others] = np.minimum(np.searchsorted(words, own[others]), len(words) - 1)
    return places


def _share_code(log10_share: np.ndarray | float) -> np.ndarray:
    """A word's share as one byte, never rounded up; 0 is kept for words without one."""
    return np.minimum(np.ceil(-SHARE_STEPS * np.asarray(log10_share)) + 1, 255)


def _encoded(docs: DataFrame, head: tuple[np.ndarray, np.ndarray], vocabulary_path: str, total: float) -> DataFrame:
    """Ids of each text, the part of the baseline that the head words give, and the other words."""
    words, counts = head
    terms, slots = np.log10((counts + 0.5) / total), _head_slots(words, counts)

    def encode(block: Block) -> list[np.ndarray | pa.Array]:
        if not hasattr(encode, "numbers"):
            encode.numbers = itertools.count(TaskContext.get().partitionId() << 33)
        ids, word_starts = word_encoder(vocabulary_path).encode(block)
        first, first_word = word_starts[block.first_word].tolist(), block.first_word.tolist()
        sizes = np.diff(word_starts).astype("<u4")
        own = block.word_hash.view(np.int64)
        known, term = np.zeros(len(own), bool), np.zeros(len(own))
        if len(words):
            place = _places(own, words, slots)
            known = words[place] == own
            term = np.where(known, terms[place], 0.0)
        sums = lambda x: np.bincount(block.word_text, x, len(block))
        rest = np.concatenate(([0], np.cumsum(~known)))[block.first_word].astype(np.int32)
        shares = np.where(known, _share_code(term), 0).astype(np.uint8)
        cut = lambda x, at: pa.array([x[a:b].tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())
        return [
            np.fromiter(itertools.islice(encode.numbers, len(block)), np.int64, len(block)),
            np.diff(block.first_word), sums(known).astype(np.int64), sums(term).astype(np.float64), cut(ids.astype("<u2"), first), cut(sizes, first_word), cut(shares, first_word),
            pa.ListArray.from_arrays(pa.array(rest), pa.array(own[~known])),
        ]

    added = "row long, words long, head_words long, head_score double, ids binary, sizes binary, shares binary, rest array<long>"
    return map_texts(docs, "text", ["doc", "learn"], added, encode)


def _ids(column: pa.Array, kind: str | type = "<u2") -> Iterator[np.ndarray]:
    return (np.frombuffer(x.as_buffer(), kind).astype(np.int64) for x in column)


def _mixed_scores(model: AttentionModel, texts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """log10 probability of each text from its ids, the ids in each word and the words' share codes.

    Words without a code are left out, except a text's end; the model's part of
    their probabilities is returned beside the scores, in the order of the words.
    """
    if not texts:
        return np.empty(0), np.empty(0, np.float32)
    ids, sizes, shares = zip(*texts)
    sizes, shares = np.concatenate(sizes), np.concatenate(shares)
    sums = np.concatenate(([0.0], np.cumsum(model.log10_chances(list(ids)), dtype=np.float64)))
    ends = np.cumsum(sizes)
    chance = sums[ends] - sums[ends - sizes] + math.log10(1 - SHARE_WEIGHT)
    common = np.flatnonzero(shares)
    share = math.log10(SHARE_WEIGHT) - (shares[common] - 1) / SHARE_STEPS
    chance[common] = np.logaddexp(chance[common] * LN10, share * LN10) / LN10
    stops = np.cumsum([len(x[1]) for x in texts])
    rest = shares == 0
    rest[stops - 1] = False
    others = chance[rest].astype(np.float32)
    chance[rest] = 0
    return np.add.reduceat(chance, np.concatenate(([0], stops[:-1]))), others


def _follower_counts(learned: DataFrame, start_id: int, size: int) -> np.ndarray:
    """How often each id follows each group of ids in all texts that may be learned from."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size * GROUPS, np.int64)
        for batch in batches:
            for texts in _some_texts(batch.column(0), start_id + 1):
                np.add.at(total, follower_cells(texts, start_id, size), 1)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["cell", "n"])

    found = learned.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size * GROUPS, np.int64)
    counts[found.column("cell").to_numpy()] = found.column("n").to_numpy()
    return counts.reshape(size, GROUPS)


def _some_texts(column: pa.Array, end_id: int) -> Iterator[list[np.ndarray]]:
    """The ids of each text with its end, some texts at once."""
    texts, size = [], 0
    for ids in _ids(column):
        texts.append(np.append(ids, end_id))
        size += len(texts[-1])
        if size > IDS_AT_ONCE:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def _trained_on_all(model: AttentionModel, learned: DataFrame) -> AttentionModel:
    """The model after a pass over all texts: every task goes on from it with its own texts, and the results are averaged.

    An id's vector is averaged by how often each task saw the id, the other weights by the number of ids.
    """
    size = len(model.vectors)
    values = [f"v{i}" for i in range(model.vectors.shape[1])]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        training, seen = Training(model), np.zeros(size, np.int64)
        for batch in batches:
            for texts in _some_texts(batch.column(0), model.start_id + 1):
                training.learn(texts, LEARNING_RATE)
                seen += np.bincount(np.concatenate(texts), minlength=size)
                seen[model.start_id] += len(texts)
        rows = training.model.rows()
        weight = np.concatenate((seen, np.full(len(rows) - size, seen.sum()))).astype(np.float64)
        at = np.flatnonzero(weight)
        sums = rows[at] * weight[at, None]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (at, weight[at], *sums.T.copy())], ["place", "weight", *values])

    schema = ", ".join(["place long", *(f"{name} double" for name in ["weight", *values])])
    found = learned.mapInArrow(learn, schema).groupBy("place").agg(*(F.sum(name).alias(name) for name in ["weight", *values])).toArrow()
    rows = model.rows()
    sums = np.stack([found.column(name).to_numpy() for name in values], axis=1)
    rows[found.column("place").to_numpy()] = sums / found.column("weight").to_numpy()[:, None]
    return replace(model.with_rows(rows), squares={})


def score_texts(
    df: DataFrame,
    learn: Column,
    vocabulary_path: str,
    vocabulary_size: int = 49_408,
    sample_texts: int = 600,
    text: str = "text",
    key: str = "doc_id",
) -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) for every row.

    ``learn`` marks the rows to learn from. Tokens are the text's words in lower
    case (A-Z) and one end. ``base_score`` sums log10 of their smoothed shares of
    the learned tokens, ``score`` is the model's log10 probability of the text's
    ids and its end. The model is first fitted on about ``sample_texts`` whole
    texts and then trained on all of them; all counts come from all rows. NULL text is empty and has only its end.
    Repeated rows and rows with a NULL key are scored like any other.
    """
    docs = df.select(F.col(key).alias("doc"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    partial = map_texts(docs.filter("learn"), "text", [], "word long, n long", _word_counts, block_bytes=COUNTING_BLOCK_BYTES)
    counts = stored(partial.groupBy("word").agg(F.sum("n").alias("c")), "word-counts")
    texts = docs.filter("learn").count()
    words, distinct = counts.agg(F.coalesce(F.sum("c"), F.lit(0)), F.count("*")).first()
    tokens, distinct = words + texts, distinct + bool(texts)
    total = tokens + 0.5 * (distinct + 1)

    encoded = stored(_encoded(docs, _head(counts), vocabulary_path, total), "subword-ids")
    end_id, start_id = vocabulary_size - 1, vocabulary_size - 2
    spread = F.pmod(F.xxhash64("row"), F.lit(1_000_000))
    share = min(1_000_000, sample_texts * 1_000_000 // max(texts, 1) + 1)
    sample = encoded.filter("learn").filter(spread < share).select("ids").limit(2 * sample_texts).toArrow()
    with_end = lambda ids: np.append(ids, end_id)
    learned = encoded.filter("learn").select("ids")
    followers = _follower_counts(learned, start_id, vocabulary_size)
    first = [with_end(x) for x in _ids(sample.column("ids").combine_chunks())]
    model = _trained_on_all(train_attention(first, followers.sum(axis=1), start_id, followers=followers), learned)

    end_score = math.log10((texts + 0.5) / total)
    end_share = int(_share_code(end_score)) if texts else 0

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, waiting, size = [], [], 0
            for ids, sizes, shares in zip(_ids(batch.column(5)), _ids(batch.column(6), "<u4"), _ids(batch.column(7), np.uint8)):
                waiting.append((with_end(ids), np.append(sizes, 1), np.append(shares, end_share)))
                size += len(ids)
                if size > IDS_AT_ONCE:
                    found.append(_mixed_scores(model, waiting))
                    waiting, size = [], 0
            found.append(_mixed_scores(model, waiting))
            scores, others = map(np.concatenate, zip(*found))
            words = batch.column(8)
            sizes = np.diff(words.offsets.to_numpy())
            chances = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32)), pa.array(others))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(scores), words, chances], names)

    names = ["row", "doc", "words", "head_words", "head_score", "score", "rest", "chances"]
    scored = encoded.select(*names[:5], "ids", "sizes", "shares", "rest").mapInArrow(
        score,
        f"row long, doc {df.schema[key].dataType.simpleString()}, words long, head_words long, head_score double, "
        "score double, rest array<long>, chances array<float>",
    )
    scored = stored(scored, "text-scores")
    rare = scored.select("row", F.explode(F.arrays_zip("rest", "chances")).alias("x")).select("row", "x.*")
    rare = rare.join(counts.withColumnRenamed("word", "rest"), "rest", "left")
    term = F.log10((F.coalesce("c", F.lit(0)) + 0.5) / F.lit(total))
    # The same steps as for the words of the table, so that its size changes no score.
    code = F.least(F.ceil(-SHARE_STEPS * term) + 1, F.lit(255))
    share = F.when(F.col("c").isNotNull(), math.log10(SHARE_WEIGHT) - (code - 1) / SHARE_STEPS)
    chance = F.col("chances").cast("double")
    high, low = F.greatest(chance, share), F.least(chance, share)
    mixed = F.when(share.isNull(), chance).otherwise(high + F.log1p(F.pow(F.lit(10.0), low - high)) / LN10)
    rare = rare.groupBy("row").agg(
        F.sum(term).alias("rare_score"), F.count("c").alias("rare_known"), F.sum(mixed).alias("rare_mixed")
    )
    return scored.join(rare, "row", "left").select(
        F.col("doc").alias(key),
        (F.col("words") + 1).alias("n_tokens"),
        (F.col("head_words") + F.coalesce("rare_known", F.lit(0)) + int(texts > 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("head_score") + F.coalesce("rare_score", F.lit(0.0)) + end_score).alias("base_score"),
        (F.col("score") + F.coalesce("rare_mixed", F.lit(0.0))).alias("score"),
    )
