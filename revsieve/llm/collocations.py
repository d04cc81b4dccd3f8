"""Finds words that go together: phrases that are more frequent than their parts suggest.

Phrases are counted by direct addressing. Words get ids by falling frequency,
and the table of all pairs is cut into square tiles. Where many pairs of a task
fall into one tile, each has a cell in a dense array that ``bincount`` fills;
the pairs of thinly filled tiles are sorted and counted as coordinates. Spark
adds up the counts of all tasks. Frequent pairs then get ids by frequency
themselves, and a phrase of three words is a pair of two such pairs that share
its middle word.

The ids of the most frequent words or pairs, a fixed number, are known to every
task. All others keep their 64-bit hash as id, and a bitmap of fixed size tells
tasks which of them can be frequent at all, so what tasks hold doesn't grow with
the vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from revsieve.llm.storage import stored
from revsieve.llm.words import Block, mix, text_blocks
from revsieve.llm.workers import ship_package

UNKNOWN = "und"
#: So many ids are ranks; the others are hashes, written as negative numbers.
RANKED = 1 << 18
BITMAP_BITS = 1 << 26
TILE = 1 << 9
#: Pairs that a task counts at once, and the share of a tile's cells that they must reach for a dense count.
PAIRS_AT_ONCE, DENSE_SHARE = 1 << 20, 1 / 8
BLOCK_BYTES = 1 << 20

_BREAK, _BETWEEN = np.zeros(256, bool), np.zeros(256, bool)
_BREAK[np.frombuffer(b".,;:!?\n\v\f\r", np.uint8)] = True
_BETWEEN[:] = _BREAK
_BETWEEN[[9, 32]] = True


def language_key(names: list[str]) -> np.ndarray:
    """A hash of each language name, to tell equal words of two languages apart."""
    blocks = [b for _, b in text_blocks(pa.array(names, pa.string()), fold_case=False)]
    return np.concatenate([b.span_hash(b.bounds[:-1], b.bounds[1:] - 1) for b in blocks]) if names else np.empty(0, np.uint64)


@dataclass
class Words:
    """The words of a block of texts: where they are, which text and piece they stand in, and a hash of word and language."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray
    piece: np.ndarray
    key: np.ndarray


def words_of(block: Block, languages: np.ndarray) -> Words:
    """Words and pieces of whole texts; every text's end closes a piece."""
    between = _BETWEEN[block.data]
    edges = np.flatnonzero(np.diff(between, prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    piece = np.cumsum(_BREAK[block.data], dtype=np.int32)[starts]
    text = np.searchsorted(block.bounds, starts, "right") - 1
    key = mix(block.span_hash(starts, ends) + languages[text] * np.uint64(0x9E3779B97F4A7C15))
    return Words(starts, ends, text, piece, (key | np.uint64(1 << 63)).view(np.int64))


def _language_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[str], Block, Words]]:
    """Blocks of (language, text) batches with their words; keys are negative numbers."""
    for batch in batches:
        names = batch.column(0).to_pylist()
        for row, block in text_blocks(batch.column(1), fold_case=True, block_bytes=BLOCK_BYTES):
            own = names[row : row + len(block)]
            yield own, block, words_of(block, language_key(own))
        pa.default_memory_pool().release_unused()


def word_counts(texts: DataFrame) -> DataFrame:
    """``lang, word, key, n`` for every word of a table of (lang, text), and for each language its total under a NULL word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for names, block, words in _language_blocks(batches):
            key, first, n = np.unique(words.key, return_index=True, return_counts=True)
            folded = block.data + 32 * ((block.data >= 65) & (block.data <= 90)).astype(np.uint8)
            spelled = [folded[a:b].tobytes().decode("utf-8", "replace") for a, b in zip(words.starts[first], words.ends[first])]
            own = np.array(names, object)
            langs, at = np.unique(own, return_inverse=True)
            totals = np.bincount(at[words.text], minlength=len(langs))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([*own[words.text[first]], *langs], pa.string()),
                    pa.array(spelled + [None] * len(langs), pa.string()),
                    pa.array(np.concatenate((key, np.zeros(len(langs), np.int64)))),
                    pa.array(np.concatenate((n, totals))),
                ],
                ["lang", "word", "key", "n"],
            )

    counted = texts.mapInArrow(count, "lang string, word string, key long, n long")
    return counted.groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


class Ids:
    """What tasks know about frequent words or pairs: the ranks of the first ones, and a bitmap of the others."""

    def __init__(self, ranked: np.ndarray, bitmap: np.ndarray):
        self.rank = np.argsort(ranked)
        self.key, self.bitmap = ranked[self.rank], bitmap

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of these keys, and which of them can be frequent."""
        ids, known = keys, np.zeros(len(keys), bool)
        if len(self.key):
            at = np.minimum(np.searchsorted(self.key, keys), len(self.key) - 1)
            known = self.key[at] == keys
            ids = np.where(known, self.rank[at], keys)
        bit = keys & (BITMAP_BITS - 1)
        return ids, known | (self.bitmap[bit >> 6] >> (bit & 63) & 1).astype(bool)


def frequency_ids(frequent: DataFrame, ranked: int) -> Ids:
    """Ids for rows of ``key`` and ``n``: at most ``ranked`` of them, the most frequent ones, are numbered."""
    # Counts are few, so they tell from which one on the rows fit, without sorting these.
    by_count = frequent.groupBy("n").agg(F.count("*").alias("rows")).orderBy(F.desc("n")).limit(ranked).toArrow()
    fits = np.cumsum(by_count.column("rows").to_numpy()) <= ranked
    least = int(by_count.column("n").to_numpy()[fits].min()) if fits.any() else 2**63 - 1
    top = frequent.filter(F.col("n") >= least).select("key", "n").toArrow()
    keys, n = top.column("key").to_numpy(), top.column("n").to_numpy()
    bit = F.col("key").bitwiseAND(F.lit(BITMAP_BITS - 1))
    one = F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int"))
    bits = frequent.filter(F.col("n") < least).groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(one).alias("bits")).toArrow()
    bitmap = np.zeros(BITMAP_BITS // 64, np.int64)
    bitmap[bits.column("at").to_numpy()] = bits.column("bits").to_numpy()
    return Ids(keys[np.lexsort((keys, -n))], bitmap)


def with_ids(frequent: DataFrame, ids: Ids) -> DataFrame:
    """The rows with a column ``id``."""
    known = frequent.sparkSession.sparkContext.broadcast(ids)
    schema = StructType([*frequent.schema, StructField("id", LongType())])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, _ = known.value.of(batch.column("key").to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], schema.names)

    return frequent.mapInArrow(add, schema)


def count_pairs(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ids with their counts."""
    ranked = (left >= 0) & (right >= 0)
    rows, columns, tiles = left[ranked], right[ranked], RANKED // TILE
    tile = rows // TILE * tiles + columns // TILE
    names, at, held = np.unique(tile, return_inverse=True, return_counts=True)
    found = []
    dense = held >= TILE * TILE * DENSE_SHARE
    by_tile = np.argsort(at, kind="stable")
    starts = np.cumsum(held) - held
    for i in np.flatnonzero(dense).tolist():
        inside = by_tile[starts[i] : starts[i] + held[i]]
        n = np.bincount(rows[inside] % TILE * TILE + columns[inside] % TILE)
        cell = np.flatnonzero(n)
        found.append((names[i] // tiles * TILE + cell // TILE, names[i] % tiles * TILE + cell % TILE, n[cell]))
    thin = ~dense[at]
    pair, n = np.unique(rows[thin] * RANKED + columns[thin], return_counts=True)
    found.append((pair // RANKED, pair % RANKED, n))
    a, b = left[~ranked], right[~ranked]
    order = np.lexsort((b, a))
    a, b = a[order], b[order]
    new = np.flatnonzero((np.diff(a, prepend=0) != 0) | (np.diff(b, prepend=0) != 0) | (np.arange(len(a)) == 0))
    found.append((a[new], b[new], np.diff(new, append=len(a))))
    return tuple(np.concatenate(x) for x in zip(*found))


def pair_key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A hash of two ids, as a negative number."""
    key = mix(left.view(np.uint64) * np.uint64(0xD6E8FEB86659FD93) + mix(right.view(np.uint64)))
    return (key | np.uint64(1 << 63)).view(np.int64)


def phrase_counts(texts: DataFrame, words: Ids, pairs: Ids | None, least: int) -> DataFrame:
    """``a, b, key, n`` of phrases that occur at least so often.

    Without ``pairs`` these are two words with the ids a and b. With it they are
    three words, a being the id of the first two and b that of the last two.
    """
    known = texts.sparkSession.sparkContext.broadcast((words, pairs))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs = known.value
        held, size = [], 0

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(x.astype(np.int64)) for x in count_pairs(*(np.concatenate(x) for x in zip(*held)))], ["a", "b", "n"]
            )

        for _, _, found in _language_blocks(batches):
            ids, frequent = words.of(found.key)
            at = np.flatnonzero((found.piece[1:] == found.piece[:-1]) & frequent[1:] & frequent[:-1])
            left, right = ids[at], ids[at + 1]
            if pairs:
                pair, frequent = pairs.of(pair_key(left, right))
                first = np.flatnonzero((at[1:] == at[:-1] + 1) & frequent[1:] & frequent[:-1])
                left, right = pair[first], pair[first + 1]
            held.append((left, right))
            size += len(left)
            if size > PAIRS_AT_ONCE:
                yield counted()
                held, size = [], 0
        if size:
            yield counted()

    def add_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = pair_key(batch.column(0).to_numpy(), batch.column(1).to_numpy())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(key)], ["a", "b", "n", "key"])

    counts = texts.mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))
    return counts.filter(F.col("n") >= least).mapInArrow(add_key, "a long, b long, n long, key long")


def cut_score(a: str, left: str, right: str) -> Column:
    """How strongly two parts hold together, in millionths: 1,000,000 if neither occurs without the other. Exact for any counts."""
    exact = [F.col(c).cast("decimal(18,0)") for c in (a, a, left, right)]
    return F.call_function("div", exact[0] * exact[1] * F.lit(1_000_000).cast("decimal(7,0)"), exact[2] * exact[3])


def mine_collocations(
    df: DataFrame,
    least: int = 10,
    top: int = 2000,
    covered: int = 50,
    ranked: int = RANKED,
    text: str = "text",
    language: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of two and three words of each language by score.

    Words are lower-cased runs without white space; phrases don't cross
    punctuation or line ends. A phrase that occurs ``a`` times and is cut into
    parts occurring ``l`` and ``r`` times scores a * a / (l * r), in millionths;
    of two cuts the lower score counts, the first one on a tie. Phrases rarer
    than ``least`` are left out, and so are pairs if one phrase of three words
    makes up ``covered`` percent of their occurrences. ``n`` is the number of
    words of the language. Equal scores are ordered by ``a``, then by phrase.

    NULL languages are ``und`` and NULL texts have no words. Repeated rows count
    each time. A language without such phrases, or an empty table, gives no
    rows. Words and pairs are told apart by hashes of 63 bits.
    """
    ship_package(df.sparkSession)
    texts = df.select(F.coalesce(F.col(language).cast("string"), F.lit(UNKNOWN)).alias("lang"), F.col(text).alias("text"))
    counted = word_counts(texts)
    counted = stored(counted.filter(F.col("word").isNull() | (F.col("n") >= least)), "frequent-words")
    totals = counted.filter("word is null").select("lang", F.col("n").alias("words"))
    words = counted.filter("word is not null")
    word_ids = frequency_ids(words, ranked)
    pairs = stored(phrase_counts(texts, word_ids, None, least), "frequent-pairs")
    pair_ids = frequency_ids(pairs, ranked)
    triples = stored(phrase_counts(texts, word_ids, pair_ids, least), "frequent-triples")

    named = stored(with_ids(words, word_ids), "words").select("id", "lang", "word", "n")
    part = lambda i: named.select(F.col("id").alias(f"w{i}"), *[F.col(c).alias(f"{c}{i}") for c in ("lang", "word", "n")])
    longest = triples.select(F.explode(F.array("a", "b")).alias("id"), "n").groupBy("id").agg(F.max("n").alias("longer"))
    two = (
        with_ids(pairs, pair_ids)
        .select("id", F.col("a").alias("w1"), F.col("b").alias("w2"), F.col("n").alias("a"))
        .join(part(1), "w1")
        .join(part(2).drop("lang2"), "w2")
    )
    two = stored(two, "named-pairs")
    short = (
        two.join(longest, "id", "left")
        .filter(f"longer is null or 100 * longer < {covered} * a")
        .select(F.col("lang1").alias("lang"), F.concat_ws(" ", "word1", "word2").alias("phrase"), "a", F.col("n1").alias("l"), F.col("n2").alias("r"))
        .withColumn("score", cut_score("a", "l", "r"))
    )
    first = two.select(F.col("id").alias("left"), "lang1", "word1", "word2", "n1", F.col("a").alias("n12"))
    last = two.select(F.col("id").alias("right"), F.col("word2").alias("word3"), F.col("n2").alias("n3"), F.col("a").alias("n23"))
    long = (
        triples.select(F.col("a").alias("left"), F.col("b").alias("right"), F.col("n").alias("a"))
        .join(first, "left")
        .join(last, "right")
        .withColumn("early", cut_score("a", "n1", "n23"))
        .withColumn("late", cut_score("a", "n12", "n3"))
        .select(
            F.col("lang1").alias("lang"),
            F.concat_ws(" ", "word1", "word2", "word3").alias("phrase"),
            "a",
            F.expr("if(late < early, n12, n1)").alias("l"),
            F.expr("if(late < early, n3, n23)").alias("r"),
            F.least("early", "late").alias("score"),
        )
    )
    order = [F.desc("score"), F.desc("a"), F.col("phrase")]
    # The best of each part of a language first: no task ranks all phrases of one.
    within = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    best = short.unionByName(long).withColumn("rank", F.row_number().over(within)).filter(F.col("rank") <= top)
    ranks = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranks.filter(F.col("rank") <= top).join(totals, "lang").select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("words").alias("n"), "score"
    )
