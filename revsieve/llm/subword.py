"""Supervised subword embeddings: a text classifier trained by stochastic gradient descent.

Every word and every run of three to four bytes inside a word (its borders
included) is hashed to a row of an embedding table. A text is the mean of its
rows, followed by a softmax. Both steps are linear, so a trained model is folded
into one table with a value per row and class, and texts of any length are
scored by summing it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revsieve.llm.words import SPACE, Block, map_texts, mix

BUCKETS = 1 << 17
GRAM_SIZES = (3, 4)
#: Numbers of the folded table that scoring holds at once.
VALUES_AT_ONCE = 1 << 20
_random = np.random.default_rng(7)
_GRAM_VALUES = _random.integers(0, 2**32, (max(GRAM_SIZES), 256), dtype=np.uint32)
_GRAM_VALUES[:, 65:91] = _GRAM_VALUES[:, 97:123]
_GRAM_VALUES[:, SPACE] = _GRAM_VALUES[:, 32:33]


def _features(block: Block, mark_repeats: bool) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each kind of feature its rows in the table, and where each text's features start."""
    data, space, last = block.data, block.space, block.bounds[1:] - 1
    row = (block.word_hash % np.uint64(BUCKETS)).astype(np.int64)
    found = [(row, block.first_word)]
    if mark_repeats:
        # A word that follows the same word as earlier in its text is counted in one more row.
        pairs = mix(block.word_hash[1:] + block.word_hash[:-1] * np.uint64(3)) + mix(
            block.word_text[1:].astype(np.uint64) + np.uint64(1)
        )
        first = np.unique(pairs, return_index=True)[1]
        again = np.ones(len(pairs), bool)
        again[first] = False
        at = np.flatnonzero(again) + 1
        found.append((np.full(len(at), BUCKETS), np.searchsorted(at, block.first_word)))
    for size in GRAM_SIZES:
        n = len(data) - size + 1
        if n <= 0:
            continue
        total, inside = np.zeros(n, np.uint32), np.ones(n, bool)
        for j in range(size):
            total += _GRAM_VALUES[j][data[j : j + n]]
            if 0 < j < size - 1:
                inside &= ~space[j : j + n]
        inside[last[last < n]] = False
        at = np.flatnonzero(inside)
        hashed = total[at] * np.uint32(2654435761)
        found.append(((hashed >> np.uint32(15)).astype(np.int64), np.searchsorted(at, block.bounds)))
    return found


def _feature_counts(block: Block, mark_repeats: bool) -> list[pa.Array]:
    rows, numbers = [], []
    found = _features(block, mark_repeats)
    for i in range(len(block)):
        own = np.concatenate([ids[first[i] : first[i + 1]] for ids, first in found])
        ids, counts = np.unique(own, return_counts=True)
        rows.append(ids.astype(np.int32).tobytes())
        numbers.append(counts.astype(np.int32).tobytes())
    return [pa.array(rows, pa.binary()), pa.array(numbers, pa.binary())]


def _add_rows(total: np.ndarray, table: np.ndarray, ids: np.ndarray, first: np.ndarray) -> None:
    """Add to each text's row the table's rows of its features, some at a time whatever the number of classes."""
    step = max(1, VALUES_AT_ONCE // table.shape[1])
    for a in range(0, len(ids), step):
        rows = table[ids[a : a + step]]
        at = np.clip(first - a, 0, len(rows))
        filled = np.flatnonzero(np.diff(at))
        total[filled] += np.add.reduceat(rows, at[filled], axis=0, dtype=np.float64)


@dataclass
class TextModel:
    """A trained classifier, folded for scoring."""

    classes: list
    table: np.ndarray
    bias: np.ndarray
    sharpness: float
    mark_repeats: bool

    def probabilities(self, block: Block) -> np.ndarray:
        """Calibrated class probabilities of each text; those of a text without words come from the bias alone."""
        total, number = np.zeros((len(block), len(self.classes))), np.zeros(len(block))
        for ids, first in _features(block, self.mark_repeats):
            _add_rows(total, self.table, ids, first)
            number += np.diff(first)
        return _softmax((total / np.maximum(number, 1)[:, None] + self.bias) * self.sharpness)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(
    examples: list[tuple[bytes, bytes, object]], mark_repeats: bool, size: int = 16, epochs: int = 8, rate: float = 4.0
) -> TextModel:
    """Fit on (rows, counts, class) of each text; every tenth text only calibrates the probabilities."""
    classes = sorted({c for _, _, c in examples})
    random = np.random.default_rng(3)
    texts = [(np.frombuffer(a, np.int32), np.frombuffer(b, np.int32).astype(np.float32), classes.index(c)) for a, b, c in examples]
    texts = [(ids, counts / counts.sum(), c) for ids, counts, c in texts if len(ids)]
    random.shuffle(texts)
    aside, learn = texts[::10], [t for i, t in enumerate(texts) if i % 10] or texts
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS + 1, size)).astype(np.float32)
    weights, bias = np.zeros((len(classes), size), np.float32), np.zeros(len(classes), np.float32)
    steps, step = epochs * len(learn), 0
    for _ in range(epochs):
        for i in random.permutation(len(learn)):
            ids, share, c = learn[i]
            now, step = rate * (1 - step / steps), step + 1
            mean = share @ vectors[ids]
            error = _softmax(weights @ mean + bias).astype(np.float32)
            error[c] -= 1
            back = error @ weights
            weights -= 0.1 * now * np.outer(error, mean)
            bias -= 0.01 * now * error
            vectors[ids] -= now * np.outer(share, back)
    table = (vectors @ weights.T).astype(np.float32)
    raw = np.array([share @ table[ids] + bias for ids, share, _ in aside]).reshape(len(aside), len(classes))
    right = np.array([c for *_, c in aside], np.int64)
    choices = 2.0 ** np.arange(-3, 3.1, 0.25)
    loss = [-np.log(_softmax(raw * s)[np.arange(len(right)), right] + 1e-12).sum() for s in choices]
    sharpness = float(choices[int(np.argmin(loss))])
    return TextModel(classes, table, bias, sharpness, mark_repeats)


def bucket(key: str, parts: int) -> Column:
    """A document's fold: CRC-32 of its key as text, modulo the number of folds."""
    return F.crc32(F.col(key).cast("string")) % parts


def class_sample(df: DataFrame, key: str, label: str, per_class: int) -> DataFrame:
    """About ``per_class`` rows of each class, chosen by a hash of the key; the sample grows with the number of classes alone."""
    known = df.filter(F.col(label).isNotNull())
    sizes = known.groupBy(F.col(label).alias("sampled_class")).agg((F.lit(per_class * 1_000_000) / F.count("*") + 1).alias("sampled_share"))
    # A row per class, as in the model: a small table of known size, so that the texts aren't moved for it.
    shares = df.sparkSession.createDataFrame(sizes.collect(), sizes.schema)
    spread = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1_000_000))
    chosen = known.join(shares, F.col(label) == F.col("sampled_class")).filter(spread < F.col("sampled_share"))
    return chosen.drop("sampled_class", "sampled_share").limit(2 * per_class * max(1, shares.count()))


def fit_classifier(sample: DataFrame, text: str, label: str, mark_repeats: bool) -> TextModel | None:
    """Fit on the whole texts of a sample of bounded size; None if it is empty."""
    rows = map_texts(sample, text, [label], "ids binary, counts binary", partial(_feature_counts, mark_repeats=mark_repeats))
    examples = [(bytes(r["ids"]), bytes(r["counts"]), r[label]) for r in rows.collect()]
    return train(examples, mark_repeats) if examples else None
