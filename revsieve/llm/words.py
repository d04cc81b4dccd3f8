"""Vectorised words, hashes and word shingles of whole texts inside Arrow batches.

A word is a run of characters other than the six ASCII white-space characters.
Texts are taken in blocks of about half a megabyte, so the memory a task needs
does not depend on the batch size; a longer text forms a block of its own.
NULL text counts as empty text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from revsieve.llm.workers import ship_package

BLOCK_BYTES = 1 << 19
NEWLINE = 10

SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

_random = np.random.default_rng(20_11)
#: A random odd number for each byte value; the second table folds A-Z to a-z.
BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
FOLDED_VALUES = BYTE_VALUES.copy()
FOLDED_VALUES[65:91] = BYTE_VALUES[97:123]
_PLACE = _random.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {}


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2**64 and their inverses, for positions below size."""
    if len(_powers.get("up", ())) < size:
        size = max(size, 2 * BLOCK_BYTES)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Block:
    """Some whole texts in one byte array, each followed by a newline."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, fold_case: bool):
        self.data, self.bounds, self.fold_case = data, bounds, fold_case

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def space(self) -> np.ndarray:
        return SPACE[self.data]

    @cached_property
    def _edges(self) -> np.ndarray:
        change = np.flatnonzero(self.space[1:] != self.space[:-1]) + 1
        return change if self.space[0] else np.concatenate(([0], change))

    @property
    def word_starts(self) -> np.ndarray:
        return self._edges[0::2]

    @property
    def word_ends(self) -> np.ndarray:
        return self._edges[1::2]

    @cached_property
    def first_word(self) -> np.ndarray:
        """Index of each text's first word; one more entry closes the last text."""
        return np.searchsorted(self.word_starts, self.bounds)

    @cached_property
    def word_text(self) -> np.ndarray:
        """Which text each word stands in."""
        return np.repeat(np.arange(len(self)), np.diff(self.first_word))

    @cached_property
    def _sums(self) -> np.ndarray:
        sums = np.zeros(len(self.data) + 1, np.uint64)
        values = (FOLDED_VALUES if self.fold_case else BYTE_VALUES)[self.data]
        np.cumsum(values * _power_table(len(sums))[0][: len(values)], out=sums[1:])
        return sums

    def span_hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each byte span; equal spans have equal hashes."""
        down = _power_table(len(self._sums))[1]
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    @cached_property
    def word_hash(self) -> np.ndarray:
        return self.span_hash(self.word_starts, self.word_ends)

    def word_bytes(self, index: int) -> bytes:
        return self.data[self.word_starts[index] : self.word_ends[index]].tobytes()

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """Sum of a per-byte array over each text."""
        return np.add.reduceat(flags, self.bounds[:-1], dtype=np.int64)

    def shingles(self, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
        """Shingle hashes of all texts in their order, and where each text's begin (one more closes the last).

        A text with fewer words than ``size`` has one shingle of all its words;
        a text without words has none.
        """
        words = self.word_hash
        slides = np.zeros(max(0, len(words) - size + 1), np.uint64)
        for j in range(size if len(slides) else 0):
            slides += words[j : j + len(slides)] * _PLACE[j]
        slides = mix(slides)
        found = []
        for a, b in zip(self.first_word[:-1].tolist(), self.first_word[1:].tolist()):
            if b - a >= size or a == b:
                found.append(slides[a : max(a, b - size + 1)])
            else:
                whole = (words[a:b] * _PLACE[size : size + b - a]).sum(dtype=np.uint64)
                found.append(mix(np.array([whole], np.uint64)))
        return np.concatenate(found), np.concatenate(([0], np.cumsum([len(x) for x in found])))

    def shingle_sets(self, size: int = 5) -> list[np.ndarray]:
        """Sorted distinct shingle hashes of each text."""
        flat, first = self.shingles(size)
        return [np.unique(flat[a:b]) for a, b in zip(first[:-1].tolist(), first[1:].tolist())]


def text_blocks(column: pa.Array, fold_case: bool, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, Block]]:
    """Blocks of a string column, each with the row number at which it starts."""
    if pa.types.is_string(column.type) or pa.types.is_large_string(column.type):
        column = pc.fill_null(column, "")
    wide = np.int64 if pa.types.is_large_string(column.type) else np.int32
    offsets = np.frombuffer(column.buffers()[1], wide)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None else np.empty(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        bounds = offsets[row : stop + 1] - offsets[row] + np.arange(stop - row + 1)
        joined = np.full(bounds[-1], NEWLINE, np.uint8)
        for i, at in enumerate(bounds[:-1].tolist()):
            a, b = offsets[row + i], offsets[row + i + 1]
            joined[at : at + b - a] = data[a:b]
        yield row, Block(joined, bounds, fold_case)
        row = stop


def map_texts(
    df: DataFrame,
    text: str,
    keep: list[str],
    added: str,
    compute: Callable[[Block], list[np.ndarray | pa.Array] | tuple[np.ndarray, list[np.ndarray | pa.Array]]],
    fold_case: bool = True,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The ``keep`` columns of every row, followed by columns computed from its whole text.

    ``added`` names the new columns with their types; ``compute`` returns one
    array for each of them, or a pair of row numbers and arrays when a text may
    give any number of rows. Rows keep their partition: there is no shuffle.
    """
    ship_package(df.sparkSession)
    source = df.select(*keep, *([] if text in keep else [text]))
    at, n_keep = (keep + [text]).index(text), len(keep)
    new = StructType.fromDDL(added)
    schema = StructType([source.schema[i] for i in range(n_keep)] + new.fields)
    names = [f.name for f in schema]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, block in text_blocks(batch.column(at), fold_case, block_bytes):
                kept = [batch.column(i).slice(row, len(block)) for i in range(n_keep)]
                made = compute(block)
                if isinstance(made, tuple):
                    rows, made = made
                    kept = [x.take(pa.array(rows)) for x in kept]
                made = [x if isinstance(x, pa.Array) else pa.array(x) for x in made]
                yield pa.RecordBatch.from_arrays(kept + made, names)
            pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, schema)
