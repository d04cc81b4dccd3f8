"""Finds test items of benchmarks inside documents of any length.

An item counts as leaked when a document holds at least the given share of its
five-word shingles. MinHash compares sets by their similarity, which is tiny for
a short item in a long document. So items are partitioned by size, and for each
size class documents are read in half-overlapping windows of twice that size: an
item's passage then always fills a good part of some window. A window and an
item that agree in one of the minimum hashes are a candidate pair, and each
candidate is verified on the exact shingles of the whole document.

Items are taken in blocks of bounded number, each compared with all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from revsieve.llm.words import Block, map_texts, text_blocks

ITEMS_PER_BLOCK = 20_000
HASHES = 64
_FACTORS = np.random.default_rng(64).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class ItemIndex:
    """Minimum hashes of test items, by size class."""

    def __init__(self, texts: list[str | None]):
        self.sets = [s for _, block in text_blocks(pa.array(texts, pa.string()), fold_case=True) for s in block.shingle_sets()]
        self.filled = np.array([i for i, s in enumerate(self.sets) if len(s)], np.int64)
        level = np.array([(len(self.sets[i]) - 1).bit_length() for i in self.filled.tolist()], np.int64)
        self.levels = sorted(set(level.tolist()))
        self.mask = np.uint64((1 << max(16, (64 * len(texts)).bit_length())) - 1)
        self.minima = {}
        for at in self.levels:
            items = self.filled[level == at]
            for h, factor in enumerate(_FACTORS):
                least = np.array([(self.sets[i] * factor).min() for i in items.tolist()], np.uint64)
                order = np.argsort(least)
                maybe = np.zeros(int(self.mask) + 1, bool)
                maybe[least & self.mask] = True
                self.minima[at, h] = least[order], items[order], np.packbits(maybe, bitorder="little")

    def _agreeing(self, level: int, h: int, windows: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Windows and items with the same minimum."""
        least, items, maybe = self.minima[level, h]
        slot = windows & self.mask
        hit = np.flatnonzero((maybe[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1)
        low, high = np.searchsorted(least, windows[hit], "left"), np.searchsorted(least, windows[hit], "right")
        while len(hit := hit[low < high]):
            low, high = low[low < high], high[low < high]
            yield hit, items[low]
            low = low + 1

    def candidates(self, flat: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Distinct pairs (text, item) of which a window agrees with the item."""
        sizes = np.diff(first)
        pairs = [np.empty((0, 2), np.int64)]
        layout = []
        lowest = self.levels[0] if self.levels else 0
        for level in range(lowest, max(self.levels, default=-1) + 1):
            chunks = -(-sizes >> level)
            text = np.repeat(np.arange(len(sizes)), chunks)
            nth = np.arange(len(text)) - np.repeat(np.cumsum(chunks) - chunks, chunks)
            layout.append((text, nth))
        starts = first[layout[0][0]] + (layout[0][1] << lowest) if layout else None
        halves = [np.flatnonzero(nth % 2 == 0) for _, nth in layout]
        for h, factor in enumerate(_FACTORS if len(flat) else ()):
            least = np.minimum.reduceat(flat * factor, starts) if layout else flat
            for level, (text, nth) in enumerate(layout, lowest):
                if level > lowest:
                    least = np.minimum.reduceat(least, halves[level - lowest - 1])
                if level in self.levels:
                    windows = least.copy()
                    same = text[1:] == text[:-1]
                    np.minimum(windows[:-1], least[1:], out=windows[:-1], where=same)
                    for at, item in self._agreeing(level, h, windows):
                        pairs.append(np.stack([text[at], item], axis=1))
        return np.unique(np.concatenate(pairs), axis=0)

    def contained(self, block: Block, percent: int) -> np.ndarray:
        """Rows (text, item, shingles of the item, shingles found) that reach the share."""
        flat, first = block.shingles()
        found, text, own = [], -1, flat[:0]
        for t, item in self.candidates(flat, first).tolist():
            if t != text:
                text, own = t, np.unique(flat[first[t] : first[t + 1]])
            wanted = self.sets[item]
            place = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
            shared = int(np.count_nonzero(own[place] == wanted))
            if 100 * shared >= percent * len(wanted):
                found.append((t, item, len(wanted), shared))
        return np.array(found, np.int64).reshape(-1, 4)


def _item_blocks(items: DataFrame, item_text: str, item_key: str) -> Iterator[tuple[list, ItemIndex]]:
    items = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).filter("text is not null").distinct()
    parts = max(1, -(-items.count() // (ITEMS_PER_BLOCK // 2)))
    for part in range(parts):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        yield [r["item"] for r in rows], ItemIndex([r["text"] for r in rows])


def contained_items(
    df: DataFrame, items: DataFrame, percent: int = 80, text: str = "text", key: str = "doc_id",
    item_text: str = "text", item_key: str = "item_id",
) -> DataFrame:
    """(key, item key, item_shingles, found_shingles) for each document that holds an item.

    Texts are compared in lower case (A-Z). An item of fewer than five words is
    found only in a document that consists of these words. NULL, empty and blank
    texts hold nothing and are found nowhere. Repeated documents give repeated
    rows, repeated items do not.
    """
    item_kind = items.schema[item_key].dataType
    result = None
    for ids, index in _item_blocks(items, item_text, item_key):

        def find(block: Block, ids: list = ids, index: ItemIndex = index) -> tuple[np.ndarray, list]:
            found = index.contained(block, percent)
            return found[:, 0], [pa.array([ids[i] for i in found[:, 1].tolist()], to_arrow_type(item_kind)), found[:, 2], found[:, 3]]

        rows = map_texts(df, text, [key], f"{item_key} {item_kind.simpleString()}, item_shingles long, found_shingles long", find)
        result = rows if result is None else result.union(rows)
    return result


def without_leaks(
    df: DataFrame, items: DataFrame, percent: int = 80, text: str = "text", item_text: str = "text", item_key: str = "item_id"
) -> DataFrame:
    """The rows, all columns kept, whose text holds none of the items."""
    columns = df.columns
    for _, index in _item_blocks(items, item_text, item_key):

        def is_clean(block: Block, index: ItemIndex = index) -> list[np.ndarray]:
            clean = np.ones(len(block), bool)
            clean[index.contained(block, percent)[:, 0]] = False
            return [clean]

        df = map_texts(df, text, columns, "holds_no_item boolean", is_clean).filter("holds_no_item").select(*columns)
    return df
