"""Token counts of documents that are kept up to date under edits.

A document's pre-tokens are grouped in runs of about 64. The runs are the leaves of a
segment tree whose nodes hold characters and tokens. To apply an edit, the tree
finds the runs it touches; pre-tokens are read again from one run before it until
they meet an old border behind it, and only the sums above these runs change. Runs
that grow beyond twice their size are split. The trees can be stored beside the
texts, so that later edits need no count of whole texts.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revsieve.llm.workers import ship_package

#: How the byte-level vocabularies split text.
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
RUN = 64
MAX_KNOWN = 500_000
_counters: dict[str, TokenCounter] = {}


class TokenCounter:
    """Counts the tokens of pre-tokens, remembering those met before."""

    def __init__(self, ranks_path: str):
        import regex
        import tiktoken

        lines = Path(ranks_path).read_bytes().splitlines()
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        self.split = regex.compile(PRE_TOKENS).findall
        self.walk = regex.compile(PRE_TOKENS).finditer
        self.known: dict[str, int] = {}

    def counts(self, pieces: list[str]) -> np.ndarray:
        if len(self.known) > MAX_KNOWN:
            self.known.clear()
        known = self.known
        for piece in set(pieces).difference(known):
            known[piece] = len(self.encoding.encode_ordinary(piece))
        return np.fromiter(map(known.__getitem__, pieces), np.int64, len(pieces))


class TokenTree:
    """Segment tree over runs of pre-tokens; node 1 is the root, leaves follow ``width``."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.width = 1 << max(0, len(chars) - 1).bit_length()
        self.sums = np.zeros((2 * self.width, 2), np.int64)
        self.sums[self.width : self.width + len(chars)] = np.stack([chars, tokens], axis=1)
        at = self.width
        while at > 1:
            self.sums[at // 2 : at] = self.sums[at : 2 * at].reshape(-1, 2, 2).sum(axis=1)
            at //= 2

    @classmethod
    def of_text(cls, text: str, counter: TokenCounter) -> TokenTree:
        pieces = counter.split(text)
        starts = np.arange(0, len(pieces), RUN)
        if not pieces:
            return cls(np.zeros(1, np.int64), np.zeros(1, np.int64))
        chars = np.fromiter(map(len, pieces), np.int64, len(pieces))
        return cls(np.add.reduceat(chars, starts), np.add.reduceat(counter.counts(pieces), starts))

    @classmethod
    def of_leaves(cls, leaves: np.ndarray) -> TokenTree:
        """The tree whose ``leaves`` were stored."""
        pairs = leaves.reshape(-1, 2) if len(leaves) else np.zeros((1, 2), np.int64)
        return cls(pairs[:, 0], pairs[:, 1])

    @property
    def leaves(self) -> np.ndarray:
        """Characters and tokens of each filled run, one after the other."""
        runs = self.sums[self.width :]
        return runs[runs[:, 0] > 0].ravel()

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character (the last filled one for the end of the text), and where it starts."""
        node, start = 1, 0
        char = min(char, int(self.sums[1, 0]) - 1)
        while node < self.width:
            left = int(self.sums[2 * node, 0])
            node, start = (2 * node, start) if char < start + left else (2 * node + 1, start + left)
        return node - self.width, start

    def _set(self, leaf: int, chars: int, tokens: int) -> None:
        node = leaf + self.width
        change = np.array([chars, tokens]) - self.sums[node]
        while node:
            self.sums[node] += change
            node //= 2

    def _replace(self, first: int, last: int, pieces: list[str], counter: TokenCounter) -> None:
        """Put pre-tokens in place of the leaves from first to last; more leaves are made if theirs would grow too large."""
        if len(pieces) <= 2 * RUN:
            for leaf in range(first + 1, last + 1):
                self._set(leaf, 0, 0)
            self._set(first, sum(map(len, pieces)), int(counter.counts(pieces).sum()))
            return
        places = last - first + 1
        grown = len(pieces) > 2 * RUN * places
        n = max(1, -(-len(pieces) // RUN))
        parts = np.linspace(0, len(pieces), (n if grown else min(n, places)) + 1).astype(int)
        sums = lambda values: np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[parts])
        runs = np.stack([sums([len(p) for p in pieces]), sums(counter.counts(pieces))], axis=1)
        if grown:
            old = self.sums[self.width :]
            kept = np.concatenate((old[:first], runs, old[last + 1 :]))
            kept = kept[kept[:, 0] > 0]
            self.__init__(kept[:, 0], kept[:, 1])
        else:
            for i in range(places):
                self._set(first + i, *(runs[i] if i < len(runs) else (0, 0)))

    def apply(self, text: str, start: int, length: int, insert: str, counter: TokenCounter) -> tuple[str, int]:
        """Replace a span; the new text and the number of characters that were read again."""
        total = int(self.sums[1, 0])
        start, stop = min(start, total), min(start + length, total)
        new = text[:start] + insert + text[stop:]
        if not total:
            fresh = TokenTree.of_text(new, counter)
            self.width, self.sums = fresh.width, fresh.sums
            return new, len(new)
        first, begin = self.leaf_at(max(start - 1, 0))
        if begin:
            first, begin = self.leaf_at(begin - 1)
        shift = len(insert) - (stop - start)
        last, last_start = self.leaf_at(stop)
        border = last_start + int(self.sums[last + self.width, 0])
        pieces, at = [], begin
        for match in counter.walk(new, begin):
            while at > border + shift and border < total:
                last, last_start = self.leaf_at(border)
                border = last_start + int(self.sums[last + self.width, 0])
            if at == border + shift and at >= start + len(insert):
                break
            pieces.append(match[0])
            at = match.end()
        while border + shift < at:
            last, last_start = self.leaf_at(border)
            border = last_start + int(self.sums[last + self.width, 0])
        self._replace(first, last, pieces, counter)
        return new, at - begin


def token_counter(ranks_path: str) -> TokenCounter:
    """This worker's counter for a file of ranks."""
    if ranks_path not in _counters:
        _counters[ranks_path] = TokenCounter(ranks_path)
    return _counters[ranks_path]


def count_after_edits(
    df: DataFrame,
    ranks_path: str,
    text: str = "text",
    key: str = "doc_id",
    edits: str = "edits",
    tree: str | None = None,
    with_text: bool = False,
) -> DataFrame:
    """(key, tokens_before, tokens_after, n_edits, chars_read_again) for every row.

    ``edits`` is an array of (start, length, insert), applied one after the
    other, each to the text that the ones before it left; places behind the end
    mean the end. NULL text counts as empty, NULL edits, starts, lengths and
    inserts as none, 0 and empty. ``with_text`` adds the edited text and its tree, as
columns ``edited`` and ``tree``. Stored with the documents and named by ``tree``
at the next call, such a column saves reading whole texts; where it is NULL or
doesn't fit the length of the text, the text is counted anew.
    """
    ship_package(df.sparkSession)
    kept = F.col(tree) if tree else F.lit(None)
    source = df.select(F.col(key), F.col(text), F.col(edits), kept.cast("array<long>"))
    added = "tokens_before long, tokens_after long, n_edits long, chars_read_again long" + ", edited string, tree array<long>" * with_text
    schema = StructType([source.schema[0], *StructType.fromDDL(added).fields])

    types = [pa.int64()] * 4 + [pa.string(), pa.list_(pa.int64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(ranks_path)
        for batch in batches:
            rows = []
            for content, changes, leaves in zip(*batch.columns[1:]):
                content, changes, read = content.as_py() or "", changes.as_py() or [], 0
                counted = TokenTree.of_leaves(leaves.values.to_numpy()) if leaves.is_valid else None
                if counted is None or counted.sums[1, 0] != len(content):
                    counted = TokenTree.of_text(content, counter)
                before = counted.tokens
                for change in changes:
                    start, length, insert = change.values() if change else (0, 0, "")
                    content, again = counted.apply(content, max(start or 0, 0), max(length or 0, 0), insert or "", counter)
                    read += again
                rows.append((before, counted.tokens, len(changes), read, *([content, counted.leaves] if with_text else [])))
            if rows:
                made = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([batch.column(0), *made], schema.names)

    return source.mapInArrow(run, schema)
