"""Packs documents into fixed-length training sequences without padding, cutting few documents.

Sequences are filled one window at a time so that as little as possible stays
empty (minimum bin slack). Only the number of pieces of each length matters for
that, and there are no more lengths than tokens in a sequence:

1. Starting from the longest piece left, a bitset holds every total that some
   choice of the remaining lengths reaches. The one closest to the window's
   size wins, and going back through the bitsets tells how many pieces of each
   length it takes.
2. That choice fills as many windows as the counts allow.
3. If no choice fills a window, one more piece, of the length with most pieces
   left, is cut to close the gap; its rest goes back to the remaining lengths.
4. The last tokens, too few for a whole window, fill windows whose sizes are
   powers of two, which need no padding either.

Every piece then finds its place from its length and its rank among the pieces
of that length, so the documents themselves never leave their partitions' tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revsieve.llm.byte_tokens import byte_encoding
from revsieve.llm.storage import stored
from revsieve.llm.workers import ship_package


def fullest_choice(left: dict[int, int], size: int) -> dict[int, int]:
    """Copies of the remaining lengths whose total comes closest to ``size`` without passing it.

    The longest length that fits is always among them. Empty if none fits.
    """
    fitting = sorted((n for n in left if n <= size), reverse=True)
    if not fitting:
        return {}
    room = size - fitting[0]
    inside, reached = (1 << room + 1) - 1, [1]
    steps: list[tuple[int, int]] = []
    for length in fitting:
        copies, chunk = min(left[length] - (length == fitting[0]), room // length), 1
        while copies > 0 and not reached[-1] >> room:
            chunk = min(chunk, copies)
            steps.append((length, chunk))
            reached.append(reached[-1] | reached[-1] << length * chunk & inside)
            copies, chunk = copies - chunk, chunk * 2
    used, total = {fitting[0]: 1}, reached[-1].bit_length() - 1
    for (length, chunk), before in zip(reversed(steps), reversed(reached[:-1])):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + chunk
            total -= length * chunk
    return used


class _Pieces:
    """Pieces left to place, as runs of equal ones: (how many, length, first rank, start of the part still to place)."""

    def __init__(self, counts: dict[int, int]):
        self.left = {length: n for length, n in counts.items() if n}
        self.runs = {length: [(n, length, 0, 0)] for length, n in self.left.items()}

    def take(self, length: int, number: int) -> Iterator[tuple[int, int, int, int]]:
        self.left[length] -= number
        while number:
            n, source, rank, start = self.runs[length].pop()
            used = min(n, number)
            if n > used:
                self.runs[length].append((n - used, source, rank + used, start))
            number -= used
            yield used, source, rank, start
        if not self.left[length]:
            del self.left[length], self.runs[length]

    def give_back(self, length: int, run: tuple[int, int, int, int]) -> None:
        self.left[length] = self.left.get(length, 0) + run[0]
        self.runs.setdefault(length, []).append(run)


def plan_windows(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where the pieces of each length go, given how many there are.

    A row holds for a run of ranks of one length: length, first rank, start and
    length of the part placed, copies in a window, first window, offset there,
    and how many of the run's pieces come before the first rank. Pieces that
    were cut have a row for each part; rows with a rank in common start and end
    at the same ranks.
    """
    pieces, rows, window = _Pieces(counts), [], 0
    total = sum(length * n for length, n in counts.items())
    while total:
        size = capacity if total >= capacity else 1 << total.bit_length() - 1
        used = fullest_choice(pieces.left, size)
        gap = size - sum(length * n for length, n in used.items())
        needed = dict(used)
        if gap:
            cut = max(pieces.left, key=lambda length: (pieces.left[length] // (used.get(length, 0) + 1), -length))
            needed[cut] = needed.get(cut, 0) + 1
        times = min(pieces.left[length] // n for length, n in needed.items())
        offset = 0
        for length, copies in used.items():
            placed = 0
            for n, source, rank, start in pieces.take(length, copies * times):
                rows.append((source, rank, n, start, length, copies, window, offset, placed))
                placed += n
            offset += length * copies
        if gap:
            placed = 0
            for n, source, rank, start in list(pieces.take(cut, times)):
                rows.append((source, rank, n, start, gap, 1, window, offset, placed))
                placed += n
                pieces.give_back(cut - gap, (n, source, rank, start + gap))
        window += times
        total -= size * times
    return _aligned(rows)


def _aligned(rows: list[tuple[int, ...]]) -> np.ndarray:
    """The rows, split so that those with a rank in common start at the same one; without their number of pieces."""
    if not rows:
        return np.empty((0, 8), np.int64)
    table = np.array(rows, np.int64)
    key, number = table[:, 0] << 48 | table[:, 1], table[:, 2]
    marks = np.unique(np.concatenate((key, key + number)))
    first, last = np.searchsorted(marks, key), np.searchsorted(marks, key + number)
    parts = last - first
    at = np.repeat(np.arange(len(table)), parts)
    mark = marks[np.arange(len(at)) - np.repeat(np.cumsum(parts) - parts, parts) + first[at]]
    split = np.delete(table[at], 2, axis=1)
    split[:, 7] += mark - key[at]
    split[:, 1] += mark - key[at]
    return split[np.lexsort((split[:, 2], split[:, 1], split[:, 0]))]


def token_pieces(df: DataFrame, vocabulary_path: str, capacity: int, end_id: int, text: str, key: str) -> DataFrame:
    """One row per piece of at most ``capacity`` ids, with its rank among equally long pieces of its task."""
    ship_package(df.sparkSession)
    source = df.select(F.col(key), F.col(text))
    schema = StructType(
        [source.schema[0]] + StructType.fromDDL("start long, length long, doc_tokens long, ids binary, task int, rank long").fields
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, task = byte_encoding(vocabulary_path), TaskContext.get().partitionId()
        seen = [0] * (capacity + 1)

        def batch_of(keys: pa.Array, rows: list[tuple]) -> pa.RecordBatch:
            at, *made = zip(*rows)
            columns = [pa.array(x, f.dataType.simpleString() == "binary" and pa.binary() or pa.int64()) for x, f in zip(made, schema.fields[1:5])]
            tasks = pa.array(np.full(len(rows), task, np.int32))
            return pa.RecordBatch.from_arrays([keys.take(pa.array(at)), *columns, tasks, pa.array(made[4], pa.int64())], schema.names)

        for batch in batches:
            rows, held = [], 0
            for i, value in enumerate(batch.column(1)):
                ids = encoding.encode(value.as_py() or "", allowed_special="all")
                whole = np.array([*ids, end_id], "<u4")
                for start in range(0, len(whole), capacity):
                    part = whole[start : start + capacity]
                    rows.append((i, start, len(part), len(whole), part.tobytes(), seen[len(part)]))
                    seen[len(part)] += 1
                held += len(whole)
                if held > 1 << 20:
                    yield batch_of(batch.column(0), rows)
                    rows, held = [], 0
            if rows:
                yield batch_of(batch.column(0), rows)

    return source.mapInArrow(run, schema)


def fill_windows(
    df: DataFrame, vocabulary_path: str, capacity: int = 1024, end_id: int = 0, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Every piece of every document with its ids and the sequence and offset at which it is placed.

    A document is the ids of its whole text followed by ``end_id``; NULL and
    empty texts are the end id alone. All sequences are full except the last
    few, whose lengths are powers of two. Documents longer than ``capacity`` are
    cut into full pieces and a rest; others are cut only where nothing else
    fills a sequence. ``ids`` holds unsigned 32-bit numbers, lowest byte first.
    Repeated rows and rows with a NULL key are packed like any other; an empty
    table gives no rows. Other columns are ignored.
    """
    pieces = stored(token_pieces(df, vocabulary_path, capacity, end_id, text, key), "token-pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    # Stored, their size is known before the join, which then moves the pieces only if there are very many tasks.
    offsets = stored(offsets, "earlier-pieces")
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    plan = plan_windows(counts, capacity)
    ranked = pieces.join(offsets, ["length", "task"]).select(
        F.col(key), "start", "length", "doc_tokens", "ids", (F.col("rank") + F.col("earlier")).alias("rank")
    )
    schema = StructType(
        [ranked.schema[0]]
        + StructType.fromDDL("start long, length long, doc_tokens long, ids binary, sequence_id long, offset long").fields
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = plan[:, 0] << 48 | plan[:, 1]
        for batch in batches:
            start, length, rank = (batch.column(i).to_numpy() for i in (1, 2, 5))
            last = np.searchsorted(keys, length << 48 | rank, "right")
            first = np.searchsorted(keys, keys[last - 1])
            at = np.repeat(np.arange(len(rank)), last - first)
            row = np.arange(len(at)) - np.repeat(np.cumsum(last - first) - last, last - first)
            _, first_rank, part, size, copies, window, offset, placed = plan[row].T
            nth = rank[at] - first_rank + placed
            ids = batch.column(4).take(pa.array(at))
            cut = np.flatnonzero(size != length[at])
            if len(cut):
                values = ids.to_pylist()
                for i in cut.tolist():
                    values[i] = values[i][4 * part[i] : 4 * (part[i] + size[i])]
                ids = pa.array(values, pa.binary())
            made = [start[at] + part, size, batch.column(3).to_numpy()[at], ids, window + nth // copies, offset + nth % copies * size]
            columns = [x if isinstance(x, pa.Array) else pa.array(x) for x in made]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), *columns], schema.names)

    return ranked.mapInArrow(place, schema)
