"""Packs token sequences of documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for the packing, and there are
no more lengths than tokens in a sequence. So the packing is solved on counts
per length, whatever the number of documents, and every piece then finds its
place from its length and its rank among the pieces of that length:

1. Large lengths are sorted and cut into groups of equal cardinality; each is
   rounded up to the largest of its group (linear grouping).
2. For these few sizes, configurations of one sequence are chosen one after the
   other: each takes the largest size left and the combination that fills the
   sequence best, and is used as often as the counts allow.
3. The actual pieces take the places of the rounded ones.
4. Small pieces go where they fit best; new sequences are opened when none has room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revsieve.llm.encoding import word_encoder
from revsieve.llm.storage import stored
from revsieve.llm.words import text_blocks
from revsieve.llm.workers import ship_package

#: Lengths over the capacity divided by one of these count as large; the plan with the fewest sequences is taken.
LARGE_PARTS = (2, 3, 4)
GROUPS = 128


@dataclass
class Bins:
    """Equal sequences: how many, and how many pieces of which lengths each holds."""

    count: int
    items: list[tuple[int, int]]
    free: int


def _best_configuration(sizes: list[int], left: list[int], capacity: int) -> list[int]:
    """Copies of each size that fill the capacity best, the largest size left being among them."""
    largest = next(i for i, n in enumerate(left) if n)
    room = capacity - sizes[largest]
    reached = np.full(room + 1, -1, np.int32)
    reached[0] = -2
    steps: list[tuple[int, int]] = []
    for i, size in enumerate(sizes):
        copies, chunk = min(left[i] - (i == largest), room // size), 1
        while copies > 0:
            chunk = min(chunk, copies)
            weight = chunk * size
            if weight <= room:
                new = (reached[: room + 1 - weight] != -1) & (reached[weight:] == -1)
                reached[weight:][new] = len(steps)
                steps.append((i, chunk))
            copies, chunk = copies - chunk, chunk * 2
        if reached[room] != -1:
            break
    used = [0] * len(sizes)
    used[largest] = 1
    at = int(np.flatnonzero(reached != -1)[-1])
    while at:
        i, chunk = steps[reached[at]]
        used[i] += chunk
        at -= chunk * sizes[i]
    return used


def _pack_large(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[Bins]:
    """Lengths in falling order with their counts, packed by linear grouping."""
    total = int(counts.sum())
    if not total:
        return []
    ends = np.cumsum(counts)
    cuts = np.unique(np.linspace(0, total, min(GROUPS, total) + 1).astype(np.int64))
    sizes = lengths[np.searchsorted(ends, cuts[:-1], "right")].tolist()
    left, taken = np.diff(cuts).tolist(), cuts[:-1].tolist()
    made = []
    while any(left):
        used = _best_configuration(sizes, left, capacity)
        times = min(left[i] // n for i, n in enumerate(used) if n)
        slots = []
        for i, n in enumerate(used):
            for _ in range(n):
                slots.append(taken[i])
                taken[i] += times
                left[i] -= times
        # The pieces at these ranks change length at few places; between them all sequences are equal.
        changes = {0, times}
        for rank in slots:
            inner = ends[np.searchsorted(ends, rank, "right") : np.searchsorted(ends, rank + times, "left")] - rank
            changes.update(inner.tolist())
        marks = sorted(changes)
        for a, b in zip(marks, marks[1:]):
            actual = [int(lengths[np.searchsorted(ends, rank + a, "right")]) for rank in slots]
            items = [(size, actual.count(size)) for size in sorted(set(actual), reverse=True)]
            made.append(Bins(b - a, items, capacity - sum(actual)))
    return made


def plan_sequences(counts: dict[int, int], capacity: int) -> list[Bins]:
    """As few sequences as possible for so many pieces of each length from 1 to the capacity."""
    plans = [_plan(counts, capacity, capacity // part) for part in LARGE_PARTS]
    return min(plans, key=lambda plan: sum(b.count for b in plan))


def _plan(counts: dict[int, int], capacity: int, small: int) -> list[Bins]:
    lengths = np.array(sorted((n for n in counts if counts[n]), reverse=True), np.int64)
    numbers = np.array([counts[n] for n in lengths.tolist()], np.int64)
    large = lengths > small
    by_room: dict[int, list[Bins]] = {}
    for bins in _pack_large(lengths[large], numbers[large], capacity):
        by_room.setdefault(bins.free, []).append(bins)
    for length, number in zip(lengths[~large].tolist(), numbers[~large].tolist()):
        while number:
            free = min((f for f in by_room if f >= length), default=None)
            if free is None:
                fits = capacity // length
                bins = Bins(-(-number // fits), [], capacity)
            else:
                bins, fits = by_room[free].pop(), free // length
                if not by_room[free]:
                    del by_room[free]
            each = min(fits, number)
            used = min(bins.count, number // each)
            if bins.count > used:
                by_room.setdefault(bins.free, []).append(Bins(bins.count - used, list(bins.items), bins.free))
            filled = Bins(used, [*bins.items, (length, each)], bins.free - each * length)
            by_room.setdefault(filled.free, []).append(filled)
            number -= used * each
    return [b for rest in by_room.values() for b in rest if b.items]


def _places(plan: list[Bins]) -> np.ndarray:
    """A row for each run of ranks of one length: length, first rank, copies in a sequence, first sequence, offset."""
    rows, next_rank, sequence = [], {}, 0
    for bins in plan:
        offset = 0
        for length, copies in bins.items:
            rank = next_rank.get(length, 0)
            rows.append((length, rank, copies, sequence, offset))
            next_rank[length] = rank + bins.count * copies
            offset += length * copies
        sequence += bins.count
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def token_pieces(df: DataFrame, vocabulary_path: str, capacity: int, end_id: int, text: str, key: str) -> DataFrame:
    """One row per piece of at most ``capacity`` ids, with its rank among equally long pieces of its task."""
    ship_package(df.sparkSession)
    source = df.select(F.col(key), F.col(text))
    schema = StructType(
        [source.schema[0]]
        + StructType.fromDDL("piece int, start long, length long, ids_crc32 long, task int, rank long").fields
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task = word_encoder(vocabulary_path), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            for row, block in text_blocks(batch.column(1), fold_case=True):
                ids, word_starts = encoder.encode(block)
                first = word_starts[block.first_word]
                rows: list[tuple[int, int, int, int, int, int]] = []
                for i, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
                    whole = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                    for piece, start in enumerate(range(0, len(whole), capacity)):
                        part = whole[start : start + capacity]
                        rows.append((row + i, piece, start, len(part), zlib.crc32(part.tobytes()), seen[len(part)]))
                        seen[len(part)] += 1
                at, piece, start, length, crc, rank = np.array(rows, np.int64).T
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(at)),
                        pa.array(piece.astype(np.int32)),
                        *map(pa.array, (start, length, crc)),
                        pa.array(np.full(len(at), task, np.int32)),
                        pa.array(rank),
                    ],
                    schema.names,
                )

    return source.mapInArrow(run, schema)


def pack_documents(
    df: DataFrame, vocabulary_path: str, capacity: int = 4096, end_id: int = 1, text: str = "text", key: str = "doc_id"
) -> DataFrame:
    """Every piece of every document with the sequence and offset at which it is placed.

    A document is the ids of its whole text followed by ``end_id``; NULL and
    empty texts are the end id alone. Only documents longer than ``capacity``
    are cut, into full pieces and a last one. Sequences have no gaps from
    offset 0. Repeated rows and rows with a NULL key are packed like any other;
    an empty table gives no rows. Other columns are ignored.
    """
    pieces = stored(token_pieces(df, vocabulary_path, capacity, end_id, text, key), "token-pieces")
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = _places(plan_sequences(counts, capacity))
    ranked = pieces.join(offsets, ["length", "task"]).select(
        key, "piece", "start", "length", "ids_crc32", (F.col("rank") + F.col("earlier")).alias("rank")
    )
    schema = StructType(ranked.schema.fields[:5] + StructType.fromDDL("sequence_id long, offset long").fields)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = places[:, 0] << 48 | places[:, 1]
        for batch in batches:
            length, rank = batch.column(3).to_numpy(), batch.column(5).to_numpy()
            run = places[np.searchsorted(keys, length << 48 | rank, "right") - 1]
            nth = rank - run[:, 1]
            made = [run[:, 3] + nth // run[:, 2], run[:, 4] + nth % run[:, 2] * length]
            yield pa.RecordBatch.from_arrays(batch.columns[:5] + [pa.array(x) for x in made], schema.names)

    return ranked.mapInArrow(place, schema)
