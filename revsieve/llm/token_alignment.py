"""Aligns the tokens of two vocabularies over the same texts and counts which ids go together.

Both vocabularies spell out the same bytes. A byte offset at which a token of
each ends cuts a text's tokens into groups, the smallest parts in which the two
can be exchanged. Inside a group two tokens are linked if their bytes overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from revsieve.llm.byte_tokens import byte_encoding
from revsieve.llm.storage import stored
from revsieve.llm.workers import ship_package

#: An id pair is one number: first id times this, plus second id.
PAIR_BASE = 1 << 15
#: So many of the most frequent id pairs go to every task; the others are joined.
COMMON_PAIRS = 1 << 20
#: Groups of ids that a task keeps for the next texts.
GROUPS_KEPT = 1 << 18
#: Tokens handled before a task passes rows on, and id pairs it counts before it does.
TOKENS_AT_ONCE, PAIRS_AT_ONCE = 1 << 20, 1 << 22


def linked_ids(a: tuple[int, ...], b: tuple[int, ...], a_bytes: np.ndarray, b_bytes: np.ndarray) -> list[int]:
    """Id pairs of the tokens of one group whose bytes overlap; the arrays hold the length of every id."""
    links, i, j, a_end, b_end = [], 0, 0, a_bytes[a[0]], b_bytes[b[0]]
    while True:
        links.append(a[i] * PAIR_BASE + b[j])
        # Of two linked tokens, the one that ends first has no further links; both end only with the group.
        if a_end < b_end:
            i += 1
            a_end += a_bytes[a[i]]
        elif b_end < a_end:
            j += 1
            b_end += b_bytes[b[j]]
        else:
            return links


class Aligner:
    """Encodes texts with a byte-level vocabulary and one of pieces, and aligns the ids.

    Both put a space before the text. Groups met before are looked up.
    """

    def __init__(self, byte_vocabulary: str, piece_model: str):
        from sentencepiece import SentencePieceProcessor

        self.encoding = byte_encoding(byte_vocabulary)
        self.a_bytes = np.zeros(self.encoding.n_vocab, np.int64)
        for piece in self.encoding.token_byte_values():
            self.a_bytes[self.encoding.encode_single_token(piece)] = len(piece)
        self.model = SentencePieceProcessor(model_file=piece_model)
        if self.model.vocab_size() > PAIR_BASE:
            raise ValueError(f"{piece_model} has more than {PAIR_BASE} ids")
        pieces = enumerate(map(self.model.id_to_piece, range(self.model.vocab_size())))
        self.b_spelled = [
            bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode() for i, piece in pieces
        ]
        self.b_bytes = np.array(list(map(len, self.b_spelled)))
        self.pairs: dict[int, str] = {}
        self.groups: dict[tuple[tuple[int, ...], tuple[int, ...]], tuple[str, list[int]]] = {}

    def _group(self, a: tuple[int, ...], b: tuple[int, ...]) -> tuple[str, list[int]]:
        found = self.groups.get((a, b))
        if found is None:
            if len(self.groups) >= GROUPS_KEPT:
                self.groups.clear()
            found = f"{','.join(map(str, a))}|{','.join(map(str, b))}", linked_ids(a, b, self.a_bytes, self.b_bytes)
            if len(a) + len(b) < 20:
                self.groups[a, b] = found
        return found

    def align(self, text: str) -> tuple[int, int, list[str], np.ndarray]:
        """Numbers of ids, the groups written ``a1,a2|b1``, and the id pairs of all links; nothing for a text that can't be spelled."""
        a = self.encoding.encode_to_numpy(" " + text, disallowed_special=()).astype(np.int64)
        b_ids = self.model.encode(text, num_threads=1)
        b = np.array(b_ids, np.int64)
        # The byte-level vocabulary spells every text exactly.
        if b"".join([self.b_spelled[i] for i in b_ids]) != b" " + text.encode():
            return 0, 0, [], np.empty(0, np.uint32)
        a_at = dict(zip(np.cumsum(self.a_bytes[a]).tolist(), range(1, len(a) + 1)))
        b_at = dict(zip(np.cumsum(self.b_bytes[b]).tolist(), range(1, len(b) + 1)))
        common = sorted(a_at.keys() & b_at.keys())
        a_cuts, b_cuts = (np.array([0, *map(at.__getitem__, common)]) for at in (a_at, b_at))
        # Most groups are one id on each side: all are taken as such first, and the larger ones are put right.
        links = a[a_cuts[1:] - 1] * PAIR_BASE + b[b_cuts[1:] - 1]
        listed = links.tolist()
        if len(self.pairs) > GROUPS_KEPT:
            self.pairs.clear()
        self.pairs.update({pair: f"{pair // PAIR_BASE}|{pair % PAIR_BASE}" for pair in set(listed).difference(self.pairs)})
        groups, more = list(map(self.pairs.__getitem__, listed)), []
        larger = np.flatnonzero((np.diff(a_cuts) > 1) | (np.diff(b_cuts) > 1))
        edges = (cuts[larger + last].tolist() for cuts in (a_cuts, b_cuts) for last in (0, 1))
        a_ids = a.tolist()
        for g, i, next_i, j, next_j in zip(larger.tolist(), *edges):
            groups[g], inner = self._group(tuple(a_ids[i:next_i]), tuple(b_ids[j:next_j]))
            more += inner
        return len(a), len(b), groups, np.concatenate((np.delete(links, larger), np.array(more, np.int64))).astype(np.uint32)


@cache
def aligner(byte_vocabulary: str, piece_model: str) -> Aligner:
    """This process's aligner for two vocabulary files."""
    return Aligner(byte_vocabulary, piece_model)


ALIGNED = (
    "n_a long, n_b long, n_groups long, n_links long, groups string, linked_pairs binary, linked_times binary"
)


def align_tokens(df: DataFrame, byte_vocabulary: str, piece_model: str, text: str = "text", key: str = "doc_id") -> DataFrame:
    """For every row its key, the numbers of tokens, groups and links, the groups, and how often it links each id pair.

    ``groups`` lists the groups in order, ``a1,a2|b1;a3|b2``. ``linked_pairs``
    and ``linked_times`` hold 32-bit numbers, lowest byte first: the distinct id
    pairs (see ``PAIR_BASE``) in rising order, and the links of each. Special
    tokens are plain text. NULL and empty texts, and texts that one of the
    vocabularies can't spell exactly, have no tokens: zeros and empty columns.
    Repeated rows and NULL keys are kept; other columns are ignored.
    """
    ship_package(df.sparkSession)
    source = df.select(F.col(key), F.col(text))
    schema = StructType([source.schema[0]] + StructType.fromDDL(ALIGNED).fields)

    def row_of(text: str | None) -> tuple:
        if not text:
            return 0, 0, 0, 0, "", b"", b""
        n_a, n_b, groups, links = aligner(byte_vocabulary, piece_model).align(text)
        pairs, times = np.unique(links, return_counts=True)
        columns = pairs.astype("<u4").tobytes(), times.astype("<u4").tobytes()
        return n_a, n_b, len(groups), len(links), ";".join(groups), *columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, first, held = [], 0, 0
            for i, value in enumerate(batch.column(1), 1):
                rows.append(row_of(value.as_py()))
                held += rows[-1][0]
                if held > TOKENS_AT_ONCE or i == len(batch):
                    made = [pa.array(x, kind) for x, kind in zip(zip(*rows), [pa.int64()] * 4 + [pa.string()] + [pa.binary()] * 2)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, i - first), *made], schema.names)
                    rows, first, held = [], i, 0

    return source.mapInArrow(run, schema)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """For each id pair its number of links in all texts, ``n``, and whether its second id has no more frequent pair, ``best``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def summed() -> tuple[np.ndarray, np.ndarray]:
            pairs, at = np.unique(np.concatenate([p for p, _ in held]), return_inverse=True)
            return pairs, np.bincount(at, np.concatenate([n for _, n in held])).astype(np.int64)

        for batch in batches:
            for pairs, times in zip(*batch.columns):
                held.append((np.frombuffer(pairs.as_py(), "<u4"), np.frombuffer(times.as_py(), "<u4").astype(np.int64)))
                if len(held) == 256:
                    held = [summed()]
                    if len(held[0][0]) > PAIRS_AT_ONCE:
                        yield pa.RecordBatch.from_arrays([pa.array(held[0][0].astype(np.int64)), pa.array(held[0][1])], ["pair", "n"])
                        held = []
        if held:
            pairs, n = summed()
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n)], ["pair", "n"])

    partly = aligned.select("linked_pairs", "linked_times").mapInArrow(count, "pair long, n long")
    counts = stored(partly.groupBy("pair").agg(F.sum("n").alias("n")), "pair-counts")
    second = F.col("pair") % PAIR_BASE
    most = counts.groupBy(second.alias("second")).agg(F.max("n").alias("most"))
    return counts.join(most, second == F.col("second")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def link_agreement(aligned: DataFrame, keep: list[str], common: int = COMMON_PAIRS) -> DataFrame:
    """The ``keep`` columns of stored alignments with ``n_best`` and ``count_sum``.

    ``count_sum`` adds up, over a row's links, how many links all texts have
    between the same two ids; ``n_best`` counts the links for which no other
    first id is linked more often with the second one. The ``common`` most
    frequent pairs are looked up in place and the rest joined.
    """
    counts = stored(pair_counts(aligned), "best-pairs")
    head = counts.orderBy(F.desc("n"), "pair").limit(common).toPandas().sort_values("pair")
    known = aligned.sparkSession.sparkContext.broadcast(tuple(head[c].to_numpy() for c in ("pair", "n", "best")))
    kept = aligned.select(*[F.col(c).alias(f"kept_{i}") for i, c in enumerate(keep)], "linked_pairs", "linked_times")
    schema = StructType(
        kept.schema.fields[: len(keep)]
        + StructType.fromDDL("n_best long, count_sum long, rare array<struct<pair: long, times: long>>").fields
    )
    rare_type = pa.list_(pa.struct([("pair", pa.int64()), ("times", pa.int64())]))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, n, best = known.value
        for batch in batches:
            rows = []
            for pairs, times in zip(batch.column(len(keep)), batch.column(len(keep) + 1)):
                own, number = np.frombuffer(pairs.as_py(), "<u4").astype(np.int64), np.frombuffer(times.as_py(), "<u4").astype(np.int64)
                at = np.minimum(np.searchsorted(pair, own), max(len(pair) - 1, 0))
                found = pair[at] == own if len(pair) else np.zeros(len(own), bool)
                at, times_found = at[found], number[found]
                rare = [{"pair": p, "times": t} for p, t in zip(own[~found].tolist(), number[~found].tolist())]
                rows.append((int(times_found[best[at]].sum()), int((times_found * n[at]).sum()), rare))
            made = [pa.array(x, kind) for x, kind in zip(zip(*rows), (pa.int64(), pa.int64(), rare_type))] if rows else []
            if rows:
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], *made], schema.names)

    partly = stored(kept.mapInArrow(look_up, schema).withColumn("row", F.monotonically_increasing_id()), "looked-up-pairs")
    rest = (
        partly.select("row", F.inline("rare"))
        .join(counts, "pair")
        .groupBy("row")
        .agg(F.sum(F.when(F.col("best"), F.col("times"))).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more_sum"))
    )
    total = lambda own, more: (F.col(own) + F.coalesce(more, F.lit(0))).alias(own)
    return partly.join(rest, "row", "left").select(
        *[F.col(f"kept_{i}").alias(c) for i, c in enumerate(keep)], total("n_best", "more_best"), total("count_sum", "more_sum")
    )
