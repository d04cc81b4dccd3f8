"""Exact similarity join of documents on their five-word shingles.

Two documents link when the Jaccard similarity of their shingle sets reaches the
threshold; the result gives each document the number of its links and the
smallest document it can reach over links.

Documents with equal sets form one class, so copies are never compared; one of
its rows, told from others by a 64-bit hash of key and text, stands for it. Each
class enters an index under its rarest shingles, as many as any linked set must
share one of. An index list is ordered by set size and broken where the next set
is too large for all before it, so whole blocks of it are skipped. Classes that
stay together in some list form a family. Inside a family the sets are
taken by size: a set's answers come first from bounds on the answers of the most
similar set before it, and only undecided pairs are intersected. Links are
counted where they are found, so a large family gives no row per link.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revsieve.llm.components import connected_components
from revsieve.llm.storage import stored
from revsieve.llm.words import Block, map_texts, mix

#: At most so many of the most common shingles are put last in the order of rarity; the rest keep the order of their hashes.
MAX_COMMON = 100_000
COMMON_IN_BLOCK = 2
#: One shingle in so many is indexed beyond the least number; linked sets then share as many more.
SPARE = 20
COUNTING_BLOCK_BYTES = 1 << 20
#: Bits of the table that marks documents whose texts are compared (4 MB).
MEMBER_BITS = 1 << 25
#: Families of more classes are compared block by block, each pair of blocks in a group of its own.
BLOCK_CLASSES = 4_000


def _summary(block: Block) -> list[np.ndarray | pa.Array]:
    """Size and 128-bit fingerprint of each set; the block's first row carries the shingles that many of its texts share."""
    sets = block.shingle_sets()
    sizes = np.array([len(s) for s in sets], np.int64)
    first = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
    second = np.array([mix(s ^ np.uint64(77)).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
    shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
    shared = shingles[counts >= COMMON_IN_BLOCK].view(np.int64)
    offsets = np.full(len(sets) + 1, len(shared), np.int32)
    offsets[0] = 0
    return [sizes, first, second, pa.ListArray.from_arrays(pa.array(offsets), pa.array(shared))]


def _needed(percent: int, size: np.ndarray | int) -> np.ndarray | int:
    """Least overlap of a set with any set it links to."""
    return (percent * size + 99) // 100


def _rarest(sets: list[np.ndarray], common: np.ndarray, rank: np.ndarray, percent: int) -> list[np.ndarray]:
    """For each set the shingles under which it is indexed, rarest first."""
    out = []
    for s in sets:
        wanted = len(s) - _needed(percent, len(s)) + 1 + len(s) // SPARE if len(s) else 0
        if len(common) and wanted:
            place = np.minimum(np.searchsorted(common, s), len(common) - 1)
            is_common = common[place] == s
            rare = s[~is_common][:wanted]
            if len(rare) < wanted:
                found = place[is_common]
                rest = found[np.argsort(rank[found])][: wanted - len(rare)]
                rare = np.concatenate((rare, common[rest]))
            out.append(rare)
        else:
            out.append(s[:wanted])
    return out


def _index_entries(block: Block, common: np.ndarray, rank: np.ndarray, percent: int) -> list[np.ndarray | pa.Array]:
    rare = _rarest(block.shingle_sets(), common, rank, percent)
    offsets = np.concatenate(([0], np.cumsum([len(r) for r in rare]))).astype(np.int32)
    return [pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(rare).view(np.int64)))]


def _set_bytes(block: Block) -> list[pa.Array]:
    return [pa.array([s.tobytes() for s in block.shingle_sets()], pa.binary())]


def link_family(
    ids: list[int], sets: list[np.ndarray], copies: list[int], sides: list[int], percent: int
) -> tuple[list[tuple[int, int]], dict[int, int]]:
    """Edges that connect exactly the sets that links connect, and the number of documents that each set links to.

    If the sets come from two sides, only those of different sides are compared.
    """
    order = sorted(range(len(ids)), key=lambda i: (len(sets[i]), ids[i]))
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    weights, side = np.array(copies, np.int64)[order], np.array(sides, np.int64)[order]
    across = len(set(sides)) > 1
    links = np.zeros(len(ids), np.int64)
    sizes = np.array([len(s) for s in sets], np.int64)
    ends = np.cumsum(sizes)
    shingles, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rarity = np.empty(len(shingles), np.int64)
    rarity[np.argsort(counts, kind="stable")] = np.arange(len(shingles))
    flat = rarity[inverse]
    # The rarest shingles stand in one set only, so no other set can be found by them.
    alone = int(np.count_nonzero(counts == 1))
    del inverse
    members = [np.sort(flat[e - n : e]) for e, n in zip(ends.tolist(), sizes.tolist())]
    index: dict[int, list[int]] = {}
    group = np.arange(len(ids))
    no_answers = np.empty(0, np.int32), np.empty(0, np.int32)
    answers: list[tuple[np.ndarray, np.ndarray]] = []
    present = np.zeros(len(shingles), bool)
    edges = []

    def overlaps(candidates: np.ndarray) -> np.ndarray:
        return np.array([np.count_nonzero(present[members[c]]) for c in candidates.tolist()], np.int64)

    for y, own in enumerate(members):
        size = int(sizes[y])
        smallest = int(np.searchsorted(sizes, _needed(percent, size)))
        prefix = own[: size - _needed(percent, size) + 1]
        found = []
        for token in prefix[np.searchsorted(prefix, alone) :].tolist():
            entries = index.setdefault(token, [])
            if entries and entries[-1] >= smallest:
                found.append(np.array(entries))
            entries.append(y)
        known, known_overlap = np.empty(0, np.int64), np.empty(0, np.int64)
        if found:
            candidates, shared = np.unique(np.concatenate(found), return_counts=True)
            wanted = candidates >= smallest
            if across:
                wanted &= side[candidates] != side[y]
            candidates, shared = candidates[wanted], shared[wanted]
            found = candidates.tolist()
        if found:
            least = -(-percent * (sizes[candidates] + size) // (100 + percent))
            present[own] = True
            nearest = int(np.argmax(shared))
            x = int(candidates[nearest])
            both = int(overlaps(candidates[nearest : nearest + 1])[0])
            known, known_overlap = np.array([x]), np.array([both])
            linked = [x] if both >= least[nearest] else []
            # An overlap with x bounds the overlap with y by the shingles in which x and y differ.
            of_x, overlap_x = answers[x]
            place = np.minimum(np.searchsorted(of_x, candidates), max(len(of_x) - 1, 0))
            seen = of_x[place] == candidates if len(of_x) else np.zeros(len(candidates), bool)
            of_candidate = overlap_x[place] if len(of_x) else np.zeros(len(candidates), np.int64)
            surely = seen & (of_candidate - (sizes[x] - both) >= least)
            never = seen & (of_candidate + (size - both) < least)
            linked += candidates[surely & (candidates != x)].tolist()
            open_ones = np.flatnonzero(~(surely | never) & (candidates != x))
            if len(open_ones):
                exact = overlaps(candidates[open_ones])
                linked += candidates[open_ones][exact >= least[open_ones]].tolist()
                known = np.append(known, candidates[open_ones])
                known_overlap = np.append(known_overlap, exact)
                by_id = np.argsort(known)
                known, known_overlap = known[by_id], known_overlap[by_id]
            present[own] = False
            links[linked] += weights[y]
            links[y] += weights[linked].sum()
            for z in linked:
                if group[z] != group[y]:
                    edges.append((ids[z], ids[y]))
                    group[group == group[z]] = group[y]
        # Sets of one side are never compared, so there an answer could bound no other.
        answers.append(no_answers if across else (known.astype(np.int32), known_overlap.astype(np.int32)))
    return edges, {i: n for i, n in zip(ids, links.tolist()) if n}


def _link_groups(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Edges (a, b) and link counts (a, links) of each family; its rows follow each other, possibly over several batches.

    A row that the table repeats counts once.
    """
    current, rows = None, {}

    def finish() -> Iterator[pa.RecordBatch]:
        # Two blocks of which one is empty have nothing to compare: each block is also compared with itself.
        if len(rows) > 1 and (current[1] == current[2] or len({side for *_, side in rows.values()}) > 1):
            edges, links = link_family(list(rows), *map(list, zip(*rows.values())), percent)
            a = [*(a for a, _ in edges), *links]
            b = [*(b for _, b in edges), *[None] * len(links)]
            n = [*[None] * len(edges), *links.values()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (a, b, n)], ["a", "b", "links"])

    for batch in batches:
        family, low, high, own, copies, row, content = (c.to_pylist() for c in batch.columns)
        for key, side, n, i, s in zip(zip(family, low, high), own, copies, row, content):
            if key != current:
                yield from finish()
                current, rows = key, {}
            rows[i] = np.frombuffer(s, np.uint64), n, side
    yield from finish()


def _only_members(docs: DataFrame, members: DataFrame) -> DataFrame:
    """The documents that may be members, by a bit table of fixed size, so that few other texts are shuffled.

    Members always pass. The more of them there are, the more other documents pass too.
    """
    slot = F.pmod("row", F.lit(MEMBER_BITS))
    words = members.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, int(slot % 64)))").alias("bits")
    ).toArrow()
    table = np.zeros(MEMBER_BITS // 64, np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    table = table.view(np.uint64)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(2).to_numpy()
            hit = (table[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)
            yield batch.select([0, 1]).filter(pa.array(hit == 1))

    return docs.withColumn("slot", slot).mapInArrow(choose, docs.schema)


def similar_documents(df: DataFrame, percent: int = 80, text: str = "text", key: str = "doc_id") -> DataFrame:
    """(key, n_shingles, component_id, n_links) for every row.

    ``component_id`` is the smallest key reachable over links, the row's own
    included; ``n_links`` is the number of other rows that the row links with.
    Texts are compared in lower case (A-Z). A text of fewer than five words is one
    shingle; NULL, empty and blank texts have none and link with nothing. Repeated
    rows and rows with a NULL key link like all others; the component is NULL only
    where no row in reach has a key. Other columns are ignored.
    """
    docs = df.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    docs = docs.withColumn("row", F.xxhash64("doc", "text"))
    summary = stored(
        map_texts(
            docs, "text", ["doc", "row"], "n long, fa long, fb long, common array<long>", _summary,
            block_bytes=COUNTING_BLOCK_BYTES,
        ),
        "shingle-sets",
    )
    top = (
        summary.select(F.explode("common").alias("shingle")).groupBy("shingle").count()
        .orderBy(F.desc("count"), "shingle").limit(MAX_COMMON).collect()
    )
    common = np.array([r["shingle"] for r in top], np.int64).view(np.uint64)
    by_value = np.argsort(common)
    common, rank = common[by_value], -by_value
    classes = summary.filter("n > 0").groupBy("fa", "fb").agg(
        F.min("row").alias("row"), F.min("doc").alias("least"), F.first("n").alias("n"), F.count("*").alias("copies")
    )
    classes = stored(classes, "set-classes")

    entries = map_texts(
        docs, "text", ["row"], "shingles array<long>", partial(_index_entries, common=common, rank=rank, percent=percent)
    )
    entries = entries.join(classes.select("row", "n"), "row").select("row", "n", F.explode("shingles").alias("shingle"))
    by_size = Window.partitionBy("shingle").orderBy("n", "row")
    near = lambda smaller, larger: F.coalesce(smaller * 100 >= larger * percent, F.lit(False))
    shared = entries.withColumns({"before": F.lag("n").over(by_size), "after": F.lead("n").over(by_size)})
    shared = stored(
        shared.filter(near(F.col("before"), F.col("n")) | near(F.col("n"), F.col("after"))).select("row", "n", "shingle"),
        "shared-shingles",
    )
    least = 1 + F.floor(F.ceil(F.col("n") * percent / 100) / SPARE)
    possible = shared.groupBy("row", "n").count().filter(F.col("count") >= least).select("row")
    neighbours = (
        shared.join(possible, "row")
        .withColumns({"a": F.lag("row").over(by_size), "before": F.lag("n").over(by_size)})
        .filter(near(F.col("before"), F.col("n"))).select("a", F.col("row").alias("b"))
    )
    families = stored(connected_components(neighbours), "set-families")
    blocks = families.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_CLASSES).cast("int").alias("blocks"))
    members = (
        families.join(blocks, "component").join(classes.select(F.col("row").alias("node"), "copies"), "node")
        .withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            F.col("node").alias("row"), "component",
            F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "copies",
        )
    )
    texts = _only_members(docs.select("row", "text"), members).join(members, "row")
    contents = map_texts(texts, "text", ["component", "low", "high", "own", "copies", "row"], "content binary", _set_bytes)
    keys = ["component", "low", "high"]
    grouped = contents.repartition(*keys).sortWithinPartitions(*keys)
    found = stored(grouped.mapInArrow(partial(_link_groups, percent=percent), "a long, b long, links long"), "links")
    components = connected_components(found.filter("b is not null").select("a", "b")).withColumnRenamed("node", "row")
    smallest = classes.join(components, "row").groupBy("component").agg(F.min("least").alias("smallest"))
    components = components.join(smallest, "component").select("row", "smallest")
    links = found.filter("links is not null").groupBy(F.col("a").alias("row")).agg(F.sum("links").alias("links"))
    result = classes.join(components, "row", "left").join(links, "row", "left").select(
        "fa", "fb", F.coalesce("smallest", "least").alias("component"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
    )
    return summary.join(result, ["fa", "fb"], "left").select(
        F.col("doc").alias(key),
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("doc")).alias("component_id"),
        F.coalesce("links", F.lit(0)).alias("n_links"),
    )
