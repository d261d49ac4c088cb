"""Groups of documents whose word shingles overlap, by an exact grouped prefix join.

Two sets that reach a Jaccard similarity must share a shingle within a short
prefix of each, whatever the order of shingles, as long as all sets use the same.

1. Equal sets are one set from the start.
2. Shingles that a sample of the documents repeats come last, the others in the order of
   their hashes.  In prefixes of twice the length, sets that link share many shingles.
   Sets that share fewer with others link with nothing, which settles most of them.
   Among the rest, rare shingles come first.
3. Others that share a prefix shingle are joined to the smallest of them, which
   gives groups of candidates without listing pairs.
4. Each group's sets meet in tasks of bounded size.  There, sets with the same
   prefix and size form one group; pairs of such groups that share a prefix
   shingle and fit in size are expanded, and their members compared.  Members
   already connected are not compared again, so copies cost no more than others.
5. The links found give the connected components.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavecast.llm.common import saved, slices, table
from wavecast.llm.components import components

WORDS = 4                 # per shingle
PERCENT = 85              # of the union that the intersection must reach
RANGE_SHINGLES = 2_000_000  # of prefixes per range of hashes; one task sees a range
BROADCAST_SETS = 1_000_000  # ids and sizes of so many sets take 24 MB
SAMPLE = 20_000           # documents that tell which shingles are frequent; this changes the work, never the result
MARK_BITS = 26            # of the hashes marked as frequent: 8 MB
TILE_SHINGLES = 1_000_000  # per block of a candidate group; a task sees two blocks
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


def shingles(text: str | None, size: int = WORDS) -> np.ndarray:
    """Distinct hashes of runs of ``size`` words, ascending; of the whole text if it has fewer words.

    Only A-Z are lower-cased, and words end at ASCII white space.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    runs = max(len(words) - size + 1, 1)
    parts = [hashes[k:k + runs] * _MIX[k] for k in range(min(size, len(words)))]
    mixed = reduce(np.add, parts)
    return np.unique(mixed ^ (mixed >> np.uint64(31)))


def prefix_length(size: int, percent: int) -> int:
    return size + (-percent * size) // 100 + 1


def set_id(hashes: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63) if len(hashes) else None


def describe(documents: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``set_id``, equal for equal sets and null for empty ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles(t, words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(map(set_id, sets), pa.int64())],
                                             names=["doc_id", "n_shingles", "set_id"])

    return documents.mapInArrow(run, "doc_id long, n_shingles long, set_id long")


def frequent_marks(sample: DataFrame, words: int) -> np.ndarray:
    """A bit for each value of the first bits of a shingle's hash, set if texts of the sample share such a shingle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = {s.tobytes(): s for s in (shingles(t, words) for t in batch.column(0).to_pylist())}
            short = np.sort(np.concatenate(list(sets.values())) >> np.uint64(64 - MARK_BITS)).astype(np.uint32)
            edges = np.searchsorted(short, np.arange(17) << (MARK_BITS - 4))
            yield pa.RecordBatch.from_arrays([pa.array(range(16)), pa.array([short[i:j].tobytes() for i, j in zip(edges, edges[1:])])], names=["part", "short"])

    def mark(pdf: pd.DataFrame) -> pd.DataFrame:
        short = np.concatenate([np.frombuffer(b, np.uint32) for b in pdf["short"]]) & np.uint32((1 << (MARK_BITS - 4)) - 1)
        return pd.DataFrame({"part": pdf["part"][:1], "marks": [np.packbits(np.bincount(short, minlength=1 << (MARK_BITS - 4)) > 1).tobytes()]})

    found = {r.part: r.marks for r in sample.select("text").mapInArrow(run, "part long, short binary").groupBy("part").applyInPandas(mark, "part long, marks binary").collect()}
    return np.frombuffer(b"".join(found.get(part, bytes(1 << (MARK_BITS - 7))) for part in range(16)), np.uint8)


def prefix_of(hashes: np.ndarray, marks: np.ndarray, percent: int) -> np.ndarray:
    """The first shingles of a set, in twice the length of its prefix: those without a mark by hash, then those with one.

    Two sets that link have their first common shingles in both prefixes, as many as the
    shorter set's prefix is long.
    """
    short = hashes >> np.uint64(64 - MARK_BITS)
    marked = (marks[short >> np.uint64(3)] >> (7 - (short & np.uint64(7))).astype(np.uint8)) & 1 == 1
    length = 2 * prefix_length(len(hashes), percent) - 1
    rare = hashes[~marked][:length]
    return np.concatenate([rare, hashes[marked][:length - len(rare)]])


def packed_prefixes(documents: DataFrame, words: int, percent: int, marks: np.ndarray, bits: int) -> DataFrame:
    """The prefixes of all sets in compact rows, dealt into ``2 ** bits`` ranges of their hashes.

    A row holds the next 32 bits of its shingles, ordered by the set they belong to,
    and how many belong to each of ``ids``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 2048):
            sets = {set_id(s): prefix_of(s, shared.value, percent) for s in (shingles(t, words) for t in batch.column(1).to_pylist()) if len(s)}
            if not sets:
                continue
            ids = np.array(list(sets))
            owner = np.repeat(np.arange(len(ids)), [len(s) for s in sets.values()])
            found = np.concatenate(list(sets.values()))
            part = (found >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(found), np.int64)
            order = np.argsort(part, kind="stable")
            short = (found >> np.uint64(32 - bits)).astype(np.uint32)[order]
            ends = np.searchsorted(part[order], np.arange((1 << bits) + 1))
            rows = []
            for number, (start, end) in enumerate(zip(ends, ends[1:])):
                if end > start:
                    here, n = np.unique(owner[order[start:end]], return_counts=True)
                    rows.append((number, short[start:end].tobytes(), n.astype(np.uint32).tobytes(), ids[here].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=["part", "shingles", "counts", "ids"])

    return documents.mapInArrow(run, "part long, shingles binary, counts binary, ids binary")


def shared_shingles(packed: DataFrame) -> DataFrame:
    """``set_id`` and ``shared``: how many shingles of its prefix are in that of another set.

    Hashes cut to fewer bits can make a shingle look shared, never the reverse.
    """
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        ids, place = np.unique(np.concatenate([np.frombuffer(i, np.int64) for i in pdf["ids"]]), return_inverse=True)
        counts = np.concatenate([np.frombuffer(c, np.uint32) for c in pdf["counts"]])
        short = np.concatenate([np.frombuffer(s, np.uint32) for s in pdf["shingles"]])
        # Equal sets from different tasks give equal keys, which count once.
        keys = np.unique((short.astype(np.uint64) << np.uint64(32)) | np.repeat(place, counts).astype(np.uint64))
        same = np.diff(keys >> np.uint64(32)) == 0
        shared = np.append(same, False) | np.append(False, same)
        n = np.bincount((keys[shared] & np.uint64(0xFFFFFFFF)).astype(np.int64), minlength=len(ids))
        return pd.DataFrame({"set_id": ids, "shared": n})[n > 0]

    return packed.groupBy("part").applyInPandas(run, "set_id long, shared long").groupBy("set_id").agg(F.sum("shared").alias("shared"))


def candidate_groups(sets: DataFrame, percent: int) -> DataFrame:
    """``set_id`` and ``grp`` of sets that share a prefix shingle with another, directly or over others.

    ``sets`` has ``set_id``, ``n`` and the array ``shingles``.  The rarest come first.
    """
    each = sets.select("set_id", "n", F.explode("shingles").alias("shingle"))
    shared = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("in_sets")).where("in_sets > 1")
    order = Window.partitionBy("set_id").orderBy("in_sets", "shingle")
    length = F.col("n") - F.ceil(F.col("n") * percent / 100) + 1 - F.col("alone")
    known = each.join(shared, "shingle")
    alone = known.groupBy("set_id").agg(F.count(F.lit(1)).alias("known")).join(sets.select("set_id", "n"), "set_id").select(
        "set_id", (F.col("n") - F.col("known")).alias("alone"))
    prefix = saved(known.join(alone, "set_id").withColumn("at", F.row_number().over(order)).where(F.col("at") <= length)
                   .select("shingle", "set_id"), "shingle-prefixes")
    firsts = prefix.groupBy("shingle").agg(F.min("set_id").alias("first"))
    edges = prefix.join(firsts, "shingle").where("set_id <> first").selectExpr("set_id AS a", "first AS b")
    return components(edges).selectExpr("node AS set_id", "component AS grp")


class Groups:
    """Which positions are connected so far."""

    def __init__(self, n: int):
        self.root = np.arange(n)
        self.members = {i: [i] for i in range(n)}

    def join(self, a: int, b: int) -> None:
        x, y = int(self.root[a]), int(self.root[b])
        if x != y:
            if len(self.members[x]) < len(self.members[y]):
                x, y = y, x
            moved = self.members.pop(y)
            self.root[moved] = x
            self.members[x] += moved


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set a position it is connected to by links among ``sets``; equal for connected ones."""
    sizes = np.array([len(s) for s in sets])
    found, place, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rank = np.empty(len(found), np.int64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(found))
    frequent = np.sort(counts) > 1
    ends = np.cumsum(sizes)
    ranks = [np.sort(r) for r in np.split(rank[place], ends[:-1])]
    flat = np.concatenate(ranks)
    starts = ends - sizes
    alike = defaultdict(list)  # sets with the same size and prefix
    for i, r in enumerate(ranks):
        alike[len(r), r[:prefix_length(len(r), percent)].tobytes()].append(i)
    groups, index, marked = Groups(len(sets)), defaultdict(list), np.zeros(len(found), bool)

    def compare(one: int, others: np.ndarray) -> None:
        """Link ``one`` with the ``others`` that are similar, looking at few of them first."""
        marked[ranks[one]] = True
        step = 4
        while len(others := others[groups.root[others] != groups.root[one]]):
            part, others = others[:step], others[step:]
            n = sizes[part]
            edge = np.cumsum(n) - n
            both = np.add.reduceat(marked[flat[np.repeat(starts[part] - edge, n) + np.arange(n.sum())]], edge, dtype=np.int64)
            for other in part[100 * both >= percent * (sizes[one] + n - both)]:
                groups.join(one, int(other))
            step = min(step * 4, 1024)
        marked[ranks[one]] = False

    for (size, key), members in sorted(alike.items()):
        prefix = [t for t in np.frombuffer(key, np.int64).tolist() if frequent[t]]
        near = {g for t in prefix for g in index[t] if 100 * g[0] >= percent * size}
        earlier = [np.array(alike[g]) for g in near]
        candidates = np.concatenate(earlier) if earlier else np.zeros(0, np.int64)
        for at, one in enumerate(members):
            compare(one, np.concatenate([np.array(members[:at], np.int64), candidates]))
        for t in prefix:
            index[t].append((size, key))
    return groups.root


def group_links(members: DataFrame, percent: int) -> DataFrame:
    """Links ``a``, ``b`` among sets of the same ``grp``, given as ``doc_id``, ``grp``, ``blocks`` and ``shingles``.

    A group of several blocks is compared block by block, each pair of blocks in a task.
    """
    own = F.pmod(F.xxhash64("doc_id", "shingles"), F.col("blocks"))
    other = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    tiles = (members.withColumn("own", own).withColumn("other", F.explode(other))
             .where("own <> other OR blocks = 1")
             .select("grp", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "doc_id", "shingles"))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        ids = pdf["doc_id"].to_numpy()
        root = link_sets([np.asarray(h, np.int64) for h in pdf["shingles"]], percent)
        return pd.DataFrame({"a": ids, "b": ids[root]})[ids != ids[root]]

    return tiles.groupBy("grp", "i", "j").applyInPandas(run, "a long, b long")


def similar_groups(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable by links, for every row.

    Two documents link when their sets of ``words``-word shingles share at least
    ``percent`` in a hundred of their union.  Documents without words link with
    nothing.  Rows with the same id count as one document.  A row without an id
    gets the component of equal texts, or none.  Only ``doc_id`` and ``text`` are read.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    described = saved(describe(rows, words), "shingle-sets")
    firsts = saved(described.where("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("first"), F.max("n_shingles").alias("n")), "first-documents")
    total, n = firsts.agg(F.sum(F.col("n") * (100 - percent) / 50 + 1), F.count("n")).first()
    sample = rows.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 + n // SAMPLE)) == 0)
    packed = packed_prefixes(rows, words, percent, frequent_marks(sample, words), max(0, math.ceil(math.log2(max(total or 0, 1) / RANGE_SHINGLES))))
    smallest = F.ceil(F.col("n") * percent / 100)  # set to link with
    open_ = saved(firsts.where("first IS NOT NULL").join(shared_shingles(packed), "set_id")
                  .where(F.col("shared") > smallest - F.ceil(smallest * percent / 100)).select(F.col("first").alias("doc_id"), "set_id", "n"), "open-sets")

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            sets = [shingles(t, words) for t in batch.column(1).to_pylist()]
            right = [set_id(s) == own for s, own in zip(sets, batch.column(2).to_pylist())]
            kept = batch.select([0, 2, 3]).append_column("shingles", pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())))
            yield kept.filter(pa.array(right, pa.bool_()))

    # Few open sets go to the texts; for more, both are shuffled.
    wanted = F.broadcast(open_) if open_.count() <= BROADCAST_SETS else open_
    sets = saved(rows.join(wanted, "doc_id").select("doc_id", "text", "set_id", "n")
                 .mapInArrow(load, "doc_id long, set_id long, n long, shingles array<long>").dropDuplicates(["set_id"]), "open-shingles")
    groups = saved(candidate_groups(sets, percent), "candidate-groups")
    blocks = groups.join(sets.select("set_id", "n"), "set_id").groupBy("grp").agg(F.ceil(F.sum("n") / TILE_SHINGLES).alias("blocks"))
    members = sets.join(groups.join(blocks, "grp"), "set_id").select("doc_id", "grp", "blocks", "shingles")
    linked = components(group_links(members, percent)).withColumnRenamed("node", "first")
    classes = firsts.join(linked, "first", "left").select("set_id", F.coalesce("component", "first").alias("component"))
    return (described.join(classes, "set_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, by 85 % of shared four-word shingles."""
    return similar_groups(table(spark, folder, "documents"))
