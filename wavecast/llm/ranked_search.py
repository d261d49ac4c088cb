"""The documents that match each of many queries best, by term weights and exact bounds.

1. One pass over the documents keeps how often each term of the queries occurs in
   each of them.  The statistics of the corpus follow from it.
2. Each task takes its documents in shards.  The posting list of a term is clustered
   into blocks of similar documents, and a block is summed up by the largest value
   that any of its documents has in each coordinate.
3. A query visits the lists of its terms, the rarest first.  It skips a block if even
   the summary scores less than the documents it has, and stops when all terms left
   could not lift a new document among them.  Nothing else is skipped, so results are exact.
4. The best of all tasks are ranked per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavecast.llm.common import saved, table
from wavecast.llm.words import Words, byte_kinds, text_blocks

BEST = 10                 # documents per query
QUERY_BYTES = 1 << 24     # of text per set of queries; each set passes over the documents
SHARD_POSTINGS = 1 << 21  # of documents that a task searches at a time
BLOCK_DOCUMENTS = 64      # of a posting list, on average
DIRECTIONS = 16           # of the sketches that tell which documents are similar
_KINDS = byte_kinds(bytes(b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123)))


class Queries:
    """Terms of a set of queries: ``query`` and ``term`` are positions, ``times`` how often a query has a term."""

    def __init__(self, ids: list[int | None], texts: list[str | None]):
        words = Words(texts, _KINDS)
        self.ids = ids
        self.hashes, place = np.unique(words.hashes, return_inverse=True)
        pairs, self.times = np.unique(words.text * max(len(self.hashes), 1) + place, return_counts=True)
        self.query, self.term = np.divmod(pairs, max(len(self.hashes), 1))
        self.weights = np.zeros(len(self.hashes), np.int64)

    def weigh(self, found: np.ndarray, n_documents: int) -> None:
        """Set the term weights, and list each query's terms from the rarest on."""
        self.weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * df + 1))) for df in found.tolist()], np.int64)
        self.order = np.argsort(found, kind="stable")
        rank = np.argsort(self.order)
        by = np.lexsort((rank[self.term], self.query))
        self.query, self.term, self.times = self.query[by], self.term[by], self.times[by]
        self.first = np.searchsorted(self.query, np.arange(len(self.ids) + 1))
        self.of_term = np.argsort(self.term, kind="stable")
        self.term_first = np.searchsorted(self.term[self.of_term], np.arange(len(self.hashes) + 1))


def term_counts(documents: DataFrame, hashes: np.ndarray) -> DataFrame:
    """``doc_id``, ``n`` (its terms with repeats) and, for terms among ``hashes``, their positions and counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_blocks(batches):
            words = Words(batch["text"].to_pylist(), _KINDS)
            place = np.searchsorted(hashes, words.hashes)
            place[place == len(hashes)] = 0
            known = hashes[place] == words.hashes if len(hashes) else np.zeros(len(words), bool)
            pairs, counts = np.unique(words.text[known] * max(len(hashes), 1) + place[known], return_counts=True)
            text, term = np.divmod(pairs, max(len(hashes), 1))
            ends = pa.array(np.searchsorted(text, np.arange(batch.num_rows + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(v, pa.int32())) for v in (term, counts)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(words.counts, pa.int64()), *lists], names=["doc_id", "n", "terms", "counts"])

    return documents.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>")


def documents_with(postings: DataFrame, n_terms: int) -> np.ndarray:
    """In how many documents each of the ``n_terms`` terms of the queries occurs."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch["terms"].flatten().to_numpy(), minlength=n_terms)
        term = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(total[term])], names=["term", "n"])

    total = np.zeros(n_terms, np.int64)
    for row in postings.select("terms").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        total[row.term] = row.n
    return total


class Shard:
    """Some documents with the ``values`` of their terms, by document and by term."""

    def __init__(self, ids: np.ndarray, missing: np.ndarray, ends: np.ndarray, terms: np.ndarray, values: np.ndarray, n_terms: int):
        self.ids, self.missing, self.starts, self.sizes, self.terms, self.values = ids, missing, ends[:-1], np.diff(ends), terms, values
        by_term = np.argsort(terms, kind="stable")
        self.documents = np.repeat(np.arange(len(ids)), self.sizes)[by_term]
        self.lists = np.searchsorted(terms[by_term], np.arange(n_terms + 1))
        self.highest = np.zeros(n_terms, np.int64)
        np.maximum.at(self.highest, terms, values)
        signs = np.random.default_rng(3).choice(np.float32([-1, 1]), (DIRECTIONS, n_terms))
        rows = np.repeat(np.arange(len(ids)), self.sizes)
        sketches = np.stack([np.bincount(rows, values * s[terms], len(ids)) for s in signs], 1)
        self.sketches = (sketches / np.maximum(np.linalg.norm(sketches, axis=1, keepdims=True), 1e-9)).astype(np.float32)

    def blocks(self, documents: np.ndarray) -> np.ndarray:
        """The number of each document's block: that of the most similar of some documents spread over the list."""
        n = -(-len(documents) // BLOCK_DOCUMENTS)
        centres = self.sketches[documents[np.arange(n) * len(documents) // n]].T
        return np.concatenate([np.argmax(self.sketches[documents[i:i + 4096]] @ centres, 1) for i in range(0, len(documents), 4096)])

    def values_of(self, documents: np.ndarray, column: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position in ``documents``, column and value of each of their terms that has a ``column``."""
        sizes = self.sizes[documents]
        row = np.repeat(np.arange(len(documents)), sizes)
        at = np.arange(len(row)) + np.repeat(self.starts[documents] - np.cumsum(sizes) + sizes, sizes)
        columns = column[self.terms[at]]
        kept = columns >= 0
        return row[kept], columns[kept], self.values[at[kept]]


class Search:
    """The best documents of each query among the shards seen so far."""

    def __init__(self, queries: Queries, best: int):
        self.queries, self.most, self.shards = queries, best, 0
        self.found = [[] for _ in queries.ids]      # (-score, without id, id, shard, document), best first
        self.bar = np.ones(len(queries.ids), np.int64)  # the least score that still counts

    def add(self, shard: Shard) -> None:
        q = self.queries
        gains = q.times * shard.highest[q.term]
        total = np.append(0, np.cumsum(gains))
        left = total[q.first[q.query + 1]] - total[:-1]  # the most that this and later terms of the query give
        column = np.full(len(q.hashes), -1)
        for term in q.order.tolist():
            documents = shard.documents[shard.lists[term]:shard.lists[term + 1]]
            entries = q.of_term[q.term_first[term]:q.term_first[term + 1]]
            asking = q.query[entries[left[entries] >= self.bar[q.query[entries]]]]
            if not len(documents) or not len(asking):
                continue
            mine = [slice(q.first[i], q.first[i + 1]) for i in asking]
            asked = np.unique(np.concatenate([q.term[m] for m in mine]))
            column[asked] = np.arange(len(asked))
            row, columns, values = shard.values_of(documents, column)
            block = shard.blocks(documents)
            summary = np.zeros((block.max() + 1) * len(asked), np.int64)
            np.maximum.at(summary, block[row] * len(asked) + columns, values)
            summary = summary.reshape(-1, len(asked)).astype(float)
            for query, m in zip(asking.tolist(), mine):
                times = np.zeros(len(asked), np.int64)
                times[column[q.term[m]]] = q.times[m]
                # A hair is added as sums of doubles may round down.
                open_ = (summary @ times * (1 + 1e-12) + 1 >= self.bar[query])[block]
                if open_.any():
                    some = open_[row]
                    scores = np.zeros(len(documents), np.int64)
                    np.add.at(scores, row[some], values[some] * times[columns[some]])
                    self.keep(query, shard, documents, scores)
            column[asked] = -1
        self.shards += 1

    def keep(self, query: int, shard: Shard, documents: np.ndarray, scores: np.ndarray) -> None:
        good = np.flatnonzero(scores >= self.bar[query])
        documents, scores = documents[good], scores[good]
        top = np.lexsort((shard.ids[documents], shard.missing[documents], -scores))[:self.most]
        new = zip((-scores[top]).tolist(), shard.missing[documents[top]].tolist(), shard.ids[documents[top]].tolist(),
                  [self.shards] * len(top), documents[top].tolist())
        self.found[query] = sorted({*self.found[query], *new})[:self.most]
        if len(self.found[query]) == self.most:
            self.bar[query] = -self.found[query][-1][0]


def search_postings(postings: DataFrame, queries: Queries, n_documents: int, n_terms: int, best: int) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score`` of the best documents that each task has for each query."""
    shared = postings.sparkSession.sparkContext.broadcast(queries)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        q = shared.value
        search, held, size = Search(q, best), [], 0

        def shard() -> Shard:
            rows = pa.Table.from_batches(held).combine_chunks()
            ids, n, terms, counts = (rows[c].combine_chunks() for c in ("doc_id", "n", "terms", "counts"))
            ends = np.append(0, np.cumsum(terms.value_lengths().to_numpy()))
            terms, counts, n = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64), n.to_numpy()
            length = np.repeat(25 + 75 * n * n_documents // max(n_terms, 1), np.diff(ends))
            values = q.weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * length))
            return Shard(ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False), ends, terms, values, len(q.hashes))

        for batch in batches:
            held.append(batch)
            size += len(batch["terms"].flatten()) + batch.num_rows
            if size > SHARD_POSTINGS:
                search.add(shard())
                held, size = [], 0
        if size:
            search.add(shard())
        rows = [(q.ids[i], None if missing else doc_id, -score) for i, found in enumerate(search.found) for score, missing, doc_id, _, _ in found]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names=["item_id", "doc_id", "score"])

    return postings.mapInArrow(run, "item_id long, doc_id long, score long")


def ranked(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """``item_id``, ``rank``, ``doc_id`` and ``score`` of the ``best`` documents for each item.

    Terms are runs of letters, digits and characters beyond ASCII, told apart by
    64-bit hashes; only A-Z are lower-cased.  A document scores for each term of the
    item, repeats included, by the term's rarity, its share in the text and the
    text's length.  Equal scores rank by ``doc_id``; documents without an id come
    last.  Each row of ``documents`` is a document, repeated or not.  Of several items
    with one id the smallest text counts.  Items and documents without text match nothing.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = saved(items.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.min("text").alias("text")), "queries")
    sets = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES
    found = []
    for number in range(sets):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(sets)) == number).collect()
        queries = Queries([r.item_id for r in rows], [r.text for r in rows])
        postings = saved(term_counts(texts, queries.hashes), "postings")
        n_documents, n_terms = postings.where("n > 0").agg(F.count("n"), F.coalesce(F.sum("n"), F.lit(0))).first()
        queries.weigh(documents_with(postings, len(queries.hashes)), n_documents)
        found.append(search_postings(postings, queries, n_documents, n_terms, best))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return reduce(DataFrame.unionAll, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return ranked(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
