"""Comparing all vectors of a table through eight-bit tile products.

The vectors are saved in blocks in the shared folder.  A task reads two blocks and
multiplies their eight-bit versions, a tile at a time.  The length of what
rounding took from each vector bounds the error of each product, so only pairs
whose bounds leave the answer open are worked out again in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wavecast.llm.common import filesystem, saved, table
from wavecast.llm.components import components
from wavecast.session import staging_path

BLOCK_ROWS = 8192
STRIP_ROWS = 256          # rows of a tile whose products are in memory at once
SIMILAR = 0.9
NEIGHBOURS = 20
QUERY_STEP = 20           # ids divisible by this are the search queries
ROUNDING = 1e-5           # more than float arithmetic adds to a bound, for vectors of length one


def usable(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of rows with an id and a finite vector that is not zero.

    An id that repeats keeps its smallest vector.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"))
            .where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite
                   & F.exists("embedding", lambda x: x != 0)))


class Blocks:
    """Vectors saved as ``n`` blocks of about BLOCK_ROWS rows each under ``folder``."""

    def __init__(self, rows: DataFrame, name: str):
        self.folder = staging_path(rows.sparkSession, name)
        self.n = max(1, -(-rows.count() // BLOCK_ROWS))
        block = F.pmod(F.xxhash64("vec_id"), F.lit(self.n)).cast("int")
        rows.withColumn("block", block).repartition(self.n, "block").write.partitionBy("block").parquet(self.folder)


def read_block(folder: str, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and vectors (double, one row each) of a block."""
    store, inner = filesystem(f"{folder}/block={block}")
    if store.get_file_info(inner).type.name == "NotFound":
        return np.zeros(0, np.int64), np.zeros((0, 1))
    rows = pq.read_table(inner, filesystem=store, columns=["vec_id", "embedding"], partitioning=None).combine_chunks()
    vectors = rows["embedding"].combine_chunks()
    length = np.diff(vectors.offsets.to_numpy())
    full = np.zeros((len(length), int(length.max(initial=1))))
    full[np.arange(full.shape[1]) < length[:, None]] = vectors.flatten().to_numpy()
    ids = rows["vec_id"].to_numpy()
    order = np.lexsort((*full.T[::-1], ids))
    ids, full = ids[order], full[order]
    first = np.concatenate([[True], ids[1:] != ids[:-1]]) if len(ids) else np.zeros(0, bool)
    return ids[first], full[first]


def same_width(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both with as many columns; shorter vectors go on with zeros."""
    width = max(a.shape[1], b.shape[1])
    return tuple(np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (a, b))


class Rounded:
    """Eight-bit versions of vectors: ``codes`` times ``scale``, off by at most ``error`` in length.

    Codes are kept as floats, in which products of up to 1,040 columns are exact.
    """

    def __init__(self, rows: np.ndarray):
        self.scale = np.maximum(np.abs(rows).max(1, initial=0), 1e-300) / 127
        codes = np.rint(rows / self.scale[:, None]).astype(np.int8)
        near = codes * self.scale[:, None]
        self.codes = codes.astype(np.float32 if rows.shape[1] <= 1040 else np.float64)
        self.error = np.linalg.norm(rows - near, axis=1)
        self.length = np.linalg.norm(rows, axis=1)
        self.near_length = np.linalg.norm(near, axis=1)

    def products(self, part: slice, other: Rounded) -> tuple[np.ndarray, np.ndarray]:
        """Products of some rows with all of ``other``, and how far off each may be."""
        found = (self.codes[part] @ other.codes.T) * self.scale[part, None] * other.scale
        off = np.outer(self.error[part], other.near_length) + np.outer(self.length[part], other.error)
        return found, off + ROUNDING * np.outer(self.length[part], other.length)


def join_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Labels after linking positions ``a`` and ``b`` pairwise; linked positions share the smallest."""
    while len(a):
        x, y = labels[a], labels[b]
        open_ = x != y
        a, b, x, y = a[open_], b[open_], x[open_], y[open_]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def similar_in_tile(ids_a: np.ndarray, a: np.ndarray, ids_b: np.ndarray, b: np.ndarray, least: float, same: bool) -> pa.RecordBatch:
    """For each vector with links in this tile: its id, the number of links, and one id it is connected to."""
    a, b = same_width(a, b)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    left, right = Rounded(a), Rounded(b)
    links = np.zeros(len(a) + len(b), np.int64)
    labels = np.arange(len(a) + len(b))
    for start in range(0, len(a), STRIP_ROWS):
        product, off = left.products(slice(start, start + STRIP_ROWS), right)
        i, j = np.nonzero(product + off >= least)
        sure = (product[i, j] - off[i, j]) >= least
        i += start
        if same:
            sure, i, j = sure[i < j], i[i < j], j[i < j]
        again = np.flatnonzero(~sure)
        for part in np.array_split(again, len(again) // 100_000 + 1):
            sure[part] = np.einsum("ij,ij->i", a[i[part]], b[j[part]]) >= least
        i, j = i[sure], j[sure] + (0 if same else len(a))
        links += np.bincount(i, minlength=len(links)) + np.bincount(j, minlength=len(links))
        labels = join_labels(labels, i, j)
    ids = np.concatenate([ids_a, ids_b])
    hit = links > 0
    return pa.RecordBatch.from_arrays([pa.array(ids[hit]), pa.array(links[hit]), pa.array(ids[labels[hit]])], names=["vec_id", "n_links", "other"])


def near_duplicates(embeddings: DataFrame, least: float = SIMILAR) -> DataFrame:
    """Links between vectors with a cosine of at least ``least``, one row per ``vec_id``.

    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest id reachable by links and ``kept`` marks that vector.  A tile reports
    no pairs, only counts and one connection per vector, so a group of copies of
    any size gives as many rows as it has vectors.  Null or zero vectors and those
    with null or non-finite parts link with nothing; rows without an id are left
    out; an id that repeats counts once, with its smallest vector.  Shorter vectors
    go on with zeros.
    """
    spark = embeddings.sparkSession
    blocks = Blocks(usable(embeddings), "vector-blocks")
    folder, n = blocks.folder, blocks.n

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a = read_block(folder, i)
                b = a if i == j else read_block(folder, j)
                if len(a[0]) and len(b[0]):
                    yield similar_in_tile(*a, *b, least, i == j)

    tiles = spark.range(0, n * n, 1, min(n * n, 10_000)).selectExpr("CAST(id DIV %d AS int) AS i" % n, "CAST(id %% %d AS int) AS j" % n)
    found = saved(tiles.where("i <= j").mapInArrow(compare, "vec_id long, n_links long, other long"), "vector-links")
    links = found.groupBy("vec_id").agg(F.sum("n_links").alias("n_links"))
    groups = components(found.selectExpr("vec_id AS a", "other AS b"))
    ids = embeddings.select(F.col("vec_id").cast("long").alias("vec_id")).where("vec_id IS NOT NULL").distinct()
    component = F.coalesce("component", "vec_id")
    return (ids.join(links, "vec_id", "left").join(groups.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
                    (component == F.col("vec_id")).alias("kept")))


def nearest_in_tile(ids_q: np.ndarray, q: np.ndarray, ids: np.ndarray, rows: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` rows of largest inner product for each query within this tile."""
    q, rows = same_width(q, rows)
    queries, others = Rounded(q), Rounded(rows)
    out_q, out_id, out_score = [], [], []
    for start in range(0, len(q), STRIP_ROWS):
        product, off = queries.products(slice(start, start + STRIP_ROWS), others)
        own = ids_q[start:start + STRIP_ROWS, None] == ids
        product[own] = -np.inf
        if len(ids) > k:
            floor = -np.partition(off - product, k - 1, axis=1)[:, k - 1]
            i, j = np.nonzero((product + off >= floor[:, None]) & ~own)
        else:
            i, j = np.nonzero(~own)
        for part in np.array_split(np.arange(len(i)), len(i) // 100_000 + 1):
            out_score.append(np.einsum("ij,ij->i", q[start + i[part]], rows[j[part]]))
        out_q.append(ids_q[start + i])
        out_id.append(ids[j])
    query, found, score = map(np.concatenate, (out_q, out_id, out_score))
    order = np.lexsort((found, -score, query))
    query, found, score = query[order], found[order], score[order]
    first = np.searchsorted(query, query)
    top = np.arange(len(query)) - first < k
    return pa.RecordBatch.from_arrays([pa.array(query[top]), pa.array(found[top]), pa.array(score[top])], names=["query_id", "vec_id", "score"])


def nearest(queries: DataFrame, embeddings: DataFrame, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` vectors of largest inner product for each query, nearest first, ties to the smaller id.

    Both tables have ``vec_id`` and ``embedding``; a query never finds its own id.
    With fewer than ``k`` candidates all are returned.  Rows without an id and
    vectors that are null, zero or hold null or non-finite parts take no part; an
    id that repeats counts once, with its smallest vector.  Every tile keeps k rows
    per query, so what is merged per query is k rows per block.
    """
    spark = embeddings.sparkSession
    asked, given = Blocks(usable(queries), "query-blocks"), Blocks(usable(embeddings), "vector-blocks")
    asked_folder, given_folder, n = asked.folder, given.folder, given.n

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                a, b = read_block(asked_folder, i), read_block(given_folder, j)
                if len(a[0]) and len(b[0]):
                    yield nearest_in_tile(*a, *b, k)

    tiles = spark.range(0, asked.n * n, 1, min(asked.n * n, 10_000)).selectExpr("CAST(id DIV %d AS int) AS i" % n, "CAST(id %% %d AS int) AS j" % n)
    found = tiles.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups among all embeddings."""
    return near_duplicates(table(spark, folder, "embeddings"))


def vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    rows = table(spark, folder, "embeddings")
    return nearest(rows.where(F.col("vec_id") % QUERY_STEP == 0), rows)
