"""Byte-level byte-pair encoding and decoding by a file of merge ranks.

Each piece of text is merged with the help of a segment tree over its byte
positions.  A leaf holds the rank of the pair that starts there, an inner node
the smallest rank below it, so the leftmost best pair is found from the root and
a merge changes three leaves.  Pieces of any length take n log n steps.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavecast.llm.common import WHITE_SPACE, Memo, slices, table, tokenizer_file

CACHED_PIECES = 500_000  # per worker, beside the cache of whole words

# How texts are split before merging; published with the vocabulary.
SPLIT = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{WHITE_SPACE}\p{{L}}\p{{N}}]+"
         rf"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
# Coarser parts, at whose borders the split pattern always splits too.
PARTS = re.compile(rf"[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])| ?[^{WHITE_SPACE}]+|[{WHITE_SPACE}]")
NO_PAIR = 1 << 62


def merge(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Token ids of one piece: always merge the leftmost pair of smallest rank."""
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    leaves = 1 << (n - 2).bit_length() if n > 2 else 1
    tree = [NO_PAIR] * (2 * leaves)
    tree[leaves:leaves + n - 1] = [ranks.get(piece[i:i + 2], NO_PAIR) for i in range(n - 1)]
    for node in range(leaves - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    after = list(range(1, n + 2))    # start of the next live part
    before = list(range(-1, n + 1))  # start of the previous live part

    def put(at: int, rank: int) -> None:
        node = leaves + at
        tree[node] = rank
        while node > 1:
            node >>= 1
            low = min(tree[2 * node], tree[2 * node + 1])
            if tree[node] == low:
                return
            tree[node] = low

    def pair_rank(at: int) -> int:
        second = after[at]
        return ranks.get(piece[at:after[second]], NO_PAIR) if second < n else NO_PAIR

    while tree[1] != NO_PAIR:
        best, node = tree[1], 1
        while node < leaves:
            node = 2 * node if tree[2 * node] == best else 2 * node + 1
        at = node - leaves
        gone = after[at]
        after[at] = after[gone]
        before[after[gone]] = at
        if gone < n - 1:
            put(gone, NO_PAIR)
        put(at, pair_rank(at))
        if before[at] >= 0:
            put(before[at], pair_rank(before[at]))
    ids, at = [], 0
    while at < n:
        ids.append(ranks[piece[at:after[at]]])
        at = after[at]
    return ids


class ByteBpe:
    """Encoder and decoder for one rank file (base64 token and rank per line)."""

    def __init__(self, path: str):
        with open(path, "rb") as fh:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, fh)}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.split = regex.compile(SPLIT).findall
        self.piece = Memo(lambda piece: np.array(merge(piece.encode(), self.ranks), "<u4").tobytes(), CACHED_PIECES)
        self.part = Memo(lambda part: b"".join(map(self.piece.__getitem__, self.split(part))))

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.part.__getitem__, PARTS.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


@lru_cache(maxsize=2)
def byte_bpe(path: str) -> ByteBpe:
    """One encoder per worker process, shared by its tasks."""
    return ByteBpe(path)


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """The input's columns and ``ids``: each text's token ids, four little-endian bytes each.

    A column of the input named ``ids`` is replaced.  A null text gives empty ids.
    Repeated rows stay; an empty table gives an empty table.
    """
    rows = documents.drop("ids")
    schema = rows.withColumn("ids", F.lit(b"")).schema
    text_at = next(i for i, c in enumerate(rows.columns) if c.lower() == "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(vocabulary)
        for batch in slices(batches):
            ids = pa.array([bpe.encode(t or "") for t in batch.column(text_at).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, "ids"])

    return rows.mapInArrow(run, schema)


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``decoded``: the bytes that the ids stand for (null ids: none)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = byte_bpe(vocabulary)
        for batch in slices(batches):
            text = pa.array([bpe.decode(ids or b"") for ids in batch.column(1).to_pylist()], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns, text], names=["doc_id", "ids", "decoded"])

    return encoded.selectExpr("CAST(doc_id AS long) AS doc_id", "ids").mapInArrow(
        run, "doc_id long, ids binary, decoded binary")


def document_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes and decodes every document: token count, and digests of its ids and of the decoded bytes."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    documents = table(spark, folder, "documents").select("doc_id", "text")
    return decode(encode(documents, path), path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
