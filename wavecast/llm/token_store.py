"""Token ids in binary files from which single documents can be read.

A file is a row of independent zstandard frames, each with whole documents and a
checksum, then a seek table and a fixed footer:

    frame 0 | frame 1 | ... | seek table | footer

The seek table lists each frame's place, size and CRC-32, and each document's
frame, first id and number of ids.  A reader takes the footer, then the table,
then only the frames it needs.  Ids are little-endian unsigned 32-bit integers.

Writers name their files at random and report them; the manifest, an ordinary
Parquet table, lists the files of the tasks that Spark accepted.  Files of lost
or repeated tasks are not in it, so they are never read.
"""

from __future__ import annotations

import json
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wavecast.llm.common import Memo, chunks, filesystem, slices, table, tokenizer_file
from wavecast.session import staging_path

END_ID = 1
FRAME_BYTES = 1 << 20   # ids per frame before compression
FILE_BYTES = 32 << 20   # compressed frames per file
READ_TASKS = 10_000
CACHED_WORDS, CACHED_PIECES = 500_000, 250_000  # per worker; about 150 MB in all
MAGIC = b"TOKSTOR1"
FOOTER = struct.Struct("<QIII8s")  # place of the seek table, frames, documents, CRC-32 of the table
FRAMES = np.dtype([("place", "<u8"), ("size", "<u4"), ("crc32", "<u4")])
DOCUMENTS = np.dtype([("doc_id", "<i8"), ("has_id", "u1"), ("frame", "<u4"), ("first", "<u4"), ("n_ids", "<u4")])
MANIFEST = "part int, number int, file string, n_docs long, n_ids long"


class StoreFile:
    """One file being written; it holds a frame of documents at a time, and the seek table."""

    def __init__(self, out):
        self.out, self.size, self.frames, self.docs = out, 0, [], []
        self.open, self.open_bytes, self.n_ids = [], 0, 0

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.docs.append((doc_id or 0, doc_id is not None, len(self.frames), self.open_bytes // 4, len(ids) // 4))
        self.open.append(ids)
        self.open_bytes += len(ids)
        self.n_ids += len(ids) // 4
        if self.open_bytes >= FRAME_BYTES:
            self.close_frame()

    def close_frame(self) -> None:
        if self.open:
            frame = zstandard.ZstdCompressor(level=3, write_checksum=True).compress(b"".join(self.open))
            self.frames.append((self.size, len(frame), zlib.crc32(frame)))
            self.out.write(frame)
            self.size += len(frame)
            self.open, self.open_bytes = [], 0

    def close(self) -> None:
        self.close_frame()
        seek = np.array(self.frames, FRAMES).tobytes() + np.array(self.docs, DOCUMENTS).tobytes()
        self.out.write(seek)
        self.out.write(FOOTER.pack(self.size, len(self.frames), len(self.docs), zlib.crc32(seek), MAGIC))
        self.out.close()


def _seek_table(seek: bytes, footer: bytes) -> tuple[np.ndarray, np.ndarray]:
    _, n_frames, n_docs, crc, _ = FOOTER.unpack(footer)
    if zlib.crc32(seek) != crc:
        raise ValueError("damaged seek table")
    cut = n_frames * FRAMES.itemsize
    return np.frombuffer(seek[:cut], FRAMES), np.frombuffer(seek[cut:], DOCUMENTS, n_docs)


def _frame(data: bytes, crc: int) -> bytes:
    if zlib.crc32(data) != crc:
        raise ValueError("damaged frame")
    return zstandard.ZstdDecompressor().decompress(data)


def _opened(fh, path: str) -> tuple[np.ndarray, np.ndarray]:
    """The frames and documents of an open file, from its end."""
    size = fh.size()
    footer = fh.read_at(FOOTER.size, size - FOOTER.size)
    place, *_, magic = FOOTER.unpack(footer)
    if magic != MAGIC:
        raise ValueError(f"{path} is no token file")
    return _seek_table(fh.read_at(size - FOOTER.size - place, place), footer)


def read_documents(path: str, wanted: Iterable[int]) -> dict[int, np.ndarray]:
    """Ids of single documents of one file; only the frames that hold them are read."""
    store, inner = filesystem(path)
    with store.open_input_file(inner) as fh:
        frames, docs = _opened(fh, path)
        docs = docs[np.isin(docs["doc_id"], list(wanted)) & (docs["has_id"] == 1)]
        opened = {f: _frame(fh.read_at(int(frames[f]["size"]), int(frames[f]["place"])), frames[f]["crc32"])
                  for f in np.unique(docs["frame"])}
    return {int(d["doc_id"]): np.frombuffer(opened[d["frame"]], "<u4", d["n_ids"], int(d["first"]) * 4) for d in docs}


def file_documents(path: str, before: int) -> Iterator[pa.RecordBatch]:
    """All documents of one file, a frame at a time; ``start`` counts on from ``before``."""
    store, inner = filesystem(path)
    with store.open_input_file(inner) as fh:
        frames, docs = _opened(fh, path)
        starts = before + np.cumsum(docs["n_ids"], dtype=np.int64) - docs["n_ids"]
        edges = np.searchsorted(docs["frame"], np.arange(len(frames) + 1))
        for frame, a, b in zip(frames, edges, edges[1:]):
            ids = _frame(fh.read_at(int(frame["size"]), int(frame["place"])), frame["crc32"])
            yield pa.RecordBatch.from_arrays([
                pa.array(docs["doc_id"][a:b], mask=docs["has_id"][a:b] == 0),
                pa.array(starts[a:b]),
                pa.array([ids[4 * int(d["first"]):4 * (int(d["first"]) + int(d["n_ids"]))] for d in docs[a:b]], pa.binary()),
            ], names=["doc_id", "start", "ids"])


def write_store(encoded: DataFrame, folder: str) -> None:
    """Write ``doc_id`` and ``ids`` into token files under ``folder``, in the order of partitions and rows."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, inner = filesystem(folder)
        store.create_dir(f"{inner}/files", recursive=True)
        part, number, name, current = TaskContext.get().partitionId(), 0, "", None

        def done() -> pa.RecordBatch:
            current.close()
            return pa.RecordBatch.from_pylist(
                [{"part": part, "number": number, "file": name, "n_docs": len(current.docs), "n_ids": current.n_ids}],
                pa.schema([("part", pa.int32()), ("number", pa.int32()), ("file", pa.string()),
                           ("n_docs", pa.int64()), ("n_ids", pa.int64())]))

        for batch in slices(batches):
            for doc_id, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if current is None:
                    name = f"{uuid.uuid4().hex}.tokens"
                    current = StoreFile(store.open_output_stream(f"{inner}/files/{name}"))
                current.add(doc_id, ids or b"")
                if current.size >= FILE_BYTES:
                    yield done()
                    number, current = number + 1, None
        if current:
            yield done()

    encoded.select("doc_id", "ids").mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """All documents of a store: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``."""
    manifest = spark.read.parquet(f"{folder}/manifest")
    if manifest.isEmpty():
        return spark.createDataFrame([], "doc_id long, start long, ids binary")
    # One row per file: the running total over files is far smaller than the data.
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = manifest.select("file", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                yield from file_documents(f"{folder}/files/{name}", start)

    # A task per file, up to so many that more would not help.
    tasks = min(manifest.count(), READ_TASKS)
    return starts.repartition(tasks).mapInArrow(read, "doc_id long, start long, ids binary")


class WordIds:
    """Ids of words without white space, by the tokenizers library; each distinct piece is encoded once per worker."""

    def __init__(self, vocabulary: str):
        with open(vocabulary, encoding="utf-8") as fh:
            spec = json.load(fh)
        self.library = Tokenizer.from_file(vocabulary)
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.piece = Memo(lambda piece: np.array([t.id for t in self.library.model.tokenize(piece)], "<u4").tobytes(), CACHED_PIECES)
        self.word = Memo(self._word, CACHED_WORDS)

    def _word(self, word: str) -> bytes:
        if word.isascii() and word.isprintable() and not any(s in word for s in self.special):
            # Lower case is all that normalisation changes here, so pieces can go straight to the model.
            return b"".join(map(self.piece.__getitem__, self.split(word.lower())))
        return np.array(self.library.encode(word, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=2)
def word_ids(vocabulary: str) -> WordIds:
    """One encoder per worker process, shared by its tasks."""
    return WordIds(vocabulary)


def encode_words(documents: DataFrame, vocabulary: str, end_id: int | None = END_ID) -> DataFrame:
    """``doc_id`` and ``ids`` of each text, by a lower-casing vocabulary that never joins text across white space.

    A null text has no ids but ``end_id``; repeated rows and the order of rows stay.
    """
    end = b"" if end_id is None else np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(vocabulary).word
        for batch in slices(batches):
            ids = [b"".join(map(words.__getitem__, chunks(t or ""))) + end for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], names=["doc_id", "ids"])

    return documents.selectExpr("CAST(doc_id AS long) AS doc_id", "text").mapInArrow(run, "doc_id long, ids binary")


def in_order(documents: DataFrame) -> DataFrame:
    """Rows range-partitioned and sorted by ``doc_id``: rows without one first, equal ones by a hash of their text.

    Finding the ranges reads the table once more, so this comes before any costly step.
    """
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("tie"))
    return rows.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").select("doc_id", "text")


def document_token_store(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every document's ids to token files and reports, from the files, where each lies and its checksum."""
    out = staging_path(spark, "token-store")
    write_store(encode_words(in_order(table(spark, folder, "documents")), tokenizer_file("word_bpe_49k.json")), out)
    return read_store(spark, out).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
