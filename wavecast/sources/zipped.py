"""Zipped deliveries: response records inside zip archives of JSON files.

Every archive matched by the path is read (not only the first).  Archives are
opened in Python tasks, as a zip file cannot be split.  Their files are unpacked
piece by piece, so a task holds an archive as delivered and a few records, however
much the archive unpacks to.  Each JSON record leaves the task as text; parsing it
against the declared schema happens JVM-side with ``from_json``.
"""

from __future__ import annotations

import io
import json
import os
import re
import zipfile
from collections.abc import Iterator
from itertools import chain, islice
from typing import TextIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavecast.sources.tables import WAVE_RESPONSES_SCHEMA

RECORD_TEXT = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member", T.StringType()),
    T.StructField("record", T.StringType()),
])
PIECE = 1 << 20         # characters unpacked at a time
RECORDS_AT_ONCE = 1000  # that leave a task together
_SPACE = re.compile(r"[ \t\r\n]*")


def array_items(text: TextIO, piece: int = PIECE) -> Iterator[str]:
    """The items of a JSON array as they stand in ``text``, after its opening bracket."""
    decode, held, at, first = json.JSONDecoder().raw_decode, "", 0, True
    while True:
        start = _SPACE.match(held, at).end()
        try:
            if first and held[start:start + 1] == "]":
                after = start
                break
            end = decode(held, start)[1]
            after = _SPACE.match(held, end).end()
            if held[after:after + 1] not in (",", "]"):
                raise json.JSONDecodeError("Expecting ',' delimiter", held, after)
        except json.JSONDecodeError:
            # The item may go on in what is still packed.  Long items are read in ever longer pieces.
            held, at = held[start:], 0
            more = text.read(max(piece, len(held)))
            if not more:
                raise
            held += more
            continue
        yield held[start:end]
        at, first = after + 1, False
        if held[after] == "]":
            break
    if held[after + 1:].strip() or text.read().strip():
        raise json.JSONDecodeError("Extra data", held, after + 1)


def member_records(text: TextIO) -> Iterator[str]:
    """The records of a JSON file: the items of its array, or one on each line."""
    start = next((c for c in iter(lambda: text.read(1), "") if not c.isspace()), "")
    if start == "[":
        yield from array_items(text)
        return
    for line in chain([start + text.readline()], text):
        if line.strip():
            json.loads(line)  # a broken line fails the read
            yield line.strip()


def archive_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            with zipfile.ZipFile(pa.BufferReader(content.as_buffer())) as archive:
                for name in sorted(archive.namelist()):
                    base = os.path.basename(name)
                    if not base or base.startswith(".") or not base.lower().endswith(".json"):
                        continue
                    with io.TextIOWrapper(archive.open(name), "utf-8") as text:
                        records = member_records(text)
                        while some := list(islice(records, RECORDS_AT_ONCE)):
                            yield pa.RecordBatch.from_pydict({"archive": [path.as_py()] * len(some), "member": [name] * len(some), "record": some})


def scan_zip_deliveries(spark: SparkSession, path: str, schema: T.StructType = WAVE_RESPONSES_SCHEMA) -> DataFrame:
    """Records of every zip archive under ``path``, parsed with ``schema``, tagged with their archive."""
    archives = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option(
        "recursiveFileLookup", "true").load(path).select("path", "content")
    text = archives.mapInArrow(archive_records, RECORD_TEXT)
    parsed = text.select("archive", "member", F.from_json("record", schema).alias("r"))
    return parsed.select("archive", "member", "r.*")
