"""What the corpus operators share: reading tables, splitting at white space, bounded caches."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from wavecast.session import staging_path

# White_Space of the Unicode standard, as the tokenizer libraries' \s takes it.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
# Python's str.split() also splits at these four, which are no white space to the tokenizers.
_SPLIT_ONLY = "\x1c\x1d\x1e\x1f"
TASK_ROWS = 1_000_000
_CHUNK = re.compile(f"[^{WHITE_SPACE}]+")


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to the shared folder and read back.

    Cuts the lineage like a checkpoint; the planner also knows the size of what it reads.
    """
    path = staging_path(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def in_few_tasks(rows: DataFrame, n: int) -> DataFrame:
    """A saved table of ``n`` rows, read in tasks of about a million rows.

    Groups and joins of a table that fits one task need no shuffle, which matters
    to work in many short steps.  Larger tables are shuffled as usual.
    """
    return rows.coalesce(1 + n // TASK_ROWS)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def chunks(text: str) -> list[str]:
    """The maximal runs without white space of ``text``."""
    if any(c in text for c in _SPLIT_ONLY):
        return _CHUNK.findall(text)
    return text.split()


class Memo(dict):
    """Results per key, worked out once; emptied when it holds ``limit`` keys.

    Corpora repeat their words, so most look-ups hit.  Long keys are worked out
    each time, which bounds the memory.
    """

    def __init__(self, work: Callable, limit: int = 1_000_000, longest: int = 64):
        super().__init__()
        self.work, self.limit, self.longest = work, limit, longest

    def __missing__(self, key):
        value = self.work(key)
        if len(key) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[key] = value
        return value


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that few long texts are Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder (local, HDFS or an object store) and the path in it."""
    if re.match(r"^(file:)?/", path):
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", path)
    return fs.FileSystem.from_uri(path)
