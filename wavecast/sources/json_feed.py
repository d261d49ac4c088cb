"""JSON deliveries: arrays of response objects under ``<root>/<year>/<month>/raw_data/``.

The month folder is not zero-padded.  Files are found by extension (hidden files,
those starting with '.' or '_', are skipped by Spark), read with the declared
schema so a changed delivery cannot change the plan, and nested objects are
flattened into top-level columns.
"""

from __future__ import annotations

import json
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavecast.operators.pruning import ROUTING_PATTERN
from wavecast.sources.tables import WAVE_RESPONSES_SCHEMA

LINES_TOGETHER = 512  # records that are Python objects at a time


def delivery_folder(root: str, year: int, month: int) -> str:
    return f"{root.rstrip('/')}/{year}/{month}/raw_data"


def flatten(df: DataFrame, sep: str = "_") -> DataFrame:
    """Struct columns become one column per leaf, named ``parent<sep>child``; arrays stay."""
    cols = []

    def walk(prefix: list[str], dtype: T.DataType):
        if isinstance(dtype, T.StructType):
            for f in dtype.fields:
                walk(prefix + [f.name], f.dataType)
        else:
            cols.append(F.col(".".join(f"`{p}`" for p in prefix)).alias(sep.join(prefix)))

    for f in df.schema.fields:
        walk([f.name], f.dataType)
    return df.select(*cols)


def scan_json_deliveries(spark: SparkSession, root: str, year: int, month: int,
                         schema: T.StructType = WAVE_RESPONSES_SCHEMA) -> DataFrame:
    """All JSON records of one delivery folder, flattened, with the declared schema."""
    records = (
        spark.read.schema(schema)
        .option("multiLine", True)
        .option("pathGlobFilter", "*.json")
        .json(delivery_folder(root, year, month))
    )
    return flatten(records)


def named_values(pairs: Iterable[tuple], depth: int, name: str = "") -> list[tuple[str, str]]:
    """Names and texts of what an object holds, given as its pairs, and of objects ``depth`` levels inside it."""
    found = [(name + k, v) for k, v in pairs if type(v) is str]
    for key, value in [pair for pair in pairs if type(pair[1]) is not str]:
        if type(value) is tuple and depth:
            found += named_values(members(value).items(), depth - 1, f"{name}{key}.")
        elif value is not None:
            found.append((name + key, json.dumps(plain(value), ensure_ascii=False, separators=(",", ":"), sort_keys=True)))
    return found


def members(pairs: tuple) -> dict:
    found = dict(pairs)
    if len(found) < len(pairs):
        raise ValueError(f"an object names a field twice: {[k for k, _ in pairs]}")
    return found


def plain(value):
    """A value with its objects as dictionaries."""
    if type(value) is tuple:
        return {k: plain(v) for k, v in members(value).items()}
    return [plain(v) for v in value] if type(value) is list else value


def scan_raw_records(spark: SparkSession, root: str, depth: int = 4) -> DataFrame:
    """Every record of all deliveries with whatever fields it holds, without routing fields.

    Records are JSON lines in folders ``delivery_year=.../delivery_month=...``.  No
    schema is declared, so a field that only one delivery has still shows up.
    ``fields`` lists names and values as text, by name.  Objects give a field for each
    of theirs, named ``outer.inner``, down to ``depth`` levels; what lies deeper, and
    arrays, are one field of JSON text in which numbers are quoted.  Numbers keep their digits and
    names that differ in case are different fields.  A line that is no JSON object fails the read.
    """
    lines = spark.read.schema("value string, delivery_year int, delivery_month int").text(root).where("trim(value) <> ''")
    field = pa.struct([("name", pa.string()), ("value", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # As strings, numbers keep the digits they were delivered with.
        decode = json.JSONDecoder(object_pairs_hook=tuple, parse_int=str, parse_float=str, parse_constant=str).decode
        routing = lru_cache(100_000)(re.compile(ROUTING_PATTERN).match)

        def record(line: str) -> list[tuple[str, str]]:
            found = decode(line)
            if type(found) is not tuple:
                raise ValueError(f"no JSON object: {line[:100]}")
            fields = sorted(named_values(found, depth))
            if "\\u" in line:  # may be half a character, which no text can hold
                fields = [tuple(t.encode(errors="replace").decode() for t in f) for f in fields]
            return fields

        for batch in batches:
            for start in range(0, batch.num_rows, LINES_TOGETHER):
                some = batch.slice(start, LINES_TOGETHER)
                tokens, ends, names, values = [], [0], [], []
                for line in some.column("value").to_pylist():
                    fields = record(line)
                    token = fields[bisect_left(fields, ("resp_token",)):][:1]
                    tokens.append(token[0][1] if token and token[0][0] == "resp_token" else None)
                    kept = [f for f in fields if not routing(f[0])]
                    names += [name for name, _ in kept]
                    values += [value for _, value in kept]
                    ends.append(len(names))
                fields = pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(values, pa.string())], fields=list(field))
                yield pa.RecordBatch.from_arrays(
                    [some.column("delivery_year"), some.column("delivery_month"), pa.array(tokens, pa.string()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), fields)],
                    names=["delivery_year", "delivery_month", "resp_token", "fields"])

    return lines.mapInArrow(run, "delivery_year int, delivery_month int, resp_token string, fields array<struct<name:string,value:string>>")
