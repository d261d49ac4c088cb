"""Sources and sinks round-trip through fresh temporary folders."""

from __future__ import annotations

import io
import json
import os
import tempfile
import zipfile

import pytest
from pyspark.sql import types as T

from wavecast.operators.pruning import prune_columns, routing_columns
from wavecast.sources.json_feed import flatten, scan_json_deliveries
from wavecast.sources.tables import SchemaMismatch, check_schema
from wavecast.sources.zipped import array_items, member_records, scan_zip_deliveries

SCHEMA = T.StructType([
    T.StructField("resp_token", T.StringType()),
    T.StructField("month", T.IntegerType()),
    T.StructField("meta", T.StructType([T.StructField("source", T.StringType())])),
])


def test_json_folder_round_trip(spark):
    root = tempfile.mkdtemp(prefix="wavecast-json-")
    folder = os.path.join(root, "2022", "12", "raw_data")
    os.makedirs(folder)
    rows = [{"resp_token": "a", "month": 12, "meta": {"source": "web"}}, {"resp_token": "b", "month": 11}]
    with open(os.path.join(folder, "part1.json"), "w") as fh:
        json.dump(rows, fh)
    with open(os.path.join(folder, ".hidden.json"), "w") as fh:
        json.dump([{"resp_token": "hidden"}], fh)
    out = scan_json_deliveries(spark, root, 2022, 12, SCHEMA)
    assert out.columns == ["resp_token", "month", "meta_source"]
    assert sorted((r.resp_token, r.month, r.meta_source) for r in out.collect()) == [("a", 12, "web"), ("b", 11, None)]


def test_zip_archives_all_read(spark):
    root = tempfile.mkdtemp(prefix="wavecast-zip-")
    for k in range(2):
        buf = io.BytesIO()
        with zipfile.ZipFile(buf, "w") as zf:
            zf.writestr("a.json", json.dumps([{"resp_token": f"t{k}", "month": 1}]))
            zf.writestr("notes.txt", "not a record")
        with open(os.path.join(root, f"delivery{k}.zip"), "wb") as fh:
            fh.write(buf.getvalue())
    out = scan_zip_deliveries(spark, root, SCHEMA)
    assert sorted(r.resp_token for r in out.collect()) == ["t0", "t1"]


def test_a_packed_file_is_read_piece_by_piece():
    records = [{"resp_token": f"t{k}", "answer": "é],[{" * (k % 7)} for k in range(2000)] + [{"long": "x" * 5000}]
    text = io.StringIO(json.dumps(records, indent=1)[1:])
    items = array_items(text, piece=100)
    assert json.loads(next(items)) == records[0]
    assert text.tell() <= 200  # the rest is still packed
    assert [json.loads(i) for i in items] == records[1:]


def test_packed_files_hold_arrays_or_lines():
    assert list(member_records(io.StringIO('\n [ ]\n'))) == []
    assert list(member_records(io.StringIO('\n{"a": 1}\n\n {"a": 2}'))) == ['{"a": 1}', '{"a": 2}']
    for broken in ('[{"a": 1}', '[{"a": 1} {"a": 2}]', '[{"a": 1}] 2', '{"a": 1}\n{"a"'):
        with pytest.raises(json.JSONDecodeError):
            list(member_records(io.StringIO(broken)))


def test_schema_check_rejects_changed_files(spark):
    root = tempfile.mkdtemp(prefix="wavecast-schema-")
    path = os.path.join(root, "t.parquet")
    spark.createDataFrame([("a", 1)], "resp_token string, month string").write.parquet(path)
    declared = T.StructType([T.StructField("resp_token", T.StringType()), T.StructField("month", T.IntegerType())])
    with pytest.raises(SchemaMismatch):
        check_schema(spark, path, declared)


def test_prune_routing_columns(spark):
    cols = ["CompS105_12", "S105_3", "S105Fielded_3", "q320_1", "Companies_7", "Companies_x"]
    assert routing_columns(cols) == ["CompS105_12", "S105_3", "Companies_7"]
    df = spark.createDataFrame([tuple(range(len(cols)))], ", ".join(f"`{c}` int" for c in cols))
    assert prune_columns(df).columns == ["S105Fielded_3", "q320_1", "Companies_x"]
    assert prune_columns(df, "regional").columns == ["CompS105_12", "q320_1"]


def test_flatten_nested(spark):
    df = spark.createDataFrame([(1, (2, (3,)))], "a int, b struct<c:int, d:struct<e:int>>")
    assert flatten(df).columns == ["a", "b_c", "b_d_e"]
