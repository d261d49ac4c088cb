"""Worked examples of the reports, on small rows built here."""

from __future__ import annotations

import json

import numpy as np
import pytest
from wavecast.operators.drift import exact_number, raw_delivery_qa
from wavecast.plans import reports as jobs
from wavecast.sources.json_feed import scan_raw_records


def test_attrition_keeps_exactly_the_clean_rows(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    counts = jobs.rating_attrition(spark, root).toPandas()
    assert counts.n[counts.reason == "kept"].sum() == jobs.clean_rating_rows(spark, root).count()
    assert counts.groupby(["crt", "feed", "country"], dropna=False).share.sum().to_numpy() == pytest.approx(1)


def test_numbers_as_text(spark):
    texts = ["5.0", "+05", "-0.0", "12345678901234567890", "1.50", " 5", "a0", "100", "0"]
    got = [r.v for r in spark.createDataFrame([(t,) for t in texts], "t string").selectExpr(exact_number("t") + " AS v").collect()]
    assert got == ["5", "5", "0", "12345678901234567890", "1.5", " 5", "a0", "100", "0"]


def test_raw_records_and_their_drift(spark, tmp_path):
    # Made-up records: the second delivery has a field that nobody declared.
    deliveries = {(2022, 12): [{"resp_token": "a", "x": 5, "media": {"q": "hi"}, "S105_Shown_7": 1}, {"resp_token": "b", "x": "5.0"}],
                  (2023, 1): [{"resp_token": "c", "x": 1.5, "brandNew": " y ", "media": None}]}
    for (year, month), records in deliveries.items():
        folder = tmp_path / f"delivery_year={year}" / f"delivery_month={month}"
        folder.mkdir(parents=True)
        (folder / "part.json").write_text("\n".join(map(json.dumps, records)))
    raw = scan_raw_records(spark, str(tmp_path))
    first = next(r for r in raw.collect() if r.resp_token == "a")
    assert [tuple(f) for f in first.fields] == [("media.q", "hi"), ("resp_token", "a"), ("x", "5")]
    got = {r.field: r for r in raw_delivery_qa(raw, spark.createDataFrame([("X",)], "variable string")).collect()}
    assert {f: r.change for f, r in got.items()} == {"resp_token": "common", "x": "common", "media.q": "missing", "brandNew": "new"}
    x = got["x"]
    assert (x.delivery_year, x.delivery_month, x.declared, x.missing_rate) == (2023, 1, True, 0.0)
    assert (x.previous_type, x.current_type, x.new_values, x.missing_values) == ("long", "double", 1, 1)
    assert not got["brandNew"].declared and got["media.q"].missing_rate == 1.0 and got["resp_token"].new_values is None
