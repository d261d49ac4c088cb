"""Versions of stored tables, the archive built on them, and runs that stop half-way."""

from __future__ import annotations

import os

import pytest
from wavecast.operators.joins import one_per_key
from wavecast.operators.scoring import standardise_scores
from wavecast.plans import publish, run
from wavecast.sources.json_feed import scan_raw_records


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_scoring_stops_at_a_codebook_with_two_rows_for_a_key(spark):
    rows = spark.createDataFrame([(2022, 1, 5.0, 4.0), (2022, 2, 3.0, 4.0)], "year int, country int, q305_1 double, dep_var double")
    book = [(2022, 1, 50.0, 10.0), (2022, 1, 50.0, 10.0), (2022, 2, 40.0, 10.0)]
    schema = "year int, country int, cm_reb double, csd_reb double"
    assert standardise_scores(rows, spark.createDataFrame(book, schema), ["q305_1"]).count() == 2  # an exact copy is no second row
    twice = spark.createDataFrame([*book, (2022, 2, 41.0, 10.0)], schema)
    for query in (standardise_scores(rows, twice, ["q305_1"]), rows.join(one_per_key(twice, ("year", "country")), ["year", "country"]).select("q305_1")):
        with pytest.raises(Exception, match="several rows for year 2022, country 2"):
            query.collect()


def test_raw_records_keep_digits_case_and_nested_names(spark, tmp_path):
    folder = tmp_path / "delivery_year=2023" / "delivery_month=1"
    os.makedirs(folder)
    lines = ['{"resp_token": "a-1 2", "n": 12345678901234567890, "d": 5.10, "t": "{\\"no\\": 1}", "T": "say \\"3\\"", "media": {"q": 1, "in": {"e": 2.50, "gone": null}}, "S105_Shown_7": 1}',
             "", '{"only_here": true, "list": [1, "x"]}']
    (folder / "part.txt").write_text("\n".join(lines))
    found = {r.resp_token: {f.name: f.value for f in r.fields} for r in scan_raw_records(spark, str(tmp_path)).collect()}
    assert found["a-1 2"] == {"resp_token": "a-1 2", "n": "12345678901234567890", "d": "5.10", "t": '{"no": 1}', "T": 'say "3"', "media.q": "1", "media.in.e": "2.50"}
    assert found[None] == {"only_here": "true", "list": '["1","x"]'}


def test_raw_records_are_read_line_by_line_in_one_pass(spark, tmp_path):
    folder = tmp_path / "delivery_year=2023" / "delivery_month=1"
    os.makedirs(folder)
    # Made-up lines: names twice, half a character, objects deeper than the levels asked for.
    (folder / "part.txt").write_text('{"b": {"x": {"y": [1.0, {"d": 2, "c": null}]}}, "a": "\\ud83d", "resp_token": "t", "a": 1}\n{}')
    raw = scan_raw_records(spark, str(tmp_path), depth=1)
    assert sorted(([tuple(f) for f in r.fields] for r in raw.collect()), key=len) == [
        [], [("a", "1"), ("a", "?"), ("b.x", '{"y":["1.0",{"c":null,"d":"2"}]}'), ("resp_token", "t")]]
    assert "variant" not in raw._jdf.queryExecution().toString()
    for bad in ("[1]", "5", '{"a": {"b": 1, "b": 2}}', '{"a": '):
        (folder / "part.txt").write_text(bad)
        with pytest.raises(Exception):
            scan_raw_records(spark, str(tmp_path)).collect()


def test_a_resumed_run_equals_a_whole_one(spark, data_dir, tmp_path, monkeypatch):
    root = os.path.join(data_dir, "sf0.001")
    whole = spark.read.parquet(run.monthly_run(spark, root, run_dir=str(tmp_path / "whole"))["driver"]["driver"])
    calls, real = [], run.run_stage

    def stage(spark, root, name, *rest):
        calls.append(name)
        if calls == ["clean", "awareness", "score"]:
            real(spark, root, name, *rest)
            raise RuntimeError("stopped before the stage was committed")
        return real(spark, root, name, *rest)

    monkeypatch.setattr(run, "run_stage", stage)
    with pytest.raises(RuntimeError):
        run.monthly_run(spark, root, run_dir=str(tmp_path / "stopped"))
    resumed = run.resume_scoring_run(spark, root, stopped_after="driver", run_dir=str(tmp_path / "stopped"))
    assert calls == ["clean", "awareness", "score", "score", "platform", "impute", "driver"]
    assert resumed.count() == whole.count() > 0
    assert resumed.exceptAll(whole).count() == 0
    run.monthly_run(spark, root, run_dir=str(tmp_path / "stopped"), stop="clean", crt=95)
    assert calls[7:] == ["clean"]  # another wave is another run


def rows_equal(a, b):
    one, two = ({tuple(r)[:4]: tuple(r)[4:] for r in x.collect()} for x in (a, b))
    return one.keys() == two.keys() and all(x == pytest.approx(y, abs=2e-4) for k in one for x, y in zip(one[k], two[k]))


def test_only_published_columns_are_saved_for_the_extracts(spark, data_dir):
    rows = spark.createDataFrame([(1, 2, 3, 4)], "Global_id int, q206oe int, `unique_respondent_all_$` int, gender int")
    assert publish.published_columns(spark, f"{data_dir}/sf0.001", rows).columns == ["Global_id", "unique_respondent_all_$", "gender"]
