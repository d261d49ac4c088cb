"""SQL-text projections behave like the Column expressions they replace."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavecast.functions import sqltext as sq
from wavecast.functions import values
from wavecast.operators import drift


def test_with_columns_sql_replaces_in_place_appends_and_drops(spark):
    df = spark.createDataFrame([(1, 2, 3)], "a int, b int, c int")
    out = sq.with_columns_sql(df, {"b": "b * 10", "d": "a + c"}, drop=["c"])
    assert out.columns == ["a", "b", "d"]
    assert out.first().asDict() == {"a": 1, "b": 20, "d": 4}


def test_select_sql_leaves_no_view_and_quotes_odd_names(spark):
    before = {t.name for t in spark.catalog.listTables()}
    df = spark.createDataFrame([(1, "x'y\\z")], "`odd name` int, `unique_respondent_all_$` string")
    out = sq.select_sql(df, [f"{sq.ident('odd name')} + 1 AS n", f"{sq.text(chr(39) + 'q')} AS t",
                             sq.ident("unique_respondent_all_$")])
    assert out.first().asDict() == {"n": 2, "t": "'q", "unique_respondent_all_$": "x'y\\z"}
    assert {t.name for t in spark.catalog.listTables()} == before


def test_double_literals_are_exact(spark):
    vals = [0.1, 1 / 3, -2.5e-300, 69.348847, 1e300]
    got = spark.range(1).select(*[F.expr(sq.double(v)).alias(f"v{i}") for i, v in enumerate(vals)]).first()
    assert list(got) == vals
    assert spark.range(1).select(F.expr(sq.double(None)).alias("v")).first().v is None


def test_parse_and_clean_item_match_column_versions(spark):
    # Made-up answers: numbers, padded numbers, junk, blanks and the don't-know code.
    raw = ["5", " 6 ", "5.0", "-3.7", "NaN", "1d", "", None, "99", "+2", "7.", ".5"]
    df = spark.createDataFrame([(r,) for r in raw], "x string")
    s = T.StringType()
    cols = df.select(values.parse_number("x").alias("n"), values.parse_int("x").alias("i"),
                     values.clean_item("x", s).alias("c")).collect()
    text = sq.select_sql(df, [f"{sq.parse_number('x')} AS n", f"{sq.parse_int('x')} AS i",
                              f"{sq.clean_item('x', s)} AS c"]).collect()
    assert [tuple(r) for r in cols] == [tuple(r) for r in text]


def test_an_answer_is_read_once_however_it_is_used():
    for sql in (sq.clean_item("answer", T.StringType()), sq.parse_int("answer"), sq.parse_whole("answer")):
        assert sql.count("answer") == sql.count("RLIKE") == 1


def test_distinct_cells_canonicalises_mixed_spellings(spark):
    # Made-up folders: the same number spelt three ways, text, nulls and a fraction.
    cur = spark.createDataFrame([("5", 1.0), ("5.0", 2.5), ("abc", None), (None, 1.0)], "v string, w double")
    prev = spark.createDataFrame([("5", 1.0), ("7", 3.0)], "v string, w double")
    tagged = drift.tag_waves(cur, prev)
    cells = {(r._wave, r.column_name, r.value, r.cls): r.n for r in drift.distinct_cells(tagged, ["v", "w"]).collect()}
    assert cells[("current", "v", "5", "long")] == 2
    assert cells[("current", "v", "abc", "string")] == 1
    assert cells[("current", "v", None, None)] == 1
    assert cells[("current", "w", "1", "long")] == 2
    assert cells[("current", "w", "2.5", "double")] == 1
    assert cells[("current", "w", None, None)] == 1
    assert cells[("previous", "w", "3", "long")] == 1
    assert sum(n for (wave, *_), n in cells.items() if wave == "current") == 8
