"""Worked examples and properties of the operators, on small rows built here."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavecast.functions.values import canonical_text, parse_number, wave_number
from wavecast.operators import audiences as aud
from wavecast.operators import awareness as awr
from wavecast.operators import drift
from wavecast.operators import filters as flt
from wavecast.operators import rolling as rol
from wavecast.operators.constructs import Construct, construct_ratings, finalise_dimensions
from wavecast.operators.ids import position_within
from wavecast.operators.filters import require_keys
from wavecast.operators.scoring import pulse_band, standard_score, touchpoints
from wavecast.operators.stacking import stack_slots
from wavecast.operators.weighting import cap_weights, ipf_cells
from wavecast.plans.publish import one_row_per_rating
from wavecast.sources.deliveries import delivery_counts, first_deliveries
from wavecast.spec import MAIN_PAIRING


def test_filter_familiar_keeps_dont_know(spark):
    df = spark.createDataFrame([(1, 3), (2, 4), (3, 99), (4, None)], "id int, familiarity int")
    assert sorted(r.id for r in flt.filter_familiar(df).collect()) == [2, 3]
    assert sorted(r.id for r in flt.filter_familiar(df, dont_know_passes=False).collect()) == [2]


def test_filter_pulse_complete(spark):
    df = spark.createDataFrame([(1, 5, 5, 5, 99), (2, 5, 5, None, 99)],
                               "id int, q305_1 int, q305_2 int, q305_3 int, q305_4 int")
    out = flt.filter_pulse_complete(df).collect()
    assert [(r.id, r.pulse_missing) for r in out] == [(1, 1)]


def test_construct_rating_rounds_half_up_except_pulse(spark):
    spec = [Construct("dep_var", 1, ("a", "b", "c")), Construct("products", 2, ("a", "b", "c"))]
    df = spark.createDataFrame([(1, 4, 5, 99), (2, 99, 99, None)], "id int, a int, b int, c int")
    out = {r.id: r for r in finalise_dimensions(construct_ratings(df, spec), spec).collect()}
    assert out[1].dep_var == 4.5 and out[1].products == 5.0 and out[1].products_multi == 5.0
    assert out[2].dep_var == 99.0 and out[2].products == 99.0


def test_standard_score_examples(spark):
    df = spark.createDataFrame([(1.0,), (5.0,), (7.0,)], "x double")
    got = [r.s for r in df.select(standard_score(F.col("x"), F.lit(65.0), F.lit(25.0)).alias("s")).collect()]
    assert got == pytest.approx([6.660507, 70.956240, 103.104107], abs=1e-6)


def test_pulse_bands(spark):
    df = spark.createDataFrame([(None,), (40.0,), (40.1,), (60.0,), (70.0,), (80.0,), (80.1,)], "p double")
    assert [r.b for r in df.select(pulse_band(F.col("p")).alias("b")).collect()] == [1, 1, 2, 2, 3, 4, 5]


def test_touchpoints_only_item_35(spark):
    cols = ["q600a", "q600_4", "q600_6", "q600_10", "q600_14", "q600_16", "q600_18", "q600_19", "q600_20",
            "q600_21", "q600_22", "q600_35"]
    schema = ", ".join(f"{c} int" for c in cols)
    row = tuple(1 if c == "q600_35" else None for c in cols)
    r = touchpoints(spark.createDataFrame([row], schema)).collect()[0]
    assert (r.tp_direct, r.tp_earned, r.tp_owned, r.tp_paid, r.tp_grouped_count) == (0, 0, 1, 0, 1)


def test_wave_numbers(spark):
    df = spark.createDataFrame([(2022, 12), (2023, 1)], "y int, m int")
    assert [r.c for r in df.select(wave_number("y", "m").alias("c")).collect()] == [96, 97]


def test_number_parsing_rejects_junk(spark):
    df = spark.createDataFrame([("5.0",), (" 7 ",), ("NaN",), ("1d",), ("",), ("n/a",), (None,)], "t string")
    assert [r.v for r in df.select(parse_number("t").alias("v")).collect()] == [5.0, 7.0, None, None, None, None, None]
    canon = df.select(canonical_text(F.col("t"), T.StringType()).alias("v")).collect()
    assert canon[0].v == "5" and canon[1].v == " 7 "


def test_raking_example():
    counts = np.zeros((5, 2))
    counts[0] = [30, 20]
    counts[1] = [30, 20]
    w, ok = ipf_cells(counts, np.array([0.4, 0.6, 0.0, 0.0, 0.0]), np.array([0.5, 0.5]))
    assert ok
    assert w[:2].ravel().tolist() == pytest.approx([2 / 3, 1.0, 1.0, 1.5], abs=1e-6)


def test_raking_meets_margins_and_mean_one():
    rng = np.random.default_rng(3)
    counts = rng.integers(5, 40, size=(5, 2)).astype(float)
    ta, tg = np.array([0.1, 0.2, 0.3, 0.25, 0.15]), np.array([0.48, 0.52])
    w, ok = ipf_cells(counts, ta, tg)
    total = (counts * w).sum()
    assert ok
    assert ((counts * w).sum(axis=1) / total).tolist() == pytest.approx(ta.tolist(), abs=1e-9)
    assert total / counts.sum() == pytest.approx(1.0)


def test_cap_weights(spark):
    df = spark.createDataFrame([(3.3,), (3.31,), (5.0,), (None,)], "weight double")
    assert [r.weight_final for r in cap_weights(df).collect()] == [3.3, 3.33, 3.33, None]


def test_rolling_example(spark):
    rows = spark.createDataFrame(
        [(94, 1, 10, 60.0, 1.0), (95, 1, 10, 66.0, 1.0), (96, 1, 10, 70.0, 1.0), (96, 1, 10, 80.0, 3.0)],
        "crt int, country int, company int, s double, weight_final double")
    means = rol.weighted_means(rows, ["s"])
    deltas = rol.rolling_deltas(means, ["s"], 96)
    assert deltas.collect()[0]["s__delta"] == pytest.approx(-9.666667, abs=1e-6)
    out = rol.apply_rolling(rows.where("crt = 96"), deltas, ["s"]).orderBy("s").collect()
    assert [r.orig_s for r in out] == pytest.approx([60.333333, 70.333333], abs=1e-6)
    rolled = rol.weighted_means(rol.apply_rolling(rows.where("crt = 96"), deltas, ["s"]), ["orig_s"])
    assert rolled.collect()[0].orig_s == pytest.approx((60 + 66 + 77.5) / 3)


def test_rolling_skips_missing_month(spark):
    means = spark.createDataFrame([(90, 1, 1, 10.0), (93, 1, 1, 40.0)], "crt int, country int, company int, s double")
    out = {r.crt: r.s for r in rol.rolling_means(means, ["s"]).collect()}
    assert out == {90: 10.0, 93: 40.0}


def test_numbers_beyond_the_integer_range_match_nothing(spark):
    from wavecast.functions.values import parse_int

    df = spark.createDataFrame([("99999999999",), ("7.0",)], "x string")
    assert [r[0] for r in df.select(parse_int("x")).collect()] == [None, 7]


def test_familiarity_distribution_example(spark):
    people = spark.createDataFrame(
        [([{"rating": 7, "answer": a} for a in [1, 4, 4, 7, 99]] + [{"rating": 7, "answer": None}],)],
        "s105fielded array<struct<rating:int,answer:int>>")
    dist = awr.familiarity_distribution(awr.familiarity_counts(awr.familiarity_answers(people)))
    got = {r.familiarity_id: (r.user_count, r.familiarity_percent, r.familiarity_label) for r in dist.collect()}
    assert len(got) == 8
    assert got[4] == (2, 40.0, "Familiar") and got[1] == (1, 20.0, "Not Familiar")
    assert got[99] == (1, 20.0, "Not Familiar") and got[7][1] == 20.0 and got[2][1] == 0.0


def _audiences():
    return [aud.Audience(1, "General", "flag_gp", "Flag_GP", "q_gp", 1),
            aud.Audience(2, "Investors", "flag_inv", "Flag_INV", "q_invest", 1),
            aud.Audience(3, "Employees", "flag_emp", "Flag_EMP", "q_employ", 1),
            aud.Audience(4, "Absent", "flag_none", "Flag_NONE", "q_none", 1)]


def test_fan_out_audiences(spark):
    df = spark.createDataFrame([(1, 0, 1, 1), (2, 0, 0, None)], "id int, flag_gp int, flag_inv int, flag_emp int")
    out = sorted((r.id, r.stakeholder_id) for r in aud.fan_out_audiences(df, _audiences()).collect())
    assert out == [(1, 2), (1, 3), (2, 1)]


def test_repair_audience_flags_null_qualifier_fails(spark):
    df = spark.createDataFrame([(1, 1, 1), (2, 1, None), (3, 1, 0)], "id int, flag_inv int, q_invest int")
    out = {r.id: r.flag_inv for r in aud.repair_audience_flags(df, _audiences()).collect()}
    assert out == {1: 1, 2: 0, 3: 0}


def test_modeling_sample_sizes_and_partition_independence(spark):
    rows = [(96, r, gid, 1) for r, n in ((1, 99), (2, 100), (3, 250)) for gid in range(r * 1000, r * 1000 + n)]
    df = spark.createDataFrame(rows, "crt int, rating int, global_id long, stakeholder_id int")
    out = aud.modeling_sample(df)
    sizes = {r.rating: r.k for r in out.groupBy("rating").agg(F.sum("modeling_sample").alias("k")).collect()}
    assert sizes == {1: 99, 2: 100, 3: 100}
    again = aud.modeling_sample(df.repartition(7).orderBy(F.rand(2)))
    a = {r.global_id: r.modeling_sample for r in out.collect()}
    b = {r.global_id: r.modeling_sample for r in again.collect()}
    assert a == b


def test_missing_rate_counts_only_nulls(spark):
    df = spark.createDataFrame([("1",), (None,), ("99",), (" ",)], "v string")
    assert drift.missing_rate(df).collect()[0].missing_percent == 0.25


def test_value_drift_example(spark):
    prev = spark.createDataFrame([(1,), (2,), (None,)], "v int")
    cur = spark.createDataFrame([(2,), (3,), (None,)], "v int")
    tagged = drift.tag_waves(cur, prev)
    presence = drift.present_columns(drift.non_null_counts(tagged, ["v"]))
    out = sorted((r.value, r.change) for r in drift.value_drift(drift.distinct_cells(tagged, ["v"]), presence).collect())
    assert out == [("1", "missing"), ("3", "new")]


def test_type_drift_numbers_and_text(spark):
    prev = spark.createDataFrame([("1",), ("2",)], "v string")
    cur = spark.createDataFrame([("1.5",), ("2",)], "v string")
    tagged = drift.tag_waves(cur, prev)
    presence = drift.present_columns(drift.non_null_counts(tagged, ["v"]))
    out = drift.type_drift(drift.distinct_cells(tagged, ["v"]), presence).collect()
    assert [(r.previous_type, r.current_type) for r in out] == [("long", "double")]


def test_stacking_doubles_rows_and_pairs_columns(spark):
    df = spark.createDataFrame([("t1", "101", "102", 5, 6, "a", "b")],
                               "resp_token string, company1 string, company2 string, q305_1 int, q306_1 int, "
                               "q206oe string, q207oe string")
    out = {r.ratingorder: r for r in stack_slots(df, MAIN_PAIRING).collect()}
    assert out[1].company1 == "101" and out[2].company1 == "102"
    assert out[2].q305_1 == 6 and out[2].q206oe == "b" and set(out[1].asDict()) == set(out[2].asDict())


def test_first_deliveries_keeps_earliest_folder(spark):
    df = spark.createDataFrame(
        [("t", 2022, 12, 12, 1), ("t", 2023, 2, 12, 2), ("t", 2022, 12, 12, 1), ("u", 2023, 1, 1, 3)],
        "resp_token string, delivery_year int, delivery_month int, month int, coderesp int")
    out = {r.resp_token: r for r in first_deliveries(df).collect()}
    assert (out["t"].delivery_year, out["t"].delivery_month, out["t"].crt) == (2022, 12, 96)
    assert out["u"].crt == 97 and len(out) == 2
    assert {tuple(r) for r in delivery_counts(df).collect()} == {("t", 3), ("u", 1)}


def test_position_within_matches_row_number(spark):
    rng = np.random.default_rng(2)
    rows = [(int(g), int(k), f"r{i}") for i, (g, k) in enumerate(zip(rng.integers(0, 3, 300), rng.integers(0, 50, 300)))]
    df = spark.createDataFrame(rows, "g int, k int, id string").repartition(5)
    got = {r.id: r.idx for r in position_within(df, ["g"], ["k", "id"]).collect()}
    expect = {}
    for g in range(3):
        ordered = sorted((k, i) for gg, k, i in rows if gg == g)
        expect.update({i: pos for pos, (_, i) in enumerate(ordered)})
    assert got == expect


def test_a_rating_with_a_fraction_is_a_number(spark):
    rows = spark.createDataFrame([(" 101.5 ", 1, 1, 1), ("99999999999", 2, 1, 1), ("", 3, 1, 1), ("x1", 4, 1, 1), ("7", None, 1, 1)],
                                 "rating string, coderesp long, country int, company int")
    assert sorted(r.coderesp for r in require_keys(rows).collect()) == [1, 2]


def test_long_numbers_that_differ_in_the_last_digit_drift(spark):
    tagged = spark.createDataFrame([("previous", "12345678901234567"), ("current", "12345678901234568"), ("previous", "5.0"), ("current", "+5")], "_wave string, q string")
    cells = drift.distinct_cells(tagged, ["q"])
    presence = spark.createDataFrame([("q", True, True)], "column_name string, in_current boolean, in_previous boolean")
    assert sorted((r.value, r.change) for r in drift.value_drift(cells, presence).collect()) == [
        ("12345678901234567", "missing"), ("12345678901234568", "new")]


def test_the_labelled_export_keeps_ratings_that_share_a_global_id(spark):
    rows = [("a", 1, 7, 2, 0, 3.0), ("a", 1, 7, 1, 1, 3.0), ("b", 1, 7, 3, 1, 4.0), ("b", 2, 8, 2, 0, 5.0)]
    df = spark.createDataFrame(rows, "response_id string, ratingorder int, global_id long, stakeholder_id int, `modeling_sample_$` int, pulse double")
    out = one_row_per_rating(df, ["global_id", "pulse", "stakeholder_id", "modeling_sample_$"])
    assert sorted(map(tuple, out.collect())) == [(7, 3.0, 1, 1), (7, 4.0, 3, 1), (8, 5.0, 2, 0)]
