"""Worked examples of the jobs that point to changes, outdated norms, unknown codes and critics' words."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from wavecast.operators import  recalibration
from wavecast.spec import SCALE_MEAN, SCALE_SD
from wavecast.streaming import quotas


def plain_changes(rows):
    """Changes, errors and alerts of (crt, country, company, pulse, weight) rows, one step after the other."""
    groups, spreads, waves = defaultdict(list), defaultdict(list), defaultdict(dict)
    for crt, country, company, x, w in rows:
        if x is not None and w is not None and w > 1e-6:
            groups[crt, country, company].append((x, w))
    mean = {k: sum(x * w for x, w in v) / sum(w for _, w in v) for k, v in groups.items()}
    for k, v in groups.items():
        spreads[k[:2]] += [(w * (x - mean[k]) ** 2, w) for x, w in v]
    for (crt, country, company), v in groups.items():
        before = (crt - 1, country, company)
        if before not in groups:
            continue
        parts = []
        for k in ((crt, country, company), before):
            n, companies = len(spreads[k[:2]]), sum(g[:2] == k[:2] for g in groups)
            if n > companies:
                s2 = sum(q for q, _ in spreads[k[:2]]) / sum(w for _, w in spreads[k[:2]]) * n / (n - companies)
                parts.append(s2 * sum(w * w for _, w in groups[k]) / sum(w for _, w in groups[k]) ** 2)
        error = math.sqrt(sum(parts)) if len(parts) == 2 else 0
        change = mean[crt, country, company] - mean[before]
        p = math.erfc(abs(change / error) / math.sqrt(2)) if error >= 1e-6 else None
        waves[crt][country, company] = (len(v), change, error if p is not None else None, p)
    out = {}
    for crt, found in waves.items():
        ps = sorted(p for *_, p in found.values() if p is not None)
        bar = max((p for p in ps if p <= 0.05 * sum(q <= p for q in ps) / len(ps)), default=-1)
        out |= {(crt, *k): (n, change, error, p is not None and p <= bar) for k, (n, change, error, p) in found.items()}
    return out


CODEBOOK = "year int, country int, cm_reb double, csd_reb double, other string"


def test_recalibrated_scores_have_the_survey_mean_and_deviation(spark):
    rows = [(2022, 1, 1 + (i * 5 % 25) / 4, 0.3 + i % 4) for i in range(60)] + [(2022, 1, None, 1.0), (2022, 1, 4.0, None)]
    rows += [(2022, 2, 4.3, 0.7)] * 9 + [(2021, 1, 2.0, 1.0)]
    table = spark.createDataFrame(rows, "year int, country int, dep_var double, weight_final double")
    codebook = spark.createDataFrame([(2022, 1, 60.0, 20.0, "a"), (2022, 2, 55.0, 21.0, "b"), (2022, 3, 50.0, 22.0, "c")], CODEBOOK)
    found = recalibration.recalibrate(table, codebook)
    got = {r.country: r for r in found.collect()}
    assert {c: r.n for c, r in got.items()} == {1: 60, 2: 9, 3: 0}
    used = [((d - 1) / 6 * 100, w) for y, c, d, w in rows if (y, c) == (2022, 1) and None not in (d, w)]
    total = sum(w for _, w in used)

    def scores(mean, deviation):
        s = [((x - mean) / deviation * SCALE_SD + SCALE_MEAN, w) for x, w in used]
        m = sum(x * w for x, w in s) / total
        return m, math.sqrt(sum(w * (x - m) ** 2 for x, w in s) / total)

    assert scores(got[1]["mean"], got[1].deviation) == pytest.approx((SCALE_MEAN, SCALE_SD), abs=1e-9)
    assert got[1].score_shift == pytest.approx(SCALE_MEAN - scores(60.0, 20.0)[0], abs=1e-9)
    assert got[2]["mean"] == pytest.approx(55.0) and got[2].score_shift is None and got[3]["mean"] is None
    new = {r.country: r for r in recalibration.next_codebook(found, codebook.columns).collect()}
    assert new[1].cm_reb == got[1]["mean"] and (new[1].year, new[1].other) == (2022, "a")
    assert [(new[c].cm_reb, new[c].csd_reb) for c in (2, 3)] == [(55.0, 21.0), (50.0, 22.0)]


def test_interviews_still_needed(spark):
    cases = [(c, t, g) for t in range(0, 12) for c in range(t + 1) for g in (0.0, 0.1, 0.25, 1 / 3, 0.5, 0.9)]
    table = spark.createDataFrame(cases, "c long, t long, g double")
    got = [r.k for r in table.select(quotas.still_needed(F.col("c"), F.col("t"), F.col("g")).alias("k")).collect()]

    def fewest(c, t, g):
        return next(k for k in range(10_000) if ((c + k) / (t + k) if t + k else 0) >= g - 1e-6)

    assert got == [fewest(*case) for case in cases]


def test_quotas_do_not_depend_on_batches_or_restarts(spark, data_dir, tmp_path):
    root = tmp_path / "tables"
    responses = spark.read.parquet(f"{data_dir}/sf0.001/wave_responses.parquet")
    spark.read.parquet(f"{data_dir}/sf0.001/country_codebook.parquet").write.parquet(f"{root}/country_codebook.parquet")
    late = (F.col("delivery_year") == 2023)
    responses.where(late).write.parquet(f"{root}/wave_responses_1.parquet")
    whole = {tuple(r) for r in quotas.quota_progress(spark, f"{data_dir}/sf0.001").collect()}
    first = {tuple(r) for r in quotas.quota_progress(spark, str(root), str(tmp_path / "state")).collect()}
    responses.where(~late).repartition(3).write.parquet(f"{root}/wave_responses_2.parquet")
    then = quotas.quota_progress(spark, str(root), str(tmp_path / "state")).collect()
    assert first != whole and {tuple(r) for r in then} == whole and len(then) == len(whole)
    assert len(then) % 7 == 0
