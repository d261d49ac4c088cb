"""Demographic weights: empty cells, donor padding, raking and the weight cap.

Raking never sends rating rows to Python.  Rows are first counted per
(wave, country, age, gender) cell -- at most ten cells per country -- and only those
counts go through ``applyInPandas`` for iterative proportional fitting.  The
resulting cell weights are joined back to the rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavecast.operators.joins import one_per_key
from wavecast.spec import CAP_TEST, CAP_VALUE, RAKE_MAX_SWEEPS, RAKE_TOL

AGES = (1, 2, 3, 4, 5)
GENDERS = (1, 2)
AGE_TARGETS = tuple(f"age4_{a}" for a in AGES)
GENDER_TARGETS = ("gender4_m", "gender4_f")
GROUP = ("crt", "country")
CELL = ("crt", "country", "age", "gender")


def cell_counts(rows: DataFrame) -> DataFrame:
    """Rating rows per age x gender cell; rows with null age or gender fill no cell."""
    return (
        rows.where(F.col("gender").isin(*GENDERS) & F.col("age").isin(*AGES))
        .groupBy(*CELL)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def all_cells(groups: DataFrame) -> DataFrame:
    """The ten age x gender cells of every (wave, country) group, by a generator."""
    cells = F.array(*[F.struct(F.lit(a).alias("age"), F.lit(g).alias("gender")) for a in AGES for g in GENDERS])
    return groups.select(*GROUP, F.inline(cells))


def empty_cells(rows: DataFrame) -> DataFrame:
    """Age x gender cells with no rating row, for each (wave, country) present."""
    groups = rows.select(*GROUP).distinct()
    return all_cells(groups).join(cell_counts(rows).select(*CELL), list(CELL), "left_anti")


def pad_empty_cells(rows: DataFrame, empty: DataFrame | None = None) -> DataFrame:
    """A donor cell for each empty cell: age 2 for age 1, else age-1, else age-2, same gender.

    Cells without such a donor give no row.  ``donor_response_id`` is the smallest
    response id of the donor cell.
    """
    empty = empty if empty is not None else empty_cells(rows)
    donors = rows.where(F.col("gender").isin(*GENDERS)).groupBy(*CELL).agg(
        F.min("response_id").alias("donor_response_id")
    )
    first = empty.withColumn("_try1", F.when(F.col("age") == 1, 2).otherwise(F.col("age") - 1))
    first = first.withColumn("_try2", F.when(F.col("age") > 2, F.col("age") - 2))
    d1 = donors.select(*GROUP, F.col("age").alias("_try1"), "gender", F.col("donor_response_id").alias("_d1"))
    d2 = donors.select(*GROUP, F.col("age").alias("_try2"), "gender", F.col("donor_response_id").alias("_d2"))
    j = first.join(d1, [*GROUP, "_try1", "gender"], "left").join(d2, [*GROUP, "_try2", "gender"], "left")
    j = j.where(F.col("_d1").isNotNull() | ((F.col("age") != 1) & F.col("_d2").isNotNull()))
    return j.select(
        *CELL,
        F.when(F.col("_d1").isNotNull(), F.col("_try1")).otherwise(F.col("_try2")).cast("int").alias("donor_age"),
        F.coalesce("_d1", "_d2").alias("donor_response_id"),
    )


RAKE_OUT = T.StructType([
    T.StructField("crt", T.IntegerType()),
    T.StructField("country", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("weight", T.DoubleType()),
    T.StructField("converged", T.BooleanType()),
])


def ipf_cells(counts: np.ndarray, age_target: np.ndarray, gender_target: np.ndarray,
              max_sweeps: int = RAKE_MAX_SWEEPS, tol: float = RAKE_TOL) -> tuple[np.ndarray, bool]:
    """Iterative proportional fitting of a 5 x 2 cell table to age and gender margins.

    Starts at weight 1, multiplies by target share / weighted share for ages, then
    genders, until every share is within ``tol`` (or ``max_sweeps``).  Levels with no
    rows drop out and the remaining targets are rescaled to sum to 1.  The weights
    keep a mean of 1 per row.  Margins that the empty cells make unreachable can
    drive weights towards 0 or overflow; the fit then stops at the last finite
    weights and reports no convergence.
    """
    n = counts.astype(float)
    w = np.ones_like(n)
    ages = n.sum(axis=1) > 0
    gens = n.sum(axis=0) > 0
    ta = np.where(ages, age_target, 0.0)
    tg = np.where(gens, gender_target, 0.0)
    ta = ta / ta.sum() if ta.sum() > 0 else ta
    tg = tg / tg.sum() if tg.sum() > 0 else tg
    converged = False
    with np.errstate(divide="ignore", invalid="ignore", over="ignore", under="ignore"):
        for _ in range(max_sweeps):
            previous = w
            total = (n * w).sum()
            share_a = (n * w).sum(axis=1) / total
            w = w * np.where(ages, ta / np.where(ages, share_a, 1.0), 1.0)[:, None]
            total = (n * w).sum()
            share_g = (n * w).sum(axis=0) / total
            w = w * np.where(gens, tg / np.where(gens, share_g, 1.0), 1.0)[None, :]
            if not np.all(np.isfinite(w)) or not np.isfinite((n * w).sum()) or (n * w).sum() <= 0:
                w = previous
                break
            total = (n * w).sum()
            ok_a = np.abs((n * w).sum(axis=1) / total - ta)[ages]
            ok_g = np.abs((n * w).sum(axis=0) / total - tg)[gens]
            if np.all(ok_a <= tol) and np.all(ok_g <= tol):
                converged = True
                break
        total = (n * w).sum()
        if total > 0:
            w = w * n.sum() / total
    return w, converged


def _rake_group(pdf: pd.DataFrame) -> pd.DataFrame:
    counts = np.zeros((len(AGES), len(GENDERS)))
    for a, g, c in zip(pdf["age"], pdf["gender"], pdf["n"]):
        counts[AGES.index(int(a)), GENDERS.index(int(g))] = c
    first = pdf.iloc[0]
    w, ok = ipf_cells(counts, first[list(AGE_TARGETS)].to_numpy(float),
                      first[list(GENDER_TARGETS)].to_numpy(float))
    out = pdf[["crt", "country", "age", "gender"]].copy()
    out["weight"] = [w[AGES.index(int(a)), GENDERS.index(int(g))] for a, g in zip(pdf["age"], pdf["gender"])]
    out["converged"] = ok
    return out


def cell_weights(rows: DataFrame, codebook: DataFrame) -> DataFrame:
    """Raked weight of every populated cell, with the group's convergence flag.

    Fails if the codebook has different targets for a year and country.
    """
    targets = one_per_key(codebook.select("year", "country", *AGE_TARGETS, *GENDER_TARGETS), ("year", "country"), "codebook")
    counts = rows.where(F.col("gender").isin(*GENDERS) & F.col("age").isin(*AGES)).groupBy(
        "year", *CELL).agg(F.count(F.lit(1)).alias("n"))
    cells = counts.join(targets, ["year", "country"], "inner").drop("year")
    return cells.groupBy(*GROUP).applyInPandas(_rake_group, RAKE_OUT)


def rake_weights(rows: DataFrame, codebook: DataFrame) -> DataFrame:
    """Rows with ``weight`` and ``converged``.

    ``converged`` belongs to the whole wave and country; rows without a gender get
    it too, but no weight.  Without a codebook both are null.
    """
    weights = cell_weights(rows, codebook)
    flags = weights.groupBy(*GROUP).agg(F.first("converged").alias("converged"))
    return rows.join(weights.drop("converged"), list(CELL), "left").join(flags, list(GROUP), "left")


def cap_weights(rows: DataFrame, weight: str = "weight") -> DataFrame:
    """``weight_final``: 3.33 when the weight exceeds 3.3, else the weight; null stays null."""
    w = F.col(weight)
    return rows.withColumn("weight_final", F.when(w > CAP_TEST, F.lit(CAP_VALUE)).otherwise(w))
