"""New country means and standard deviations for the codebook, from the year's ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavecast.operators.joins import one_per_key
from wavecast.spec import SCALE_SD

KEYS = ["year", "country"]


def recalibrate(rows: DataFrame, codebook: DataFrame) -> DataFrame:
    """The codebook's columns with ``n``, ``mean``, ``deviation`` and ``score_shift`` of each year and country.

    ``rows`` have the unrounded pulse rating ``dep_var`` and ``weight_final``; rows
    lacking either do not count.  ``score_shift`` is how far the weighted mean score
    moves with the new values; it is null where ratings are absent or all alike.
    A pulse rating is the mean of four answers and takes few values, so rows are
    first summed up per value, and spreads are taken from these few.
    """
    used = rows.where("dep_var IS NOT NULL AND weight_final IS NOT NULL")
    values = used.groupBy(*KEYS, ((F.col("dep_var") - 1) / 6 * 100).alias("x")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum("weight_final").alias("w"))
    place = Window.partitionBy(*KEYS)
    mean = F.try_divide(F.sum(F.col("w") * F.col("x")).over(place), F.sum("w").over(place))
    off = values.withColumn("mean", mean)
    found = off.groupBy(*KEYS).agg(
        F.sum("rows").alias("n"), F.first("mean").alias("mean"),
        F.sqrt(F.try_divide(F.sum(F.col("w") * F.pow(F.col("x") - F.col("mean"), F.lit(2))), F.sum("w"))).alias("deviation"))
    shift = F.try_divide(F.col("cm_reb") - F.col("mean"), F.col("csd_reb")) * F.lit(SCALE_SD)
    return one_per_key(codebook, tuple(KEYS), "codebook").join(found, KEYS, "left").withColumns({
        "n": F.coalesce("n", F.lit(0)), "score_shift": F.when(F.round("deviation", 4) > 0, shift)})


def next_codebook(recalibrated: DataFrame, columns: list[str]) -> DataFrame:
    """A complete codebook with the new values; those in use stay where there is no ``score_shift``."""
    new = F.col("score_shift").isNotNull()
    return recalibrated.withColumns({
        "cm_reb": F.when(new, F.col("mean")).otherwise(F.col("cm_reb")),
        "csd_reb": F.when(new, F.col("deviation")).otherwise(F.col("csd_reb"))}).select(*columns)
