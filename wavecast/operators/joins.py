"""Joins to look-up tables that must hold one row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_per_key(lookup: DataFrame, keys: tuple[str, ...], name: str = "lookup table") -> DataFrame:
    """The rows of ``lookup``, for a join that may not multiply the other side.

    Exact copies count once.  If different rows share a key, the query that
    reads them fails with the key in its message, whatever joins follow: the test is
    part of the plan and needs no pass of its own.
    """
    others = [c for c in lookup.columns if c not in keys]
    shown = F.concat_ws(", ", *(F.concat(F.lit(f"{k} "), F.coalesce(F.col(k).cast("string"), F.lit("null"))) for k in keys))
    rows = F.collect_set(F.struct(*others) if others else F.lit(1))
    checked = F.when(F.size("_rows") == 1, F.col("_rows")[0]).otherwise(
        F.raise_error(F.concat(F.lit(f"{name} has several rows for "), shown)))
    found = lookup.groupBy(*keys).agg(rows.alias("_rows")).withColumn("_row", checked)
    # The filter keeps the test in plans that use no other column than the keys.
    return found.where("_row IS NOT NULL").select(*keys, *(F.col(f"_row.{c}").alias(c) for c in others))
