"""Externally imputed parts: delimited files of imputed answers keyed by global id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavecast.spec import all_battery_items


def merge_imputed_parts(spark: SparkSession, parts_path: str, scored: DataFrame,
                        key: str = "global_id") -> DataFrame:
    """Union every part under ``parts_path``, drop the parts' raw construct items, inner-join on the key.

    The scored table's ``age`` is kept where both sides carry one.
    """
    parts = spark.read.option("header", True).option("inferSchema", False).csv(parts_path)
    raw = set(all_battery_items())
    keep = [c for c in parts.columns if c not in raw and c != "age"]
    typed = parts.select(*[
        F.col(c).cast("long" if c == key else "double").alias(c) for c in keep
    ])
    clash = [c for c in typed.columns if c in scored.columns and c != key]
    return scored.drop(*clash).join(typed, key, "inner")
