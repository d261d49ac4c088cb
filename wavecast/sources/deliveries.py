"""Main-feed deliveries: one folder's records, and the deduplicated record per response."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavecast.functions.values import delivered_wave_year, wave_number

FOLDER = ("delivery_year", "delivery_month")


def delivery_month(responses: DataFrame, year: int, month: int) -> DataFrame:
    """Every record delivered in folder ``year``-``month``, repeats kept, columns as delivered.

    The folder filter reaches the Parquet scan as a pushed filter (or a partition
    filter when deliveries are laid out by folder).
    """
    return responses.where((F.col("delivery_year") == year) & (F.col("delivery_month") == month))


def previous_month(year: int, month: int) -> tuple[int, int]:
    return (year - 1, 12) if month == 1 else (year, month - 1)


def with_wave(records: DataFrame) -> DataFrame:
    """Add the wave's year and number to delivered records (``month`` is the wave month)."""
    year = delivered_wave_year("month", "delivery_year", "delivery_month")
    return records.withColumn("year", year).withColumn("crt", wave_number(year, F.col("month")))


def first_deliveries(responses: DataFrame) -> DataFrame:
    """One record per resp_token: the one from its earliest delivery folder.

    Exact repeats in the same folder are copies, so any of them is the record.  Spark
    keeps only the first row of each token before the shuffle as well as after it, so
    a token delivered very many times never piles up in one task.  Columns that a
    query does not use are neither read nor shuffled.
    """
    order = Window.partitionBy("resp_token").orderBy(*FOLDER)
    first = responses.withColumn("_nth", F.row_number().over(order)).where("_nth = 1").drop("_nth")
    return with_wave(first)


def delivery_counts(responses: DataFrame) -> DataFrame:
    """``copies``: how many records were delivered for each resp_token."""
    return responses.groupBy("resp_token").agg(F.count(F.lit(1)).cast("int").alias("copies"))


def write_by_wave(rows: DataFrame, path: str) -> None:
    """Write rows partitioned by wave; re-writing a wave replaces only that wave.

    Adaptive execution splits large waves over many writers and joins small ones,
    by their measured size.
    """
    (
        rows.hint("rebalance", F.col("crt"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("crt")
        .parquet(path)
    )
