"""Wave QA jobs over the main feed's delivery folders.

The current folder defaults to January 2023, compared with December 2022.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavecast.operators import drift
from wavecast.session import cut_lineage, staging_path
from wavecast.sources.deliveries import delivery_month, previous_month
from wavecast.sources.tables import wave_responses

QA_FOLDER = (2023, 1)
NOT_COMPARED = ("s105fielded",)


def _waves(spark: SparkSession, root: str, year: int, month: int):
    responses = wave_responses(spark, root)
    py, pm = previous_month(year, month)
    current = delivery_month(responses, year, month)
    previous = delivery_month(responses, py, pm)
    columns = [c for c in responses.columns if c not in NOT_COMPARED]
    tagged = drift.tag_waves(current.drop(*NOT_COMPARED), previous.drop(*NOT_COMPARED))
    return tagged, columns


def _presence(tagged: DataFrame, columns: list[str]) -> DataFrame:
    return drift.present_columns(drift.non_null_counts(tagged, columns))


def column_drift(spark: SparkSession, root: str, year: int = QA_FOLDER[0], month: int = QA_FOLDER[1]) -> DataFrame:
    """Columns new in, or missing from, the current folder compared with the previous one."""
    tagged, columns = _waves(spark, root, year, month)
    return drift.column_drift(_presence(tagged, columns))


def value_drift(spark: SparkSession, root: str, year: int = QA_FOLDER[0], month: int = QA_FOLDER[1]) -> DataFrame:
    """Distinct values new in, or vanished from, each column common to both folders."""
    tagged, columns = _waves(spark, root, year, month)
    cells = drift.distinct_cells(tagged, columns)
    return drift.value_drift(cells, _presence(tagged, columns))


def type_drift(spark: SparkSession, root: str, year: int = QA_FOLDER[0], month: int = QA_FOLDER[1]) -> DataFrame:
    """Common columns whose value class changed between the folders."""
    tagged, columns = _waves(spark, root, year, month)
    cells = drift.distinct_cells(tagged, columns)
    return drift.type_drift(cells, _presence(tagged, columns))


def missing_rate(spark: SparkSession, root: str, year: int = QA_FOLDER[0], month: int = QA_FOLDER[1]) -> DataFrame:
    """Fraction of null cells in each column of one delivery folder."""
    return drift.missing_rate(delivery_month(wave_responses(spark, root), year, month))


def wave_qa_report(spark: SparkSession, root: str, year: int = QA_FOLDER[0], month: int = QA_FOLDER[1],
                   out_path: str | None = None) -> DataFrame:
    """Column, value and type drift and missing rates as one report, written and read back.

    The distinct cells are saved once and feed both value and type drift.
    """
    tagged, columns = _waves(spark, root, year, month)
    counts = drift.non_null_counts(tagged, columns)
    presence = drift.present_columns(counts)
    cells = cut_lineage(drift.distinct_cells(tagged, columns))
    none = F.lit(None)
    cols = drift.column_drift(presence).select(
        F.when(F.col("change") == "new", "new_column").otherwise("missing_column").alias("check"),
        "column_name", none.cast("string").alias("detail"), none.cast("double").alias("rate"))
    vals = drift.value_drift(cells, presence).select(
        F.concat(F.col("change"), F.lit("_value")).alias("check"), "column_name",
        F.col("value").alias("detail"), none.cast("double").alias("rate"))
    types = drift.type_drift(cells, presence).select(
        F.lit("type_change").alias("check"), "column_name",
        F.concat_ws("->", "previous_type", "current_type").alias("detail"), none.cast("double").alias("rate"))
    current_present = presence.where("in_current").select("column_name")
    rates = counts.where(F.col("_wave") == "current").join(current_present, "column_name", "left_semi").select(
        F.lit("missing_rate").alias("check"), "column_name", none.cast("string").alias("detail"),
        F.try_divide(F.col("rows") - F.col("non_null"), F.col("rows").cast("double")).alias("rate"))
    report = cols.unionByName(vals).unionByName(types).unionByName(rates)
    path = out_path or staging_path(spark, "wave_qa_report")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def drop_empty_columns(spark: SparkSession, root: str, year: int = QA_FOLDER[0], month: int = QA_FOLDER[1]) -> DataFrame:
    """One folder's records without the columns that are null throughout it."""
    return drift.drop_empty_columns(delivery_month(wave_responses(spark, root), year, month))


def modal_month(spark: SparkSession, root: str) -> DataFrame:
    """Every delivered record with its folder's most frequent month."""
    return drift.modal_month(wave_responses(spark, root)).select(
        "resp_token", "delivery_year", "delivery_month", "month", "modal_month")


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Tokens delivered more than once, with how and where they repeat."""
    return drift.duplicate_deliveries(wave_responses(spark, root))
