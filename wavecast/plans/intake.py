"""Intake jobs: reading deliveries, deduplicating, stacking, recoding and filtering.

Each function takes the session and the folder holding the tables and returns a
DataFrame; wave and folder parameters default to the survey's December 2022 wave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavecast.functions.values import clean_item
from wavecast.operators import filters as flt
from wavecast.operators.stacking import union_feeds as union_feed_rows
from wavecast.plans import inputs
from wavecast.session import staging_path
from wavecast.sources.deliveries import delivery_counts, delivery_month, first_deliveries, write_by_wave
from wavecast.sources.tables import regional_responses, wave_responses
from wavecast.spec import BATTERIES, slot2_prefix

DEFAULT_FOLDER = (2022, 12)
KEY_MAIN = ["resp_token", "ratingorder"]


def _front(df: DataFrame, first: list[str]) -> DataFrame:
    """Put the named columns first, keeping every other column after them."""
    return df.select(*first, *[c for c in df.columns if c not in first])


def scan_delivery_month(spark: SparkSession, root: str, year: int = DEFAULT_FOLDER[0],
                        month: int = DEFAULT_FOLDER[1]) -> DataFrame:
    """Every record of one delivery folder, with the columns as delivered (schema-checked read)."""
    return delivery_month(wave_responses(spark, root), year, month)


def ingest_wave_deliveries(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    """One record per response token from its earliest folder, with its wave.

    The deduplicated records are written partitioned by wave (to ``out_path`` or a
    fresh folder under the session's checkpoint folder) and read back from there.
    """
    path = out_path or staging_path(spark, "ingested")
    responses = wave_responses(spark, root)
    write_by_wave(first_deliveries(responses).join(delivery_counts(responses), "resp_token"), path)
    written = spark.read.parquet(path)
    return written.select(
        "resp_token", "year", "month", "crt", "delivery_year", "delivery_month", "copies"
    )


def stack_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Two rows per deduplicated main-feed response, slot-2 columns under slot-1 names."""
    return _front(inputs.main_stacked(spark, root), [
        "resp_token", "ratingorder", "rating", "company", "country", "coderesp",
        "q305_1", "q320_1", "q600a", "stakeholder_gp1", "q206oe",
    ])


def stack_ratings_regional(spark: SparkSession, root: str) -> DataFrame:
    """Two rows per regional record under the common names."""
    return _front(inputs.regional_stacked(spark, root), [
        "file_name", "record_no", "ratingorder", "rating", "company", "new_industry1",
        "industry_index1", "country", "respstatus", "age", "age_ori", "coderesp",
        "q305_1", "q320_1", "aus_trust",
    ])


def respondent_code(country: F.Column, record_no: F.Column) -> F.Column:
    """Digits of the country (99 when null) followed by the record's position."""
    return F.concat(
        F.coalesce(country.cast("string"), F.lit("99")), record_no.cast("string")
    ).cast("long")


def respondent_code_regional(spark: SparkSession, root: str) -> DataFrame:
    """A respondent code for each regional record from its country and position."""
    r = regional_responses(spark, root)
    return r.select(
        "file_name", "record_no",
        respondent_code(F.col("country"), F.col("record_no")).alias("coderesp_generated"),
    )


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Stacked main and regional rows in one table with an origin tag."""
    u = union_feed_rows(inputs.main_stacked(spark, root), inputs.regional_stacked(spark, root))
    return _front(u, ["feed", "response_id", "ratingorder", "country", "rating", "company", "coderesp"])


def recode_status(spark: SparkSession, root: str) -> DataFrame:
    """Common status code of every delivered record (2 means complete)."""
    return wave_responses(spark, root).select(
        "resp_token", "delivery_year", "delivery_month", flt.recode_status("respstatus").alias("status")
    )


def item_columns(columns: list[str]) -> list[str]:
    """Agreement item columns of both slots present in a delivery."""
    names = []
    for prefix in BATTERIES:
        for p in (prefix, slot2_prefix(prefix)):
            names += [f"{p}_{n}" for n in BATTERIES[prefix]]
    return [c for c in names if c in set(columns)]


def clean_numeric_items(spark: SparkSession, root: str) -> DataFrame:
    """Text agreement answers as numbers; blanks, junk and 99 are null.  Other columns pass."""
    r = wave_responses(spark, root)
    types = {f.name: f.dataType for f in r.schema.fields}
    items = set(item_columns(r.columns))
    cleaned = r.select(*[(clean_item(c, types[c]).alias(c) if c in items else F.col(c)) for c in r.columns])
    return _front(cleaned, ["resp_token", "delivery_year", "delivery_month", "q320_1", "q800_2", "q321_1"])


def rated_familiarity(spark: SparkSession, root: str) -> DataFrame:
    """Familiarity of each stacked main-feed row with the company rated in its slot."""
    rows = flt.with_familiarity(inputs.typed_main_rows(spark, root))
    return rows.select("resp_token", "ratingorder", "rating", "familiarity")


def require_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stacked main-feed rows with a usable rating, country, respondent code and company."""
    return flt.require_keys(inputs.main_stacked(spark, root)).select(*KEY_MAIN)


def filter_familiar(spark: SparkSession, root: str) -> DataFrame:
    """Stacked main-feed rows familiar with the rated company (don't know passes)."""
    rows = flt.filter_familiar(flt.with_familiarity(inputs.typed_main_rows(spark, root)))
    return rows.select(*KEY_MAIN, "familiarity")


def filter_eligible(spark: SparkSession, root: str) -> DataFrame:
    """Stacked main-feed rows of complete interviews with an eligible age."""
    return flt.filter_eligible(inputs.typed_main_rows(spark, root)).select(*KEY_MAIN, "age")


def filter_pulse_complete(spark: SparkSession, root: str) -> DataFrame:
    """Stacked main-feed rows that answered at least three pulse items."""
    rows = flt.filter_pulse_complete(inputs.typed_main_rows(spark, root))
    return rows.select(*KEY_MAIN, "pulse_missing", "q305_1", "q305_2", "q305_3", "q305_4")

