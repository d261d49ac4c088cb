"""Audience and awareness jobs.

Wave-level jobs default to wave 96 (December 2022).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavecast.operators import audiences as aud
from wavecast.operators import awareness as awr
from wavecast.operators.ids import global_ids
from wavecast.plans import inputs
from wavecast.plans.scoring import weighted_mean, weighted_rows
from wavecast.session import staging_path
from wavecast.sources.tables import wave_responses

DEFAULT_WAVE = 96
KEY = ["response_id", "ratingorder"]
FLAGS1 = ["stakeholder_gp1", "stakeholder_inv1", "stakeholder_emp1", "stakeholder_cust1"]


def _audiences(spark: SparkSession, root: str) -> list[aud.Audience]:
    return aud.audience_spec(inputs.audience_definitions(spark, root))


def wave_respondents(spark: SparkSession, root: str, crt: int) -> DataFrame:
    """Distinct main-feed responses of one wave, unfiltered."""
    return inputs.main_responses(spark, root).where(F.col("crt") == crt)


def fan_out_audiences(spark: SparkSession, root: str) -> DataFrame:
    """Clean rating rows copied once per audience they are flagged into."""
    rows = aud.fan_out_audiences(inputs.clean_rating_rows(spark, root), _audiences(spark, root))
    return rows.select(*KEY, "stakeholder_id")


def repair_audience_flags(spark: SparkSession, root: str) -> DataFrame:
    """Delivered records with audience flags their own qualifier answers contradict cleared."""
    rows = aud.repair_audience_flags(wave_responses(spark, root), _audiences(spark, root))
    return rows.select("resp_token", "delivery_year", "delivery_month", *FLAGS1)


def repair_default_audience(spark: SparkSession, root: str) -> DataFrame:
    """Delivered records with the default-audience flags repaired."""
    rows = aud.repair_default_audience(wave_responses(spark, root))
    return rows.select("resp_token", "delivery_year", "delivery_month", "stakeholder_sum1", *FLAGS1)


def flag_false_positives(spark: SparkSession, root: str) -> DataFrame:
    """Share of flagged records per audience whose qualifier does not confirm the flag."""
    return aud.flag_false_positives(wave_responses(spark, root), _audiences(spark, root))


def audience_coverage(spark: SparkSession, root: str, crt: int = DEFAULT_WAVE) -> DataFrame:
    """Audiences that cannot be reported in a wave: qualifier column absent or never met."""
    return aud.audience_coverage(wave_respondents(spark, root, crt), _audiences(spark, root))


def audience_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean rating rows with global ids, fanned out to their audiences."""
    rows = global_ids(inputs.clean_rating_rows(spark, root))
    return aud.fan_out_audiences(rows, _audiences(spark, root))


def audience_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows (distinct global ids) per wave and audience."""
    return aud.audience_sizes(audience_rows(spark, root)).select("crt", "stakeholder_id", "n")


def modeling_sample(spark: SparkSession, root: str, seed: int = aud.MODELING_SAMPLE_SEED) -> DataFrame:
    """The reproducible modelling-sample flag of every audience row."""
    rows = aud.modeling_sample(audience_rows(spark, root), seed=seed)
    return rows.select("global_id", "stakeholder_id", "crt", "rating", "modeling_sample")


def preferred_audience_row(spark: SparkSession, root: str) -> DataFrame:
    """One audience row per global id, preferring the general audience."""
    return aud.preferred_audience_row(modeling_sample(spark, root))


def familiarity_counts(spark: SparkSession, root: str, crt: int = DEFAULT_WAVE) -> DataFrame:
    """Per fielded company: answers and shares per familiarity code in one wave."""
    answers = awr.familiarity_answers(wave_respondents(spark, root, crt))
    return awr.familiarity_counts(answers)


def familiarity_distribution(spark: SparkSession, root: str, crt: int = DEFAULT_WAVE) -> DataFrame:
    """Familiarity counts in long form with rounded percentages and labels."""
    return awr.familiarity_distribution(familiarity_counts(spark, root, crt))


def awareness_by_audience(spark: SparkSession, root: str, crt: int = DEFAULT_WAVE) -> DataFrame:
    """Familiarity distribution per audience over the respondents meeting its qualifier."""
    dist = awr.awareness_by_audience(wave_respondents(spark, root, crt), _audiences(spark, root))
    return dist.select("stakeholder_id", "rating_id", "familiarity_id", "user_count",
                       "familiarity_percent", "familiarity_label")


def awareness_report(spark: SparkSession, root: str, crt: int = DEFAULT_WAVE,
                     out_path: str | None = None, clean: DataFrame | None = None) -> DataFrame:
    """The awareness report of one wave, written as a tab-separated file with header.

    Audiences that cannot be reported (qualifier column absent or never met) are
    written beside it as ``coverage``; the report itself is read back and returned.
    """
    audiences = _audiences(spark, root)
    respondents = wave_respondents(spark, root, crt)
    clean = clean if clean is not None else inputs.clean_rating_rows(spark, root)
    rated = clean.where(F.col("crt") == crt)
    report = awr.attach_rated_companies(awr.awareness_by_audience(respondents, audiences), rated)
    path = out_path or staging_path(spark, f"awareness_{crt}")
    coverage = aud.audience_coverage(respondents, audiences)
    coverage.where(F.col("status") != "ok").write.mode("overwrite").option("header", True).option(
        "sep", "\t").csv(f"{path}/coverage")
    report.write.mode("overwrite").option("header", True).option("sep", "\t").csv(f"{path}/report")
    return spark.read.option("header", True).option("sep", "\t").schema(report.schema).csv(f"{path}/report")


def audience_pulse_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Weighted pulse per company, country, wave and audience."""
    rows = aud.fan_out_audiences(weighted_rows(spark, root), _audiences(spark, root))
    return rows.groupBy("crt", "country", "company", "stakeholder_id").agg(
        weighted_mean("pulse_g_reb", "weight_final").alias("pulse"), F.count(F.lit(1)).alias("n"))
