"""Awareness: the familiarity distribution of each fielded company, overall and per audience.

Respondents' familiarity lists are exploded to one row per answer and counted in a
single grouped aggregate with one conditional count per code.  Audiences are an
``explode`` of the qualifying audience ids, so every audience is counted in the
same pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavecast.operators.audiences import Audience, qualifying_audiences
from wavecast.spec import FAMILIAR_CODES, FAMILIARITY_CODES


def _code_name(code: int) -> str:
    return str(code)


def familiarity_answers(respondents: DataFrame, answers: str = "s105fielded",
                        keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per listed answer with a counted code (1..7 or 99): (rating, code)."""
    exploded = respondents.select(*keep, F.explode(answers).alias("_a"))
    return exploded.select(*keep, F.col("_a.rating").alias("rating"), F.col("_a.answer").alias("code")).where(
        F.col("code").isin(*FAMILIARITY_CODES) & F.col("rating").isNotNull()
    )


def familiarity_counts(answers: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per rating (and ``keys``): ``n_k`` answers per code and ``perc_k`` = 100 n_k / total, unrounded."""
    counts = answers.groupBy(*keys, "rating").agg(
        *[F.count_if(F.col("code") == k).alias(f"n_{_code_name(k)}") for k in FAMILIARITY_CODES]
    )
    total = sum(F.col(f"n_{_code_name(k)}") for k in FAMILIARITY_CODES)
    return counts.withColumns({
        f"perc_{_code_name(k)}": F.try_divide(F.col(f"n_{_code_name(k)}") * 100.0, total.cast("double"))
        for k in FAMILIARITY_CODES
    })


def round2_half_even(x: Column) -> Column:
    """Round to two places, halves to even, on the scaled binary value (as NumPy does)."""
    return F.rint(x * 100.0) / 100.0


def familiarity_label(code: Column) -> Column:
    return F.when(code.isin(*FAMILIAR_CODES), F.lit("Familiar")).otherwise(F.lit("Not Familiar"))


def familiarity_distribution(counts: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Long form: eight rows per rating with count, rounded percent and label."""
    rows = F.array(*[
        F.struct(F.lit(k).alias("familiarity_id"), F.col(f"n_{_code_name(k)}").alias("user_count"),
                 F.col(f"perc_{_code_name(k)}").alias("_perc"))
        for k in FAMILIARITY_CODES
    ])
    long = counts.select(*keys, F.col("rating").alias("rating_id"), F.inline(rows))
    return long.select(
        *keys, "rating_id", "familiarity_id", "user_count",
        round2_half_even(F.col("_perc")).alias("familiarity_percent"),
        familiarity_label(F.col("familiarity_id")).alias("familiarity_label"),
    )


def awareness_by_audience(respondents: DataFrame, audiences: list[Audience]) -> DataFrame:
    """The familiarity distribution per audience, over respondents meeting its qualifier.

    Unweighted; a respondent may be in several audiences; there is no default audience.
    """
    tagged = respondents.select(
        F.explode(qualifying_audiences(respondents, audiences)).alias("stakeholder_id"), "s105fielded"
    )
    answers = familiarity_answers(tagged, keep=("stakeholder_id",))
    counts = familiarity_counts(answers, keys=("stakeholder_id",))
    return familiarity_distribution(counts, keys=("stakeholder_id",))


def attach_rated_companies(distribution: DataFrame, rated: DataFrame) -> DataFrame:
    """Join the distribution on rating to the wave's distinct (year, month, country, company, rating).

    Unmatched ratings are dropped; a rating rated in several countries repeats for each.
    """
    keys = rated.select(
        "year", "month", F.col("country").alias("country_id"), F.col("company").alias("company_id"),
        F.col("rating").alias("rating_id"),
    ).distinct()
    return distribution.join(keys, "rating_id", "inner").select(
        "year", "month", "country_id", "rating_id", "company_id", "familiarity_id", "familiarity_percent",
        "familiarity_label", "user_count", "stakeholder_id",
    )
