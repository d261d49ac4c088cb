"""Scoring jobs: from clean rating rows to scores, weights and per-company pulse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavecast.functions.values import wave_month_of, wave_number, wave_year_of
from wavecast.operators.constructs import (
    composite_score,
    construct_ratings,
    construct_scores,
    construct_spec,
    fill_with_group_mean,
    finalise_dimensions,
    global_mean_fill,
    item_constructs,
)
from wavecast.operators.ids import first_respondent_row, global_ids, respondent_rank
from wavecast.operators.scoring import (
    esg_scores,
    filled_score_of,
    pulse_band,
    resolve_industry,
    standardise_scores,
    touchpoints,
)
from wavecast.operators.weighting import cap_weights, empty_cells, pad_empty_cells, rake_weights
from wavecast.plans.inputs import clean_rating_rows, codebook, construct_items
from wavecast.session import cut_lineage
from wavecast.spec import (
    ESG_FACTORS,
    ESG_PILLARS,
    OPTIONAL_ITEMS,
    all_battery_items,
    score_columns,
    score_name,
)


def rated_rows(spark: SparkSession, root: str) -> DataFrame:
    """Clean rating rows with construct ratings."""
    spec = construct_spec(construct_items(spark, root))
    return construct_ratings(clean_rating_rows(spark, root), spec)


def scored_rows(spark: SparkSession, root: str, with_optional: bool = True) -> DataFrame:
    """Rated rows with country-standardised item and pulse scores (rows without a codebook dropped)."""
    items = all_battery_items() + (list(OPTIONAL_ITEMS) if with_optional else [])
    return standardise_scores(rated_rows(spark, root), codebook(spark, root), items)


def weighted_rows(spark: SparkSession, root: str) -> DataFrame:
    """Scored rows with raked, capped weights."""
    scored = cut_lineage(scored_rows(spark, root))
    return cap_weights(rake_weights(scored, codebook(spark, root)))


def weighted_mean(x: str, w: str) -> F.Column:
    """sum(x * w) / sum(w) over rows where both are present; null when the weight sum is 0."""
    both = F.col(x).isNotNull() & F.col(w).isNotNull()
    return F.try_divide(
        F.sum(F.when(both, F.col(x) * F.col(w))),
        F.when(F.sum(F.when(both, F.col(w))) != 0, F.sum(F.when(both, F.col(w)))),
    )


def pulse_by_company(weighted: DataFrame, keys: tuple[str, ...] = ("crt", "country", "company")) -> DataFrame:
    """Weighted pulse and rating-row count per group (one partial aggregate)."""
    return weighted.groupBy(*keys).agg(
        weighted_mean("pulse_g_reb", "weight_final").alias("pulse"),
        F.count(F.lit(1)).alias("n"),
    )


# ---------------------------------------------------------------------------
# Jobs over the clean rating rows of every wave.
# ---------------------------------------------------------------------------

KEY = ["response_id", "ratingorder"]


def construct_ratings_job(spark: SparkSession, root: str) -> DataFrame:
    """Construct ratings of every clean rating row."""
    spec = construct_spec(construct_items(spark, root))
    return rated_rows(spark, root).select(*KEY, *[c.name for c in spec])


def standardise_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Country-adjusted item and pulse scores of every clean rating row."""
    scored = scored_rows(spark, root, with_optional=False)
    return scored.select(*KEY, *score_columns())


def rake_weights_job(spark: SparkSession, root: str) -> DataFrame:
    """Raked weight per rating row, with the group's convergence flag."""
    rows = clean_rating_rows(spark, root)
    return rake_weights(rows, codebook(spark, root)).select(*KEY, "weight", "converged")


def cap_weights_job(spark: SparkSession, root: str) -> DataFrame:
    """Capped raking weight per rating row."""
    rows = clean_rating_rows(spark, root)
    return cap_weights(rake_weights(rows, codebook(spark, root))).select(*KEY, "weight_final")


def weighted_pulse_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Each company's weighted pulse score by country and wave, with its rating-row count."""
    return pulse_by_company(weighted_rows(spark, root)).select("crt", "country", "company", "pulse", "n")


def empty_cells_job(spark: SparkSession, root: str) -> DataFrame:
    """Age x gender cells without clean rating rows, per wave and country."""
    return empty_cells(clean_rating_rows(spark, root)).select("crt", "country", "age", "gender")


def pad_empty_cells_job(spark: SparkSession, root: str) -> DataFrame:
    """The donor cell chosen for each empty age x gender cell."""
    return pad_empty_cells(clean_rating_rows(spark, root))


def uncovered_countries(spark: SparkSession, root: str) -> DataFrame:
    """(year, country) pairs of clean rating rows without a codebook row, with row counts."""
    rows = clean_rating_rows(spark, root).groupBy("year", "country").agg(
        F.count(F.lit(1)).alias("rating_rows"))
    return rows.join(codebook(spark, root).select("year", "country").distinct(), ["year", "country"], "left_anti")


def check_join_cardinality(spark: SparkSession, root: str) -> DataFrame:
    """Codebook keys with more than one codebook row that rating rows would meet."""
    cb = codebook(spark, root).groupBy("year", "country").agg(F.count(F.lit(1)).alias("codebook_rows"))
    rows = clean_rating_rows(spark, root).groupBy("year", "country").agg(
        F.count(F.lit(1)).alias("rating_rows"))
    return cb.where(F.col("codebook_rows") > 1).join(rows, ["year", "country"], "inner").select(
        "year", "country", "codebook_rows", "rating_rows")


def respondent_rank_job(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of respondent codes within each wave and country."""
    return respondent_rank(clean_rating_rows(spark, root)).select(*KEY, "rcoderes")


def assign_global_ids(spark: SparkSession, root: str) -> DataFrame:
    """A numeric global id for every clean rating row."""
    return global_ids(clean_rating_rows(spark, root)).select("response_id", "ratingorder", "global_id")


def first_respondent_row_job(spark: SparkSession, root: str) -> DataFrame:
    """The respondent-count marker of every clean rating row."""
    return first_respondent_row(clean_rating_rows(spark, root)).select(*KEY, "unique_respondent")


def pulse_bands(spark: SparkSession, root: str) -> DataFrame:
    """Five-level band of each rating row's unrolled pulse score."""
    scored = scored_rows(spark, root, with_optional=False)
    return scored.select(*KEY, pulse_band(F.col("pulse_g_reb")).alias("pulse_band"))


def touchpoints_job(spark: SparkSession, root: str) -> DataFrame:
    """Media-exposure flags of the main feed's clean rating rows."""
    rows = clean_rating_rows(spark, root).where(F.col("feed") == "main")
    return touchpoints(rows).select(*KEY, "tp_direct", "tp_earned", "tp_owned", "tp_paid", "tp_grouped_count")


def finalise_dimensions_job(spark: SparkSession, root: str) -> DataFrame:
    """Published construct ratings (99 for missing) with their '_multi' copies."""
    spec = construct_spec(construct_items(spark, root))
    out = finalise_dimensions(rated_rows(spark, root), spec)
    cols = [c.name for c in spec] + [f"{c.name}_multi" for c in spec if c.name != "dep_var"]
    return out.select(*KEY, *cols)


def resolve_industry_job(spark: SparkSession, root: str) -> DataFrame:
    """Industry code of every clean rating row for the modelling extract."""
    return resolve_industry(clean_rating_rows(spark, root)).select(
        *KEY, "gics", "industry_id", "industry_project")


def filled_rows(spark: SparkSession, root: str) -> DataFrame:
    """Scored rows with every battery score filled by its rated company's mean (``_1``)."""
    scored = scored_rows(spark, root, with_optional=False)
    cols = [score_name(i) for i in all_battery_items()]
    return fill_with_group_mean(scored, cols)


def group_mean_fill(spark: SparkSession, root: str) -> DataFrame:
    """Battery scores with gaps filled by the rated company's unweighted mean in the wave."""
    cols = [score_name(i) + "_1" for i in all_battery_items()]
    return filled_rows(spark, root).select(*KEY, *cols)


def construct_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """Construct scores from filled item scores."""
    spec = construct_spec(construct_items(spark, root))
    out = construct_scores(filled_rows(spark, root), spec)
    return out.select(*KEY, *[f"{c.name}_score" for c in item_constructs(spec)])


def composite_score_job(spark: SparkSession, root: str) -> DataFrame:
    """The composite construct's score per rating row."""
    spec = construct_spec(construct_items(spark, root))
    out = composite_score(construct_scores(filled_rows(spark, root), spec), spec)
    return out.select(*KEY, "csr_score")


def global_mean_fill_job(spark: SparkSession, root: str) -> DataFrame:
    """Constructs from q320 items after filling gaps with the item's overall mean."""
    spec = construct_spec(construct_items(spark, root))
    out = global_mean_fill(clean_rating_rows(spark, root), spec)
    return out.select(*KEY, *[c for c in out.columns if c.endswith("_gfill")])


def esg_scores_job(spark: SparkSession, root: str) -> DataFrame:
    """ESG factors, pillars and total on filled item scores."""
    out = esg_scores(filled_rows(spark, root), filled_score_of, "_g_reb")
    names = [f"{f}_g_reb" for f in ESG_FACTORS] + [f"{p}_g_reb" for p in ESG_PILLARS] + ["esg_g_reb"]
    return out.select(*KEY, *names)


def wave_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Wave number and previous wave of every (year, month) of the clean rating rows."""
    months = clean_rating_rows(spark, root).select("year", "month").distinct()
    crt = wave_number("year", "month")
    return months.select(
        "year", "month", crt.alias("crt"),
        wave_year_of(crt - 1).alias("prev_year"), wave_month_of(crt - 1).alias("prev_month"),
        (crt - 1).alias("prev_crt"),
    )


def sample_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rating rows per (wave, country, company), and per first attribute answer as well."""
    rows = clean_rating_rows(spark, root).where(F.col("country").isNotNull() & F.col("company").isNotNull())
    rows = rows.withColumn("answer", F.col("q320_1").cast("int"))
    by_company = rows.groupBy("crt", "country", "company").agg(F.count(F.lit(1)).alias("n"))
    by_answer = rows.where(F.col("answer").isNotNull()).groupBy("crt", "country", "company", "answer").agg(
        F.count(F.lit(1)).alias("n"))
    return by_company.select(F.lit("company").alias("level"), "crt", "country", "company",
                             F.lit(None).cast("int").alias("answer"), "n").unionByName(
        by_answer.select(F.lit("answer").alias("level"), "crt", "country", "company", "answer", "n"))
