"""Report jobs over all waves: what the scores say, and how sound their inputs are."""

from __future__ import annotations

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavecast.functions.values import parse_number, wave_number
from wavecast.operators import audiences as aud
from wavecast.operators import awareness as awr
from wavecast.operators import reports
from wavecast.operators.archive import conform_to
from wavecast.operators.constructs import construct_scores, construct_spec, item_constructs
from wavecast.operators.scoring import resolve_industry, standardise_scores
from wavecast.operators.stacking import main_rating_rows, regional_rating_rows, union_rating_rows
from wavecast.operators.weighting import cap_weights, rake_weights
from wavecast.plans import inputs
from wavecast.plans.scoring import filled_rows, pulse_by_company, rated_rows, weighted_mean
from wavecast.plans.waves import unrolled_rows
from wavecast.session import cut_lineage, staging_path
from wavecast.sources.snapshots import read_snapshot, replace_parts, versions
from wavecast.sources.tables import SCORE_ARCHIVE_SCHEMA, score_archive, wave_responses

WEIGHTING = ["year", "crt", "country", "age", "gender"]


def clean_rating_rows(spark: SparkSession, root: str) -> DataFrame:
    """The usable company ratings of both feeds, which scoring, weighting and reports start from."""
    types = {"response_id": "string", "feed": "string", "coderesp": "long"}
    names = ["response_id", "ratingorder", "feed", "year", "month", "crt", "country", "company", "rating",
             "coderesp", "age", "gender", "familiarity"]
    return inputs.clean_rating_rows(spark, root).select(*[F.col(c).cast(types.get(c, "int")).alias(c) for c in names])


def weight_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Convergence, design effect and largest weight of each wave and country."""
    rows = inputs.clean_rating_rows(spark, root).select(*WEIGHTING)
    return reports.weight_diagnostics(cap_weights(rake_weights(rows, inputs.codebook(spark, root)))).select(
        "crt", "country", "n", "converged", "design_effect", "design_effect_capped", "max_weight", "max_weight_capped", "capped")


def industry_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """Each company's worldwide score on every dimension against its industry's mean, wave by wave."""
    spec = construct_spec(inputs.construct_items(spark, root))
    scores = {c.name: f"{c.name}_score" for c in item_constructs(spec)} | {"pulse": "pulse_g_reb"}
    rows = resolve_industry(construct_scores(filled_rows(spark, root), spec))
    rows = cut_lineage(rows.select(*WEIGHTING, "company", "industry_id", *scores.values()))
    return reports.industry_benchmark(cap_weights(rake_weights(rows, inputs.codebook(spark, root))), scores)


def rating_attrition(spark: SparkSession, root: str) -> DataFrame:
    """Where possible ratings are lost between delivery and scoring."""
    number = parse_number(F.col("rating").cast("string"))
    main = main_rating_rows(inputs.main_stacked(spark, root).withColumn("rating_number", number))
    regional = regional_rating_rows(inputs.regional_stacked(spark, root).withColumn("rating_number", number))
    return reports.rating_attrition(union_rating_rows(main, regional))


def awareness_trend_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of each rated company's familiar share, per audience and country."""
    audiences = aud.audience_spec(inputs.audience_definitions(spark, root))
    respondents = inputs.main_responses(spark, root)
    tagged = respondents.select(
        "crt", F.explode(aud.qualifying_audiences(respondents, audiences)).alias("stakeholder_id"), "s105fielded")
    keys = ("crt", "stakeholder_id")
    counts = awr.familiarity_counts(awr.familiarity_answers(tagged, keep=keys), keys=keys)
    rated = inputs.clean_rating_rows(spark, root).select(
        "crt", "rating", F.col("country").alias("country_id"), F.col("company").alias("company_id")).distinct()
    joined = counts.join(rated, ["crt", "rating"]).withColumnRenamed("rating", "rating_id")
    return reports.awareness_trend(joined, ["stakeholder_id", "country_id", "company_id", "rating_id"])


def late_delivery_impact(spark: SparkSession, root: str) -> DataFrame:
    """How records delivered after their month change each company's pulse for that month.

    The published pulse is scored without the late records, with weights of its own.
    """
    cb = inputs.codebook(spark, root)
    late = wave_number("delivery_year", "delivery_month") > F.col("crt")
    scored = standardise_scores(rated_rows(spark, root), cb, [])
    rows = cut_lineage(scored.select(*WEIGHTING, "company", "pulse_g_reb", F.coalesce(late, F.lit(False)).alias("late")))
    keys = ["crt", "country", "company"]
    now = cap_weights(rake_weights(rows, cb)).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("late").alias("late"), weighted_mean("pulse_g_reb", "weight_final").alias("pulse"))
    published = pulse_by_company(cap_weights(rake_weights(rows.where("NOT late"), cb))).select(*keys, F.col("pulse").alias("published_pulse"))
    return now.join(published, keys, "left").withColumn("change", F.round(F.col("pulse") - F.col("published_pulse"), 4))


def reputation_drivers(spark: SparkSession, root: str) -> DataFrame:
    """How strongly each dimension drives the pulse in every country, from the whole archive."""
    spec = construct_spec(inputs.construct_items(spark, root))
    return reports.reputation_drivers(score_archive(spark, root), item_constructs(spec))


def extend_archive(spark: SparkSession, root: str, path: str) -> DataFrame:
    """Score every delivered wave into the archive at ``path``; a wave already there is replaced.

    Warns of added waves whose two earlier waves are not all in the archive, since
    their three-wave means rest on fewer months.
    """
    rows = unrolled_rows(spark, root, None)
    replace_parts(conform_to(rows, SCORE_ARCHIVE_SCHEMA), path)
    archive = read_snapshot(spark, path, SCORE_ARCHIVE_SCHEMA)
    waves = archive.select("crt").distinct()
    needed = rows.select("crt").distinct().select(F.explode(F.array(F.col("crt") - 1, F.col("crt") - 2)).alias("crt")).distinct()
    missing = sorted(r["crt"] for r in needed.join(waves, "crt", "left_anti").collect())
    if missing:
        warnings.warn(f"the archive lacks waves that later ones are rolled with: {missing}", stacklevel=2)
    return archive


def scored_history(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    """Rating scores of all archived and delivered waves.

    Without ``archive_path`` the given archive is first copied to a fresh shared folder.
    """
    if archive_path is None:
        archive_path = staging_path(spark, "score_history")
        replace_parts(score_archive(spark, root), archive_path)
    return extend_archive(spark, root, archive_path)


def reputation_history(spark: SparkSession, root: str, archive_path: str | None = None) -> DataFrame:
    """Monthly and three-wave pulse of each company over archived and delivered waves."""
    archive = scored_history(spark, root, archive_path)
    return reports.pulse_history(archive, weighted_mean("pulse_g_reb", "weight_final")).select(
        "crt", "country", "company", "n", "pulse", "rolling_pulse", "rolling_change")


VERSIONS_SCHEMA = "version int, crt int, country int, company int, n long, pulse double, rolling_pulse double"


def publish_score_versions(spark: SparkSession, root: str, path: str) -> list[int]:
    """Publish the company scores of every monthly run as a version of the table at ``path``; returns the runs.

    A run knows the archive and what was delivered up to its month, and weights its rows anew.  A response
    counts from its first delivery on, so later deliveries change no earlier run.  Runs that ``path`` has
    already are not repeated, so a stopped job goes on where it was.
    """
    cb = inputs.codebook(spark, root)
    scored = standardise_scores(rated_rows(spark, root), cb, [])
    known = F.coalesce(wave_number("delivery_year", "delivery_month"), F.col("crt"))
    rows = cut_lineage(scored.select(*WEIGHTING, "company", "pulse_g_reb", known.cast("int").alias("known")))
    archived = cut_lineage(pulse_sums(score_archive(spark, root)))
    folders = wave_responses(spark, root).select(wave_number("delivery_year", "delivery_month").cast("int").alias("run")).distinct()
    runs = sorted(r.run for r in folders.collect())  # one per delivered month
    for run in runs[len(versions(spark, path)):]:
        now = rows.where(F.col("known") <= run)
        sums = pulse_sums(cap_weights(rake_weights(now, cb)))
        history = archived.join(sums.select("crt").distinct(), "crt", "left_anti").unionByName(sums)
        scores = reports.pulse_history(history, F.try_divide(F.sum("total"), F.sum("weight")), F.sum("rows"))
        replace_parts(scores.select(F.lit(run).alias("version"), "crt", "country", "company", "n", "pulse", "rolling_pulse"), path, by="version")
    return runs


def pulse_sums(rows: DataFrame) -> DataFrame:
    """What the weighted pulse of each wave, country and company is made of."""
    both = F.when(F.col("pulse_g_reb").isNotNull(), F.col("weight_final"))
    weight = F.sum(both)
    return rows.groupBy("crt", "country", "company").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(both * F.col("pulse_g_reb")).alias("total"), F.when(weight != 0, weight).alias("weight"))


def score_versions(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Every run's company scores as they stood when published, and how each run revised the one before."""
    path = path or staging_path(spark, "score_versions")
    runs = publish_score_versions(spark, root, path)
    schema = spark.createDataFrame([], VERSIONS_SCHEMA).schema
    scores = read_snapshot(spark, path, schema)
    order = spark.createDataFrame(list(zip(runs[1:], runs)), "version int, before int")
    before = scores.selectExpr("version AS before", "crt", "country", "company", "rolling_pulse AS earlier")
    compared = scores.join(order, "version", "left").join(before, ["before", "crt", "country", "company"], "left")
    return compared.select("version", "crt", "country", "company", "n", F.round("pulse", 4).alias("pulse"), F.round("rolling_pulse", 4).alias("rolling_pulse"),
                           F.round(F.col("rolling_pulse") - F.col("earlier"), 4).alias("revision"))
