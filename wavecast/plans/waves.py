"""The monthly scoring run for one wave, the score archive and three-wave rolling.

``score_wave`` builds the published scored table of wave c in one plan: the
unrolled scores of waves c-2..c come from the feeds (earlier waves the archive
already holds come from the archive instead), their weighted monthly means are
rolled, and wave c's rows are shifted by the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavecast.operators import archive as arc
from wavecast.operators import rolling as rol
from wavecast.operators.constructs import (
    composite_score,
    construct_ratings,
    construct_scores,
    construct_spec,
    fill_with_group_mean,
    finalise_dimensions,
)
from wavecast.operators.ids import first_respondent_row, global_ids
from wavecast.operators.scoring import pulse_band, resolve_industry, standardise_scores, touchpoints
from wavecast.operators.weighting import cap_weights, rake_weights
from wavecast.plans import inputs
from wavecast.session import cut_lineage, staging_path
from wavecast.sources.deliveries import write_by_wave
from wavecast.sources.snapshots import replace_parts
from wavecast.sources.tables import SCORE_ARCHIVE_SCHEMA, score_archive
from wavecast.functions.sqltext import ident, with_columns_sql
from wavecast.spec import OPTIONAL_ITEMS, all_battery_items, rolled_score_columns, score_columns, score_name

DEFAULT_WAVE = 96
ARCHIVE_WAVE = 91


def unrolled_rows(spark: SparkSession, root: str, waves: list[int] | None, clean: DataFrame | None = None) -> DataFrame:
    """Clean rating rows of ``waves`` (None: of all) with constructs, unrolled scores, weights and global ids.

    ``clean`` may be a saved table of clean rating rows; otherwise they are derived.
    """
    spec = construct_spec(inputs.construct_items(spark, root))
    cb = inputs.codebook(spark, root)
    clean = clean if clean is not None else inputs.clean_rating_rows(spark, root)
    rows = cut_lineage(clean if waves is None else clean.where(F.col("crt").isin(*waves)))
    rated = construct_ratings(rows, spec)
    scored = standardise_scores(rated, cb, all_battery_items() + list(OPTIONAL_ITEMS))
    weighted = cap_weights(rake_weights(scored, cb))
    return cut_lineage(global_ids(weighted))


def archived_waves(archive: DataFrame, crt: int) -> list[int]:
    """Which of the two waves before ``crt`` the archive holds."""
    return sorted(r["crt"] for r in arc.archive_waves(arc.archive_history(archive, crt)).collect())


def history_means(archive: DataFrame, archived: list[int], feed_rows: DataFrame) -> DataFrame:
    """Weighted monthly means of the ``archived`` waves and of those in ``feed_rows``."""
    scores = rolled_score_columns()
    from_feed = rol.weighted_means(feed_rows, scores)
    if not archived:
        return from_feed
    return from_feed.unionByName(rol.weighted_means(archive.where(F.col("crt").isin(*archived)), scores))


def score_wave(spark: SparkSession, root: str, crt: int = DEFAULT_WAVE, roll: bool = True,
               clean: DataFrame | None = None) -> DataFrame:
    """The scored table of one wave (not yet written).

    Order: constructs, standardised scores, weights, ids, rolling (optional),
    rated-company mean filling of unrolled and rolled scores, construct and
    composite scores, pulse bands, published dimensions, touchpoints, the
    first-respondent marker and the industry code.
    """
    spec = construct_spec(inputs.construct_items(spark, root))
    rolled = rolled_score_columns()
    archive = score_archive(spark, root)
    archived = archived_waves(archive, crt) if roll else []
    waves = [w for w in (crt - 2, crt - 1, crt) if w not in archived] if roll else [crt]
    feed_rows = unrolled_rows(spark, root, waves, clean)
    rows = feed_rows.where(F.col("crt") == crt)
    if roll:
        deltas = rol.rolling_deltas(history_means(archive, archived, feed_rows), rolled, crt)
        rows = rol.apply_rolling(rows, deltas, rolled)
    else:
        rows = with_columns_sql(rows, {f"orig_{s}": ident(s) for s in rolled})
    items = [score_name(i) for i in all_battery_items()]
    rows = fill_with_group_mean(rows, items + [f"orig_{s}" for s in items])
    rows = construct_scores(rows, spec)
    rows = cut_lineage(construct_scores(rows, spec, prefix="orig_"))
    rows = composite_score(rows, spec, prefixes=("", "orig_"))
    rows = rows.withColumn("pulse_band", pulse_band(F.col("pulse_g_reb")))
    rows = finalise_dimensions(rows, spec)
    rows = touchpoints(rows)
    rows = first_respondent_row(rows).withColumnRenamed("unique_respondent", "unique_respondent_all_$")
    return resolve_industry(rows)


def score_wave_ratings(spark: SparkSession, root: str, crt: int = DEFAULT_WAVE,
                       out_path: str | None = None, roll: bool = True) -> DataFrame:
    """Score one wave and publish the scored table, partitioned by wave; returns it read back."""
    path = out_path or staging_path(spark, f"scored_{crt}")
    scored = score_wave(spark, root, crt, roll)
    write_by_wave(scored, path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Archive jobs.
# ---------------------------------------------------------------------------

def archive_waves(spark: SparkSession, root: str) -> DataFrame:
    """Waves present in the score archive with more than one row."""
    return arc.archive_waves(score_archive(spark, root)).select("crt", "n")


def archive_checks(spark: SparkSession, root: str, batch_waves: tuple[int, ...] = (ARCHIVE_WAVE,)) -> DataFrame:
    """Reasons a batch of the given waves may not enter the archive (none: it may)."""
    return arc.archive_checks(score_archive(spark, root), list(batch_waves))


def archive_history(spark: SparkSession, root: str, crt: int = ARCHIVE_WAVE) -> DataFrame:
    """Archived scores of the two waves before ``crt``."""
    return arc.archive_history(score_archive(spark, root), crt).select(
        "global_id", "crt", "country", "company", "pulse_g_reb", "weight_final", *[
            c for c in SCORE_ARCHIVE_SCHEMA.fieldNames()
            if c not in ("global_id", "crt", "country", "company", "pulse_g_reb", "weight_final")])


def archive_wave_scores(spark: SparkSession, root: str, crt: int = ARCHIVE_WAVE,
                        archive_path: str | None = None) -> DataFrame:
    """Score wave ``crt`` and put its unrolled scores into a working copy of the archive.

    Without ``archive_path`` the given archive is first copied to a fresh folder under
    the checkpoint folder.  Re-running the same wave against that copy replaces the
    wave and leaves the same archive; the versions before stay readable.
    """
    if archive_path is None:
        archive_path = staging_path(spark, "score_archive")
        replace_parts(score_archive(spark, root), archive_path)
    batch = score_wave(spark, root, crt, roll=False)
    batch = batch.withColumn("year", F.col("year").cast("int"))
    out = arc.replace_wave(archive_path, batch, SCORE_ARCHIVE_SCHEMA)
    return out.select(*SCORE_ARCHIVE_SCHEMA.fieldNames())


# ---------------------------------------------------------------------------
# Rolling jobs over the archive.
# ---------------------------------------------------------------------------

def weighted_means(spark: SparkSession, root: str) -> DataFrame:
    """Weighted mean of every archived score per wave, country and company."""
    return rol.weighted_means(score_archive(spark, root), score_columns(with_optional=True))


def rolling_means(spark: SparkSession, root: str) -> DataFrame:
    """Three-wave moving average of each company's monthly weighted means."""
    scores = score_columns(with_optional=True)
    return rol.rolling_means(rol.weighted_means(score_archive(spark, root), scores), scores)


def rolling_adjust(spark: SparkSession, root: str, crt: int = 90) -> DataFrame:
    """Archived rows of wave ``crt`` with rolled (``orig_``) and unrolled scores."""
    scores = rolled_score_columns()
    archive = score_archive(spark, root)
    means = rol.weighted_means(archive.where(F.col("crt").between(crt - 2, crt)), scores)
    rows = rol.apply_rolling(archive.where(F.col("crt") == crt), rol.rolling_deltas(means, scores, crt), scores)
    return rows.select("global_id", *[f"orig_{s}" for s in scores], *scores)


def company_ranking(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` companies by weighted pulse in each country and wave of the archive.

    A ranking window per (wave, country) runs over the per-company means only.
    """
    from pyspark.sql import Window

    means = rol.weighted_means(score_archive(spark, root), ["pulse_g_reb"]).where(F.col("pulse_g_reb").isNotNull())
    w = Window.partitionBy("crt", "country").orderBy(F.col("pulse_g_reb").desc(), F.col("company").asc())
    ranked = means.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("crt", "country", F.col("rank").cast("int"), "company", F.col("pulse_g_reb").alias("pulse"))


def pulse_trend_by_company(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of each company's weighted pulse across archived waves."""
    means = rol.weighted_means(score_archive(spark, root), ["pulse_g_reb"])
    prev = means.select(
        (F.col("crt") + 1).alias("crt"), "country", "company", F.col("pulse_g_reb").alias("previous"))
    j = means.join(prev, ["crt", "country", "company"], "left")
    return j.select("crt", "country", "company", F.col("pulse_g_reb").alias("pulse"), "previous",
                    (F.col("pulse_g_reb") - F.col("previous")).alias("change"))
