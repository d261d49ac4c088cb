"""Fieldwork quotas, kept up to date as delivery folders arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavecast.functions.values import parse_number
from wavecast.operators.joins import one_per_key
from wavecast.plans.inputs import codebook
from wavecast.session import staging_path
from wavecast.sources.deliveries import FOLDER, first_deliveries
from wavecast.streaming.intake import FILES_PER_BATCH, delivery_stream, run_batches, write_batch

COMPLETE = 3         # the main feed's delivered status of a complete interview
TOLERANCE = 1e-6     # by which a share may stay below its target
LEVELS = [("age", n, f"age4_{n}") for n in range(1, 6)] + [("gender", 1, "gender4_m"), ("gender", 2, "gender4_f")]


def quota_batch(batch: DataFrame, batch_id: int, path: str) -> None:
    """What quotas need of one micro-batch, one narrow row per response token."""
    columns = ["resp_token", *FOLDER, "month", "country", "respstatus", "age", "gender"]
    write_batch(first_deliveries(batch.select(*columns)).select(*columns), path, batch_id)


def still_needed(completes: F.Column, total: F.Column, target: F.Column) -> F.Column:
    """The fewest further interviews at one level that bring its share to the target.

    The quotient gives the number up to rounding, so its neighbours are tried as well.
    """
    goal = target - F.lit(TOLERANCE)

    def enough(k: F.Column) -> F.Column:
        return F.coalesce(F.try_divide(completes + k, total + k), F.lit(0.0)) >= goal

    near = F.ceil(F.try_divide(goal * total - completes, 1 - goal))
    tried = F.array(F.lit(0).cast("long"), *[F.greatest(near + d, F.lit(0)).cast("long") for d in (-1, 0, 1, 2)])
    return F.array_min(F.filter(tried, enough))


def quota_state(responses: DataFrame, codebook_rows: DataFrame) -> DataFrame:
    """Complete interviews per wave, country and level of age and gender, against the codebook's shares.

    ``responses`` have a row per token and wave; interviews at no level of a margin do not
    count for it.  Waves of a year and country without a codebook row are left out.
    """
    complete = responses.where(parse_number("respstatus") == COMPLETE).withColumn("age", parse_number("age"))
    counts = complete.groupBy("year", "crt", "country").agg(
        *[F.count_if(F.col(margin) == level).alias(share) for margin, level, share in LEVELS])
    targets = one_per_key(codebook_rows.select("year", "country", *[share for _, _, share in LEVELS]), ("year", "country"), "codebook")
    both = counts.alias("n").join(targets.alias("t"), ["year", "country"])
    totals = {m: sum(F.col(f"n.{share}") for margin, _, share in LEVELS if margin == m) for m in ("age", "gender")}
    levels = F.array(*[F.struct(
        F.lit(margin).alias("margin"), F.lit(level).alias("level"), F.col(f"n.{share}").alias("completes"),
        totals[margin].alias("total"), F.col(f"t.{share}").alias("target")) for margin, level, share in LEVELS])
    completes, total = F.col("completes"), F.col("total")
    return both.select("crt", "country", F.inline(levels)).select(
        "crt", "country", "margin", "level", "completes", "total", F.try_divide(completes, total).alias("share"), "target",
        still_needed(completes, total, F.col("target")).alias("still_needed"))


def quota_progress(spark: SparkSession, root: str, out_path: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Which age and gender groups lag behind the shares that weighting will need.

    Reads what has arrived since the last call with the same ``out_path`` and reports on
    everything so far.  A response counts once, by its earliest delivery, however the
    stream was split and whether or not a batch had to be repeated.
    """
    base = out_path or staging_path(spark, "quota_progress")
    run_batches(delivery_stream(spark, f"{root.rstrip('/')}/wave_responses*.parquet", files_per_batch),
                lambda df, batch_id: quota_batch(df, batch_id, f"{base}/responses"), f"{base}/_checkpoint")
    return quota_state(first_deliveries(spark.read.parquet(f"{base}/responses")), codebook(spark, root))
