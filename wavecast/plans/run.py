"""The monthly run as stages with saved stage tables, so a stopped run can resume.

Stages, in order:

1. ``clean``     clean rating rows of both feeds
2. ``awareness`` the awareness report of the wave
3. ``score``     the scored table of the wave
4. ``platform``  the platform extract
5. ``impute``    scored rows with imputed answers, constructs and ESG
6. ``driver``    the driver and imputation extracts

A stage writes each of its tables to a new folder and then, in one step, its commit
record: where the tables lie, and a fingerprint of what they were made from (the
files of the survey's tables, the parameters and the records of the stages before).
A run goes through all stages and skips those whose record still has the fingerprint
they would get now.  So a stopped run goes on where it stopped, half-written tables
are never read, and a changed input or parameter runs what depends on it again.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavecast.plans import audience as aud_jobs
from wavecast.plans import inputs
from wavecast.plans import publish as pub
from wavecast.plans.waves import DEFAULT_WAVE, score_wave
from wavecast.session import cut_lineage, staging_path
from wavecast.sources.deliveries import write_by_wave
from wavecast.sources.snapshots import get_text, put_text
from wavecast.sources.tables import lookup
from wavecast.spec import MODELING_SAMPLE_SEED

STAGES = ("clean", "awareness", "score", "platform", "impute", "driver")


# The stages whose tables a stage reads.
NEEDS = {"clean": (), "awareness": ("clean",), "score": ("clean",), "platform": ("score",), "impute": ("score",), "driver": ("impute",)}
TABLES = ("wave_responses", "regional_responses", "score_archive", "country_codebook", "construct_items", "audience_definitions",
          "output_columns", "variable_dictionary")


def input_fingerprint(spark: SparkSession, root: str) -> str:
    """Changes when a file of the survey's tables is added, removed or rewritten.  Reads no data."""
    files = [lookup(spark, root, t).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct() for t in TABLES]
    found = reduce(DataFrame.unionAll, files).agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("file_path", "file_size", "file_modification_time"))).first()
    return f"{found[0]}:{found[1]}"


def stage_record(spark: SparkSession, run_dir: str, stage: str, fingerprint: str) -> dict[str, str] | None:
    """The folders of a finished stage's tables, or None if it has to run."""
    text = get_text(spark, f"{run_dir}/{stage}/{fingerprint}.json")
    return json.loads(text) if text else None


def run_stage(spark: SparkSession, root: str, stage: str, folder: str, done: dict[str, dict[str, str]], crt: int,
              seed: int = MODELING_SAMPLE_SEED) -> dict[str, str]:
    """Run one stage from the tables of the stages before it, in ``done``; returns the folder of each table it wrote under ``folder``."""
    def table(name: str) -> DataFrame:
        return spark.read.parquet(done[name][name])

    if stage == "clean":
        tables = {stage: inputs.clean_rating_rows(spark, root)}
    elif stage == "awareness":
        aud_jobs.awareness_report(spark, root, crt, f"{folder}/awareness", clean=table("clean"))
        return {stage: f"{folder}/awareness"}
    elif stage == "score":
        tables = {stage: score_wave(spark, root, crt, clean=table("clean"))}
    elif stage == "platform":
        tables = {stage: pub.platform_file(spark, root, table("score"))}
    elif stage == "impute":
        tables = {stage: pub.imputed_scored(spark, root, table("score"))}
    else:
        rows = cut_lineage(pub.published_columns(spark, root, pub.driver_rows(spark, root, crt, seed, imputed=table("impute"))))
        tables = {stage: pub.driver_file(spark, root, rows), "imputation": pub.imputation_file(spark, root, rows)}
    for name, rows in tables.items():
        write_by_wave(rows, f"{folder}/{name}")
    return {name: f"{folder}/{name}" for name in tables}


def monthly_run(spark: SparkSession, root: str, crt: int = DEFAULT_WAVE, run_dir: str | None = None,
                stop: str = STAGES[-1], seed: int = MODELING_SAMPLE_SEED) -> dict[str, dict[str, str]]:
    """Run the stages up to ``stop`` that are not done yet; returns the folders of each stage's tables."""
    run_dir = run_dir or staging_path(spark, f"run_{crt}")
    given = input_fingerprint(spark, root)
    done: dict[str, dict[str, str]] = {}
    for stage in STAGES[:STAGES.index(stop) + 1]:
        made_from = json.dumps([stage, given, crt, seed, [done[n] for n in NEEDS[stage]]], sort_keys=True)
        fingerprint = hashlib.sha256(made_from.encode()).hexdigest()[:24]
        record = stage_record(spark, run_dir, stage, fingerprint)
        if record is None:
            record = run_stage(spark, root, stage, f"{run_dir}/{stage}/{uuid.uuid4().hex[:12]}", done, crt, seed)
            put_text(spark, f"{run_dir}/{stage}/{fingerprint}.json", json.dumps(record))
        done[stage] = record
    return done


def resume_scoring_run(spark: SparkSession, root: str, crt: int = DEFAULT_WAVE, stopped_after: str = "score",
                       run_dir: str | None = None) -> DataFrame:
    """The driver extract of a run that was stopped after ``stopped_after`` and started again."""
    run_dir = run_dir or staging_path(spark, f"run_{crt}")
    monthly_run(spark, root, crt, run_dir, stop=stopped_after)
    return spark.read.parquet(monthly_run(spark, root, crt, run_dir)["driver"]["driver"])
