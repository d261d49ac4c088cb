"""Publishing jobs: the platform, driver and imputation extracts and the labelled export.

Extracts are written partitioned by wave under ``out_path`` (or a fresh folder
under the checkpoint folder) and read back; writing the same wave again replaces
it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavecast.operators import audiences as aud
from wavecast.operators.constructs import PULSE_CONSTRUCT, construct_spec
from wavecast.operators.dictionary import cast_by_dictionary, labelled_columns, merge_dictionaries
from wavecast.operators.imputation import battery_spec, em_impute
from wavecast.operators.publish import (
    conform_schema,
    contract_columns,
    normalise_names,
    platform_table,
)
from wavecast.operators.scoring import esg_scores
from wavecast.plans import inputs
from wavecast.plans.imputation import imputed_constructs
from wavecast.plans.waves import DEFAULT_WAVE, score_wave
from wavecast.session import cut_lineage, staging_path
from wavecast.sources.deliveries import write_by_wave
from wavecast.sources.tables import score_archive, wave_responses
from wavecast.spec import MODELING_SAMPLE_SEED

RATING_KEY = ("response_id", "ratingorder")
DRIVER_INTEGERS = ("gics", "industry_id", "industry_project", "modeling_sample_$", "stakeholder_id", "rating")


def conform_schema_job(spark: SparkSession, root: str, table: str = "score_archive",
                       policy: str = "error") -> DataFrame:
    """Archive rows ordered, named and filled to a published table's contract."""
    columns = contract_columns(inputs.output_columns(spark, root), table)
    return conform_schema(score_archive(spark, root), columns, policy)


def normalise_names_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivered records with lower-case, de-duplicated names and no debris columns."""
    return normalise_names(wave_responses(spark, root))


def _write(spark: SparkSession, rows: DataFrame, name: str, out_path: str | None) -> DataFrame:
    path = out_path or staging_path(spark, name)
    write_by_wave(rows, path)
    return spark.read.parquet(path)


def platform_rows(spark: SparkSession, root: str, crt: int, scored: DataFrame | None = None) -> DataFrame:
    audiences = aud.audience_spec(inputs.audience_definitions(spark, root))
    scored = scored if scored is not None else score_wave(spark, root, crt)
    return aud.fan_out_audiences(scored, audiences)


def platform_file(spark: SparkSession, root: str, scored: DataFrame) -> DataFrame:
    """The platform extract of scored rows (not yet written)."""
    spec = construct_spec(inputs.construct_items(spark, root))
    # The dependent variable is published as scored; all other constructs are whole numbers.
    dims = [c.name for c in spec if c.name != "dep_var"] + [f"{c.name}_multi" for c in spec if c.name not in (PULSE_CONSTRUCT, "dep_var")]
    columns = contract_columns(inputs.output_columns(spark, root), "platform_file")
    return platform_table(platform_rows(spark, root, 0, scored), columns, dims)


def publish_platform_file(spark: SparkSession, root: str, crt: int = DEFAULT_WAVE,
                          out_path: str | None = None) -> DataFrame:
    """The reporting extract per audience under the platform_file contract, 99 for missing integers."""
    table = platform_file(spark, root, score_wave(spark, root, crt))
    return _write(spark, table, f"platform_file_{crt}", out_path)


def imputed_scored(spark: SparkSession, root: str, scored: DataFrame) -> DataFrame:
    """Scored rows with EM-imputed answers, imputed constructs and imputed ESG scores."""
    spec = construct_spec(inputs.construct_items(spark, root))
    imputed = imputed_constructs(em_impute(scored, battery_spec(), key=("response_id", "ratingorder")), spec)
    return esg_scores(imputed, lambda item: f"{item}_imp", "_imp")


def driver_rows(spark: SparkSession, root: str, crt: int, seed: int = MODELING_SAMPLE_SEED,
                imputed: DataFrame | None = None) -> DataFrame:
    """Scored rows of a wave with imputed answers, constructs and ESG, per audience, with the sample flag."""
    if imputed is None:
        imputed = cut_lineage(imputed_scored(spark, root, score_wave(spark, root, crt)))
    audiences = aud.audience_spec(inputs.audience_definitions(spark, root))
    sampled = aud.modeling_sample(aud.fan_out_audiences(imputed, audiences), seed=seed)
    return sampled.withColumnRenamed("modeling_sample", "modeling_sample_$")


def published_columns(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    """Driver rows without the columns that neither the driver nor the imputation extract publishes."""
    names = {c.lower() for table in ("driver_file", "imputation_file") for c in contract_columns(inputs.output_columns(spark, root), table)}
    return rows.select(*[f"`{c}`" for c in rows.columns if c.lower() in names | {"unique_respondent_all_$"}])


def driver_file(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    columns = contract_columns(inputs.output_columns(spark, root), "driver_file")
    return conform_schema(rows, columns, "error", set(DRIVER_INTEGERS))


def imputation_file(spark: SparkSession, root: str, rows: DataFrame) -> DataFrame:
    rows = rows.withColumns({"study": F.lit(5), "unique_respondent": F.col("`unique_respondent_all_$`")})
    columns = contract_columns(inputs.output_columns(spark, root), "imputation_file")
    return conform_schema(rows, columns, "99")


def publish_driver_file(spark: SparkSession, root: str, crt: int = DEFAULT_WAVE,
                        out_path: str | None = None, seed: int = MODELING_SAMPLE_SEED) -> DataFrame:
    """The imputed modelling extract per audience under the driver_file contract."""
    table = driver_file(spark, root, driver_rows(spark, root, crt, seed))
    return _write(spark, table, f"driver_file_{crt}", out_path)


def publish_imputation_file(spark: SparkSession, root: str, crt: int = DEFAULT_WAVE,
                            out_path: str | None = None, seed: int = MODELING_SAMPLE_SEED) -> DataFrame:
    """The driver extract's rows under the imputation_file contract, with demographics; absent columns 99."""
    table = imputation_file(spark, root, driver_rows(spark, root, crt, seed))
    return _write(spark, table, f"imputation_file_{crt}", out_path)


def one_row_per_rating(rows: DataFrame, columns: list[str]) -> DataFrame:
    """The driver extract's ``columns`` once per rating, with the audience and sample flag of its preferred audience row.

    A rating is known by its response and slot: global ids can repeat in waves of over a million rows.
    """
    own = ("stakeholder_id", "modeling_sample")
    best = aud.preferred_audience_row(rows.withColumnRenamed("modeling_sample_$", "modeling_sample"), RATING_KEY)
    once = rows.drop(*own, "modeling_sample_$").dropDuplicates(list(RATING_KEY)).join(best, list(RATING_KEY))
    return conform_schema(once, [*(c for c in columns if c not in (*own, "modeling_sample_$")), *own], "null")


def export_labelled_ratings(spark: SparkSession, root: str, crt: int = DEFAULT_WAVE,
                            out_path: str | None = None, seed: int = MODELING_SAMPLE_SEED) -> DataFrame:
    """One row per rating with its modelling-sample flag, exported twice.

    As gzip-compressed tab-separated text with a header, and as Parquet whose
    columns carry the merged variable dictionary (title, value labels, measure)
    as column metadata.  Returns the Parquet export read back.
    """
    path = out_path or staging_path(spark, f"labelled_{crt}")
    one = one_row_per_rating(driver_rows(spark, root, crt, seed), contract_columns(inputs.output_columns(spark, root), "driver_file"))
    one.write.mode("overwrite").option("header", True).option("sep", "\t").option(
        "compression", "gzip").csv(f"{path}/delimited")
    labelled = labelled_columns(one, merge_dictionaries(inputs.variable_dictionary(spark, root)))
    labelled.write.mode("overwrite").parquet(f"{path}/labelled")
    return spark.read.parquet(f"{path}/labelled")


def merge_dictionaries_job(spark: SparkSession, root: str) -> DataFrame:
    """One dictionary entry per variable from both feeds' dictionaries."""
    return merge_dictionaries(inputs.variable_dictionary(spark, root))


def cast_by_dictionary_job(spark: SparkSession, root: str) -> DataFrame:
    """Delivered records with dictionary-labelled text columns cast to integers."""
    out = cast_by_dictionary(wave_responses(spark, root), inputs.variable_dictionary(spark, root))
    first = ["resp_token", "delivery_year", "delivery_month", "respstatus", "age", "q320_1", "q206oe"]
    return out.select(*first, *[c for c in out.columns if c not in first])
