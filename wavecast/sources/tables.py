"""Declared schemas and readers for the survey's tables.

Deliveries are read with a declared schema so a changed delivery cannot silently
change the plan; ``check_schema`` rejects files whose columns differ.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from wavecast.spec import (
    AUDIENCE_FLAG_STEMS,
    BATTERIES,
    OPTIONAL_ITEMS,
    TOUCHPOINT_ITEMS,
    battery_items,
    score_name,
    slot2_prefix,
)

I, L, S, D = T.IntegerType(), T.LongType(), T.StringType(), T.DoubleType()

FAMILIARITY_LIST = T.ArrayType(
    T.StructType([T.StructField("rating", I), T.StructField("answer", I)])
)


def _fields(names, dtype):
    return [T.StructField(n, dtype) for n in names]


def _wave_response_schema() -> T.StructType:
    f = _fields(["resp_token"], S) + _fields(["delivery_year", "delivery_month"], I)
    f += [T.StructField("coderesp", L)]
    f += _fields(["country", "month", "hsampletype", "region_c"], I)
    f += _fields(["respstatus", "age"], S) + _fields(["gender"], I)
    f += _fields(["company1", "company2"], S)
    f += _fields(["globalcompany1", "globalcompany2", "new_industry1", "industry_index1",
                  "new_industry2", "industry_index2"], I)
    f += [T.StructField("s105fielded", FAMILIARITY_LIST)]
    f += _fields([f"q305_{n}" for n in range(1, 5)] + [f"q306_{n}" for n in range(1, 5)], I)
    for prefix in BATTERIES:
        f += _fields(battery_items(prefix), S)
        f += _fields([f"{slot2_prefix(prefix)}_{n}" for n in BATTERIES[prefix]], S)
    f += _fields(list(OPTIONAL_ITEMS), I)
    for prefix in ("q600", "q601"):
        f += _fields([f"{prefix}a"] + [f"{prefix}_{n}" for n in TOUCHPOINT_ITEMS], I)
    f += _fields([f"stakeholder_{s}1" for s in AUDIENCE_FLAG_STEMS] + ["stakeholder_sum1"], I)
    f += _fields([f"stakeholder_{s}2" for s in AUDIENCE_FLAG_STEMS], I)
    f += _fields(["q_invest", "q_employ", "q_customer"], I)
    f += _fields(["q206oe", "q207oe"], S)
    return T.StructType(f)


def _regional_schema() -> T.StructType:
    f = _fields(["file_name"], S) + _fields(["record_no", "country", "month", "status", "age",
                                             "age_ori_1", "gender", "company1", "company2",
                                             "globalcompany1", "globalcompany2", "industry1",
                                             "industry2"], I)
    f += [T.StructField("coderesp_1", L), T.StructField("s105fieldeda", FAMILIARITY_LIST)]
    f += _fields([f"q305_{n}" for n in range(1, 5)] + [f"q306_{n}" for n in range(1, 5)], I)
    f += _fields([f"q320_selected_{n}" for n in range(1, 25)], I)
    f += _fields([f"q321_selected_{n}" for n in range(1, 25)], I)
    f += _fields(["aus_trust", "aus_trust_a"], I)
    return T.StructType(f)


def _archive_schema() -> T.StructType:
    f = [T.StructField("global_id", L)]
    f += _fields(["year", "month", "crt", "country", "company"], I)
    f += _fields(["pulse_g_reb"], D)
    items = [i for p in BATTERIES for i in battery_items(p)] + list(OPTIONAL_ITEMS)
    f += _fields([score_name(i) for i in items], D)
    f += _fields(["weight_final"], D)
    return T.StructType(f)


WAVE_RESPONSES_SCHEMA = _wave_response_schema()
REGIONAL_RESPONSES_SCHEMA = _regional_schema()
SCORE_ARCHIVE_SCHEMA = _archive_schema()

DECLARED = {
    "wave_responses": WAVE_RESPONSES_SCHEMA,
    "regional_responses": REGIONAL_RESPONSES_SCHEMA,
    "score_archive": SCORE_ARCHIVE_SCHEMA,
}


class SchemaMismatch(ValueError):
    """A delivered file's columns differ from the declared schema."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Reject a delivery whose columns (names and types, any file) differ from ``declared``.

    Reads only Parquet footers; ``mergeSchema`` makes every file's columns count.
    """
    found = spark.read.option("mergeSchema", "true").parquet(path).schema
    want = {f.name: f.dataType for f in declared.fields}
    got = {f.name: f.dataType for f in found.fields}
    extra = sorted(set(got) - set(want))
    missing = sorted(set(want) - set(got))
    changed = sorted(n for n in set(want) & set(got) if want[n] != got[n])
    if extra or missing or changed:
        raise SchemaMismatch(
            f"{path}: extra columns {extra}, missing columns {missing}, changed types {changed}"
        )


def read_table(spark: SparkSession, root: str, name: str, checked: bool = True) -> DataFrame:
    """Read a table; declared tables use their schema and are checked first."""
    path = table_path(root, name)
    declared = DECLARED.get(name)
    if declared is None:
        return spark.read.parquet(path)
    if checked:
        check_schema(spark, path, declared)
    return spark.read.schema(declared).parquet(path)


def wave_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "wave_responses")


def regional_responses(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "regional_responses")


def score_archive(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_archive")


def lookup(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))
