"""Reshape wide deliveries (both rated slots side by side) into one row per rated slot.

Each response becomes two rows with ``inline(array(struct(slot 1), struct(slot 2)))``:
a narrow projection inside the scan's stage, with no shuffle.  Which columns pair up
is decided from the schema by a ``PairingSpec``, so a delivery that adds or drops
items stacks without code changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavecast.functions.sqltext import clean_item, ident, parse_whole, select_sql, text
from wavecast.spec import (
    BATTERIES,
    MAIN_PAIRING,
    OPTIONAL_ITEMS,
    REGIONAL_PAIRING,
    REGIONAL_RENAMES,
    PairingSpec,
    WAVE_BASE_YEAR,
    battery_items,
)
from wavecast.operators.filters import recode_status_sql


def stack_slots(df: DataFrame, spec: PairingSpec) -> DataFrame:
    """Two rows per input row; slot-2 columns take their slot-1 names.

    Unpaired columns are copied to both rows; a slot-1 column with no slot-2
    source is null in slot 2.  ``ratingorder`` is 1 or 2.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    slot2_of: dict[str, str] = {}
    for c in df.columns:
        s1 = spec.slot1_name(c)
        if s1 is not None and s1 in types:
            slot2_of[s1] = c
    paired_slot2 = set(slot2_of.values())
    per_slot = [c for c in df.columns if c in slot2_of or c in spec.slot1_only]
    copied = [c for c in df.columns if c not in paired_slot2 and c not in per_slot]

    def slot2_value(c: str) -> str:
        source = ident(slot2_of[c]) if c in slot2_of else "NULL"
        return f"{text(c)}, CAST({source} AS {types[c].simpleString()})"

    slot1 = ", ".join(f"{text(c)}, {ident(c)}" for c in per_slot)
    slot2 = ", ".join(slot2_value(c) for c in per_slot)
    stacked = f"inline(array(named_struct('ratingorder', 1, {slot1}), named_struct('ratingorder', 2, {slot2})))"
    return select_sql(df, [*[ident(c) for c in copied], stacked])


def stack_main(responses: DataFrame) -> DataFrame:
    """Main feed: ``rating`` is the company as fielded (text as delivered), ``company`` the global id."""
    stacked = stack_slots(responses, MAIN_PAIRING)
    return stacked.withColumnRenamed("company1", "rating").withColumnRenamed(
        "globalcompany1", "company"
    )


# The year and month inside a regional file name (``..._YYYY_MM_...``).
REGIONAL_YEAR_PATTERN = r"(\d{4})_(\d{1,2})"


def regional_wave_year(file_name: str = "file_name"):
    """The regional feed's wave year, read from its per-wave file name (``..._YYYY_MM_...``)."""
    return F.regexp_extract(F.col(file_name), REGIONAL_YEAR_PATTERN, 1).try_cast("int")


def stack_regional(records: DataFrame) -> DataFrame:
    """Regional feed under common names: q321_selected pairs with q320_selected, then
    q320_selected_n becomes q320_n; industry1 becomes new_industry1 with industry_index1 0."""
    stacked = stack_slots(records, REGIONAL_PAIRING)
    renames = dict(REGIONAL_RENAMES)
    renames.update({c: c.replace("q320_selected_", "q320_") for c in stacked.columns
                    if c.startswith("q320_selected_")})
    renames.update({"company1": "rating", "globalcompany1": "company"})
    exprs = []
    for c in stacked.columns:
        name = renames.get(c, c)
        exprs.append("0 AS industry_index1" if name == "industry_index1" else f"{ident(c)} AS {ident(name)}")
    if "industry_index1" not in (renames.get(c, c) for c in stacked.columns):
        exprs.append("0 AS industry_index1")
    return select_sql(stacked, exprs)


def _typed_items(df: DataFrame) -> list[str]:
    types = {f.name: f.dataType for f in df.schema.fields}
    items = [i for p in BATTERIES for i in battery_items(p)] + list(OPTIONAL_ITEMS)
    return [f"{clean_item(ident(i), types[i])} AS {ident(i)}" for i in items if i in types]


def main_rating_rows(stacked: DataFrame) -> DataFrame:
    """Typed rating rows of the main feed: numbers parsed, status recoded, 99 items null."""
    items = {i for p in BATTERIES for i in battery_items(p)} | set(OPTIONAL_ITEMS)
    keep = [c for c in stacked.columns if c not in items and c not in ("rating", "respstatus", "age")]
    return select_sql(stacked, [
        "'main' AS feed",
        "resp_token AS response_id",
        *[ident(c) for c in keep],
        f"{parse_whole('rating')} AS rating",
        f"{recode_status_sql('respstatus')} AS status",
        f"{parse_whole('age')} AS age",
        *_typed_items(stacked),
    ])


def regional_rating_rows(stacked: DataFrame) -> DataFrame:
    """Typed rating rows of the regional feed; the response id is ``file_name:record_no``."""
    items = {i for p in BATTERIES for i in battery_items(p)} | set(OPTIONAL_ITEMS)
    keep = [c for c in stacked.columns if c not in items and c not in ("respstatus",)]
    year = f"try_cast(regexp_extract(file_name, {text(REGIONAL_YEAR_PATTERN)}, 1) AS int)"
    return select_sql(stacked, [
        "'regional' AS feed",
        "concat_ws(':', file_name, CAST(record_no AS string)) AS response_id",
        *[ident(c) for c in keep],
        f"{year} AS year",
        f"CAST(({year} - {WAVE_BASE_YEAR}) * 12 + month AS int) AS crt",
        "CAST(respstatus AS int) AS status",
        *_typed_items(stacked),
    ])


def union_rating_rows(main: DataFrame, regional: DataFrame) -> DataFrame:
    """Both feeds' typed rating rows under one schema; a column missing on a side is null there."""
    return main.unionByName(regional, allowMissingColumns=True)


def _as_text(c: str, dtype: T.DataType):
    if isinstance(dtype, T.StringType):
        return F.col(c)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        d = F.col(c).cast("double")
        return F.when(d == F.floor(d), F.floor(d).cast("decimal(38,0)").cast("string")).otherwise(
            d.cast("string"))
    return F.col(c).cast("string")


def union_feeds(main_stacked: DataFrame, regional_stacked: DataFrame) -> DataFrame:
    """Stacked main and regional rows with an origin tag, columns unioned by name.

    Rows with a null country are dropped.  Where the two sides type a column
    differently the column becomes text, with numbers written without '.0'.
    """
    m = main_stacked.select(F.lit("main").alias("feed"), F.col("resp_token").alias("response_id"), "*")
    r = regional_stacked.select(
        F.lit("regional").alias("feed"),
        F.concat_ws(":", "file_name", F.col("record_no").cast("string")).alias("response_id"),
        "*",
    )
    mt = {f.name: f.dataType for f in m.schema.fields}
    rt = {f.name: f.dataType for f in r.schema.fields}
    clash = {c for c in mt.keys() & rt.keys() if mt[c] != rt[c]}

    def side(df, types):
        return df.select(*[(_as_text(c, types[c]) if c in clash else F.col(c)).alias(c) for c in df.columns])

    u = side(m, mt).unionByName(side(r, rt), allowMissingColumns=True)
    return u.where(F.col("country").isNotNull())
