"""Row filters and recodes that turn stacked rows into clean rating rows.

Every filter is a narrow ``where`` on typed columns, so the whole cleaning chain
runs in the scan's stage and its predicates on delivered columns reach the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavecast.functions.sqltext import parse_int as parse_int_sql
from wavecast.functions.values import col_of, parse_int, parse_number
from wavecast.spec import DONT_KNOW, PULSE_ITEMS


def recode_status(respstatus: str | Column) -> Column:
    """Main-feed status to common codes: 2 (over quota) -> 5, 3 (complete) -> 2; 1 and 4 stay."""
    s = parse_int(respstatus)
    return F.when(s == 2, F.lit(5)).when(s == 3, F.lit(2)).otherwise(s)


def recode_status_sql(respstatus: str) -> str:
    """``recode_status`` as SQL text, for wide projections."""
    s = parse_int_sql(respstatus)
    return f"CASE WHEN {s} = 2 THEN 5 WHEN {s} = 3 THEN 2 ELSE {s} END"


def require_keys(rows: DataFrame) -> DataFrame:
    """Keep rows with a usable rating, country, respondent code and global company.

    A rating still as delivered text is usable if it is a number, whole or not.
    """
    rating = parse_number("rating") if dict(rows.dtypes)["rating"] == "string" else F.col("rating")
    return rows.where(
        rating.isNotNull()
        & F.col("country").isNotNull()
        & F.col("coderesp").isNotNull()
        & F.col("company").isNotNull()
    )


def with_familiarity(rows: DataFrame, answers: str = "s105fielded") -> DataFrame:
    """Familiarity with the company rated in the slot: the first answer listed for that rating.

    Rows whose rating has no listed answer are dropped; a listed null answer stays null.
    """
    place = F.array_position(F.col(answers)["rating"], F.col("rating"))
    return rows.where(F.col("rating").isNotNull() & (place > 0)).withColumn(
        "familiarity", F.get(F.col(answers)["answer"], (place - 1).cast("int"))
    )


def filter_familiar(rows: DataFrame, dont_know_passes: bool = True) -> DataFrame:
    """Keep familiarity above 3.  The don't-know code 99 passes unless switched off."""
    f = F.col("familiarity")
    cond = f > 3 if dont_know_passes else f.between(4, 7)
    return rows.where(cond)


def filter_eligible(rows: DataFrame) -> DataFrame:
    """Keep complete interviews (common status 2) with an age band of 1..5."""
    return rows.where((F.col("status") == 2) & F.col("age").between(1, 5))


def pulse_missing(items: tuple[str, ...] = PULSE_ITEMS) -> Column:
    return sum((F.coalesce(col_of(c), F.lit(DONT_KNOW)) == DONT_KNOW).cast("int") for c in items)


def filter_pulse_complete(rows: DataFrame) -> DataFrame:
    """Null pulse items become 99; keep rows with fewer than two 99s among the four."""
    filled = rows.withColumns({c: F.coalesce(F.col(c), F.lit(DONT_KNOW)) for c in PULSE_ITEMS})
    return filled.withColumn("pulse_missing", pulse_missing().cast("int")).where(
        F.col("pulse_missing") < 2
    )


def clean(rows: DataFrame, dont_know_passes: bool = True) -> DataFrame:
    """The cleaning chain: keys, rated familiarity, familiar, eligible, pulse complete."""
    return (
        rows.transform(require_keys)
        .transform(with_familiarity)
        .transform(filter_familiar, dont_know_passes)
        .transform(filter_eligible)
        .transform(filter_pulse_complete)
    )
