"""Column expressions for survey values: number parsing, missing codes, row means, waves.

All helpers return JVM-side Column expressions so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from wavecast.spec import DONT_KNOW, WAVE_BASE_YEAR

# An optional sign, digits and an optional fraction: the only text read as a number.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: str | Column, trim: bool = True) -> Column:
    """Text read as a double when it is a plain decimal number, else null.

    'NaN', '1d', blanks and other junk give null (Spark's own cast would accept some).
    """
    t = F.trim(col_of(c)) if trim else col_of(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def parse_int(c: str | Column) -> Column:
    """Trimmed text read as a number and truncated to an integer ('5.0' is 5)."""
    return _truncate_int(parse_number(c))


def _truncate_int(d: Column) -> Column:
    return F.when(d.isNotNull(), F.when(d >= 0, F.floor(d)).otherwise(F.ceil(d)).try_cast("int"))


def as_number(c: str | Column, dtype: DataType) -> Column:
    """A value of any delivered type as a double: text is parsed, numbers are cast."""
    if isinstance(dtype, StringType):
        return parse_number(c)
    return col_of(c).cast("double")


def clean_item(c: str | Column, dtype: DataType, floor: float | None = None) -> Column:
    """An agreement answer as a double, with the don't-know code and junk as null.

    ``floor`` optionally nulls values below it (off by default).
    """
    v = as_number(c, dtype)
    v = F.when(v != F.lit(float(DONT_KNOW)), v)
    if floor is not None:
        v = F.when(v >= F.lit(floor), v)
    return v


def usable(c: str | Column) -> Column:
    """The value when it is neither null nor the don't-know code, else null."""
    x = col_of(c)
    return F.when(x != F.lit(DONT_KNOW), x)


def row_mean(cols: Iterable[str | Column]) -> Column:
    """Mean of the non-null values of a row; null when all are null."""
    cs = [col_of(c) for c in cols]
    if not cs:
        return F.lit(None).cast("double")
    total = sum((F.coalesce(c.cast("double"), F.lit(0.0)) for c in cs), F.lit(0.0))
    n = sum((c.isNotNull().cast("int") for c in cs), F.lit(0))
    return F.when(n > 0, F.try_divide(total, n.cast("double")))


def row_sum_capped(cols: Iterable[str | Column], cap: int = 1) -> Column:
    """Sum of the non-null values, capped at ``cap``; all null gives 0."""
    cs = [col_of(c) for c in cols]
    total = sum((F.coalesce(c, F.lit(0)) for c in cs), F.lit(0))
    return F.least(total, F.lit(cap)).cast("int")


def round_half_up(c: Column) -> Column:
    return F.floor(c + F.lit(0.5)).cast("double")


def wave_number(year: str | Column, month: str | Column) -> Column:
    """crt = (year - 2015) * 12 + month."""
    return ((col_of(year) - F.lit(WAVE_BASE_YEAR)) * 12 + col_of(month)).cast("int")


def wave_year_of(crt: str | Column) -> Column:
    return (F.lit(WAVE_BASE_YEAR) + F.floor((col_of(crt) - 1) / 12)).cast("int")


def wave_month_of(crt: str | Column) -> Column:
    return (F.pmod(col_of(crt) - 1, F.lit(12)) + 1).cast("int")


def delivered_wave_year(month: str | Column, delivery_year: str | Column, delivery_month: str | Column) -> Column:
    """A record's wave year: the folder's year unless its month lies after the folder's."""
    return F.when(col_of(month) <= col_of(delivery_month), col_of(delivery_year)).otherwise(
        col_of(delivery_year) - 1
    ).cast("int")


def canonical_text(c: str | Column, dtype: DataType) -> Column:
    """A cell as comparable text: numbers canonical ('5.0' and 5 give '5'), other text unchanged."""
    x = col_of(c)
    if isinstance(dtype, StringType):
        d = F.when(x.rlike(NUMBER_PATTERN), x.try_cast("double"))
        return F.when(d.isNull(), x).otherwise(_number_text(d))
    if dtype.typeName() in ("double", "float", "decimal"):
        return _number_text(x.cast("double"))
    return x.cast("string")


def _number_text(d: Column) -> Column:
    return F.when(d == F.floor(d), F.floor(d).cast("decimal(38,0)").cast("string")).otherwise(
        d.cast("string")
    )


def value_class(c: str | Column, dtype: DataType) -> Column:
    """Class of a non-null cell: 'long' for integral numbers, 'double' for fractional, else 'string'."""
    x = col_of(c)
    if isinstance(dtype, StringType):
        d = F.when(x.rlike(NUMBER_PATTERN), x.try_cast("double"))
        return F.when(x.isNull(), F.lit(None)).when(d.isNull(), F.lit("string")).when(
            d == F.floor(d), F.lit("long")
        ).otherwise(F.lit("double"))
    name = dtype.typeName()
    if name in ("double", "float", "decimal"):
        return F.when(x.isNull(), F.lit(None)).when(x == F.floor(x), F.lit("long")).otherwise(F.lit("double"))
    if name in ("integer", "long", "short", "byte"):
        return F.when(x.isNotNull(), F.lit("long"))
    if name == "boolean":
        return F.when(x.isNotNull(), F.lit("boolean"))
    return F.when(x.isNotNull(), F.lit("string"))
