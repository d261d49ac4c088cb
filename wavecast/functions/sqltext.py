"""Wide projections written as SQL text and applied in one statement.

A table with hundreds of delivered columns needs hundreds of per-column
expressions.  Built as ``Column`` objects, each expression costs several calls
from Python into the JVM; written as SQL text, the whole projection crosses in one
``spark.sql`` call and Catalyst plans exactly the same expressions.  The helpers
here return SQL fragments; ``select_sql`` applies a list of them to a DataFrame.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StringType

from wavecast.spec import DONT_KNOW

# An optional sign, digits and an optional fraction: the only text read as a number.
# (The same rule as ``values.NUMBER_PATTERN``, with the dot written as a class.)
NUMBER_PATTERN_SQL = "'^[+-]?[0-9]+([.][0-9]+)?$'"


def ident(name: str) -> str:
    """A column or alias name quoted for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def text(value: str) -> str:
    """A string literal for Spark SQL."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def select_sql(df: DataFrame, exprs: Iterable[str], where: str | None = None,
               group_by: Iterable[str] | None = None) -> DataFrame:
    """``SELECT exprs FROM df [WHERE where] [GROUP BY group_by]`` as one statement.

    ``df`` is named by a temporary view for the length of the call; the returned
    DataFrame holds the analysed plan, so the view is dropped before returning.
    """
    spark = df.sparkSession
    view = f"wavecast_{uuid.uuid4().hex}"
    sql = "SELECT " + ", ".join(exprs) + f" FROM {view}"
    if where:
        sql += f" WHERE {where}"
    keys = list(group_by or [])
    if keys:
        sql += " GROUP BY " + ", ".join(keys)
    df.createOrReplaceTempView(view)
    try:
        return spark.sql(sql)
    finally:
        spark.catalog.dropTempView(view)


def once(value: str, name: str, result: str) -> str:
    """``result`` with ``name`` standing for ``value``, which is computed a single time however often it is named."""
    return f"transform(array({value}), {name} -> {result})[0]"


def parse_number(x: str, trim: bool = True) -> str:
    """Text read as a double when it is a plain decimal number, else null."""
    # Most answers are one digit, which needs no pattern.
    number = f"(length(t) = 1 AND t BETWEEN '0' AND '9') OR t RLIKE {NUMBER_PATTERN_SQL}"
    return once(f"trim({x})" if trim else x, "t", f"CASE WHEN {number} THEN try_cast(t AS double) END")


def truncate_int(d: str) -> str:
    """A double truncated towards zero as an integer; null stays null, and out of range gives null."""
    return once(d, "d", "try_cast(CASE WHEN d >= 0 THEN floor(d) ELSE ceil(d) END AS int)")


def parse_int(x: str) -> str:
    """Trimmed text read as a number and truncated to an integer ('5.0' is 5)."""
    return truncate_int(parse_number(x))


def parse_whole(x: str) -> str:
    """Trimmed text read as a whole number: '5.0' is 5, and '5.5' is none."""
    return once(parse_number(x), "d", "CASE WHEN d = floor(d) THEN try_cast(d AS int) END")


def as_number(x: str, dtype: DataType) -> str:
    """A value of any delivered type as a double: text is parsed, numbers are cast."""
    if isinstance(dtype, StringType):
        return parse_number(x)
    return f"CAST({x} AS double)"


def clean_item(x: str, dtype: DataType) -> str:
    """An agreement answer as a double, with the don't-know code and junk as null."""
    return f"nullif({as_number(x, dtype)}, {float(DONT_KNOW)}D)"


def number_text(d: str) -> str:
    """A double as text, integral values without a fraction (5.0 gives '5')."""
    return (f"CASE WHEN {d} = floor({d}) THEN CAST(CAST(floor({d}) AS decimal(38,0)) AS string) "
            f"ELSE CAST({d} AS string) END")


def exact_number(x: str) -> str:
    """Text of a plain decimal number without sign, zeros or fraction that it does not need; any length, other text unchanged."""
    plain = f"regexp_replace({x}, '^[+]|^(-?)0+(?=[0-9])', '$1')"
    plain = f"regexp_replace({plain}, '^(-?)0+(?=[0-9])', '$1')"
    short = f"regexp_replace(regexp_replace({plain}, '([.][0-9]*[1-9])0+$', '$1'), '[.]0+$', '')"
    return f"CASE WHEN {x} RLIKE {NUMBER_PATTERN_SQL} THEN CASE WHEN {short} = '-0' THEN '0' ELSE {short} END ELSE {x} END"


def canonical_text(x: str, dtype: DataType) -> str:
    """A cell as comparable text: numbers canonical ('5.0' and 5 give '5'), other text unchanged."""
    if isinstance(dtype, StringType):
        return exact_number(x)
    if dtype.typeName() in ("double", "float", "decimal"):
        return number_text(f"CAST({x} AS double)")
    return f"CAST({x} AS string)"


def value_class(x: str, dtype: DataType) -> str:
    """Class of a non-null cell: 'long' for integral numbers, 'double' for fractional, else 'string'."""
    if isinstance(dtype, StringType):
        d = parse_number(x, trim=False)
        return (f"CASE WHEN {x} IS NULL THEN NULL WHEN ({d}) IS NULL THEN 'string' "
                f"WHEN {d} = floor({d}) THEN 'long' ELSE 'double' END")
    name = dtype.typeName()
    if name in ("double", "float", "decimal"):
        return f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} = floor({x}) THEN 'long' ELSE 'double' END"
    if name in ("integer", "long", "short", "byte"):
        return f"CASE WHEN {x} IS NOT NULL THEN 'long' END"
    if name == "boolean":
        return f"CASE WHEN {x} IS NOT NULL THEN 'boolean' END"
    return f"CASE WHEN {x} IS NOT NULL THEN 'string' END"


def with_columns_sql(df: DataFrame, columns: dict[str, str], drop: Iterable[str] = ()) -> DataFrame:
    """``withColumns`` from SQL text in one statement: existing names are replaced in place,
    new names are appended in order, and ``drop`` names are left out."""
    gone = set(drop)
    present = df.columns
    exprs = [f"{columns[c]} AS {ident(c)}" if c in columns else ident(c) for c in present if c not in gone]
    exprs += [f"{e} AS {ident(c)}" for c, e in columns.items() if c not in present]
    return select_sql(df, exprs)


def double(value: float | None) -> str:
    """A Python float as an exact double literal (null for None)."""
    if value is None:
        return "CAST(NULL AS double)"
    return f"{float(value)!r}D" if value == value and abs(value) != float("inf") else f"CAST('{value}' AS double)"


def usable(x: str) -> str:
    """The value when it is neither null nor the don't-know code, else null."""
    return f"CASE WHEN {x} != {DONT_KNOW} THEN {x} END"


def row_mean(xs: Iterable[str]) -> str:
    """Mean of the non-null values of a row; null when all are null."""
    cs = list(xs)
    if not cs:
        return "CAST(NULL AS double)"
    total = "(0.0D" + "".join(f" + coalesce(CAST({c} AS double), 0.0D)" for c in cs) + ")"
    n = "(0" + "".join(f" + CAST(({c}) IS NOT NULL AS int)" for c in cs) + ")"
    return f"CASE WHEN {n} > 0 THEN try_divide({total}, CAST({n} AS double)) END"


def round_half_up(x: str) -> str:
    return f"CAST(floor({x} + 0.5D) AS double)"
