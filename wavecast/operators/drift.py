"""Wave QA: how one delivery folder differs from the previous one.

Two scans feed everything:

* one wide aggregate of non-null counts per column and wave (column presence,
  missing rates), and
* one stream of cells ``(wave, column, value, class)`` from ``inline`` over an array
  of structs, aggregated to its distinct values.  The partial aggregate collapses
  repeated values map-side, so the shuffle carries distinct values, not cells.

Value drift, type drift and column drift are then small joins over those results.
Excluded identifier columns (``resp_token``) enter the cell stream with their value
dropped, so they cost one row per wave after the partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wavecast.functions.sqltext import NUMBER_PATTERN_SQL, canonical_text, exact_number, ident, select_sql, text, value_class
from wavecast.session import cut_lineage

WAVES = ("previous", "current")


def tag_waves(current: DataFrame, previous: DataFrame) -> DataFrame:
    return current.withColumn("_wave", F.lit("current")).unionByName(
        previous.withColumn("_wave", F.lit("previous"))
    )


def non_null_counts(tagged: DataFrame, columns: list[str]) -> DataFrame:
    """Long table (wave, column_name, non_null, rows) from one wide aggregate per wave."""
    counts = [f"count({ident(c)}) AS _n{i}" for i, c in enumerate(columns)]
    wide = select_sql(tagged, ["_wave", "count(1) AS _rows", *counts], group_by=["_wave"])
    pairs = ", ".join(f"named_struct('column_name', {text(c)}, 'non_null', _n{i})" for i, c in enumerate(columns))
    return select_sql(wide, ["_wave", "_rows AS rows", f"inline(array({pairs}))"])


def present_columns(counts: DataFrame) -> DataFrame:
    """(column_name, in_current, in_previous): present means at least one non-null cell."""
    return counts.groupBy("column_name").agg(
        F.max(F.when((F.col("_wave") == "current") & (F.col("non_null") > 0), True).otherwise(False)).alias("in_current"),
        F.max(F.when((F.col("_wave") == "previous") & (F.col("non_null") > 0), True).otherwise(False)).alias("in_previous"),
    )


def column_drift(presence: DataFrame) -> DataFrame:
    """Columns present in only one wave: 'new' (current only) or 'missing' (previous only)."""
    return presence.where(F.col("in_current") != F.col("in_previous")).select(
        "column_name", F.when(F.col("in_current"), "new").otherwise("missing").alias("change")
    )


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.StringType):
        return "string"
    name = dtype.typeName()
    if name in ("double", "float", "decimal"):
        return "double"
    if name in ("integer", "long", "short", "byte"):
        return "integral"
    return "boolean" if name == "boolean" else "other"


def _raw_text(x: str, kind: str) -> str:
    # Fractional numbers pass as double text, which reads back to the same double.
    return f"CAST(CAST({x} AS double) AS string)" if kind == "double" else f"CAST({x} AS string)"


def distinct_cells(tagged: DataFrame, columns: list[str], value_excluded: tuple[str, ...] = ("resp_token",)) -> DataFrame:
    """Distinct (wave, column_name, value, class) over all cells of ``columns``, with cell counts.

    Values are canonical text (5, '5' and '5.0' alike); null is a value; the class
    is null for null cells.  Excluded columns keep their class but not their value.

    Cells leave the scan as raw text and are reduced to distinct values before any
    parsing, so number canonicalisation runs once per distinct value, not per cell.
    """
    types = {f.name: f.dataType for f in tagged.schema.fields}

    def cell(c: str) -> str:
        x, kind = ident(c), _kind(types[c])
        if c in value_excluded:
            raw, cls0, kind = "CAST(NULL AS string)", value_class(x, types[c]), "excluded"
        else:
            raw, cls0 = _raw_text(x, kind), "CAST(NULL AS string)"
        return (f"named_struct('column_name', {text(c)}, 'kind', {text(kind)}, "
                f"'raw', {raw}, 'cls0', {cls0})")

    cells = select_sql(tagged, ["_wave", f"inline(array({', '.join(cell(c) for c in columns)}))"])
    raw = cells.groupBy("_wave", "column_name", "kind", "raw", "cls0").agg(F.count(F.lit(1)).alias("n"))
    r = "raw"
    value = (f"CASE kind WHEN 'string' THEN {canonical_text(r, T.StringType())} "
             f"WHEN 'double' THEN {canonical_text(f"CAST({r} AS double)", T.DoubleType())} "
             f"WHEN 'excluded' THEN CAST(NULL AS string) ELSE raw END")
    cls = (f"CASE kind WHEN 'string' THEN {value_class(r, T.StringType())} "
           f"WHEN 'double' THEN {value_class(f"CAST({r} AS double)", T.DoubleType())} "
           f"WHEN 'integral' THEN {value_class(r, T.LongType())} "
           f"WHEN 'boolean' THEN {value_class(r, T.BooleanType())} "
           f"WHEN 'excluded' THEN cls0 "
           f"ELSE {value_class(r, T.BinaryType())} END")
    canonical = select_sql(raw, ["_wave", "column_name", f"{value} AS value", f"{cls} AS cls", "n"])
    return canonical.groupBy("_wave", "column_name", "value", "cls").agg(F.sum("n").alias("n"))


def common_columns(presence: DataFrame) -> DataFrame:
    return presence.where(F.col("in_current") & F.col("in_previous")).select("column_name")


def value_drift(cells: DataFrame, presence: DataFrame, excluded: tuple[str, ...] = ("resp_token",)) -> DataFrame:
    """Distinct values found in only one wave of a common column: 'new' or 'missing'."""
    common = common_columns(presence).where(~F.col("column_name").isin(*excluded))
    per_value = cells.groupBy("column_name", "value").agg(
        F.max(F.col("_wave") == "current").alias("cur"), F.max(F.col("_wave") == "previous").alias("prev")
    )
    one_side = per_value.where(F.col("cur") != F.col("prev")).join(common, "column_name", "left_semi")
    return one_side.select(
        "column_name", "value", F.when(F.col("cur"), "new").otherwise("missing").alias("change")
    )


def _class_of_wave(cells: DataFrame) -> DataFrame:
    """Widest class per (wave, column): long; long with double is double; any other mix is string."""
    flags = cells.where(F.col("cls").isNotNull()).groupBy("_wave", "column_name").agg(
        F.collect_set("cls").alias("classes")
    )
    c = F.col("classes")
    widest = (
        F.when(F.size(c) == 1, F.element_at(c, 1))
        .when((F.size(c) == 2) & F.array_contains(c, "long") & F.array_contains(c, "double"), F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return flags.select("_wave", "column_name", widest.alias("cls"))


def type_drift(cells: DataFrame, presence: DataFrame) -> DataFrame:
    """Common columns whose value class differs between the waves."""
    cls = _class_of_wave(cells)
    cur = cls.where(F.col("_wave") == "current").select("column_name", F.col("cls").alias("current_type"))
    prev = cls.where(F.col("_wave") == "previous").select("column_name", F.col("cls").alias("previous_type"))
    both = prev.join(cur, "column_name").join(common_columns(presence), "column_name", "left_semi")
    return both.where(F.col("previous_type") != F.col("current_type")).select(
        "column_name", "previous_type", "current_type"
    )


def missing_rate(rows: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Null cells / rows for each column, as a 0..1 fraction (blanks and 99 are values)."""
    columns = columns or rows.columns
    counts = non_null_counts(rows.withColumn("_wave", F.lit("current")), columns)
    return counts.select(
        "column_name", F.try_divide(F.col("rows") - F.col("non_null"), F.col("rows").cast("double")).alias("missing_percent")
    )


def drop_empty_columns(rows: DataFrame) -> DataFrame:
    """The same rows without the columns that are null in every row (one aggregate decides)."""
    counts = rows.agg(*[F.count(F.col(c)).alias(c) for c in rows.columns]).first()
    return rows.select(*[c for c in rows.columns if counts[c] > 0])


def modal_month(records: DataFrame, folder: tuple[str, ...] = ("delivery_year", "delivery_month")) -> DataFrame:
    """``modal_month``: the folder's most frequent month (ties to the lowest), on every record."""
    counts = records.groupBy(*folder, "month").agg(F.count(F.lit(1)).alias("_n"))
    mode = counts.groupBy(*folder).agg(
        F.min_by(F.col("month"), F.struct(-F.col("_n"), F.col("month"))).alias("modal_month")
    )
    return records.join(mode, list(folder), "left")


def duplicate_deliveries(records: DataFrame, folder: tuple[str, ...] = ("delivery_year", "delivery_month")) -> DataFrame:
    """Tokens with more than one record: counts, folders, first folder and whether all are identical.

    Identity is tested by comparing the least and greatest record (all columns but
    the folder), which aggregates partially like min and max.
    """
    body = F.struct(*[c for c in records.columns if c not in folder and c != "resp_token"])
    agg = records.groupBy("resp_token").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(*folder).alias("folders"),
        F.min(F.struct(*folder)).alias("_first"),
        F.min(body).alias("_lo"),
        F.max(body).alias("_hi"),
    )
    return agg.where(F.col("records") > 1).select(
        "resp_token", "records", "folders",
        F.col(f"_first.{folder[0]}").alias("first_year"), F.col(f"_first.{folder[1]}").alias("first_month"),
        F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"),
    )


def raw_delivery_qa(records: DataFrame, declared: DataFrame, identifiers: tuple[str, ...] = ("resp_token",)) -> DataFrame:
    """Each delivery against that of the month before, field by field, with fields no schema declares.

    ``records`` has delivery_year, delivery_month and ``fields`` (names and values as
    text); ``declared`` has the known names in ``variable``.  Values are reduced to
    distinct ones before deliveries meet.  A record without a field counts as having
    the value null.  Types and values of ``identifiers`` are not compared.
    """
    folder = F.col("delivery_year") * 12 + F.col("delivery_month") - 1
    itself = F.array(F.struct(F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("value")))
    cells = records.select(folder.alias("at"), F.inline(F.concat("fields", itself))).withColumn(
        "value", F.when(~F.col("name").isin(*identifiers), F.col("value")))
    # Saved, so the deliveries are read once; the nameless cells count the records.
    saved = cut_lineage(cells.groupBy("at", "name", "value").agg(F.count(F.lit(1)).alias("n")))
    raw = saved.where("name IS NOT NULL")
    sizes = saved.where("name IS NULL").select("at", F.col("n").alias("records"))
    pairs = sizes.join(sizes.select((F.col("at") + 1).alias("at"), F.col("records").alias("previous_records")), "at")
    plain = select_sql(raw, ["at", "name", f"{exact_number('value')} AS value", f"value RLIKE {NUMBER_PATTERN_SQL} AS number", "n"])
    sides = F.array(F.struct(F.col("at"), F.lit(True).alias("now")), F.struct((F.col("at") + 1).alias("at"), F.lit(False).alias("now")))
    now, before = F.col("now"), ~F.col("now")
    values = plain.select("name", "value", "number", "n", F.inline(sides)).groupBy("at", "name", "value", "number").agg(
        F.sum(F.when(now, F.col("n"))).alias("n"), F.sum(F.when(before, F.col("n"))).alias("n_before"))

    def kind(n: str) -> Column:
        here = F.col(n).isNotNull()
        return (F.when(F.bool_and(F.when(here, F.col("number") & ~F.contains("value", F.lit(".")))), "long")
                .when(F.bool_and(F.when(here, F.col("number"))), "double").otherwise("string"))

    fields = values.groupBy("at", "name").agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.coalesce(F.sum("n_before"), F.lit(0)).alias("n_before"),
        kind("n_before").alias("previous_type"), kind("n").alias("current_type"),
        F.count_if(F.col("n_before").isNull()).alias("new_values"), F.count_if(F.col("n").isNull()).alias("missing_values"))
    known = declared.select(F.lower("variable").alias("_known")).distinct()
    both = fields.join(pairs, "at").join(known, F.lower("name") == F.col("_known"), "left")
    compared = (F.col("n") > 0) & (F.col("n_before") > 0) & ~F.col("name").isin(*identifiers)
    gap, gap_before = F.col("n") < F.col("records"), F.col("n_before") < F.col("previous_records")
    return both.select(
        F.floor(F.col("at") / 12).cast("int").alias("delivery_year"), (F.col("at") % 12 + 1).cast("int").alias("delivery_month"),
        F.col("name").alias("field"),
        F.when(F.col("n_before") == 0, "new").when(F.col("n") == 0, "missing").otherwise("common").alias("change"),
        F.col("_known").isNotNull().alias("declared"),
        ((F.col("records") - F.col("n")) / F.col("records")).alias("missing_rate"),
        F.when(compared, F.col("previous_type")).alias("previous_type"), F.when(compared, F.col("current_type")).alias("current_type"),
        F.when(compared, F.col("new_values") + (gap & ~gap_before).cast("long")).alias("new_values"),
        F.when(compared, F.col("missing_values") + (gap_before & ~gap).cast("long")).alias("missing_values"))
