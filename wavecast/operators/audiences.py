"""Audiences (stakeholder segments): flags, repairs, fan-out, coverage and the modelling sample.

Audience definitions are a small lookup collected to the driver to build column
expressions.  Fan-out is an ``explode`` of an array built per row, replacing one
pass per audience and a union.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavecast.session import collect_small
from wavecast.spec import MODELING_SAMPLE_SEED, MODELING_SAMPLE_SIZE

DEFAULT_AUDIENCE = 1


@dataclass(frozen=True)
class Audience:
    stakeholder_id: int
    name: str
    flag: str
    raw_flag: str
    qualifier: str
    condition: int


def audience_spec(definitions: DataFrame) -> list[Audience]:
    rows = collect_small(definitions)
    return sorted(
        (
            Audience(int(r["stakeholder_id"]), r["stakeholder_name"], r["stakeholder_var"].lower(),
                     r["full_var_name"], r["awareness_var"].lower(), int(r["awareness_condition"]))
            for r in rows
        ),
        key=lambda a: a.stakeholder_id,
    )


def _qualifies(a: Audience) -> Column:
    """The qualifier equals the condition; a null qualifier never qualifies."""
    return F.coalesce(F.col(a.qualifier) == F.lit(a.condition), F.lit(False))


def audience_ids(rows: DataFrame, audiences: list[Audience]) -> Column:
    """Array of the audiences a rating row is flagged into, defaulting to the general audience.

    When several definitions share a flag column only the lowest id counts; absent
    flag columns are ignored.
    """
    seen: set[str] = set()
    ids = []
    for a in audiences:
        if a.flag in rows.columns and a.flag not in seen:
            seen.add(a.flag)
            ids.append(F.when(F.col(a.flag) == 1, F.lit(a.stakeholder_id)))
    flagged = F.array_compact(F.array(*ids)) if ids else F.array().cast("array<int>")
    return F.when(F.size(flagged) > 0, flagged).otherwise(F.array(F.lit(DEFAULT_AUDIENCE)))


def fan_out_audiences(rows: DataFrame, audiences: list[Audience]) -> DataFrame:
    """One copy of each rating row per audience it is flagged into (else audience 1)."""
    return rows.withColumn("stakeholder_id", F.explode(audience_ids(rows, audiences)))


def repair_audience_flags(rows: DataFrame, audiences: list[Audience]) -> DataFrame:
    """Flags of 1 become 0 where the qualifier is null or differs from its condition.

    The general audience and definitions whose flag or qualifier column is absent
    are skipped.
    """
    fixes = {}
    for a in audiences:
        if a.stakeholder_id == DEFAULT_AUDIENCE or a.flag not in rows.columns or a.qualifier not in rows.columns:
            continue
        current = fixes.get(a.flag, F.col(a.flag))
        fixes[a.flag] = F.when((current == 1) & ~_qualifies(a), F.lit(0)).otherwise(current)
    return rows.withColumns(fixes) if fixes else rows


def repair_default_audience(rows: DataFrame) -> DataFrame:
    """Main-feed default-audience repair from the flag count and the sample type.

    A null count becomes 1; the general flag is cleared when the count exceeds 1 in
    the boost sample; the other slot-1 flags are cleared when the general flag is 0
    or the row is from the boost sample.
    """
    total = F.coalesce(F.col("stakeholder_sum1"), F.lit(1))
    boost = F.col("hsampletype") == 2
    gp = F.when((total > 1) & boost, F.lit(0)).otherwise(F.col("stakeholder_gp1"))
    out = rows.withColumns({"stakeholder_sum1": total.cast("int"), "stakeholder_gp1": gp.cast("int")})
    clear = (F.col("stakeholder_gp1") == 0) | boost
    return out.withColumns({
        c: F.when(clear, F.lit(0)).otherwise(F.col(c)).cast("int")
        for c in ("stakeholder_inv1", "stakeholder_emp1", "stakeholder_cust1") if c in rows.columns
    })


def flag_false_positives(rows: DataFrame, audiences: list[Audience]) -> DataFrame:
    """Per audience (but the general one) with both columns: flagged rows, failing rows and share."""
    checked = [a for a in audiences if a.stakeholder_id != DEFAULT_AUDIENCE
               and a.flag in rows.columns and a.qualifier in rows.columns]
    if not checked:
        return rows.sparkSession.createDataFrame([], "stakeholder_id int, flagged bigint, failing bigint, share double")
    aggs = []
    for a in checked:
        flagged = F.col(a.flag) == 1
        aggs += [F.count_if(flagged).alias(f"f{a.stakeholder_id}"),
                 F.count_if(flagged & ~_qualifies(a)).alias(f"x{a.stakeholder_id}")]
    wide = rows.agg(*aggs)
    per = F.array(*[F.struct(F.lit(a.stakeholder_id).alias("stakeholder_id"),
                             F.col(f"f{a.stakeholder_id}").alias("flagged"),
                             F.col(f"x{a.stakeholder_id}").alias("failing")) for a in checked])
    out = wide.select(F.inline(per))
    return out.withColumn("share", F.try_divide(F.col("failing"), F.col("flagged").cast("double")))


def qualifying_audiences(rows: DataFrame, audiences: list[Audience]) -> Column:
    """Array of audiences whose qualifier column exists and equals its condition."""
    ids = [F.when(_qualifies(a), F.lit(a.stakeholder_id)) for a in audiences if a.qualifier in rows.columns]
    return F.array_compact(F.array(*ids)) if ids else F.array().cast("array<int>")


def audience_coverage(respondents: DataFrame, audiences: list[Audience]) -> DataFrame:
    """Per audience: 'missing_column', 'no_cases' or 'ok', with the number of qualifying respondents."""
    present = [a for a in audiences if a.qualifier in respondents.columns]
    counts = respondents.agg(*[F.count_if(_qualifies(a)).alias(f"c{a.stakeholder_id}") for a in present]).first() \
        if present else None
    data = []
    for a in audiences:
        if a.qualifier not in respondents.columns:
            data.append((a.stakeholder_id, "missing_column", 0))
        else:
            n = int(counts[f"c{a.stakeholder_id}"])
            data.append((a.stakeholder_id, "ok" if n > 0 else "no_cases", n))
    return respondents.sparkSession.createDataFrame(data, "stakeholder_id int, status string, cases bigint")


def audience_sizes(rows: DataFrame) -> DataFrame:
    """Distinct global ids per wave and audience."""
    return rows.groupBy("crt", "stakeholder_id").agg(F.count_distinct("global_id").alias("n"))


def sample_order(seed: int, key: str = "global_id") -> Column:
    """A reproducible pseudo-random order key that depends only on the seed and the row's id."""
    return F.xxhash64(F.lit(seed), F.col(key))


def smallest_per_group(rows: DataFrame, group: list[str], order: list[str], k: int,
                       salts: int = 64) -> DataFrame:
    """The k-th smallest ``order`` struct of every group (or its largest when it has fewer rows).

    Two levels keep any group from landing in one task: the k smallest per
    (group, salt) first, then the k smallest of those candidates per group.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in order]), F.lit(salts))
    o = [F.col(c) for c in order]
    w1 = Window.partitionBy(*group, "_salt").orderBy(*o)
    cand = rows.select(*group, *order, salt.alias("_salt")).withColumn("_r", F.row_number().over(w1)).where(
        F.col("_r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*o)
    top = cand.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k)
    return top.groupBy(*group).agg(F.max(F.struct(*order)).alias("_threshold"))


def modeling_sample(rows: DataFrame, seed: int = MODELING_SAMPLE_SEED, size: int = MODELING_SAMPLE_SIZE,
                    group: tuple[str, ...] = ("crt", "rating", "stakeholder_id")) -> DataFrame:
    """``modeling_sample`` = 1 on exactly min(n, size) rows of each group, 0 on the rest.

    Rows are ordered by a hash of (seed, global_id), so the flags do not depend on
    partitioning or row order.
    """
    keyed = rows.withColumn("_h", sample_order(seed))
    thresholds = smallest_per_group(keyed, list(group), ["_h", "global_id"], size)
    out = keyed.join(thresholds, list(group), "left")
    flag = F.struct("_h", "global_id") <= F.col("_threshold")
    return out.withColumn("modeling_sample", F.when(flag, 1).otherwise(0)).drop("_h", "_threshold")


def preferred_audience_row(rows: DataFrame, key: tuple[str, ...] = ("global_id",)) -> DataFrame:
    """One row per ``key``: audience 1 if present, else the lowest audience; flag carried."""
    best = F.min(F.struct((F.col("stakeholder_id") != DEFAULT_AUDIENCE).alias("_other"),
                          F.col("stakeholder_id"), F.col("modeling_sample")))
    return rows.groupBy(*key).agg(best.alias("_b")).select(
        *key, F.col("_b.stakeholder_id").alias("stakeholder_id"),
        F.col("_b.modeling_sample").alias("modeling_sample"))
