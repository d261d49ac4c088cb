"""Per-row scoring: country standardisation, pulse bands, touchpoints, industry, ESG.

All of these are projections; the only join is the country codebook, which must hold
one row per year and country.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavecast.functions.sqltext import double, ident, row_mean, with_columns_sql
from wavecast.operators.joins import one_per_key
from wavecast.spec import (
    DONT_KNOW,
    ESG_FACTORS,
    ESG_PILLARS,
    PULSE_BAND_BOUNDS,
    SCALE_MEAN,
    SCALE_SD,
    TOUCHPOINT_GROUPS,
    score_name,
)

CODEBOOK_KEYS = ("year", "country")


def standard_score(x: Column, cm: Column, csd: Column) -> Column:
    """(((x - 1) / 6 * 100 - cm) / csd) * 24.1109 + 69.3488470; not clamped."""
    return F.try_divide((x - 1) / 6 * 100 - cm, csd) * F.lit(SCALE_SD) + F.lit(SCALE_MEAN)


def attach_codebook(rows: DataFrame, codebook: DataFrame) -> DataFrame:
    """Inner join of rating rows to the codebook row of their wave year and country.

    Fails if the codebook has different rows for a year and country.
    """
    return rows.join(one_per_key(codebook, CODEBOOK_KEYS, "codebook"), list(CODEBOOK_KEYS), "inner")


def standardise_scores(rows: DataFrame, codebook: DataFrame, items: list[str],
                       pulse: str = "dep_var") -> DataFrame:
    """``<item>r_g_reb`` for each item and ``pulse_g_reb`` from the unrounded pulse rating.

    Items arrive with 99 and junk already null.  Rows without a codebook row are dropped.
    """
    joined = attach_codebook(rows, codebook.select(*CODEBOOK_KEYS, "cm_reb", "csd_reb"))
    scores = {score_name(i): standard_score_sql(ident(i)) for i in items}
    scores["pulse_g_reb"] = standard_score_sql(ident(pulse))
    return with_columns_sql(joined, scores, drop=("cm_reb", "csd_reb"))


def standard_score_sql(x: str, cm: str = "cm_reb", csd: str = "csd_reb") -> str:
    """``standard_score`` as SQL text, for wide projections."""
    return f"try_divide(({x} - 1) / 6 * 100 - {cm}, {csd}) * {double(SCALE_SD)} + {double(SCALE_MEAN)}"


def pulse_band(pulse: Column) -> Column:
    """At most 40 is 1, at most 60 is 2, at most 70 is 3, at most 80 is 4, above is 5; null is 1."""
    b1, b2, b3, b4 = PULSE_BAND_BOUNDS
    return (
        F.when(pulse > b4, 5).when(pulse > b3, 4).when(pulse > b2, 3).when(pulse > b1, 2)
        .otherwise(1).cast("int")
    )


def touchpoints(rows: DataFrame, prefix: str = "q600") -> DataFrame:
    """Four media-exposure flags and their count.

    ``q600_35 = 1`` sets ``q600_4``; absent ``q600_33``/``q600_34`` count as 0; null
    ``q600a`` is 0 and stands in as item 0.  A flag is its items' non-null sum capped
    at 1, so a 99 answer counts as exposure.
    """
    have = set(rows.columns)

    def item(n: int) -> str:
        if n == 0:
            return f"coalesce({ident(prefix + 'a')}, 0)" if f"{prefix}a" in have else "0"
        name = f"{prefix}_{n}"
        if name not in have:
            return "0"
        if n == 4 and f"{prefix}_35" in have:
            return f"CASE WHEN {ident(prefix + '_35')} = 1 THEN 1 ELSE {ident(name)} END"
        return ident(name)

    def capped(xs: list[str], cap: int = 1) -> str:
        total = "(0" + "".join(f" + coalesce({x}, 0)" for x in xs) + ")"
        return f"CAST(least({total}, {cap}) AS int)"

    flags = {flag: capped([item(n) for n in items]) for flag, items in TOUCHPOINT_GROUPS.items()}
    count = "CAST((0" + "".join(f" + {flags[f]}" for f in TOUCHPOINT_GROUPS) + ") AS int)"
    return with_columns_sql(rows, {**flags, "tp_grouped_count": count})


def resolve_industry(rows: DataFrame) -> DataFrame:
    """``gics`` from ``new_industry1`` if that column exists, else an existing ``gics``, else 99.

    Chosen by column presence, not by value; ``industry_id`` copies it and
    ``industry_project`` is 0.
    """
    if "new_industry1" in rows.columns:
        gics = F.col("new_industry1")
    elif "gics" in rows.columns:
        gics = F.col("gics")
    else:
        gics = F.lit(DONT_KNOW)
    return rows.withColumns({
        "gics": gics.cast("int"),
        "industry_id": gics.cast("int"),
        "industry_project": F.lit(0),
    })


def esg_scores(rows: DataFrame, value_of, suffix: str) -> DataFrame:
    """Nine ESG factors, three pillars and a total.

    ``value_of(item)`` names the column holding an item's value (filled score or
    imputed answer).  A factor is null if any input is; pillars and the total are
    null-skipping means of the level below.  Every output carries ``suffix``.
    """
    factors = {
        f"{name}{suffix}": "(0" + "".join(f" + {_number(w)} * {ident(value_of(i))}" for w, i in parts) + ")"
        for name, parts in ESG_FACTORS.items()
    }
    out = with_columns_sql(rows, factors)
    pillars = {
        f"{p}{suffix}": row_mean([ident(f"{f}{suffix}") for f in ESG_FACTORS if f.startswith(p + "_")])
        for p in ESG_PILLARS
    }
    pillars[f"esg{suffix}"] = row_mean([f"({pillars[f'{p}{suffix}']})" for p in ESG_PILLARS])
    return with_columns_sql(out, pillars)


def _number(w: float | int) -> str:
    return str(w) if isinstance(w, int) else double(w)


def filled_score_of(item: str) -> str:
    return score_name(item) + "_1"
