"""Three-wave rolling: monthly weighted means, their moving average, and the row shift.

Only the per-(wave, country, company) means move between stages: the moving
average is a range window over that small table, and the resulting deltas are
joined back to the current wave's rows.  Because the archive keeps unrolled
scores, adjustments never compound and every wave can be rolled in one plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from wavecast.functions.sqltext import ident, select_sql, with_columns_sql

GROUP = ("country", "company")


def weighted_mean(x: str, w: str = "weight_final") -> str:
    """sum(x * w) / sum(w) over rows where x is not null; null when none or the weight sum is 0."""
    x, w = ident(x), ident(w)
    present = f"{x} IS NOT NULL AND {w} IS NOT NULL"
    wsum = f"sum(CASE WHEN {present} THEN {w} END)"
    return f"try_divide(sum(CASE WHEN {present} THEN {x} * {w} END), CASE WHEN {wsum} != 0 THEN {wsum} END)"


def weighted_means(rows: DataFrame, scores: list[str], weight: str = "weight_final",
                   keys: tuple[str, ...] = ("crt", *GROUP)) -> DataFrame:
    """Weighted mean of every score per (wave, country, company); each score on its own."""
    k = [ident(c) for c in keys]
    return select_sql(rows, [*k, *[f"{weighted_mean(s, weight)} AS {ident(s)}" for s in scores]], group_by=k)


def rolling_means(means: DataFrame, scores: list[str], span: int = 3) -> DataFrame:
    """Unweighted mean of each score's monthly means over waves crt-span+1..crt.

    A range frame over the wave number: a missing month is skipped, not replaced
    by an earlier one; null months are skipped by ``avg``.
    """
    g = ", ".join(ident(c) for c in GROUP)
    frame = f"OVER (PARTITION BY {g} ORDER BY crt RANGE BETWEEN {span - 1} PRECEDING AND CURRENT ROW)"
    return select_sql(means, ["crt", g, *[f"avg({ident(s)}) {frame} AS {ident(s)}" for s in scores]])


def rolling_deltas(means: DataFrame, scores: list[str], crt: int | None = None) -> DataFrame:
    """delta = three-wave mean - the wave's own mean, per (wave, country, company)."""
    keys = ["crt", *GROUP]
    rolled = rolling_means(means, scores)
    own = select_sql(means, [*[ident(c) for c in keys], *[f"{ident(s)} AS {ident(s + '__own')}" for s in scores]])
    j = rolled.join(own, keys)
    return select_sql(
        j,
        [*[ident(c) for c in keys], *[f"{ident(s)} - {ident(s + '__own')} AS {ident(s + '__delta')}" for s in scores]],
        where=None if crt is None else f"crt = {int(crt)}",
    )


def apply_rolling(rows: DataFrame, deltas: DataFrame, scores: list[str], prefix: str = "orig_") -> DataFrame:
    """``orig_<score>`` = score + its group's delta (null when either is); the score is kept."""
    j = rows.join(deltas, ["crt", *GROUP], "left")
    return with_columns_sql(j, {f"{prefix}{s}": f"{ident(s)} + {ident(s + '__delta')}" for s in scores},
                            drop=[f"{s}__delta" for s in scores])
