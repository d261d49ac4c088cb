"""Constructs: named means of answers or of other constructs, and their scores.

The construct table is a small lookup collected to the driver only to build column
expressions; rows never leave the executors.  Each step is a projection, except the
rated-company means, which are one grouped aggregate joined back.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wavecast.functions.sqltext import (
    double,
    ident,
    round_half_up,
    row_mean,
    select_sql,
    usable,
    with_columns_sql,
)
from wavecast.session import collect_small
from wavecast.spec import DONT_KNOW, score_name

PULSE_CONSTRUCT = "dep_var"
COMPOSITE_CONSTRUCT = "csr"


@dataclass(frozen=True)
class Construct:
    name: str
    order: int
    members: tuple[str, ...]


def construct_spec(construct_items: DataFrame) -> list[Construct]:
    """Constructs in evaluation order with their members (items or earlier constructs)."""
    rows = collect_small(construct_items.select("construct", "variables", "construct_order").distinct())
    by_name: dict[str, list] = {}
    order: dict[str, int] = {}
    for r in rows:
        name = r["construct"].lower()
        by_name.setdefault(name, []).append(r["variables"].lower())
        order[name] = min(order.get(name, r["construct_order"]), r["construct_order"])
    return [
        Construct(n, order[n], tuple(sorted(set(by_name[n]))))
        for n in sorted(by_name, key=lambda n: (order[n], n))
    ]


def item_constructs(spec: list[Construct]) -> list[Construct]:
    """Constructs whose members are all items (not other constructs), pulse excluded."""
    names = {c.name for c in spec}
    return [c for c in spec if c.name != PULSE_CONSTRUCT and not (set(c.members) & names)]


def construct_ratings(rows: DataFrame, spec: list[Construct]) -> DataFrame:
    """Each construct as the mean of its usable members (not null, not 99), rounded half up.

    Constructs are evaluated in order and may use earlier, already rounded ones.
    The pulse construct stays unrounded.  No usable member, or a mean of 0, gives null.
    """
    out, batch = rows, {}
    for c in spec:
        if set(c.members) & set(batch):
            out, batch = with_columns_sql(out, batch), {}
        mean = row_mean([usable(ident(m)) for m in c.members])
        value = mean if c.name == PULSE_CONSTRUCT else round_half_up(f"({mean})")
        batch[c.name] = f"CAST(CASE WHEN {value} != 0 THEN {value} END AS double)"
    return with_columns_sql(out, batch) if batch else out


def finalise_dimensions(rows: DataFrame, spec: list[Construct]) -> DataFrame:
    """Null construct ratings become 99; every construct but pulse gets a ``_multi`` copy."""
    published = {c.name: f"coalesce({ident(c.name)}, {double(float(DONT_KNOW))})" for c in spec}
    multi = {f"{c.name}_multi": published[c.name] for c in spec if c.name != PULSE_CONSTRUCT}
    return with_columns_sql(rows, {**published, **multi})


def group_means(rows: DataFrame, cols: list[str], keys: tuple[str, ...] = ("crt", "rating")) -> DataFrame:
    """Unweighted means of ``cols`` per group: one partial aggregate, small by construction."""
    means = [f"avg({ident(c)}) AS {ident(c + '__mean')}" for c in cols]
    return select_sql(rows, [*[ident(k) for k in keys], *means], group_by=[ident(k) for k in keys])


def fill_with_group_mean(rows: DataFrame, cols: list[str], suffix: str = "_1",
                         keys: tuple[str, ...] = ("crt", "rating")) -> DataFrame:
    """``<col><suffix>`` = the value, else the unweighted mean of the same rated company in the wave.

    The means table has one row per (wave, rating); adaptive execution broadcasts it
    when its measured size is small and shuffles otherwise.
    """
    means = group_means(rows, cols, keys)
    joined = rows.join(means, list(keys), "left")
    filled = {f"{c}{suffix}": f"coalesce({ident(c)}, {ident(c + '__mean')})" for c in cols}
    return with_columns_sql(joined, filled, drop=[f"{c}__mean" for c in cols])


def construct_scores(rows: DataFrame, spec: list[Construct], source_suffix: str = "_1",
                     out_suffix: str = "_score", prefix: str = "") -> DataFrame:
    """``<construct>_score``: mean of the members' filled item scores, for item constructs.

    ``prefix`` selects another version of the scores (``orig_`` for rolled ones).
    """
    return with_columns_sql(rows, {
        f"{prefix}{c.name}{out_suffix}": row_mean([ident(prefix + score_name(m) + source_suffix) for m in c.members])
        for c in item_constructs(spec)
    })


def composite_score(rows: DataFrame, spec: list[Construct], score_suffix: str = "_score",
                    keys: tuple[str, ...] = ("crt", "rating"), prefixes: tuple[str, ...] = ("",)) -> DataFrame:
    """The composite construct's score from its member constructs' scores.

    A null member score takes that score's unweighted mean over the same rated
    company in the wave; the composite is the mean of the filled members.  Each
    of ``prefixes`` names a version of the scores (``orig_`` for rolled ones); all
    versions share one aggregate and one join.
    """
    comp = next((c for c in spec if c.name == COMPOSITE_CONSTRUCT), None)
    if comp is None:
        return rows
    members = {p: [f"{p}{m}{score_suffix}" for m in comp.members] for p in prefixes}
    flat = [m for ms in members.values() for m in ms]
    filled = fill_with_group_mean(rows, flat, suffix="__filled", keys=keys)
    return with_columns_sql(filled, {
        f"{p}{COMPOSITE_CONSTRUCT}{score_suffix}": row_mean([ident(f"{m}__filled") for m in ms])
        for p, ms in members.items()
    }, drop=[f"{m}__filled" for m in flat])


def global_mean_fill(rows: DataFrame, spec: list[Construct], prefix: str = "q320",
                     suffix: str = "_gfill") -> DataFrame:
    """Constructs from items whose nulls take the item's mean over the whole input.

    The means are one global aggregate: a single row of one number per item,
    brought back as literals.
    """
    targets = [c for c in item_constructs(spec) if all(m.startswith(prefix + "_") for m in c.members)]
    items = sorted({m for c in targets for m in c.members})
    if not items:
        return rows
    means = select_sql(rows, [f"avg({usable(ident(i))}) AS {ident(i)}" for i in items]).first()
    filled = {i: f"coalesce({usable(ident(i))}, {double(means[i])})" for i in items}
    return with_columns_sql(rows, {
        f"{c.name}{suffix}": row_mean([filled[m] for m in c.members]) for c in targets
    })
