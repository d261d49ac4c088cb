"""Published tables: column contracts, name normalisation and the three extracts.

A contract is the ordered column list of a published table, kept in the
``output_columns`` lookup.  Conforming is one ``select``; extracts are written
partitioned by wave with dynamic partition overwrite, so re-running a wave
replaces it instead of appending a second copy.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavecast.session import collect_small
from wavecast.spec import DONT_KNOW

POLICIES = ("error", "null", "99")


class ContractError(ValueError):
    """A contract column is missing under the 'error' policy."""


def contract_columns(output_columns: DataFrame, table: str) -> list[str]:
    rows = collect_small(output_columns.where(F.col("table_name") == table).select("position", "column_name"))
    return [r["column_name"] for r in sorted(rows, key=lambda r: r["position"])]


def conform_schema(rows: DataFrame, columns: list[str], policy: str = "error",
                   fill_99: set[str] | None = None) -> DataFrame:
    """Exactly ``columns`` in order; input columns match by lower-case name, extras are dropped.

    An absent column raises under 'error', else becomes null or 99.  ``fill_99``
    names absent columns that become 99 whatever the policy.
    """
    if policy not in POLICIES:
        raise ValueError(f"policy must be one of {POLICIES}")
    have: dict[str, str] = {}
    for c in rows.columns:
        have.setdefault(c.lower(), c)
    fill_99 = {c.lower() for c in (fill_99 or set())}
    missing = [c for c in columns if c.lower() not in have and c.lower() not in fill_99]
    if missing and policy == "error":
        raise ContractError(f"columns absent from the input: {missing}")
    out = []
    for c in columns:
        if c.lower() in have:
            out.append(F.col(f"`{have[c.lower()]}`").alias(c))
        elif c.lower() in fill_99 or policy == "99":
            out.append(F.lit(DONT_KNOW).alias(c))
        else:
            out.append(F.lit(None).cast("double").alias(c))
    return rows.select(*out)


DEBRIS = re.compile(r"^(@.*|unnamed: 0)$")


def normalise_names(rows: DataFrame) -> DataFrame:
    """Lower-case names, keep the first of duplicate names, prefer ``age_x`` over ``age_y`` as
    ``age``, and drop debris columns (``@...``, ``unnamed: 0``).  Selection is positional, so
    names that differ only by case or repeat exactly are handled."""
    names = rows.columns
    lowered = [n.lower() for n in names]
    if "age" not in lowered:
        lowered = ["age" if n == "age_x" else n for n in lowered]
    seen: set[str] = set()
    keep = []
    for i, n in enumerate(lowered):
        if n in seen or DEBRIS.match(n) or n == "age_y":
            continue
        seen.add(n)
        keep.append((i, n))
    positional = rows.toDF(*[f"_c{i}" for i in range(len(names))])
    return positional.select(*[F.col(f"_c{i}").alias(n) for i, n in keep])


def platform_fields(rows: DataFrame) -> DataFrame:
    """Reporting fields derived for the platform extract."""
    cols = set(rows.columns)
    out = rows.withColumn("age_group", F.col("age"))
    if "study" not in cols:
        out = out.withColumn("study", F.lit(5))
    out = out.withColumns({
        "study_type": F.col("study"),
        "risk_type": F.lit(DONT_KNOW),
        "industry_project": F.col("new_industry1") if "new_industry1" in cols else F.lit(None).cast("int"),
        "industry_flag": F.col("industry_index1") if "industry_index1" in cols else F.lit(None).cast("int"),
    })
    if "industry_project" in out.columns:
        out = out.withColumn("industry", F.col("industry_project"))
    return out


def integer_report_columns(columns: list[str], dims: list[str]) -> list[str]:
    """Contract columns published as integers with 99 for missing: answers, dimensions, keys."""
    keys = {"global_id", "year", "month", "crt", "country", "company", "rating", "stakeholder_id", "age_group",
            "gender", "study", "study_type", "risk_type", "industry", "industry_project", "industry_flag",
            "unique_respondent_all_$", "pulse_band"}
    out = []
    for c in columns:
        lc = c.lower()
        if lc in keys or lc in dims:
            out.append(c)
        elif lc.startswith("q") and not (lc.endswith("reb") or lc.endswith("reb_1")):
            out.append(c)
    return out


def platform_table(rows: DataFrame, columns: list[str], dims: list[str]) -> DataFrame:
    """Platform extract: derived fields, contract order, integer columns with 99 for missing."""
    conformed = conform_schema(platform_fields(normalise_names(rows)), columns, policy="null")
    ints = set(integer_report_columns(columns, dims))
    return conformed.select(*[
        (F.coalesce(F.col(f"`{c}`").cast("double"), F.lit(float(DONT_KNOW))).cast("long").alias(c)
         if c in ints and c != "global_id" else F.col(f"`{c}`"))
        for c in columns
    ])
