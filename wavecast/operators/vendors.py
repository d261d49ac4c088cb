"""Stacked vendor layouts: bring either vendor's delivery to the common column names.

The layout is recognised from the schema: vendor A deliveries carry
``CompanyGlobal``, vendor B deliveries ``AGEGENDER``; anything else passes through.
Names are matched case-insensitively and returned lower-case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Vendor A: stale attribute items replaced by their 2018 versions.
VENDOR_A_STALE = ("opinion_influencer", *[f"q110_{n}" for n in range(1, 21)], "q110_99")
# Vendor A renames (delivered name -> common name), as the vendor labels them.
VENDOR_A_RENAMES = {
    "rating": "rating_old",
    "level": "ratingorder",
    "local_industry1new": "industry_project",
    "companyglobal": "company",
    "companyfielded": "rating",
    "opinion_influencerw2018": "opinion_influencer",
    "q700a_select": "risk_type",
    "qhidmonth": "month",
    **{f"q110w2018_{n}": f"q110_{n}" for n in (2, 3, 4, 5, 8, 10, 13, 14, 15, 16, 17, 99)},
}


def _lowered(df: DataFrame) -> DataFrame:
    seen: set[str] = set()
    cols = []
    for c in df.columns:
        if c.lower() not in seen:
            seen.add(c.lower())
            cols.append(F.col(f"`{c}`").alias(c.lower()))
    return df.select(*cols)


def vendor_of(df: DataFrame) -> str | None:
    names = set(df.columns)
    if "CompanyGlobal" in names:
        return "a"
    if "AGEGENDER" in names:
        return "b"
    return None


def harmonise_vendor(df: DataFrame) -> DataFrame:
    """Common names for a stacked vendor delivery.

    Vendor A: drop the stale items, rename to the common names.  Vendor B: blank
    countries are missing and dropped, country becomes an integer (with a
    ``country`` copy kept under the same lower-case name), rows without a rating
    are dropped.  Other layouts are returned with lower-case names.
    """
    vendor = vendor_of(df)
    if vendor == "a":
        low = df.select(*[F.col(f"`{c}`").alias(c.lower()) for c in df.columns if c.lower() not in VENDOR_A_STALE])
        return low.select(*[F.col(f"`{c}`").alias(VENDOR_A_RENAMES.get(c, c)) for c in low.columns])
    low = _lowered(df)
    if vendor == "b":
        country = F.when(F.trim(F.col("country").cast("string")) == "", None).otherwise(F.col("country"))
        out = low.withColumn("country", country.cast("int")).where(F.col("country").isNotNull())
        blank = F.trim(F.col("rating").cast("string"))
        return out.where(F.col("rating").isNotNull() & (blank != ""))
    return low
