"""Routing columns: drop the questionnaire's routing and quota bookkeeping before analysis.

A name is dropped when it is one of the routing prefixes followed by digits (the
whole name must match), or, for the regional feed, when it starts with one of
that feed's junk prefixes.  Names compare case-insensitively.  Pruning is a
``select``, so Catalyst never reads the dropped columns from the scan.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

# Routing and quota variables of the main feed: each is followed by a company number.
ROUTING_PREFIXES = (
    "CompS105_", "CompS105Quota_", "CompS105x2_", "Qualified_Companies_",
    "CUSTOMER_", "CustomerType_", "RatedCustomerQuota_",
    "NONNATIONALCustomer_", "Companies_", "TPSCompany_",
    "NonFamiliar_CompaniesFielded_", "NatFamiliar_CompaniesFielded_",
    "Familiar_CompaniesFielded_", "NonFamiliar_CompaniesGlobal_",
    "NatNonFamiliar_CompaniesFielded_",
    "S105Global_", "NatNonFamiliar_CompaniesGlobal_", "Familiar_CompaniesGlobal_",
    "NonFamiliar_Companies_", "Familiar_Companies_", "NatNonFamiliar_Companies_",
    "NatFamiliar_Companies_", "NatFamiliar_CompaniesGlobal_",
    "CompaniesRating_", "Bank_Rated_Customer_", "Bank_Rated_Non_Customer_",
    "Bank_Rated_CustomerAll_", "Bank_Rated_Non_CustomerAll_",
    "S105_Eligible_", "S105_Shown_", "S105_SECOND_", "S105_", "S105_Qualified",
)

# Junk column prefixes of the regional (decoded SPSS) feed.
REGIONAL_JUNK_PREFIXES = (
    "S105_", "S105x_", "S105a_", "S105Fielded_",
    "S105_Qualified_", "S105_DummyCompany_",
    "S105_Eligible", "S105_Shown_", "S105_Qualified_",
    "S105_SECOND_", "S105a_SECOND_",
    "XS105_Companies_",
    "hidQ320_Company1", "hidQ320_Company2",
    "Q320x", "Q320x1", "XQ320", "Q320x2",
    "Q321x", "Q321x1", "Q321x2", "Q320x",
    "IndRepSecLF",
    "AP_IND_REP1", "AP_IND_REP2",
    "INDREP", "FLAGLATAM", "ZEROQUOTA",
    "hidMediaSplit",
    "AP_MEDIA", "tplVariables",
    "Companies_", "Companies2_",
)

# In the syntax that both Python and Spark's ``rlike`` read.
ROUTING_PATTERN = "(?i)^(" + "|".join(ROUTING_PREFIXES) + ")[0-9]+$"


def routing_columns(columns: list[str], feed: str = "main") -> list[str]:
    """The columns of a delivery that the pruning rules drop."""
    if feed == "regional":
        prefixes = tuple(p.lower() for p in REGIONAL_JUNK_PREFIXES)
        return [c for c in columns if c.lower().startswith(prefixes)]
    return [c for c in columns if re.match(ROUTING_PATTERN, c)]


def prune_columns(df: DataFrame, feed: str = "main") -> DataFrame:
    """The delivery without its routing columns."""
    drop = set(routing_columns(df.columns, feed))
    return df.select(*[f"`{c}`" for c in df.columns if c not in drop])
