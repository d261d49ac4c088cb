"""Respondent ranks, global ids and first-row markers.

Positions within a whole wave are computed without a window partitioned only by
wave (which would put a wave in one task).  The rows are range-partitioned and
sorted by the full key; each row's position is its offset inside its sorted
partition plus the number of rows of the same wave in earlier partitions.  Only a
table of per-partition counts -- one row per (partition, wave) -- is joined back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavecast.spec import (
    GLOBAL_ID_BASE,
    GLOBAL_ID_COUNTRY,
    GLOBAL_ID_RANK,
    GLOBAL_ID_SLOT,
    GLOBAL_ID_WAVE,
)

_PID_SHIFT = 1 << 33


def position_within(df: DataFrame, group: list[str], order: list[str], name: str = "idx") -> DataFrame:
    """0-based position of each row within its ``group`` when ordered by ``order``.

    ``group + order`` must identify rows.  The sorted frame is checkpointed to the
    session's shared checkpoint folder, so the partition layout the counts are taken
    from is the one the positions use, even if executors are lost.
    """
    from wavecast.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    key = [*group, *order]
    sorted_df = df.orderBy(*key).select(
        "*",
        F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id() - F.spark_partition_id().cast("long") * _PID_SHIFT).alias("_local"),
    ).checkpoint(eager=True)
    counts = sorted_df.groupBy("_pid", *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_local").alias("_first")
    )
    before = Window.partitionBy(*group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = sorted_df.join(offsets.select("_pid", *group, "_before", "_first"), ["_pid", *group])
    return out.withColumn(name, (F.col("_before") + F.col("_local") - F.col("_first")).cast("long")).drop(
        "_pid", "_local", "_before", "_first"
    )


def respondent_rank(rows: DataFrame) -> DataFrame:
    """``rcoderes``: dense rank (from 1) of coderesp within (crt, country).

    Ranked on the distinct respondent keys only, then joined back, so both slots of
    a respondent share the rank.
    """
    keys = rows.select("crt", "country", "coderesp").distinct()
    ranked = position_within(keys, ["crt", "country"], ["coderesp"], "rcoderes")
    ranked = ranked.withColumn("rcoderes", (F.col("rcoderes") + 1).cast("int"))
    return rows.join(ranked, ["crt", "country", "coderesp"], "left")


def global_ids(rows: DataFrame, key: tuple[str, ...] = ("response_id", "ratingorder")) -> DataFrame:
    """``global_id`` from wave, country, respondent rank, slot and position in the wave.

    Position: 0-based, rows of a wave ordered by country, coderesp, ratingorder,
    response_id.  Fields overlap when a part exceeds its width (country >= 10,
    rank >= 100, position >= 1e6); ids are then not guaranteed unique.  Ids are
    computed on a key-only projection and joined back on ``key``, so the sort and
    the checkpoint carry a few columns, not whole rows.  Copies of a row (same key)
    share one id, and each copy keeps exactly one.
    """
    from wavecast.session import checkpoint_root

    checkpoint_root(rows.sparkSession)
    cols = list(dict.fromkeys(["crt", "country", "coderesp", "ratingorder", "response_id", *key]))
    keys = rows.select(*cols).dropDuplicates(list(key)).checkpoint(eager=True)
    ranked = respondent_rank(keys)
    placed = position_within(ranked, ["crt"], ["country", "coderesp", "ratingorder", "response_id"], "_idx")
    gid = (
        F.lit(GLOBAL_ID_BASE)
        + F.col("crt").cast("long") * F.lit(GLOBAL_ID_WAVE)
        + F.col("country").cast("long") * F.lit(GLOBAL_ID_COUNTRY)
        + F.col("rcoderes").cast("long") * F.lit(GLOBAL_ID_RANK)
        + F.col("ratingorder").cast("long") * F.lit(GLOBAL_ID_SLOT)
        + F.col("_idx")
    )
    ids = placed.select(*key, gid.alias("global_id"), "rcoderes")
    return rows.drop("global_id", "rcoderes").join(ids, list(key), "left")


def first_respondent_row(rows: DataFrame) -> DataFrame:
    """``unique_respondent`` = 1 on a respondent's row with the lowest slot, then response id.

    The first row per (crt, country, coderesp) is found by a partial aggregate
    (``min`` of a struct), which a respondent code shared by very many rows cannot skew.
    """
    key = ["crt", "country", "coderesp"]
    first = rows.groupBy(*key).agg(F.min(F.struct("ratingorder", "response_id")).alias("_first"))
    joined = rows.join(first, key, "left")
    is_first = (F.col("_first.ratingorder") == F.col("ratingorder")) & (
        F.col("_first.response_id") == F.col("response_id")
    )
    return joined.withColumn("unique_respondent", F.when(is_first, 1).otherwise(0)).drop("_first")
