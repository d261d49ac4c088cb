"""Session helpers: staging folders, saved lineage and small look-ups."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint directory) when
    the cluster names one; otherwise sets one under the warehouse directory,
    which is shared storage on a cluster.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_wavecast_checkpoints"
    sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def staging_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for a table written in this run."""
    return f"{checkpoint_root(spark)}/wavecast/{name}-{uuid.uuid4().hex[:12]}"


def collect_small(df: DataFrame, max_rows: int = 10_000) -> list:
    """Collect a lookup table to the driver, refusing tables that are not small."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"lookup table exceeds {max_rows} rows; it is not a lookup")
    return rows


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and continue from the saved copy.

    Used where a plan forks (an aggregate joined back to its own input): the
    branches then read the saved rows instead of each recomputing the upstream
    plan, and a lost executor does not send the job back to the raw files.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
