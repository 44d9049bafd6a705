"""Session-level helpers: where jobs write their stages.

Jobs that write intermediate or final tables put them in a fresh folder under
the cluster's shared checkpoint directory (``spark.checkpoint.dir``), which is
reachable from every executor.  The library never picks a machine-local folder
itself: the caller (a cluster config, a CLI or a test) sets that directory.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint directory of the session.

    Uses ``spark.checkpoint.dir`` (or the directory set with
    ``SparkContext.setCheckpointDir``).  When neither is set, a folder inside
    the session's warehouse directory, the storage a deployment configures
    for tables, becomes the checkpoint directory, so ``DataFrame.checkpoint``
    works too.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        root = f"{warehouse}/_sectio_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path for one run of the job ``name`` (not created yet)."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/sectio-runs/{name}-{stamp}-{uuid.uuid4().hex[:8]}"


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint directory and return it with its lineage cut.

    Used where one intermediate table feeds several branches of a job, so the
    upstream work (for example heading extraction over all article text) runs
    once; a lost executor re-reads the files instead of recomputing.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
