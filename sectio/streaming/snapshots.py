"""Versioned snapshots of whole results.

A table lives under one root folder, partitioned by ``version``.  Each result is
written as a version with dynamic partition overwrite, so writing the same
version again (a micro-batch replayed after a restart) replaces it instead of
adding rows.  Readers take the highest version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The newest version of the table at ``root`` (without the version column), or None if none exists."""
    if not written(spark, f"{root}/version=*"):
        return None
    versions = spark.read.parquet(root)
    latest = versions.select(F.max("version")).scalar()
    return versions.where(F.col("version") == latest).drop("version")


def next_version(spark: SparkSession, root: str) -> int:
    """The number after the newest version's, or 0 for a new table."""
    if not written(spark, f"{root}/version=*"):
        return 0
    return spark.read.parquet(root).agg(F.coalesce(F.max("version"), F.lit(-1))).first()[0] + 1


def written(spark: SparkSession, pattern: str) -> bool:
    """Whether any path matches ``pattern``.

    A table counts as new only if nothing was written yet.  Any other trouble in
    reading it is an error, so a storage failure never passes for an empty table.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return found is not None and len(found) > 0


def write_version(df: DataFrame, root: str, version: int, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as version ``version`` of the table, replacing that version if it exists."""
    (
        df.withColumn("version", F.lit(int(version)).cast("bigint"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("version", *partition_by)
        .parquet(root)
    )
