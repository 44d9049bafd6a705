"""Access to the Parquet tables a deployment keeps in one folder."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, keeping only ``columns`` so the scan prunes the rest."""
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def stop_headings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stop table ``(wiki, heading, list)``."""
    return read_table(spark, data_dir, "stop_headings", ["wiki", "heading", "list"])


def base_stop_list(stop: DataFrame) -> DataFrame:
    """Stop rows used by every job (list = 'base')."""
    return stop.where("list = 'base'")
