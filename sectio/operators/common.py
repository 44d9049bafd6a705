"""Building blocks shared by several jobs: skew-safe pair generation and global ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectio.session import materialise

# Rows that one key may bring to each side of a self-join task; a key with more is
# split into blocks, so no task emits more than the square of this for one key.
SALT_TARGET = 2_000

# Small-table broadcast limit, checked with a count before broadcasting.
BROADCAST_ROW_LIMIT = 1_000_000


def bounded_broadcast(df: DataFrame, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` only if it has at most ``limit`` rows; otherwise leave the join to Spark."""
    n = df.limit(limit + 1).count()
    return F.broadcast(df) if n <= limit else df


def broadcast_within(df: DataFrame, max_rows: float, limit: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``df`` when ``max_rows``, a proven upper bound on its row count, is within ``limit``.

    Callers derive the bound from counts they already have (for example: at
    most ``occurrences / min_count`` items can reach ``min_count``), so no extra
    job runs; above the limit the join is left to Spark.
    """
    return F.broadcast(df) if max_rows <= limit else df


def salted_self_pairs(
    rows: DataFrame,
    key: str,
    payload: Sequence[str],
    order_col: str,
    salt_target: int = SALT_TARGET,
    key_sizes: DataFrame | None = None,
) -> DataFrame:
    """All pairs (a, b) of rows with the same ``key`` and ``a.order_col < b.order_col``.

    Returns ``key`` and every payload and order column with suffixes ``_a`` and ``_b``.
    Pairs inside one key are quadratic, so a key holding a large share of the
    rows would make one task do all of its work.  The rows of a key with more than
    ``salt_target`` of them are dealt into blocks by a hash, and every pair of
    blocks meets in a place of its own.  Other keys are one block and cost nothing
    extra.  ``key_sizes`` (``key, _n``) may be passed when the caller already
    aggregated rows per key.
    """
    counts = key_sizes if key_sizes is not None else rows.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > salt_target).select(
        key, F.ceil(F.col("_n") / F.lit(salt_target)).cast("int").alias("_s")
    )
    salted = rows.join(bounded_broadcast(hot), key, "left").withColumn("_s", F.coalesce(F.col("_s"), F.lit(1)))
    cols = list(dict.fromkeys([*payload, order_col]))
    block = F.pmod(F.xxhash64(*[F.col(c) for c in cols]), F.col("_s")).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("_s") - 1))
    a = salted.select(key, block.alias("_block_a"), every.alias("_block_b"), *[F.col(c).alias(f"{c}_a") for c in cols])
    b = salted.select(key, every.alias("_block_a"), block.alias("_block_b"), *[F.col(c).alias(f"{c}_b") for c in cols])
    joined = a.join(b, [key, "_block_a", "_block_b"]).where(F.col(f"{order_col}_a") < F.col(f"{order_col}_b"))
    return joined.drop("_block_a", "_block_b")


def global_rank(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based position in the total order ``order`` without a single-partition window.

    Rows are range-partitioned and sorted inside each partition; a row's
    position is its partition's offset (a running sum over one count per
    partition, a table as small as the number of partitions) plus its index
    inside the partition, read from ``monotonically_increasing_id``.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Range bounds come from a sample of rows whose order after a shuffle is not
    # fixed, so the tagged rows are stored once: the partition sizes and the
    # ranks then read the same partitioning, even if an executor is lost.
    tagged = materialise(
        ranged.withColumn("_pid", F.spark_partition_id()).withColumn("_mid", F.monotonically_increasing_id())
    )
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_cnt").over(w), F.lit(0)).alias("_off"))
    within = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    out = tagged.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_off") + within + 1).cast("int"))
    return out.drop("_pid", "_mid", "_off")
