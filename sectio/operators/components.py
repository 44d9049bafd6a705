"""Connected components of a link table, by joins that keep every table distributed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectio.session import materialise


def component_labels(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then every node hands all its smaller
    neighbours to the smallest.  The table never grows beyond the links, ends as
    one star per component after a logarithmic number of steps, and each step is
    a pre-aggregated minimum and a join that Spark can split at hot nodes.  Self
    links and nulls are ignored.
    """
    found = materialise(
        links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    )
    seen = None
    while True:
        both = found.union(found.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("high"), "low").distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        moved = large.join(least, "high")
        small = moved.select(
            F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low")
        ).where("high <> low").distinct()
        found = materialise(small)
        state = found.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(20,0)"))).first()
        if state == seen:
            break
        seen = state
    nodes = found.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(found.select("low", "low").distinct())
