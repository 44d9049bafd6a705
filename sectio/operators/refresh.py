"""Itemset counts kept current from the baskets that changed, without mining all baskets again.

The store holds the exact counts of all itemsets that reach a floor, which lies
below the threshold of interest.  An itemset missing from it was below the floor,
so it can only reach a new threshold by occurring in the new baskets at least as
often as the two lie apart.  So only the new baskets are mined, and the itemsets
found there are counted in the others.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectio.operators.mining import frequent_itemsets
from sectio.session import materialise


class ItemsetStore(NamedTuple):
    """``baskets`` (``entity_id, items``) and ``counts`` (``items, freq``) of all itemsets with at least ``floor``."""

    baskets: DataFrame
    counts: DataFrame
    floor: int


def _mined(baskets: DataFrame, least: int) -> DataFrame:
    """Itemsets that at least ``least`` baskets hold."""
    n = baskets.count()
    if n < least:
        return baskets.select("items", F.lit(0).cast("long").alias("freq")).limit(0)
    # Half a basket less, so that rounding can't raise the count.
    return frequent_itemsets(baskets, (max(least, 1) - 0.5) / n).select("items", "freq")


def store_itemsets(baskets: DataFrame, floor: int) -> ItemsetStore:
    """Mine ``baskets`` once, down to the count ``floor``."""
    sets = materialise(baskets.select("entity_id", F.array_sort(F.array_distinct("items")).alias("items")))
    return ItemsetStore(sets, materialise(_mined(sets, floor)), floor)


def count_itemsets(itemsets: DataFrame, baskets: DataFrame) -> DataFrame:
    """``items`` and ``n``, the baskets that hold them all; itemsets that no basket holds have no row.

    Baskets and itemsets meet at the itemset's rarest item.
    """
    items = baskets.select("items", F.explode("items").alias("item"))
    often = items.groupBy("item").agg(F.count(F.lit(1)).alias("often"))
    rarest = itemsets.select("items", F.explode("items").alias("item")).join(often, "item")
    rarest = rarest.groupBy("items").agg(F.min_by("item", F.struct("often", "item")).alias("item"))
    met = rarest.withColumnRenamed("items", "itemset").join(items, "item")
    return met.where(F.size(F.array_except("itemset", "items")) == 0).groupBy(F.col("itemset").alias("items")).agg(F.count(F.lit(1)).alias("n"))


def refresh_itemsets(store: ItemsetStore, incoming: DataFrame, min_count: int) -> tuple[ItemsetStore, DataFrame]:
    """Take new baskets of some entities into the store; null ``items`` mean that an entity has none any more.

    Returns the new store, whose floor is ``min_count``, and its itemsets with
    ``freq`` and ``freq_before``.  A basket equal to the stored one is no change,
    so a batch that is applied twice counts once.
    """
    if min_count < store.floor:
        raise ValueError("below the floor of the stored counts, the baskets must be mined again")
    incoming = incoming.select("entity_id", F.array_sort(F.array_distinct("items")).alias("new"), F.lit(True).alias("met"))
    both = materialise(store.baskets.join(incoming, "entity_id", "full"))
    changed = both.where(F.col("met") & ~F.col("items").eqNullSafe(F.col("new")))
    removed = materialise(changed.where("items is not null").select("items"))
    added = materialise(changed.where("new is not null").select(F.col("new").alias("items")))
    found = _mined(added, min_count - store.floor + 1).select("items").join(store.counts, "items", "left_anti")
    found = materialise(found)
    before = found.join(count_itemsets(found, store.baskets), "items", "left").select("items", F.coalesce("n", F.lit(0)).alias("freq"))
    known = materialise(store.counts.unionByName(before))
    less, more = (count_itemsets(known, rows).withColumnRenamed("n", name) for rows, name in ((removed, "less"), (added, "more")))
    now = known.join(less, "items", "left").join(more, "items", "left")
    freq = F.col("freq") - F.coalesce("less", F.lit(0)) + F.coalesce("more", F.lit(0))
    now = materialise(now.select("items", freq.alias("freq"), F.col("freq").alias("freq_before")).where(F.col("freq") >= min_count))
    kept = F.when(F.col("met"), F.col("new")).otherwise(F.col("items"))
    baskets = materialise(both.select("entity_id", kept.alias("items")).where("items is not null"))
    return ItemsetStore(baskets, now.select("items", "freq"), min_count), now
