"""Token statistics and rare-token pruning over saved baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectio.functions.text import split_tab_items, token_lang
from sectio.operators.common import broadcast_within, global_rank
from sectio.session import checkpoint_root
from sectio.settings import RARE_TOKEN_THRESHOLD


def heading_statistics(lines: DataFrame) -> DataFrame:
    """Occurrences of each exact item over all lines (split on tab, untrimmed), ranked by count.

    The rank is computed with a range-partitioned global sort, not a window
    over one partition, so it scales with the number of distinct items.
    """
    items = lines.select(F.explode(split_tab_items(F.col("line"))).alias("item"))
    counts = items.groupBy("item").agg(F.count(F.lit(1)).alias("count"))
    return global_rank(counts, [F.desc("count"), F.asc("item")]).select("item", "count", "rank")


def heading_document_frequency(baskets: DataFrame, key: str = "line_no") -> DataFrame:
    """Per token: baskets containing it, occurrences, and share of all baskets (empty ones included)."""
    n = baskets.select(F.count(F.lit(1))).scalar()
    per_basket = baskets.select(key, F.explode("items").alias("item")).groupBy(key, "item").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_basket.groupBy("item").agg(
        F.count(F.lit(1)).alias("n_baskets"), F.sum("n").alias("n_occurrences")
    ).select(
        "item",
        F.col("n_baskets").cast("bigint").alias("n_baskets"),
        F.col("n_occurrences").cast("bigint").alias("n_occurrences"),
        (F.col("n_baskets").cast("double") / n.cast("double")).alias("share"),
    )


def _occurrences(baskets: DataFrame, key: str) -> DataFrame:
    return baskets.select(key, F.explode("items").alias("item"))


def _regroup(occ: DataFrame, key: str) -> DataFrame:
    return occ.groupBy(key).agg(
        F.array_sort(F.collect_list("item")).alias("items"),
        F.count_distinct(token_lang("item")).cast("int").alias("n_editions"),
    ).withColumn("n_items", F.size("items").cast("int"))


def _without_rare(occ: DataFrame, n_occurrences: int, threshold: int) -> DataFrame:
    """Occurrences of the items seen more than ``threshold`` times, of which there are at most n / (threshold + 1)."""
    frequent = occ.groupBy("item").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > threshold).select("item")
    return occ.join(broadcast_within(frequent, n_occurrences / (threshold + 1)), "item", "left_semi")


def prune_rare(baskets: DataFrame, threshold: int = RARE_TOKEN_THRESHOLD, key: str = "line_no") -> DataFrame:
    """Drop tokens seen ``threshold`` times or fewer, then baskets left with fewer than two editions.

    Kept occurrences are found with a semi-join against the frequent tokens,
    which are broadcast as long as their proven number allows it.
    """
    occ = _occurrences(baskets, key)
    out = _regroup(_without_rare(occ, occ.count(), threshold), key).where(F.col("n_editions") >= 2)
    return out.select(key, "items", "n_items", "n_editions")


def prune_to_fixpoint(
    baskets: DataFrame, threshold: int = RARE_TOKEN_THRESHOLD, key: str = "line_no"
) -> DataFrame:
    """Repeat rare-token pruning and the two-edition rule until nothing changes.

    Each round is one distributed job; the current occurrences are
    checkpointed between rounds so the lineage stays one round deep, and the
    loop stops after the first round that removes nothing.  ``rounds`` counts
    the rounds run, the final unchanged one included.
    """
    checkpoint_root(baskets.sparkSession)
    occ = _occurrences(baskets, key).checkpoint()
    baskets_now = baskets.select(key).distinct().count()
    occ_now = occ.count()
    rounds = 0
    while True:
        rounds += 1
        survivors = _without_rare(occ, occ_now, threshold)
        multi = survivors.groupBy(key).agg(F.count_distinct(token_lang("item")).alias("e")).where(
            F.col("e") >= 2
        ).select(key)
        nxt = survivors.join(multi, key, "left_semi").checkpoint()
        occ_next = nxt.count()
        baskets_next = nxt.select(key).distinct().count()
        changed = occ_next != occ_now or baskets_next != baskets_now
        occ, occ_now, baskets_now = nxt, occ_next, baskets_next
        if not changed:
            break
    out = _regroup(occ, key)
    return out.select(key, "items", "n_items", F.lit(rounds).cast("int").alias("rounds"))


def title_heading_frequencies(title_baskets: DataFrame) -> DataFrame:
    """Per cleaned title: baskets using it and their share of all baskets (empty ones included)."""
    n = title_baskets.select(F.count(F.lit(1))).scalar()
    per_item = title_baskets.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("n_pages")
    )
    return per_item.select(
        "item", F.col("n_pages").cast("bigint").alias("n_pages"),
        (F.col("n_pages").cast("double") / n.cast("double")).alias("share"),
    )
