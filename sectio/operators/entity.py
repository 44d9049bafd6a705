"""Per-entity heading tables and baskets built from linked articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectio.functions.text import token
from sectio.operators.common import bounded_broadcast
from sectio.session import materialise


def _stop_pairs(stop: DataFrame) -> DataFrame:
    return bounded_broadcast(stop.select(F.col("wiki").alias("lang"), F.col("heading").alias("section")).distinct())


def entity_occurrences(linked: DataFrame, stop: DataFrame) -> DataFrame:
    """One row per heading occurrence ``entity_id, lang, section`` not on the stop list.

    The stop list is removed with an anti-join against a broadcast copy of the
    (size-checked) stop table, so no occurrence is shuffled for it.
    """
    occ = linked.select("entity_id", "lang", F.explode("sections").alias("section"))
    return occ.join(_stop_pairs(stop), ["lang", "section"], "left_anti").select("entity_id", "lang", "section")


def _multilingual_entities(occ: DataFrame, min_editions: int) -> DataFrame:
    # Distinct editions per entity; the partial aggregate keeps at most one row
    # per (entity, edition) per task, so a hot entity is reduced before the shuffle.
    per_lang = occ.select("entity_id", "lang").distinct()
    return per_lang.groupBy("entity_id").agg(F.count(F.lit(1)).alias("n_editions")).where(
        F.col("n_editions") >= min_editions
    )


def entity_sections(linked: DataFrame, stop: DataFrame, min_editions: int = 2) -> DataFrame:
    """The central long table: occurrences after the full stop list, for entities in two or more editions."""
    # The occurrences feed both the edition count and the result; materialising
    # them keeps the text scan and heading extraction to one pass.
    return in_several_editions(materialise(entity_occurrences(linked, stop)), min_editions)


def in_several_editions(occ: DataFrame, min_editions: int = 2) -> DataFrame:
    """The occurrences of entities that have some in ``min_editions`` or more editions."""
    keep = _multilingual_entities(occ, min_editions).select("entity_id")
    return occ.join(keep, "entity_id", "left_semi")


def editions_per_entity(linked: DataFrame, base_stop: DataFrame) -> DataFrame:
    """Per entity: editions and occurrences left after the base stop list, and whether it is multilingual."""
    occ = entity_occurrences(linked, base_stop)
    per_lang = occ.groupBy("entity_id", "lang").agg(F.count(F.lit(1)).alias("n"))
    return per_lang.groupBy("entity_id").agg(
        F.count(F.lit(1)).cast("int").alias("n_editions"),
        F.sum("n").cast("bigint").alias("n_tokens"),
    ).withColumn("multilingual", F.col("n_editions") >= 2)


def build_entity_baskets(linked: DataFrame, base_stop: DataFrame, min_editions: int = 2) -> DataFrame:
    """One token basket per entity with headings in ``min_editions`` or more editions.

    ``items`` are the ``lang:SECTION`` tokens of all the entity's linked
    articles after the base stop list, sorted by code point, repeats kept.
    """
    occ = entity_occurrences(linked, base_stop).withColumn("token", token("lang", "section"))
    baskets = occ.groupBy("entity_id").agg(
        F.array_sort(F.collect_list("token")).alias("items"),
        F.count_distinct("lang").cast("int").alias("n_editions"),
    )
    return baskets.where(F.col("n_editions") >= min_editions).select(
        "entity_id", "items", F.size("items").cast("int").alias("n_items"), "n_editions"
    )


def stop_list_effect(linked: DataFrame, stop: DataFrame) -> DataFrame:
    """What each stop row removes: matching occurrences and distinct entities, zeros included."""
    occ = linked.select("entity_id", F.col("lang").alias("wiki"), F.explode("sections").alias("heading"))
    keys = bounded_broadcast(stop.select("wiki", "heading").distinct())
    hits = occ.join(keys, ["wiki", "heading"], "inner")
    per_entity = hits.groupBy("wiki", "heading", "entity_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_entity.groupBy("wiki", "heading").agg(
        F.sum("n").alias("n_occurrences"), F.count(F.lit(1)).alias("n_entities")
    )
    return stop.select("wiki", "heading", "list").join(counts, ["wiki", "heading"], "left").select(
        "wiki",
        "heading",
        "list",
        F.coalesce(F.col("n_occurrences"), F.lit(0)).cast("bigint").alias("n_occurrences"),
        F.coalesce(F.col("n_entities"), F.lit(0)).cast("bigint").alias("n_entities"),
    )


def basket_size_profile(baskets: DataFrame) -> DataFrame:
    """Histogram of basket sizes (distinct items) with shares and cumulative shares.

    The window runs over the histogram, one row per distinct size, never over baskets.
    """
    hist = baskets.groupBy(F.size(F.array_distinct("items")).cast("int").alias("size")).agg(
        F.count(F.lit(1)).alias("n_baskets")
    )
    total = Window.partitionBy(F.lit(1))
    running = Window.partitionBy(F.lit(1)).orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    return hist.select(
        "size",
        "n_baskets",
        (F.col("n_baskets") / F.sum("n_baskets").over(total)).alias("share"),
        (F.sum("n_baskets").over(running) / F.sum("n_baskets").over(total)).alias("cumulative_share"),
    )


def largest_entity_baskets(baskets: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` largest baskets by item count (ties by entity id), ranked from 1.

    ``orderBy(...).limit(k)`` plans as a per-task top-k followed by a merge of at
    most k rows per task, so only k rows per task ever move.
    """
    top = baskets.select(
        "entity_id",
        F.col("n_items").cast("int").alias("n_items"),
        F.size(F.array_distinct("items")).cast("int").alias("n_distinct_items"),
        F.col("n_editions").cast("int").alias("n_editions"),
    ).orderBy(F.desc("n_items"), F.asc("entity_id")).limit(k)
    w = Window.partitionBy(F.lit(1)).orderBy(F.desc("n_items"), F.asc("entity_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "entity_id", "n_items",
                      "n_distinct_items", "n_editions")


def approx_heading_reach(sections_long: DataFrame) -> DataFrame:
    """Estimate of distinct entities per (lang, section), by sketches that stay small for rare headings."""
    return sections_long.groupBy("lang", "section").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("entity_id", 12)).cast("double").alias("approx_entities")
    )
