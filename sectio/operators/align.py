"""Heading alignment between editions.

For every pair of editions (lang_a ranked before lang_b) the alignment counts,
for each heading pair, the entities whose lang_a article has section_a and
whose lang_b article has section_b, and keeps pairs that reach
``ceil(min_support * n_baskets)``, where ``n_baskets`` is the number of entities
with headings in both editions.  This equals the cross-edition itemsets of
size two that a frequent-itemset miner finds per pair, computed for all pairs
in one plan instead of one mining run per pair:

1. distinct ``(entity, lang, section)`` rows;
2. ``n_baskets`` per pair from one bitmask of editions per entity;
3. Apriori pruning: a heading seen in fewer entities than the smallest
   threshold of any pair of its edition cannot be part of a frequent pair;
4. a salted self-join on the entity for the remaining rows;
5. a grouped count per heading pair and the per-pair threshold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectio.functions.text import edition_rank, token, token_lang, token_section
from sectio.operators.common import bounded_broadcast, broadcast_within, global_rank, salted_self_pairs
from sectio.operators.components import component_labels
from sectio.session import materialise
from sectio.settings import ALIGNMENT_SUPPORT, EDITIONS, edition_pairs

PAIR_COLUMNS = ["lang_a", "lang_b", "section_a", "section_b"]
ALIGN_COLUMNS = [*PAIR_COLUMNS, "freq", "n_baskets"]


def _pairs_literal(editions: Sequence[str]) -> Column:
    return F.array(
        *[
            F.struct(F.lit(la).alias("lang_a"), F.lit(lb).alias("lang_b"), F.lit(ra).alias("rank_a"), F.lit(rb).alias("rank_b"))
            for ra, la, rb, lb in edition_pairs(editions)
        ]
    )


def _bit(rank: Column) -> Column:
    return F.pow(F.lit(2), rank).cast("long")


def _has_rank(mask: Column, rank: Column) -> Column:
    return mask.bitwiseAND(_bit(rank)) != 0


def ranked_rows(rows: DataFrame, key: str = "entity_id", editions: Sequence[str] = EDITIONS) -> DataFrame:
    """Distinct ``key, lang, section`` rows of the listed editions, with the edition rank."""
    return (
        rows.select(key, "lang", "section")
        .distinct()
        .withColumn("rank", edition_rank("lang", editions))
        .where(F.col("rank").isNotNull())
    )


def _key_masks(ranked: DataFrame, key: str) -> DataFrame:
    """Per key: bitmask of its editions and its number of rows (one pre-aggregated shuffle)."""
    return ranked.groupBy(key).agg(F.bit_or(_bit(F.col("rank"))).alias("mask"), F.count(F.lit(1)).alias("_n"))


def _pair_totals_from_ranked(ranked: DataFrame, key: str, editions: Sequence[str],
                             masks: DataFrame | None = None) -> DataFrame:
    masks = masks if masks is not None else _key_masks(ranked, key)
    hits = masks.select(
        F.explode(F.filter(_pairs_literal(editions), lambda p: _has_rank(F.col("mask"), p["rank_a"]) & _has_rank(F.col("mask"), p["rank_b"]))).alias("p")
    )
    return hits.groupBy(
        F.col("p.lang_a").alias("lang_a"), F.col("p.lang_b").alias("lang_b"),
        F.col("p.rank_a").alias("rank_a"), F.col("p.rank_b").alias("rank_b"),
    ).agg(F.count(F.lit(1)).alias("n_baskets"))


def _all_pairs(spark, editions: Sequence[str]) -> DataFrame:
    return spark.range(1).select(F.inline(_pairs_literal(editions)))


def language_pair_totals(rows: DataFrame, editions: Sequence[str] = EDITIONS, key: str = "entity_id") -> DataFrame:
    """``n_baskets`` for every edition pair, zeros included, in ranking order."""
    totals = _pair_totals_from_ranked(ranked_rows(rows, key, editions), key, editions)
    pairs = _all_pairs(rows.sparkSession, editions)
    return (
        pairs.join(F.broadcast(totals), ["lang_a", "lang_b", "rank_a", "rank_b"], "left")
        .orderBy("rank_a", "rank_b")
        .select("lang_a", "lang_b", F.coalesce(F.col("n_baskets"), F.lit(0)).cast("bigint").alias("n_baskets"))
    )


def align(
    rows: DataFrame,
    min_support: float = ALIGNMENT_SUPPORT,
    editions: Sequence[str] = EDITIONS,
    key: str = "entity_id",
    ordered: bool = True,
) -> DataFrame:
    """Aligned heading pairs of all edition pairs from long ``key, lang, section`` rows.

    The distinct ranked rows feed four branches, so they are materialised once.
    """
    ranked = materialise(ranked_rows(rows, key, editions))
    # one row per key, read by the pair totals and by both sides of the self-join
    masks = materialise(_key_masks(ranked, key))
    totals = _pair_totals_from_ranked(ranked, key, editions, masks).withColumn(
        "min_count", F.ceil(F.lit(float(min_support)).cast("double") * F.col("n_baskets"))
    )
    # smallest threshold among the pairs of each edition (at most one row per edition)
    per_lang = (
        totals.select(F.explode(F.array(
            F.struct(F.col("lang_a").alias("lang"), "min_count"), F.struct(F.col("lang_b").alias("lang"), "min_count")
        )).alias("t"))
        .groupBy(F.col("t.lang").alias("lang"))
        .agg(F.min("t.min_count").alias("lang_min"))
    )
    doc_freq = ranked.groupBy("lang", "section").agg(F.count(F.lit(1)).alias("df"))
    frequent = doc_freq.join(F.broadcast(per_lang), "lang").where(F.col("df") >= F.col("lang_min")).select("lang", "section")
    # Pairs are counted by the numbers of their headings, which move far fewer bytes than the headings.
    frequent = materialise(frequent.withColumn("heading", F.monotonically_increasing_id()))
    # Each surviving heading covers at least the smallest threshold of rows, so
    # at most (rows / smallest threshold) survive.  Below the broadcast limit the
    # pruning is a map-side semi-join and the rows are not shuffled for it.
    stats = masks.agg(F.sum("_n").alias("rows")).join(
        per_lang.agg(F.min("lang_min").alias("least")), how="cross"
    ).first()
    bound = (stats["rows"] or 0) / max(1, stats["least"] or 1)
    pruned = ranked.join(broadcast_within(frequent, bound), ["lang", "section"]).select(key, "rank", "heading")
    pairs = salted_self_pairs(pruned, key, ["heading"], "rank", key_sizes=masks.select(key, "_n"))
    counts = pairs.groupBy("rank_a", "rank_b", "heading_a", "heading_b").agg(F.count(F.lit(1)).alias("freq"))
    out = counts.join(F.broadcast(totals), ["rank_a", "rank_b"]).where(F.col("freq") >= F.col("min_count"))
    for side in "ab":
        names = frequent.select(F.col("heading").alias(f"heading_{side}"), F.col("section").alias(f"section_{side}"))
        out = out.join(broadcast_within(names, bound), f"heading_{side}")
    out = out.select(
        *PAIR_COLUMNS, F.col("freq").cast("bigint").alias("freq"), F.col("n_baskets").cast("bigint").alias("n_baskets")
    )
    return in_ranking_order(out, editions) if ordered else out


def in_ranking_order(aligned: DataFrame, editions: Sequence[str] = EDITIONS) -> DataFrame:
    """Aligned pairs by edition pair, then by frequency and headings."""
    return aligned.orderBy(
        edition_rank("lang_a", editions), edition_rank("lang_b", editions), F.desc("freq"), "section_a", "section_b"
    )


def align_sections(entity_sections: DataFrame, min_support: float = ALIGNMENT_SUPPORT,
                   editions: Sequence[str] = EDITIONS, ordered: bool = True) -> DataFrame:
    """Alignment over the entity section table, ranked by pair, frequency and headings.

    ``ordered=False`` skips the final global sort for callers that only join
    or aggregate the rows.
    """
    return align(entity_sections, min_support, editions, key="entity_id", ordered=ordered)


def basket_tokens(baskets: DataFrame, key: str = "line_no") -> DataFrame:
    """Long ``key, lang, section`` rows from token baskets (``lang:SECTION`` items)."""
    tok = baskets.select(key, F.explode("items").alias("tok"))
    return tok.select(key, token_lang("tok").alias("lang"), token_section("tok").alias("section")).where(
        F.col("section").isNotNull()
    )


def align_saved_baskets(baskets: DataFrame, min_support: float = ALIGNMENT_SUPPORT,
                        editions: Sequence[str] = EDITIONS) -> DataFrame:
    """Alignment computed from saved token baskets, one basket per line."""
    return align(basket_tokens(baskets, "line_no"), min_support, editions, key="line_no")


def pair_baskets(entity_sections: DataFrame, lang_a: str = "enwiki", lang_b: str = "dewiki") -> DataFrame:
    """Baskets of one edition pair: entities with headings in both, with their distinct tokens."""
    if lang_a == lang_b:
        raise ValueError("pair_baskets needs two different editions")
    rows = entity_sections.where(F.col("lang").isin(lang_a, lang_b)).select(
        "entity_id", "lang", token("lang", "section").alias("tok")
    ).distinct()
    baskets = rows.groupBy("entity_id").agg(
        F.array_sort(F.collect_list("tok")).alias("items"), F.count_distinct("lang").alias("n_langs")
    )
    return baskets.where(F.col("n_langs") == 2).select(
        "entity_id", "items", F.size("items").cast("int").alias("n_items")
    )


def both_directions(pairs: DataFrame) -> DataFrame:
    """Each aligned pair in both directions, ``source_* / target_*``, from one read of ``pairs``."""
    def side(src: str, tgt: str) -> Column:
        return F.struct(
            F.col(f"lang_{src}").alias("source_lang"), F.col(f"lang_{tgt}").alias("target_lang"),
            F.col(f"section_{src}").alias("source_section"), F.col(f"section_{tgt}").alias("target_section"),
            F.col("freq").alias("freq"),
        )
    return pairs.select(F.explode(F.array(side("a", "b"), side("b", "a"))).alias("d")).select("d.*")


def best_heading_match(aligned: DataFrame) -> DataFrame:
    """For each heading and target edition, the aligned heading with the greatest freq.

    Ties go to the smaller target heading.  The pick is a grouped ``min`` over
    ``(-freq, target_section)``, which Spark pre-aggregates before the shuffle.
    """
    both = both_directions(aligned)
    best = both.groupBy("source_lang", "target_lang", "source_section").agg(
        F.min(F.struct((-F.col("freq")).alias("nf"), F.col("target_section").alias("ts"))).alias("b"),
        F.count(F.lit(1)).alias("n_candidates"),
    )
    return best.select(
        "source_lang", "target_lang", "source_section",
        F.col("b.ts").alias("target_section"), (-F.col("b.nf")).cast("bigint").alias("freq"),
        F.col("n_candidates").cast("bigint").alias("n_candidates"),
    )


def mutual_heading_matches(aligned: DataFrame, best: DataFrame | None = None) -> DataFrame:
    """Aligned pairs that are each other's best match in both directions.

    Every best-match row is read once and emitted as the pair key seen from its
    source (tag ``f``) and from its target (tag ``b``); a pair is mutual when
    its key carries both tags.  One aggregate and one semi-join decide it.
    """
    aligned = materialise(aligned)
    best = best if best is not None else best_heading_match(aligned)

    def key(tag: str, a: str, b: str) -> Column:
        return F.struct(
            F.col(f"{a}_lang").alias("lang_a"), F.col(f"{b}_lang").alias("lang_b"),
            F.col(f"{a}_section").alias("section_a"), F.col(f"{b}_section").alias("section_b"),
            F.lit(tag).alias("tag"),
        )
    keys = ["lang_a", "lang_b", "section_a", "section_b"]
    tagged = best.select(F.explode(F.array(key("f", "source", "target"), key("b", "target", "source"))).alias("k"))
    mutual = tagged.select("k.*").groupBy(*keys).agg(F.count_distinct("tag").alias("n_tags")).where(
        F.col("n_tags") == 2
    ).select(*keys)
    return aligned.join(mutual, keys, "left_semi").select(*ALIGN_COLUMNS)


def heading_concepts(matches: DataFrame) -> DataFrame:
    """Groups of headings that matches connect, directly or through other headings.

    One row per matched heading: ``lang, section``, ``concept`` (the smallest
    ``lang:SECTION`` of its group), ``n_sections`` and ``n_editions`` of the group.
    """
    labels = component_labels(
        matches.select(token("lang_a", "section_a").alias("a"), token("lang_b", "section_b").alias("b"))
    ).select(token_lang("node").alias("lang"), token_section("node").alias("section"), F.col("component").alias("concept"))
    sizes = labels.groupBy("concept").agg(
        F.count(F.lit(1)).alias("n_sections"), F.count_distinct("lang").cast("int").alias("n_editions")
    )
    return labels.join(sizes, "concept").select("lang", "section", "concept", "n_sections", "n_editions")


def pair_frequencies(rows: DataFrame, pairs: DataFrame, key: str = "entity_id",
                     editions: Sequence[str] = EDITIONS) -> DataFrame:
    """How many keys have both headings, for those of the heading ``pairs`` that any key has."""
    side = [F.struct(F.col(f"lang_{s}").alias("lang"), F.col(f"section_{s}").alias("section")) for s in "ab"]
    headings = pairs.select(F.explode(F.array(*side)).alias("h")).select("h.*").distinct()
    listed = materialise(ranked_rows(rows, key, editions).join(headings, ["lang", "section"], "left_semi"))
    found = salted_self_pairs(listed, key, ["lang", "section"], "rank").join(pairs, PAIR_COLUMNS, "left_semi")
    return found.groupBy(*PAIR_COLUMNS).agg(F.count(F.lit(1)).alias("freq"))


def alignment_changes(before: DataFrame, after: DataFrame, min_support: float = ALIGNMENT_SUPPORT,
                      editions: Sequence[str] = EDITIONS) -> DataFrame:
    """Heading pairs aligned in one or both of two entity section tables, with their counts in each.

    ``status`` is 'kept', 'lost' or 'new'.  Below the threshold the pairs are
    counted too, but only those that the other table aligns.
    """
    tables = {"before": before, "after": after}
    aligned = {name: materialise(align(rows, min_support, editions, ordered=False)) for name, rows in tables.items()}
    flags = [rows.select(*PAIR_COLUMNS, F.lit(name).alias("at")) for name, rows in aligned.items()]
    status = F.when(F.count(F.lit(1)) == 2, "kept").when(F.min("at") == "before", "lost").otherwise("new")
    out = flags[0].union(flags[1]).groupBy(*PAIR_COLUMNS).agg(status.alias("status"))
    for name, other in (("before", "after"), ("after", "before")):
        own = aligned[name].select(*PAIR_COLUMNS, "freq")
        below = pair_frequencies(tables[name], aligned[other].join(own, PAIR_COLUMNS, "left_anti"), editions=editions)
        totals = language_pair_totals(tables[name], editions).withColumnRenamed("n_baskets", f"n_baskets_{name}")
        out = out.join(own.union(below).withColumnRenamed("freq", f"freq_{name}"), PAIR_COLUMNS, "left")
        out = out.join(F.broadcast(totals), ["lang_a", "lang_b"])
    return out.select(
        *PAIR_COLUMNS, "status", *[F.coalesce(f"freq_{n}", F.lit(0).cast("bigint")).alias(f"freq_{n}") for n in tables],
        *[f"n_baskets_{n}" for n in tables],
    )


def link_pair_overlap(links: DataFrame, totals: DataFrame, editions: Sequence[str] = EDITIONS) -> DataFrame:
    """Per edition pair: entities linked in both editions and entities with headings in both."""
    mask = sum(
        (F.when(F.col(e).isNotNull(), F.lit(1 << i)).otherwise(F.lit(0)) for i, e in enumerate(editions)),
        F.lit(0),
    ).cast("long")
    hits = links.select("entity_id", mask.alias("mask")).select(
        "entity_id",
        F.explode(F.filter(_pairs_literal(editions), lambda p: _has_rank(F.col("mask"), p["rank_a"]) & _has_rank(F.col("mask"), p["rank_b"]))).alias("p"),
    )
    linked = hits.select("entity_id", F.col("p.lang_a").alias("lang_a"), F.col("p.lang_b").alias("lang_b")).distinct()
    n_linked = linked.groupBy("lang_a", "lang_b").agg(F.count(F.lit(1)).alias("n_linked"))
    pairs = _all_pairs(links.sparkSession, editions)
    return (
        pairs.join(F.broadcast(n_linked), ["lang_a", "lang_b"], "left")
        .join(F.broadcast(totals), ["lang_a", "lang_b"], "left")
        .orderBy("rank_a", "rank_b")
        .select(
            "lang_a", "lang_b",
            F.coalesce(F.col("n_linked"), F.lit(0)).cast("bigint").alias("n_linked"),
            F.coalesce(F.col("n_baskets"), F.lit(0)).cast("bigint").alias("n_baskets"),
        )
    )


def cross_language_section_gaps(entity_sections: DataFrame, matches: DataFrame) -> DataFrame:
    """Headings an entity's article has in one edition whose matched heading its article in another edition lacks.

    ``matches`` is a heading translation table (for example the mutual best
    matches) with ``lang_a, lang_b, section_a, section_b, freq``; both directions
    are used.  One row per (entity, source heading, target edition) gap.
    """
    # Six matches a heading at most, so the table is small unless the vocabulary is huge.
    m = bounded_broadcast(materialise(both_directions(matches)))
    present = materialise(entity_sections.select("entity_id", "lang", "section").distinct())
    src = present.select("entity_id", F.col("lang").alias("source_lang"), F.col("section").alias("source_section"))
    cand = src.join(m, ["source_lang", "source_section"])
    has_target_article = present.select("entity_id", F.col("lang").alias("target_lang")).distinct()
    has_target_heading = present.select(
        "entity_id", F.col("lang").alias("target_lang"), F.col("section").alias("target_section")
    )
    return (
        cand.join(has_target_article, ["entity_id", "target_lang"], "left_semi")
        .join(has_target_heading, ["entity_id", "target_lang", "target_section"], "left_anti")
        .select("entity_id", "source_lang", "source_section", "target_lang",
                F.col("target_section").alias("missing_section"), F.col("freq").cast("bigint").alias("freq"))
    )


def alignment_lines(aligned: DataFrame, editions: Sequence[str] = EDITIONS) -> DataFrame:
    """Render aligned rows as the ranked text files: ``pair, rank, line``.

    ``rank`` is the position within the pair in alignment order; it is derived
    from one global rank minus the first global rank of the pair, so no pair is
    ever gathered into a single task.
    """
    def clean(c: str) -> Column:
        return F.replace(F.col(c), F.lit("\t"), F.lit(" "))

    base = aligned.select(
        F.concat("lang_a", "lang_b").alias("pair"),
        edition_rank("lang_a", editions).alias("rank_a"), edition_rank("lang_b", editions).alias("rank_b"),
        "section_a", "section_b", "freq",
        F.concat_ws("\t", token("lang_a", clean("section_a")), token("lang_b", clean("section_b")),
                    F.col("freq").cast("string")).alias("line"),
    )
    ranked = global_rank(base, [F.col("rank_a"), F.col("rank_b"), F.desc("freq"), F.col("section_a"), F.col("section_b")], "_g")
    first = ranked.groupBy("pair").agg(F.min("_g").alias("_first"))
    return ranked.join(F.broadcast(first), "pair").select(
        "pair", (F.col("_g") - F.col("_first") + 1).cast("int").alias("rank"), "line"
    )
