"""Frequent itemsets, association rules and derived reports.

Itemsets of every size come from Spark MLlib's parallel FP-growth.  With ``N``
baskets (empty ones included), an itemset is frequent when it is contained in
at least ``ceil(min_support * N)`` baskets.  Rules are derived from the itemset
table with a join, so they can also be computed from itemsets saved earlier.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectio.functions.text import edition_rank, token_lang, token_section
from sectio.operators.common import broadcast_within, salted_self_pairs
from sectio.session import materialise
from sectio.settings import EDITIONS

ITEMSET_COLUMNS = ["items", "size", "freq"]
RULE_COLUMNS = ["antecedent", "consequent", "confidence"]

# Rules that are broadcast to the baskets; with more, both sides are shuffled by item.
RULE_BROADCAST_LIMIT = 100_000


def frequent_itemsets(
    baskets: DataFrame, min_support: float, num_partitions: int | None = None, items: str = "items"
) -> DataFrame:
    """Every frequent itemset of ``baskets`` (each taken as a set): ``items`` (sorted), ``size``, ``freq``.

    Null baskets are not counted; empty baskets count in ``N``.  The miner reads
    the baskets several times, so they are stored first.  A support that asks for
    a count of 1 makes every subset of every basket frequent: a basket of k items
    alone gives 2**k - 1 rows, so such a run is only feasible over small baskets.
    """
    data = materialise(baskets.where(F.col(items).isNotNull()).select(F.array_distinct(F.col(items)).alias("items")))
    fp = FPGrowth(itemsCol="items", minSupport=float(min_support), minConfidence=1.0)
    if num_partitions:
        fp = fp.setNumPartitions(int(num_partitions))
    model = fp.fit(data)
    return model.freqItemsets.select(
        F.array_sort("items").alias("items"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("bigint").alias("freq"),
    )


def association_rules(itemsets: DataFrame, min_confidence: float) -> DataFrame:
    """Rules ``X -> [y]`` for each frequent itemset Z of two or more items and each y in Z.

    ``confidence = freq(Z) / freq(X)``, kept when ``>= min_confidence``.  The
    antecedents are looked up in the itemset table with an equi-join on the
    sorted item array.
    """
    z = itemsets.where(F.col("size") >= 2).select(
        F.col("items").alias("z"), F.col("freq").alias("freq_z"), F.explode("items").alias("y")
    )
    z = z.withColumn("antecedent", F.array_except("z", F.array("y")))
    x = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_x"))
    rules = z.join(x, "antecedent").select(
        "antecedent",
        F.array("y").alias("consequent"),
        (F.col("freq_z").cast("double") / F.col("freq_x").cast("double")).alias("confidence"),
        "freq_z",
        "y",
    )
    return rules.where(F.col("confidence") >= F.lit(float(min_confidence)))


def rules_with_lift(rules: DataFrame, itemsets: DataFrame, n_baskets) -> DataFrame:
    """Rules with ``support = freq(Z) / N`` and ``lift = confidence / (freq({y}) / N)``.

    ``rules`` must come from ``association_rules`` (it keeps ``freq_z`` and ``y``);
    ``n_baskets`` is a column or number holding N.
    """
    n = n_baskets if isinstance(n_baskets, F.Column) else F.lit(n_baskets)
    singles = itemsets.where(F.col("size") == 1).select(F.col("items")[0].alias("y"), F.col("freq").alias("freq_y"))
    return rules.join(singles, "y").select(
        "antecedent",
        "consequent",
        "confidence",
        (F.col("freq_z").cast("double") / n.cast("double")).alias("support"),
        (F.col("confidence") / (F.col("freq_y").cast("double") / n.cast("double"))).alias("lift"),
    )


def cross_language_rules(rules: DataFrame) -> DataFrame:
    """Rules whose consequent's edition differs from the edition of every antecedent token."""
    lang = token_lang(F.col("consequent")[0])
    keep = F.forall("antecedent", lambda t: token_lang(t) != lang)
    return rules.where(keep).select("antecedent", "consequent", "confidence", lang.alias("consequent_lang"))


def frequent_token_pairs(baskets: DataFrame, min_support: float, key: str = "line_no") -> DataFrame:
    """Frequent two-token sets only, counted without mining larger itemsets.

    Tokens below the support threshold on their own are dropped first (they can
    be in no frequent pair), then a salted self-join on the basket emits each
    pair of the remaining distinct tokens once.
    """
    totals = baskets.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.size(F.array_distinct("items"))).alias("occ")
    ).first()
    n, n_occ = int(totals["n"]), int(totals["occ"] or 0)
    min_count_value = math.ceil(float(min_support) * n)
    min_count = F.lit(min_count_value)
    occ = baskets.select(key, F.explode(F.array_distinct("items")).alias("item"))
    counts = occ.groupBy("item").agg(F.count(F.lit(1)).alias("c"))
    frequent = counts.where(F.col("c") >= min_count).select("item")
    # At most (occurrences / min_count) tokens can be frequent. The rows are stored, as the pairs read them three times.
    pruned = materialise(occ.join(broadcast_within(frequent, n_occ / max(1, min_count_value)), "item", "left_semi"))
    pairs = salted_self_pairs(pruned, key, ["item"], "item")
    out = pairs.groupBy("item_a", "item_b").agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= min_count)
    return out.select(
        "item_a", "item_b", F.col("freq").cast("bigint").alias("freq"),
        (token_lang("item_a") == token_lang("item_b")).alias("same_lang"),
    )


def _orientation_key(tok: F.Column, editions: Sequence[str]) -> F.Column:
    rank = F.coalesce(edition_rank(token_lang(tok), editions), F.lit(len(editions)))
    return F.struct(rank.alias("r"), token_lang(tok).alias("l"))


def cross_language_pairs(itemsets: DataFrame, editions: Sequence[str] = EDITIONS) -> DataFrame:
    """Two-item sets whose tokens come from different editions, oriented by edition rank.

    One row per distinct oriented pair with its greatest saved ``freq``, ranked
    by ``freq`` descending then by the pair.
    """
    two = itemsets.where(F.col("size") == 2).select(
        F.col("items")[0].alias("t0"), F.col("items")[1].alias("t1"), "freq"
    ).where(token_lang("t0") != token_lang("t1"))
    first_is_a = _orientation_key(F.col("t0"), editions) < _orientation_key(F.col("t1"), editions)
    a = F.when(first_is_a, F.col("t0")).otherwise(F.col("t1"))
    b = F.when(first_is_a, F.col("t1")).otherwise(F.col("t0"))
    oriented = two.select(
        token_lang(a).alias("lang_a"), token_section(a).alias("section_a"),
        token_lang(b).alias("lang_b"), token_section(b).alias("section_b"), "freq",
    )
    return (
        oriented.groupBy("lang_a", "section_a", "lang_b", "section_b")
        .agg(F.max("freq").cast("bigint").alias("freq"))
        .orderBy(F.desc("freq"), "lang_a", "section_a", "lang_b", "section_b")
    )


def applicable_rules(baskets: DataFrame, rules: DataFrame, key: str = "page_id") -> DataFrame:
    """``key``, the basket's distinct items ``own``, and every one of ``rules`` whose antecedent they contain.

    The rules of an antecedent are looked up together, under the one of its
    items that the fewest baskets have, and then compared with the whole basket.
    The baskets stay where they are while the rules are few, and are never
    broadcast: their size on disk says little about their size in memory.
    """
    have = baskets.select(key, F.array_distinct("items").alias("own"))
    counts = have.select(F.explode("own").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    rules = rules.groupBy("antecedent").agg(F.collect_list(F.struct(*[c for c in rules.columns if c != "antecedent"])).alias("rules"))
    rarest = rules.withColumn("item", F.explode("antecedent")).join(counts.hint("merge"), "item").groupBy("antecedent").agg(
        F.min_by("item", F.struct("n", "item")).alias("_item"), F.first("rules").alias("rules")
    )
    rarest = materialise(rarest)
    few = rarest.select(F.coalesce(F.sum(F.size("rules")), F.lit(0))).first()[0] <= RULE_BROADCAST_LIMIT
    looked_up = have.withColumn("_item", F.explode("own")).join(F.broadcast(rarest) if few else rarest.hint("merge"), "_item")
    applied = looked_up.where(F.size(F.array_except("antecedent", "own")) == 0)
    return applied.select(key, "own", "antecedent", F.inline("rules"))


def recommend_sections(baskets: DataFrame, rules: DataFrame, key: str = "page_id") -> DataFrame:
    """Suggested headings per basket: consequents of rules whose antecedent the basket contains,
    minus what the basket already has.
    """
    rules = rules.select("antecedent", F.col("consequent")[0].alias("item"))
    fired = applicable_rules(baskets, rules, key).where(~F.array_contains("own", F.col("item"))).select(key, "item").distinct()
    # Baskets that share a key also share what they have.
    have = baskets.select(key, F.explode(F.array_distinct("items")).alias("item"))
    new = fired.join(have.hint("merge"), [key, "item"], "left_anti")
    per_basket = new.groupBy(key).agg(F.array_sort(F.collect_list("item")).alias("suggestions"))
    return baskets.select(key).join(per_basket.hint("merge"), key, "left").select(
        key,
        F.coalesce(F.col("suggestions"), F.array().cast("array<string>")).alias("suggestions"),
    ).withColumn("n_suggestions", F.size("suggestions").cast("int"))


def evaluate_recommendations(baskets: DataFrame, min_support: float, min_confidence: float, key: str = "page_id",
                             folds: int = 5, ks: Sequence[int] = (1, 3, 5, 10)) -> DataFrame:
    """How often rules bring back a heading hidden from its basket among the first k suggestions.

    Baskets form folds by the remainder of their key; each fold is tested with
    rules mined from the others.  Suggestions are ranked by their best rule's
    confidence, then by heading.  Returns ``k, n_cases, n_hits, hit_rate``.
    """
    fold = F.pmod(F.col(key), F.lit(folds))
    baskets = materialise(baskets.select(key, F.array_distinct("items").alias("items"), fold.alias("fold")))
    rules = None
    for tested in range(folds):
        itemsets = materialise(frequent_itemsets(baskets.where(F.col("fold") != tested), min_support))
        mined = association_rules(itemsets, min_confidence).select(
            F.lit(tested).alias("fold"), "antecedent", F.col("y").alias("item"), "confidence"
        )
        rules = mined if rules is None else rules.union(mined)
    rules = materialise(rules)
    fired = materialise(applicable_rules(baskets, rules, key).where(F.col("fold") == fold).select(
        key, "antecedent", "item", "confidence", F.array_contains("own", F.col("item")).alias("present")
    ))
    # A heading can be found again by the rules that the rest of its basket triggers ...
    hidden = fired.where("present").groupBy(key, F.col("item").alias("hidden")).agg(F.max("confidence").alias("reached"))
    # ... and stands behind the absent headings that rules without it suggest more strongly.
    ahead = (F.col("confidence") > F.col("reached")) | (
        (F.col("confidence") == F.col("reached")) & (F.col("item") < F.col("hidden"))
    )
    rivals = hidden.join(fired.where("not present"), key).where(ahead & ~F.array_contains("antecedent", F.col("hidden")))
    rivals = rivals.groupBy(key, "hidden").agg(F.count_distinct("item").alias("n_ahead"))
    places = hidden.join(rivals, [key, "hidden"], "left").select(F.coalesce("n_ahead", F.lit(0)).alias("n_ahead"))
    hits = F.array(*[F.struct(F.lit(k).alias("k"), F.count_if(F.col("n_ahead") < k).alias("n_hits")) for k in ks])
    n_cases = baskets.select(F.coalesce(F.sum(F.size("items")), F.lit(0)).cast("bigint")).scalar()
    return places.agg(hits.alias("hits")).select(F.inline("hits")).select(
        "k", n_cases.alias("n_cases"), "n_hits"
    ).withColumn("hit_rate", F.try_divide(F.col("n_hits").cast("double"), F.col("n_cases").cast("double")))


def recommend_entity_sections(baskets: DataFrame, rules: DataFrame, key: str = "entity_id") -> DataFrame:
    """Suggested headings per entity and edition from multilingual rules.

    ``baskets`` hold ``lang:SECTION`` tokens per entity.  A rule applies when
    the entity's basket contains its antecedent (in any editions); its
    consequent is suggested for the consequent's edition when the entity
    already has headings there, so there is an article to add it to, and
    lacks that heading.  One row per entity and edition with at least one
    suggestion: ``key, lang, suggestions`` (headings sorted), ``n_suggestions``.
    """
    per_entity = recommend_sections(baskets, rules, key)
    suggested = per_entity.select(key, F.explode("suggestions").alias("tok")).select(
        key, token_lang("tok").alias("lang"), token_section("tok").alias("section")
    )
    editions = baskets.select(key, F.explode("items").alias("tok")).select(key, token_lang("tok").alias("lang")).distinct()
    kept = suggested.join(editions, [key, "lang"], "left_semi")
    return kept.groupBy(key, "lang").agg(F.array_sort(F.collect_list("section")).alias("suggestions")).withColumn(
        "n_suggestions", F.size("suggestions").cast("int")
    )
