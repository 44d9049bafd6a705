"""Heading dictionaries between editions, made from aligned heading pairs.

``one_to_one`` gives every heading at most one counterpart in each other edition.
``learned_translations`` estimates how likely a heading stands for another when
all headings of an article compete to explain each one.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from sectio.functions.text import edition_rank
from sectio.operators.align import ALIGN_COLUMNS, PAIR_COLUMNS, ranked_rows
from sectio.operators.common import bounded_broadcast, broadcast_within, salted_self_pairs
from sectio.session import materialise, run_folder
from sectio.settings import EDITIONS
from sectio.sources.writers import store

TRANSLATION_COLUMNS = ["source_lang", "target_lang", "source_section", "target_section"]
SOURCE = ["source_lang", "target_lang", "source_section"]
TARGET = ["source_lang", "target_lang", "target_section"]

# Probabilities that may be broadcast in a round, 8 bytes each.
WEIGHTS_BROADCAST = 10_000_000


def one_to_one(aligned: DataFrame) -> DataFrame:
    """The aligned pairs left when, from the most frequent on, each takes its two headings out of its edition pair.

    Pairs rank by frequency, then by their headings.  In every round the pairs
    that rank first for both of their headings are taken, and all pairs that
    share a heading with them leave.  The result is that of going through the
    whole ranking, in a few rounds instead of row by row.
    """
    left, taken = materialise(aligned.select(*ALIGN_COLUMNS)), []
    sides = [["lang_a", "lang_b", "section_a"], ["lang_a", "lang_b", "section_b"]]
    place = F.struct((-F.col("freq")).alias("f"), "section_a", "section_b")
    while not left.isEmpty():
        first = left
        for i, side in enumerate(sides):
            best = left.groupBy(*side).agg(F.min(place).alias(f"best_{i}"))
            first = first.join(best, side)
        first = materialise(first.where((place == F.col("best_0")) & (place == F.col("best_1"))).select(*ALIGN_COLUMNS))
        taken.append(first)
        for side in sides:
            left = left.join(first.select(*side), side, "left_anti")
        left = materialise(left)
    return reduce(DataFrame.unionByName, taken, left).select(*ALIGN_COLUMNS)


def _candidates(aligned: DataFrame, folder: str) -> DataFrame:
    """The aligned pairs in both directions, with numbers that stand for their headings from here on.

    ``target`` numbers a heading that a source edition may explain, ``place`` is the source heading's
    place among the ones aligned with it, and ``source`` numbers a heading that is translated into an edition.
    """
    pairs = aligned.select(*PAIR_COLUMNS).distinct()
    side = lambda s, t: F.struct(*[F.col(f"{c}_{x}").alias(f"{n}_{c}") for c in ("lang", "section") for n, x in (("source", s), ("target", t))])
    both = materialise(pairs.select(F.explode(F.array(side("a", "b"), side("b", "a"))).alias("d")).select("d.*"))
    number = F.monotonically_increasing_id()
    # The headings of one edition bound the list.
    targets = both.groupBy(*TARGET).agg(F.array_sort(F.collect_list("source_section")).alias("sources"))
    targets = materialise(targets.withColumn("target", number))
    sources = materialise(both.select(*SOURCE).distinct().withColumn("source", number))
    placed = targets.select(*TARGET, "target", F.posexplode("sources").alias("place", "source_section"))
    return store(placed.join(sources, SOURCE).select(*TRANSLATION_COLUMNS, "target", "place", "source"), f"{folder}/candidates")


def _cases(rows: DataFrame, candidates: DataFrame, editions: Sequence[str]) -> DataFrame:
    """For each target heading of an entity the source headings that may explain it, equal cases counted once.

    ``target, sources, n``; the sources are pairs of ``place, source``, see ``_candidates`` for the numbers.
    """
    names = candidates.select(F.col("source_lang").alias("lang"), F.col("source_section").alias("section")).distinct()
    names = materialise(names.withColumn("heading", F.monotonically_increasing_id()))
    ranked = ranked_rows(rows, editions=editions).join(bounded_broadcast(names), ["lang", "section"])
    pairs = salted_self_pairs(materialise(ranked.select("entity_id", "rank", "heading")), "entity_id", ["heading"], "rank")
    ends = candidates
    for end in ("source", "target"):
        named = names.select(F.col("lang").alias(f"{end}_lang"), F.col("section").alias(f"{end}_section"), F.col("heading").alias(f"{end}_heading"))
        ends = ends.join(bounded_broadcast(named), [f"{end}_lang", f"{end}_section"])
    first = edition_rank("source_lang", editions) < edition_rank("target_lang", editions)
    ends = ends.select(
        F.when(first, F.col("source_heading")).otherwise(F.col("target_heading")).alias("heading_a"),
        F.when(first, F.col("target_heading")).otherwise(F.col("source_heading")).alias("heading_b"), "target", "place", "source",
    ).groupBy("heading_a", "heading_b").agg(F.collect_list(F.struct("target", "place", "source")).alias("ends"))
    found = pairs.join(ends, ["heading_a", "heading_b"]).select("entity_id", F.inline("ends"))
    # An article's headings bound the list.
    cases = found.groupBy("entity_id", "target").agg(F.array_sort(F.collect_list(F.struct("place", "source"))).alias("sources"))
    return cases.groupBy("target", "sources").agg(F.count(F.lit(1)).alias("n"))


def learned_translations(rows: DataFrame, aligned: DataFrame, rounds: int = 10,
                         editions: Sequence[str] = EDITIONS) -> tuple[DataFrame, list[float]]:
    """Translation probabilities of the aligned pairs, in both directions, and the log-likelihood after every round.

    Expectation maximisation: each target heading of an entity is shared out
    among the entity's source headings that are aligned with it, in proportion
    to their present probabilities; the shares, summed over all entities and
    divided by the source heading's total, are the next ones.  The sums of a
    round are written before the next one starts.

    The cases are stored once, those of a target heading together.  A round
    brings the probabilities to them, so only sums for each aligned pair are
    shuffled, however many entities there are.
    """
    folder = run_folder(rows.sparkSession, "heading-translations")
    candidates = _candidates(aligned, folder)
    cases = store(_cases(rows, candidates, editions).hint("rebalance", "target"), f"{folder}/cases")
    size = candidates.count()
    # Pairs that no entity has keep their place, without a probability.
    seen = cases.select("target", F.explode("sources.place").alias("place")).distinct()
    unseen = materialise(candidates.join(seen, ["target", "place"], "left_anti").select(
        "target", "place", "source", F.lit(None).cast("double").alias("share")))
    weights, likelihoods = candidates.select("target", "place", F.lit(1.0).alias("probability")), []
    for done in range(rounds + 1):
        known = weights.groupBy("target").agg(F.array_sort(F.collect_list(F.struct("place", "probability"))).alias("known"))
        known = known.select("target", F.col("known.probability").alias("known"))
        found = cases.join(broadcast_within(known, size, WEIGHTS_BROADCAST), "target").select(
            "target", "n", F.transform("sources", lambda s: F.struct(
                s["place"].alias("place"), s["source"].alias("source"), F.get("known", s["place"]).alias("probability"))).alias("found"))
        found = found.withColumn("all", F.aggregate("found.probability", F.lit(0.0), lambda total, p: total + p))
        fit = F.sum(F.col("n") * F.log("all")).alias("fit")
        if done == rounds:
            likelihoods.append(found.agg(fit).first()["fit"] or 0.0)
            break
        before = Observation()
        shares = found.observe(before, F.sum(F.lit(0.0)).alias("none"), fit).select("target", "n", "all", F.inline("found"))
        shares = shares.groupBy("target", "place", "source").agg(F.sum(F.col("n") * F.col("probability") / F.col("all")).alias("share"))
        shares = store(shares.union(unseen), f"{folder}/round={done}")
        if done:
            likelihoods.append(before.get["fit"] or 0.0)
        total = shares.groupBy("source").agg(F.sum("share").alias("total"))
        weights = shares.join(total, "source").select("target", "place", (F.col("share") / F.col("total")).alias("probability"))
    learned = candidates.join(weights.where("probability IS NOT NULL"), ["target", "place"])
    return learned.select(*TRANSLATION_COLUMNS, "probability"), likelihoods
