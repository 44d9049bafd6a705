"""How often each way of translating headings is right, measured on entities that it hasn't seen."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectio.operators import align as al
from sectio.operators import dictionary as dc
from sectio.operators.common import bounded_broadcast
from sectio.session import materialise
from sectio.settings import ALIGNMENT_SUPPORT, EDITIONS

FOLDS = 5
METHODS = ["frequency", "one_to_one", "learned"]


def _translations(training: DataFrame, min_support: float, rounds: int, editions: Sequence[str]) -> DataFrame:
    """``method`` and the one translation that it has for a heading in another edition."""
    aligned = materialise(al.align(training, min_support, editions, ordered=False))
    learned, _ = dc.learned_translations(training, aligned, rounds, editions)
    likeliest = F.min(F.struct((-F.round("probability", 6)).alias("less"), "target_section"))
    source = ["source_lang", "target_lang", "source_section"]
    found = {
        "frequency": al.best_heading_match(aligned),
        "one_to_one": al.both_directions(dc.one_to_one(aligned)),
        "learned": learned.groupBy(*source).agg(likeliest.alias("best")).select(*source, "best.target_section"),
    }
    first, *others = [found[m].select(F.lit(m).alias("method"), *source, "target_section") for m in METHODS]
    return first.union(others[0]).union(others[1])


def evaluate_translations(entity_sections: DataFrame, min_support: float = ALIGNMENT_SUPPORT, rounds: int = 10,
                          editions: Sequence[str] = EDITIONS) -> DataFrame:
    """Cases, translations and right translations of each method and ordered pair of editions.

    A case is a heading of an entity and another edition in which the entity has
    headings; its translation is right if the entity has it there.  Entities
    form five folds by a checksum of their id, and each is tested with what the
    other four teach.  All folds are learned at once: the rows that teach a fold
    are copied under entities and editions of its own, which never meet others.
    """
    rows = entity_sections.select("entity_id", "lang", "section").where(F.col("lang").isin(*editions)).distinct()
    rows = materialise(rows.withColumn("fold", F.pmod(F.crc32(F.col("entity_id").cast("binary")), F.lit(FOLDS)).cast("int")))
    own = lambda fold, column: F.concat_ws("/", fold, column)
    teaches = F.explode(F.array_except(F.array(*map(F.lit, range(FOLDS))), F.array("fold")))
    training = rows.select("entity_id", "lang", "section", teaches.alias("taught"))
    training = training.select(own("taught", "entity_id").alias("entity_id"), own("taught", "lang").alias("lang"), "section")
    copies = [f"{fold}/{edition}" for fold in range(FOLDS) for edition in editions]
    known = bounded_broadcast(materialise(_translations(training, min_support, rounds, copies)))

    present = rows.select("entity_id", F.col("lang").alias("target_lang")).distinct()
    # There are several cases for each heading, so they are counted and tested without being stored.
    cases = rows.withColumnRenamed("lang", "source_lang").join(present, "entity_id").where("source_lang <> target_lang")
    pair = ["source_lang", "target_lang"]
    sizes = rows.groupBy("entity_id", F.col("lang").alias("source_lang")).agg(F.count(F.lit(1)).alias("n"))
    n_cases = sizes.join(present, "entity_id").where("source_lang <> target_lang").groupBy(*pair).agg(F.sum("n").alias("n_cases"))
    tested = cases.select("entity_id", *pair, own("fold", "source_lang").alias("source"), own("fold", "target_lang").alias("target"), "section")
    known = known.select("method", F.col("source_lang").alias("source"), F.col("target_lang").alias("target"),
                         F.col("source_section").alias("section"), "target_section")
    has = rows.select("entity_id", F.col("lang").alias("target_lang"), F.col("section").alias("target_section"), F.lit(1).alias("right"))
    results = tested.join(known, ["source", "target", "section"]).join(has, ["entity_id", "target_lang", "target_section"], "left")
    results = results.groupBy("method", *pair).agg(F.count(F.lit(1)).alias("n_translated"), F.count("right").alias("n_correct"))
    every = F.array(*[F.struct(F.lit(m).alias("method"), F.lit(a).alias(pair[0]), F.lit(b).alias(pair[1]))
                      for m in METHODS for a in editions for b in editions if a != b])
    out = rows.sparkSession.range(1).select(F.inline(every))
    # Both tables have a row for each pair of editions at most.
    out = out.join(F.broadcast(n_cases), pair, "left").join(F.broadcast(results), ["method", *pair], "left")
    return out.select("method", *pair, *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("n_cases", "n_translated", "n_correct")])
