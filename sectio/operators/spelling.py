"""Headings that are probably misspellings of a commoner heading of their edition.

Two headings within a few edits share a key.  A short heading's keys are all
strings left after deleting so many of its characters.  A longer one would have
too many of those.  It is cut into one part more than the edits allowed, so one
part stays whole in the other heading, near its old place; the keys are the
parts that a heading of similar length could have there.  Headings that share a
key are compared by their edit distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectio.operators.common import salted_self_pairs
from sectio.session import materialise

MOST_EDITS = 2
# Up to this length, a heading's keys come from deletions: 301 of them at most for two edits.
SHORT_CHARACTERS = 24


def _deletions(text: Column, edits: int) -> Column:
    """Every string left when up to ``edits`` characters are taken out."""
    found = level = F.array(text)
    for _ in range(edits):
        places = lambda s: F.filter(F.sequence(F.lit(1), F.greatest(F.length(s), F.lit(1))), lambda _: F.length(s) > 0)
        without = lambda s: F.transform(places(s), lambda i: F.concat(F.substring(s, F.lit(1), i - 1), F.substring(s, i + 1, F.length(s))))
        level = F.array_distinct(F.flatten(F.transform(level, without)))
        found = F.concat(found, level)
    return F.array_distinct(found)


def _parts(text: Column, edits: int) -> Column:
    """Parts of ``text`` that a heading with up to ``edits`` edits could have kept whole."""
    steps = range(-edits, edits + 1)
    keys = []
    for longer in steps:
        length = F.length(text) + longer
        for part in range(edits + 1):
            start, end = (F.floor(length * p / (edits + 1)).cast("int") for p in (part, part + 1))
            for shift in steps:
                inside = (start + shift >= 0) & (end + shift <= F.length(text))
                keys.append(F.when(inside, F.concat_ws(":", length, F.lit(part), F.substring(text, start + shift + 1, end - start))))
    return F.array_distinct(F.array_compact(F.array(*keys)))


def similarity_keys(text: Column, edits: int = MOST_EDITS) -> Column:
    """Keys of which two texts within ``edits`` edits share at least one."""
    short = F.when(F.length(text) <= SHORT_CHARACTERS + edits, _deletions(text, edits)).otherwise(F.array())
    long = F.when(F.length(text) > SHORT_CHARACTERS, _parts(text, edits)).otherwise(F.array())
    return F.concat(F.transform(short, lambda k: F.concat(F.lit("-"), k)), long)


def misspelled_headings(sections: DataFrame, max_distance: int = MOST_EDITS) -> DataFrame:
    """Headings with a commoner one of the same edition within ``max_distance`` edits, and the likeliest correction.

    ``sections`` holds ``lang`` and the array ``sections`` of each article.  The
    closest candidate counts, then the one in more articles, then the smaller.
    """
    used = sections.select("lang", F.explode(F.array_distinct("sections")).alias("section"))
    used = materialise(used.groupBy("lang", "section").agg(F.count(F.lit(1)).alias("n_articles")))
    keyed = used.select("section", "n_articles", "lang", F.explode(similarity_keys(F.col("section"), max_distance)).alias("k"))
    keyed = keyed.select(F.struct("lang", "k").alias("key"), "section", "n_articles")
    pairs = salted_self_pairs(keyed, "key", ["n_articles"], "section").where("n_articles_a <> n_articles_b")
    distance = F.levenshtein("section_a", "section_b", max_distance)
    near = pairs.select("key.lang", "section_a", "section_b", "n_articles_a", "n_articles_b").distinct()
    near = near.withColumn("distance", distance).where("distance >= 0")
    rare = F.col("n_articles_a") < F.col("n_articles_b")
    side = lambda c, first: F.when(first, F.col(f"{c}_a")).otherwise(F.col(f"{c}_b"))
    candidate = F.struct("distance", (-side("n_articles", ~rare)).alias("less"), side("section", ~rare).alias("correction"))
    found = near.select("lang", side("section", rare).alias("section"), side("n_articles", rare).alias("n_articles"), candidate.alias("c"))
    best = found.groupBy("lang", "section", "n_articles").agg(F.min("c").alias("c"), F.count(F.lit(1)).alias("n_candidates"))
    return best.select(
        "lang", "section", "n_articles", "c.correction", "c.distance", (-F.col("c.less")).alias("correction_articles"), "n_candidates"
    )
