"""Orders in which headings follow each other in an edition's articles."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectio.session import materialise
from sectio.settings import SINGLE_LANGUAGE_PRESET


def heading_order_patterns(sections: DataFrame, min_support: float = SINGLE_LANGUAGE_PRESET[0]) -> DataFrame:
    """Lists of headings that enough articles of an edition have in that order, others between them or not.

    Each edition is mined by itself, by PrefixSpan, with its own number of
    articles.  A support that asks for one article makes every order of every
    article frequent, so small corpora need a larger one.
    """
    lists = F.transform("sections", lambda s: F.array(s))
    rows = materialise(sections.select("lang", lists.alias("sequence")))
    sizes = rows.groupBy("lang").agg(F.max(F.size("sequence")).alias("longest")).collect()
    found = []
    for lang, longest in sorted(map(tuple, sizes)):
        miner = PrefixSpan(minSupport=float(min_support), maxPatternLength=longest)
        patterns = miner.findFrequentSequentialPatterns(rows.where(F.col("lang") == lang).select("sequence"))
        found.append(patterns.select(F.lit(lang).alias("lang"), F.flatten("sequence").alias("sections"), "freq"))
    none = rows.limit(0).select("lang", F.flatten("sequence").alias("sections"), F.lit(0).cast("long").alias("freq"))
    return reduce(DataFrame.unionByName, found, none).select("lang", "sections", F.size("sections").alias("size"), "freq")
