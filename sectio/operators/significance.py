"""Heading pairs that occur together more often than chance explains.

Each pair of headings of two editions is tested by itself: the chance that as
many of the entities with one heading would have the other if these were dealt
out at random.  Over all tests the share of false finds is controlled as by
Benjamini and Hochberg.  All chances are kept as logarithms.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectio.operators.align import PAIR_COLUMNS, ranked_rows
from sectio.operators.common import salted_self_pairs
from sectio.session import materialise
from sectio.settings import EDITIONS, edition_pairs

_CASE = ["n_baskets", "n_a", "n_b", "freq"]


def log10_tail(n_baskets: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, freq: np.ndarray) -> np.ndarray:
    """log10 of the chance that ``n_b`` draws from ``n_baskets`` include at least ``freq`` of the ``n_a``.

    The shorter side of the distribution is summed, each term from the one
    before it, until the terms no longer count.
    """
    lgamma = np.vectorize(math.lgamma, otypes=[float])
    choose = lambda n, k: lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)
    least = np.maximum(0, n_a + n_b - n_baskets)
    upper = freq * n_baskets >= n_a * n_b
    # The upper side starts at freq, the lower one just below it.
    k = np.where(upper, freq, np.maximum(freq - 1, least)).astype(float)
    first = choose(n_a, k) + choose(n_baskets - n_a, n_b - k) - choose(n_baskets, n_b)
    term, total, going = np.ones(len(k)), np.ones(len(k)), np.ones(len(k), bool)
    while going.any():
        up = (n_a - k) * (n_b - k) / np.maximum((k + 1) * (n_baskets - n_a - n_b + k + 1), 1)
        down = k * (n_baskets - n_a - n_b + k) / np.maximum((n_a - k + 1) * (n_b - k + 1), 1)
        term = np.where(going, term * np.where(upper, up, down), 0.0)
        total += term
        k += np.where(upper, 1, -1) * going
        going &= term > total * 1e-17
    side = first + np.log(total)
    lower = np.log1p(-np.exp(np.minimum(side, -1e-300)))
    return np.minimum(np.where(upper, side, np.where(freq <= least, 0.0, lower)) / math.log(10), 0.0)


def _with_log10_p(cases: DataFrame) -> DataFrame:
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                tail = log10_tail(*(batch[c].to_numpy() for c in _CASE))
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in _CASE), pa.array(tail)], [*_CASE, "log10_p"])

    return cases.mapInArrow(add, "n_baskets long, n_a long, n_b long, freq long, log10_p double")


def log10_false_discovery(values: DataFrame, n_tests: int) -> DataFrame:
    """``log10_q`` for each ``log10_p`` (one row each, with its number of tests ``n``), ``n_tests`` in all.

    Running sums and minima go over ranges of values, and what other ranges
    contribute comes from one row for each of them.
    """
    ranged = values.repartitionByRange("log10_p").withColumn("part", F.spark_partition_id())
    ranged = materialise(ranged)
    parts = ranged.groupBy("part").agg(F.sum("n").alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    up = Window.partitionBy("part").orderBy("log10_p")
    rank = F.col("earlier") + F.sum("n").over(up)
    # Tests without a common entity all have a chance of 1, where every test counts.
    raw = F.when(F.col("log10_p") < 0, F.lit(math.log10(max(n_tests, 1))) + F.col("log10_p") - F.log10(rank)).otherwise(0.0)
    ranked = materialise(ranged.join(F.broadcast(parts), "part").select("part", "log10_p", raw.alias("raw")))
    after = Window.orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, -1)
    least = ranked.groupBy("part").agg(F.min("raw").alias("raw")).select("part", F.coalesce(F.min("raw").over(after), F.lit(0.0)).alias("later"))
    down = Window.partitionBy("part").orderBy(F.desc("log10_p"))
    return ranked.join(F.broadcast(least), "part").select(
        "log10_p", F.least(F.min("raw").over(down), F.col("later"), F.lit(0.0)).alias("log10_q")
    )


def significant_pairs(rows: DataFrame, false_discovery_rate: float = 0.05, editions: Sequence[str] = EDITIONS) -> DataFrame:
    """Heading pairs of ``rows`` (``entity_id, lang, section``) whose q-value is within the rate, which is below 1."""
    if not 0 < false_discovery_rate < 1:
        raise ValueError("the false discovery rate must lie between 0 and 1")
    ranked = materialise(ranked_rows(rows, editions=editions))
    langs = ranked.groupBy("entity_id").agg(F.collect_set("lang").alias("langs"))
    pairs = F.array(*[F.struct(F.lit(a).alias("lang_a"), F.lit(b).alias("lang_b")) for _, a, _, b in edition_pairs(editions)])
    both = lambda p: F.array_contains("langs", p["lang_a"]) & F.array_contains("langs", p["lang_b"])
    paired = materialise(langs.select("entity_id", F.explode(F.filter(pairs, both)).alias("p")).select("entity_id", "p.*"))
    totals = paired.groupBy("lang_a", "lang_b").agg(F.count(F.lit(1)).alias("n_baskets"))
    sizes, tests = [], totals.select("lang_a", "lang_b", "n_baskets")
    for s in "ab":
        own = paired.join(ranked.select("entity_id", F.col("lang").alias(f"lang_{s}"), F.col("section").alias(f"section_{s}")), ["entity_id", f"lang_{s}"])
        sizes.append(materialise(own.groupBy("lang_a", "lang_b", f"section_{s}").agg(F.count(F.lit(1)).alias(f"n_{s}"))))
        tests = tests.join(sizes[-1].groupBy("lang_a", "lang_b").agg(F.count(F.lit(1)).alias(f"headings_{s}")), ["lang_a", "lang_b"])
    n_tests = tests.agg(F.sum(F.col("headings_a") * F.col("headings_b"))).first()[0] or 0
    counts = salted_self_pairs(ranked, "entity_id", ["lang", "section"], "rank").groupBy(*PAIR_COLUMNS).agg(F.count(F.lit(1)).alias("freq"))
    for s, size in zip("ab", sizes):
        counts = counts.join(size, ["lang_a", "lang_b", f"section_{s}"])
    counts = materialise(counts.join(F.broadcast(totals), ["lang_a", "lang_b"]))
    # Many pairs share their four numbers; each case is worked out once.
    cases = materialise(_with_log10_p(counts.groupBy(*_CASE).agg(F.count(F.lit(1)).alias("n")).select(*_CASE)))
    tested = materialise(counts.join(cases, _CASE))
    values = log10_false_discovery(tested.groupBy("log10_p").agg(F.count(F.lit(1)).alias("n")), n_tests)
    found = values.where(F.col("log10_q") <= math.log10(false_discovery_rate))
    return tested.join(found, "log10_p").select(*PAIR_COLUMNS, "freq", "n_a", "n_b", "n_baskets", "log10_p", "log10_q")
