"""Mix overlapping sources to target weights.

Documents are summed by the set of sources they belong to.  A min-cost flow
routes the words of each set to the quotas of its sources, where every further
repetition of a document costs more than the one before.  Inside a set, whole
repetitions go to all documents and the rest to the first ones in a seeded order.

Only one row per set of sources reaches the driver.  The choice is kept as one
threshold per set on the seeded order, so applying it to documents is a scan
without a shuffle.

Defined cases: a null text has no words; a null source is a source of its own,
ordered last; repeated rows are taken or left together; an empty table stays
empty; other columns are kept.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectio.llm.text import WORD_PATTERN
from sectio.session import materialise

WEIGHTS = (5, 2, 1)
SHARE = 1.5
MOST_REPEATS = 2
SEED = 17
# The seeded order is a 62-bit number; its first 12 bits make the groups whose sums are compared first.
_GROUP_BITS = 50


def word_count(text: str) -> Column:
    return F.expr(f"cast(regexp_count(coalesce({text}, ''), '{WORD_PATTERN}') as bigint)")


def capped_targets(sizes: Mapping, weights: Mapping, total: float, most: float) -> dict:
    """Split ``total`` by weight; no target exceeds ``most`` times its size, and what is cut off is split anew."""
    targets, open_, rest = {}, set(sizes), total
    while open_:
        unit = rest / sum(weights[s] for s in open_)
        full = {s for s in open_ if unit * weights[s] > most * sizes[s]}
        if not full:
            return targets | {s: unit * weights[s] for s in open_}
        targets |= {s: float(most * sizes[s]) for s in full}
        rest -= sum(most * sizes[s] for s in full)
        open_ -= full
    return targets


def route(supply: Mapping[tuple, int], quotas: Mapping, repeats: int) -> dict[tuple, int]:
    """Words each set of sources gives in the cheapest flow that fills as much of the quotas as can be.

    Costs lie only on the repetitions of a set, and rise with each.  Opening one
    repetition after the other and filling it by augmenting paths is then a
    cheapest flow: a path never takes back what a cheaper repetition gave.
    """
    given, need = dict.fromkeys(supply, 0), {s: round(q) for s, q in quotas.items()}
    flow: dict[tuple, int] = defaultdict(int)
    holders = defaultdict(list)
    for sources in supply:
        for s in sources:
            holders[s].append(sources)
    for repeat in range(1, repeats + 1):
        for start in supply:
            while room := repeat * supply[start] - given[start]:
                came, queue, end = {start: None}, deque([start]), None
                while queue and end is None:
                    here = queue.popleft()
                    for s in here:
                        if ("source", s) in came:
                            continue
                        came["source", s] = here
                        if need[s] > 0:
                            end = s
                            break
                        for other in holders[s]:
                            if other not in came and flow[other, s] > 0:
                                came[other] = s
                                queue.append(other)
                if end is None:
                    break
                steps, s = [], end
                while True:
                    sources = came["source", s]
                    steps.append((sources, s, came[sources]))
                    if sources == start:
                        break
                    s = came[sources]
                amount = min([room, need[end], *(flow[p, back] for p, _, back in steps[:-1])])
                for p, s, back in steps:
                    flow[p, s] += amount
                    if p != start:
                        flow[p, back] -= amount
                given[start] += amount
                need[end] -= amount
    return given


def seeded_order(key: str, seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 2)


def source_key(sources: Column) -> Column:
    """Text that names a set of sources, nulls included."""
    return F.to_json(F.array_sort(F.array_distinct(sources)), {"ignoreNullFields": "false"})


def plan_mix(
    sized: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = SHARE,
    repeats: int = MOST_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Rules of the mix, one row per set of sources, from ``doc_id``, ``size`` and ``sources`` (an array).

    ``key`` names the set, ``source_size`` and ``target`` are the sums over its
    sources, ``copies`` is how often each document is taken, and documents whose
    seeded order is at most ``threshold`` are taken once more.
    """
    rows = materialise(
        sized.select("sources", "size", seeded_order("doc_id", seed).alias("order"), source_key(F.col("sources")).alias("key"))
    )
    sums = rows.groupBy("key").agg(F.any_value("sources").alias("sources"), F.sum("size").alias("size")).collect()
    supply = {tuple(dict.fromkeys(r["sources"])): r["size"] for r in sums}
    keys = {tuple(dict.fromkeys(r["sources"])): r["key"] for r in sums}
    sizes: dict = defaultdict(int)
    for sources, size in supply.items():
        for s in sources:
            sizes[s] += size
    ordered = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(ordered)}
    targets = capped_targets(sizes, weight, share * sum(supply.values()), repeats)
    given = route(supply, targets, repeats)

    rules = []
    for sources, size in supply.items():
        copies, rest = divmod(given[sources], size) if size else (0, 0)
        rules.append((keys[sources], sum(sizes[s] for s in sources), float(sum(targets[s] for s in sources)), copies, rest))
    plan = rows.sparkSession.createDataFrame(rules, "key string, source_size long, target double, copies long, rest long")

    # The document at which the rest is reached: first its group by the groups' sums, then its place in the group.
    group = F.shiftright("order", _GROUP_BITS).alias("group")
    sums = rows.groupBy("key", group).agg(F.sum("size").alias("size"))
    before = F.sum("size").over(Window.partitionBy("key").orderBy("group")) - F.col("size")
    reached = sums.withColumn("before", before).join(F.broadcast(plan.select("key", "rest")), "key")
    reached = reached.where("rest > 0 and before < rest and before + size >= rest").drop("size")
    inside = rows.withColumn("group", group).join(F.broadcast(reached), ["key", "group"])
    upto = F.sum("size").over(Window.partitionBy("key").orderBy("order")) + F.col("before")
    last = inside.withColumn("upto", upto).where("upto - size / 2 <= rest").groupBy("key").agg(F.max("order").alias("last"))
    first = reached.select("key", (F.shiftleft("group", _GROUP_BITS) - 1).alias("first"))
    threshold = F.coalesce("last", "first", F.lit(-1)).alias("threshold")
    joined = plan.join(first, "key", "left").join(last, "key", "left")
    return joined.select("key", "source_size", "target", "copies", threshold)


def with_copies(docs: DataFrame, sources: Column, rules: DataFrame, seed: int = SEED) -> DataFrame:
    """Add to each document its rule, with ``_`` before the names, and ``_taken``, how often the mix takes it.

    ``rules`` has one row per set of sources, which bounds the broadcast.
    """
    named = rules.select(*[F.col(c).alias(f"_{c}") for c in rules.columns])
    own = docs.withColumn("_own_key", source_key(sources))
    ruled = own.join(F.broadcast(named), F.col("_own_key") == F.col("_key"))
    more = (seeded_order("doc_id", seed) <= F.col("_threshold")).cast("long")
    return ruled.withColumn("_taken", F.col("_copies") + more)


def mix_sizes(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """Words that the mix takes from every document: doc_id, size, source_size, target, taken."""
    source = F.array("source")
    sized = materialise(docs.select("doc_id", "source", word_count("text").alias("size")))
    rules = plan_mix(sized.select("doc_id", "size", source.alias("sources")), seed=seed)
    return with_copies(sized, source, rules, seed).select(
        "doc_id",
        "size",
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("size") * F.col("_taken")).alias("taken"),
    )


def mixed_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The documents of the mix, each as often as it is taken, with the columns of ``docs``."""
    source = F.array("source")
    rules = plan_mix(docs.select("doc_id", word_count("text").alias("size"), source.alias("sources")), seed=seed)
    repeats = F.explode(F.array_repeat(F.lit(1), F.col("_taken").cast("int")))
    # The columns travel as one, so that none can clash with those of the rules.
    packed = docs.select("doc_id", "source", F.struct(*docs.columns).alias("document"))
    return with_copies(packed, source, rules, seed).withColumn("_repeat", repeats).select("document.*")
