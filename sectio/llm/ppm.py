"""Language-model scores by prediction by partial matching (PPM).

The model reads a text byte by byte, ASCII letters in lower case, up to an end
mark, and predicts each byte from up to five bytes before it, across word
boundaries.  A byte unseen after the longest context costs an escape (the number
of different bytes seen there against all counts), and the next shorter context
leaves out the bytes already ruled out.  A context that training never met costs
nothing.  ``score`` is log10 of the text's probability.

A gram is a byte with its context, as one number.  Every gram of the corpus is
counted and keeps its row in a distributed table, whatever its count.  The
commonest grams are sent to all tasks, so that most bytes are scored where the
text is read; the others are joined to the table.

For comparison, ``base_score`` takes each word by itself, from smoothed counts.

Defined cases: a null text is empty and scores its end mark; a document without
an id is learned from; without training documents every token is unseen;
repeated rows are scored alike; an empty table stays empty.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectio.session import materialise

MOST_CONTEXT = 5
# Bytes that UTF-8 never has stand before a text and after it.
START, END = b"\xfe", b"\xff"
BLOCK = 1 << 22
# Grams and words sent to all tasks; the others are found by joins.
COMMON_GRAMS = 2_000_000
COMMON_SHARE = 1 / 1_000_000
COMMON_WORD_BYTES = 64
GRAMS_PER_TASK = 500_000
_SLOT_BITS = 22


def held_out() -> F.Column:
    """A fifth of the documents, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))


def text_tokens(text: bytes) -> list[bytes]:
    """The words of a text and an end mark."""
    return [*text.split(), b""]


def _lowered(texts: pa.Array) -> list[bytes]:
    return [(t or "").encode().lower() for t in texts.to_pylist()]


def _low_bytes(grams: np.ndarray, size: int) -> np.ndarray:
    return grams & ((1 << 8 * size) - 1)


def gram_blocks(texts: list[bytes]) -> Iterator[tuple[int, np.ndarray]]:
    """The gram at every position of the texts, in blocks with the position of their first.

    Each text has eight start marks before it, whose grams count for nothing, and an end mark.
    """
    data = START * 8 + b"".join(START * 8 + t + END for t in texts)
    # The eight bytes up to each position, read as one number.
    windows = np.ndarray(len(data) - 8, ">u8", data, 1, (1,))
    for a in range(0, len(windows), BLOCK):
        yield a, _low_bytes(windows[a : a + BLOCK].astype(np.int64), MOST_CONTEXT + 1)


def _summed(grams: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(grams)
    grams = grams[order]
    first = np.flatnonzero(np.diff(grams, prepend=-1))
    return grams[first], np.add.reduceat(n[order], first) if len(first) else n


def gram_counts(docs: DataFrame) -> DataFrame:
    """``gram`` and its training occurrences ``n``, 0 for those that only texts held out have."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, n = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            texts, apart = _lowered(batch["text"]), batch["held_out"].to_pylist()
            for learned in (True, False):
                for _, block in gram_blocks([t for t, a in zip(texts, apart) if a != learned]):
                    block = np.sort(block[(block & 255) != START[0]])
                    first = np.flatnonzero(np.diff(block, prepend=-1))
                    times = np.diff(first, append=len(block)) * learned
                    grams, n = _summed(np.concatenate([grams, block[first]]), np.concatenate([n, times]))
                    if len(grams) > 4_000_000:
                        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])
                        grams, n = grams[:0], n[:0]
        yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n)], ["gram", "n"])

    return docs.select("text", "held_out").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def log10_probabilities(grams: np.ndarray, n: np.ndarray, pairs: np.ndarray, pair_n: np.ndarray) -> np.ndarray:
    """log10 of the probability of each gram's last byte after its context.

    ``grams`` holds every gram that shares its last two context bytes with one of
    them.  ``pairs`` holds all grams of two bytes, for the shorter contexts.
    """
    cost, hidden_sum, hidden_kinds = np.zeros((3, len(grams)))
    todo = np.ones(len(grams), bool)

    def counts(size: int) -> tuple[np.ndarray, np.ndarray]:
        return _summed(_low_bytes(grams, size), n) if size > 2 else _summed(_low_bytes(pairs, size), pair_n)

    keys, times = counts(MOST_CONTEXT + 1)
    for size in range(MOST_CONTEXT + 1, 0, -1):
        at = np.searchsorted(keys, _low_bytes(grams, size))
        contexts = keys >> 8
        first = np.flatnonzero(np.diff(contexts, prepend=-1))
        context = (np.cumsum(np.diff(contexts, prepend=-1) != 0) - 1)[at]
        sums = np.add.reduceat(times, first)[context]
        kinds = np.add.reduceat((times > 0).astype(np.int64), first)[context]
        total, left = sums - hidden_sum, kinds - hidden_kinds
        seen = todo & (times[at] > 0)
        new = todo & ~seen & (left > 0)
        cost[seen] += np.log10(times[at][seen] / (total + left)[seen])
        cost[new] += np.log10(left[new] / (total + left)[new])
        todo &= ~seen
        missed = todo & (kinds > 0)
        hidden_kinds[missed] = kinds[missed]
        if size > 1:
            # What the next shorter context counts for the bytes seen in this one: left out after an escape.
            shorter, shorter_times = counts(size - 1)
            short = shorter_times[np.searchsorted(shorter, _low_bytes(keys, size - 1))]
            hidden_sum[missed] = np.add.reduceat(np.where(times > 0, short, 0), first)[context][missed]
            keys, times = shorter, shorter_times
    cost[todo] -= np.log10(256 - hidden_kinds[todo])
    return cost


def scored_grams(counts: DataFrame) -> DataFrame:
    """``gram``, ``n`` and ``cost``, log10 of the probability of its last byte, for every gram in ``counts``."""
    two = counts.groupBy(F.col("gram").bitwiseAND(0xFFFF).alias("pair")).agg(F.sum("n"), F.count("n")).collect()
    pairs, pair_n, rows = np.array(two, np.int64).reshape(-1, 3).T
    parts = max(counts.sparkSession.sparkContext.defaultParallelism, int(rows.sum()) // GRAMS_PER_TASK)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if held := list(batches):
            table = pa.Table.from_batches(held)
            grams, n = (table[c].to_numpy() for c in ("gram", "n"))
            if len(grams):
                cost = log10_probabilities(grams, n, pairs, pair_n)
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(n), pa.array(cost)], ["gram", "n", "cost"])

    context = F.shiftright("gram", 8).bitwiseAND(0xFFFF)
    return counts.repartition(parts, context).mapInArrow(add, "gram long, n long, cost double")


def common_grams(table: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The grams with the highest counts, at most COMMON_GRAMS, and their costs, rarest first."""
    sizes = dict(table.where("n > 0").groupBy(F.floor(F.log2("n")).alias("size")).count().collect())
    least, rows = 64, 0
    for size in sorted(sizes, reverse=True):
        rows += sizes[size]
        if rows > COMMON_GRAMS:
            break
        least = size
    found = table.where((F.col("n") > 0) & (F.floor(F.log2("n")) >= least)).toArrow()
    order = np.argsort(found["n"].to_numpy())
    return found["gram"].to_numpy()[order], found["cost"].to_numpy()[order]


class GramCosts:
    """Costs of grams by a hash table with one gram a slot; those that lost their slot are searched for."""

    def __init__(self, grams: np.ndarray, costs: np.ndarray):
        self.keys, self.costs = np.full(1 << _SLOT_BITS, -1), np.zeros(1 << _SLOT_BITS)
        slots = self._slots(grams)
        self.keys[slots] = grams
        own = self.keys[slots] == grams
        self.costs[slots[own]] = costs[own]
        order = np.argsort(grams[~own])
        self.more = np.append(grams[~own][order], np.iinfo(np.int64).max)
        self.more_costs = np.append(costs[~own][order], 0.0)

    @staticmethod
    def _slots(grams: np.ndarray) -> np.ndarray:
        spread = grams.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (spread >> np.uint64(64 - _SLOT_BITS)).view(np.int64)

    def __call__(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The cost of each gram, 0 for unknown ones, and where those are."""
        slots = self._slots(grams)
        away = np.flatnonzero(self.keys[slots] != grams)
        costs = self.costs[slots]
        at = np.searchsorted(self.more, grams[away])
        found = self.more[at] == grams[away]
        costs[away] = np.where(found, self.more_costs[at], 0.0)
        return costs, away[~found]


def word_counts(docs: DataFrame) -> DataFrame:
    """``token`` and its training occurrences ``count``."""

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.string()), pa.array(counts.values(), pa.int64())], ["token", "count"]
        )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in _lowered(batch["text"]):
                counts.update(text_tokens(text))
            if len(counts) > 500_000:
                yield rows(counts)
                counts.clear()
        yield rows(counts)

    each = docs.where("not held_out").select("text").mapInArrow(count, "token string, count long")
    return each.groupBy("token").agg(F.sum("count").alias("count"))


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every document with a model of those not held out.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.
    """
    split = docs.select("doc_id", "text", held_out().alias("held_out"))
    grams = materialise(scored_grams(materialise(gram_counts(split))))
    gram, cost = common_grams(grams)
    words = materialise(word_counts(split))
    total, different = words.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("token")).first()
    short = (F.octet_length("token") <= COMMON_WORD_BYTES) & (F.col("count") >= COMMON_SHARE * total)
    common = words.where(short).toArrow()
    smoothed = total + 0.5 * (different + 1)
    common_bases = np.log10((common["count"].to_numpy() + 0.5) / smoothed).tolist()
    base_of = dict(zip([w.encode() for w in common["token"].to_pylist()], common_bases))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        costs_of = GramCosts(gram, cost)
        for batch in batches:
            texts = _lowered(batch["text"])
            starts = np.cumsum([0, *(len(t) + 9 for t in texts)])
            score, rare_at, rare = np.zeros(len(texts)), [], []
            for a, block in gram_blocks(texts):
                inside = (block & 255) != START[0]
                costs, unknown = costs_of(block)
                sums = np.concatenate([[0.0], np.cumsum(np.where(inside, costs, 0.0))])
                bounds = np.clip(starts - a, 0, len(block))
                score += np.diff(sums[bounds])
                unknown = unknown[inside[unknown]]
                rare_at.append(unknown + a)
                rare.append(block[unknown])
            none = np.zeros(0, np.int64)
            places = np.searchsorted(np.concatenate([none, *rare_at]), starts).astype(np.int32)
            rare_grams = pa.ListArray.from_arrays(pa.array(places), pa.array(np.concatenate([none, *rare])))
            rows = []
            for text in texts:
                tokens = text_tokens(text)
                found = [b for b in map(base_of.get, tokens) if b is not None]
                others = [w for w in tokens if w not in base_of] if len(found) < len(tokens) else []
                rows.append((len(tokens), len(found), sum(found), others))
            n_tokens, known, base, others = list(zip(*rows)) or [[]] * 4
            added = [pa.array(n_tokens, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64())]
            added += [pa.array(score), pa.array(others, pa.list_(pa.string())), rare_grams]
            ids = [batch[c] for c in ("row", "doc_id", "held_out")]
            yield pa.RecordBatch.from_arrays([*ids, *added], ["row", "doc_id", "held_out", *sums_of, "words", "grams"])

    sums_of = ["n_tokens", "n_known", "base_score", "score"]
    partial = materialise(
        split.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            look_up,
            "row long, doc_id long, held_out boolean, n_tokens long, n_known long,"
            " base_score double, score double, words array<string>, grams array<long>",
        )
    )
    # The sums so far, and what the joins add for words and grams that not every task knows.
    count = F.coalesce("count", F.lit(0))
    rare_words = partial.select("row", F.explode("words").alias("token")).join(words, "token", "left")
    rare_words = rare_words.select("row", (count > 0).cast("long").alias("n_known"), F.log10((count + 0.5) / smoothed).alias("base_score"))
    rare_grams = partial.select("row", F.explode("grams").alias("gram")).join(grams, "gram")
    every = partial.drop("words", "grams").unionByName(rare_words, allowMissingColumns=True)
    every = every.unionByName(rare_grams.select("row", F.col("cost").alias("score")), allowMissingColumns=True)
    return (
        every.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("held_out").alias("held_out"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum("n_known").alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            F.sum("base_score").alias("base_score"),
            F.sum("score").alias("score"),
        )
        .drop("row")
    )
