"""Toxicity scores from a lexicon that tolerates misspelling and looks at context.

The lexicon is learned from labelled documents: word beginnings that occur in
toxic documents and hardly elsewhere.  The terms form a trie, and a
Levenshtein automaton that allows one edit runs over it together with the word:
a state is the set of (trie node, edits) reached so far, worked out when a word
first needs it and looked up afterwards.  A match is weighed by its term, its
edits and its context: quoted or reported speech, further matches nearby, or
neither.  The weights are log likelihood ratios over the labelled documents.

Defined cases: a null text is empty; a text without matches, the empty one
included, gets the rate of toxic documents among those; without labels of both
kinds every score is 0; other columns are kept.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# The labelled documents learned from: the first so many in a seeded order.
TRAINING_DOCUMENTS = 20_000
# A term has 4 to 12 characters and occurs in 7 toxic documents at least, 100 times as often as in others.
TERM_CHARACTERS = (4, 12)
LEAST_DOCUMENTS, LEAST_RATIO = 7, 100
# Matches that are less than 10 times as frequent in toxic documents don't count.
LEAST_WEIGHT = math.log(10)
MOST_EDITS = 1
WINDOW_WORDS = 5
THRESHOLD = 0.3
_EDGES = ".,;:!?()[]{}<>|*_-/\\\"'“”„«»‘’…"
_QUOTES = "\"“”„«»"
# Verbs that introduce what somebody else said, in the languages of the corpus.
_REPORTING = frozenset("said wrote called quoted says sagte schrieb nannte dit écrit appelé dijo escribió llamó".split())

_CONTEXTS = ("alone", "dense", "quoted")
Feature = tuple[str, int, str]  # term, edits, context


class TermAutomaton:
    """Recognises words that begin with a term, up to ``edits`` edits."""

    def __init__(self, terms: list[str], edits: int = MOST_EDITS):
        self.children: list[dict[str, int]] = [{}]
        self.term: dict[int, str] = {}
        for term in terms:
            node = 0
            for c in term:
                if c not in self.children[node]:
                    self.children[node][c] = len(self.children)
                    self.children.append({})
                node = self.children[node][c]
            self.term[node] = term
        self.edits = edits
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.found: list[tuple[int, str] | None] = []
        self.start = self._state({(0, 0)})

    def _state(self, reached: set[tuple[int, int]]) -> int:
        """The number of a set of positions, letters left out of the word included."""
        todo = list(reached)
        while todo:
            node, edits = todo.pop()
            if edits < self.edits:
                left_out = {(child, edits + 1) for child in self.children[node].values()} - reached
                reached |= left_out
                todo += left_out
        least: dict[int, int] = {}
        for node, edits in reached:
            least[node] = min(edits, least.get(node, edits))
        key = frozenset(least.items())
        if key not in self.states:
            self.states[key] = len(self.sets)
            self.sets.append(key)
            self.steps.append({})
            ends = [(edits, self.term[node]) for node, edits in key if node in self.term]
            self.found.append(min(ends, default=None))
        return self.states[key]

    def _step(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.sets[state]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            if edits < self.edits:
                reached.add((node, edits + 1))
                reached |= {(child, edits + 1) for child in self.children[node].values()}
        self.steps[state][letter] = to = self._state(reached)
        return to

    def match(self, word: str) -> tuple[str, int] | None:
        """The term that ``word`` begins with, with the fewest edits, and their number."""
        state, best = self.start, None
        for letter in word:
            state = self.steps[state][letter] if letter in self.steps[state] else self._step(state, letter)
            if not self.sets[state]:
                break
            found = self.found[state]
            if found and (best is None or found < best):
                best = found
        return (best[1], best[0]) if best else None


class Matches(dict):
    """Remembers the match of every word met."""

    def __init__(self, automaton: TermAutomaton, most: int = 300_000):
        super().__init__()
        self.automaton, self.most = automaton, most

    def __missing__(self, word: str) -> tuple[str, int] | None:
        if len(self) >= self.most:
            self.clear()
        self[word] = found = self.automaton.match(word.strip(_EDGES))
        return found

    def features(self, text: str) -> set[Feature]:
        words = text.lower().split()
        hits = [(i, found) for i, word in enumerate(words) if (found := self[word])]
        features = set()
        for n, (i, found) in enumerate(hits):
            near = words[max(0, i - WINDOW_WORDS) : i + WINDOW_WORDS + 1]
            before = " ".join(words[max(0, i - WINDOW_WORDS) : i + 1])
            after = " ".join(words[i : i + WINDOW_WORDS + 1])
            opened = any(q in before for q in _QUOTES) and any(q in after for q in _QUOTES)
            if opened or not _REPORTING.isdisjoint(near):
                context = "quoted"
            elif n and i - hits[n - 1][0] <= WINDOW_WORDS or n + 1 < len(hits) and hits[n + 1][0] - i <= WINDOW_WORDS:
                context = "dense"
            else:
                context = "alone"
            features.add((*found, context))
        return features


def _beginnings(text: str) -> set[str]:
    low, high = TERM_CHARACTERS
    words = {word.strip(_EDGES) for word in set(text.lower().split())}
    return {word[:n] for word in words for n in range(low, min(high, len(word)) + 1)}


def _count(rows: DataFrame, features_of) -> DataFrame:
    """In how many toxic and other documents each feature occurs; summed in the tasks before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        toxic, other = Counter(), Counter()
        for batch in batches:
            for text, label in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                (toxic if label else other).update(features_of(text))
        names = list(toxic | other)
        counts = [pa.array([c[n] for n in names], pa.int64()) for c in (toxic, other)]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *counts], ["feature", "toxic", "other"])

    partial = rows.select("text", "toxic").mapInArrow(count, "feature string, toxic long, other long")
    return partial.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def _terms(found: dict[str, int]) -> list[str]:
    """The shortest beginnings, each made longer as long as most of its documents share the next letter."""
    terms: list[str] = []
    after: dict[str, list[str]] = {}
    for word in found:
        after.setdefault(word[:-1], []).append(word)
    for word in sorted(found, key=len):
        if any(word.startswith(t) or t.startswith(word) for t in terms):
            continue
        while longer := [w for w in after.get(word, []) if found[w] >= 0.8 * found[word]]:
            word = longer[0]
        terms.append(word)
    return terms


def learn(labelled: DataFrame, most: int = TRAINING_DOCUMENTS) -> dict:
    """Lexicon and weights from ``doc_id``, ``text`` and ``toxic`` (0 or 1).

    Copies of a whole text with the same label count once, so that they don't
    make their own words look toxic.
    """
    known = labelled.where("toxic is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"), "toxic")
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    once = sample.select("text", "toxic").distinct()
    once = once.repartition(once.sparkSession.sparkContext.defaultParallelism).persist()
    sums = dict(once.groupBy("toxic").count().collect())
    toxic, other = sums.get(1, 0), sums.get(0, 0)
    if not toxic or not other:
        once.unpersist()
        return {"terms": [], "weights": {}, "base": -math.inf}

    ratio = (F.col("toxic") / toxic) / ((F.col("other") + 0.5) / other)
    clear = _count(once, _beginnings).where((F.col("toxic") >= LEAST_DOCUMENTS) & (ratio >= LEAST_RATIO))
    terms = _terms({r["feature"]: r["toxic"] for r in clear.collect()})

    def matched(text: str) -> set[str]:
        known = matched.__dict__.setdefault("known", Matches(TermAutomaton(terms)))
        return {"\t".join(map(str, f)) for f in known.features(text)} or {""}

    rate = lambda n, total: (n + 0.5) / (total + 1)
    weights = {}
    for name, t, o in _count(once, matched).collect():
        weights[name] = math.log(rate(t, toxic) / rate(o, other))
    once.unpersist()
    base = math.log(toxic / other)
    return {"terms": terms, "weights": weights, "base": base}


def with_scores(docs: DataFrame, model: dict) -> DataFrame:
    """Add ``score``, the probability (0 to 1) that a document is toxic."""
    terms, weights, base = model["terms"], model["weights"], model["base"]

    def weight(term: str, edits: int, context: str) -> float:
        """A misspelling or context not met in training weighs half as much as the term itself."""
        known = weights.get(f"{term}\t{edits}\t{context}")
        return known if known is not None else max(weights.get(f"{term}\t0\t{c}", 0.0) for c in _CONTEXTS) / 2

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Matches(TermAutomaton(terms))
        for batch in batches:
            sums = []
            for text in batch["text"].to_pylist():
                found = [w for f in known.features(text or "") if (w := weight(*f)) >= LEAST_WEIGHT]
                sums.append(base + (sum(found) if found else weights.get("", 0.0)))
            score = 1 / (1 + np.exp(-np.clip(np.array(sums, float), -700, 700)))
            score = pa.array(np.where(np.isneginf(base), 0.0, score))
            yield pa.RecordBatch.from_arrays([*batch.columns, score], [*batch.schema.names, "score"])

    kept = docs.drop("score")
    return kept.mapInArrow(add, StructType([*kept.schema.fields, StructField("score", DoubleType())]))


def held_out() -> F.Column:
    """Documents that are never learned from: a quarter, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame) -> dict:
    """Learn from the labelled documents that are not held out."""
    known = labels.select("doc_id", "toxic").where(~held_out() & F.col("toxic").isNotNull()).distinct()
    # Choosing before the join keeps texts of other documents out of the shuffle; the bound is TRAINING_DOCUMENTS.
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    return learn(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def score_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document: doc_id, held_out, score, predicted."""
    scored = with_scores(docs.select("doc_id", "text"), fit(docs, labels))
    predicted = (F.col("score") >= THRESHOLD).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"))


def clean_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that score below the threshold, with their columns."""
    scored = with_scores(docs.withColumn("_kept", F.struct(*docs.columns)).select("text", "_kept"), fit(docs, labels))
    return scored.where(F.col("score") < THRESHOLD).select("_kept.*")
