"""Heading dictionaries, spelling and order against brute force, on rows made up here and on the sample tables."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from sectio.operators import align as al
from sectio.operators import dictionary as dc
from sectio.operators import order as od
from sectio.operators import spelling as sp
from sectio.operators import translation_quality as tq
from sectio.settings import EDITIONS


@pytest.fixture(scope="module")
def entity_rows() -> list[tuple]:
    """Articles of 60 entities in three editions with made-up headings, some repeated."""
    rng = random.Random(4)
    rows = []
    for entity in range(60):
        for lang in rng.sample(EDITIONS[:3], rng.randint(1, 3)):
            for s in {int(rng.triangular(0, 12, 2)) for _ in range(5)}:
                rows.append((f"Q{entity}", lang, f"{lang[:2].upper()}{s}"))
    return rows + rows[:20]


@pytest.fixture(scope="module")
def entities(spark, entity_rows):
    return spark.createDataFrame(entity_rows, "entity_id string, lang string, section string").repartition(4)


@pytest.fixture(scope="module")
def aligned(entities):
    return al.align(entities, 0.05, ordered=False).cache()


def test_one_to_one_equals_going_through_the_ranking(aligned):
    rows = sorted(aligned.collect(), key=lambda r: (-r.freq, r.section_a, r.section_b))
    used, want = set(), set()
    for r in rows:
        ends = {(r.lang_a, r.lang_b, "a", r.section_a), (r.lang_a, r.lang_b, "b", r.section_b)}
        if not used & ends:
            used |= ends
            want.add(tuple(r))
    got = dc.one_to_one(aligned).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
    assert {tuple(r) for r in al.mutual_heading_matches(aligned).collect()} <= want
    assert dc.one_to_one(aligned.limit(0)).count() == 0


def test_learned_translations_equal_a_plain_run(entities, entity_rows, aligned):
    pairs = [(r.lang_a, r.lang_b, r.section_a, r.section_b) for r in aligned.collect()]
    weight = {p: 1.0 for p in pairs} | {(b, a, t, s): 1.0 for a, b, s, t in pairs}
    has = defaultdict(set)
    for entity, lang, section in entity_rows:
        has[entity, lang].add(section)
    fits = []
    for _ in range(5):
        shares, fit = Counter(), 0.0
        for (entity, target), sections in has.items():
            for source, t in itertools.product(EDITIONS, sections):
                keys = [k for s in has.get((entity, source), ()) if (k := (source, target, s, t)) in weight]
                total = sum(weight[k] for k in keys)
                if keys:
                    fit += math.log(total)
                    shares.update({k: weight[k] / total for k in keys})
        totals = Counter()
        for (source, target, s, _), share in shares.items():
            totals[source, target, s] += share
        fits.append(fit)
        weight = {k: share / totals[k[:3]] for k, share in shares.items()}
    learned, likelihoods = dc.learned_translations(entities, aligned, 5)
    got = {tuple(r)[:4]: r.probability for r in learned.select(*dc.TRANSLATION_COLUMNS, "probability").collect()}
    assert got.keys() == weight.keys() and all(abs(got[k] - weight[k]) < 1e-9 for k in got)
    assert len(likelihoods) == 5 and likelihoods[:4] == pytest.approx(fits[1:])
    assert all(b >= a - 1e-9 for a, b in itertools.pairwise(likelihoods))


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_round_of_learning_shuffles_sums_but_no_cases(monkeypatch, entities, aligned):
    plans, store = {}, dc.store

    def watched(df, path):
        plans[path.rsplit("/", 1)[1]] = physical_plan(df)
        return store(df, path)

    monkeypatch.setattr(dc, "store", watched)
    dc.learned_translations(entities, aligned, 2)
    assert "Window" not in plans["round=1"] and "SortMergeJoin" not in plans["round=1"]


def test_learning_leaves_out_pairs_that_no_entity_has(entities, aligned):
    more = aligned.union(aligned.limit(1).selectExpr("lang_a", "lang_b", "'' section_a", "section_b", "freq", "n_baskets"))
    want, got = ({tuple(r)[:4]: r.probability for r in dc.learned_translations(entities, pairs, 3)[0].collect()} for pairs in (aligned, more))
    assert got == pytest.approx(want)


def test_aligned_pairs_are_counted_by_numbers(entities):
    shuffles = [line for line in physical_plan(al.align(entities, 0.05, ordered=False)).splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and not [line for line in shuffles if "section" in line]


def test_evaluation_stores_headings_but_no_cases(spark, monkeypatch):
    """Every entity has all seven editions, so there are six cases for each heading."""
    rows = [(f"Q{e}", lang, f"{lang[:2].upper()}{e % 3}") for e in range(600) for lang in EDITIONS]
    sizes, materialise = [], tq.materialise

    def watched(df):
        out = materialise(df)
        sizes.append(out.count())
        return out

    monkeypatch.setattr(tq, "materialise", watched)
    got = tq.evaluate_translations(spark.createDataFrame(rows, "entity_id string, lang string, section string"), 0.05, 2).collect()
    assert len(got) == 126 and all(r.n_cases == r.n_translated == r.n_correct == 600 for r in got)
    assert max(sizes) == len(rows)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        above, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            above, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, above + (x != y))
    return row[-1]


@pytest.mark.parametrize("distance", [1, 2])
def test_misspelled_headings_equal_comparing_all_pairs(spark, monkeypatch, distance):
    """Short, long and non-Latin headings, each with some random edits."""
    monkeypatch.setattr(sp, "SHORT_CHARACTERS", 8)
    rng = random.Random(distance)
    base = ["", "A", "ÉÖ", "🙂X", "HISTORY", "تاریخچه", "LIFE AND WORK", "SELECTED PUBLICATIONS", "AWARDS AND HONOURS"]
    articles = []
    for _ in range(250):
        text = list(rng.choice(base))
        for _ in range(rng.randint(0, 3)):
            at = rng.randint(0, len(text))
            text[at : at + rng.randint(0, 1)] = rng.choice(["", "E", "🙂"])
        articles.append((rng.choice(["enwiki", "dewiki"]), ["".join(text)] * rng.randint(1, 2)))
    used = Counter((lang, sections[0]) for lang, sections in articles)
    want = {}
    for (lang, s), n in used.items():
        near = [(d, -m, t) for (other, t), m in used.items() if other == lang and m > n and (d := edits(s, t)) <= distance]
        if near:
            d, m, t = min(near)
            want[lang, s] = (n, t, d, -m, len(near))
    got = sp.misspelled_headings(spark.createDataFrame(articles, "lang string, sections array<string>"), distance).collect()
    assert {(r.lang, r.section): tuple(r)[2:] for r in got} == want and len(got) == len(want)


def test_heading_order_equals_counting_subsequences(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["enwiki", "dewiki"]), [rng.choice("ABCDE") for _ in range(rng.randint(1, 6))]) for _ in range(80)]
    want = {}
    for lang in ("enwiki", "dewiki"):
        own = [s for other, s in rows if other == lang]
        counts = Counter(p for s in own for p in {p for k in range(1, len(s) + 1) for p in itertools.combinations(s, k)})
        want |= {(lang, p): n for p, n in counts.items() if n >= math.ceil(0.1 * len(own))}
    got = od.heading_order_patterns(spark.createDataFrame(rows, "lang string, sections array<string>"), 0.1).collect()
    assert {(r.lang, tuple(r.sections)): r.freq for r in got} == want and len(got) == len(want)
    assert all(r["size"] == len(r.sections) for r in got)
