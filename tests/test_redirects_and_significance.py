"""Redirect chains and significance tests against plain Python, on rows made up here and on the sample tables."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from sectio.operators import redirects as rd
from sectio.operators import significance as sg
from sectio.plans import jobs
from sectio.settings import EDITIONS, edition_pairs


def follow(title, target, articles):
    steps, seen = 0, {title}
    while title not in articles and title in target:
        title, steps = target[title], steps + 1
        if title in seen:
            return "loop", None, None
        seen.add(title)
    return ("article" if title in articles else "missing"), title, steps


def test_redirects_made_up(spark):
    """A long chain, loops, a title that redirects to itself, repeated redirects and articles in the way."""
    rng = random.Random(6)
    edges = [(i, f"c{i}", f"c{i + 1}") for i in range(45)] + [(100, "x", "x"), (101, "l1", "l2"), (102, "l2", "l3"), (103, "l3", "l1")]
    edges += [(104, "into", "l1"), (105, "twice", "c0"), (99, "twice", "gone"), (106, "A", "c0"), (107, "toA", "A")]
    edges += [(200 + i, f"r{rng.randint(0, 60)}", f"r{rng.randint(0, 90)}") for i in range(80)]
    target = {t: to for _, t, to in sorted(edges)}
    articles = {"A", "c45", "r3", "r7"}
    titles = sorted({t for e in edges for t in e[1:]} | {"none"})
    links = spark.createDataFrame([(f"Q{i}", "enwiki", t) for i, t in enumerate(titles)], "entity_id string, lang string, title string")
    pages = spark.createDataFrame([("enwiki", t) for t in articles] + [("dewiki", "c5")], "lang string, title string")
    moved = spark.createDataFrame([(i, "enwiki", t, to) for i, t, to in edges], "redirect_id long, wiki string, title string, target string")
    got = {r.title: (r.status, r.resolved_title, r.n_redirects) for r in rd.resolve_sitelinks(links, pages, moved).collect()}
    assert got == {t: follow(t, target, articles) for t in titles}


def test_sitelinks_of_the_sample(spark, sf001):
    target, articles = defaultdict(dict), defaultdict(set)
    for r in spark.read.parquet(f"{sf001}/page_redirects.parquet").orderBy("redirect_id").collect():
        target[r.wiki][r.title] = r.target
    for r in jobs.article_keys_table(spark, sf001).collect():
        articles[r.lang].add(r.title)
    got = jobs.resolve_sitelinks(spark, sf001).collect()
    assert len(got) == jobs.unpivot_links(spark, sf001).count()
    for r in got:
        assert (r.status, r.resolved_title, r.n_redirects) == follow(r.title, target[r.lang], articles[r.lang]), r


def exact_tail(n, a, b, k):
    return Fraction(sum(math.comb(a, i) * math.comb(n - a, b - i) for i in range(k, min(a, b) + 1)), math.comb(n, b))


def log10(x: Fraction) -> float:
    return (math.log(x.numerator) - math.log(x.denominator)) / math.log(10)


def test_significant_pairs(spark):
    rng = random.Random(2)
    rows = set()
    for entity in range(120):
        kind = rng.randint(0, 3)
        for lang in rng.sample(EDITIONS[:3], rng.randint(1, 3)):
            rows |= {(f"Q{entity}", lang, f"K{kind}"), (f"Q{entity}", lang, f"N{rng.randint(0, 8)}")}
    has = defaultdict(set)
    for entity, lang, section in rows:
        has[lang, section].add(entity)
    tests = {}
    for _, a, _, b in edition_pairs(EDITIONS):
        both = {e for e, lang, _ in rows if lang == a} & {e for e, lang, _ in rows if lang == b}
        for (la, sa), ea in has.items():
            for (lb, sb), eb in has.items():
                if (la, lb) == (a, b) and ea & both and eb & both:
                    case = len(ea & eb), len(ea & both), len(eb & both), len(both)
                    tests[a, b, sa, sb] = (*case, exact_tail(case[3], case[1], case[2], case[0]))
    values = sorted(t[-1] for t in tests.values())
    want, q = {}, Fraction(1)
    limits = {}
    for i in range(len(values), 0, -1):
        if i == len(values) or values[i] != values[i - 1]:
            q = min(q, len(values) * values[i - 1] / i)
        limits[values[i - 1]] = q
    want = {k: (*t[:4], log10(t[4]), log10(limits[t[4]])) for k, t in tests.items() if limits[t[4]] <= Fraction(1, 20)}
    found = sg.significant_pairs(spark.createDataFrame(sorted(rows), "entity_id string, lang string, section string")).collect()
    got = {tuple(r)[:4]: tuple(r)[4:] for r in found}
    assert got.keys() == want.keys() and len(want) > 5
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in got)


def test_tails_too_small_for_a_double():
    cases = [(5000, 2000, 2000, 1900), (3000, 1500, 1500, 1500), (40, 20, 30, 10), (40, 20, 30, 11), (10, 10, 10, 10), (900, 30, 400, 5)]
    got = sg.log10_tail(*map(np.array, zip(*cases)))
    assert list(got) == pytest.approx([log10(exact_tail(*c)) for c in cases], rel=1e-10, abs=1e-12)
    assert got[0] < -400
