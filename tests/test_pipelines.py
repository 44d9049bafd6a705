"""End-to-end jobs: their returned rows and written stages equal the stage-by-stage jobs."""

from __future__ import annotations

import glob
import inspect
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sectio.operators import align as al
from sectio.operators import mining as mn
from sectio.plans import jobs
from sectio.settings import MULTILINGUAL_PRESET, SINGLE_LANGUAGE_PRESET


def _bag(rows):
    return Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in rows)


def _run_folder(df) -> str:
    """The run folder of a job, read from the files its returned DataFrame scans."""
    files = df.inputFiles()
    assert files
    return os.path.dirname(os.path.dirname(files[0].removeprefix("file:")))


def _text_lines(path: str) -> list[str]:
    out = []
    for f in sorted(glob.glob(f"{path}/part-*")):
        with open(f, encoding="utf-8") as fh:
            out.extend(line.rstrip("\n") for line in fh)
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_dumps_to_alignment(spark, request, folder):
    data = request.getfixturevalue(folder)
    got = jobs.dumps_to_alignment(spark, data, 0.02)
    aligned = jobs.align_sections(spark, data, 0.02).collect()
    want = {}
    for r in aligned:
        pair = r.lang_a + r.lang_b
        want.setdefault(pair, []).append(
            f"{r.lang_a}:{r.section_a.replace(chr(9), ' ')}\t{r.lang_b}:{r.section_b.replace(chr(9), ' ')}\t{r.freq}"
        )
    rows = got.collect()
    assert rows and len(rows) == len(aligned)
    by_pair = {}
    for r in sorted(rows, key=lambda r: (r.pair, r.rank)):
        by_pair.setdefault(r.pair, []).append(r.line)
    assert by_pair == want
    assert all(sorted(r.rank for r in rows if r.pair == p) == list(range(1, len(v) + 1)) for p, v in want.items())
    folder = _run_folder(got)
    for pair, lines in want.items():
        assert _text_lines(f"{folder}/text/pair={pair}") == lines
    for stage in ("articles", "links", "entity_quarantine", "entity_sections"):
        assert os.path.isdir(f"{folder}/{stage}"), stage


def test_titles_to_rules(spark, sf001):
    got = jobs.titles_to_rules(spark, sf001, 0.01, 0.1)
    want = jobs.single_language_rules(spark, sf001, 0.01, 0.1)
    assert got.columns == ["antecedent", "consequent", "confidence"]
    assert _bag(got.collect()) == _bag(want.collect())
    folder = _run_folder(got)
    baskets = jobs.title_baskets(spark, sf001).collect()
    assert sorted(_text_lines(f"{folder}/baskets_text")) == sorted("\t".join(r.items) for r in baskets)
    itemsets = jobs.single_language_itemsets(spark, sf001, 0.01).collect()
    saved = [json.loads(x) for x in _text_lines(f"{folder}/itemsets_json")]
    assert _bag((s["items"], s["freq"]) for s in saved) == _bag((r.items, r.freq) for r in itemsets)
    assert len(_text_lines(f"{folder}/rules_json")) == len(want.collect())


def test_dumps_to_multilingual_rules(spark, sf001):
    got = jobs.dumps_to_multilingual_rules(spark, sf001, 0.07, 0.1)
    baskets = jobs.entity_baskets_table(spark, sf001)
    itemsets = mn.frequent_itemsets(baskets, 0.07)
    want = mn.association_rules(itemsets, 0.1).select(*mn.RULE_COLUMNS)
    assert _bag(got.collect()) == _bag(want.collect())
    assert all(list(r.antecedent) == sorted(r.antecedent) for r in got.collect())
    folder = _run_folder(got)
    assert len(_text_lines(f"{folder}/baskets_text")) == baskets.count()
    assert len(_text_lines(f"{folder}/itemsets_json")) == itemsets.count()


def test_alignment_lines_rank_within_pair(spark):
    rows = [("enwiki", "dewiki", "B", "X", 3, 9), ("enwiki", "dewiki", "A", "Y", 3, 9),
            ("enwiki", "dewiki", "C", "Z\tW", 7, 9), ("itwiki", "eswiki", "S", "T", 2, 4)]
    df = spark.createDataFrame(rows, "lang_a string, lang_b string, section_a string, section_b string, "
                                     "freq long, n_baskets long")
    got = sorted(tuple(r) for r in al.alignment_lines(df).select("pair", "rank", F.col("line")).collect())
    assert got == [
        ("enwikidewiki", 1, "enwiki:C\tdewiki:Z W\t7"),
        ("enwikidewiki", 2, "enwiki:A\tdewiki:Y\t3"),
        ("enwikidewiki", 3, "enwiki:B\tdewiki:X\t3"),
        ("itwikieswiki", 1, "itwiki:S\teswiki:T\t2"),
    ]


def test_cross_language_section_gaps_by_hand(spark, sf001):
    es = jobs.entity_sections_table(spark, sf001)
    matches = al.mutual_heading_matches(al.align_sections(es, 0.02, ordered=False))
    got = _bag(al.cross_language_section_gaps(es, matches).collect())
    present = {}
    for r in es.select("entity_id", "lang", "section").distinct().collect():
        present.setdefault(r.entity_id, {}).setdefault(r.lang, set()).add(r.section)
    trans = []
    for m in matches.collect():
        trans.append((m.lang_a, m.section_a, m.lang_b, m.section_b, m.freq))
        trans.append((m.lang_b, m.section_b, m.lang_a, m.section_a, m.freq))
    want = Counter()
    for ent, by_lang in present.items():
        for sl, ss, tl, ts, freq in trans:
            if ss in by_lang.get(sl, ()) and tl in by_lang and ts not in by_lang[tl]:
                want[(ent, sl, ss, tl, ts, freq)] += 1
    assert want and got == want


def test_cross_language_rules_by_hand(spark, sf001):
    rules = jobs.multilingual_rules(spark, sf001, 0.04, 0.1)
    got = {(tuple(r.antecedent), r.consequent[0]): r.consequent_lang
           for r in jobs.cross_language_rules(spark, sf001, 0.04, 0.1).collect()}
    want = {}
    for r in rules.collect():
        lang = r.consequent[0].split(":", 1)[0]
        if all(t.split(":", 1)[0] != lang for t in r.antecedent):
            want[(tuple(r.antecedent), r.consequent[0])] = lang
    assert want and got == want


def test_json_exports_round_trip(spark, sf001):
    itemsets = {(tuple(r.items), r.freq) for r in jobs.multilingual_itemsets(spark, sf001, 0.04).collect()}
    lines = [json.loads(r.line) for r in jobs.export_itemsets_json(spark, sf001, 0.04).collect()]
    assert all(set(x) == {"items", "freq"} for x in lines)
    assert {(tuple(x["items"]), x["freq"]) for x in lines} == itemsets and len(lines) == len(itemsets)
    rules = _bag((r.antecedent, r.consequent, round(r.confidence, 12)) for r in jobs.multilingual_rules(spark, sf001, 0.04, 0.1).collect())
    rule_lines = [json.loads(r.line) for r in jobs.export_rules_json(spark, sf001, 0.04, 0.1).collect()]
    assert all(set(x) == {"antecedent", "consequent", "confidence"} for x in rule_lines)
    assert _bag((x["antecedent"], x["consequent"], round(x["confidence"], 12)) for x in rule_lines) == rules


def test_approximate_counts_within_five_percent(spark, sf001):
    es = jobs.entity_sections_table(spark, sf001)
    exact = Counter()
    for r in es.select("entity_id", "lang", "section").distinct().collect():
        exact[(r.lang, r.section)] += 1
    approx = {(r.lang, r.section): r.approx_entities for r in jobs.approx_heading_reach(spark, sf001).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    sections = jobs.sections_table(spark, sf001).collect()
    distinct, articles = {}, Counter()
    for r in sections:
        distinct.setdefault(r.lang, set()).update(r.sections)
        articles[r.lang] += 1
    per_edition = {r.lang: r for r in jobs.approx_distinct_headings_per_edition(spark, sf001).collect()}
    assert set(per_edition) == set(articles)
    for lang, r in per_edition.items():
        assert abs(r.approx_distinct_sections - len(distinct[lang])) <= 0.05 * len(distinct[lang])
        assert abs(r.approx_articles - articles[lang]) <= 0.05 * articles[lang]


def test_recommend_entity_sections_by_hand(spark, sf001):
    support, confidence = 0.03, 0.3
    baskets = {r.entity_id: list(r.items) for r in jobs.entity_baskets_table(spark, sf001).collect()}
    rules = [(list(r.antecedent), r.consequent[0]) for r in
             mn.association_rules(mn.frequent_itemsets(jobs.entity_baskets_table(spark, sf001), support),
                                  confidence).collect()]
    want = {}
    for ent, items in baskets.items():
        have = set(items)
        langs = {t.split(":", 1)[0] for t in items}
        for tok in {y for ante, y in rules if set(ante) <= have} - have:
            lang, sec = tok.split(":", 1)
            if lang in langs:
                want.setdefault((ent, lang), []).append(sec)
    want = {k: sorted(v) for k, v in want.items()}
    got = {(r.entity_id, r.lang): list(r.suggestions)
           for r in jobs.recommend_entity_sections(spark, sf001, support, confidence).collect()}
    assert rules and want and got == want


def test_mining_jobs_default_to_the_presets():
    for job in (jobs.multilingual_rules, jobs.rules_with_lift, jobs.cross_language_rules, jobs.export_rules_json,
                jobs.recommend_entity_sections, jobs.dumps_to_multilingual_rules, jobs.mine_basket_files):
        defaults = inspect.signature(job).parameters
        assert (defaults["min_support"].default, defaults["min_confidence"].default) == MULTILINGUAL_PRESET
    for job in (jobs.single_language_rules, jobs.recommend_sections, jobs.titles_to_rules):
        defaults = inspect.signature(job).parameters
        assert (defaults["min_support"].default, defaults["min_confidence"].default) == SINGLE_LANGUAGE_PRESET
