"""Jobs from dump files, over two dump dates and on held-out headings, against answers written by hand or by brute force."""

from __future__ import annotations

import bz2
import json
from collections import defaultdict
from datetime import date

import pytest

from sectio.operators import align as al
from sectio.operators import entity as en
from sectio.operators import linking as ln
from sectio.operators import mining as mn
from sectio.operators import sections as sc
from sectio.operators import stats as st
from sectio.plans import jobs

# A made-up corpus: entity, then title and headings for each edition.
CORPUS = {
    "Q1": {
        "enwiki": ("Alder", ["Description", "Range", "References"]),
        "dewiki": ("Erle", ["Merkmale", "Verbreitung", "Weblinks"]),
        "frwiki": ("Aulne", ["Répartition"]),
    },
    "Q2": {"enwiki": ("Birch", ["Description", "Range", "Range"]), "dewiki": ("Birke", ["Merkmale", "Verbreitung"])},
    "Q3": {"enwiki": ("Cedar", ["Description", "Uses"]), "dewiki": ("Zeder", ["Merkmale"]), "frwiki": ("Cèdre", [])},
    "Q4": {"enwiki": ("Dogwood", ["Description"]), "dewiki": ("Hartriegel", ["Weblinks"])},
    None: {"enwiki": ("Orphan", ["Description"])},
}
ALIGNED = [
    ("enwiki", "dewiki", "DESCRIPTION", "MERKMALE", 3, 3),
    ("enwiki", "dewiki", "DESCRIPTION", "VERBREITUNG", 2, 3),
    ("enwiki", "dewiki", "RANGE", "MERKMALE", 2, 3),
    ("enwiki", "dewiki", "RANGE", "VERBREITUNG", 2, 3),
    ("enwiki", "frwiki", "DESCRIPTION", "RÉPARTITION", 1, 1),
    ("enwiki", "frwiki", "RANGE", "RÉPARTITION", 1, 1),
    ("dewiki", "frwiki", "MERKMALE", "RÉPARTITION", 1, 1),
    ("dewiki", "frwiki", "VERBREITUNG", "RÉPARTITION", 1, 1),
]


def page(number: int, title: str, headings: list[str], revision: int = 1) -> str:
    text = "".join(f"== {h} ==\nBody text.\n" for h in headings)
    return (
        f"<page>\n<title>{title}</title><ns>0</ns><id>{number}</id><revision><id>{revision}</id>"
        f"<timestamp>2016-12-0{revision}T00:00:00Z</timestamp><text>{text}</text></revision>\n</page>"
    )


def pages_of(wiki: str) -> list[tuple[int, str, list[str]]]:
    return [(n, *found[wiki]) for n, found in enumerate(CORPUS.values(), 1) if wiki in found]


def entity_lines() -> list[str]:
    found = {q: {wiki: {"title": title} for wiki, (title, _) in pages.items()} for q, pages in CORPUS.items() if q}
    return [json.dumps({"id": q, "sitelinks": links}) for q, links in found.items()]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    """A folder with the stop list, the entity lines and two dates of page records."""
    folder = str(tmp_path_factory.mktemp("tables"))
    stop = [("enwiki", "REFERENCES", "base"), ("dewiki", "WEBLINKS", "base")]
    spark.createDataFrame(stop, "wiki string, heading string, list string").write.parquet(f"{folder}/stop_headings.parquet")
    lines = list(enumerate(entity_lines()))
    spark.createDataFrame(lines, "line_no long, line string").write.parquet(f"{folder}/entity_lines.parquet")
    records = []
    for wiki in ("enwiki", "dewiki", "frwiki"):
        for number, title, headings in pages_of(wiki):
            records.append((date(2016, 12, 20), wiki, page(number, title, headings)))
            later = ["Habitat" if h == "Range" else h for h in headings]
            if title != "Zeder":
                records.append((date(2017, 9, 1), wiki, page(number, title, later)))
    rows = [(day, n, wiki, xml) for n, (day, wiki, xml) in enumerate(records)]
    frame = spark.createDataFrame(rows, "dump_date date, record_id long, wiki string, xml string")
    frame.write.parquet(f"{folder}/dated_dump_xml.parquet")
    return folder


def test_dump_files_to_alignment(spark, tables, tmp_path):
    dumps = {}
    for wiki in ("enwiki", "dewiki", "frwiki"):
        # Made-up damage: an older revision, a page cut short and one without its end come before each article.
        parts = ["<mediawiki>\n<siteinfo/>"]
        for number, title, headings in pages_of(wiki):
            whole = page(number, title, headings, revision=2)
            parts += [page(number, title, ["Old"]), whole[: len(whole) // 2], whole.removesuffix("</page>"), whole]
        dumps[wiki] = str(tmp_path / f"{wiki}.xml.bz2")
        (tmp_path / f"{wiki}.xml.bz2").write_bytes(bz2.compress("\n".join([*parts, "</mediawiki>"]).encode()))
    entities = tmp_path / "entities.json.bz2"
    entities.write_bytes(bz2.compress(("[\n" + ",\n".join(entity_lines()) + "\n]").encode()))
    aligned = jobs.dump_files_to_alignment(spark, tables, dumps, str(entities), 0.5)
    assert [tuple(r) for r in aligned.collect()] == ALIGNED
    folder = aligned.inputFiles()[0].rsplit("/", 2)[0]
    articles = spark.read.parquet(f"{folder}/articles")
    assert articles.count() == sum(len(p) for p in CORPUS.values())
    assert spark.read.parquet(f"{folder}/records").where("kind = 'invalid'").count() == 2 * articles.count()
    assert {r.reason for r in spark.read.parquet(f"{folder}/entity_quarantine").collect()} == {"bracket"}


def test_corpus_steps(spark):
    """Baskets, counts and matches of the corpus, written out by hand."""
    rows = [(n, wiki, *found) for n, p in enumerate(CORPUS.values()) for wiki, found in p.items() if found[1]]
    sections = spark.createDataFrame(rows, "page_id long, lang string, title string, sections array<string>")
    sections = sections.selectExpr("page_id", "lang", "title", "transform(sections, s -> upper(s)) as sections")
    titles = spark.createDataFrame(
        [(q, wiki, title) for q, p in CORPUS.items() if q for wiki, (title, _) in p.items()],
        "entity_id string, lang string, title string",
    )
    stop = spark.createDataFrame(
        [("enwiki", "REFERENCES", "base"), ("dewiki", "WEBLINKS", "base")], "wiki string, heading string, list string"
    )
    linked = ln.link_articles(sections, titles)
    baskets = en.build_entity_baskets(linked, stop)
    assert {r.entity_id: r.n_items for r in baskets.collect()} == {"Q1": 5, "Q2": 5, "Q3": 3}
    for threshold, entities in ((2, {"Q1", "Q2", "Q3"}), (3, set())):
        assert {r.entity_id for r in st.prune_rare(baskets, threshold, "entity_id").collect()} == entities
    aligned = al.align_sections(en.entity_sections(linked, stop), 0.5)
    best = {(r.source_lang, r.target_lang, r.source_section): r.target_section for r in al.best_heading_match(aligned).collect()}
    assert best["enwiki", "dewiki", "RANGE"] == "MERKMALE" and best["frwiki", "enwiki", "RÉPARTITION"] == "DESCRIPTION"
    mutual = al.mutual_heading_matches(aligned)
    assert {(r.section_a, r.section_b) for r in mutual.collect()} == {
        ("DESCRIPTION", "MERKMALE"), ("DESCRIPTION", "RÉPARTITION"), ("MERKMALE", "RÉPARTITION"),
    }
    concepts = al.heading_concepts(mutual).collect()
    assert {tuple(r) for r in concepts} == {
        (lang, section, "dewiki:MERKMALE", 3, 3)
        for lang, section in [("enwiki", "DESCRIPTION"), ("dewiki", "MERKMALE"), ("frwiki", "RÉPARTITION")]
    }


def test_concepts_follow_long_chains(spark):
    links = [("enwiki", "dewiki", f"E{i:03}", f"D{i + d:03}") for i in range(60) for d in (0, 1)]
    rows = al.heading_concepts(spark.createDataFrame(links, "lang_a string, lang_b string, section_a string, section_b string"))
    assert {(r.concept, r.n_sections, r.n_editions) for r in rows.collect()} == {("dewiki:D000", 121, 2)}
    assert rows.count() == 121


def test_alignment_between_two_dates(spark, tables):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in jobs.heading_alignment_stability(spark, tables, 0.5).collect()}
    pair = ("enwiki", "dewiki")
    assert got[*pair, "DESCRIPTION", "MERKMALE"] == ("kept", 3, 2, 3, 2)
    assert got[*pair, "RANGE", "MERKMALE"] == ("lost", 2, 0, 3, 2)
    assert got[*pair, "HABITAT", "MERKMALE"] == ("new", 0, 2, 3, 2)
    names = {"lost": "new", "new": "lost", "kept": "kept"}
    swapped = jobs.heading_alignment_stability(spark, tables, 0.5, (date(2017, 9, 1), date(2016, 12, 20))).collect()
    assert {tuple(r)[:4]: (names[r.status], r.freq_after, r.freq_before, r.n_baskets_after, r.n_baskets_before) for r in swapped} == got


def test_counts_below_the_threshold(spark):
    """A pair that only one table aligns is counted in the other one too."""
    def rows(n_both: int):
        found = [(i, lang, s) for i in range(10) for lang, s in (("enwiki", "A" if i < n_both else "X"), ("dewiki", "B"))]
        return spark.createDataFrame(found, "entity_id int, lang string, section string")
    got = {(r.section_a, r.section_b): tuple(r)[4:] for r in al.alignment_changes(rows(8), rows(1), 0.3).collect()}
    assert got == {("A", "B"): ("lost", 8, 1, 10, 10), ("X", "B"): ("new", 2, 9, 10, 10)}


def test_heading_renames(spark, tables):
    got = {tuple(r) for r in jobs.heading_renames(spark, tables).collect()}
    assert got == {("enwiki", "RANGE", 2, 0, "HABITAT", 2)}
    schema = "lang string, page_id int, sections array<string>"
    before = spark.createDataFrame([("e", 1, ["A", "B", "B"]), ("e", 2, ["A"]), ("e", 3, ["A"]), ("e", 4, ["A", "C"])], schema)
    after = spark.createDataFrame([("e", 1, ["Z", "Y"]), ("e", 2, ["Y", "Z"]), ("e", 3, ["A"]), ("e", 4, ["A"]), ("e", 5, ["Q"])], schema)
    assert {tuple(r) for r in sc.heading_renames(before, after).collect()} == {
        ("e", "A", 2, 2, "Y", 2), ("e", "B", 1, 0, "Y", 1), ("e", "C", 1, 0, None, 0),
    }


def test_basket_files_give_the_rules_of_their_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("e:A\td:B\r\ne:A\td:B\n\n".encode())
    (tmp_path / "b.txt").write_bytes("e:A\te:A\re:C\n".encode())
    # Five lines, one of them empty: a support of 0.4 asks for two.
    rules = jobs.mine_basket_files(spark, str(tmp_path), 0.4, 0.1, num_partitions=3).collect()
    assert {(*r.antecedent, *r.consequent, r.confidence) for r in rules} == {("e:A", "d:B", 2 / 3), ("d:B", "e:A", 1.0)}


def test_recommendations_on_hidden_headings(spark):
    baskets = [(i, sorted({"ABCDEFG"[(i * j + j) % 7] for j in range(1, 2 + i % 4)})) for i in range(40)] + [(40, [])]
    frame = spark.createDataFrame(baskets, "page_id long, items array<string>")
    support, confidence = 0.1, 0.2
    hits, cases = defaultdict(int), 0
    for fold in range(5):
        known = frame.where(f"page_id % 5 <> {fold}")
        rules = mn.association_rules(mn.frequent_itemsets(known, support), confidence).collect()
        for number, items in baskets:
            for hidden in items if number % 5 == fold else []:
                rest, best = set(items) - {hidden}, {}
                for rule in rules:
                    if set(rule.antecedent) <= rest and rule.y not in rest:
                        best[rule.y] = max(best.get(rule.y, 0), rule.confidence)
                ranked = sorted(best, key=lambda item: (-best[item], item))
                cases += 1
                for k in (1, 3, 5, 10):
                    hits[k] += hidden in ranked[:k]
    assert hits[1] and hits[1] < hits[3]
    got = mn.evaluate_recommendations(frame, support, confidence).collect()
    assert [tuple(r) for r in got] == [(k, cases, hits[k], hits[k] / cases) for k in (1, 3, 5, 10)]


def test_rules_of_several_folds_are_looked_up_without_broadcasting_baskets(spark, monkeypatch):
    # Made-up baskets, small enough for Spark to broadcast them by itself, and rules of two folds.
    baskets = spark.sql("select * from values (0L, array('A', 'B')), (1L, array('A')) t(page_id, items)")
    rules = spark.createDataFrame([(0, ["A"], "B", 0.5), (1, ["A"], "B", 0.4), (1, ["B", "A"], "C", 0.3)],
                                  "fold int, antecedent array<string>, item string, confidence double")
    monkeypatch.setattr(mn, "RULE_BROADCAST_LIMIT", 0)
    found = mn.applicable_rules(baskets, rules)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().sparkPlan().toString()
    rows = sorted((r.page_id, r.fold, r.item, r.confidence) for r in found.collect())
    assert rows == [(0, 0, "B", 0.5), (0, 1, "B", 0.4), (0, 1, "C", 0.3), (1, 0, "B", 0.5), (1, 1, "B", 0.4)]


def test_evaluation_without_baskets(spark):
    frame = spark.createDataFrame([(1, [])], "page_id long, items array<string>")
    assert [tuple(r) for r in mn.evaluate_recommendations(frame, 0.5, 0.5).collect()] == [(k, 0, 0, None) for k in (1, 3, 5, 10)]
