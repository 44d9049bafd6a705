"""Operator tests on small inputs built here; all titles, headings and ids are made up for the tests."""

from __future__ import annotations

import itertools
import json
import math
import xml.etree.ElementTree as ET
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from sectio.functions.text import inline_headings, line_headings
from sectio.operators import align as al
from sectio.operators import common as cm
from sectio.operators import mining as mn
from sectio.operators import stats as st
from sectio.operators import titles as tt
from sectio.session import run_folder
from sectio.sources import entities as ent
from sectio.sources import pages as pg
from sectio.sources import saved as sv
from sectio.sources import writers as wr

HEADING_CASES = [
    ("==A==\n\n==B==", ["A", "B"], ["A", "B"]),
    ("==A==\n==B==\n==C==", ["A", "C"], ["A", "B", "C"]),
    ("===Sub===\n== Top ==", ["TOP"], ["TOP"]),
    ("if x == y == z", ["Y"], []),
    ("==a=b==", [], []),
    ("== Größe ==\nx\n==Größe==", ["GRÖSSE", "GRÖSSE"], ["GRÖSSE", "GRÖSSE"]),
    ("== [[Oak]] ==", ["[[OAK]]"], ["[[OAK]]"]),
    ("== ==", [], []),
    ("== Tab\t==\r\n==Next==  \r\nbody", ["TAB", "NEXT"], ["TAB", "NEXT"]),
    ("==A==\r==B==", ["A"], ["A", "B"]),
]


def test_heading_modes(spark):
    rows = [(i, t) for i, (t, _, _) in enumerate(HEADING_CASES)] + [(len(HEADING_CASES), None)]
    df = spark.createDataFrame(rows, "i int, text string")
    got = {r.i: (r.inline, r.line) for r in df.select("i", inline_headings("text").alias("inline"),
                                                      line_headings("text").alias("line")).collect()}
    for i, (_, inline, line) in enumerate(HEADING_CASES):
        assert got[i] == (inline, line), HEADING_CASES[i][0]
    assert got[len(HEADING_CASES)] == (None, None)


def test_title_baskets(spark):
    rows = [
        (1, "History\t[[History]]\t''Career''\tReferences"),
        (2, "A\t1900\t2017\t2018\t1899"),
        (3, "'''Bold'''\t{{Infobox}}"),
        (4, "Life\t References"),
        (5, "See also\tExternal links"),
        (6, None),
        (7, "  \tx\t\t x  "),
    ]
    df = spark.createDataFrame(rows, "page_id long, sections string").withColumn("title", F.lit("t"))
    got = {r.page_id: r.items for r in tt.build_title_baskets(df).collect()}
    assert got == {
        1: ["HISTORY", "CAREER"],
        2: ["2018", "1899"],
        3: ["'BOLD'", "INFOBOX"],
        4: ["LIFE", " REFERENCES"],
        5: [],
        7: [" X"],
    }


# Entity dump lines written for this test, with the broken shapes real dumps have.
ENTITY_LINES = [
    "[",
    '{"id":"Q1","sitelinks":{"enwiki":{"title":"Alder"},"dewiki":{"title":"Erle"}}},',
    '{"id":"Q2","sitelinks":{"enwiki":{"title":"Solo"},"jawiki":{"title":"Soro"}}},',
    '{"id":"Q3","sitelinks":[]},',
    '{"id":"P4"},',
    '{"id":"Q5","sitelinks":{"enwiki":{"title":"Half"},"dewiki":{}}},',
    '{"id":"Q6","sitelinks":{"enwiki":{"title":"Cut',
    "",
    '{"id":"Q7","sitelinks":{"frwiki":{"title":"Orme"},"eswiki":{"title":"Olmo\\u00e9"}}}',
    '{"id":"Q7","sitelinks":{"frwiki":{"title":"Orme"},"eswiki":{"title":"Olmoé"}}},',
    '{"id":5,"sitelinks":{"enwiki":{"title":"N"},"dewiki":{"title":"M"}}},',
    '{"x":1},',
    "]",
]


def test_entity_dump(spark):
    df = spark.createDataFrame(list(enumerate(ENTITY_LINES)), "line_no long, line string")
    links = {(r.entity_id, r.enwiki, r.dewiki, r.frwiki, r.eswiki) for r in ent.import_entity_links(df).collect()}
    assert links == {
        ("Q1", "Alder", "Erle", None, None),
        ("Q5", "Half", None, None, None),
        ("Q7", None, None, "Orme", "Olmoé"),
    }
    assert ent.import_entity_links(df).count() == 3
    reasons = {r.line_no: r.reason for r in ent.quarantine_entity_lines(df).collect()}
    assert reasons == {0: "bracket", 6: "invalid_json", 7: "blank", 10: "no_id", 11: "no_id", 12: "bracket"}
    dup = {(r.entity_id, r.n_lines, r.n_variants) for r in ent.duplicate_entity_ids(df).collect()}
    assert dup == {("Q7", 2, 2)}


# Page records written for this test: a header around a page, a redirect, a talk
# page, an empty text element, escaped entities and a truncated record.
XML_RECORDS = [
    (1, "enwiki", "<mediawiki><siteinfo/>\n  <page><title> Alder </title><ns>0</ns><id>1</id><revision><id>10</id>"
                  "<timestamp>2016-12-01T10:00:00Z</timestamp><text xml:space=\"preserve\">a &amp; b&#13;\n"
                  "==H==</text></revision></page>"),
    (2, "enwiki", "<page><title>Alnus</title><ns>0</ns><id>2</id><redirect title=\"Alder\" /><revision><id>20</id>"
                  "<timestamp>2016-12-01T10:00:00Z</timestamp><text>x</text></revision></page>"),
    (3, "enwiki", "<page><title>Talk:Alder</title><ns>1</ns><id>3</id><revision><id>30</id>"
                  "<timestamp>2016-12-01T10:00:00Z</timestamp><text>x</text></revision></page>"),
    (4, "dewiki", "<page><title>007</title><ns>0</ns><id>4</id><revision><id>40</id>"
                  "<timestamp>2016-12-01T10:00:00Z</timestamp><text xml:space=\"preserve\" /></revision></page>\n</mediawiki>"),
    (5, "dewiki", "<page><title>Cut</title><ns>0</ns><id>5</id><revision><id>50</id><timestamp>2016-12-01T10:00:00Z"),
    (6, "dewiki", "no page here"),
    (7, "dewiki", "<page><title>&lt;q&gt; &quot;x&quot;</title><ns>0</ns><id>7</id><revision><id>70</id>"
                  "<timestamp>2001-01-01T00:00:00Z</timestamp><text>t</text></revision></page>"),
]


def _python_decode(xml: str):
    i, j = xml.find("<page>"), xml.rfind("</page>")
    if i < 0 or j < i:
        return None
    try:
        el = ET.fromstring(xml[i:j + 7])
    except ET.ParseError:
        return None
    rev = el.find("revision")
    if any(el.find(c) is None for c in ("title", "ns", "id", "revision")) or rev.find("id") is None \
            or rev.find("timestamp") is None:
        return None
    return el


def test_xml_records_match_elementtree(spark):
    df = spark.createDataFrame(XML_RECORDS, "record_id long, wiki string, xml string")
    got = {r.record_id: r for r in pg.import_xml_articles(df).collect()}
    expected = {}
    for rid, wiki, xml in XML_RECORDS:
        el = _python_decode(xml)
        if el is None or el.find("ns").text != "0" or el.find("redirect") is not None:
            continue
        expected[rid] = (wiki, int(el.find("id").text), el.find("title").text, el.find("revision/text").text or None)
    assert {k: (v.lang, v.page_id, v.title, v.text) for k, v in got.items()} == expected
    bad = {r.record_id for r in pg.quarantine_page_records(df).collect()}
    assert bad == {rid for rid, _, xml in XML_RECORDS if _python_decode(xml) is None}


def _brute_itemsets(baskets, min_support):
    n = len(baskets)
    need = math.ceil(min_support * n)
    counts = Counter()
    for b in baskets:
        items = sorted(set(b))
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(items, k):
                counts[combo] += 1
    return {k: v for k, v in counts.items() if v >= need}


# Baskets made up for the test, including an empty one and a repeated item.
MINING_BASKETS = [["H", "G", "E"], ["H", "G"], ["H", "G", "G"], ["H", "E"], ["G"], []]


def test_itemsets_and_rules_match_brute_force(spark):
    df = spark.createDataFrame([(b,) for b in MINING_BASKETS], "items array<string>")
    itemsets = mn.frequent_itemsets(df, 0.3)
    got = {tuple(r.items): r.freq for r in itemsets.collect()}
    assert got == _brute_itemsets(MINING_BASKETS, 0.3) == {
        ("H",): 4, ("G",): 4, ("E",): 2, ("G", "H"): 3, ("E", "H"): 2}
    rules = {(tuple(r.antecedent), r.consequent[0]): r.confidence
             for r in mn.association_rules(itemsets, 0.5).collect()}
    assert rules == {(("E",), "H"): 1.0, (("G",), "H"): 0.75, (("H",), "G"): 0.75, (("H",), "E"): 0.5}
    lifted = {(tuple(r.antecedent), r.consequent[0]): (r.support, r.lift)
              for r in mn.rules_with_lift(mn.association_rules(itemsets, 0.5), itemsets, 6).collect()}
    assert lifted[(("E",), "H")] == pytest.approx((2 / 6, 1.0 / (4 / 6)))


def test_token_pairs_equal_size_two_itemsets(spark, sf001):
    baskets = sv.read_basket_lines(spark.read.parquet(f"{sf001}/basket_lines.parquet"))
    pairs = {(r.item_a, r.item_b): r.freq for r in mn.frequent_token_pairs(baskets, 0.02).collect()}
    sets = {tuple(r.items): r.freq for r in mn.frequent_itemsets(baskets, 0.02).where("size = 2").collect()}
    assert pairs == sets and pairs


def test_salted_pairs_split_hot_keys(spark):
    # one hot key with 30 rows and a cold one with 3, salt target 4
    rows = [("hot", f"s{i:02d}", i) for i in range(30)] + [("cold", f"c{i}", i) for i in range(3)]
    df = spark.createDataFrame(rows, "k string, v string, o int")
    pairs = cm.salted_self_pairs(df, "k", ["v"], "o", salt_target=4)
    got = Counter((r.k, r.v_a, r.v_b) for r in pairs.collect())
    expected = Counter((k, a, b) for k, grp in (("hot", rows[:30]), ("cold", rows[30:]))
                       for (_, a, oa), (_, b, ob) in itertools.product(grp, grp) if oa < ob)
    assert got == expected


def test_global_rank_is_dense_and_ordered(spark):
    df = spark.createDataFrame([(f"i{i % 37}", i % 5) for i in range(37)], "item string, c int").distinct()
    ranked = cm.global_rank(df.repartition(5), [F.desc("c"), F.asc("item")])
    got = [(r.rank, r.c, r.item) for r in ranked.collect()]
    expected = sorted(((-r.c, r.item) for r in df.collect()))
    assert sorted(got) == [(i + 1, -c, item) for i, (c, item) in enumerate(expected)]


def test_alignment_golden_corpus(spark):
    # A small corpus with known alignments; N differs per edition pair.
    rows = [
        ("Q1", "enwiki", "DESCRIPTION"), ("Q1", "enwiki", "RANGE"), ("Q1", "dewiki", "MERKMALE"),
        ("Q1", "dewiki", "VERBREITUNG"), ("Q1", "frwiki", "RÉPARTITION"),
        ("Q2", "enwiki", "DESCRIPTION"), ("Q2", "enwiki", "RANGE"), ("Q2", "enwiki", "RANGE"),
        ("Q2", "dewiki", "MERKMALE"), ("Q2", "dewiki", "VERBREITUNG"),
        ("Q3", "enwiki", "DESCRIPTION"), ("Q3", "enwiki", "USES"), ("Q3", "dewiki", "MERKMALE"),
    ]
    df = spark.createDataFrame(rows, "entity_id string, lang string, section string")
    got = [tuple(r) for r in al.align_sections(df, 0.5).collect()]
    assert got == [
        ("enwiki", "dewiki", "DESCRIPTION", "MERKMALE", 3, 3),
        ("enwiki", "dewiki", "DESCRIPTION", "VERBREITUNG", 2, 3),
        ("enwiki", "dewiki", "RANGE", "MERKMALE", 2, 3),
        ("enwiki", "dewiki", "RANGE", "VERBREITUNG", 2, 3),
        ("enwiki", "frwiki", "DESCRIPTION", "RÉPARTITION", 1, 1),
        ("enwiki", "frwiki", "RANGE", "RÉPARTITION", 1, 1),
        ("dewiki", "frwiki", "MERKMALE", "RÉPARTITION", 1, 1),
        ("dewiki", "frwiki", "VERBREITUNG", "RÉPARTITION", 1, 1),
    ]
    totals = {(r.lang_a, r.lang_b): r.n_baskets for r in al.language_pair_totals(df).collect()}
    assert len(totals) == 21 and totals[("enwiki", "dewiki")] == 3 and totals[("enwiki", "itwiki")] == 0


def test_alignment_equals_pair_itemsets(spark, sf001):
    from sectio.plans import jobs
    es = jobs.entity_sections_table(spark, sf001)
    aligned = {(r.section_a, r.section_b): r.freq
               for r in al.align_sections(es, 0.05).where("lang_a = 'enwiki' AND lang_b = 'dewiki'").collect()}
    sets = mn.frequent_itemsets(al.pair_baskets(es, "enwiki", "dewiki"), 0.05).where("size = 2").collect()
    cross = {}
    for r in sets:
        a, b = r.items
        if a.split(":", 1)[0] != b.split(":", 1)[0]:
            en_tok, de_tok = (a, b) if a.startswith("enwiki:") else (b, a)
            cross[(en_tok.split(":", 1)[1], de_tok.split(":", 1)[1])] = r.freq
    assert aligned == cross and aligned


def _prune_by_hand(baskets: dict[int, list[str]], t: int) -> tuple[dict[int, list[str]], int]:
    rounds = 0
    while True:
        rounds += 1
        counts = Counter(x for items in baskets.values() for x in items)
        nxt = {}
        for k, items in baskets.items():
            kept = [x for x in items if counts[x] > t]
            if len({x.split(":", 1)[0] for x in kept}) >= 2:
                nxt[k] = sorted(kept)
        if nxt == {k: sorted(v) for k, v in baskets.items()}:
            return nxt, rounds
        baskets = nxt


@pytest.mark.parametrize("threshold", [2, 5, 10])
def test_prune_to_fixpoint_matches_brute_force(spark, sf001, threshold):
    baskets = sv.read_basket_lines(spark.read.parquet(f"{sf001}/basket_lines.parquet"))
    start = {r.line_no: list(r.items) for r in baskets.collect()}
    want, want_rounds = _prune_by_hand(start, threshold)
    rows = st.prune_to_fixpoint(baskets, threshold).collect()
    assert {r.line_no: list(r.items) for r in rows} == want
    assert {r.rounds for r in rows} <= {want_rounds}
    assert all(r.n_items == len(r.items) for r in rows)
    again = st.prune_rare(st.prune_to_fixpoint(baskets, threshold).select("line_no", "items"), threshold)
    assert {r.line_no: list(r.items) for r in again.collect()} == want


def test_sinks_round_trip(spark):
    # Items with quotes, backslashes, colons, tabs and Persian text, made up for the test.
    items = [["enwiki:SAY \"HI\"", "fawiki:منابع", "dewiki:A\\B"], ["nlwiki:X:Y\tZ"], []]
    df = spark.createDataFrame([(i, b, 3 + i) for i, b in enumerate(items)], "line_no long, items array<string>, freq long")
    folder = run_folder(spark, "sink-test")
    wr.write_baskets(df, f"{folder}/baskets")
    back = spark.read.text(f"{folder}/baskets").select(F.monotonically_increasing_id().alias("line_no"),
                                                       F.col("value").alias("line"))
    got = sorted(tuple(r.items) for r in sv.read_basket_lines(back).collect())
    assert got == sorted(tuple(x.replace("\t", " ") for x in b) for b in items)
    wr.write_itemsets(df.where("size(items) > 0"), f"{folder}/itemsets")
    lines = spark.read.text(f"{folder}/itemsets").select(F.monotonically_increasing_id().alias("line_no"),
                                                         F.col("value").alias("line"))
    parsed = sorted((tuple(json.loads(r.line)["items"]), json.loads(r.line)["freq"]) for r in lines.collect())
    assert parsed == sorted((tuple(b), 3 + i) for i, b in enumerate(items) if b)
    assert sorted((tuple(r.items), r.freq) for r in sv.read_itemset_lines(lines).collect()) == parsed


def test_itemset_lines_validity(spark):
    # Saved lines made up for the test; the unescaped ones are invalid JSON.
    lines = [
        '{"items": ["enwiki:A", "dewiki:B"], "freq": 5}',
        '{"items": ["enwiki:SAY "HI"", "dewiki:B"], "freq": 5}',
        '{"items": ["enwiki:A\\B"], "freq": 2}',
        '{"items": ["enwiki:A"], "freq": 2.5}',
        '{"items": ["enwiki:A", 3], "freq": 2}',
        '{"items": [], "freq": 1}',
        '{"items": ["x"], "freq": 1} trailing',
        '{"items": ["enwiki:\\u00e9"], "freq": 7}',
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = {r.line_no: (r.items, r.freq, r.size) for r in sv.read_itemset_lines(df).collect()}
    assert got == {0: (["enwiki:A", "dewiki:B"], 5, 2), 5: ([], 1, 0), 7: (["enwiki:é"], 7, 1)}
    con = duckdb.connect()
    assert con.execute("SELECT 1").fetchone() == (1,)


def test_cross_language_pairs_orientation(spark):
    rows = [(1, ["eswiki:B", "enwiki:A"], 3), (2, ["enwiki:A", "eswiki:B"], 5), (3, ["jawiki:C", "dewiki:D"], 2),
            (4, ["dewikivoyage:E", "dewiki:E"], 1), (5, ["enwiki:A", "enwiki:B"], 9)]
    df = spark.createDataFrame(rows, "line_no long, items array<string>, freq long").withColumn("size", F.size("items"))
    got = [tuple(r) for r in mn.cross_language_pairs(df).collect()]
    assert got == [("enwiki", "A", "eswiki", "B", 5), ("dewiki", "D", "jawiki", "C", 2),
                   ("dewiki", "E", "dewikivoyage", "E", 1)]


def _xml_dump(n_pages: int) -> str:
    # A made-up dump: header, n pages (every 7th a redirect, every 5th in namespace 1), footer.
    parts = ['<mediawiki xmlns="http://example.org/export"><siteinfo><sitename>Test</sitename></siteinfo>\n']
    for i in range(n_pages):
        ns = 1 if i % 5 == 0 else 0
        redirect = '<redirect title="Elsewhere" />' if i % 7 == 0 else ""
        parts.append(
            f"  <page>\n    <title>Page {i} &amp; co</title>\n    <ns>{ns}</ns>\n    <id>{i + 1}</id>\n    {redirect}\n"
            f"    <revision><id>{1000 + i}</id><timestamp>2017-03-01T00:00:00Z</timestamp>"
            f"<text>== Heading {i % 13} ==\nbody {i}</text></revision>\n  </page>\n"
        )
    parts.append("</mediawiki>\n")
    return "".join(parts)


def test_page_dump_splits_across_tasks(spark, tmp_path):
    import bz2
    n = 3000
    path = tmp_path / "dump.xml.bz2"
    path.write_bytes(bz2.compress(_xml_dump(n).encode("utf-8"), compresslevel=1))
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        records = pg.read_page_dump(spark, str(path), "enwiki")
        assert records.rdd.getNumPartitions() > 1
        articles = pg.import_xml_articles(records).select("page_id", "title").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    want = {i + 1: f"Page {i} & co" for i in range(n) if i % 5 != 0 and i % 7 != 0}
    assert {r.page_id: r.title for r in articles} == want and len(articles) == len(want)


def test_entity_dump_file(spark, tmp_path):
    import bz2
    # Made-up entity lines in the dump's one-entity-per-line layout.
    lines = ["["] + [
        json.dumps({"id": f"Q{i}", "sitelinks": {"enwiki": {"title": f"T{i}"}, "dewiki": {"title": f"D{i}"}}}) + ","
        for i in range(500)
    ] + ["]"]
    path = tmp_path / "entities.json.bz2"
    path.write_bytes(bz2.compress("\n".join(lines).encode("utf-8")))
    links = ent.import_entity_links(ent.read_entity_dump(spark, str(path)))
    got = {r.entity_id: (r.enwiki, r.dewiki) for r in links.collect()}
    assert got == {f"Q{i}": (f"T{i}", f"D{i}") for i in range(500)}


def test_link_saved_sections_equals_link_articles(spark, sf001):
    from sectio.plans import jobs
    from sectio.operators import linking as ln
    saved = jobs.build_section_table(spark, sf001)
    path = __import__("os").path.dirname(saved.inputFiles()[0].removeprefix("file:"))
    titles = jobs.titles_table(spark, sf001)
    got = ln.link_saved_sections(spark, path, titles)
    want = ln.link_articles(saved, titles)
    assert got.columns == want.columns
    rows = sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in got.collect())
    assert rows and rows == sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in want.collect())


def test_a_count_of_one_makes_every_subset_frequent(spark):
    small = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "b", "c"]), (3, [])], "line_no long, items array<string>")
    got = {tuple(r.items): r.freq for r in mn.frequent_itemsets(small, 0.1).collect()}
    assert got == {("a",): 2, ("b",): 2, ("c",): 1, ("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1, ("a", "b", "c"): 1}


def test_entity_lines_hold_one_object_and_nothing_else(spark):
    # Made-up dump lines, broken on purpose.
    lines = {
        '{"id":"Q1","sitelinks":{"enwiki":"X","dewiki":{"title":"B"},"frwiki":{"title":"C"}}}': ("Q1", 3, None, "B", None),
        '{"id":"Q2"} {"x":1}': (None, None, None, None, "invalid_json"),
        '{"id":"Q3"}}': (None, None, None, None, "invalid_json"),
        '{"id":"Q1" "x":1}': (None, None, None, None, "invalid_json"),
        '{"x":1},': (None, None, None, None, "no_id"),
        '{"id":"Q5","sitelinks":[]},': ("Q5", 0, None, None, None),
    }
    df = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = ent.decoded_entity_rows(df).select("line_no", "entity_id", "n_listed", "enwiki", "dewiki", "reason").collect()
    assert [tuple(r)[1:] for r in sorted(got)] == list(lines.values())


def test_page_records_hold_one_page_and_keep_its_text(spark):
    def page(text):
        revision = f"<revision><id>5</id><timestamp>2020-01-01T00:00:00Z</timestamp>{text}</revision>"
        return f"<page><title>T</title><ns>0</ns><id>1</id>{revision}</page>"

    # Made-up page records, some broken on purpose.
    records = [page('<text xml:space="preserve">  </text>'), page("<text>a<!-- c -->b</text>"), page("<text />"),
               page("<text>x</text>") + " junk " + page("<text>y</text>"), page("<text>x</text>")[:-20]]
    df = spark.createDataFrame([(i, "enwiki", r) for i, r in enumerate(records)], "record_id long, wiki string, xml string")
    got = {r.record_id: (r.kind, r.text) for r in pg.sort_page_records(df).collect()}
    assert got == {0: ("article", "  "), 1: ("article", "ab"), 2: ("article", None), 3: ("invalid", None), 4: ("invalid", None)}


def test_command_line_runs_a_job(spark, sf0001, tmp_path):
    from sectio import cli
    assert "align_sections" in cli.job_names() and "heading_statistics" in cli.job_names()
    out = str(tmp_path / "stats")
    cli.main(["heading_statistics", sf0001, out])
    from sectio.plans import jobs
    want = sorted(tuple(r) for r in jobs.heading_statistics(spark, sf0001).collect())
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == want


def test_inline_headings_match_python_regex_on_random_text(spark):
    import random
    import re
    # Random strings over an alphabet of heading markup, line breaks, Unicode
    # spaces and case-mapping letters, made up for the test.
    alphabet = ["=", "==", "===", "a", "B", " ", "\t", "\n", "\r", "\r\n", "ß", " ", " ", "\x1c", "x y"]
    rnd = random.Random(7)
    texts = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 40))) for _ in range(600)]
    pattern = re.compile(r"(^|[^=])==([^=\n\r]+)==([^=]|$)")

    def by_hand(t: str) -> list[str]:
        return [h for h in (m[1].strip().upper() for m in pattern.findall(t)) if h]

    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = {r.i: list(r.h) for r in df.select("i", inline_headings("text").alias("h")).collect()}
    bad = [(texts[i], got[i], by_hand(texts[i])) for i in range(len(texts)) if got[i] != by_hand(texts[i])]
    assert not bad, bad[:3]


def _recommend_by_hand(baskets: dict, rules: list[tuple[list[str], str]]) -> dict:
    out = {}
    for k, items in baskets.items():
        have = set(items)
        out[k] = sorted({y for ante, y in rules if set(ante) <= have} - have)
    return out


def test_recommend_sections_small(spark):
    # Made-up baskets and rules, with a repeated item, an empty basket and a rule whose consequent is present.
    baskets = {1: ["A", "B", "B"], 2: ["A"], 3: [], 4: ["B", "C"], 5: ["A", "B", "C"]}
    rules = [(["A"], "B"), (["A", "B"], "C"), (["B"], "D"), (["C", "B"], "E"), (["Z"], "A")]
    bdf = spark.createDataFrame(list(baskets.items()), "page_id long, items array<string>")
    rdf = spark.createDataFrame([(a, [y], 0.5) for a, y in rules],
                                "antecedent array<string>, consequent array<string>, confidence double")
    got = {r.page_id: (list(r.suggestions), r.n_suggestions) for r in mn.recommend_sections(bdf, rdf).collect()}
    want = _recommend_by_hand(baskets, rules)
    assert got == {k: (v, len(v)) for k, v in want.items()}


def test_recommendations_never_broadcast_the_baskets(spark, monkeypatch):
    # Made-up baskets and rules. The baskets are small enough for Spark to broadcast them by itself.
    baskets = {1: ["A", "B"], 2: ["A"], 3: ["D"], 4: ["B", "C"]}
    rules = [(["A"], "B"), (["A", "B"], "C"), (["B"], "D")]
    bdf = spark.sql(f"select * from values {', '.join(f'({k}L, array({str(v)[1:-1]}))' for k, v in baskets.items())} t(page_id, items)")
    rdf = spark.createDataFrame([(a, [y], 0.5) for a, y in rules],
                                "antecedent array<string>, consequent array<string>, confidence double")
    for limit, broadcasts in ((100, 1), (0, 0)):
        monkeypatch.setattr(mn, "RULE_BROADCAST_LIMIT", limit)
        found = mn.recommend_sections(bdf, rdf)
        assert found._jdf.queryExecution().sparkPlan().toString().count("BroadcastHashJoin") == broadcasts
        assert {r.page_id: list(r.suggestions) for r in found.collect()} == _recommend_by_hand(baskets, rules)


def test_recommend_sections_matches_brute_force(spark, sf001):
    from sectio.plans import jobs
    baskets = {r.page_id: list(r.items) for r in jobs.title_baskets(spark, sf001).collect()}
    rules = [(list(r.antecedent), r.consequent[0]) for r in jobs.single_language_rules(spark, sf001, 0.01, 0.1).collect()]
    got = {r.page_id: list(r.suggestions) for r in jobs.recommend_sections(spark, sf001, 0.01, 0.1).collect()}
    assert rules and got == _recommend_by_hand(baskets, rules)


def _align_by_hand(baskets: dict, min_support: float) -> set:
    from sectio.settings import EDITIONS
    rank = {e: i for i, e in enumerate(EDITIONS)}
    per = {}
    for k, items in baskets.items():
        d = {}
        for tok in items:
            if ":" not in tok:
                continue
            lang, sec = tok.split(":", 1)
            if lang in rank:
                d.setdefault(lang, set()).add(sec)
        per[k] = d
    out = set()
    for a in EDITIONS:
        for b in EDITIONS:
            if rank[a] >= rank[b]:
                continue
            both = [d for d in per.values() if a in d and b in d]
            need = math.ceil(float(min_support) * len(both))
            counts = Counter((x, y) for d in both for x in d[a] for y in d[b])
            out |= {(a, b, x, y, c, len(both)) for (x, y), c in counts.items() if c >= need}
    return out


@pytest.mark.parametrize("threshold,support", [(2, 0.05), (5, 0.02)])
def test_align_pruned_baskets_matches_brute_force(spark, sf001, threshold, support):
    from sectio.plans import jobs
    start = {r.line_no: list(r.items) for r in jobs.saved_baskets(spark, sf001).collect()}
    pruned, _ = _prune_by_hand(start, threshold)
    want = _align_by_hand(pruned, support)
    got = {tuple(r) for r in jobs.align_pruned_baskets(spark, sf001, threshold, support).collect()}
    assert want and got == want
