"""Damaged dump lines, itemset lines and page records, made up here, are set aside; none passes for a whole one."""

from __future__ import annotations

import bz2

import pytest

from sectio.sources import entities as ent
from sectio.sources import pages as pg
from sectio.sources import saved as sv

ENTITY = '{"id":"Q1","sitelinks":{"enwiki":{"title":"A"},"dewiki":{"title":"B"}}}'
ITEMSET = '{"items":["enwiki:A","dewiki:B"],"freq":3}'
AFTER = ["]", "] rubbish", "],", "}", " x", ",{}", ',{"_end":"1"}', '],{"_end":"1"}]']
PAGE = (
    "<page><title>A</title><ns>0</ns><id>1</id><revision><id>2</id><timestamp>2020-01-01T00:00:00Z</timestamp>"
    "<text>x</text></revision>{}</page>"
)


def test_text_after_an_entity(spark):
    lines = [ENTITY, ENTITY + ",", f" {ENTITY} "] + [ENTITY + a for a in AFTER]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    bad = {r.line_no: r.reason for r in ent.quarantine_entity_lines(rows).collect()}
    assert bad == {i: "invalid_json" for i in range(3, len(lines))}
    assert [r.entity_id for r in ent.import_entity_links(rows).collect()] == ["Q1"]


def test_text_after_an_itemset(spark):
    lines = [ITEMSET, f"{ITEMSET} "] + [ITEMSET + a for a in [*AFTER, ","]]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    assert [r.line_no for r in sv.read_itemset_lines(rows).orderBy("line_no").collect()] == [0, 1]
    assert sv.invalid_itemset_lines(rows).count() == len(AFTER) + 1


@pytest.mark.parametrize("inside,valid", [("", True), ("<!-- x -->", True), ("</r>", False), ("</page><page>", False), ("</page>", False),
                                          ("</page></r>", False), ("<end>1</end>", True)])
def test_page_records_end_where_they_say(spark, tmp_path, inside, valid):
    xml = PAGE.format(inside)
    records = spark.createDataFrame([(1, "enwiki", f"<mediawiki>{xml}</mediawiki>")], "record_id long, wiki string, xml string")
    assert pg.import_xml_articles(records).count() == valid
    assert pg.quarantine_page_records(records).count() == 1 - valid
    if inside != "</page><page>":
        # As part of a dump file, the record is just as valid, and so is the one after it.
        path = tmp_path / "dump.xml.bz2"
        path.write_bytes(bz2.compress(f"<mediawiki>\n{xml}\n{PAGE.format('')}\n</mediawiki>".encode()))
        assert pg.import_xml_articles(pg.read_page_dump(spark, str(path), "enwiki")).count() == 1 + valid
