"""Streamed tables take in late, repeated and reordered rows without keeping state beside the tables.

All pages and entity lines are made up for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime

from sectio.streaming import jobs as sj


def _page(wiki, page, revision, text):
    return (wiki, page, 0, f"T{page}", None, revision, datetime(2020, 1, revision), text)


def _entity(number):
    links = {w: {"title": f"T{number}"} for w in ("enwiki", "dewiki")}
    return (number, json.dumps({"id": f"Q{number}", "sitelinks": links}))


def _arrive(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))


def test_alignment_needs_no_state_beside_its_tables(spark, tmp_path):
    stop = spark.createDataFrame([], "wiki string, heading string, list string")
    runs = [
        ([_page("enwiki", 1, 5, "==New=="), _page("dewiki", 1, 1, "==Alt=="), _page("enwiki", 2, 1, "==New==")], [1, 2]),
        # An older revision comes late, a newer one replaces a stored one, and a page loses its headings.
        ([_page("enwiki", 1, 2, "==Old=="), _page("dewiki", 1, 3, "==Neu=="), _page("dewiki", 2, 1, "==Neu==")], [2, 1]),
        ([_page("enwiki", 2, 4, "none"), _page("enwiki", 1, 5, "==New==")], [1]),
    ]
    found = []
    for pages, entities in runs:
        _arrive(spark, pages, sj.PAGES_SCHEMA, tmp_path / "pages")
        _arrive(spark, [_entity(n) for n in entities], sj.ENTITY_LINES_SCHEMA, tmp_path / "lines")
        out = sj.stream_alignment(spark, str(tmp_path / "pages"), str(tmp_path / "lines"), stop, str(tmp_path / "out"),
                                  str(tmp_path / "checkpoint"), min_support=0.5)
        found.append([tuple(r) for r in out.collect()])
    pair = ("enwiki", "dewiki", "NEW")
    assert found == [[(*pair, "ALT", 1, 1)], [(*pair, "NEU", 2, 2)], [(*pair, "NEU", 1, 1)]]
    assert list((tmp_path / "checkpoint").glob("*/offsets")) and not list((tmp_path / "checkpoint").glob("*/state"))


def test_links_that_arrive_again_are_listed_once(spark, tmp_path):
    for entities in ([1, 2, 2], [2, 3]):
        _arrive(spark, [_entity(n) for n in entities], sj.ENTITY_LINES_SCHEMA, tmp_path / "lines")
        links = sj.stream_entity_links(spark, str(tmp_path / "lines"), str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    assert sorted(r.entity_id for r in links.collect()) == ["Q1", "Q2", "Q3"]
