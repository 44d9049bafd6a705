"""Stored tables with merges by key: latest rows, interrupted writes and untouched buckets."""

from __future__ import annotations

import random

import pytest

from sectio.streaming import keyed

SCHEMA = "lang string, page long, revision long, text string"


def _stored(spark, root):
    rows = [tuple(r) for r in keyed.read_rows(spark, root, SCHEMA).collect()]
    assert len(rows) == len({r[:2] for r in rows})
    return {r[:2]: r[2:] for r in rows}


def _files(root):
    return {p: p.stat().st_mtime_ns for p in root.rglob("part-*")}


def test_merges_in_any_order_keep_the_latest_row(spark, tmp_path):
    rng = random.Random(3)
    rows = [(rng.choice(["enwiki", "dewiki", None]), rng.randrange(30), n, f"text {n}") for n in range(200)]
    want = {r[:2]: r[2:] for r in rows}
    rng.shuffle(rows)
    batches = [rows[:90], rows[90:120], [], rows[:90], rows[120:]]
    for version, batch in enumerate(batches):
        keyed.merge(spark, str(tmp_path), spark.createDataFrame(batch, SCHEMA), ["lang", "page"], version, ["revision"], 4)
    assert _stored(spark, str(tmp_path)) == want
    # Without an order the batch wins, and a tie keeps the stored row.
    key = rows[0][:2]
    keyed.merge(spark, str(tmp_path), spark.createDataFrame([(*key, want[key][0], "tie")], SCHEMA), ["lang", "page"], 5, ["revision"])
    assert _stored(spark, str(tmp_path)) == want
    keyed.merge(spark, str(tmp_path), spark.createDataFrame([(*key, -1, "older")], SCHEMA), ["lang", "page"], 6)
    assert _stored(spark, str(tmp_path)) == want | {key: (-1, "older")}


def test_a_small_batch_leaves_other_buckets_untouched(spark, tmp_path):
    every = spark.range(400).selectExpr("'enwiki' lang", "id page", "1L revision", "'a' text")
    keyed.merge(spark, str(tmp_path), every, ["lang", "page"], 1, buckets=16)
    before = _files(tmp_path)
    keyed.merge(spark, str(tmp_path), every.limit(1), ["lang", "page"], 2, buckets=3)
    after = _files(tmp_path)
    assert before.items() <= after.items()
    new = [p for p in after if p not in before]
    assert len(new) == 1 and spark.read.parquet(str(new[0])).count() < 100
    assert len(_stored(spark, str(tmp_path))) == 400


def test_a_stopped_merge_leaves_the_table_readable_and_is_repeated(spark, tmp_path):
    rows = spark.createDataFrame([("enwiki", 1, 1, "a"), ("enwiki", 2, 1, "a")], SCHEMA)
    newer = spark.createDataFrame([("enwiki", 1, 2, "b")], SCHEMA)
    keyed.merge(spark, str(tmp_path), rows, ["lang", "page"], 1)
    keyed.merge(spark, str(tmp_path), newer, ["lang", "page"], 2)
    # The mark comes last, so a merge that stopped has files but no mark.
    for mark in tmp_path.glob("buckets=*/version=2/*/_SUCCESS"):
        mark.unlink()
    assert _stored(spark, str(tmp_path)) == {("enwiki", 1): (1, "a"), ("enwiki", 2): (1, "a")}
    for _ in range(2):
        keyed.merge(spark, str(tmp_path), newer, ["lang", "page"], 2)
        assert _stored(spark, str(tmp_path)) == {("enwiki", 1): (2, "b"), ("enwiki", 2): (1, "a")}
    assert len(list(tmp_path.glob("buckets=*/version=2/*"))) == 2


def test_a_failed_read_leaves_the_stored_table_alone(spark, tmp_path):
    rows = spark.createDataFrame([("enwiki", 1, 1, "a")], SCHEMA)
    keyed.merge(spark, str(tmp_path), rows, ["lang", "page"], 1)
    for part in tmp_path.rglob("part-*"):
        part.write_bytes(b"not a table")
    with pytest.raises(Exception):
        keyed.merge(spark, str(tmp_path), rows, ["lang", "page"], 2)
    assert keyed.last_version(spark, str(tmp_path)) == 1
