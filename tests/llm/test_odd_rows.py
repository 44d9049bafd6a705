"""Nulls, repeats, split parts and clashing column names in the text operators and the corpus pipeline; all rows are made up here."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from sectio.llm import chat, hamming_search, mixing, run_length_index, simhash

TAKEN = "doc_id long, text string, source string, lang string, _key string, _copy long, repeated_spans int, _kept int, document string, n_chars long"


@pytest.fixture(scope="module")
def odd(spark):
    """Copies, nulls, empty texts, a long text, a repeated passage and a table whose column names the operators might use."""
    rng = random.Random(8)
    prose = lambda n: " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 9))) for _ in range(n))
    shared = prose(90)
    texts = [prose(60) for _ in range(60)] + [f"{prose(30)} {shared} {prose(30)}" for _ in range(4)] + [shared + prose(4000)]
    texts += [texts[0], texts[0], None, "", "  "]
    rows = [(i, t, f"s{i % 4}" if i % 9 else None, "en", "k", 1, 2, 3, "d", len(t or "")) for i, t in enumerate(texts)]
    rows += [(None, texts[1], None, None, None, None, None, None, None, None)] * 2 + [rows[5]]
    return spark.createDataFrame(rows, TAKEN).repartition(3)


def test_rows_without_an_id_are_kept(odd):
    kept = simhash.one_of_each_group(odd)
    assert kept.columns == odd.columns
    ids = [r.doc_id for r in kept.select("doc_id").collect()]
    assert ids.count(None) == 2 and ids.count(5) == 1 and 0 in ids and not {65, 66} & set(ids)


def test_column_names_do_not_clash(odd):
    assert run_length_index.without_repeated_passages(odd).columns == odd.columns
    mixed = mixing.mixed_documents(odd)
    assert mixed.columns == odd.columns and {r._key for r in mixed.select("_key").distinct().collect()} <= {"k", None}


def test_control_strings_split_over_text_parts(spark):
    parts = [[("text", "a <|e", None, None), (None, "nd|> b", None, None), ("image", None, "i1", 5), ("text", "</", None, None), ("text", "s>", None, None)]]
    turns = spark.createDataFrame([(1, 0, "assistant", p) for p in parts],
                                  "conv_id long, turn int, role string, parts array<struct<type: string, text: string, ref: string, tokens: long>>")
    row = chat.read_back(chat.format_conversations(turns)).first()
    assert [t.text for t in row.turns] == ["a <|end|> b<|image|></s>"]
    assert [(a.ref, a.tokens) for a in row.attachments] == [("i1", 5)]


def test_repeated_ids_are_one_neighbour(spark):
    codes = spark.createDataFrame([(0, 0), (1, 1), (1, 1), (2, 3), (3, 7), (3, 15)], "id long, code long")
    got = hamming_search.nearest_codes(codes, codes.where("id = 0"), k=3).orderBy("rank").collect()
    assert [(r.id, r.distance) for r in got] == [(1, 1), (2, 2), (3, 3)]


def test_pipeline_from_odd_rows(spark, odd, tmp_path):
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(40)] + [(41, None)], "doc_id long, toxic int")
    odd.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r.doc_id for r in packed}
    assert len(ids) > 20 and not {65, 66} & ids
    room: dict = {}
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == room.get(r.sequence_id, 0) and r.offset + r.length <= 2048
        room[r.sequence_id] = r.offset + r.length


def test_pipeline_from_empty_tables(spark, tmp_path):
    spark.createDataFrame([], TAKEN).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
