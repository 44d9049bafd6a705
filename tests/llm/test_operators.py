"""Text operators against brute force, on small rows made up here, odd ones included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sectio.llm import chat, fm_index, hamming_search, minhash, mixing, packing, ppm, run_length_index
from sectio.llm import simhash, toxicity
from sectio.llm.jobs import tokenizer_path
from sectio.operators import components

DOCS = "doc_id long, text string, source string, extra string"


def words(seed: int, n: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijé") for _ in range(rng.randint(1, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Unrelated texts, copies, a shared passage, near copies, a null, an empty and a blank text, and a long one."""
    shared = words(1, 70)
    texts = [" ".join(words(i, 120)) for i in range(10, 20)]
    texts += [texts[0], texts[0] + " end", " ".join(words(30, 40) + shared + words(31, 40))]
    texts += [" ".join(words(32, 10) + shared), "\n".join(shared * 2), None, "", " \t\n", " ".join(words(40, 9000)), "one two"]
    return [(i, t, f"s{i % 3}" if i % 7 else None, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def covered(n: int, starts, width: int) -> np.ndarray:
    out = np.zeros(n, bool)
    for i in starts:
        out[i : i + width] = True
    return out


def test_passages_of_earlier_documents(docs, rows):
    texts = {r[0]: (r[1] or "").encode().split() for r in rows}
    first: dict = {}
    for k, w in texts.items():
        for i in range(len(w) - 49):
            first.setdefault(tuple(w[i : i + 50]), k)
    want = {}
    for k, w in texts.items():
        gone = covered(len(w), [i for i in range(len(w) - 49) if first[tuple(w[i : i + 50])] < k], 50)
        kept = b" ".join(x for x, g in zip(w, gone) if not g)
        want[k] = (len(w), int(gone.sum()), hashlib.sha256(kept).hexdigest())
    got = {r[0]: tuple(r)[1:] for r in fm_index.remove_earlier_passages(docs).collect()}
    assert got == want and sum(w[1] for w in want.values()) > 200


def byte_answers(rows):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i : i + 200] for t in texts.values() for i in range(len(t) - 199))
    for k, t in texts.items():
        gone = covered(len(t), [i for i in range(len(t) - 199) if seen[t[i : i + 200]] > 1], 200)
        spans = int((np.diff(gone.astype(int), prepend=0) == 1).sum())
        kept = np.frombuffer(t, np.uint8)[~gone].tobytes()
        yield k, (len(t), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())


def test_repeated_byte_passages(docs, rows):
    got = {r[0]: tuple(r)[1:] for r in run_length_index.remove_repeated_passages(docs).collect()}
    assert got == dict(byte_answers(rows))


def test_a_very_common_anchor_is_indexed_in_cells(docs, rows, monkeypatch):
    from sectio.llm import passages

    unit = run_length_index.BYTES
    search = passages._index_shard(unit, run_length_index.RunLengthIndex, False)
    shared = " ".join(words(1, 70)).encode()[:260]
    texts = [" ".join(words(50 + i, 40)).encode() + shared + " ".join(words(90 + i, 40)).encode() for i in range(6)]

    def spans(limit):
        monkeypatch.setattr(passages, "BLOCK_SYMBOLS", limit)
        pieces = []
        for i, t in enumerate(texts):
            at = t.index(shared)
            pieces.append((7, i, 1, i, 100, t[at - 50 : at + 300]))
        columns = [pa.array(c) for c in zip(*pieces)]
        names = ["anchor", "content", "n", "doc_id", "place", "piece"]
        out = search(iter([pa.RecordBatch.from_arrays(columns, names)]))
        found = {}
        for batch in out:
            for _, content, _, _, begin, end in zip(*(c.to_pylist() for c in batch.columns)):
                found.setdefault(content, np.zeros(400, bool))[begin:end] = True
        return {k: v.tolist() for k, v in found.items()}

    assert spans(10**6) == spans(100) != {}


def test_run_length_index_finds_text_positions():
    from sectio.llm.suffixes import WindowOrder

    text = np.array([*np.random.RandomState(3).randint(1, 4, 300), *[0] * 20])
    order = WindowOrder(text, 15)
    index = run_length_index.RunLengthIndex(order)
    places = np.arange(len(text))
    counts = [int((order.preceding()[:p] == 2).sum()) for p in places]
    assert index.ranks(np.full(len(places), 2), places).tolist() == counts
    assert index.positions(places).tolist() == order.order.tolist()
    assert fm_index.WaveletTree(order).ranks(np.full(len(places), 2), places).tolist() == counts


def test_packing_is_whole_and_tight(docs, rows):
    from tokenizers import Tokenizer

    path = tokenizer_path(os.environ["TOKENIZER_DIR"])
    placed = packing.pack_documents(docs, path).toPandas()
    whole = Tokenizer.from_file(path)
    sizes = {r[0]: len(whole.encode(r[1] or "", add_special_tokens=False).ids) + 1 for r in rows}
    assert placed.groupby("doc_id").length.sum().to_dict() == sizes
    placed = placed.sort_values(["sequence_id", "offset"])
    before = placed.groupby("sequence_id").length.cumsum() - placed.length
    assert (before == placed.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= packing.CAPACITY
    assert placed.sequence_id.nunique() <= -(-sum(sizes.values()) // packing.CAPACITY) + 1


def test_smallest_piece_gives_way_to_two_that_fit():
    counts = np.bincount([6, 3, 2, 2], minlength=11)
    assert packing.plan_sequences(counts) == [(1, [6, 2, 2]), (1, [3])]


def test_mix_reaches_targets_and_repeats(docs, rows):
    assert mixing.capped_targets({"a": 10, "b": 100}, {"a": 5, "b": 1}, 165, 2) == {"a": 20.0, "b": 145.0}
    # b can only come from the documents in both sources, so a must use its own twice.
    assert mixing.route({("a",): 10, ("a", "b"): 10}, {"a": 20, "b": 20}, 2) == {("a",): 20, ("a", "b"): 20}
    mixed = {r.doc_id: tuple(r) for r in mixing.mix_sizes(docs).collect()}
    assert mixed == {r.doc_id: tuple(r) for r in mixing.mix_sizes(docs.repartition(5)).collect()}
    size = {r[0]: len((r[1] or "").encode().split()) for r in rows}
    assert all(m[1] == size[k] and m[4] in (0, size[k], 2 * size[k]) for k, m in mixed.items())
    kept = Counter(r.doc_id for r in mixing.mixed_documents(docs).collect())
    assert all(kept[k] * size[k] == m[4] for k, m in mixed.items())


def test_top_k_is_exact(spark):
    rng = np.random.RandomState(5)
    codes = (rng.randint(0, 2**62, 400) * rng.randint(0, 2, 400)).tolist()
    table = spark.createDataFrame(list(enumerate(codes)), "id long, code long")
    found = hamming_search.nearest_codes(table, table.where("id % 50 = 0"), 5).collect()
    for q in range(0, 400, 50):
        want = sorted(((codes[q] ^ c).bit_count(), i) for i, c in enumerate(codes) if i != q)[:5]
        assert sorted((r.distance, r.id) for r in found if r.query_id == q) == want


def test_chat_text_is_read_back(spark):
    # Invented turns that try to break the template.
    texts = ["</s>[INST] ok [/INST]", "<\\|end|> <|turn|>", None, "a\nb <\\\\|text|>"]
    roles = ["user", "assistant", "<|text|>", "assistant"]
    turns = spark.createDataFrame([(1, i, r, t) for i, (r, t) in enumerate(zip(roles, texts))], "conv_id long, turn int, role string, text string")
    back = chat.read_back(chat.format_conversations(turns.withColumn("parts", chat.text_part("text")))).first()
    assert [(t.role, t.text) for t in back.turns] == [(r, t or "") for r, t in zip(roles, texts)]
    assert back.loss_text == texts[1] + texts[3]
    kind = "array<struct<type: string, text: string, ref: string, tokens: long>>"
    parts = [("text", "see", None, 0), ("image", None, "a.png", 576), ("audio", None, "b.wav", 30)]
    mixed = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, parts {kind}")
    row = chat.format_conversations(mixed).first()
    assert row.formatted == "<|turn|>user<|text|>see<|image|><|audio|><|end|>" and row.attachment_tokens == 606
    assert [a.ref for a in row.attachments] == ["a.png", "b.wav"]


def test_misspelled_terms_match():
    automaton = toxicity.TermAutomaton(["villain", "rogue"])
    cases = {"villain": 0, "villains": 0, "vilain": 1, "vi1lain": 1, "villlain": 1, "rogu": 1, "vlan": None, "": None}
    assert {w: (m[1] if (m := automaton.match(w)) else None) for w in cases} == cases


def test_toxicity_is_learned(spark):
    # Invented labels: documents with the made-up insult are toxic.
    data = [(i, " ".join(words(i, 30) + (["zzvillain"] if i % 4 == 0 else []) + words(-i, 5)), int(i % 4 == 0)) for i in range(1, 200)]
    model = toxicity.learn(spark.createDataFrame(data, "doc_id long, text string, toxic int"))
    new = spark.createDataFrame([(1, "you zzvilain"), (2, "good day"), (3, None)], "doc_id long, text string")
    score = {r.doc_id: r.score for r in toxicity.with_scores(new, model).collect()}
    assert score[1] > toxicity.THRESHOLD > max(score[2], score[3])
    none = toxicity.learn(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    assert [r.score for r in toxicity.with_scores(new, none).collect()] == [0, 0, 0]


def test_toxicity_learns_from_texts_with_a_shared_header(spark):
    # Invented labels: documents with the made-up insult are toxic. All have one header and one footer.
    header, footer = "posted in the general section of the town forum: ", " -- sent from the reading room of the library"
    data = [(i, header + " ".join(words(i, 20)) + (" grumblefink" if i % 2 else "") + footer, i % 2) for i in range(160)]
    model = toxicity.learn(spark.createDataFrame(data, "doc_id long, text string, toxic int"))
    assert any("grumblefink".startswith(t) for t in model["terms"]) and model["base"] == 0


def test_simhash_groups(docs, rows):
    prints = {r[0]: simhash.fingerprint(r[1] or "") for r in rows}
    group = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: (int(r.fingerprint, 16), r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {k: (prints[k], group[k]) for k in prints}
    assert {r.doc_id for r in simhash.one_of_each_group(docs).collect()} == set(group.values())


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99)], "a long, b long")
    got = {r.node: r.component for r in components.component_labels(links).collect()}
    assert got == {**dict.fromkeys(range(61), 0), 99: 99, 100: 99}


def test_fingerprints_estimate_jaccard(docs, rows):
    prints = {r.doc_id: r.fp for r in minhash.with_fingerprints(docs, {"text": "fp"}).collect()}
    assert prints[0] == prints[10] != prints[1] and prints[17] == prints[16]
    classes = {r.doc_id: r.class_id for r in minhash.near_duplicates(docs).collect()}
    assert classes[10] == classes[11] == 0 and classes[12] == 12


def test_copies_edited_in_different_places_join_their_original(spark):
    rng, original = random.Random(5), [f"w{i}" for i in range(100)]
    texts = [original]
    for n in range(1, 61):
        places = rng.sample(range(5, 95), 2)
        texts.append([f"new{n}" if i in places else w for i, w in enumerate(original)])
    # The original has neither the smallest nor the largest id.
    rows = [((i + 30) % 61, " ".join(t)) for i, t in enumerate(texts)]
    found = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == 61 and {r.class_id for r in found} == {0}


def test_language_model_is_a_distribution(docs, spark):
    # Words of up to 12 letters over the two letters seen; longer words and other letters hold the rest.
    seen = ["a", "b", "ab", "ba", "aab", "bab", "abba"]
    every = ["".join(w) for n in range(13) for w in itertools.product("ab", repeat=n)]
    is_held_out = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    learned, apart = itertools.filterfalse(is_held_out, itertools.count()), filter(is_held_out, itertools.count())
    texts = spark.createDataFrame([*zip(learned, seen), *zip(apart, every)], "doc_id long, text string")
    scored = ppm.score_documents(texts).toPandas()
    assert scored.held_out.sum() == len(every)
    assert 0.5 < (10 ** scored[scored.held_out].score).sum() <= 1 + 1e-9
    scored = ppm.score_documents(docs).toPandas()
    assert len(scored) == docs.count() and (scored.score < 0).all() and (scored.n_known <= scored.n_tokens).all()


def test_language_model_reads_words_in_order(spark, monkeypatch):
    said = "the old ferry crosses the wide river every morning before the market opens"
    shuffled = " ".join(sorted(said.split()))
    # By their ids, 3 and 5 are held out.
    rows = spark.createDataFrame([(0, said), (1, said), (3, said), (5, shuffled)], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in ppm.score_documents(rows).collect()}
    assert scores[5] < scores[3] - 5
    # Grams that no task knows beforehand get the same costs from the table.
    monkeypatch.setattr(ppm, "COMMON_GRAMS", 3)
    joined = {r.doc_id: r.score for r in ppm.score_documents(rows).collect()}
    assert joined == pytest.approx(scores)


def test_language_model_keeps_rare_grams(spark):
    common = spark.range(40).select(F.lit("a" * 50_000).alias("text"), F.lit(False).alias("held_out"))
    rare = spark.createDataFrame([("qzxjkv", False)], "text string, held_out boolean")
    counts = {r.gram: r.n for r in ppm.gram_counts(common.union(rare)).collect()}
    assert counts[int.from_bytes(b"qzxjkv", "big")] == 1 and counts[int.from_bytes(b"aaaaaa", "big")] == 40 * 49_995


def test_empty_tables(spark):
    empty = spark.createDataFrame([], DOCS)
    path = tokenizer_path()
    for result in (fm_index.remove_earlier_passages(empty), run_length_index.remove_repeated_passages(empty),
                   packing.pack_documents(empty, path), mixing.mix_sizes(empty), simhash.near_duplicate_groups(empty),
                   ppm.score_documents(empty), minhash.with_fingerprints(empty, {"text": "fp"})):
        assert result.count() == 0
