"""Token alignment, source divergence and text quality against brute force, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from sectio.llm import quality, source_divergence, token_alignment
from sectio.llm.jobs import BYTE_LEVEL_FILE, PIECE_FILE, tokenizer_path

DOCS = "doc_id long, text string, lang string, source string, n_chars long, chunk string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Mixed scripts, white space of all kinds, control strings, copies, nulls, an empty and a very long text."""
    rng = random.Random(3)
    parts = ["a", "the", "The", " ", "  ", "\n", " \n", "\t", "\x85", " ", "'s", "12", ".", "!!", "é", "日本", "🙂", "\x00", "▁", "<s>", "<|endoftext|>"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 25))) for _ in range(300)]
    texts += [" ".join(rng.choice(["one-two", "One", "two,", "three_two", "éA"]) for _ in range(30)) for _ in range(100)]
    texts += [texts[-1], None, "", "   ", "x" * 50_000, "a  b " * 3000]
    langs, sources = ["en", "en", "de", "", None], ["s1", "s2", "s3", None, ""]
    return [(i, t, langs[i % 5], sources[i % 7 % 5], len(t or ""), "x") for i, t in enumerate(texts)] + [(None, "a b", "en", "s1", None, "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3)


def owners(parts: list[bytes]) -> list[int]:
    return [i for i, part in enumerate(parts) for _ in part]


def test_token_alignment(docs, rows):
    files = tokenizer_path(file=BYTE_LEVEL_FILE), tokenizer_path(file=PIECE_FILE)
    got = Counter(tuple(r) for r in token_alignment.align_tokenizers(docs, *files).collect())
    tokenizers = token_alignment.Aligner(*files)
    each, counts = [], Counter()
    for doc_id, text, *_ in rows:
        a = tokenizers.a.encode(" " + (text or ""), add_special_tokens=False).ids
        b = tokenizers.b.encode(text or "")
        parts = [tokenizers.bytes_a[i] for i in a], [tokenizers.bytes_b[i] for i in b]
        if not text or {b"".join(p) for p in parts} != {(" " + text).encode()}:
            each.append((doc_id, [], [], [], []))
            continue
        at_a, at_b = map(owners, parts)
        links = [(a[i], b[j]) for i, j in set(zip(at_a, at_b))]
        ends = [i + 1 for i in range(len(at_a)) if at_a[i : i + 2] != [at_a[i]] * 2 and at_b[i : i + 2] != [at_b[i]] * 2]
        groups = []
        for start, end in zip([0, *ends], ends):
            side = lambda ids, at: ",".join(str(ids[i]) for i in range(at[start], at[end - 1] + 1))
            groups.append(f"{side(a, at_a)}|{side(b, at_b)}")
        counts.update(links)
        each.append((doc_id, a, b, groups, links))
    most = defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = Counter(
        (doc_id, len(a), len(b), len(groups), len(links), sum(counts[p] == most[p[1]] for p in links),
         sum(counts[p] for p in links), hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")
        for doc_id, a, b, groups, links in each
    )
    assert got == want


def test_pair_index_counts_documents(spark):
    texts = ["the the the cat", "the dog", "cat"] * 70
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    files = tokenizer_path(file=BYTE_LEVEL_FILE), tokenizer_path(file=PIECE_FILE)
    pairs = token_alignment.linked_pairs(token_alignment.index_documents(docs, *files)).collect()
    the = token_alignment.Aligner(*files).a.encode(" the").ids[0]
    assert [(r.documents, r.links, r.best) for r in pairs if r.id_a == the] == [(140, 280, True)]


def test_source_divergence(docs, rows):
    term = re.compile(source_divergence.TERM)
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts, documents = defaultdict(lambda: defaultdict(Counter)), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        found = Counter(t.translate(lower) for t in term.findall(text or ""))
        counts[lang or ""][source or ""].update(found)
        documents[lang or ""].update(found.keys())
    want = {}
    for lang, sources in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= 3]
        share = lambda own: {t: 1 + 10**9 * (own[t] + 1) // (sum(own[k] for k in kept) + len(kept)) for t in kept}
        shares, whole = {s: share(own) for s, own in sources.items()}, share(sum(sources.values(), Counter()))
        for s, p in shares.items():
            pairs = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o) for o, q in shares.items() if o != s]
            terms = [(-((p[t] - whole[t]) ** 2 // whole[t]), t) for t in kept if sources[s][t] and p[t] > whole[t]]
            for part, values in (("pair", pairs), ("term", terms)):
                ranked = sorted(values, key=lambda v: (v[0], v[1].encode()))
                want |= {(lang, s, part, item): (-v, i) for i, (v, item) in enumerate(ranked[:200], 1)}
    got = source_divergence.source_divergence(docs).collect()
    assert {(r.lang, r.source, r.part, r.item): (r.value, r["rank"]) for r in got} == want
    assert len(got) == len(want)


def test_rare_chunks_of_a_task_keep_their_documents(spark, monkeypatch):
    """The counts are the same when a task hands its chunks on after every document."""
    docs = spark.createDataFrame([("en", f"s{i % 2}", "a b-a c" if i < 3 else "b c") for i in range(9)], "lang string, source string, text string")
    whole = Counter(tuple(r) for r in source_divergence.source_divergence(docs).collect())
    monkeypatch.setattr(source_divergence, "HELD_BYTES", 1)
    monkeypatch.setattr(source_divergence, "HELD_CHUNKS", 0)
    assert Counter(tuple(r) for r in source_divergence.source_divergence(docs.coalesce(1)).collect()) == whole


def test_quality_on_documents_held_out(spark):
    """Good texts and texts in capitals or with stray symbols, made up here."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8)))
    made = []
    for i in range(600):
        words = [word() for _ in range(rng.randint(20, 200))]
        kind = i % 6
        words = [w.upper() + "!!" for w in words] if kind == 0 else [w + " |" for w in words] if kind == 1 else words
        made.append((i, " ".join(words), int(kind > 1)))
    docs = spark.createDataFrame([(i, t, "en", "s", len(t), "x") for i, t, _ in made] + [(1000, None, None, None, None, None), (1001, "", "en", "s", 0, "x")], DOCS)
    labels = spark.createDataFrame([(i, label) for i, _, label in made] + [(7, None), (5000, 1)], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.score_documents(docs, labels, ["n_chars"]).collect()}
    assert len(got) == 602 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got.values())
    apart = [(got[i].predicted, label) for i, _, label in made if got[i].held_out]
    assert len(apart) > 150 and sum(p == label for p, label in apart) >= 0.95 * len(apart)


def test_quality_without_labels_of_both_kinds(spark):
    docs = spark.createDataFrame([(i, "a b", "en", "s", 3, "x") for i in range(5)], DOCS)
    labels = spark.createDataFrame([(i, 1) for i in range(5)], "doc_id long, quality int")
    assert {r.score for r in quality.score_documents(docs, labels).collect()} == {1.0}
    assert {r.score for r in quality.score_documents(docs, labels.limit(0)).collect()} == {0.5}


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    files = tokenizer_path(file=BYTE_LEVEL_FILE), tokenizer_path(file=PIECE_FILE)
    assert token_alignment.align_tokenizers(none, *files).count() == 0
    assert source_divergence.source_divergence(none).count() == 0
    assert quality.score_documents(none, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
