"""Alignment of two tokenizers' vocabularies over a corpus, with an inverted index of linked token pairs.

The same text is encoded by a byte-level BPE (A) and a SentencePiece model (B).
Token occurrences whose byte ranges overlap are linked; places where tokens of
both end cut the text into groups.  For each pair of linked ids the index holds
which documents have it, as bitmaps of 64 documents, and further planes for the
bits of how often a document repeats it.  Words of a bitmap without a document
are left out.  Counting bits gives the documents and the links of a pair, and
the bitmaps carry a pair's count back to the documents that have it.

Both tokenizers always end a token before a space that follows a character other
than white space, so a text is cut there and a stretch that came before is
looked up instead of encoded again.

Defined cases: a text that is null or empty, or that a tokenizer doesn't give
back byte for byte, has no tokens; every row is a document, repeated ones and
those without an id too; an empty table stays empty.
"""

from __future__ import annotations

import gc
import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sectio.operators.common import bounded_broadcast
from sectio.session import materialise, run_folder
from sectio.sources.writers import store

# A space and what follows, up to the next space after a character that isn't white space.
_STRETCH = re.compile(r" (?:[^ ]++|(?<=\s) | ++\Z)*+")
HELD_STRETCHES = 250_000
JOINED_STRETCHES = 500
BLOCK_DOCUMENTS = 64


@dataclass(slots=True, eq=False)
class Stretch:
    """What the two tokenizers make of a piece of text; ``links`` holds the pairs as A id << 32 | B id, eight bytes each."""

    n_a: int
    n_b: int
    groups: str
    n_groups: int
    links: bytes


def byte_level_tokens(tokenizer: Tokenizer) -> dict[int, bytes]:
    """Bytes of each id of a byte-level vocabulary: visible Latin-1 characters are themselves, other bytes follow from 256."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    byte_of = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}
    known = tokenizer.get_vocab(with_added_tokens=False).items()
    return {i: bytes(byte_of[c] for c in token) for token, i in known}


def piece_tokens(model: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    pieces = [(i, model.id_to_piece(i)) for i in range(len(model))]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces]


class Aligner:
    """Both tokenizers, and the stretches that they met last."""

    def __init__(self, byte_level_file: str, piece_file: str):
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(byte_level_file)
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.bytes_a, self.bytes_b = byte_level_tokens(self.a), piece_tokens(self.b)
        self.sizes_a = np.array([len(self.bytes_a.get(i, b"")) for i in range(max(self.bytes_a) + 1)])
        self.sizes_b = np.array([len(p) for p in self.bytes_b])
        # Each id as text, first followed by another id of its side, then as the last one.
        ids_a, ids_b = range(len(self.sizes_a)), range(len(self.sizes_b))
        self.written = [f"{i}," for i in ids_a] + [f"{i}|" for i in ids_a] + [f"{i}," for i in ids_b] + [f"{i};" for i in ids_b]
        # The stretches of two spans of text; those of the older one move on when they are met again.
        self.known: dict[str, Stretch | None] = {}
        self.older: dict[str, Stretch | None] = {}

    def learn(self, stretches: list[str]) -> None:
        """Encode stretches, many of them in one text."""
        # A space after white space is no border, so a stretch that ends in some stands alone.
        alone = [s for s in stretches if s[-1].isspace()]
        joined = [s for s in stretches if not s[-1].isspace()]
        parts = [joined[i : i + JOINED_STRETCHES] for i in range(0, len(joined), JOINED_STRETCHES)] + [[s] for s in alone]
        self._learn_texts(parts)

    def _learn_texts(self, parts: list[list[str]]) -> None:
        texts = ["".join(part) for part in parts]
        all_a = self.a.encode_batch_fast(texts, add_special_tokens=False)
        # The second tokenizer adds the first space by itself.
        all_b = self.b.encode([text[1:] for text in texts], num_threads=1)
        for part, text, a, b in zip(parts, texts, all_a, all_b):
            a = a.ids
            if b"".join([self.bytes_a[i] for i in a]) == b"".join([self.bytes_b[i] for i in b]) == text.encode():
                self.known.update(zip(part, self._link(part, np.array(a), np.array(b))))
            elif len(part) > 1:
                self._learn_texts([[stretch] for stretch in part])
            else:
                self.known[part[0]] = None

    def _link(self, part: list[str], a: np.ndarray, b: np.ndarray) -> Iterator[Stretch]:
        """Groups and links of the tokens of neighbouring stretches."""
        ends_a, ends_b = np.cumsum(self.sizes_a[a]), np.cumsum(self.sizes_b[b])
        # Between two ends of either side lies one link.
        ends = np.union1d(ends_a, ends_b)
        links = (a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)]).tobytes()
        shared = np.intersect1d(ends_a, ends_b, assume_unique=True)
        last_a, last_b = np.isin(ends_a, shared), np.isin(ends_b, shared)
        written = np.concatenate([a + last_a * len(self.sizes_a), b + last_b * len(self.sizes_b) + 2 * len(self.sizes_a)])
        group = np.concatenate([2 * np.searchsorted(shared, ends_a), 2 * np.searchsorted(shared, ends_b) + 1])
        words = [self.written[i] for i in written[np.argsort(group, kind="stable")].tolist()]
        borders = np.cumsum([len(s.encode()) for s in part])
        counts = np.stack([np.searchsorted(e, borders, "right") for e in (ends_a, ends_b, shared, ends)], axis=1)
        a0 = b0 = g0 = l0 = 0
        for a1, b1, g1, l1 in counts.tolist():
            yield Stretch(a1 - a0, b1 - b0, "".join(words[a0 + b0 : a1 + b1]), g1 - g0, links[8 * l0 : 8 * l1])
            a0, b0, g0, l0 = a1, b1, g1, l1

    def align(self, texts: list[str | None]) -> Iterator[list[Stretch]]:
        """The stretches of each text, in order; none if a tokenizer doesn't give one of them back."""
        if len(self.known) > HELD_STRETCHES:
            self.known, self.older = {}, self.known
        cut = [_STRETCH.findall(" " + text) if text else [] for text in texts]
        new = set().union(*cut).difference(self.known)
        self.known |= {s: self.older[s] for s in new if s in self.older}
        if new := new.difference(self.older):
            self.learn(list(new))
        for stretches in cut:
            found = [*map(self.known.__getitem__, stretches)]
            yield [] if None in found else found


def postings(documents: list[list[Stretch]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs, planes and bitmaps of up to 64 documents, a bit for each.

    Plane 0 has the documents with the pair, and plane ``p`` those with bit
    ``p - 1`` set in the number of their further links.
    """
    links = [b"".join([s.links for s in stretches]) for stretches in documents]
    sizes = [len(own) // 8 for own in links]
    flat = np.frombuffer(b"".join(links), np.int64)
    keys, times = np.unique(flat << 6 | np.repeat(np.arange(len(documents)), sizes), return_counts=True)
    pairs, bits, more = keys >> 6, np.uint64(1) << (keys & 63).astype(np.uint64), times - 1
    planes = [(0, np.ones(len(keys), bool))] + [(p + 1, (more >> p & 1).astype(bool)) for p in range(int(more.max(initial=0)).bit_length())]
    found = []
    for plane, inside in planes:
        own = pairs[inside]
        first = np.flatnonzero(np.diff(own, prepend=-1))
        bitmaps = np.bitwise_or.reduceat(bits[inside], first) if len(first) else bits[:0]
        found.append((own[first], np.full(len(first), plane, np.int32), bitmaps.view(np.int64)))
    return tuple(np.concatenate(column) for column in zip(*found))


_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_INDEX = (
    "block long, documents array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long,"
    " groups_sha256: string>>, postings array<struct<pair: long, plane: int, bits: long>>"
)


def index_documents(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """The inverted index: up to 64 documents a row, their sizes and the bitmaps of their pairs."""

    def one_row(columns: list[pa.Array], names: list[str]) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(columns[0])], pa.StructArray.from_arrays(columns, names))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, block = Aligner(byte_level_file, piece_file), TaskContext.get().partitionId() << 32
        # The held stretches form no cycles, and the collector would visit all of them again and again.
        gc.disable()
        try:
            for batch in batches:
                for first in range(0, len(batch), BLOCK_DOCUMENTS):
                    part = batch.slice(first, BLOCK_DOCUMENTS)
                    found = list(aligner.align(part["text"].to_pylist()))
                    sizes = [(sum([s.n_a for s in d]), sum([s.n_b for s in d]), sum([s.n_groups for s in d]),
                              sum([len(s.links) for s in d]) // 8) for d in found]
                    digests = [hashlib.sha256("".join([s.groups for s in d])[:-1].encode()).hexdigest() if d else "" for d in found]
                    columns = [part["doc_id"], *(pa.array(c, pa.int64()) for c in zip(*sizes)), pa.array(digests)]
                    bitmaps = one_row([pa.array(c) for c in postings(found)], ["pair", "plane", "bits"])
                    documents = one_row(columns, ["doc_id", *_COUNTS, "groups_sha256"])
                    yield pa.RecordBatch.from_arrays([pa.array([block]), documents, bitmaps], ["block", "documents", "postings"])
                    block += 1
        finally:
            gc.enable()

    return docs.select("doc_id", "text").mapInArrow(index, _INDEX)


def linked_pairs(index: DataFrame) -> DataFrame:
    """Documents and links of each pair of ids, and whether no other A id has more links with the B id."""
    each = index.select(F.inline("postings"))
    set_bits = F.bit_count("bits").cast("long")
    pairs = each.groupBy("pair").agg(
        F.sum(F.when(F.col("plane") == 0, set_bits)).alias("documents"),
        F.sum(set_bits * F.expr("shiftleft(1L, greatest(plane - 1, 0))")).alias("links"),
    )
    pairs = materialise(pairs.withColumn("id_b", F.col("pair").bitwiseAND(0xFFFFFFFF)))
    most = pairs.groupBy("id_b").agg(F.max("links").alias("most"))
    return pairs.join(most, "id_b").select(
        "pair", F.shiftright("pair", 32).alias("id_a"), "id_b", "documents", "links", (F.col("links") == F.col("most")).alias("best")
    )


def _returned_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the pairs' counts for each document in their bitmaps."""
    for batch in batches:
        if not len(batch):
            continue
        block, plane, bits, links, best = (batch[c].to_numpy(zero_copy_only=False) for c in ("block", "plane", "bits", "links", "best"))
        order = np.argsort(block, kind="stable")
        first = np.flatnonzero(np.diff(block[order], prepend=-1))
        times = np.left_shift(1, np.maximum(plane[order].astype(np.int64) - 1, 0))
        has = np.unpackbits(bits[order].astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        summed = lambda values: np.add.reduceat(has * values[:, None], first).ravel()
        documents = (block[order][first][:, None] * BLOCK_DOCUMENTS + np.arange(BLOCK_DOCUMENTS)).ravel()
        columns = [documents, summed(times * best[order]), summed(times * links[order])]
        columns = [c[columns[2] > 0] for c in columns]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["document", "n_best", "count_sum"])


def align_tokenizers(docs: DataFrame, byte_level_file: str, piece_file: str) -> DataFrame:
    """Sizes of each document's alignment, and how common its links are in the corpus.

    ``n_best`` counts links whose pair is the commonest of its B id, and
    ``count_sum`` adds up the corpus-wide links of each link's pair.
    """
    index = store(index_documents(docs, byte_level_file, piece_file), f"{run_folder(docs.sparkSession, 'token-alignment')}/index")
    pairs = bounded_broadcast(materialise(linked_pairs(index).select("pair", "links", "best")))
    scores = index.select("block", F.inline("postings")).join(pairs, "pair")
    scores = scores.mapInArrow(_returned_scores, "document long, n_best long, count_sum long")
    sizes = index.select("block", F.posexplode("documents").alias("place", "d"))
    sizes = sizes.select((F.col("block") * BLOCK_DOCUMENTS + F.col("place")).alias("document"), "d.*")
    every = sizes.unionByName(scores, allowMissingColumns=True).groupBy("document")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).alias(c)
    whole = every.agg(F.max("doc_id").alias("doc_id"), *map(total, (*_COUNTS, "n_best", "count_sum")),
                      F.max("groups_sha256").alias("groups_sha256"))
    return whole.drop("document")
