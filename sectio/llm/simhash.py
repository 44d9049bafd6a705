"""Near duplicates by SimHash, found with BK-trees.

Two 64-bit fingerprints within three bits agree in at least two of five blocks.
Fingerprints are therefore dealt out by every pair of blocks, and each group that
agrees in one pair gets a BK-tree: a node's children are keyed by their Hamming
distance to it, and a search within r bits follows only edges within r of the
distance to the node.  The trees of a shard live in the task that builds them.
They are not broadcast, as the fingerprints of a corpus have no size bound.

Defined cases: a null text is empty and has fingerprint zero; documents without
a doc_id are fingerprinted but not grouped; repeated rows share a group; an
empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectio.operators.components import component_labels
from sectio.session import materialise

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
# First bit and width of the five blocks.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: a bit is set if it is set in over half of the shingles' hashes."""
    words = text.encode().lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.array([_xxh64(b" ".join(s), SEED) for s in shingles], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.int32) * 2 > len(hashes), bitorder="little"), "little")


_xxh64 = xxhash.xxh64_intdigest


def with_simhash(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (as a signed 64-bit integer) of every document."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(text or "", shingle_words) for text in batch["text"].to_pylist()]
            codes = pa.array(np.array(codes, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], codes], ["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(add, "doc_id long, fingerprint long")


class BKTree:
    """Codes by Hamming distance, joined into groups that are linked within ``radius`` bits."""

    def __init__(self, radius: int):
        self.radius = radius
        self.codes: list[int] = []
        self.children: list[dict[int, int]] = []

    def add(self, code: int) -> list[int]:
        """Insert ``code`` and return the codes within the radius that were there before."""
        near, radius = [], self.radius
        codes, children = self.codes, self.children
        todo = [0] if codes else []
        while todo:
            node = todo.pop()
            distance = (codes[node] ^ code).bit_count()
            if distance <= radius:
                near.append(codes[node])
            below = children[node]
            for d in range(distance - radius, distance + radius + 1):
                if d in below:
                    todo.append(below[d])
        node = 0
        while codes:
            distance = (codes[node] ^ code).bit_count()
            if distance not in children[node]:
                children[node][distance] = len(codes)
                break
            node = children[node][distance]
        codes.append(code)
        children.append({})
        return near


def _links_of(codes: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect all codes within ``radius`` of each other, one fewer than codes at most."""
    tree, parent = BKTree(radius), {}

    def top(code: int) -> int:
        while parent[code] != code:
            parent[code] = code = parent[parent[code]]
        return code

    for code in codes:
        parent[code] = code
        for other in tree.add(code):
            if (a := top(code)) != (b := top(other)):
                parent[a] = b
                yield code, other


def near_links(codes: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``most_bits`` (3 at most)."""
    if most_bits > len(BLOCKS) - 2:
        raise ValueError(f"at most {len(BLOCKS) - 2} bits")
    block = lambda b: f"(shiftrightunsigned(fingerprint, {b[0]}) & {(1 << b[1]) - 1}L)"
    pairs = combinations(enumerate(BLOCKS), 2)
    keys = [f"{8 * i + j}L << 32 | {block(a)} << 13 | {block(b)}" for (i, a), (j, b) in pairs]
    keyed = codes.select("fingerprint", F.explode(F.expr(f"array({', '.join(f'({k})' for k in keys)})")).alias("key"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, group, links = None, [], []
        for batch in batches:
            for code, own in zip(batch["fingerprint"].to_pylist(), batch["key"].to_pylist()):
                if own != key:
                    if len(group) > 1:
                        links += _links_of(group, most_bits)
                    key, group = own, []
                group.append(code & 0xFFFFFFFFFFFFFFFF)
            yield _link_batch(links)
            links = []
        if len(group) > 1:
            links += _links_of(group, most_bits)
        yield _link_batch(links)

    return keyed.repartition("key").sortWithinPartitions("key", "fingerprint").mapInArrow(search, "a long, b long")


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    ends = np.array(links, np.uint64).reshape(-1, 2).view(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], ["a", "b"])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS
) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the smallest doc_id linked to it."""
    prints = materialise(with_simhash(docs, shingle_words))
    single = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    labels = component_labels(near_links(single.select("fingerprint"), most_bits))
    labelled = single.join(labels, F.col("fingerprint") == F.col("node"), "left")
    labelled = labelled.select("fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    smallest = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = labelled.join(smallest, "component").select("fingerprint", "component_id")
    code = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(groups, "fingerprint").select("doc_id", code.alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The document with the smallest doc_id of every group, once, with the columns of ``docs``.

    Documents without a doc_id are all kept.
    """
    groups = near_duplicate_groups(docs.where("doc_id is not null"), shingle_words, most_bits)
    rest = groups.where("doc_id <> component_id").select("doc_id").distinct()
    kept = docs.where("doc_id is not null").join(rest, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return kept.select(*docs.columns).unionByName(docs.where("doc_id is null"))
