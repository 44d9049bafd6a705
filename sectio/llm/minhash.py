"""Document fingerprints by MinHash.

The shingles of a text are its runs of five words (a shorter text is one
shingle, a text without words has none).  Every permutation is a universal hash
``a * x + b`` of the shingle, and the fingerprint keeps 16 bits of the smallest
value under each.  Two fingerprints agree in a slot with a probability equal to
the Jaccard similarity of the shingle sets.

Defined cases: a null text counts as empty; empty texts share one fingerprint;
equal texts have equal fingerprints; other columns are kept.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sectio.llm import text as tx
from sectio.operators.common import salted_self_pairs
from sectio.operators.components import component_labels
from sectio.session import materialise

PERMUTATIONS = 128
SHINGLE_WORDS = 5
BAND_SLOTS = 4
MIN_SIMILARITY = 0.8

_random = np.random.RandomState(11)
_A = _random.randint(0, 2**31, PERMUTATIONS).astype(np.uint32) * np.uint32(2) + np.uint32(1)
_B = _random.randint(0, 2**32, PERMUTATIONS, np.uint64).astype(np.uint32)


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """64-bit shingle hashes of some texts, and for each text the index of its first shingle."""
    starts, ends, first = tx.words(data, offsets)
    word = tx.RangeHashes(tx.byte_values(data))(starts, ends)
    counts = np.diff(first)
    n = np.where(counts > 0, np.maximum(counts - SHINGLE_WORDS + 1, 1), 0)
    bounds = np.concatenate([[0], np.cumsum(n)])
    at = np.arange(bounds[-1]) + np.repeat(first[:-1] - bounds[:-1], n)
    until = np.minimum(at + SHINGLE_WORDS, np.repeat(first[1:], n))
    return tx.RangeHashes(word)(at, until), bounds


def minima(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The smallest value of every permutation for each text: one row of 16-bit slots per text."""
    out = np.full((len(offsets) - 1, PERMUTATIONS), 0xFFFFFFFF, np.uint32)
    for a, b in tx.chunks(offsets):
        hashes, bounds = shingles(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        filled = np.flatnonzero(np.diff(bounds))
        if len(filled):
            x = (hashes >> np.uint64(32)).astype(np.uint32)
            value = np.empty_like(x)
            for k in range(PERMUTATIONS):
                np.multiply(x, _A[k], out=value)
                np.add(value, _B[k], out=value)
                out[a + filled, k] = np.minimum.reduceat(value, bounds[filled])
    return ((out * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(">u2")


def with_fingerprints(docs: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column in ``columns`` (text column -> new column).

    A text that several columns or rows of an Arrow batch repeat is hashed once.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.chunked_array([batch[c].cast(pa.large_string()).fill_null("") for c in columns])
            coded = texts.combine_chunks().dictionary_encode()
            coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
            slots = minima(*tx.utf8(coded.dictionary))
            prints = pa.array([row.tobytes().hex() for row in slots], pa.string())
            found = prints.take(coded.indices)
            added = [found.slice(i * len(batch), len(batch)) for i in range(len(columns))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *columns.values()])

    kept = docs.drop(*columns.values())
    schema = StructType([*kept.schema.fields, *(StructField(c, StringType()) for c in columns.values())])
    return kept.mapInArrow(add, schema)


def likeness(a: str, b: str) -> Column:
    """Share of equal slots of two fingerprint columns: an estimate of the Jaccard similarity."""
    slots = f"filter(sequence(0, {PERMUTATIONS - 1}), i -> substr(`{a}`, 4 * i + 1, 4) = substr(`{b}`, 4 * i + 1, 4))"
    return F.expr(f"size({slots}) / {PERMUTATIONS}D")


def near_duplicates(docs: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """``doc_id`` and ``class_id``: the smallest doc_id among the documents linked to it.

    Texts are reduced to distinct ones first, so copies never meet in a band.
    Every two texts that share a band are compared, and linked when the exact
    Jaccard similarity of their shingle sets reaches ``min_similarity``.  A large
    bucket is cut into blocks that meet pairwise in tasks of their own, and only
    links leave a task.  Rows without a doc_id are left out.
    """
    known = docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = known.select("doc_id", "text", F.sha2("text", 256).alias("digest"))
    members = materialise(texts.groupBy("doc_id", "digest").agg(F.first("text").alias("text")))
    single = members.groupBy("digest").agg(F.min_by("text", "doc_id").alias("text"), F.min("doc_id").alias("id"))
    prints = materialise(with_fingerprints(single.select("id", "text"), {"text": "fingerprint"}).drop("text"))
    bands = F.expr(
        f"transform(sequence(0, {PERMUTATIONS // BAND_SLOTS - 1}),"
        f" i -> struct(i as band, substr(fingerprint, {4 * BAND_SLOTS} * i + 1, {4 * BAND_SLOTS}) as part))"
    )
    keyed = materialise(prints.select("id", F.explode(bands).alias("key")))
    sizes = keyed.groupBy("key").agg(F.count("id").alias("_n")).where("_n > 1")
    shingled = with_shingles(single.select("id", "text"))
    met = keyed.join(sizes.select("key"), "key", "left_semi").join(shingled, "id")
    pairs = salted_self_pairs(met, "key", ["shingles"], "id", key_sizes=sizes)
    shared, total = F.size(F.array_intersect("shingles_a", "shingles_b")), F.size("shingles_a") + F.size("shingles_b")
    links = pairs.where(shared >= min_similarity * (total - shared)).select(F.col("id_a").alias("a"), F.col("id_b").alias("b")).distinct()
    labels = component_labels(links)
    owner = members.join(single.select("digest", "id"), "digest").select("doc_id", "id")
    labelled = owner.join(labels.withColumnRenamed("node", "id"), "id", "left")
    return labelled.groupBy("doc_id").agg(F.min(F.coalesce("component", "id")).alias("class_id"))


def with_shingles(docs: DataFrame) -> DataFrame:
    """``id`` and the set of shingle hashes of ``text``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tx.utf8(batch["text"])
            hashes, bounds = shingles(data, offsets)
            sets = [np.unique(hashes[a:b]).view(np.int64) for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sets, pa.list_(pa.int64()))], ["id", "shingles"])

    return docs.select("id", "text").mapInArrow(add, "id bigint, shingles array<bigint>")
