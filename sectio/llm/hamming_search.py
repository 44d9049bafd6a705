"""Exact nearest neighbours of binary codes by multi-index hashing.

A 64-bit code is cut into four segments of 16 bits.  If no segment of two codes
is within r bits, the codes differ in at least 4 (r + 1) bits.  A search
therefore looks up all codes that share a segment up to r flipped bits, and
raises r until the kth distance found so far is below that bound.

The codes are spread over shards of a fixed size with hash tables of their own;
queries reach the shards in blocks, and a shard returns at most k rows for each.

Defined cases: an embedding that is null, empty or shorter than 64 numbers has
zero bits where numbers are missing; ties go to the smaller id; of rows
with one id the smallest code counts; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BITS, SEGMENTS = 64, 4
SEGMENT_BITS = BITS // SEGMENTS
SHARD_CODES = 200_000
BLOCK_QUERIES = 2_000


def sign_code(embedding: str) -> Column:
    """The signs of the first 64 numbers as a 64-bit code."""
    bit = f"if(get({embedding}, i) > 0, shiftleft(1L, i), 0L)"
    return F.expr(f"aggregate(sequence(0, {BITS - 1}), 0L, (code, i) -> code | coalesce({bit}, 0L))")


def _flips(radius: int) -> np.ndarray:
    """Every 16-bit value with exactly ``radius`` bits set."""
    return np.array([sum(1 << b for b in bits) for bits in combinations(range(SEGMENT_BITS), radius)], np.int64)


class SegmentTables:
    """Codes of one shard, found by the value of any of their segments."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        self.ids, self.codes = ids, codes
        self.order, self.first = [], []
        for s in range(SEGMENTS):
            part = self._segment(codes, s)
            self.order.append(np.argsort(part, kind="stable"))
            self.first.append(np.searchsorted(part[self.order[s]], np.arange((1 << SEGMENT_BITS) + 1)))

    @staticmethod
    def _segment(codes, s):
        return (codes >> np.uint64(s * SEGMENT_BITS)).astype(np.int64) & ((1 << SEGMENT_BITS) - 1)

    def nearest(self, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest codes."""
        found = np.zeros(0, np.int64)
        for radius in range(SEGMENT_BITS + 1):
            rows = [found]
            for s in range(SEGMENTS):
                values = self._segment(code, s) ^ _FLIPS[radius]
                start, length = self.first[s][values], self.first[s][values + 1] - self.first[s][values]
                at = np.arange(length.sum()) + np.repeat(start - np.cumsum(length) + length, length)
                rows.append(self.order[s][at])
            found = np.unique(np.concatenate(rows))
            distance = np.bitwise_count(self.codes[found] ^ code).astype(np.int64)
            best = np.lexsort((self.ids[found], distance))[:k]
            if len(best) == k and distance[best[-1]] < SEGMENTS * (radius + 1):
                break
        return self.ids[found[best]], distance[best]


_FLIPS = [_flips(r) for r in range(SEGMENT_BITS + 1)]


def nearest_codes(codes: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest codes of every query, itself left out: query_id, id, distance, rank.

    Both tables have ``id`` and ``code``; a query is left out of its own result by its id.
    """
    codes, queries = (t.groupBy("id").agg(F.min("code").alias("code")) for t in (codes, queries))
    shards = -(-codes.count() // SHARD_CODES) or 1
    blocks = -(-queries.count() // BLOCK_QUERIES) or 1
    spread = lambda n: F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    base = codes.select("id", "code", spread(shards).alias("shard"), every(blocks).alias("block"))
    asked = queries.select("id", "code", every(shards).alias("shard"), spread(blocks).alias("block"))

    def search(rows: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(wanted):
            tables = SegmentTables(rows["id"].to_numpy(), rows["code"].to_numpy().view(np.uint64))
            for query, code in zip(wanted["id"], wanted["code"].to_numpy().view(np.uint64)):
                ids, distance = tables.nearest(code, k + 1)
                other = ids != query
                out.append(pd.DataFrame({"query_id": query, "id": ids[other][:k], "distance": distance[other][:k]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "distance": []}, dtype="int64")

    keys = ["shard", "block"]
    near = asked.groupBy(*keys).cogroup(base.groupBy(*keys))
    found = near.applyInPandas(lambda q, b: search(b, q), "query_id long, id long, distance long")
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def embedding_neighbours(vectors: DataFrame, k: int = 10, every: int = 100) -> DataFrame:
    """Nearest sign codes of every vector whose ``vec_id`` is divisible by ``every``, among all vectors."""
    codes = vectors.select(F.col("vec_id").alias("id"), sign_code("embedding").alias("code")).where("id is not null")
    return nearest_codes(codes, codes.where(F.col("id") % every == 0), k)
