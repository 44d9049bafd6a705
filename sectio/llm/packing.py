"""Best-two-fit packing of tokenised documents into fixed-length sequences.

A sequence is filled greedily with the longest pieces that fit; then its
smallest piece is swapped for the two unpacked pieces that fill the widened gap
most tightly.  Only piece lengths matter for that choice, so the plan is made on
the number of pieces of each length, at most one count per length whatever the
corpus holds, and every step packs as many equal sequences as the counts allow.
Pieces then take their places by their rank among pieces of the same length.

Defined cases: a null text is empty and packs as its end mark alone; repeated
rows are packed as often as they occur; an empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectio.session import materialise

CAPACITY = 2048
END_ID = 0
# Words whose ids a worker remembers before it starts afresh; a matter of speed only.
REMEMBERED_WORDS = 1_000_000
RANK_SPLITS = 64


class WordTokens:
    """Token ids of whole texts, encoding each different word once.

    For tokenizers that split at white space and drop it, so that a text's ids
    are those of its words in a row.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        special = {token.content: number for number, token in self.tokenizer.get_added_tokens_decoder().items()}
        self.mark, self.mark_id = next(iter(special.items()), (None, None))
        self.known: dict[bytes, bytes] = {}

    def _encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of every word, from one call for all, with a special token between them."""
        texts = [w.decode() for w in words]
        if self.mark:
            ids = np.array(self.tokenizer.encode(self.mark.join(texts), add_special_tokens=False).ids, "<u4")
            ends = [*np.flatnonzero(ids == self.mark_id).tolist(), len(ids)]
            if len(ends) == len(words):
                data = ids.tobytes()
                return [data[4 * a : 4 * b] for a, b in zip([0, *(e + 1 for e in ends[:-1])], ends)]
        # Some word holds the special token itself.
        codes = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(code.ids, "<u4").tobytes() for code in codes]

    def ids(self, text: bytes) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        words, known = text.split(), self.known
        new = list(set(words).difference(known))
        if new:
            if len(known) + len(new) > REMEMBERED_WORDS:
                known.clear()
                new = list(set(words))
            known.update(zip(new, self._encode(new)))
        return b"".join([known[w] for w in words])


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """The tokenizer of this worker, kept from one task to the next."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Cut the tokens of every document, closed by the end id, into pieces of at most ``capacity``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = word_tokens(tokenizer), np.array([END_ID], "<u4").tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                ids = tokens.ids(text or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows)) or [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _PIECE)], schema=_pieces)

    return docs.select("doc_id", "text").mapInArrow(
        cut, "doc_id bigint, piece int, start long, length long, ids_crc32 long"
    )


_PIECE = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
_pieces = pa.schema(list(zip(["doc_id", "piece", "start", "length", "ids_crc32"], _PIECE)))


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[int]]]:
    """Patterns of piece lengths and how many sequences use each; ``counts[n]`` pieces have length n."""
    left, capacity, patterns = counts.copy(), len(counts) - 1, []

    def longest(most: int) -> int:
        fits = np.flatnonzero(left[1 : most + 1])
        return int(fits[-1]) + 1 if len(fits) else 0

    while length := longest(capacity):
        pattern, gap = [], capacity
        while length:
            pattern.append(length)
            left[length] -= 1
            gap -= length
            length = longest(gap)
        if gap and len(pattern) > 1:
            pair = _two_that_fit(left, gap + pattern[-1])
            if sum(pair) > pattern[-1]:
                left[pattern.pop()] += 1
                pattern += pair
                left[pair[0]] -= 1
                left[pair[1]] -= 1
        used = np.bincount(pattern, minlength=capacity + 1)
        times = 1 + int((left[used > 0] // used[used > 0]).min())
        left -= (times - 1) * used
        patterns.append((times, pattern))
    return patterns


def _two_that_fit(left: np.ndarray, room: int) -> list[int]:
    """The two unpacked lengths with the largest sum within ``room``, or none."""
    sizes = np.flatnonzero(left[: room + 1])
    other = np.searchsorted(sizes, room - sizes, "right") - 1
    other -= (other == np.arange(len(sizes))) & (left[sizes] < 2)
    total = np.where(other >= 0, sizes + sizes[other], 0)
    if not total.any():
        return []
    best = int(total.argmax())
    return [int(sizes[best]), int(sizes[other[best]])]


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``."""
    spark = pieces.sparkSession
    stored = materialise(pieces)
    split = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_SPLITS)).cast("int")
    stored = stored.withColumn("_split", split)
    # One count per length and split: a table of fixed size.
    per_split = stored.groupBy("length", "_split").agg(F.count(F.lit(1)).alias("n")).collect()
    table = np.zeros((capacity + 1, RANK_SPLITS), np.int64)
    for row in per_split:
        table[row["length"], row["_split"]] = row["n"]
    before = np.cumsum(table, axis=1) - table

    slots: list[tuple] = []
    taken, sequence = np.zeros(capacity + 1, np.int64), 0
    for times, pattern in plan_sequences(table.sum(axis=1)):
        offset = 0
        for length in pattern:
            slots.append((length, int(taken[length]), times, sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    starts = [(r["length"], r["_split"], int(before[r["length"], r["_split"]])) for r in per_split]
    first = spark.createDataFrame(starts, "length long, _split int, _before long")
    order = Window.partitionBy("length", "_split").orderBy("doc_id", "piece")
    ranked = stored.withColumn("_rank", F.row_number().over(order) - 1).join(F.broadcast(first), ["length", "_split"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))

    # The places of a length, in rank order, as one array: a rank finds its place by its position there.
    columns = list(zip(*slots)) or [[]] * 5
    by_length = [np.array(c, np.int64) for c in columns]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, rank, _, at, offset = by_length
        order = np.lexsort((rank, length))
        key = length[order] << 48 | rank[order]
        for batch in batches:
            own, of = batch["_rank"].to_numpy(), batch["length"].to_numpy()
            slot = order[np.searchsorted(key, of << 48 | own, "right") - 1]
            added = [pa.array(at[slot] + own - rank[slot]), pa.array(offset[slot])]
            kept = [batch[c] for c in names]
            yield pa.RecordBatch.from_arrays([*kept, *added], names=[*names, "sequence_id", "offset"])

    names = pieces.columns
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema.fields)
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Pack all ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity`` tokens."""
    return pack(token_pieces(docs, tokenizer, capacity), capacity)
