"""Remove passages that an earlier document has, by an FM-index in every shard.

The index is the Burrows-Wheeler transform of the shard's texts, with words as
symbols, in a wavelet tree: one bit vector for each bit of a symbol, compressed to
64-bit blocks with running counts.  Documents are streamed through it by backward
search, all of a block side by side.

Defined cases: a null text has no words; repeated rows of a doc_id don't remove
each other; documents without a doc_id are left as they are; an empty table stays
empty; other columns are kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from sectio.llm.passages import Unit, covered, with_repeated_spans
from sectio.llm.suffixes import WindowOrder

WINDOW_WORDS = 50
WORDS = Unit(words=True, window=WINDOW_WORDS, gram=8)


class BitVector:
    """Bits with their number before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(np.append(bits, np.zeros(64 - len(bits) % 64, bool)), bitorder="little")
        self.blocks = packed.view("<u8")
        ones = np.bitwise_count(self.blocks).astype(np.int64)
        self.before = (np.cumsum(ones) - ones).astype(np.int32)

    def ones(self, places: np.ndarray) -> np.ndarray:
        block = places >> 6
        below = (np.uint64(1) << (places & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.blocks[block] & below)


class WaveletTree:
    """Counts of any symbol before any place of a sequence, level by level from the highest bit."""

    def __init__(self, order: WindowOrder):
        sequence = order.preceding()
        kinds = int(sequence.max()) + 1
        self.shifts = range(max(1, (kinds - 1).bit_length()) - 1, -1, -1)
        self.levels, self.zeros = [], []
        for shift in self.shifts:
            bits = (sequence >> shift & 1).astype(bool)
            self.levels.append(BitVector(bits))
            self.zeros.append(len(bits) - int(bits.sum()))
            sequence = np.concatenate([sequence[~bits], sequence[bits]])
        self.start = np.zeros(kinds, np.int64)
        self.start = self._descend(np.arange(kinds), self.start)

    def _descend(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        for shift, level, zeros in zip(self.shifts, self.levels, self.zeros):
            ones = level.ones(places)
            places = np.where(symbols >> shift & 1, zeros + ones, places - ones)
        return places

    def ranks(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        return self._descend(symbols, places) - self.start[symbols]


def with_earlier_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``repeated_spans``: the word ranges covered by 50-word windows that a smaller doc_id has too."""
    return with_repeated_spans(docs, WORDS, WaveletTree, across=True)


def remove_earlier_passages(docs: DataFrame) -> DataFrame:
    """Word counts and a digest of what is left of every document: doc_id, n_words, n_removed, kept_sha256."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"].to_pylist(), batch["repeated_spans"].to_pylist()):
                words = (text or "").encode().split()
                gone = covered(spans, len(words)) if spans else np.zeros(len(words), bool)
                kept = [words[i] for i in np.flatnonzero(~gone)] if spans else words
                rows.append((len(words), int(gone.sum()), hashlib.sha256(b" ".join(kept)).hexdigest()))
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 3, [pa.int64(), pa.int64(), pa.string()])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], ["doc_id", "n_words", "n_removed", "kept_sha256"])

    spans = with_earlier_passages(docs.select("doc_id", "text"))
    return spans.mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept_sha256 string")
