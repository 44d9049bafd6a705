"""Remove byte passages that occur more than once, by a run-length index in every shard.

In a repetitive corpus the Burrows-Wheeler transform has long runs of one byte.
The index keeps only the runs: where each begins, its byte, how often the byte
came before, and the text position at the run's end, from which any other
position can be reached.  Documents are streamed through it by backward search,
all of a block side by side.

Defined cases: a null text is empty; repeated rows are repeats of each other, so
their text is removed if it is long enough; documents without a doc_id are left
as they are; an empty table stays empty; other columns are kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectio.llm.passages import Unit, covered, with_repeated_spans
from sectio.llm.suffixes import WindowOrder

WINDOW_BYTES = 200
BYTES = Unit(words=False, window=WINDOW_BYTES, gram=32)


class RunLengthIndex:
    """The runs of a Burrows-Wheeler transform, with counts and sampled positions."""

    def __init__(self, order: WindowOrder):
        transform = order.preceding()
        new = np.ones(len(transform), bool)
        new[1:] = transform[1:] != transform[:-1]
        self.first = np.flatnonzero(new)
        self.symbol = transform[self.first]
        length = np.diff(np.append(self.first, len(transform)))
        # Runs by symbol, then place: what a symbol counts before a run is a difference of two sums.
        by_symbol = np.argsort(self.symbol, kind="stable")
        self.key = self.symbol[by_symbol] * len(self.first) + by_symbol
        self.sums = np.append(0, np.cumsum(length[by_symbol]))
        self.start = np.searchsorted(self.key, np.arange(int(transform.max()) + 2) * len(self.first))
        self.before = order.before
        self.end_position = order.order[self.first + length - 1]

    def run(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, places, "right") - 1

    def ranks(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        run = self.run(places)
        at = np.searchsorted(self.key, symbols * len(self.first) + run)
        partly = np.where(self.symbol[run] == symbols, places - self.first[run], 0)
        return self.sums[at] - self.sums[self.start[symbols]] + partly

    def positions(self, places: np.ndarray) -> np.ndarray:
        """Text positions of sorted places, each by steps to the left until a run's end is met."""
        places, steps = places.copy(), np.zeros(len(places), np.int64)
        todo = np.arange(len(places))
        ends = np.append(self.first[1:], self.sums[-1]) - 1
        out = np.zeros(len(places), np.int64)
        while len(todo):
            run = self.run(places[todo])
            done = ends[run] == places[todo]
            out[todo[done]] = self.end_position[run[done]] + steps[todo[done]]
            todo, run = todo[~done], run[~done]
            symbol = self.symbol[run]
            places[todo] = self.before[symbol] + self.ranks(symbol, places[todo])
            steps[todo] += 1
        return out % self.sums[-1]


def with_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with ``repeated_spans``: the byte ranges covered by 200-byte strings that start anywhere else too."""
    return with_repeated_spans(docs, BYTES, RunLengthIndex, across=False)


def _kept(text: str | None, spans: list[dict] | None) -> tuple[bytes, bytes, np.ndarray]:
    data = (text or "").encode()
    if not spans:
        return data, data, np.zeros(0, bool)
    gone = covered(spans, len(data))
    return data, np.frombuffer(data, np.uint8)[~gone].tobytes(), gone


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """Sizes and a digest of what is left: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch["text"].to_pylist(), batch["repeated_spans"].to_pylist()):
                data, kept, gone = _kept(text, spans)
                begins = np.count_nonzero(np.diff(gone, prepend=False) & gone)
                rows.append((len(data), len(data) - len(kept), int(begins), hashlib.sha256(kept).hexdigest()))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
            columns = [pa.array(c, t) for c, t in zip(list(zip(*rows)) or [[]] * 4, kinds)]
            names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names)

    spans = with_repeated_passages(docs.select("doc_id", "text"))
    return spans.mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """``docs`` with the repeated passages cut out of ``text``; a character cut in half goes as a whole.

    ``n_chars``, where there is one, is the new length.
    """
    names = docs.columns
    # The columns travel as one, so that none can clash with the spans.
    packed = docs.select("doc_id", "text", F.struct(*names).alias("document"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = zip(batch["text"].to_pylist(), batch["repeated_spans"].to_pylist())
            texts = [_kept(text, spans)[1].decode(errors="ignore") if spans else text for text, spans in pairs]
            columns = [pa.array(texts, pa.string()) if n == "text" else c for n, c in zip(names, batch["document"].flatten())]
            yield pa.RecordBatch.from_arrays(columns, names)

    left = with_repeated_passages(packed).select("text", "document", "repeated_spans").mapInArrow(cut, docs.schema)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in names else left
