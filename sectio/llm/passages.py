"""Passages that occur more than once in a corpus, found without comparing documents pairwise.

Every window of a document has an anchor: the short gram in it with the smallest
hash.  Equal windows have equal anchors, so a window can only be repeated if its
anchor is.  Neighbouring windows mostly share one anchor and form a run.

1. Runs are counted by anchor; runs with equal contents count as one from here on.
2. One text of each run with a repeated anchor goes to the shard of its anchor.
3. Each shard builds an index over its texts, a block at a time, and streams them
   through it to find the repeated windows.
4. The spans found go back to every document that has the run.

No step collects documents or runs outside the shuffle, and copies of a document
add no work to the index.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectio.llm import text as tx
from sectio.llm.suffixes import Extender, WindowOrder

BLOCK_SYMBOLS = 400_000
# Windows of a run that stay together when one anchor alone would exceed a block.
CELL_WINDOWS = 16


@dataclass(frozen=True)
class Unit:
    """What a window is made of, and its length."""

    words: bool
    window: int
    gram: int

    def sequence(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash values of the units, each text's first unit, and where each unit starts and ends in the bytes."""
        if self.words:
            starts, ends, first = tx.words(data, offsets)
            return tx.RangeHashes(tx.byte_values(data))(starts, ends), first, starts, ends
        at = np.arange(len(data) + 1)
        return tx.byte_values(data), offsets, at[:-1], at[1:]


def _sliding_minimum(keys: np.ndarray, width: int) -> np.ndarray:
    n = len(keys)
    padded = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    padded[:n] = keys
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[: n - width + 1], ahead[width - 1 : n])


def runs(values: np.ndarray, bounds: np.ndarray, unit: Unit) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text, first unit, end unit, the anchor's place, its hash, the run's hash."""
    size = unit.window
    if len(values) < size:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + tuple(np.zeros(0, np.uint64) for _ in range(2))
    hashes = tx.RangeHashes(values)
    grams = hashes.grams(unit.gram)
    # The upper half of the hash decides, then the place: the same choice wherever the window stands.
    low = np.uint64(0xFFFFFFFF)
    best = _sliding_minimum((grams & ~low) | np.arange(len(grams), dtype=np.uint64), size - unit.gram + 1)
    n = len(best)
    across = np.zeros(n + 1, np.int32)
    inner = bounds[1:-1]
    np.add.at(across, np.clip(inner - size + 1, 0, n), 1)
    np.add.at(across, np.clip(inner, 0, n), -1)
    # Bounds closer than a window overlap, so the sum can exceed one.
    whole = np.cumsum(across[:-1]) == 0
    new = whole.copy()
    new[1:] &= (best[1:] != best[:-1]) | ~whole[:-1]
    last = whole.copy()
    last[:-1] &= (best[1:] != best[:-1]) | ~whole[1:]
    first, end = np.flatnonzero(new), np.flatnonzero(last) + size
    anchor = (best[first] & low).astype(np.int64)
    text = np.searchsorted(bounds, first, "right") - 1
    return text, first, end, anchor, grams[anchor], hashes(first, end)


def _find_runs(unit: Unit) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tx.utf8(batch["text"])
            ids = batch["doc_id"]
            for a, b in tx.chunks(offsets):
                values, bounds, _, _ = unit.sequence(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
                text, first, _, _, anchor, content = runs(values, bounds, unit)
                columns = [first - bounds[text], anchor.view(np.int64), content.view(np.int64)]
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(a + text)), *map(pa.array, columns)], _RUN)

    return find


_RUN = ["doc_id", "start", "anchor", "content"]


def _cut_texts(unit: Unit) -> Callable:
    """Texts of the runs listed in ``wanted``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(batch["wanted"].is_valid())
            data, offsets = tx.utf8(batch["text"])
            for a, b in tx.chunks(offsets):
                part = data[offsets[a] : offsets[b]]
                values, bounds, begins, ends = unit.sequence(part, offsets[a : b + 1] - offsets[a])
                text, first, end, place, anchor, content = runs(values, bounds, unit)
                wanted = [{(w["anchor"], w["content"]): w["n"] for w in row} for row in batch["wanted"][a:b].to_pylist()]
                rows = []
                for t, f, e, p, *key in zip(*(x.tolist() for x in (text, first, end, place, anchor.view(np.int64), content.view(np.int64)))):
                    # Each listed run is cut once, though the document may repeat it.
                    n = wanted[t].pop(tuple(key), None)
                    if n:
                        rows.append((*key, n, a + t, p - f, part[begins[f] : ends[e - 1]].tobytes()))
                columns = list(zip(*rows)) or [[]] * 6
                out = [pa.array(c, t) for c, t in zip(columns, [*[pa.int64()] * 5, pa.binary()])]
                out[3] = batch["doc_id"].take(out[3])
                yield pa.RecordBatch.from_arrays(out, ["anchor", "content", "n", "doc_id", "place", "piece"])

    return cut


@dataclass
class Piece:
    """A text in the index, how often it occurs, the smallest document that has it, and the runs it belongs to."""

    symbols: np.ndarray
    n: int
    doc_id: int
    owners: list[tuple[int, int]] = field(default_factory=list)  # run, offset in the run


def repeated_windows(
    pieces: list[Piece], unit: Unit, index: Callable[[WindowOrder], Extender], across: bool
) -> list[np.ndarray]:
    """For each piece, which of its windows are repeated.

    With ``across`` a window counts if a document smaller than the piece's own
    has it, otherwise if it occurs twice anywhere.
    """
    symbols = np.concatenate([p.symbols for p in pieces]).astype(np.int64)
    lengths = np.array([len(p.symbols) for p in pieces])
    # A zero after each piece and a window of them at the end keep the pieces apart.
    starts = np.cumsum(lengths + 1) - lengths - 1
    text = np.zeros(lengths.sum() + len(pieces) + unit.window, np.int64)
    inside = np.arange(len(symbols)) + np.repeat(np.arange(len(pieces)), lengths)
    text[inside] = symbols + 1
    order = WindowOrder(text, unit.window)
    low = order.stream(index(order), starts, lengths)
    groups = np.flatnonzero(order.starts_window)
    per_symbol = lambda values, other: _spread(values, inside, lengths, len(text), other)[order.order]
    group = (np.cumsum(order.starts_window) - 1)[low]
    if across:
        first = np.minimum.reduceat(per_symbol([p.doc_id for p in pieces], np.iinfo(np.int64).max), groups)
        own = _spread([p.doc_id for p in pieces], inside, lengths, len(text), np.iinfo(np.int64).min)
        repeated = first[group] < own
    else:
        repeated = np.add.reduceat(per_symbol([p.n for p in pieces], 0), groups)[group] > 1
    repeated &= low >= 0
    return [repeated[s : s + n - unit.window + 1] for s, n in zip(starts, lengths)]


def _spread(values: list[int], inside: np.ndarray, lengths: np.ndarray, size: int, other: int) -> np.ndarray:
    out = np.full(size, other, np.int64)
    out[inside] = np.repeat(np.array(values, np.int64), lengths)
    return out


def _cells(pieces: list[Piece], places: list[int], unit: Unit) -> Iterator[list[Piece]]:
    """Cut the runs of one very common anchor so that they can be indexed in several blocks.

    Windows are grouped by their distance to the anchor, a cell at a time.  All
    windows of a cell contain its core, so equal windows have equal cores, and
    pieces with different cores needn't meet.
    """
    size, cells = unit.window, defaultdict(dict)
    for piece, place in zip(pieces, places):
        windows = len(piece.symbols) - size + 1
        for cell in range(-place // CELL_WINDOWS, (windows - 1 - place) // CELL_WINDOWS + 1):
            grid = place + cell * CELL_WINDOWS
            first, end = max(0, grid), min(windows, grid + CELL_WINDOWS)
            core = (cell, piece.symbols[grid + CELL_WINDOWS - 1 : grid + size].tobytes())
            part = piece.symbols[first : end + size - 1]
            same = cells[core].setdefault(part.tobytes(), Piece(part, 0, piece.doc_id))
            same.n += piece.n
            same.doc_id = min(same.doc_id, piece.doc_id)
            same.owners += [(run, first) for run, _ in piece.owners]
    for group in cells.values():
        group = list(group.values())
        if len(group) > 1 or group[0].n > 1 or len(group[0].owners) > 1:
            yield group


def _index_shard(unit: Unit, index: Callable[[WindowOrder], Extender], across: bool) -> Callable:
    """Spans of repeated windows in the runs of a partition, which come sorted by anchor."""

    def spans(pieces: list[Piece], keys: list[tuple]) -> pa.RecordBatch:
        out = []
        for piece, repeated in zip(pieces, repeated_windows(pieces, unit, index, across) if pieces else []):
            edges = np.flatnonzero(np.diff(repeated, prepend=False, append=False)).tolist()
            found = [(first, end - 1 + unit.window) for first, end in zip(edges[::2], edges[1::2])]
            for run, at in piece.owners:
                *key, n, doc_id = keys[run]
                # Another run has the same piece in a smaller document, which so repeats the whole of it.
                own = [(0, len(piece.symbols))] if across and doc_id > piece.doc_id else found
                out += [(*key, doc_id, False, at + begin, at + end) for begin, end in own]
                if across and n > 1:
                    out.append((*key, doc_id, True, at, at + len(piece.symbols)))
        columns = list(zip(*out)) or [[]] * 6
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], _SPAN)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number: dict[bytes, int] = defaultdict(lambda: len(number))
        block, keys, size = [], [], 0
        for anchor, rows in _by_anchor(batches):
            pieces, places, own = [], [], []
            for _, content, n, doc_id, place, piece in rows:
                if unit.words:
                    symbols = np.array([number[w] for w in piece.split()], np.int32)
                else:
                    symbols = np.frombuffer(piece, np.uint8)
                pieces.append(Piece(symbols, n, doc_id, [(len(own), 0)]))
                places.append(place)
                own.append((anchor, content, n, doc_id))
            total = sum(len(p.symbols) for p in pieces)
            if total > BLOCK_SYMBOLS:
                part, length = [], 0
                for group in _cells(pieces, places, unit):
                    part += group
                    length += sum(len(p.symbols) for p in group)
                    if length > BLOCK_SYMBOLS:
                        yield spans(part, own)
                        part, length = [], 0
                yield spans(part, own)
                continue
            for piece, key in zip(pieces, own):
                piece.owners = [(len(keys), 0)]
                keys.append(key)
            block += pieces
            size += total
            if size > BLOCK_SYMBOLS:
                yield spans(block, keys)
                block, keys, size = [], [], 0
                number.clear()
        yield spans(block, keys)

    return search


# ``later`` rows hold for the documents after the first that has the run, the others for the first one.
_SPAN = ["anchor", "content", "first_doc", "later", "begin", "end"]


def _by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[tuple]]]:
    anchor, rows = None, []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[0] != anchor and rows:
                yield anchor, rows
                rows = []
            anchor = row[0]
            rows.append(row)
    if rows:
        yield anchor, rows


def with_repeated_spans(docs: DataFrame, unit: Unit, index: Callable[[WindowOrder], Extender], across: bool) -> DataFrame:
    """``docs`` with ``repeated_spans``, an array of (begin, end) in units that repeated windows cover; null if there are none.

    Spans may overlap.  A column of that name is replaced.  A doc_id names one text: rows that repeat it must be copies.
    """
    texts = docs.select("doc_id", "text")
    found = texts.mapInArrow(_find_runs(unit), "doc_id long, start long, anchor long, content long")
    single = found.groupBy("anchor", "content").agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("doc_id"))
    times = F.sum("n").over(Window.partitionBy("anchor"))
    shared = single.withColumn("times", times).where("times > 1")
    wanted = shared.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "content", "n")).alias("wanted"))
    # A left join, as at the end, so that both read one shuffle of the texts.
    pieces = texts.join(wanted, "doc_id", "left").select("doc_id", "text", "wanted")
    pieces = pieces.mapInArrow(
        _cut_texts(unit), "anchor long, content long, n long, doc_id long, place long, piece binary"
    )
    shards = pieces.repartition("anchor").sortWithinPartitions("anchor")
    spans = shards.mapInArrow(
        _index_shard(unit, index, across),
        "anchor long, content long, first_doc long, later boolean, begin long, end long",
    )
    each = found.join(spans, ["anchor", "content"])
    if across:
        each = each.where(F.col("later") == (F.col("doc_id") > F.col("first_doc")))
    span = F.struct((F.col("start") + F.col("begin")).alias("begin"), (F.col("start") + F.col("end")).alias("end"))
    covered = each.groupBy("doc_id").agg(F.collect_set(span).alias("repeated_spans"))
    return docs.drop("repeated_spans").join(covered, "doc_id", "left")


def covered(spans: list[dict] | None, size: int) -> np.ndarray:
    """Which of ``size`` units the spans cover."""
    change = np.zeros(size + 1, np.int64)
    for span in spans or []:
        change[span["begin"]] += 1
        change[span["end"]] -= 1
    return np.cumsum(change[:-1]) > 0
