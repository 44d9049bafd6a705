"""How far the vocabularies of a language's sources lie apart, and which terms set each source off.

A text is split at ASCII white space into chunks.  Chunks are counted for each
document first; every chunk that the corpus holds is split into terms once, and
its terms take over the counts.  A row holds a chunk's or a term's counts in all
sources, of which a language has few.  A term is a run of ASCII letters and
non-ASCII characters, with A to Z in lower case.  A language keeps the terms that
enough of its documents hold.

Shares of a source and of its language are smoothed counts in billionths, and
``floor((p - q)^2 / q)`` compares share p with share q.  All of it is integer
arithmetic, so results don't depend on the order of the rows.

Defined cases: a null text, language or source is the empty string; every row is
a document, repeated ones too; a source without kept terms has a count of zero
for each; an empty table stays empty.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectio.llm import text as tx
from sectio.operators.common import bounded_broadcast
from sectio.session import materialise, run_folder
from sectio.sources.writers import store

TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
LEAST_DOCUMENTS = 3
MOST_TERMS = 200
# Text that is split at once, and chunks that a task holds before it hands them on.
HELD_BYTES = 1 << 22
HELD_CHUNKS = 1_000_000
SCALE = 1_000_000_000

_GROUP = ["lang", "source"]
_TERM = re.compile(TERM)
_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _merged(batch: pa.Table, by: str) -> pa.Table:
    """One row for each source and value of ``by``.

    ``first`` and ``last`` are the outermost documents, and ``documents`` is their
    number, where 3 stands for more than two.
    """
    key = np.zeros(len(batch), np.int64)
    for column in (*_GROUP, by):
        codes = batch[column].combine_chunks().dictionary_encode()
        key = key * (len(codes.dictionary) + 1) + codes.indices.to_numpy()
    order = np.argsort(key, kind="stable")
    new = np.diff(key[order], prepend=-1) != 0
    starts, run = np.flatnonzero(new), np.cumsum(new) - 1
    if not len(starts):
        return batch
    n, documents, first, last = (batch[c].to_numpy()[order] for c in _NUMBERS)
    low, high = np.minimum.reduceat(first, starts), np.maximum.reduceat(last, starts)
    between = ((first != low[run]) & (first != high[run])) | ((last != low[run]) & (last != high[run])) | (documents > 2)
    documents = np.where(np.logical_or.reduceat(between, starts), 3, 1 + (low != high))
    names = batch.select([*_GROUP, by]).take(order[starts])
    numbers = [np.add.reduceat(n, starts), documents, low, high]
    return pa.table([*names.columns, *map(pa.array, numbers)], [*_GROUP, by, *_NUMBERS])


def chunk_counts(docs: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each chunk of a source, and the ``documents`` that have it as in ``_merged``.

    A task may have several rows for a chunk, of different documents.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        document, held = TaskContext.get().partitionId() << 40, []
        for batch in batches:
            _, offsets = tx.utf8(batch["text"])
            for a, b in tx.chunks(offsets, HELD_BYTES):
                part = batch.slice(a, b - a)
                chunks = pc.ascii_split_whitespace(part["text"])
                owner, chunk = pc.list_parent_indices(chunks).to_numpy(), pc.list_flatten(chunks).dictionary_encode()
                # Each document's chunks, counted as numbers.
                kinds = max(len(chunk.dictionary), 1)
                pairs, n = np.unique(owner.astype(np.int64) * kinds + chunk.indices.to_numpy(), return_counts=True)
                owner, place = pairs // kinds, pa.array(pairs // kinds + document)
                columns = [*(part[c].take(pa.array(owner)) for c in _GROUP), chunk.dictionary.take(pa.array(pairs % kinds))]
                rows = pa.table([*columns, pa.array(n), pa.array(np.ones(len(n), np.int64)), place, place], [*_GROUP, "chunk", *_NUMBERS])
                held.append(_merged(rows.filter(pc.field("chunk") != ""), "chunk"))
                document += b - a
                if sum(map(len, held)) > HELD_CHUNKS:
                    yield from _merged(pa.concat_tables(held), "chunk").to_batches()
                    held = []
        if held:
            yield from _merged(pa.concat_tables(held), "chunk").to_batches()

    return docs.mapInArrow(count, f"lang string, source string, chunk string, {_NUMBER_TYPES}")


_NUMBERS = ["n", "documents", "first", "last"]
_NUMBER_TYPES = "n long, documents long, first long, last long"


def _split_into_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows of the terms in place of the chunks, which come sorted, so that each is split once."""
    last, last_terms = None, []
    for batch in batches:
        chunks = batch["chunk"].dictionary_encode()
        names = chunks.dictionary.to_pylist()
        terms = [last_terms if name == last else _TERM.findall(name.translate(_LOWER)) for name in names]
        if names:
            last, last_terms = names[-1], terms[-1]
        sizes = np.array([len(t) for t in terms], np.int64)
        codes = chunks.indices.to_numpy()
        rows = np.repeat(np.arange(len(batch)), sizes[codes])
        # Where a row's terms stand in the list of all terms.
        begins = np.repeat((np.cumsum(sizes) - sizes)[codes] - np.cumsum(sizes[codes]) + sizes[codes], sizes[codes])
        term = pa.array([t for each in terms for t in each], pa.string()).take(pa.array(begins + np.arange(len(rows))))
        table = pa.table(batch.drop_columns(["chunk"]).take(pa.array(rows)).columns, [*_GROUP, *_NUMBERS]).append_column("term", term)
        yield from _merged(table.select([*_GROUP, "term", *_NUMBERS]), "term").to_batches()


def term_counts(docs: DataFrame, least_documents: int = LEAST_DOCUMENTS) -> DataFrame:
    """Terms that ``least_documents`` (3 at most) of a language's documents hold, a row for each.

    ``sources`` is an array of the sources that have the term and how often, and
    ``lang_n`` their sum.
    """
    if least_documents > 3:
        raise ValueError("at most 3 documents")
    chunks = chunk_counts(docs).repartition("chunk").sortWithinPartitions("chunk")
    terms = chunks.mapInArrow(_split_into_terms, f"lang string, source string, term string, {_NUMBER_TYPES}").repartition("lang", "term")
    # A third document sets bits that those of the outermost two don't have: 128 random ones for each.
    bits = lambda c: [F.xxhash64(c), F.xxhash64(c, F.lit(1))]
    joined = [F.bit_or(a.bitwiseOR(b)).alias(f"bits_{i}") for i, (a, b) in enumerate(zip(bits("first"), bits("last")))]
    counts = terms.groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.max("documents").alias("documents"), F.min("first").alias("first"), F.max("last").alias("last"), *joined
    )
    whole = counts.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.max("documents").alias("documents"), F.min("first").alias("first"), F.max("last").alias("last"),
        *(F.bit_or(f"bits_{i}").alias(f"bits_{i}") for i in range(2)), F.collect_list(F.struct("source", "n")).alias("sources"),
    )
    more = F.lit(False)
    for i, (a, b) in enumerate(zip(bits("first"), bits("last"))):
        more |= F.col(f"bits_{i}") != a.bitwiseOR(b)
    held_by = F.when((F.col("documents") > 2) | more, 3).when(F.col("first") != F.col("last"), 2).otherwise(1)
    return whole.where(held_by >= least_documents).select("lang", "term", "lang_n", "sources")


def share_of(n: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term that occurs ``n`` of ``total`` times, in billionths."""
    scaled = F.lit(SCALE).cast("decimal(10, 0)") * (n + 1).cast("decimal(20, 0)")
    return 1 + F.call_function("div", scaled, (total + terms).cast("decimal(20, 0)"))


def share(n: str | int, total: str) -> Column:
    return share_of(F.expr(str(n)), F.col(total), F.col("terms"))


def difference(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div {q}")


def _source_pairs(terms: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for each ordered pair of a language's sources, summed over all kept terms.

    Every task gets the list of sources, which is small beside the result: that
    has a row for each pair of them.
    """
    names, totals = defaultdict(list), defaultdict(list)
    for lang, source, total in sorted(map(tuple, groups.select(*_GROUP, F.col("total") + F.col("terms")).collect())):
        names[lang].append(source)
        totals[lang].append(total)

    def shares(n: np.ndarray, total: np.ndarray) -> np.ndarray:
        """As ``share_of``, in two steps that stay within 64 bits."""
        whole, rest = np.divmod((n + 1) * 100_000, total)
        return 1 + whole * 10_000 + rest * 10_000 // total

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(own), len(own)), np.int64) for lang, own in names.items()}
        for batch in batches:
            of_lang, lists = np.array(batch["lang"].to_pylist(), object), batch["sources"]
            for lang in set(of_lang):
                own = lists.filter(pa.array(of_lang == lang))
                rows, flat = pc.list_parent_indices(own).to_numpy(), pc.list_flatten(own)
                place = pc.index_in(flat.field("source"), pa.array(names[lang], pa.string())).to_numpy()
                counts = np.zeros((len(own), len(names[lang])), np.int64)
                counts[rows, place] = flat.field("n").to_numpy()
                p = shares(counts, np.array(totals[lang], np.int64))
                for i in range(p.shape[1]):
                    apart = p[:, i : i + 1] - p
                    sums[lang][i] += (apart * apart // p).sum(axis=0)
        found = [(lang, a, b, int(n)) for lang, own in names.items() for a, row in zip(own, sums[lang]) for b, n in zip(own, row) if a != b]
        columns = [pa.array(c, t) for c, t in zip(list(zip(*found)) or [[]] * 4, [*[pa.string()] * 3, pa.int64()])]
        yield pa.RecordBatch.from_arrays(columns, [*_GROUP, "item", "value"])

    each = terms.select("lang", "sources").mapInArrow(add, "lang string, source string, item string, value long")
    return each.groupBy(*_GROUP, "item").agg(F.sum("value").alias("value"))


def source_divergence(
    docs: DataFrame, least_documents: int = LEAST_DOCUMENTS, most_terms: int = MOST_TERMS
) -> DataFrame:
    """Ranked differences of every source from the others and from its language.

    ``part`` is 'pair' for another source in ``item``, or 'term' for a term that
    the source uses more than its language does, up to ``most_terms`` of them.
    """
    text = lambda c: F.coalesce(c, F.lit("")).alias(c)
    docs = docs.select(*map(text, (*_GROUP, "text")))
    kept = store(term_counts(docs, least_documents), f"{run_folder(docs.sparkSession, 'source-divergence')}/terms")
    counts = kept.select("lang", "term", "lang_n", F.inline("sources"))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = counts.groupBy(*_GROUP).agg(F.sum("n").alias("total"))
    groups = docs.select(*_GROUP).distinct().join(totals, _GROUP, "left").join(langs, "lang", "left")
    groups = materialise(groups.na.fill(0, ["total", "terms", "lang_total"]))
    # Without kept terms there is nothing to compare: every value is zero.
    pairs = _source_pairs(kept, groups.where("terms > 0"))
    others = groups.where("terms = 0").select("lang", "source")
    none = others.join(others.withColumnRenamed("source", "item"), "lang").where("source <> item")
    pairs = pairs.unionByName(none.withColumn("value", F.lit(0).cast("long")))
    terms = counts.join(groups, _GROUP).select(
        *_GROUP, F.col("term").alias("item"), share("n", "total").alias("p"), share("lang_n", "lang_total").alias("q")
    )
    terms = terms.where("p > q").select(*_GROUP, "item", difference("p", "q").alias("value"))
    order = Window.partitionBy(*_GROUP).orderBy(F.desc("value"), "item")
    ranked = lambda rows, part: rows.withColumn("part", F.lit(part)).withColumn("rank", F.row_number().over(order))
    return ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= most_terms)).select(
        *_GROUP, "part", "item", "value", "rank"
    )
