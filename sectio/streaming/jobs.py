"""Structured Streaming jobs.

Every job reads a folder of Parquet files as a stream (files may arrive in any
order and any split), keeps its state and progress in a checkpoint folder, and
runs until the files present have been processed (``availableNow``).  Run it
again after new files arrive, or after a crash, and it resumes from the
checkpoint: nothing is lost and nothing is counted twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sectio.functions.text import inline_headings, split_basket_line, split_tab_items
from sectio.operators import align as al
from sectio.operators import entity as en
from sectio.operators import linking as ln
from sectio.operators.mining import frequent_itemsets
from sectio.settings import ALIGNMENT_SUPPORT, EDITIONS
from sectio.sources.entities import decoded_entity_rows
from sectio.sources.pages import ARTICLE_COLUMNS, import_articles, latest_revisions
from sectio.streaming import keyed
from sectio.streaming.snapshots import next_version, read_latest, write_version, written

ENTITY_LINES_SCHEMA = "line_no bigint, line string"
BASKET_LINES_SCHEMA = "line_no bigint, line string"
PAGES_SCHEMA = (
    "wiki string, id bigint, ns bigint, title string, redirect_title string, revision_id bigint, "
    "revision_timestamp timestamp, revision_text string"
)
SECTIONS_SCHEMA = "page_id bigint, lang string, title string, sections array<string>"
ARTICLES_SCHEMA = "lang string, page_id bigint, title string, revision_id bigint, timestamp timestamp, text string"


def _source(spark: SparkSession, source_dir: str, schema: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    return reader.parquet(source_dir)


def _run(*writers: DataStreamWriter) -> None:
    """Run the streams side by side until the files present have been processed; a failure leaves none running."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
            if query.exception() is not None:
                raise RuntimeError(str(query.exception()))
    finally:
        for query in queries:
            query.stop()


# ---------------------------------------------------------------- entity links

def _entity_lines_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                         editions: Sequence[str], files_per_batch: int | None) -> DataStreamWriter:
    dec = decoded_entity_rows(_source(spark, source_dir, ENTITY_LINES_SCHEMA, files_per_batch), editions)
    bad = F.col("reason").isNotNull()
    rows = dec.where(bad | (F.col("n_listed") >= 2)).select(
        F.when(bad, "invalid").otherwise("link").alias("kind"), "line_no", "reason", "entity_id", *editions
    )
    return (rows.writeStream.format("parquet").partitionBy("kind")
            .option("checkpointLocation", checkpoint_dir).option("path", f"{out_dir}/decoded"))


def _streamed_links(spark: SparkSession, out_dir: str, editions: Sequence[str]) -> DataFrame:
    columns = ["entity_id", *editions]
    schema = ", ".join(["line_no bigint", "reason string", *[f"{c} string" for c in columns], "kind string"])
    return spark.read.schema(schema).parquet(f"{out_dir}/decoded").where("kind = 'link'").select(*columns).distinct()


def stream_entity_links(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
    editions: Sequence[str] = EDITIONS, files_per_batch: int | None = 1,
) -> DataFrame:
    """Decode entity dump lines as they arrive into the wide link table.

    Every line is decoded once; links and undecodable lines, with their reason,
    go to one exactly-once file sink under different ``kind``s.  A link that
    arrives again is appended again; the returned table has it once.  So batches
    keep no state, and their cost doesn't grow with what arrived before.
    """
    _run(_entity_lines_stream(spark, source_dir, out_dir, checkpoint_dir, editions, files_per_batch))
    return _streamed_links(spark, out_dir, editions)


# ---------------------------------------------------------------- token counts

def stream_heading_counts(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Occurrence counts of every basket item, kept current as basket lines arrive.

    A stateful streaming aggregate; after each micro-batch the complete counts
    become the stored table's next version, so readers always find a whole one.
    """
    lines = _source(spark, source_dir, BASKET_LINES_SCHEMA, files_per_batch)
    counts = lines.select(F.explode(split_tab_items(F.col("line"))).alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("count")
    )
    target = f"{out_dir}/counts"

    def store(batch: DataFrame, batch_id: int) -> None:
        write_version(batch, target, batch_id)

    _run(counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint_dir).foreachBatch(store))
    return read_latest(spark, target)


# ---------------------------------------------------------------- itemsets

def stream_multilingual_itemsets(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, min_support: float,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Re-mine frequent itemsets over all basket lines received so far, after each micro-batch.

    By default all files present form one batch, as every batch mines the whole
    history.  The first one should hold more than ``1 / min_support`` lines: below
    that, every subset of every basket is frequent.

    Each batch's baskets are stored under its batch id (rewritten if the batch
    is replayed), then FP-growth runs over every stored basket and the itemsets
    are written as the batch's version.
    """
    lines = _source(spark, source_dir, BASKET_LINES_SCHEMA, files_per_batch)
    baskets_root = f"{out_dir}/baskets"
    itemsets_root = f"{out_dir}/itemsets"

    def mine(batch: DataFrame, batch_id: int) -> None:
        (batch.select("line_no", split_basket_line(F.col("line")).alias("items"))
         .withColumn("batch", F.lit(int(batch_id)).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch")
         .parquet(baskets_root))
        itemsets = frequent_itemsets(spark.read.parquet(baskets_root), min_support)
        (itemsets.withColumn("version", F.lit(int(batch_id)).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("version")
         .parquet(itemsets_root))

    _run(lines.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(mine))
    return read_latest(spark, itemsets_root)


# ---------------------------------------------------------------- sections

def _page_revisions_stream(spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str,
                           files_per_batch: int | None) -> DataStreamWriter:
    def merge(batch: DataFrame, batch_id: int) -> None:
        latest = latest_revisions(batch, {"sections": inline_headings(F.col("revision_text"))})
        keyed.merge(spark, f"{out_dir}/sections", latest, ["lang", "page_id"], batch_id, ["timestamp", "revision_id"])

    pages = _source(spark, source_dir, PAGES_SCHEMA, files_per_batch)
    return pages.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(merge)


def _streamed_sections(spark: SparkSession, out_dir: str) -> DataFrame:
    return keyed.read_rows(spark, f"{out_dir}/sections", SECTIONS_SCHEMA).where(F.size("sections") > 0)


def stream_article_sections(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int | None = 1
) -> DataFrame:
    """Section table kept current as page revisions arrive; each page shows its latest revision.

    Each batch's latest revisions are merged into the stored table by
    ``(lang, page_id)``.  The table holds, per page, the title and headings of its
    newest revision with that revision's timestamp and id, never the article
    text, so it is all the state there is.  A page whose newest revision has no
    heading is stored without any, and left out when the table is read.
    """
    _run(_page_revisions_stream(spark, source_dir, out_dir, checkpoint_dir, files_per_batch))
    return _streamed_sections(spark, out_dir)


# ---------------------------------------------------------------- alignment

def stream_alignment(
    spark: SparkSession, pages_dir: str, entity_dir: str, stop: DataFrame, out_dir: str, checkpoint_dir: str,
    min_support: float = ALIGNMENT_SUPPORT, files_per_batch: int | None = 1,
) -> DataFrame:
    """Heading alignment kept current while page revisions and entity lines arrive.

    The section table and the link table are maintained by their own
    streams, side by side; after they have taken in the files present, the
    alignment is recomputed from the two stored tables and written as a new version.
    """
    _run(
        _page_revisions_stream(spark, pages_dir, f"{out_dir}/pages", f"{checkpoint_dir}/pages", files_per_batch),
        _entity_lines_stream(spark, entity_dir, f"{out_dir}/entities", f"{checkpoint_dir}/entities", EDITIONS, files_per_batch),
    )
    titles = ln.unpivot_links(_streamed_links(spark, f"{out_dir}/entities", EDITIONS))
    linked = ln.link_articles(_streamed_sections(spark, f"{out_dir}/pages"), titles)
    aligned = al.align_sections(en.entity_sections(linked, stop), min_support, ordered=False)
    target = f"{out_dir}/alignment"
    write_version(aligned, target, next_version(spark, target))
    return read_latest(spark, target)


# ---------------------------------------------------------------- article upserts

def upsert_articles(spark: SparkSession, root: str, batches, buckets: int = keyed.BUCKETS) -> DataFrame:
    """Merge named batches ``(name, pages DataFrame)`` into the article table at ``root``, in the given order.

    A stored row is replaced only by a later revision (later timestamp, or the
    same timestamp and a greater revision id), so merging a batch twice leaves
    the table unchanged.  The names of merged batches are recorded next to the
    table, so a restart skips what was already merged and resumes at the first
    unmerged batch.
    """
    log, table, done = f"{root}/_merged", f"{root}/table", set()
    if written(spark, f"{log}/part-*"):
        done = {r.name for r in spark.read.parquet(log).select("name").distinct().collect()}
    for name, batch in batches:
        if name in done:
            continue
        version = (keyed.last_version(spark, table) or 0) + 1
        articles = import_articles(batch).select(*ARTICLE_COLUMNS)
        keyed.merge(spark, table, articles, ["lang", "page_id"], version, ["timestamp", "revision_id"], buckets)
        spark.createDataFrame([(name, version)], "name string, version bigint").write.mode("append").parquet(log)
        done.add(name)
    return keyed.read_rows(spark, table, ARTICLES_SCHEMA)
