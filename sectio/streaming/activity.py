"""Heading use by month, from a stream of page revisions in any order.

A month is open until a revision arrives from more than ``max_delay`` after its
end.  Open months form the working state, a versioned table of which each batch
writes the next version.  The rows of a month that closes leave it for an
archive.  Revisions that come later still are set aside, and ``heading_activity``
adds them to the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectio.functions.text import inline_headings
from sectio.session import materialise
from sectio.streaming.jobs import PAGES_SCHEMA, _run, _source
from sectio.streaming.snapshots import write_version, written

# One row for each heading of a revision.
_ROW = "lang string, month date, section string, page_id long, revision_id long, revision_timestamp timestamp, digest long"
_COLUMNS = [c.split()[0] for c in _ROW.split(", ")]


def revision_headings(pages: DataFrame) -> DataFrame:
    """The different headings of every article revision, with its month in UTC; copies of a row count once."""
    utc = F.to_utc_timestamp("revision_timestamp", F.current_timezone())
    month = F.trunc(F.to_date(utc), "month")
    rows = pages.where((F.col("ns") == 0) & F.col("redirect_title").isNull()).select(
        F.col("wiki").alias("lang"), month.alias("month"), F.explode(F.array_distinct(inline_headings("revision_text"))).alias("section"),
        F.col("id").alias("page_id"), "revision_id", "revision_timestamp", F.xxhash64("title", "revision_text").alias("digest"),
    )
    return rows.distinct()


def _stored(spark: SparkSession, out_dir: str, name: str, schema: str = _ROW) -> DataFrame:
    """All versions of one of the tables, none before its first row."""
    schema = f"{schema}, version long"
    found = written(spark, f"{out_dir}/{name}/version=*")
    return spark.read.schema(schema).parquet(f"{out_dir}/{name}") if found else spark.createDataFrame([], schema)


def _progress(spark: SparkSession, out_dir: str, below: int | None = None) -> tuple:
    """The last version, if any, and the latest revision up to it."""
    done = _stored(spark, out_dir, "progress", "latest timestamp")
    if below is not None:
        done = done.where(F.col("version") < below)
    return tuple(done.agg(F.max("version"), F.max("latest")).first())


def stream_heading_activity(
    spark: SparkSession, source_dir: str, out_dir: str, checkpoint_dir: str, max_delay: str = "30 days",
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Take in the revisions that arrived, and return how much each heading was used by month so far.

    Every table gets the batch's number as its version, so a batch that is
    repeated after a stop replaces what it wrote before.
    """

    def take_in(batch: DataFrame, batch_id: int) -> None:
        rows = materialise(revision_headings(batch))
        version, latest = _progress(spark, out_dir, batch_id)
        closed = _closed(latest, max_delay)
        working = _stored(spark, out_dir, "working").where(F.col("version") == F.lit(version)).select(*_COLUMNS)
        current = materialise(rows.where(~closed).unionByName(working).distinct())
        times = [t for t in (latest, batch.agg(F.max("revision_timestamp")).first()[0]) if t]
        now_closed = _closed(max(times, default=None), max_delay)
        write_version(rows.where(closed), f"{out_dir}/late", batch_id)
        write_version(current.where(now_closed), f"{out_dir}/archive", batch_id)
        write_version(current.where(~now_closed), f"{out_dir}/working", batch_id)
        # Written last: the other tables count up to the last version known here.
        write_version(spark.createDataFrame([(max(times, default=None),)], "latest timestamp"), f"{out_dir}/progress", batch_id)

    source = _source(spark, source_dir, PAGES_SCHEMA, files_per_batch)
    _run(source.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(take_in))
    return heading_activity(spark, out_dir)


def _closed(latest, max_delay: str) -> F.Column:
    """Whether a month ended more than ``max_delay`` before the latest revision."""
    end = F.add_months("month", 1).cast("timestamp") + F.expr(f"interval {max_delay}")
    return F.coalesce(F.lit(latest).cast("timestamp") > end, F.lit(False))


def heading_activity(spark: SparkSession, out_dir: str, late: bool = True) -> DataFrame:
    """``lang, month, section, n_revisions, n_pages`` from what was taken in, by default with the late revisions."""
    last, _ = _progress(spark, out_dir)
    rows = _stored(spark, out_dir, "working").where(F.col("version") == F.lit(last))
    for name in ["archive", *(["late"] if late else [])]:
        rows = rows.unionByName(_stored(spark, out_dir, name).where(F.col("version") <= F.lit(last)))
    return count_activity(rows.select(*_COLUMNS).distinct())


def count_activity(rows: DataFrame) -> DataFrame:
    """Revisions and pages with each heading in a month, from the rows of ``revision_headings``."""
    return rows.groupBy("lang", "month", "section").agg(
        F.count(F.lit(1)).alias("n_revisions"), F.count_distinct("page_id").alias("n_pages")
    )
