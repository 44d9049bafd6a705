"""Section tables and per-edition heading statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sectio.functions.text import inline_headings, line_headings, normalise_heading, raw_inline_headings
from sectio.operators.common import bounded_broadcast
from sectio.session import materialise
from sectio.sources.pages import latest_revisions

SECTION_MODES = ("inline", "line")


def extract_sections(text: F.Column, mode: str = "inline") -> F.Column:
    """Heading list of a text in the chosen mode: 'inline' (the default matcher) or 'line'."""
    if mode == "inline":
        return inline_headings(text)
    if mode == "line":
        return line_headings(text)
    raise ValueError(f"mode must be one of {SECTION_MODES}, got {mode!r}")


def build_section_table(articles: DataFrame, mode: str = "inline") -> DataFrame:
    """``page_id, lang, title, sections`` for every article with at least one heading.

    Headings are trimmed of Unicode white space and upper-cased; markup stays,
    repeats stay in text order, and empty headings are dropped.
    """
    return (
        articles.select("page_id", "lang", "title", extract_sections(F.col("text"), mode).alias("sections"))
        .where(F.size("sections") > 0)
    )


def section_table_from_pages(pages: DataFrame, mode: str = "inline") -> DataFrame:
    """The section table straight from revision rows: same rows as
    ``build_section_table(import_articles(pages), mode)``.

    Headings depend only on one revision's text, so they are extracted on every
    revision row before the latest revision is picked; the shuffle that picks
    it then carries heading arrays instead of whole article text.
    """
    latest = latest_revisions(pages, {"sections": extract_sections(F.col("revision_text"), mode)})
    return latest.select("page_id", "lang", "title", "sections").where(F.size("sections") > 0)


def heading_renames(before: DataFrame, after: DataFrame) -> DataFrame:
    """Headings that articles lost between two section tables, and what most often took their place.

    Both tables hold ``lang, page_id, sections``, articles without headings
    included; only articles in both count.  ``replacement`` is the heading that
    most of the articles that lost ``section`` gained, the smaller one in a tie.
    """
    keys = ["lang", "page_id"]
    old, new = (t.select(*keys, F.array_distinct("sections").alias(n)) for t, n in ((before, "old"), (after, "new")))
    change = materialise(old.join(new, keys).select(
        "lang", F.array_except("old", "new").alias("lost"), F.array_except("new", "old").alias("gained"),
        F.array_intersect("old", "new").alias("kept"),
    ))
    lost, kept = (change.select("lang", F.explode(c).alias("section"), F.lit(c).alias("what")) for c in ("lost", "kept"))
    counts = lost.union(kept).groupBy("lang", "section").agg(
        F.count_if(F.col("what") == "lost").alias("n_lost"), F.count_if(F.col("what") == "kept").alias("n_kept")
    ).where("n_lost > 0")
    swaps = change.select("lang", F.explode("lost").alias("section"), "gained").select(
        "lang", "section", F.explode("gained").alias("replacement")
    )
    best = swaps.groupBy("lang", "section", "replacement").agg(F.count(F.lit(1)).alias("n")).groupBy("lang", "section").agg(
        F.min(F.struct((-F.col("n")).alias("less"), "replacement")).alias("best")
    )
    return counts.join(best, ["lang", "section"], "left").select(
        "lang", "section", "n_lost", "n_kept", F.col("best.replacement").alias("replacement"),
        F.coalesce(-F.col("best.less"), F.lit(0)).cast("bigint").alias("n_replaced"),
    )


def heading_spelling_variants(articles: DataFrame) -> DataFrame:
    """Headings written in two or more raw spellings that normalise to the same value.

    ``articles`` carries ``lang`` and ``raw_headings`` (``raw_inline_headings`` of the text).
    """
    raw = articles.select("lang", F.explode("raw_headings").alias("raw"))
    norm = raw.withColumn("section", normalise_heading("raw")).where(F.col("section") != "")
    per_spelling = norm.groupBy("lang", "section", "raw").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_spelling.groupBy("lang", "section")
        .agg(
            F.count(F.lit(1)).alias("n_spellings"),
            F.sum("n").alias("n_occurrences"),
            F.array_sort(F.collect_list("raw")).alias("spellings"),
        )
        .where(F.col("n_spellings") >= 2)
    )


def edition_overview(pages: DataFrame, articles: DataFrame, sections: DataFrame) -> DataFrame:
    """One row per edition: pages, articles, articles with headings, heading occurrences, distinct headings."""
    n_pages = pages.groupBy(F.col("wiki").alias("lang")).agg(F.count_distinct("id").alias("n_pages"))
    n_articles = articles.groupBy("lang").agg(F.count(F.lit(1)).alias("n_articles"))
    with_sections = sections.groupBy("lang").agg(
        F.count(F.lit(1)).alias("n_with_sections"),
        F.sum(F.size("sections")).alias("n_section_occurrences"),
    )
    distinct = (
        sections.select("lang", F.explode("sections").alias("section"))
        .distinct()
        .groupBy("lang")
        .agg(F.count(F.lit(1)).alias("n_distinct_sections"))
    )
    out = n_pages
    for part in (n_articles, with_sections, distinct):
        out = out.join(part, "lang", "left")
    counts = ["n_pages", "n_articles", "n_with_sections", "n_section_occurrences", "n_distinct_sections"]
    return out.select("lang", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def top_headings_per_edition(sections: DataFrame, stop: DataFrame, k: int = 20) -> DataFrame:
    """Each edition's ``k`` most frequent headings with article counts and stop-list membership.

    The ``row_number() <= k`` filter lets Spark keep only the top ``k`` rows per
    edition inside each task before the shuffle (window group limit), so an
    edition with millions of distinct headings never moves them all to one task.
    """
    occ = sections.select("lang", "page_id", F.explode("sections").alias("section"))
    per_article = occ.groupBy("lang", "section", "page_id").agg(F.count(F.lit(1)).alias("n"))
    counts = per_article.groupBy("lang", "section").agg(
        F.sum("n").alias("count"), F.count(F.lit(1)).alias("n_articles")
    )
    w = Window.partitionBy("lang").orderBy(F.desc("count"), F.asc("section"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    stops = bounded_broadcast(
        stop.select(F.col("wiki").alias("lang"), F.col("heading").alias("section")).distinct()
        .withColumn("in_stop_list", F.lit(True))
    )
    return top.join(stops, ["lang", "section"], "left").select(
        "lang",
        F.col("rank").cast("int").alias("rank"),
        "section",
        F.col("count").cast("bigint").alias("count"),
        F.col("n_articles").cast("bigint").alias("n_articles"),
        F.coalesce(F.col("in_stop_list"), F.lit(False)).alias("in_stop_list"),
    )


def approx_distinct_headings_per_edition(sections: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per edition, HyperLogLog estimates of distinct headings and of articles with headings."""
    per_article = sections.select("lang", "page_id", F.explode("sections").alias("section"))
    return per_article.groupBy("lang").agg(
        F.approx_count_distinct("section", rsd).cast("double").alias("approx_distinct_sections"),
        F.approx_count_distinct("page_id", rsd).cast("double").alias("approx_articles"),
    )


def title_collisions(articles: DataFrame) -> DataFrame:
    """Titles held by two or more page ids in one edition, with the ids in ascending order."""
    return (
        articles.select("lang", "title", "page_id")
        .distinct()
        .groupBy("lang", "title")
        .agg(F.count(F.lit(1)).alias("n_pages"), F.array_sort(F.collect_list("page_id")).alias("page_ids"))
        .where(F.col("n_pages") >= 2)
    )
