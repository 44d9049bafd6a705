"""Entity links: unpivoting, the article join and link-quality reports."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectio.functions.text import inline_headings, trim_unicode
from sectio.settings import EDITIONS


def unpivot_links(links: DataFrame, editions: Sequence[str] = EDITIONS) -> DataFrame:
    """Long link rows ``entity_id, lang, title``: one per distinct non-null title."""
    long = links.unpivot("entity_id", list(editions), "lang", "title")
    return long.where(F.col("title").isNotNull()).distinct()


def link_articles(sections: DataFrame, titles: DataFrame) -> DataFrame:
    """Articles with headings joined to entity ids by exact edition and title."""
    return sections.join(titles, ["lang", "title"], "inner").select(
        "entity_id", "lang", "page_id", "title", "sections"
    )


def has_sections(text: F.Column) -> F.Column:
    """Whether a text has at least one heading in the default matching."""
    return F.size(inline_headings(text)) > 0


# Articles of a saved section table joined to entity titles by exact edition
# and title, in SQL over the table's path and a temporary view of the titles.
LINK_SAVED_SECTIONS_SQL = """
SELECT t.entity_id, s.lang, s.page_id, s.title, s.sections
FROM parquet.`{path}` AS s
JOIN {view} AS t ON s.lang = t.lang AND s.title = t.title
"""


def link_saved_sections(spark: SparkSession, sections_path: str, titles: DataFrame) -> DataFrame:
    """``link_articles`` over a section table saved as Parquet, written as Spark SQL.

    The titles become a temporary view with a name unique to this call, and the
    saved table is read straight from its path, so the scan still prunes
    columns and pushes the join keys down.
    """
    view = f"entity_titles_{uuid.uuid4().hex}"
    titles.select("entity_id", "lang", "title").createOrReplaceTempView(view)
    return spark.sql(LINK_SAVED_SECTIONS_SQL.format(path=sections_path.replace("`", "``"), view=view))


def unlinked_articles(articles: DataFrame, titles: DataFrame) -> DataFrame:
    """Articles whose (lang, title) no link names.

    ``articles`` carries ``lang, page_id, title, has_sections`` (see ``has_sections``).
    """
    keys = titles.select("lang", "title")
    return articles.join(keys, ["lang", "title"], "left_anti").select("lang", "page_id", "title", "has_sections")


def _loose_title(c: F.Column) -> F.Column:
    return F.lower(F.replace(trim_unicode(c), F.lit("_"), F.lit(" ")))


def dangling_sitelinks(titles: DataFrame, articles: DataFrame) -> DataFrame:
    """Links whose title matches no article of the edition; ``near_match`` flags loose matches."""
    exact = articles.select("lang", "title")
    missing = titles.join(exact, ["lang", "title"], "left_anti")
    loose = articles.select("lang", _loose_title(F.col("title")).alias("_loose")).distinct().withColumn(
        "near_match", F.lit(True)
    )
    return (
        missing.withColumn("_loose", _loose_title(F.col("title")))
        .join(loose, ["lang", "_loose"], "left")
        .select("entity_id", "lang", "title", F.coalesce(F.col("near_match"), F.lit(False)).alias("near_match"))
    )


def edition_combinations(links: DataFrame, editions: Sequence[str] = EDITIONS) -> DataFrame:
    """Entities counted by the exact set of editions they have titles in."""
    present = [F.when(F.col(e).isNotNull(), F.lit(e)) for e in editions]
    n = sum((F.col(e).isNotNull().cast("int") for e in editions), F.lit(0))
    return (
        links.select(F.concat_ws(",", *present).alias("editions"), n.cast("int").alias("n_editions"))
        .groupBy("editions", "n_editions")
        .agg(F.count(F.lit(1)).alias("n_entities"))
    )
