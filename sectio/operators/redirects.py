"""Links followed through page redirects to the article that they mean today."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectio.session import materialise


def resolved_redirects(redirects: DataFrame, titles: DataFrame) -> DataFrame:
    """Where each redirected title leads in the end: ``lang, title, next, steps, ended``.

    ``redirects`` has ``redirect_id, wiki, title, target``; the latest one of a
    title counts.  ``titles`` (``lang, title``) are not followed further.  In each
    round a title takes over the pointer of the title that it points to, so the
    steps covered double.  Every distance to an end that occurs brings all
    shorter ones with it.  When a round ends no further chain, the rest are
    loops: ``ended`` is false.
    """
    latest = redirects.groupBy(F.col("wiki").alias("lang"), "title").agg(F.max_by("target", "redirect_id").alias("next"))
    latest = latest.join(titles, ["lang", "title"], "left_anti")
    onward = latest.select("lang", F.col("title").alias("next"), F.lit(True).alias("_onward"))
    pointers = latest.join(onward, ["lang", "next"], "left")
    pointers = materialise(pointers.select("lang", "title", "next", F.lit(1).alias("steps"), F.col("_onward").isNull().alias("ended")))
    going, before = pointers.where("not ended").count(), None
    while going and going != before:
        further = pointers.select("lang", F.col("title").alias("next"), F.col("next").alias("_next"), F.col("steps").alias("_steps"),
                                  F.col("ended").alias("_ended"))
        moved = pointers.where("not ended").join(further, ["lang", "next"])
        moved = moved.select("lang", "title", F.col("_next").alias("next"),
                             # Inside a loop the steps double without end, but aren't used.
                             F.least(F.col("steps").cast("long") + F.col("_steps"), F.lit((1 << 31) - 1)).cast("int").alias("steps"),
                             F.col("_ended").alias("ended"))
        pointers = materialise(pointers.where("ended").unionByName(moved))
        going, before = pointers.where("not ended").count(), going
    return pointers


def resolve_sitelinks(links: DataFrame, articles: DataFrame, redirects: DataFrame) -> DataFrame:
    """Links (``entity_id, lang, title``) with the title at the end of their redirects.

    ``status`` is 'article', 'missing' if the chain ends at a title without an
    article, or 'loop' if it never ends.
    """
    titles = materialise(articles.select("lang", "title").distinct())
    pointers = resolved_redirects(redirects, titles)
    found = links.join(pointers, ["lang", "title"], "left")
    end = F.when(F.col("next").isNull(), F.col("title")).when(F.col("ended"), F.col("next"))
    found = found.select("entity_id", "lang", "title", end.alias("resolved_title"),
                         F.when(end.isNotNull(), F.coalesce("steps", F.lit(0))).alias("n_redirects"))
    known = titles.select("lang", F.col("title").alias("resolved_title"), F.lit(True).alias("_known"))
    status = F.when(F.col("resolved_title").isNull(), "loop").when(F.col("_known"), "article").otherwise("missing")
    return found.join(known, ["lang", "resolved_title"], "left").select(
        "entity_id", "lang", "title", status.alias("status"), "resolved_title", "n_redirects"
    )
