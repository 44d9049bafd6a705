"""Single-language baskets from raw tab-joined title lists."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectio.functions.text import strip_markup, trim_unicode
from sectio.settings import title_stop_set


def clean_titles(sections: F.Column, stop: Sequence[str] | None = None) -> F.Column:
    """Basket of one raw title list: trim the whole string, split on tab, strip markup,
    upper-case, drop empty and stop titles, keep first occurrences in order."""
    stop_values = list(stop) if stop is not None else title_stop_set()
    titles = F.transform(F.split(trim_unicode(sections), "\t", -1), strip_markup)
    kept = F.filter(titles, lambda t: (t != F.lit("")) & ~t.isin(stop_values))
    return F.array_distinct(kept)


def build_title_baskets(title_lists: DataFrame, stop: Sequence[str] | None = None) -> DataFrame:
    """``page_id, items, n_items`` for every row with a non-null title list (baskets may be empty)."""
    return (
        title_lists.where(F.col("sections").isNotNull())
        .select("page_id", clean_titles(F.col("sections"), stop).alias("items"))
        .withColumn("n_items", F.size("items").cast("int"))
    )


def null_title_lists(title_lists: DataFrame) -> DataFrame:
    """Rows whose title list is unknown (null): reported, never mined."""
    return title_lists.where(F.col("sections").isNull()).select("page_id", "title")
