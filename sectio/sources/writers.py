"""Sinks: Parquet tables, tab-joined basket text, JSON lines, ranked pair text.

Text sinks use ``write.text`` on a single string column, because the CSV
writer would quote and trim fields.  Tabs inside items become spaces so a
heading can never split into two items when the file is read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write a Snappy Parquet table; fails if ``path`` exists."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and continue from the written files."""
    return df.sparkSession.read.parquet(write_parquet(df, path))


def write_lines(df: DataFrame, path: str, column: str = "line") -> str:
    """Write one string column as text files, one row per line."""
    df.select(column).write.mode("errorifexists").text(path)
    return path


def basket_line(items: Column | str) -> Column:
    """Tab-joined basket line without id; tabs inside items become a space."""
    c = F.col(items) if isinstance(items, str) else items
    return F.array_join(F.transform(c, lambda x: F.replace(x, F.lit("\t"), F.lit(" "))), "\t")


def itemset_json(items: Column | str = "items", freq: Column | str = "freq") -> Column:
    """One valid JSON object per itemset with members items and freq."""
    return F.to_json(F.struct(F.col(items).alias("items") if isinstance(items, str) else items.alias("items"),
                              F.col(freq).alias("freq") if isinstance(freq, str) else freq.alias("freq")))


def rule_json(antecedent: str = "antecedent", consequent: str = "consequent", confidence: str = "confidence") -> Column:
    """One valid JSON object per rule with members antecedent, consequent and confidence."""
    return F.to_json(F.struct(F.col(antecedent).alias("antecedent"), F.col(consequent).alias("consequent"),
                              F.col(confidence).alias("confidence")))


def write_baskets(baskets: DataFrame, path: str, items: str = "items") -> str:
    """Basket text sink: one tab-joined line per basket."""
    return write_lines(baskets.select(basket_line(items).alias("line")), path)


def write_itemsets(itemsets: DataFrame, path: str) -> str:
    """Itemset sink: JSON lines ``{"items": [...], "freq": n}``."""
    return write_lines(itemsets.select(itemset_json().alias("line")), path)


def write_rules(rules: DataFrame, path: str) -> str:
    """Rule sink: JSON lines ``{"antecedent": [...], "consequent": [y], "confidence": c}``."""
    return write_lines(rules.select(rule_json().alias("line")), path)


def write_ranked_pairs(lines: DataFrame, path: str) -> str:
    """Ranked alignment sink: one folder per edition pair (``pair=<lang_a><lang_b>``), lines in rank order.

    Rows are dealt out by ranges of pair and rank, so a large pair is written by
    several tasks; its files in name order hold its lines in rank order.
    """
    (
        lines.repartitionByRange("pair", "rank")
        .sortWithinPartitions("pair", "rank")
        .select("pair", "line")
        .write.mode("errorifexists")
        .partitionBy("pair")
        .text(path)
    )
    return path
