"""Saved text formats of earlier runs: basket lines and itemset lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectio.functions.text import parse_whole_object, split_basket_line

_ITEMSET_SCHEMA = "items: variant, freq: variant"
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def read_basket_lines(lines: DataFrame) -> DataFrame:
    """One item list per saved basket line: ``line_no, items, n_items``.

    The whole line is trimmed of characters at or below U+0020, split on tab,
    and empty items are dropped; order, repeats and exact text stay.
    """
    items = split_basket_line(F.col("line"))
    return lines.select("line_no", items.alias("items")).withColumn("n_items", F.size("items"))


def _decode_itemset_lines(lines: DataFrame) -> DataFrame:
    dec = lines.withColumn("j", parse_whole_object(F.col("line"), _ITEMSET_SCHEMA))
    elements = F.try_variant_get(F.col("j.items"), "$", "array<variant>")
    all_strings = F.forall(elements, lambda x: F.schema_of_variant(x) == F.lit("STRING"))
    valid = (
        F.col("j").isNotNull()
        & elements.isNotNull()
        & all_strings
        & F.schema_of_variant(F.col("j.freq")).isin(*_INTEGER_TYPES)
    )
    return dec.withColumn("valid", F.coalesce(valid, F.lit(False)))


def read_itemset_lines(lines: DataFrame) -> DataFrame:
    """Valid saved itemsets: ``line_no, items, freq, size``; invalid lines give no row.

    A line is valid when it is one JSON object whose ``items`` is an array of
    strings and whose ``freq`` is an integer.  Lines written without escaping
    quotes or backslashes fail to parse and are left out.
    """
    dec = _decode_itemset_lines(lines).where("valid")
    items = F.variant_get(F.col("j.items"), "$", "array<string>")
    return dec.select(
        "line_no",
        items.alias("items"),
        F.variant_get(F.col("j.freq"), "$", "bigint").alias("freq"),
    ).withColumn("size", F.size("items"))


def invalid_itemset_lines(lines: DataFrame) -> DataFrame:
    """Side output of ``read_itemset_lines``: the line numbers and text of invalid lines."""
    return _decode_itemset_lines(lines).where(~F.col("valid")).select("line_no", "line")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read saved text (basket or itemset files) as ``(line_no, line)``; line_no is unique."""
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line"))
