"""Entity dump: one JSON object per line, linking an entity id to article titles.

Lines are decoded with Spark's JSON expression and a narrow declared schema,
so the large label, description and claim members are skipped by the parser
instead of being materialised.  The id is read as a VARIANT to check that it
is a JSON string, and the line must hold one object and nothing else, so trailing
text, brackets, blank and truncated lines yield no entity.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectio.functions.text import parse_whole_object
from sectio.settings import EDITIONS

_ENTITY_SCHEMA = "id: variant, sitelinks: variant"


def _without_trailing_comma(line: F.Column) -> F.Column:
    return F.when(F.endswith(line, F.lit(",")), F.substring(line, F.lit(1), F.length(line) - 1)).otherwise(line)


def decode_entity_lines(lines: DataFrame, editions: Sequence[str] = EDITIONS) -> DataFrame:
    """Decode ``(line_no, line)`` rows.

    Adds ``body`` (the line without one trailing comma), ``entity_id`` (null when
    the line yields no entity), ``n_listed`` (how many of ``editions`` are keys of
    an object-valued ``sitelinks``, with or without a title), one title column per
    edition (null unless the title is a JSON string) and ``reason`` for lines
    that yield no entity: blank, bracket, no_id or invalid_json.
    """
    body = _without_trailing_comma(F.col("line"))
    dec = lines.withColumn("body", body).withColumn("j", parse_whole_object(F.col("body"), _ENTITY_SCHEMA))
    is_object = F.col("j").isNotNull()
    id_is_string = F.expr("schema_of_variant(j.id)") == F.lit("STRING")
    entity_id = F.when(is_object & id_is_string, F.expr("variant_get(j.id, '$', 'string')"))
    blank = F.regexp_replace("line", r"(?U)\s", "") == ""
    bracket = F.regexp_replace("line", r"(?U)^\s+|\s+\z", "").isin("[", "]")
    reason = (
        F.when(entity_id.isNotNull(), F.lit(None).cast("string"))
        .when(blank, "blank")
        .when(bracket, "bracket")
        .when(is_object, "no_id")
        .otherwise("invalid_json")
    )
    links = F.try_variant_get(F.col("j.sitelinks"), "$", "map<string,variant>")
    listed = F.array(*[F.lit(e) for e in editions])
    n_listed = F.coalesce(F.size(F.array_intersect(F.map_keys(links), listed)), F.lit(0))
    cols = [F.col(c) for c in lines.columns] + [
        F.col("body"),
        entity_id.alias("entity_id"),
        F.when(entity_id.isNotNull(), n_listed).alias("n_listed"),
    ]
    for e in editions:
        title = F.try_variant_get(F.try_element_at(links, F.lit(e)), "$.title", "variant")
        is_text = F.schema_of_variant(title) == F.lit("STRING")
        cols.append(F.when(is_text, F.variant_get(title, "$", "string")).alias(e))
    cols.append(reason.alias("reason"))
    return dec.select(*cols)


def decoded_entity_rows(lines: DataFrame, editions: Sequence[str] = EDITIONS) -> DataFrame:
    """The small part of ``decode_entity_lines`` that the link table and the quarantine need.

    ``line_no, entity_id, n_listed, reason`` and one title per edition: a few
    short strings per line instead of the whole entity JSON, so a job that
    writes both outputs can store these rows once and parse every line once.
    """
    return decode_entity_lines(lines, editions).select("line_no", "entity_id", "n_listed", *editions, "reason")


def links_from_decoded(decoded: DataFrame, editions: Sequence[str] = EDITIONS, min_editions: int = 2) -> DataFrame:
    """Wide link table from decoded rows: one row per distinct entity linked to ``min_editions`` or more editions."""
    return decoded.where(F.col("n_listed") >= min_editions).select("entity_id", *editions).distinct()


def quarantine_from_decoded(decoded: DataFrame) -> DataFrame:
    """Decoded rows that yield no entity: ``line_no, reason``."""
    return decoded.where(F.col("reason").isNotNull()).select("line_no", "reason")


def import_entity_links(lines: DataFrame, editions: Sequence[str] = EDITIONS, min_editions: int = 2) -> DataFrame:
    """Wide link table: one row per distinct decoded entity linked to at least ``min_editions`` editions."""
    return links_from_decoded(decoded_entity_rows(lines, editions), editions, min_editions)


def quarantine_entity_lines(lines: DataFrame) -> DataFrame:
    """Lines that yield no entity, with the reason: blank, bracket, no_id or invalid_json."""
    return quarantine_from_decoded(decoded_entity_rows(lines))


def duplicate_entity_ids(lines: DataFrame) -> DataFrame:
    """Entity ids found on two or more decodable lines, with the number of distinct line texts."""
    dec = decode_entity_lines(lines).where(F.col("entity_id").isNotNull())
    return (
        dec.groupBy("entity_id")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("body").alias("n_variants"))
        .where(F.col("n_lines") >= 2)
    )


def read_entity_dump(spark: SparkSession, path: str) -> DataFrame:
    """Read a (possibly bz2) entity dump as ``(line_no, line)``; line_no is unique, not dense."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"), F.col("value").alias("line")
    )
