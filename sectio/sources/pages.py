"""Page dumps: decoded revision rows and raw ``<page>`` XML records.

``import_articles`` turns revision rows into the article table (namespace 0,
no redirect, latest revision per page).  ``decode_page_records`` decodes raw
XML page elements with Spark's XML expression and a declared schema, so no
schema-inference pass runs over a dump.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ARTICLE_COLUMNS = ["lang", "page_id", "title", "revision_id", "timestamp", "text"]

# Declared schema of the <page> elements of a record; as a plain string, the
# text element keeps its spaces and what stands around comments.
PAGE_XML_SCHEMA = (
    "page array<struct<title: string, ns: long, id: long, redirect: struct<_title: string>, "
    "revision: struct<id: long, timestamp: timestamp, text: string>>>, end string"
)

_XML_OPTIONS = {"ignoreSurroundingSpaces": "false", "mode": "PERMISSIVE"}


def latest_revisions(pages: DataFrame, payload: dict[str, F.Column] | None = None) -> DataFrame:
    """Latest revision of every ns-0, non-redirect page: ``lang, page_id, title, revision_id, timestamp``
    plus the ``payload`` columns, each computed from its own revision row.

    The latest revision is picked with ``max_by`` in a grouped aggregate, which
    Spark pre-aggregates on the map side: a page with millions of revisions is
    reduced to one row per input partition before the shuffle, so a heavily
    edited page never lands whole in one task.  Exact copies collapse for free.
    Later timestamp wins; on equal timestamps the greater revision id wins.
    Only the payload travels through the shuffle, so callers that need a
    function of the text pass that function, not the text.
    """
    payload = payload if payload is not None else {"text": F.col("revision_text")}
    arts = pages.where((F.col("ns") == 0) & F.col("redirect_title").isNull())
    carried = F.struct("title", "revision_id", "revision_timestamp", *[c.alias(n) for n, c in payload.items()])
    latest = arts.groupBy("wiki", "id").agg(
        F.max_by(carried, F.struct("revision_timestamp", "revision_id")).alias("r")
    )
    return latest.select(
        F.col("wiki").alias("lang"),
        F.col("id").alias("page_id"),
        F.col("r.title").alias("title"),
        F.col("r.revision_id").alias("revision_id"),
        F.col("r.revision_timestamp").alias("timestamp"),
        *[F.col(f"r.{n}").alias(n) for n in payload],
    )


def import_articles(pages: DataFrame) -> DataFrame:
    """Article table from revision rows: ns 0, no redirect, latest revision per (wiki, id), with its text."""
    return latest_revisions(pages)


def _page_element(xml: F.Column) -> F.Column:
    """Text from the first '<page>' to the last '</page>', both included; null if absent."""
    start = F.instr(xml, "<page>")
    from_end = F.instr(F.reverse(xml), F.lit("</page>"[::-1]))
    last_char = F.length(xml) - from_end + 1  # 1-based position of the last '>' of the last '</page>'
    found = (start > 0) & (from_end > 0) & (last_char - 6 > start)
    return F.when(found, F.substring(xml, start, last_char - start + 1))


def decode_page_records(records: DataFrame) -> DataFrame:
    """Decode ``(record_id, wiki, xml)`` records; adds the parsed page and a ``valid`` flag.

    A record is valid when it holds '<page>' and a later '</page>' and the text
    between them (both included) parses as one page element with title, ns, id
    and a revision that has an id and a timestamp.  File headers or footers
    around the element are ignored.
    """
    element = _page_element(F.col("xml"))
    # The parser ignores what follows the root element, so a mark after the page shows that it was read to its end.
    mark = F.xxhash64("xml").cast("string")
    wrapped = F.concat(F.lit("<r>"), element, F.lit("<end>"), mark, F.lit("</end></r>"))
    parsed = records.withColumn("_read", F.from_xml(wrapped, PAGE_XML_SCHEMA, _XML_OPTIONS))
    parsed = parsed.withColumn("_pages", F.when(F.col("_read.end") == mark, F.col("_read.page"))).drop("_read")
    # A record without exactly one page keeps its row, with a null page.  Filters stay
    # behind the explode, so they do not parse the record again.
    parsed = parsed.select("*", F.explode_outer(F.when(F.size("_pages") == 1, F.col("_pages"))).alias("page"))
    valid = (
        F.col("page").isNotNull()
        & F.col("page.title").isNotNull()
        & F.col("page.ns").isNotNull()
        & F.col("page.id").isNotNull()
        & F.col("page.revision").isNotNull()
        & F.col("page.revision.id").isNotNull()
        & F.col("page.revision.timestamp").isNotNull()
    )
    return parsed.withColumn("valid", F.coalesce(valid, F.lit(False)))


XML_ARTICLE_COLUMNS = ["record_id", "lang", "page_id", "title", "revision_id", "timestamp", "text"]


def sort_page_records(records: DataFrame) -> DataFrame:
    """One decoding pass over raw page records, tagged by ``kind``.

    ``kind = 'article'``: a valid page in namespace 0 without a redirect, with
    the article columns.  ``kind = 'invalid'``: a record that does not decode as
    a page element, with ``n_chars`` (its length in code points).  Other valid
    pages give no row.  A job writing both outputs writes this once,
    partitioned by ``kind``, so every record is parsed once.
    """
    dec = decode_page_records(records)
    valid = F.col("valid")
    text = F.col("page.revision.text")
    is_article = valid & (F.col("page.ns") == 0) & F.col("page.redirect").isNull()
    return dec.where(is_article | ~valid).select(
        F.when(valid, F.lit("article")).otherwise(F.lit("invalid")).alias("kind"),
        "record_id",
        F.col("wiki").alias("lang"),
        F.when(valid, F.col("page.id")).alias("page_id"),
        F.when(valid, F.col("page.title")).alias("title"),
        F.when(valid, F.col("page.revision.id")).alias("revision_id"),
        F.when(valid, F.col("page.revision.timestamp")).alias("timestamp"),
        F.when(valid & (text != ""), text).alias("text"),
        F.when(~valid, F.char_length("xml")).cast("bigint").alias("n_chars"),
    )


def articles_of(sorted_records: DataFrame) -> DataFrame:
    """The article rows of ``sort_page_records`` output."""
    return sorted_records.where(F.col("kind") == "article").select(*XML_ARTICLE_COLUMNS)


def invalid_of(sorted_records: DataFrame) -> DataFrame:
    """The undecodable records of ``sort_page_records`` output: record_id, wiki, n_chars."""
    return sorted_records.where(F.col("kind") == "invalid").select(
        "record_id", F.col("lang").alias("wiki"), "n_chars"
    )


def import_xml_articles(records: DataFrame) -> DataFrame:
    """Article rows from raw page records: valid, namespace 0 and no redirect element."""
    return articles_of(sort_page_records(records))


def quarantine_page_records(records: DataFrame) -> DataFrame:
    """Records that do not decode as a page element: record_id, wiki and length in code points."""
    return invalid_of(sort_page_records(records))


def latest_articles(articles: DataFrame, payload: str = "text") -> DataFrame:
    """The latest of the decoded articles of each page, with its ``payload`` column.

    The later timestamp wins, then the greater revision id, then the greater record id.
    """
    carried = F.struct("title", "revision_id", "timestamp", payload)
    latest = articles.groupBy("lang", "page_id").agg(
        F.max_by(carried, F.struct("timestamp", "revision_id", "record_id")).alias("r")
    )
    return latest.select("lang", "page_id", "r.*")


def read_page_dump(spark: SparkSession, path: str, wiki: str) -> DataFrame:
    """Read a (possibly bz2) XML dump as page records, split across tasks.

    Every '<page>' begins a record, so one large dump splits into many tasks and
    a truncated page costs no other one.  ``record_id`` is the record's place:
    file, split and row, so later records have greater ids.  The result feeds
    ``import_xml_articles``.
    """
    raw = spark.read.option("lineSep", "<page>").text(path)
    place = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("row"),
    )
    records = raw.select(place.alias("record_id"), F.lit(wiki).alias("wiki"), "value")
    # What stands before the first page is no record.
    pages = records.where(~F.ltrim("value").rlike(r"^\s*(\z|<\?xml|<mediawiki)"))
    after = F.when(F.contains("value", F.lit("</page>")), F.length(F.substring_index("value", "</page>", -1))).otherwise(0)
    page = F.concat(F.lit("<page>"), F.substring("value", F.lit(1), F.length("value") - after))
    return pages.select("record_id", "wiki", page.alias("xml"))
