"""Chat formatting with typed content parts, in Spark expressions only.

Each turn becomes ``<|turn|>role<|text|>content<|end|>``.  The content is the
turn's parts in order: texts as they are, and ``<|image|>``, ``<|audio|>`` or
``<|document|>`` in place of an attachment, whose reference and expanded token
count are recorded.  Control strings inside a text get a backslash after their
first character, one more than they had, so that removing one restores it.

Defined cases: a null text or role is empty; a part without a type is text; a
null turn number comes first, and turns with equal numbers are ordered by role
and text; repeated rows are repeated turns; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# What templates commonly use to steer a model, with any number of backslashes already inside.
_CONTROL = r"(?:\|[a-z_]{1,40}\|>|/?s>|/?INST\]|/?SYS>>)"
_PLAIN = rf"([<\[])(\\*{_CONTROL})"
_ESCAPED = rf"([<\[])\\(\\*{_CONTROL})"
_TURN = r"(?s)<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>"
TEACHER = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _PLAIN, r"$1\\$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2")


def text_part(text: str) -> Column:
    """A content of one text."""
    fields = f"'text' as type, {text} as text, cast(null as string) as ref, cast(0 as bigint) as tokens"
    return F.expr(f"array(struct({fields}))")


def joined_texts(parts: Column) -> Column:
    """``parts`` with neighbouring texts made one, so that none can complete a control string begun in another."""
    is_text = lambda part: F.coalesce(part["type"], F.lit("text")) == "text"
    fields = lambda part, text: F.array(F.struct(part["type"].alias("type"), text.alias("text"), part["ref"].alias("ref"), part["tokens"].alias("tokens")))

    def add(done: Column, part: Column) -> Column:
        last, size = F.get(done, F.size(done) - 1), F.size(done)
        both = F.concat(F.coalesce(last["text"], F.lit("")), F.coalesce(part["text"], F.lit("")))
        more = F.concat(F.slice(done, F.lit(1), F.greatest(size - 1, F.lit(0))), fields(last, both))
        return F.when((size > 0) & is_text(last) & is_text(part), more).otherwise(F.concat(done, fields(part, part["text"])))

    none = F.expr("cast(array() as array<struct<type: string, text: string, ref: string, tokens: bigint>>)")
    return F.aggregate(F.coalesce(parts, none), none, add)


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation from ``conv_id``, ``turn``, ``role`` and ``parts``.

    ``parts`` is an array of (type, text, ref, tokens).  Returns ``conv_id``,
    ``formatted``, ``loss_spans`` (start and end code point of each assistant
    content), ``attachments`` (type, ref, tokens, in order) and
    ``attachment_tokens``.
    """
    is_text = lambda part: F.coalesce(part["type"], F.lit("text")) == "text"
    shown = lambda part: F.when(is_text(part), escape(part["text"])).otherwise(F.concat(F.lit("<|"), part["type"], F.lit("|>")))
    content = F.array_join(F.transform(joined_texts(F.col("parts")), shown), "")
    head = F.concat(F.lit("<|turn|>"), escape(F.col("role")), F.lit("<|text|>"))
    visited = turns.select(
        "conv_id", "turn", "role", head.alias("head"), content.alias("content"),
        F.filter(F.coalesce("parts", F.array()), lambda part: ~is_text(part)).alias("attached"),
    ).withColumn("piece", F.concat("head", "content", F.lit("<|end|>")))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "content").rowsBetween(Window.unboundedPreceding, -1)
    placed = visited.withColumn("at", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0)))
    start = F.col("at") + F.length("head")
    row = F.struct("at", "piece", "attached", (F.col("role") == TEACHER).alias("taught"), start.alias("start"),
                   (start + F.length("content")).alias("end"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("turns"))
    attachments = F.transform(F.flatten("turns.attached"), lambda p: F.struct(p["type"], p["ref"], p["tokens"]))
    taught = F.filter("turns", lambda t: t["taught"])
    return whole.select(
        "conv_id",
        F.array_join("turns.piece", "").alias("formatted"),
        F.transform(taught, lambda t: F.struct(t["start"], t["end"])).alias("loss_spans"),
        attachments.alias("attachments"),
    ).withColumn("attachment_tokens", F.expr("aggregate(attachments, 0L, (n, a) -> n + coalesce(a.tokens, 0L))"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Add ``turns`` (role, text) and ``loss_text``, recovered from the formatted text and its loss spans."""
    found = lambda group: F.regexp_extract_all("formatted", F.lit(_TURN), F.lit(group))
    pairs = F.zip_with(found(1), found(2), lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))
    part = lambda s: unescape(F.substr("formatted", s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))
    return formatted.withColumns({"turns": pairs, "loss_text": F.array_join(F.transform("loss_spans", part), "")})


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Lengths and digests of every conversation as read back from its formatted text."""
    ready = turns.select("conv_id", "turn", "role", text_part("text").alias("parts"))
    back = read_back(format_conversations(ready))
    line = lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", line), ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
