"""Heading, title and token expressions.

All of them are built-in Spark SQL expressions (regular expressions, string
functions and higher-order array functions), so they run inside the JVM next
to the scan instead of shipping article text to Python workers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from sectio.settings import EDITIONS

# Level-2 heading as the default matcher finds it: anywhere in the text,
# each match consuming one boundary character on either side, so a heading
# that starts right after a match's closing boundary is skipped.
INLINE_HEADING_PATTERN = r"(^|[^=])==([^=\r\n]+)==([^=]|$)"

# A heading line in full: '==', a title without '=', CR or LF, '==', then only
# spaces or tabs up to the line end.  Lines end at LF, CR or CR LF.
LINE_HEADING_PATTERN = r"(?<![^\r\n])==([^=\r\n]+)==[ \t]*(?![^\r\n])"

# Unicode white space at either end of a string (tab and no-break space
# included, plus the four ASCII separators Python also treats as space).
_UNICODE_EDGE_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

# Code points U+0000 to U+0020 at either end, the trim used when reading basket text.
_CONTROL_EDGE = r"^[\x00-\x20]+|[\x00-\x20]+\z"

_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# Wiki markup removed from single-language titles, in this order.
MARKUP_TOKENS: tuple[str, ...] = ("[[", "]]", "''", "{{", "}}")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_unicode(c: Column | str) -> Column:
    """Strip Unicode white space from both ends."""
    return F.regexp_replace(_col(c), _UNICODE_EDGE_SPACE, "")


def trim_control(c: Column | str) -> Column:
    """Strip characters at or below U+0020 from both ends."""
    return F.regexp_replace(_col(c), _CONTROL_EDGE, "")


def normalise_heading(c: Column | str) -> Column:
    """Trim Unicode white space and upper-case with full case mapping; markup stays."""
    return F.upper(trim_unicode(c))


def raw_inline_headings(text: Column | str) -> Column:
    """Raw level-2 heading titles in text order, before trimming and upper-casing."""
    return F.regexp_extract_all(_col(text), F.lit(INLINE_HEADING_PATTERN), 2)


def _normalised(raw: Column) -> Column:
    return F.filter(F.transform(raw, normalise_heading), lambda s: s != F.lit(""))


def inline_headings(text: Column | str) -> Column:
    """Normalised level-2 headings found anywhere in the text (the default mode)."""
    return _normalised(raw_inline_headings(text))


def line_headings(text: Column | str) -> Column:
    """Normalised headings found only on whole heading lines (the strict mode)."""
    return _normalised(F.regexp_extract_all(_col(text), F.lit(LINE_HEADING_PATTERN), 1))


def strip_markup(c: Column | str) -> Column:
    """Delete link, emphasis and template markup in a fixed order, then upper-case."""
    out = _col(c)
    for tok in MARKUP_TOKENS:
        out = F.replace(out, F.lit(tok), F.lit(""))
    return F.upper(out)


def split_tab_items(c: Column | str) -> Column:
    """Split on tab and drop empty items, without trimming."""
    return F.filter(F.split(_col(c), "\t", -1), lambda s: s != F.lit(""))


def split_basket_line(c: Column | str) -> Column:
    """Read one saved basket line: trim control characters, split on tab, drop empty items."""
    return split_tab_items(trim_control(c))


def token(lang: Column | str, section: Column | str) -> Column:
    """Qualify a heading with its edition: ``lang:SECTION``."""
    return F.concat_ws(":", _col(lang), _col(section))


def token_lang(tok: Column | str) -> Column:
    """Edition of a token: its text before the first colon, taken whole."""
    return F.substring_index(_col(tok), ":", 1)


def token_section(tok: Column | str) -> Column:
    """Heading of a token: its text after the first colon (null without a colon)."""
    t = _col(tok)
    return F.when(F.instr(t, ":") > 0, F.regexp_extract(t, r"(?s)^[^:]*:(.*)$", 1))


def parse_whole_object(text: Column, schema: str) -> Column:
    """The members in ``schema`` of a text that is one JSON object and nothing else, otherwise null.

    The parser stops at the first closing bracket and ignores what follows it.  So
    the object is read as the first of two array elements, and counts only if the
    last one, a hash of the text, has been read as well.
    """
    mark = F.xxhash64(text).cast("string")
    array = F.concat(F.lit("["), text, F.lit(',{"_end":"'), mark, F.lit('"}]'))
    found = F.from_json(array, f"array<struct<{schema}, _end: string>>", _JSON_OPTIONS)
    return F.when((F.size(found) == 2) & (F.get(found, F.lit(1))["_end"] == mark), F.get(found, F.lit(0)))


def edition_rank(lang: Column | str, editions: Sequence[str] = EDITIONS) -> Column:
    """0-based position of an edition in the ranking, null for unlisted codes."""
    pos = F.array_position(F.array(*[F.lit(e) for e in editions]), _col(lang)).cast("int")
    return F.when(pos > 0, pos - 1)
