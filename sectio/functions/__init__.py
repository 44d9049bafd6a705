"""Column expressions shared by the jobs: heading extraction, cleaning and token handling."""

from sectio.functions.text import (
    edition_rank,
    inline_headings,
    line_headings,
    normalise_heading,
    raw_inline_headings,
    split_basket_line,
    split_tab_items,
    strip_markup,
    token,
    token_lang,
    token_section,
    trim_control,
    trim_unicode,
)

__all__ = [
    "edition_rank",
    "inline_headings",
    "line_headings",
    "normalise_heading",
    "raw_inline_headings",
    "split_basket_line",
    "split_tab_items",
    "strip_markup",
    "token",
    "token_lang",
    "token_section",
    "trim_control",
    "trim_unicode",
]
