"""Default editions, presets and fixed word lists."""

from __future__ import annotations

# Editions in ranking order.  The order orients every edition pair
# (lang_a always ranks before lang_b) and names the wide link columns.
EDITIONS: tuple[str, ...] = ("enwiki", "itwiki", "dewiki", "fawiki", "nlwiki", "frwiki", "eswiki")

# Mining presets for full-size corpora: (min_support, min_confidence).
# They suit corpora with millions of baskets; on small inputs they make every
# co-occurring set frequent, so callers pass larger supports there.
SINGLE_LANGUAGE_PRESET = (0.00001, 0.001)
MULTILINGUAL_PRESET = (0.0002, 0.005)
ALIGNMENT_SUPPORT = 0.0002

# Rare-token cut of the pruning job: keep tokens seen more than this many times.
RARE_TOKEN_THRESHOLD = 10

# Single-language title stop set: three boilerplate titles, the letters A to Z
# and the years 1900 to 2017 written as digits.
TITLE_STOP_WORDS: tuple[str, ...] = ("REFERENCES", "EXTERNAL LINKS", "SEE ALSO")
TITLE_STOP_FIRST_YEAR = 1900
TITLE_STOP_LAST_YEAR = 2017


def title_stop_set(first_year: int = TITLE_STOP_FIRST_YEAR, last_year: int = TITLE_STOP_LAST_YEAR) -> list[str]:
    """The single-language stop set, built from its rule."""
    letters = [chr(c) for c in range(ord("A"), ord("Z") + 1)]
    years = [str(y) for y in range(first_year, last_year + 1)]
    return list(TITLE_STOP_WORDS) + letters + years


def edition_pairs(editions: tuple[str, ...] | list[str] = EDITIONS) -> list[tuple[int, str, int, str]]:
    """All unordered edition pairs as (rank_a, lang_a, rank_b, lang_b), rank_a < rank_b."""
    eds = list(editions)
    return [(i, eds[i], j, eds[j]) for i in range(len(eds)) for j in range(i + 1, len(eds))]
