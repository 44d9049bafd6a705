"""Every job with a SQL statement returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from sectio.plans import duckdb_sql as q
from sectio.plans import jobs
from tests.compare import assert_same

CASES = [
    ("import_articles", q.IMPORT_ARTICLES_SQL),
    ("build_section_table", q.BUILD_SECTION_TABLE_SQL),
    ("build_section_table_line_mode", q.BUILD_SECTION_TABLE_LINE_MODE_SQL),
    ("import_entity_links", q.IMPORT_ENTITY_LINKS_SQL),
    ("unpivot_links", q.UNPIVOT_LINKS_SQL),
    ("quarantine_entity_lines", q.QUARANTINE_ENTITY_LINES_SQL),
    ("duplicate_entity_ids", q.DUPLICATE_ENTITY_IDS_SQL),
    ("edition_combinations", q.EDITION_COMBINATIONS_SQL),
    ("title_collisions", q.TITLE_COLLISIONS_SQL),
    ("edition_overview", q.EDITION_OVERVIEW_SQL),
    ("link_articles", q.LINK_ARTICLES_SQL),
    ("unlinked_articles", q.UNLINKED_ARTICLES_SQL),
    ("dangling_sitelinks", q.DANGLING_SITELINKS_SQL),
    ("entity_sections", q.ENTITY_SECTIONS_SQL),
    ("editions_per_entity", q.EDITIONS_PER_ENTITY_SQL),
    ("build_entity_baskets", q.BUILD_ENTITY_BASKETS_SQL),
    ("stop_list_effect", q.STOP_LIST_EFFECT_SQL),
    ("basket_size_profile", q.BASKET_SIZE_PROFILE_SQL),
    ("largest_entity_baskets", q.LARGEST_ENTITY_BASKETS_SQL),
    ("language_pair_totals", q.LANGUAGE_PAIR_TOTALS_SQL),
    ("align_sections", q.ALIGN_SECTIONS_RESULT_SQL),
    ("best_heading_match", q.BEST_HEADING_MATCH_RESULT_SQL),
    ("draft_missing_articles", q.DRAFT_MISSING_ARTICLES_SQL),
    ("mutual_heading_matches", q.MUTUAL_HEADING_MATCHES_SQL),
    ("link_pair_overlap", q.LINK_PAIR_OVERLAP_SQL),
    ("pair_baskets", q.PAIR_BASKETS_SQL),
    ("top_headings_per_edition", q.TOP_HEADINGS_PER_EDITION_SQL),
    ("heading_spelling_variants", q.HEADING_SPELLING_VARIANTS_SQL),
    ("read_basket_lines", q.READ_BASKET_LINES_SQL),
    ("heading_statistics", q.HEADING_STATISTICS_SQL),
    ("heading_document_frequency", q.HEADING_DOCUMENT_FREQUENCY_SQL),
    ("prune_rare_headings", q.PRUNE_RARE_HEADINGS_SQL),
    ("align_saved_baskets", q.ALIGN_SAVED_BASKETS_SQL),
    ("frequent_token_pairs", q.FREQUENT_TOKEN_PAIRS_SQL),
    ("read_itemset_lines", q.READ_ITEMSET_LINES_SQL),
    ("cross_language_pairs", q.CROSS_LANGUAGE_PAIRS_SQL),
    ("build_title_baskets", q.BUILD_TITLE_BASKETS_SQL),
    ("title_heading_frequencies", q.TITLE_HEADING_FREQUENCIES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf001, name, sql):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, sf001, sql)


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, name, sql):
    """The copy with nulls, repeated rows and repeated keys."""
    df = getattr(jobs, name)(spark, odd_dir)
    assert_same(df, odd_dir, sql)
