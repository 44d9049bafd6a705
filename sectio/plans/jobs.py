"""Named jobs over a folder of tables.

Each function takes a session and the folder that holds the Parquet tables
(``wiki_pages``, ``entity_lines``, ``dump_xml``, ``dated_dump_xml``, ``title_lists``,
``basket_lines``, ``itemset_lines``, ``stop_headings``) and returns the job's
result as a DataFrame.  Jobs that must leave files behind (tables, text or JSON
lines) write them to a fresh folder under the session's checkpoint directory
and return the written result read back, which also cuts the lineage.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectio.functions.text import raw_inline_headings
from sectio.operators import align as al
from sectio.operators import closed as cl
from sectio.operators import dictionary as dc
from sectio.operators import entity as en
from sectio.operators import linking as ln
from sectio.operators import mining as mn
from sectio.operators import order as od
from sectio.operators import outlines as ol
from sectio.operators import redirects as rd
from sectio.operators import refresh as rf
from sectio.operators import sections as sc
from sectio.operators import significance as sg
from sectio.operators import spelling as sp
from sectio.operators import stats as st
from sectio.operators import titles as tt
from sectio.operators import translation_quality as tq
from sectio.session import checkpoint_root, materialise, run_folder
from sectio.settings import ALIGNMENT_SUPPORT, EDITIONS, MULTILINGUAL_PRESET, RARE_TOKEN_THRESHOLD, SINGLE_LANGUAGE_PRESET
from sectio.sources import entities as ent
from sectio.sources import pages as pg
from sectio.sources import saved as sv
from sectio.sources import writers as wr
from sectio.sources.tables import base_stop_list, read_table, stop_headings

TOKEN_PAIR_SUPPORT = 0.002

PAGE_COLUMNS = ["wiki", "id", "ns", "title", "redirect_title", "revision_id", "revision_timestamp", "revision_text"]


# ---------------------------------------------------------------- inputs

def pages_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "wiki_pages", PAGE_COLUMNS)


def articles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return pg.import_articles(pages_table(spark, data_dir))


def article_keys_table(spark: SparkSession, data_dir: str, **payload) -> DataFrame:
    """Latest revision of every article without its text, plus ``payload`` columns computed from the text.

    Jobs that need only titles or a function of the text use this, so the
    latest-revision shuffle never carries article text.
    """
    return pg.latest_revisions(pages_table(spark, data_dir), payload)


def sections_table(spark: SparkSession, data_dir: str, mode: str = "inline") -> DataFrame:
    return sc.section_table_from_pages(pages_table(spark, data_dir), mode)


def links_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ent.import_entity_links(read_table(spark, data_dir, "entity_lines", ["line_no", "line"]))


def titles_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.unpivot_links(links_table(spark, data_dir))


def linked_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ln.link_articles(sections_table(spark, data_dir), titles_table(spark, data_dir))


def entity_sections_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.entity_sections(linked_table(spark, data_dir), stop_headings(spark, data_dir))


def entity_baskets_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return en.build_entity_baskets(linked_table(spark, data_dir), base_stop_list(stop_headings(spark, data_dir)))


def saved_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sv.read_basket_lines(read_table(spark, data_dir, "basket_lines", ["line_no", "line"]))


def saved_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sv.read_itemset_lines(read_table(spark, data_dir, "itemset_lines", ["line_no", "line"]))


def title_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    return tt.build_title_baskets(read_table(spark, data_dir, "title_lists", ["page_id", "title", "sections"]))


def _cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint directory and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def _written_parquet(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = wr.write_parquet(df, f"{run_folder(spark, name)}/table")
    return spark.read.parquet(path)


# ---------------------------------------------------------------- import

def import_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Article table (latest revision of each ns-0, non-redirect page), written as Parquet."""
    return _written_parquet(spark, articles_table(spark, data_dir), "import_articles")


def import_xml_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles decoded from raw page records, written as Parquet; invalid records set aside."""
    records = read_table(spark, data_dir, "dump_xml", ["record_id", "wiki", "xml"])
    sorted_records = pg.sort_page_records(records)
    path = wr.write_parquet(sorted_records, f"{run_folder(spark, 'import_xml_articles')}/records", ["kind"])
    return pg.articles_of(spark.read.schema(sorted_records.schema).parquet(path))


def quarantine_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw page records that do not decode as a page element."""
    return pg.quarantine_page_records(read_table(spark, data_dir, "dump_xml", ["record_id", "wiki", "xml"]))


def import_entity_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide entity link table, written as Parquet; undecodable lines set aside."""
    lines = read_table(spark, data_dir, "entity_lines", ["line_no", "line"])
    folder = run_folder(spark, "import_entity_links")
    decoded = materialise(ent.decoded_entity_rows(lines))
    wr.write_parquet(ent.quarantine_from_decoded(decoded), f"{folder}/quarantine")
    path = wr.write_parquet(ent.links_from_decoded(decoded), f"{folder}/links")
    return spark.read.parquet(path)


def quarantine_entity_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity dump lines that yield no entity, with the reason."""
    return ent.quarantine_entity_lines(read_table(spark, data_dir, "entity_lines", ["line_no", "line"]))


def duplicate_entity_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity ids decoded from more than one dump line."""
    return ent.duplicate_entity_ids(read_table(spark, data_dir, "entity_lines", ["line_no", "line"]))


def unpivot_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long link rows (entity_id, lang, title)."""
    return titles_table(spark, data_dir)


def read_basket_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved basket lines as item lists."""
    return saved_baskets(spark, data_dir)


def read_itemset_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid saved itemset lines; invalid line numbers are written as a side output."""
    lines = read_table(spark, data_dir, "itemset_lines", ["line_no", "line"])
    wr.write_parquet(sv.invalid_itemset_lines(lines).select("line_no"),
                     f"{run_folder(spark, 'read_itemset_lines')}/invalid")
    return sv.read_itemset_lines(lines)


# ---------------------------------------------------------------- sections and links

def build_section_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section table in the default (inline) matching, written as Parquet."""
    return _written_parquet(spark, sections_table(spark, data_dir, "inline"), "build_section_table")


def build_section_table_line_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Section table from whole heading lines only."""
    return sections_table(spark, data_dir, "line")


def heading_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headings with several raw spellings."""
    return sc.heading_spelling_variants(
        article_keys_table(spark, data_dir, raw_headings=raw_inline_headings(F.col("revision_text"))))


def edition_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One summary row per edition."""
    articles = article_keys_table(spark, data_dir, sections=sc.extract_sections(F.col("revision_text")))
    return sc.edition_overview(pages_table(spark, data_dir), articles, articles.where(F.size("sections") > 0))


def top_headings_per_edition(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent headings of each edition."""
    return sc.top_headings_per_edition(sections_table(spark, data_dir), stop_headings(spark, data_dir), k)


def approx_distinct_headings_per_edition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct headings and articles with headings per edition."""
    return sc.approx_distinct_headings_per_edition(sections_table(spark, data_dir))


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Titles held by two or more pages of an edition."""
    return sc.title_collisions(article_keys_table(spark, data_dir))


def link_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles with headings joined to entity ids."""
    return linked_table(spark, data_dir)


def unlinked_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Articles no entity links."""
    articles = article_keys_table(spark, data_dir, has_sections=ln.has_sections(F.col("revision_text")))
    return ln.unlinked_articles(articles, titles_table(spark, data_dir))


def dangling_sitelinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links whose title matches no article."""
    return ln.dangling_sitelinks(titles_table(spark, data_dir), article_keys_table(spark, data_dir))


def edition_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities counted by their exact set of linked editions."""
    return ln.edition_combinations(links_table(spark, data_dir))


# ---------------------------------------------------------------- entities

def entity_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long heading table per entity and edition, written as Parquet."""
    return _written_parquet(spark, entity_sections_table(spark, data_dir), "entity_sections")


def editions_per_entity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Editions and tokens per linked entity after the base stop list."""
    return en.editions_per_entity(linked_table(spark, data_dir), base_stop_list(stop_headings(spark, data_dir)))


def build_entity_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multilingual token baskets; also written as tab-joined text."""
    baskets = entity_baskets_table(spark, data_dir)
    folder = run_folder(spark, "build_entity_baskets")
    path = wr.write_parquet(baskets, f"{folder}/table")
    stored = spark.read.parquet(path)
    wr.write_baskets(stored, f"{folder}/text")
    return stored


def stop_list_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and entities each stop row removes."""
    return en.stop_list_effect(linked_table(spark, data_dir), stop_headings(spark, data_dir))


def basket_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of multilingual basket sizes."""
    return en.basket_size_profile(entity_baskets_table(spark, data_dir))


def largest_entity_baskets(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The k largest multilingual baskets."""
    return en.largest_entity_baskets(entity_baskets_table(spark, data_dir), k)


def approx_heading_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct entities per (lang, section)."""
    return en.approx_heading_reach(entity_sections_table(spark, data_dir))


def export_baskets_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multilingual baskets written as tab-joined text; returns the lines written."""
    path = wr.write_baskets(entity_baskets_table(spark, data_dir), f"{run_folder(spark, 'export_baskets_text')}/text")
    return spark.read.text(path).select(F.col("value").alias("line"))


# ---------------------------------------------------------------- alignment

def align_sections(spark: SparkSession, data_dir: str, min_support: float = ALIGNMENT_SUPPORT) -> DataFrame:
    """Heading alignment for every edition pair."""
    return al.align_sections(entity_sections_table(spark, data_dir), min_support)


def language_pair_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities with headings in both editions, for each of the edition pairs."""
    return al.language_pair_totals(entity_sections_table(spark, data_dir))


def pair_baskets(spark: SparkSession, data_dir: str, lang_a: str = "enwiki", lang_b: str = "dewiki") -> DataFrame:
    """Baskets of one edition pair."""
    return al.pair_baskets(entity_sections_table(spark, data_dir), lang_a, lang_b)


def pair_itemsets(spark: SparkSession, data_dir: str, lang_a: str = "enwiki", lang_b: str = "dewiki",
                  min_support: float = ALIGNMENT_SUPPORT) -> DataFrame:
    """Frequent itemsets of every size for one edition pair."""
    return mn.frequent_itemsets(al.pair_baskets(entity_sections_table(spark, data_dir), lang_a, lang_b), min_support)


def best_heading_match(spark: SparkSession, data_dir: str, min_support: float = ALIGNMENT_SUPPORT) -> DataFrame:
    """Best counterpart of each heading in every other edition."""
    return al.best_heading_match(al.align_sections(entity_sections_table(spark, data_dir), min_support, ordered=False))


def mutual_heading_matches(spark: SparkSession, data_dir: str, min_support: float = ALIGNMENT_SUPPORT) -> DataFrame:
    """Heading pairs that are each other's best match."""
    return al.mutual_heading_matches(al.align_sections(entity_sections_table(spark, data_dir), min_support, ordered=False))


def heading_concepts(spark: SparkSession, data_dir: str, min_support: float = ALIGNMENT_SUPPORT) -> DataFrame:
    """Headings grouped across editions by their mutual best matches."""
    return al.heading_concepts(mutual_heading_matches(spark, data_dir, min_support))


def link_pair_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per edition pair: linked entities and entities with headings in both."""
    return al.link_pair_overlap(links_table(spark, data_dir), language_pair_totals(spark, data_dir))


def cross_language_section_gaps(spark: SparkSession, data_dir: str, min_support: float = ALIGNMENT_SUPPORT) -> DataFrame:
    """Sections to add: matched headings an entity's article lacks in another edition."""
    es = entity_sections_table(spark, data_dir)
    return al.cross_language_section_gaps(es, al.mutual_heading_matches(al.align_sections(es, min_support, ordered=False)))


def align_saved_baskets(spark: SparkSession, data_dir: str, min_support: float = ALIGNMENT_SUPPORT) -> DataFrame:
    """Heading alignment from saved token baskets."""
    return al.align_saved_baskets(saved_baskets(spark, data_dir), min_support)


def align_pruned_baskets(spark: SparkSession, data_dir: str, threshold: int = RARE_TOKEN_THRESHOLD,
                         min_support: float = ALIGNMENT_SUPPORT) -> DataFrame:
    """Heading alignment over saved baskets after rare-token pruning to a fixpoint.

    The reduced-dataset route: tokens seen ``threshold`` times or fewer and the
    baskets left with one edition are removed until nothing changes, and the
    alignment runs on what remains, with each pair's denominator counted on
    the pruned baskets.  The pruned baskets are checkpointed between rounds,
    so the alignment starts from stored rows.
    """
    pruned = st.prune_to_fixpoint(saved_baskets(spark, data_dir), threshold)
    return al.align_saved_baskets(pruned.select("line_no", "items"), min_support)


# ---------------------------------------------------------------- saved baskets and itemsets

def heading_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token occurrence counts over saved baskets, ranked."""
    return st.heading_statistics(read_table(spark, data_dir, "basket_lines", ["line"]))


def heading_document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets containing each token."""
    return st.heading_document_frequency(saved_baskets(spark, data_dir))


def prune_rare_headings(spark: SparkSession, data_dir: str, threshold: int = RARE_TOKEN_THRESHOLD) -> DataFrame:
    """Saved baskets without rare tokens, two editions or more."""
    return st.prune_rare(saved_baskets(spark, data_dir), threshold)


def prune_to_fixpoint(spark: SparkSession, data_dir: str, threshold: int = RARE_TOKEN_THRESHOLD) -> DataFrame:
    """Rare-token pruning repeated until stable."""
    return st.prune_to_fixpoint(saved_baskets(spark, data_dir), threshold)


def cross_language_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-edition two-item sets from saved itemsets, ranked by frequency."""
    return mn.cross_language_pairs(saved_itemsets(spark, data_dir))


def frequent_token_pairs(spark: SparkSession, data_dir: str, min_support: float = TOKEN_PAIR_SUPPORT) -> DataFrame:
    """Frequent two-token sets of the saved baskets."""
    return mn.frequent_token_pairs(saved_baskets(spark, data_dir), min_support)


def _multilingual(spark: SparkSession, data_dir: str, min_support: float):
    baskets = saved_baskets(spark, data_dir)
    itemsets = mn.frequent_itemsets(baskets, min_support)
    return baskets, itemsets


def multilingual_itemsets(spark: SparkSession, data_dir: str, min_support: float = MULTILINGUAL_PRESET[0]) -> DataFrame:
    """Frequent itemsets of the saved baskets, written as JSON lines."""
    _, itemsets = _multilingual(spark, data_dir, min_support)
    folder = run_folder(spark, "multilingual_itemsets")
    stored = spark.read.parquet(wr.write_parquet(itemsets, f"{folder}/table"))
    wr.write_itemsets(stored, f"{folder}/json")
    return stored


def closed_itemsets(spark: SparkSession, data_dir: str, min_support: float = MULTILINGUAL_PRESET[0]) -> DataFrame:
    """Closed frequent itemsets of the saved baskets, written as JSON lines; the others follow from them."""
    folder = run_folder(spark, "closed_itemsets")
    stored = wr.store(cl.closed_itemsets(saved_baskets(spark, data_dir), min_support), f"{folder}/table")
    wr.write_itemsets(stored, f"{folder}/json")
    return stored


def multilingual_rules(spark: SparkSession, data_dir: str, min_support: float = MULTILINGUAL_PRESET[0],
                       min_confidence: float = MULTILINGUAL_PRESET[1]) -> DataFrame:
    """Association rules of the saved baskets, written as JSON lines."""
    _, itemsets = _multilingual(spark, data_dir, min_support)
    itemsets = _cut(itemsets)
    rules = mn.association_rules(itemsets, min_confidence).select(*mn.RULE_COLUMNS)
    folder = run_folder(spark, "multilingual_rules")
    stored = spark.read.parquet(wr.write_parquet(rules, f"{folder}/table"))
    wr.write_rules(stored, f"{folder}/json")
    return stored


def rules_from_saved_itemsets(spark: SparkSession, data_dir: str,
                              min_confidence: float = MULTILINGUAL_PRESET[1]) -> DataFrame:
    """Association rules from the saved itemsets of an earlier run, without mining again; written as JSON lines.

    The order and repeats of a line's items don't matter; of lines with the same
    itemset the greatest frequency counts.
    """
    saved = sv.read_itemset_lines(read_table(spark, data_dir, "itemset_dump", ["line_no", "line"]))
    sets = saved.select(F.array_sort(F.array_distinct("items")).alias("items"), "freq")
    itemsets = sets.where("size(items) > 0 and freq >= 1").groupBy("items").agg(F.max("freq").alias("freq"))
    rules = mn.association_rules(itemsets.withColumn("size", F.size("items")), min_confidence)
    folder = run_folder(spark, "rules_from_saved_itemsets")
    stored = spark.read.parquet(wr.write_parquet(rules.select(*mn.RULE_COLUMNS), f"{folder}/table"))
    wr.write_rules(stored, f"{folder}/json")
    return stored


def rules_with_lift(spark: SparkSession, data_dir: str, min_support: float = MULTILINGUAL_PRESET[0],
                    min_confidence: float = MULTILINGUAL_PRESET[1]) -> DataFrame:
    """Multilingual rules with support and lift."""
    baskets, itemsets = _multilingual(spark, data_dir, min_support)
    itemsets = _cut(itemsets)
    n = baskets.select(F.count(F.lit(1))).scalar()
    return mn.rules_with_lift(mn.association_rules(itemsets, min_confidence), itemsets, n)


def cross_language_rules(spark: SparkSession, data_dir: str, min_support: float = MULTILINGUAL_PRESET[0],
                         min_confidence: float = MULTILINGUAL_PRESET[1]) -> DataFrame:
    """Multilingual rules predicting a heading of an edition absent from the antecedent."""
    _, itemsets = _multilingual(spark, data_dir, min_support)
    itemsets = _cut(itemsets)
    return mn.cross_language_rules(mn.association_rules(itemsets, min_confidence))


def export_itemsets_json(spark: SparkSession, data_dir: str, min_support: float = MULTILINGUAL_PRESET[0]) -> DataFrame:
    """Frequent itemsets written as valid JSON lines; returns the lines written."""
    _, itemsets = _multilingual(spark, data_dir, min_support)
    path = wr.write_itemsets(itemsets, f"{run_folder(spark, 'export_itemsets_json')}/json")
    return spark.read.text(path).select(F.col("value").alias("line"))


def export_rules_json(spark: SparkSession, data_dir: str, min_support: float = MULTILINGUAL_PRESET[0],
                      min_confidence: float = MULTILINGUAL_PRESET[1]) -> DataFrame:
    """Association rules written as valid JSON lines; returns the lines written."""
    _, itemsets = _multilingual(spark, data_dir, min_support)
    rules = mn.association_rules(_cut(itemsets), min_confidence)
    path = wr.write_rules(rules, f"{run_folder(spark, 'export_rules_json')}/json")
    return spark.read.text(path).select(F.col("value").alias("line"))


def recommend_entity_sections(spark: SparkSession, data_dir: str, min_support: float = MULTILINGUAL_PRESET[0],
                              min_confidence: float = MULTILINGUAL_PRESET[1]) -> DataFrame:
    """Headings to add to each entity's articles, from rules mined on the multilingual entity baskets."""
    baskets = materialise(entity_baskets_table(spark, data_dir))
    rules = mn.association_rules(_cut(mn.frequent_itemsets(baskets, min_support)), min_confidence)
    return mn.recommend_entity_sections(baskets, rules)


# ---------------------------------------------------------------- single language

def build_title_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned single-language baskets; written as text, null title lists reported."""
    raw = read_table(spark, data_dir, "title_lists", ["page_id", "title", "sections"])
    folder = run_folder(spark, "build_title_baskets")
    wr.write_parquet(tt.null_title_lists(raw), f"{folder}/null_sections")
    stored = spark.read.parquet(wr.write_parquet(tt.build_title_baskets(raw), f"{folder}/table"))
    wr.write_baskets(stored, f"{folder}/text")
    return stored


def single_language_itemsets(spark: SparkSession, data_dir: str,
                             min_support: float = SINGLE_LANGUAGE_PRESET[0]) -> DataFrame:
    """Frequent heading itemsets of the single-language baskets, written as JSON lines."""
    itemsets = mn.frequent_itemsets(title_baskets(spark, data_dir), min_support)
    folder = run_folder(spark, "single_language_itemsets")
    stored = spark.read.parquet(wr.write_parquet(itemsets, f"{folder}/table"))
    wr.write_itemsets(stored, f"{folder}/json")
    return stored


def single_language_rules(spark: SparkSession, data_dir: str, min_support: float = SINGLE_LANGUAGE_PRESET[0],
                          min_confidence: float = SINGLE_LANGUAGE_PRESET[1]) -> DataFrame:
    """Association rules of the single-language baskets, written as JSON lines."""
    itemsets = _cut(mn.frequent_itemsets(title_baskets(spark, data_dir), min_support))
    rules = mn.association_rules(itemsets, min_confidence).select(*mn.RULE_COLUMNS)
    folder = run_folder(spark, "single_language_rules")
    stored = spark.read.parquet(wr.write_parquet(rules, f"{folder}/table"))
    wr.write_rules(stored, f"{folder}/json")
    return stored


def title_heading_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets using each cleaned title."""
    return st.title_heading_frequencies(title_baskets(spark, data_dir))


def recommend_sections(spark: SparkSession, data_dir: str, min_support: float = SINGLE_LANGUAGE_PRESET[0],
                       min_confidence: float = SINGLE_LANGUAGE_PRESET[1]) -> DataFrame:
    """Suggested headings for each single-language article from the mined rules."""
    baskets = title_baskets(spark, data_dir)
    itemsets = _cut(mn.frequent_itemsets(baskets, min_support))
    return mn.recommend_sections(baskets, mn.association_rules(itemsets, min_confidence))


def evaluate_section_recommendations(spark: SparkSession, data_dir: str,
                                     min_support: float = SINGLE_LANGUAGE_PRESET[0],
                                     min_confidence: float = SINGLE_LANGUAGE_PRESET[1]) -> DataFrame:
    """How often the mined rules bring back a heading hidden from its article."""
    return mn.evaluate_recommendations(title_baskets(spark, data_dir), min_support, min_confidence)


# ---------------------------------------------------------------- end to end

def _link_stage(lines: DataFrame, folder: str) -> DataFrame:
    """Entity links of a dump, written once; lines that yield no entity are set aside."""
    decoded = materialise(ent.decoded_entity_rows(lines))
    wr.write_parquet(ent.quarantine_from_decoded(decoded), f"{folder}/entity_quarantine")
    return wr.store(ent.links_from_decoded(decoded), f"{folder}/links")


def _dump_stages(spark: SparkSession, data_dir: str, folder: str) -> tuple[DataFrame, DataFrame]:
    """Articles and entity links imported from the dumps, each written once; bad entity lines set aside."""
    articles = wr.store(articles_table(spark, data_dir), f"{folder}/articles")
    return articles, _link_stage(read_table(spark, data_dir, "entity_lines", ["line_no", "line"]), folder)


def _alignment_stages(articles: DataFrame, links: DataFrame, stop: DataFrame, folder: str,
                      min_support: float) -> tuple[DataFrame, DataFrame]:
    """Aligned pairs and their ranked lines, each written once, the lines also as text for each edition pair."""
    linked = ln.link_articles(sc.build_section_table(articles), ln.unpivot_links(links))
    es = wr.store(en.entity_sections(linked, stop), f"{folder}/entity_sections")
    aligned = wr.store(al.align(es, min_support, ordered=False), f"{folder}/aligned")
    lines = wr.store(al.alignment_lines(aligned), f"{folder}/lines")
    wr.write_ranked_pairs(lines, f"{folder}/text")
    return aligned, lines


def _rule_stages(baskets: DataFrame, folder: str, min_support: float, min_confidence: float,
                 num_partitions: int | None = None) -> DataFrame:
    """Itemsets and rules mined from baskets, each written as a table and as JSON lines; returns the rules."""
    itemsets = wr.store(mn.frequent_itemsets(baskets, min_support, num_partitions), f"{folder}/itemsets")
    wr.write_itemsets(itemsets, f"{folder}/itemsets_json")
    rules = wr.store(mn.association_rules(itemsets, min_confidence).select(*mn.RULE_COLUMNS), f"{folder}/rules")
    wr.write_rules(rules, f"{folder}/rules_json")
    return rules


def dumps_to_alignment(spark: SparkSession, data_dir: str, min_support: float = ALIGNMENT_SUPPORT) -> DataFrame:
    """The whole alignment job: dumps to ranked text, one folder per edition pair.

    Stages written under one run folder: ``articles``, ``links`` (and
    ``entity_quarantine``), ``entity_sections``, ``lines`` (Parquet, the
    returned rows) and ``text/pair=<lang_a><lang_b>`` with the lines of each
    pair in rank order.
    """
    folder = run_folder(spark, "dumps_to_alignment")
    articles, links = _dump_stages(spark, data_dir, folder)
    return _alignment_stages(articles, links, stop_headings(spark, data_dir), folder, min_support)[1]


def dump_files_to_alignment(spark: SparkSession, data_dir: str, page_dumps: dict[str, str], entity_dump: str,
                            min_support: float = ALIGNMENT_SUPPORT) -> DataFrame:
    """The whole alignment job from dump files: one XML file or folder per edition, and the entity dump.

    ``page_dumps`` maps editions to paths; bz2 files are read as they are.
    ``data_dir`` holds the stop list.  Writes the stages of ``dumps_to_alignment``
    and ``records``, which has the undecodable page records under ``kind=invalid``.
    """
    folder = run_folder(spark, "dump_files_to_alignment")
    dumps = [pg.read_page_dump(spark, path, wiki) for wiki, path in page_dumps.items()]
    records = pg.sort_page_records(reduce(DataFrame.unionByName, dumps))
    path = wr.write_parquet(records, f"{folder}/records", ["kind"])
    decoded = pg.articles_of(spark.read.schema(records.schema).parquet(path))
    articles = wr.store(pg.latest_articles(decoded), f"{folder}/articles")
    links = _link_stage(ent.read_entity_dump(spark, entity_dump), folder)
    aligned, _ = _alignment_stages(articles, links, stop_headings(spark, data_dir), folder, min_support)
    return al.in_ranking_order(aligned)


def dumps_to_multilingual_rules(spark: SparkSession, data_dir: str, min_support: float = MULTILINGUAL_PRESET[0],
                                min_confidence: float = MULTILINGUAL_PRESET[1]) -> DataFrame:
    """The whole multilingual rule job: dumps to baskets, itemsets and rules.

    Stages written under one run folder: ``articles``, ``links`` (and
    ``entity_quarantine``), ``sections``, ``baskets`` (Parquet) and
    ``baskets_text``, ``itemsets`` and ``itemsets_json``, ``rules`` and
    ``rules_json``.  Returns the written rules.
    """
    folder = run_folder(spark, "dumps_to_multilingual_rules")
    articles, links = _dump_stages(spark, data_dir, folder)
    wr.write_parquet(sc.build_section_table(articles), f"{folder}/sections")
    linked = ln.link_saved_sections(spark, f"{folder}/sections", ln.unpivot_links(links))
    baskets = wr.store(en.build_entity_baskets(linked, base_stop_list(stop_headings(spark, data_dir))),
                     f"{folder}/baskets")
    wr.write_baskets(baskets, f"{folder}/baskets_text")
    return _rule_stages(baskets, folder, min_support, min_confidence)


def titles_to_rules(spark: SparkSession, data_dir: str, min_support: float = SINGLE_LANGUAGE_PRESET[0],
                    min_confidence: float = SINGLE_LANGUAGE_PRESET[1]) -> DataFrame:
    """The whole single-language job: raw title lists to baskets, itemsets and rules.

    Stages written under one run folder: ``null_sections`` (rows without a
    title list, reported), ``baskets`` and ``baskets_text``, ``itemsets`` and
    ``itemsets_json``, ``rules`` and ``rules_json``.  Returns the written rules.
    """
    raw = read_table(spark, data_dir, "title_lists", ["page_id", "title", "sections"])
    folder = run_folder(spark, "titles_to_rules")
    wr.write_parquet(tt.null_title_lists(raw), f"{folder}/null_sections")
    baskets = wr.store(tt.build_title_baskets(raw), f"{folder}/baskets")
    wr.write_baskets(baskets, f"{folder}/baskets_text")
    return _rule_stages(baskets, folder, min_support, min_confidence)


def mine_basket_files(spark: SparkSession, path: str, min_support: float = MULTILINGUAL_PRESET[0],
                      min_confidence: float = MULTILINGUAL_PRESET[1], num_partitions: int | None = None) -> DataFrame:
    """Itemsets and rules from saved basket text at ``path``, each line a basket; returns the written rules."""
    baskets = sv.read_basket_lines(sv.read_text_lines(spark, path))
    return _rule_stages(baskets, run_folder(spark, "mine_basket_files"), min_support, min_confidence, num_partitions)


# ---------------------------------------------------------------- two dump dates

def _dated_sections(spark: SparkSession, data_dir: str, dates: tuple | None) -> list[DataFrame]:
    """Every article's headings at two dump dates, by default the earliest and the latest."""
    records = read_table(spark, data_dir, "dated_dump_xml", ["dump_date", "record_id", "wiki", "xml"])
    dates = dates or records.agg(F.min("dump_date"), F.max("dump_date")).first()
    out = []
    for date in dates:
        articles = pg.import_xml_articles(records.where(F.col("dump_date") == F.lit(date).cast("date")))
        headings = F.coalesce(sc.extract_sections(F.col("text")), F.array().cast("array<string>"))
        out.append(pg.latest_articles(articles.withColumn("sections", headings), "sections"))
    return out


def heading_alignment_stability(spark: SparkSession, data_dir: str, min_support: float = ALIGNMENT_SUPPORT,
                                dates: tuple | None = None) -> DataFrame:
    """Heading pairs aligned at one or both of two dump dates, with their counts at each."""
    titles = materialise(titles_table(spark, data_dir))
    stop = stop_headings(spark, data_dir)
    tables = [
        materialise(en.entity_sections(ln.link_articles(sections, titles), stop))
        for sections in _dated_sections(spark, data_dir, dates)
    ]
    return al.alignment_changes(*tables, min_support)


def refresh_itemsets_from_new_dump(spark: SparkSession, data_dir: str, min_support: float = MULTILINGUAL_PRESET[0],
                                   dates: tuple | None = None, floor_share: float = 0.5) -> DataFrame:
    """Itemsets of the later dump's baskets, from those of the earlier one and the baskets that changed.

    The earlier itemsets are stored down to ``floor_share`` of the later dump's
    threshold.  The result is also written as JSON lines.
    """
    titles = materialise(titles_table(spark, data_dir))
    stop = base_stop_list(stop_headings(spark, data_dir))
    folder = run_folder(spark, "refresh_itemsets_from_new_dump")
    earlier, later = (
        wr.store(en.build_entity_baskets(ln.link_articles(sections.where("size(sections) > 0"), titles), stop).select("entity_id", "items"),
                 f"{folder}/baskets_{name}")
        for name, sections in zip(("earlier", "later"), _dated_sections(spark, data_dir, dates))
    )
    min_count = max(1, math.ceil(float(min_support) * later.count()))
    known = rf.store_itemsets(earlier, max(1, math.floor(floor_share * min_count)))
    wr.write_parquet(known.counts, f"{folder}/itemsets_earlier")
    gone = earlier.join(later, "entity_id", "left_anti").select("entity_id", F.lit(None).cast("array<string>").alias("items"))
    _, counts = rf.refresh_itemsets(known, later.unionByName(gone), min_count)
    stored = wr.store(counts.select("items", F.size("items").alias("size"), "freq", "freq_before"), f"{folder}/itemsets")
    wr.write_itemsets(stored, f"{folder}/itemsets_json")
    return stored


def heading_renames(spark: SparkSession, data_dir: str, dates: tuple | None = None) -> DataFrame:
    """Headings that articles lost between two dump dates, and what took their place."""
    return sc.heading_renames(*_dated_sections(spark, data_dir, dates))


# ---------------------------------------------------------------- heading dictionaries

def one_to_one_dictionary(spark: SparkSession, data_dir: str, min_support: float = ALIGNMENT_SUPPORT) -> DataFrame:
    """Aligned heading pairs in which no heading has two counterparts in one other edition."""
    return dc.one_to_one(al.align_sections(entity_sections_table(spark, data_dir), min_support, ordered=False))


def learned_heading_translations(spark: SparkSession, data_dir: str, min_support: float = ALIGNMENT_SUPPORT,
                                 rounds: int = 10) -> DataFrame:
    """Translation probability of every aligned heading pair in both directions.

    The log-likelihood after each round is written beside the result.
    """
    es = materialise(entity_sections_table(spark, data_dir))
    aligned = materialise(al.align_sections(es, min_support, ordered=False))
    translations, likelihoods = dc.learned_translations(es, aligned, rounds)
    folder = run_folder(spark, "learned_heading_translations")
    fit = spark.createDataFrame(list(enumerate(likelihoods, 1)), "round int, log_likelihood double")
    wr.write_parquet(fit, f"{folder}/log_likelihood")
    return wr.store(translations, f"{folder}/translations")


def evaluate_heading_translations(spark: SparkSession, data_dir: str, min_support: float = ALIGNMENT_SUPPORT,
                                  rounds: int = 10) -> DataFrame:
    """How often the best match, the one-to-one dictionary and the learned translations are right on unseen entities."""
    return tq.evaluate_translations(entity_sections_table(spark, data_dir), min_support, rounds)


def misspelled_headings(spark: SparkSession, data_dir: str, max_distance: int = sp.MOST_EDITS) -> DataFrame:
    """Headings that are probably misspellings of a commoner one, with the likely correction."""
    return sp.misspelled_headings(sections_table(spark, data_dir), max_distance)


def heading_order_patterns(spark: SparkSession, data_dir: str, min_support: float = SINGLE_LANGUAGE_PRESET[0]) -> DataFrame:
    """Orders in which the headings of an edition's articles follow each other."""
    return od.heading_order_patterns(sections_table(spark, data_dir), min_support)


def significant_heading_pairs(spark: SparkSession, data_dir: str, false_discovery_rate: float = 0.05) -> DataFrame:
    """Heading pairs that occur together more often than chance explains."""
    return sg.significant_pairs(entity_sections_table(spark, data_dir), false_discovery_rate)


def resolve_sitelinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entity link with the article that it leads to through redirects."""
    redirects = read_table(spark, data_dir, "page_redirects", ["redirect_id", "wiki", "title", "target"])
    return rd.resolve_sitelinks(titles_table(spark, data_dir), article_keys_table(spark, data_dir), redirects)


# ---------------------------------------------------------------- outlines

def draft_missing_articles(spark: SparkSession, data_dir: str, min_support: float = ALIGNMENT_SUPPORT) -> DataFrame:
    """An outline for every article that an entity lacks in an edition, translated from its other articles."""
    sections, titles = materialise(sections_table(spark, data_dir)), materialise(titles_table(spark, data_dir))
    headings = materialise(en.entity_occurrences(ln.link_articles(sections, titles), stop_headings(spark, data_dir)))
    matches = al.best_heading_match(al.align_sections(en.in_several_editions(headings), min_support, ordered=False))
    return ol.draft_missing_articles(headings, titles, matches, sections)


def article_templates(spark: SparkSession, data_dir: str, kinds: int = 12, min_share: float = 0.2,
                      min_support: float = ALIGNMENT_SUPPORT) -> DataFrame:
    """Kinds of articles, found by the headings that they share, with the typical outline of each in every edition."""
    linked, stop = materialise(linked_table(spark, data_dir)), stop_headings(spark, data_dir)
    matches = al.mutual_heading_matches(al.align_sections(en.entity_sections(linked, stop), min_support, ordered=False))
    return ol.article_templates(linked, stop, al.heading_concepts(matches), kinds, min_share)
