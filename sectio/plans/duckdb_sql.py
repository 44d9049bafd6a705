"""SQL statements for DuckDB that state what several jobs return, used by the tests to check them.

Each ``*_SQL`` constant states, in plain SQL over the tables registered as
views under their own names, what the job of the same name returns.  DuckDB's
regular expressions have no lookaround and its ``upper`` maps 'ß' to 'ẞ', so
the statements spell those cases out.  Jobs whose semantics need an XML parser
or frequent-itemset mining are checked by brute force in the tests instead.
"""

from __future__ import annotations

EDITION_LIST = "['enwiki', 'itwiki', 'dewiki', 'fawiki', 'nlwiki', 'frwiki', 'eswiki']"

# Unicode white space (plus U+001C..U+001F) as an RE2 class.
_WS = r"[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"


def _norm(expr: str) -> str:
    return f"upper(replace(regexp_replace({expr}, '^{_WS}+|{_WS}+$', '', 'g'), 'ß', 'ss'))"


ARTICLES_CTE = """
articles AS (
  SELECT wiki AS lang, id AS page_id, title, revision_id, revision_timestamp AS "timestamp", revision_text AS text
  FROM wiki_pages
  WHERE ns = 0 AND redirect_title IS NULL
  QUALIFY row_number() OVER (PARTITION BY wiki, id ORDER BY revision_timestamp DESC, revision_id DESC) = 1
)"""

SECTIONS_CTE = f"""
sections AS (
  SELECT page_id, lang, title,
         list_filter(list_transform(regexp_extract_all(text, '(^|[^=])==([^=\\r\\n]+)==([^=]|$)', 2),
                                    lambda x: {_norm('x')}), lambda x: x <> '') AS sections
  FROM articles
  WHERE len(list_filter(list_transform(regexp_extract_all(text, '(^|[^=])==([^=\\r\\n]+)==([^=]|$)', 2),
                                    lambda x: {_norm('x')}), lambda x: x <> '')) > 0
)"""

DECODED_CTE = """
bodies AS (
  SELECT line_no, line,
         CASE WHEN right(line, 1) = ',' THEN left(line, length(line) - 1) ELSE line END AS body
  FROM entity_lines
),
decoded AS (
  SELECT line_no, line, body,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body, '$.id') = 'VARCHAR'
              THEN json_extract_string(body, '$.id') END AS entity_id
  FROM bodies
),
links_all AS (
  SELECT entity_id, line_no, body,
         (CASE WHEN json_exists(body, '$.sitelinks.enwiki') THEN 1 ELSE 0 END
          + CASE WHEN json_exists(body, '$.sitelinks.itwiki') THEN 1 ELSE 0 END
          + CASE WHEN json_exists(body, '$.sitelinks.dewiki') THEN 1 ELSE 0 END
          + CASE WHEN json_exists(body, '$.sitelinks.fawiki') THEN 1 ELSE 0 END
          + CASE WHEN json_exists(body, '$.sitelinks.nlwiki') THEN 1 ELSE 0 END
          + CASE WHEN json_exists(body, '$.sitelinks.frwiki') THEN 1 ELSE 0 END
          + CASE WHEN json_exists(body, '$.sitelinks.eswiki') THEN 1 ELSE 0 END) AS n_listed,
         CASE WHEN json_type(body, '$.sitelinks.enwiki.title') = 'VARCHAR' THEN json_extract_string(body, '$.sitelinks.enwiki.title') END AS enwiki,
         CASE WHEN json_type(body, '$.sitelinks.itwiki.title') = 'VARCHAR' THEN json_extract_string(body, '$.sitelinks.itwiki.title') END AS itwiki,
         CASE WHEN json_type(body, '$.sitelinks.dewiki.title') = 'VARCHAR' THEN json_extract_string(body, '$.sitelinks.dewiki.title') END AS dewiki,
         CASE WHEN json_type(body, '$.sitelinks.fawiki.title') = 'VARCHAR' THEN json_extract_string(body, '$.sitelinks.fawiki.title') END AS fawiki,
         CASE WHEN json_type(body, '$.sitelinks.nlwiki.title') = 'VARCHAR' THEN json_extract_string(body, '$.sitelinks.nlwiki.title') END AS nlwiki,
         CASE WHEN json_type(body, '$.sitelinks.frwiki.title') = 'VARCHAR' THEN json_extract_string(body, '$.sitelinks.frwiki.title') END AS frwiki,
         CASE WHEN json_type(body, '$.sitelinks.eswiki.title') = 'VARCHAR' THEN json_extract_string(body, '$.sitelinks.eswiki.title') END AS eswiki
  FROM decoded WHERE entity_id IS NOT NULL
)"""

LINKS_CTE = DECODED_CTE + """,
links AS (
  SELECT DISTINCT entity_id, enwiki, itwiki, dewiki, fawiki, nlwiki, frwiki, eswiki
  FROM links_all WHERE n_listed >= 2
),
titles AS (
  SELECT DISTINCT entity_id, lang, title
  FROM (UNPIVOT links ON enwiki, itwiki, dewiki, fawiki, nlwiki, frwiki, eswiki INTO NAME lang VALUE title)
  WHERE title IS NOT NULL
)"""

LINKED_CTE = "WITH" + ARTICLES_CTE + "," + SECTIONS_CTE + "," + LINKS_CTE + """,
linked AS (
  SELECT t.entity_id, s.lang, s.page_id, s.title, s.sections
  FROM sections s JOIN titles t ON s.lang = t.lang AND s.title = t.title
),
occ AS (SELECT entity_id, lang, unnest(sections) AS section FROM linked),
occ_all AS (
  SELECT * FROM occ o WHERE NOT EXISTS (SELECT 1 FROM stop_headings s WHERE s.wiki = o.lang AND s.heading = o.section)
),
occ_base AS (
  SELECT * FROM occ o WHERE NOT EXISTS (
    SELECT 1 FROM stop_headings s WHERE s.list = 'base' AND s.wiki = o.lang AND s.heading = o.section)
),
es AS (
  SELECT * FROM occ_all WHERE entity_id IN (
    SELECT entity_id FROM occ_all GROUP BY entity_id HAVING count(DISTINCT lang) >= 2)
),
ranked AS (
  SELECT DISTINCT entity_id, lang, section, list_position(""" + EDITION_LIST + """, lang) - 1 AS k FROM es
),
ent_langs AS (SELECT DISTINCT entity_id, lang, k FROM ranked),
pairs AS (
  SELECT a.lang AS lang_a, b.lang AS lang_b, a.k AS k_a, b.k AS k_b
  FROM (SELECT unnest(""" + EDITION_LIST + """) AS lang, generate_subscripts(""" + EDITION_LIST + """, 1) - 1 AS k) a
  JOIN (SELECT unnest(""" + EDITION_LIST + """) AS lang, generate_subscripts(""" + EDITION_LIST + """, 1) - 1 AS k) b
    ON a.k < b.k
),
totals AS (
  SELECT a.lang AS lang_a, b.lang AS lang_b, count(*) AS n_baskets
  FROM ent_langs a JOIN ent_langs b ON a.entity_id = b.entity_id AND a.k < b.k GROUP BY ALL
),
all_totals AS (
  SELECT p.lang_a, p.lang_b, p.k_a, p.k_b, CAST(coalesce(t.n_baskets, 0) AS BIGINT) AS n_baskets
  FROM pairs p LEFT JOIN totals t USING (lang_a, lang_b)
)"""


def _with(*ctes: str) -> str:
    return "WITH" + ",".join(ctes)


IMPORT_ARTICLES_SQL = _with(ARTICLES_CTE) + "\nSELECT * FROM articles"

BUILD_SECTION_TABLE_SQL = _with(ARTICLES_CTE, SECTIONS_CTE) + "\nSELECT * FROM sections"

BUILD_SECTION_TABLE_LINE_MODE_SQL = _with(ARTICLES_CTE) + f""",
lines AS (
  SELECT page_id, lang, title, generate_subscripts(parts, 1) AS pos, unnest(parts) AS line
  FROM (SELECT page_id, lang, title, string_split_regex(text, '\\r\\n|\\r|\\n') AS parts FROM articles WHERE text IS NOT NULL)
),
heads AS (
  SELECT page_id, lang, title, pos, {_norm("regexp_extract(line, '^==([^=\\r\\n]+)==[ \\t]*$', 1)")} AS h
  FROM lines WHERE regexp_full_match(line, '==([^=\\r\\n]+)==[ \\t]*')
)
SELECT page_id, lang, title, list(h ORDER BY pos) AS sections
FROM heads WHERE h <> '' GROUP BY page_id, lang, title"""

IMPORT_ENTITY_LINKS_SQL = _with(LINKS_CTE) + "\nSELECT * FROM links"

UNPIVOT_LINKS_SQL = _with(LINKS_CTE) + "\nSELECT * FROM titles"

QUARANTINE_ENTITY_LINES_SQL = _with(DECODED_CTE) + """
SELECT line_no,
       CASE WHEN regexp_replace(line, '\\s', '', 'g') = '' THEN 'blank'
            WHEN trim(line, ' \t\n\r') IN ('[', ']') THEN 'bracket'
            WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN 'no_id'
            ELSE 'invalid_json' END AS reason
FROM decoded WHERE entity_id IS NULL"""

DUPLICATE_ENTITY_IDS_SQL = _with(DECODED_CTE) + """
SELECT entity_id, count(*) AS n_lines, count(DISTINCT body) AS n_variants
FROM decoded WHERE entity_id IS NOT NULL GROUP BY entity_id HAVING count(*) >= 2"""

EDITION_COMBINATIONS_SQL = _with(LINKS_CTE) + """
SELECT editions, CAST(n AS INTEGER) AS n_editions, count(*) AS n_entities FROM (
  SELECT concat_ws(',', CASE WHEN enwiki IS NOT NULL THEN 'enwiki' END, CASE WHEN itwiki IS NOT NULL THEN 'itwiki' END,
                   CASE WHEN dewiki IS NOT NULL THEN 'dewiki' END, CASE WHEN fawiki IS NOT NULL THEN 'fawiki' END,
                   CASE WHEN nlwiki IS NOT NULL THEN 'nlwiki' END, CASE WHEN frwiki IS NOT NULL THEN 'frwiki' END,
                   CASE WHEN eswiki IS NOT NULL THEN 'eswiki' END) AS editions,
         (enwiki IS NOT NULL)::INT + (itwiki IS NOT NULL)::INT + (dewiki IS NOT NULL)::INT + (fawiki IS NOT NULL)::INT
         + (nlwiki IS NOT NULL)::INT + (frwiki IS NOT NULL)::INT + (eswiki IS NOT NULL)::INT AS n
  FROM links) GROUP BY ALL"""

TITLE_COLLISIONS_SQL = _with(ARTICLES_CTE) + """
SELECT lang, title, count(DISTINCT page_id) AS n_pages, list_sort(list(DISTINCT page_id)) AS page_ids
FROM articles GROUP BY lang, title HAVING count(DISTINCT page_id) >= 2"""

EDITION_OVERVIEW_SQL = _with(ARTICLES_CTE, SECTIONS_CTE) + """
SELECT p.lang, p.n_pages,
       coalesce(a.n, 0)::BIGINT AS n_articles, coalesce(s.n, 0)::BIGINT AS n_with_sections,
       coalesce(s.occ, 0)::BIGINT AS n_section_occurrences, coalesce(d.n, 0)::BIGINT AS n_distinct_sections
FROM (SELECT wiki AS lang, count(DISTINCT id) AS n_pages FROM wiki_pages GROUP BY wiki) p
LEFT JOIN (SELECT lang, count(*) AS n FROM articles GROUP BY lang) a USING (lang)
LEFT JOIN (SELECT lang, count(*) AS n, sum(len(sections)) AS occ FROM sections GROUP BY lang) s USING (lang)
LEFT JOIN (SELECT lang, count(DISTINCT sec) AS n FROM (SELECT lang, unnest(sections) AS sec FROM sections) GROUP BY lang) d USING (lang)"""

LINK_ARTICLES_SQL = LINKED_CTE + "\nSELECT * FROM linked"

UNLINKED_ARTICLES_SQL = _with(ARTICLES_CTE, SECTIONS_CTE, LINKS_CTE) + """
SELECT a.lang, a.page_id, a.title,
       EXISTS (SELECT 1 FROM sections s WHERE s.lang = a.lang AND s.page_id = a.page_id) AS has_sections
FROM articles a WHERE NOT EXISTS (SELECT 1 FROM titles t WHERE t.lang = a.lang AND t.title = a.title)"""

DANGLING_SITELINKS_SQL = _with(ARTICLES_CTE, LINKS_CTE) + f""",
loose AS (SELECT DISTINCT lang, lower(replace(regexp_replace(title, '^{_WS}+|{_WS}+$', '', 'g'), '_', ' ')) AS lt FROM articles)
SELECT t.entity_id, t.lang, t.title,
       EXISTS (SELECT 1 FROM loose l WHERE l.lang = t.lang
               AND l.lt = lower(replace(regexp_replace(t.title, '^{_WS}+|{_WS}+$', '', 'g'), '_', ' '))) AS near_match
FROM titles t WHERE NOT EXISTS (SELECT 1 FROM articles a WHERE a.lang = t.lang AND a.title = t.title)"""

ENTITY_SECTIONS_SQL = LINKED_CTE + "\nSELECT entity_id, lang, section FROM es"

EDITIONS_PER_ENTITY_SQL = LINKED_CTE + """
SELECT entity_id, CAST(count(DISTINCT lang) AS INTEGER) AS n_editions, count(*) AS n_tokens,
       count(DISTINCT lang) >= 2 AS multilingual
FROM occ_base GROUP BY entity_id"""

BUILD_ENTITY_BASKETS_SQL = LINKED_CTE + """
SELECT entity_id, list_sort(list(lang || ':' || section)) AS items, CAST(count(*) AS INTEGER) AS n_items,
       CAST(count(DISTINCT lang) AS INTEGER) AS n_editions
FROM occ_base GROUP BY entity_id HAVING count(DISTINCT lang) >= 2"""

STOP_LIST_EFFECT_SQL = LINKED_CTE + """
SELECT s.wiki, s.heading, s.list,
       CAST(count(o.entity_id) AS BIGINT) AS n_occurrences, CAST(count(DISTINCT o.entity_id) AS BIGINT) AS n_entities
FROM stop_headings s LEFT JOIN occ o ON o.lang = s.wiki AND o.section = s.heading
GROUP BY s.wiki, s.heading, s.list"""

BASKET_SIZE_PROFILE_SQL = LINKED_CTE + """,
b AS (SELECT entity_id, count(DISTINCT lang || ':' || section) AS size
      FROM occ_base GROUP BY entity_id HAVING count(DISTINCT lang) >= 2),
h AS (SELECT CAST(size AS INTEGER) AS size, count(*) AS n_baskets FROM b GROUP BY size)
SELECT size, n_baskets, n_baskets / sum(n_baskets) OVER () AS share,
       sum(n_baskets) OVER (ORDER BY size) / sum(n_baskets) OVER () AS cumulative_share
FROM h"""

LARGEST_ENTITY_BASKETS_SQL = LINKED_CTE + """,
b AS (SELECT entity_id, CAST(count(*) AS INTEGER) AS n_items,
             CAST(count(DISTINCT lang || ':' || section) AS INTEGER) AS n_distinct_items,
             CAST(count(DISTINCT lang) AS INTEGER) AS n_editions
      FROM occ_base GROUP BY entity_id HAVING count(DISTINCT lang) >= 2)
SELECT CAST(row_number() OVER (ORDER BY n_items DESC, entity_id) AS INTEGER) AS rank, entity_id, n_items,
       n_distinct_items, n_editions
FROM b ORDER BY n_items DESC, entity_id LIMIT 100"""

LANGUAGE_PAIR_TOTALS_SQL = LINKED_CTE + "\nSELECT lang_a, lang_b, n_baskets FROM all_totals ORDER BY k_a, k_b"

ALIGN_SECTIONS_SQL = LINKED_CTE + """,
c AS (
  SELECT a.lang AS lang_a, b.lang AS lang_b, a.section AS section_a, b.section AS section_b, count(*) AS freq
  FROM ranked a JOIN ranked b ON a.entity_id = b.entity_id AND a.k < b.k GROUP BY ALL
),
aligned AS (
  SELECT lang_a, lang_b, section_a, section_b, freq, n_baskets, k_a, k_b
  FROM c JOIN all_totals USING (lang_a, lang_b)
  WHERE freq >= ceil(CAST(0.0002 AS DOUBLE) * n_baskets)
)"""

_ALIGNED_SELECT = "\nSELECT lang_a, lang_b, section_a, section_b, freq, n_baskets FROM aligned"

ALIGN_SECTIONS_RESULT_SQL = ALIGN_SECTIONS_SQL + _ALIGNED_SELECT + " ORDER BY k_a, k_b, freq DESC, section_a, section_b"

BEST_HEADING_MATCH_SQL = ALIGN_SECTIONS_SQL + """,
both_dir AS (
  SELECT lang_a AS source_lang, lang_b AS target_lang, section_a AS source_section, section_b AS target_section, freq FROM aligned
  UNION ALL
  SELECT lang_b, lang_a, section_b, section_a, freq FROM aligned
),
best AS (
  SELECT *, count(*) OVER (PARTITION BY source_lang, target_lang, source_section) AS n_candidates
  FROM both_dir
  QUALIFY row_number() OVER (PARTITION BY source_lang, target_lang, source_section ORDER BY freq DESC, target_section) = 1
)"""

BEST_HEADING_MATCH_RESULT_SQL = BEST_HEADING_MATCH_SQL + """
SELECT source_lang, target_lang, source_section, target_section, freq, n_candidates FROM best"""

DRAFT_MISSING_ARTICLES_SQL = BEST_HEADING_MATCH_SQL + """,
places AS (
  SELECT lang, section, avg(list_position(sections, section) / len(sections)) AS place
  FROM (SELECT lang, sections, unnest(list_distinct(sections)) AS section FROM sections) GROUP BY lang, section
)
SELECT o.entity_id, b.target_lang AS lang, b.target_section AS section,
       CAST(count(DISTINCT o.lang) AS INTEGER) AS n_editions, any_value(p.place) AS place
FROM occ_all o JOIN best b ON b.source_lang = o.lang AND b.source_section = o.section
JOIN places p ON p.lang = b.target_lang AND p.section = b.target_section
WHERE NOT EXISTS (SELECT 1 FROM titles t WHERE t.entity_id = o.entity_id AND t.lang = b.target_lang)
GROUP BY o.entity_id, b.target_lang, b.target_section"""

MUTUAL_HEADING_MATCHES_SQL = BEST_HEADING_MATCH_SQL + """
SELECT a.lang_a, a.lang_b, a.section_a, a.section_b, a.freq, a.n_baskets FROM aligned a
WHERE EXISTS (SELECT 1 FROM best f WHERE f.source_lang = a.lang_a AND f.target_lang = a.lang_b
              AND f.source_section = a.section_a AND f.target_section = a.section_b)
  AND EXISTS (SELECT 1 FROM best g WHERE g.source_lang = a.lang_b AND g.target_lang = a.lang_a
              AND g.source_section = a.section_b AND g.target_section = a.section_a)"""

LINK_PAIR_OVERLAP_SQL = LINKED_CTE + """,
lt AS (SELECT DISTINCT entity_id, lang FROM titles),
linked_pairs AS (
  SELECT a.lang AS lang_a, b.lang AS lang_b, count(DISTINCT a.entity_id) AS n_linked
  FROM lt a JOIN lt b ON a.entity_id = b.entity_id AND a.lang <> b.lang GROUP BY ALL
)
SELECT t.lang_a, t.lang_b, CAST(coalesce(l.n_linked, 0) AS BIGINT) AS n_linked, t.n_baskets
FROM all_totals t LEFT JOIN linked_pairs l USING (lang_a, lang_b) ORDER BY t.k_a, t.k_b"""

PAIR_BASKETS_SQL = LINKED_CTE + """
SELECT entity_id, list_sort(list(DISTINCT lang || ':' || section)) AS items,
       CAST(count(DISTINCT lang || ':' || section) AS INTEGER) AS n_items
FROM es WHERE lang IN ('enwiki', 'dewiki') GROUP BY entity_id HAVING count(DISTINCT lang) = 2"""

APPROX_HEADING_REACH_SQL = LINKED_CTE + """
SELECT lang, section, CAST(count(DISTINCT entity_id) AS DOUBLE) AS approx_entities FROM es GROUP BY ALL"""

APPROX_DISTINCT_HEADINGS_PER_EDITION_SQL = _with(ARTICLES_CTE, SECTIONS_CTE) + """
SELECT lang, CAST(count(DISTINCT sec) AS DOUBLE) AS approx_distinct_sections,
       CAST(count(DISTINCT page_id) AS DOUBLE) AS approx_articles
FROM (SELECT lang, page_id, unnest(sections) AS sec FROM sections) GROUP BY lang"""

TOP_HEADINGS_PER_EDITION_SQL = _with(ARTICLES_CTE, SECTIONS_CTE) + """,
o AS (SELECT lang, page_id, unnest(sections) AS section FROM sections),
c AS (SELECT lang, section, count(*) AS "count", count(DISTINCT page_id) AS n_articles FROM o GROUP BY ALL)
SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY "count" DESC, section) AS INTEGER) AS rank,
       section, "count", n_articles,
       EXISTS (SELECT 1 FROM stop_headings s WHERE s.wiki = c.lang AND s.heading = c.section) AS in_stop_list
FROM c QUALIFY rank <= 20"""

HEADING_SPELLING_VARIANTS_SQL = _with(ARTICLES_CTE) + f""",
raw AS (SELECT lang, unnest(regexp_extract_all(text, '(^|[^=])==([^=\\r\\n]+)==([^=]|$)', 2)) AS r FROM articles),
n AS (SELECT lang, r, {_norm('r')} AS section FROM raw)
SELECT lang, section, count(DISTINCT r) AS n_spellings, count(*) AS n_occurrences,
       list_sort(list(DISTINCT r)) AS spellings
FROM n WHERE section <> '' GROUP BY lang, section HAVING count(DISTINCT r) >= 2"""

_BASKETS_CTE = """
baskets AS (
  SELECT line_no,
         list_filter(string_split(regexp_replace(line, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), chr(9)), lambda x: x <> '') AS items
  FROM basket_lines
)"""

READ_BASKET_LINES_SQL = _with(_BASKETS_CTE) + "\nSELECT line_no, items, CAST(len(items) AS INTEGER) AS n_items FROM baskets"

HEADING_STATISTICS_SQL = """
WITH c AS (
  SELECT item, count(*) AS "count"
  FROM (SELECT unnest(list_filter(string_split(line, chr(9)), lambda x: x <> '')) AS item FROM basket_lines) GROUP BY item
)
SELECT item, "count", CAST(row_number() OVER (ORDER BY "count" DESC, item) AS INTEGER) AS rank FROM c"""

HEADING_DOCUMENT_FREQUENCY_SQL = _with(_BASKETS_CTE) + """,
o AS (SELECT line_no, unnest(items) AS item FROM baskets)
SELECT item, count(DISTINCT line_no) AS n_baskets, count(*) AS n_occurrences,
       count(DISTINCT line_no) / (SELECT count(*) FROM basket_lines)::DOUBLE AS share
FROM o GROUP BY item"""

PRUNE_RARE_HEADINGS_SQL = _with(_BASKETS_CTE) + """,
o AS (SELECT line_no, unnest(items) AS item FROM baskets),
keep AS (SELECT item FROM o GROUP BY item HAVING count(*) > 10),
k AS (SELECT o.* FROM o JOIN keep USING (item))
SELECT line_no, list_sort(list(item)) AS items, CAST(count(*) AS INTEGER) AS n_items,
       CAST(count(DISTINCT split_part(item, ':', 1)) AS INTEGER) AS n_editions
FROM k GROUP BY line_no HAVING count(DISTINCT split_part(item, ':', 1)) >= 2"""

ALIGN_SAVED_BASKETS_SQL = _with(_BASKETS_CTE) + """,
t AS (
  SELECT DISTINCT line_no, split_part(tok, ':', 1) AS lang, substr(tok, strpos(tok, ':') + 1) AS section
  FROM (SELECT line_no, unnest(items) AS tok FROM baskets) WHERE strpos(tok, ':') > 0
),
r AS (SELECT *, list_position(""" + EDITION_LIST + """, lang) - 1 AS k FROM t WHERE list_contains(""" + EDITION_LIST + """, lang)),
l AS (SELECT DISTINCT line_no, lang, k FROM r),
n AS (SELECT a.lang AS lang_a, b.lang AS lang_b, count(*) AS n_baskets
      FROM l a JOIN l b ON a.line_no = b.line_no AND a.k < b.k GROUP BY ALL),
c AS (SELECT a.lang AS lang_a, b.lang AS lang_b, a.section AS section_a, b.section AS section_b, count(*) AS freq
      FROM r a JOIN r b ON a.line_no = b.line_no AND a.k < b.k GROUP BY ALL)
SELECT lang_a, lang_b, section_a, section_b, freq, n_baskets
FROM c JOIN n USING (lang_a, lang_b) WHERE freq >= ceil(CAST(0.0002 AS DOUBLE) * n_baskets)"""

FREQUENT_TOKEN_PAIRS_SQL = _with(_BASKETS_CTE) + """,
o AS (SELECT DISTINCT line_no, unnest(items) AS item FROM baskets),
c AS (SELECT a.item AS item_a, b.item AS item_b, count(*) AS freq
      FROM o a JOIN o b ON a.line_no = b.line_no AND a.item < b.item GROUP BY ALL)
SELECT item_a, item_b, freq, split_part(item_a, ':', 1) = split_part(item_b, ':', 1) AS same_lang
FROM c WHERE freq >= ceil(CAST(0.002 AS DOUBLE) * (SELECT count(*) FROM basket_lines))"""

READ_ITEMSET_LINES_SQL = """
WITH v AS (
  SELECT line_no, line FROM itemset_lines
  WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.items') = 'ARRAY'
    AND json_type(line, '$.freq') IN ('BIGINT', 'UBIGINT')
    AND list_bool_and(list_transform(json_extract(line, '$.items[*]'), lambda x: json_type(x) = 'VARCHAR'))
)
SELECT line_no, CAST(json_extract_string(line, '$.items[*]') AS VARCHAR[]) AS items,
       CAST(json_extract(line, '$.freq') AS BIGINT) AS freq,
       CAST(json_array_length(line, '$.items') AS INTEGER) AS size
FROM v"""

CROSS_LANGUAGE_PAIRS_SQL = "WITH iv AS (" + READ_ITEMSET_LINES_SQL + """),
two AS (SELECT items[1] AS t0, items[2] AS t1, freq FROM iv WHERE size = 2),
keyed AS (
  SELECT *, coalesce(list_position(""" + EDITION_LIST + """, split_part(t0, ':', 1)) - 1, 7) AS r0,
            coalesce(list_position(""" + EDITION_LIST + """, split_part(t1, ':', 1)) - 1, 7) AS r1
  FROM two WHERE split_part(t0, ':', 1) <> split_part(t1, ':', 1)
),
o AS (
  SELECT CASE WHEN (r0, split_part(t0, ':', 1)) < (r1, split_part(t1, ':', 1)) THEN t0 ELSE t1 END AS a,
         CASE WHEN (r0, split_part(t0, ':', 1)) < (r1, split_part(t1, ':', 1)) THEN t1 ELSE t0 END AS b, freq
  FROM keyed
)
SELECT split_part(a, ':', 1) AS lang_a, substr(a, strpos(a, ':') + 1) AS section_a,
       split_part(b, ':', 1) AS lang_b, substr(b, strpos(b, ':') + 1) AS section_b, max(freq) AS freq
FROM o GROUP BY ALL ORDER BY freq DESC, lang_a, section_a, lang_b, section_b"""

_TITLE_STOP = (
    "['REFERENCES', 'EXTERNAL LINKS', 'SEE ALSO'] || "
    "list_transform(range(65, 91), lambda x: chr(CAST(x AS INTEGER))) || list_transform(range(1900, 2018), lambda x: CAST(x AS VARCHAR))"
)

_TITLE_BASKETS_CTE = f"""
cleaned AS (
  SELECT page_id,
         list_filter(list_transform(string_split(regexp_replace(sections, '^{_WS}+|{_WS}+$', '', 'g'), chr(9)),
             lambda x: upper(replace(replace(replace(replace(replace(replace(x, '[[', ''), ']]', ''), '''''', ''), '{{{{', ''), '}}}}', ''), 'ß', 'ss'))),
             lambda x: x <> '' AND NOT list_contains({_TITLE_STOP}, x)) AS t
  FROM title_lists WHERE sections IS NOT NULL
),
tb AS (
  SELECT page_id, list_filter(t, lambda x, i: list_position(t, x) = i) AS items FROM cleaned
)"""

BUILD_TITLE_BASKETS_SQL = _with(_TITLE_BASKETS_CTE) + "\nSELECT page_id, items, CAST(len(items) AS INTEGER) AS n_items FROM tb"

TITLE_HEADING_FREQUENCIES_SQL = _with(_TITLE_BASKETS_CTE) + """
SELECT item, count(*) AS n_pages, count(*) / (SELECT count(*) FROM tb)::DOUBLE AS share
FROM (SELECT unnest(items) AS item FROM tb) GROUP BY item"""
