"""DuckDB SQL reference implementations of some reports in ``queries``, not designed to scale.

Each query reads views named after the input tables and defines the expected result for comparison.
"""

from string import ascii_lowercase, ascii_uppercase

from milepost.llm.quality import STOP_WORDS

_LOWER_TEXT = f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"
_ALNUM_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"
_STOP_WORDS = ", ".join(
    f"'{word}', '{word.capitalize()}'" for word in sorted(STOP_WORDS)
)

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all({_LOWER_TEXT}, {_WORD_PATTERN}) AS words
    FROM documents
), words AS (
    SELECT doc, len(words) AS n, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM docs
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc,
        concat_ws(' ', word, lead(word) OVER own, lead(word, 2) OVER own) AS shingle
    FROM words
    WINDOW own AS (PARTITION BY doc ORDER BY place)
    QUALIFY place <= greatest(n - 2, 1)
), sizes AS MATERIALIZED (
    SELECT doc, doc_id, count(shingle) AS n_shingles
    FROM docs LEFT JOIN shingles USING (doc)
    GROUP BY doc, doc_id
), pairs AS (
    SELECT a.doc, b.doc AS partner, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY a.doc, b.doc
), links AS MATERIALIZED (
    SELECT pairs.doc, partner
    FROM pairs JOIN sizes a ON a.doc = pairs.doc JOIN sizes b ON b.doc = partner
    WHERE 100 * shared >= 90 * (a.n_shingles + b.n_shingles - shared)
), reachable AS (
    SELECT doc, doc_id AS reached FROM sizes
    UNION
    SELECT partner, reached FROM reachable JOIN links USING (doc)
)
SELECT doc_id, n_shingles, min(reached) AS component_id
FROM sizes JOIN reachable USING (doc)
GROUP BY doc, doc_id, n_shingles
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, is_item, doc_id, item_id,
        regexp_extract_all({_LOWER_TEXT}, {_ALNUM_WORD_PATTERN}) AS words
    FROM (
        SELECT false AS is_item, doc_id, text FROM documents
        UNION ALL BY NAME
        SELECT true AS is_item, item_id::VARCHAR AS item_id, text FROM benchmark
    )
), words AS (
    SELECT doc, is_item, item_id, len(words) AS n,
        generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts
), runs AS MATERIALIZED (
    SELECT *, list(word) OVER ahead AS run
    FROM words
    WINDOW ahead AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
), item_windows AS (
    SELECT DISTINCT item_id, run AS wanted FROM runs WHERE is_item AND place <= greatest(n - 9, 1)
), doc_windows AS (
    SELECT doc, place, run[1:width] AS wanted
    FROM runs JOIN (SELECT DISTINCT len(wanted) AS width FROM item_windows) ON width <= len(run)
    WHERE NOT is_item
), hits AS (
    SELECT doc, item_id AS item, unnest(range(place, place + len(wanted))) AS hit
    FROM doc_windows JOIN item_windows USING (wanted)
)
SELECT doc_id, n_words, count(DISTINCT hit) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(hit) > 0 AS contaminated
FROM (SELECT doc, doc_id, len(words) AS n_words FROM texts WHERE NOT is_item)
LEFT JOIN hits USING (doc)
GROUP BY doc, doc_id, n_words
"""

QUALITY_VERDICTS = rf"""
WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, {_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
), words AS (
    SELECT doc, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM docs
), runs AS (
    SELECT doc, place, word || ' ' || lead(word) OVER own || ' ' || lead(word, 2) OVER own AS run
    FROM words
    WINDOW own AS (PARTITION BY doc ORDER BY place)
), repeated AS (
    SELECT doc, unnest(range(place, place + 3)) AS covered
    FROM runs
    QUALIFY count(run) OVER (PARTITION BY doc, run) > 1
), counts AS (
    SELECT doc_id, len(words) AS n_words, len(lines) AS n_lines,
        length(body) - length(regexp_replace(body, {_WORD_PATTERN}, '', 'g')) AS word_chars,
        len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        len(regexp_extract_all(body, '\p{{Lu}}')) AS n_capitals,
        len([word FOR word IN words IF word IN ({_STOP_WORDS})]) AS n_stop_words,
        len(lines) - len(list_distinct(lines)) AS n_dup_lines,
        len([line FOR line IN lines IF regexp_matches(line, '^[\s\v]*[-*•]')]) AS n_bullets,
        len([line FOR line IN lines IF regexp_matches(line, '(\.\.\.|…)[\s\v]*$')]) AS n_ellipses,
        (SELECT count(DISTINCT covered) FROM repeated r WHERE r.doc = docs.doc) AS n_repeat_words
    FROM docs
), judged AS (
    SELECT *, concat_ws(',',
        CASE WHEN n_words NOT BETWEEN 50 AND 100000 THEN 'words' END,
        CASE WHEN word_chars NOT BETWEEN 3 * n_words AND 12 * n_words THEN 'mean_word_length' END,
        CASE WHEN 100 * n_symbols > 10 * n_words THEN 'symbols_per_word' END,
        CASE WHEN 100 * n_stop_words < 6 * n_words THEN 'stop_word_share' END,
        CASE WHEN 100 * n_repeat_words > 50 * n_words THEN 'repeated_word_share' END,
        CASE WHEN 100 * n_capitals > 20 * word_chars THEN 'capital_share' END,
        CASE WHEN 100 * n_dup_lines > 30 * n_lines THEN 'duplicate_line_share' END,
        CASE WHEN 100 * n_bullets > 90 * n_lines THEN 'bullet_line_share' END,
        CASE WHEN 100 * n_ellipses > 30 * n_lines THEN 'ellipsis_line_share' END,
        CASE WHEN n_words < 3 * n_lines THEN 'words_per_line' END
    ) AS failed_rules
    FROM counts
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
    failed_rules = '' AS kept, failed_rules
FROM judged
"""
