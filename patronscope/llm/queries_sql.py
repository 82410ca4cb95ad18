"""Reference implementations of two corpus queries in plain DuckDB SQL, without hashing, bucketing or prefix filters."""

_LOWER_CASE = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"

DUPLICATE_GROUPS_SQL = rf"""
    WITH RECURSIVE
    texts AS (SELECT doc_id, regexp_extract_all({_LOWER_CASE}, '[^\x20\x09-\x0D]+') AS words FROM documents),
    shingles AS (
        SELECT DISTINCT doc_id, array_to_string(words[place : place + 4], ' ') AS shingle
        FROM (SELECT *, unnest(range(1, greatest(len(words) - 3, 2))) AS place FROM texts WHERE len(words) > 0)),
    sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM texts LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
    common AS (
        SELECT a.doc_id, b.doc_id AS other, count(*) AS shared
        FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
    links AS (
        SELECT common.doc_id, other FROM common JOIN sizes a USING (doc_id) JOIN sizes b ON b.doc_id = other
        WHERE 100 * shared >= 75 * (a.n_shingles + b.n_shingles - shared)),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM texts
        UNION
        SELECT other, origin FROM reached JOIN links USING (doc_id) WHERE origin < other)
    SELECT doc_id, n_shingles, min(origin) AS component_id, doc_id = min(origin) AS kept
    FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n_shingles"""

_WORDS = (
    rf"regexp_extract_all({_LOWER_CASE}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words"
)

BENCHMARK_OVERLAP_SQL = f"""
    WITH texts AS (SELECT doc_id, {_WORDS} FROM documents),
    items AS (SELECT item_id, {_WORDS}, least(len(words), 13) AS width FROM benchmark WHERE width > 0),
    windows AS (
        SELECT item_id, array_to_string(words[place : place + width - 1], ' ') AS passage
        FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items)),
    passages AS (
        SELECT doc_id, place, width, array_to_string(words[place : place + width - 1], ' ') AS passage
        FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place
              FROM texts, (SELECT DISTINCT width FROM items))),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word_no
        FROM passages JOIN windows USING (passage))
    SELECT doc_id, n_words, count(DISTINCT word_no) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
           n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
    FROM (SELECT doc_id, len(words) AS n_words FROM texts) LEFT JOIN hits USING (doc_id) GROUP BY doc_id, n_words"""
