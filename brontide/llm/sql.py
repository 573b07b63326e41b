"""Independent DuckDB reference implementations of the text queries, favoring clarity over speed."""

CONTAMINATION_BY_DOCUMENT = r"""
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), worded AS (
    SELECT kind, id, row_number() OVER () AS row, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE kind = 'item' AND words <> []
), runs AS (
    SELECT kind, id, row, width, unnest(starts) AS start,
        unnest([array_to_string(words[s : s + width - 1], ' ') FOR s IN starts]) AS phrase
    FROM (SELECT *, range(1, len(words) - width + 2) AS starts FROM worded, widths)
    WHERE kind = 'document' OR width = least(len(words), 13)
), occurrences AS (
    SELECT document.row, document.start, document.width, item.id AS item, item.row AS item_row,
        item.start AS item_start, document.start - item.start AS shift
    FROM runs AS document JOIN runs AS item USING (phrase)
    WHERE document.kind = 'document' AND item.kind = 'item'
), hits AS (
    SELECT row, item::VARCHAR AS item, unnest(range(start, start + width)) AS place FROM occurrences
), chained AS (
    SELECT *, start - row_number() OVER (PARTITION BY row, item_row, shift ORDER BY start) AS chain
    FROM occurrences
), matches AS (
    SELECT row, count(*) + width - 1 AS length, min(start) - 1 AS start, item AS item_id,
        min(item_start) - 1 AS item_start
    FROM chained GROUP BY row, item, item_row, width, shift, chain
), longest AS (
    SELECT DISTINCT ON (row) * FROM matches ORDER BY row, length DESC, start, item_id, item_start
)
SELECT id AS doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated,
    coalesce(max(length), 0) AS longest_match, max(start) AS match_start,
    max(item_id) AS match_item_id, max(item_start) AS match_item_start
FROM worded LEFT JOIN hits USING (row) LEFT JOIN longest USING (row)
WHERE kind = 'document'
GROUP BY row, id, n_words
"""

JACCARD_COMPONENTS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        array_to_string(words[s : s + 2], ' ')
        FOR s IN range(1, greatest(len(words) - 2, least(len(words), 1)) + 1)
    ]) AS shingles
    FROM worded
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM entries AS one JOIN entries AS other USING (shingle)
    WHERE one.doc_id <> other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 90 * (one.size + other.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS reached FROM sets
    UNION SELECT reachable.doc_id, other_id FROM reachable JOIN links ON links.doc_id = reached
)
SELECT doc_id, len(shingles) AS n_shingles,
    (SELECT min(reached) FROM reachable WHERE reachable.doc_id = sets.doc_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = sets.doc_id) AS n_links
FROM sets
"""

# DuckDB has no CRC-32, so this query also needs a ``folds`` table with ``doc_id`` and ``held_out``.
UNIGRAM_SCORES = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
    sum(log10((coalesce(c, 0) + 0.5) / (n + 0.5 * (v + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""
