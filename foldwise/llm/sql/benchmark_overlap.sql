WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL SELECT 'item', item_id, text FROM benchmark
), split AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words FROM texts
), sizes AS (
    SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE kind = 'item' AND len(words) > 0
), windows AS (
    SELECT kind, id, size, unnest(range(len(words) - size + 1)) AS start,
        unnest([array_to_string(words[i + 1 : i + size], ' ') FOR i IN range(len(words) - size + 1)]) AS phrase
    FROM split JOIN sizes ON kind = 'document' OR size = least(len(words), 10)
), hits AS (
    SELECT ours.id, theirs.id::VARCHAR AS item, unnest(range(ours.start, ours.start + ours.size)) AS word
    FROM windows ours JOIN windows theirs USING (phrase) WHERE ours.kind = 'document' AND theirs.kind = 'item'
), counted AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hits GROUP BY id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM split LEFT JOIN counted USING (id) WHERE kind = 'document'
