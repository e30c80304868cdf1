WITH texts AS (
    SELECT doc_id AS id, text, false AS is_item FROM documents
    UNION ALL
    SELECT item_id, text, true FROM benchmark
), words AS MATERIALIZED (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS word
    FROM texts
), sizes AS (
    SELECT DISTINCT least(10, len(word)) AS size FROM words WHERE is_item AND len(word) > 0
), windows AS MATERIALIZED (
    SELECT id, is_item, size, unnest(range(1, len(word) - size + 2)) AS place,
        unnest(list_transform(
            range(1, len(word) - size + 2), lambda i: array_to_string(word[i:i + size - 1], ' ')
        )) AS phrase
    FROM words
    JOIN sizes ON NOT is_item OR size = least(10, len(word))
), hit_words AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.place, d.place + d.size)) AS place
    FROM windows d
    JOIN windows i ON d.phrase = i.phrase AND i.is_item AND NOT d.is_item
), hits AS (
    SELECT id, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words
    GROUP BY id
)
SELECT id AS doc_id, len(word) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.n_hit IS NOT NULL AS contaminated
FROM words
LEFT JOIN hits USING (id)
WHERE NOT is_item
