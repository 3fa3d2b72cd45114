-- Every run of document words that is as long as some benchmark window is compared with the windows directly.
WITH texts AS (
    SELECT 'document' AS kind, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
),
worded AS (
    SELECT kind, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
),
windows AS (
    SELECT id AS item_id, least(len(words), 13) AS size,
        unnest(list_transform(
            generate_series(1, greatest(len(words) - 12, 1)), lambda i: array_to_string(words[i:i + 12], ' ')
        )) AS phrase
    FROM worded
    WHERE kind = 'item' AND len(words) > 0
),
runs AS (
    SELECT id AS doc_id,
        unnest(generate_series(1, len(words) - size + 1)) AS start,
        unnest(list_transform(
            generate_series(1, len(words) - size + 1), lambda i: array_to_string(words[i:i + size - 1], ' ')
        )) AS phrase
    FROM worded JOIN (SELECT DISTINCT size FROM windows) ON size <= len(words)
    WHERE kind = 'document'
),
hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, list_sort(list_distinct(list(CAST(item_id AS VARCHAR)))) AS items
    FROM (SELECT doc_id, item_id, unnest(range(start, start + size)) AS word FROM runs JOIN windows USING (phrase))
    GROUP BY doc_id
)
SELECT
    id AS doc_id,
    len(words) AS n_words,
    coalesce(hits.n_hit, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM worded LEFT JOIN hits ON id = hits.doc_id
WHERE kind = 'document'
