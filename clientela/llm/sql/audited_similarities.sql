-- The exact weighted Jaccard similarity between every fiftieth document and each other one that shares a shingle with
-- it, for texts that put spaces between their words.
WITH worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F\pP\pZ]+'
    ) AS words
    FROM documents
),
runs AS (
    SELECT doc_id, len(words) AS size, generate_subscripts(words, 1) AS place,
        concat_ws(' ', unnest(words), unnest(words[2:]), unnest(words[3:]), unnest(words[4:]), unnest(words[5:])) AS run
    FROM worded
),
shingles AS (
    SELECT doc_id, hash(run) AS shingle, 1 + ln(count(*)) AS tf FROM runs WHERE place <= greatest(size - 4, 1)
    GROUP BY ALL
),
weights AS MATERIALIZED (
    SELECT doc_id, shingle,
        tf * (1 - ln(count(*) OVER (PARTITION BY shingle)) / ln((SELECT count(*) + 1 FROM documents)) / 2) AS weight
    FROM shingles
),
totals AS MATERIALIZED (
    SELECT doc_id, sum(weight) AS total FROM weights GROUP BY doc_id
),
pairs AS (
    SELECT a.doc_id AS audited, b.doc_id AS other, sum(least(a.weight, b.weight)) AS shared
    FROM weights AS a JOIN weights AS b USING (shingle) WHERE a.doc_id % 50 = 0 AND a.doc_id <> b.doc_id GROUP BY ALL
)
SELECT audited, other, shared / (a.total + b.total - shared) AS similarity
FROM pairs JOIN totals AS a ON a.doc_id = audited JOIN totals AS b ON b.doc_id = other
