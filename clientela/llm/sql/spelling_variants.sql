-- Every word is compared with every other one of about its length. The edit distance works on bytes, so the letters
-- beyond ASCII are first exchanged for ASCII characters that no word has.
WITH RECURSIVE occurrences AS (
    SELECT unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-zÀ-ÿ]+'
    )) AS word
    FROM documents
),
words AS (
    SELECT word, count(*) AS n, length(word) AS size,
        array_to_string([chr(if(unicode(c) < 192, unicode(c), unicode(c) - 160)) FOR c IN split(word, '')], '') AS plain
    FROM occurrences WHERE length(word) >= 5 GROUP BY word HAVING n >= 3
),
neighbours AS (
    SELECT own.word, count(*) AS n_near, first(other.word ORDER BY other.n DESC, other.word) AS best,
        max(other.n) AS best_n
    FROM (SELECT word, plain, unnest([size - 1, size, size + 1]) AS size FROM words) AS own
    JOIN words AS other USING (size)
    WHERE levenshtein(own.plain, other.plain) = 1
    GROUP BY own.word
),
forms AS MATERIALIZED (
    SELECT word, n, coalesce(n_near, 0) AS n_near, if(best_n >= 2 * n, best, NULL) AS form,
        if(best_n >= 2 * n, best_n, NULL) AS form_n
    FROM words LEFT JOIN neighbours USING (word)
),
roots AS (
    SELECT word, word AS root FROM forms WHERE form IS NULL
    UNION ALL
    SELECT forms.word, root FROM forms JOIN roots ON form = roots.word
)
SELECT word, form, root, n, n_near, form_n FROM forms JOIN roots USING (word)
