-- Every distinct text against every catalog entry. The edit distance here counts bytes, so each
-- character of a pair is first replaced by a single byte of its own.
WITH texts AS (
    SELECT regexp_replace(trim(upper(campaign_desc), ' '), ' +', ' ', 'g') AS key_norm, count(*) AS line_count
    FROM ticket_lines WHERE key_norm <> '' GROUP BY key_norm
), entries AS (
    SELECT DISTINCT regexp_replace(trim(upper(code), ' '), ' +', ' ', 'g') AS matched_code, label
    FROM code_lists WHERE list_name = 'coupon_label' AND label IS NOT NULL
), pairs AS (
    SELECT *, array_to_string(list_distinct(regexp_extract_all(key_norm || matched_code, '(?s).')), '') AS alphabet,
        (SELECT string_agg(chr(byte::INTEGER), '') FROM range(1, 128) AS ascii(byte)) AS bytes
    FROM texts JOIN entries ON abs(length(key_norm) - length(matched_code)) <= 2
), nearest AS (
    SELECT key_norm, matched_code, label,
        levenshtein(translate(key_norm, alphabet, bytes), translate(matched_code, alphabet, bytes))::INTEGER
            AS distance,
        if(distance = 0, 'EXACTO', 'FUZZY') AS match_source
    FROM pairs WHERE distance <= 2
    QUALIFY 1 = row_number() OVER (PARTITION BY key_norm ORDER BY distance, matched_code, label)
)
SELECT * FROM texts LEFT JOIN nearest USING (key_norm)
