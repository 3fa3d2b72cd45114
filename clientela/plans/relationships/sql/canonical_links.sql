-- One row per pair, described by its most recently seen link.
SELECT least(person_1, person_2) AS person_a, greatest(person_1, person_2) AS person_b, relation_type, intensity,
    last_seen, count(*) OVER pair AS source_rows, count(DISTINCT person_1) OVER pair = 2 AS both_directions
FROM customer_links WHERE person_1 <> person_2
WINDOW pair AS (PARTITION BY least(person_1, person_2), greatest(person_1, person_2))
QUALIFY 1 = row_number() OVER (pair ORDER BY last_seen DESC, relation_type, intensity)
