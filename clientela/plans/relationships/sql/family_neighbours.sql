-- Solid family ties seen in the last 90 days, from both ends.
SELECT person_id, neighbour_id, relation_type, max(last_seen) AS last_seen, person.age AS person_age,
    neighbour.age AS neighbour_age, person.district = neighbour.district AS same_district
FROM ties LEFT JOIN people AS person ON person.id = person_id
LEFT JOIN people AS neighbour ON neighbour.id = neighbour_id
WHERE relation_type <> 'OTRO' AND intensity IN ('MEDIO', 'ALTA') AND last_seen >= DATE '2025-12-15'
GROUP BY ALL
