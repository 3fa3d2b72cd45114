-- Each person's distinct neighbours, in total and by kind.
SELECT person_id, count(DISTINCT neighbour_id) AS links,
    count(DISTINCT neighbour_id) FILTER (contains(relation_type, 'PAREJA')) AS partner_links,
    count(DISTINCT neighbour_id) FILTER (relation_type = 'PADRE - HIJO') AS parent_child_links,
    count(DISTINCT neighbour_id) FILTER (intensity = 'ALTA') AS strong_links
FROM ties GROUP BY person_id
