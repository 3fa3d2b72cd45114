-- Everybody whom a chain of family links leads to, which includes the person.
WITH RECURSIVE kin(person_id, relative) AS (
    SELECT DISTINCT person_id, person_id FROM ties WHERE relation_type <> 'OTRO'
    UNION
    SELECT kin.person_id, neighbour_id FROM kin JOIN ties ON ties.person_id = relative WHERE relation_type <> 'OTRO'
)
SELECT person_id, min(relative) AS family_id, count(*) AS family_size FROM kin GROUP BY person_id
