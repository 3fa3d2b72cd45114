-- A household is a person and their direct family neighbours.
WITH members AS (
    SELECT person_id, neighbour_id AS id FROM ties WHERE relation_type <> 'OTRO'
    UNION SELECT person_id, person_id FROM ties WHERE relation_type <> 'OTRO'
)
SELECT person_id, count(*) AS household_size, list_sort(list_distinct(list(birth_cohort))) AS cohorts,
    count(DISTINCT birth_cohort)::INTEGER AS cohort_count, min(age) AS min_age, max(age) AS max_age
FROM members LEFT JOIN people USING (id) GROUP BY person_id
