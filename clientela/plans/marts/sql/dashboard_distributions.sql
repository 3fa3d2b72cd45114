-- Active customers under every label that a valid customer has.
WITH labelled AS (
    SELECT active, tier, coalesce(birth_cohort, 'NO DEFINIDO') AS birth_cohort,
        coalesce(CASE WHEN age BETWEEN 18 AND 25 THEN '18-25' WHEN age BETWEEN 26 AND 35 THEN '26-35'
            WHEN age BETWEEN 36 AND 45 THEN '36-45' WHEN age BETWEEN 46 AND 55 THEN '46-55'
            WHEN age BETWEEN 56 AND 65 THEN '56-65' WHEN age BETWEEN 66 AND 80 THEN '65+' END || ' años',
            'NO DEFINIDO') AS age_band
    FROM valid_customers
)
SELECT dimension, label, count(*) FILTER (active) AS customers,
    customers / nullif(sum(customers) OVER (PARTITION BY dimension), 0) AS share
FROM labelled UNPIVOT (label FOR dimension IN (tier, age_band, birth_cohort))
GROUP BY dimension, label
