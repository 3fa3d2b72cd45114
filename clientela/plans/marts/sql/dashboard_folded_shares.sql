-- Active customers by region and interest; labels under 1% merge.
WITH labelled AS (
    SELECT active, coalesce(upper(region), 'NO DEFINIDO') AS region,
        coalesce(upper(nullif(interest_segment, '')), 'NO DEFINIDO') AS interest_segment
    FROM valid_customers
), counts AS (
    SELECT dimension, name, count(*) FILTER (active) AS part, sum(part) OVER (PARTITION BY dimension) AS whole
    FROM labelled UNPIVOT (name FOR dimension IN (region, interest_segment)) GROUP BY dimension, name
)
SELECT dimension, if(100 * part < whole, 'OTROS', name) AS label, sum(part)::BIGINT AS customers,
    customers / nullif(whole, 0) AS share
FROM counts GROUP BY dimension, label, whole
