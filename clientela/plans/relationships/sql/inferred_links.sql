-- Everybody in a slot against everybody else in it.
WITH presence AS (
    SELECT DISTINCT id, company_id, place_id, transaction_date, hour(sold_at) AS hour
    FROM lines WHERE channel_class = 'PRESENCIAL'
)
SELECT a.id AS person_a, b.id AS person_b, count(*) AS shared_slots, count(DISTINCT transaction_date) AS shared_days,
    count(DISTINCT (company_id, place_id)) AS shared_places, max(transaction_date) AS last_shared_date
FROM presence AS a JOIN presence AS b USING (company_id, place_id, transaction_date, hour)
WHERE a.id < b.id GROUP BY a.id, b.id HAVING shared_days >= 3
