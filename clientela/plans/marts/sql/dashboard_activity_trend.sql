-- Valid customers who were active in each of 13 months, in total and by channel type.
WITH points AS (
    SELECT (DATE '2025-01-01' + to_months(month_no))::DATE AS month_start, activity_type, month_no
    FROM (SELECT unnest(range(1, 14))::INTEGER AS month_no),
        unnest(['TOTAL', 'OMNICANAL', 'DIGITAL', 'PRESENCIAL']) AS types(activity_type)
), active AS (
    SELECT * FROM store_years WHERE amount > 0 AND id IN (SELECT id FROM people WHERE is_valid)
)
SELECT points.*, count(id) AS customers
FROM points LEFT JOIN active ON as_of = month_start AND activity_type IN ('TOTAL', channel_segment)
GROUP BY ALL
