-- For each of five traits, the value with the most tickets and the one with the greatest amount.
WITH traits AS (
    SELECT id, ticket, gross, company_id || ':' || place_id AS store, channel_class AS channel,
        isodow(transaction_date)::VARCHAR AS weekday,
        CASE WHEN hour(sold_at) BETWEEN 6 AND 11 THEN 'mañana' WHEN hour(sold_at) BETWEEN 12 AND 18 THEN 'tarde'
            WHEN sold_at IS NOT NULL THEN 'noche' END AS daypart,
        weekday || '-' || daypart AS pattern
    FROM year_lines
), measured AS (
    SELECT id, trait, value, count(DISTINCT ticket) AS tickets, sum(gross) AS amount
    FROM traits UNPIVOT (value FOR trait IN (store, channel, weekday, daypart, pattern)) GROUP BY ALL
)
PIVOT measured ON trait IN ('store', 'channel', 'weekday', 'daypart', 'pattern')
USING first(value ORDER BY tickets DESC, value) AS by_tickets, first(value ORDER BY amount DESC, value) AS by_amount
GROUP BY id
