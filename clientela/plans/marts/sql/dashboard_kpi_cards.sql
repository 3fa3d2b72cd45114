-- Six cards over the valid customers of the capital's regions, for February and January.
WITH chosen AS (
    SELECT id, gender FROM people WHERE is_valid AND region IN ('CAPITAL', 'PUERTO')
), active AS (
    SELECT * FROM chosen JOIN store_years USING (id) WHERE amount > 0
), counts AS (
    SELECT card, count(*) FILTER (as_of = DATE '2026-02-01') AS customers,
        count(*) FILTER (as_of = DATE '2026-01-01') AS customers_prior
    FROM unnest(['TOTAL', 'OMNICANAL', 'DIGITAL', 'PRESENCIAL', 'M', 'F']) AS cards(card)
    LEFT JOIN active ON card IN ('TOTAL', channel_segment) OR card IN ('M', 'F') AND card = gender
    GROUP BY card
)
SELECT *,
    customers / nullif(
        if(card = 'TOTAL', (SELECT count(*) FROM chosen), (SELECT customers FROM counts WHERE card = 'TOTAL')), 0
    ) AS share,
    (customers - customers_prior) / nullif(customers_prior, 0) AS change_ratio
FROM counts
