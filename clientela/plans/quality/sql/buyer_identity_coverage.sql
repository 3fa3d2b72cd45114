-- The share of each month's buyers whose id is in the identity map.
SELECT month_start, company_id, count(DISTINCT id) AS buyers,
    count(DISTINCT id) FILTER (id IN (SELECT id FROM party_identity)) AS known_buyers,
    100 * known_buyers / buyers AS match_pct
FROM lines GROUP BY month_start, company_id
