-- Each person's companies and party ids in the latest load of the identity map.
SELECT id, count(DISTINCT company_id) AS company_count,
    string_agg(DISTINCT company_id, ',' ORDER BY company_id) AS company_list,
    count(DISTINCT party_id) AS party_count, company_count >= 3 AS multi_company, party_count > 1 AS conflicting
FROM party_identity
WHERE id IS NOT NULL AND process_date = (SELECT max(process_date) FROM party_identity) GROUP BY id
