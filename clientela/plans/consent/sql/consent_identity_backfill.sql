-- Every bank customer of the feed against the whole identity map.
WITH parties AS (
    SELECT party_id, company_id, count(*) AS feed_rows, min(file_date) AS first_file_date,
        max(file_date) AS last_file_date
    FROM feed_rows WHERE party_id IS NOT NULL AND company_id IN ('000', '1000') GROUP BY ALL
)
SELECT parties.*, id, identities.party_id IS NOT NULL AS is_known
FROM parties LEFT JOIN identities USING (party_id, company_id)
