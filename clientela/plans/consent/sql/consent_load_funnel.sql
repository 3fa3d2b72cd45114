-- Where each file's rows went.
WITH raw AS (
    SELECT file_date, count(*) AS raw_rows,
        count(*) FILTER (party_id IS NULL OR consent_transaction_id IS NULL) AS null_key_rows
    FROM feed_rows GROUP BY file_date
), kept AS (
    SELECT file_date, [party_id, company_id] AS party,
        CASE WHEN company_id IS NULL OR company_id NOT IN ('000', '1000') THEN 'other company'
            WHEN consent_day IS NULL THEN 'bad date'
            WHEN known IS NULL THEN 'unmatched' ELSE 'staged' END AS fate
    FROM newest_feed_rows LEFT JOIN (SELECT *, true AS known FROM identities) USING (party_id, company_id)
)
SELECT file_date, raw_rows, null_key_rows, raw_rows - null_key_rows - count(fate) AS duplicate_rows,
    count(*) FILTER (fate = 'other company') AS other_company_rows,
    count(*) FILTER (fate = 'bad date') AS bad_date_rows,
    count(*) FILTER (fate = 'unmatched') AS unmatched_rows,
    count(*) FILTER (fate = 'staged') AS staged_rows,
    count(DISTINCT party) FILTER (fate IN ('unmatched', 'staged')) AS parties,
    100 * count(DISTINCT party) FILTER (fate = 'staged') / nullif(parties, 0) AS match_pct
FROM raw LEFT JOIN kept USING (file_date)
GROUP BY file_date, raw_rows, null_key_rows
