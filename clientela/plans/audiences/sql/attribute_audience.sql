-- Regulars of a business who have stayed away for two months, consent, and have an authorized e-mail.
WITH last_words AS (
    SELECT * FROM consent_events WHERE consent_id = 'CP_2' AND consent_date <= DATE '2026-03-14'
    QUALIFY consent_date = max(consent_date) OVER (PARTITION BY id, company_id)
), emails AS (
    SELECT id, max(hash_email) AS hash_email FROM contact_points
    WHERE process_date = DATE '2026-02-01' AND hash_email IS NOT NULL
        AND flag_group_authorized AND flag_information_authorized
        AND id IN (SELECT id FROM last_words GROUP BY id, company_id HAVING bool_and(is_grant))
    GROUP BY id
)
SELECT id, company_group, hash_email, sum(gross)::DECIMAL(18, 2) AS amount_12m,
    (DATE '2026-02-28' - max(transaction_date))::INT AS recency_days
FROM year_lines JOIN emails USING (id) WHERE company_group IS NOT NULL
GROUP BY id, company_group, hash_email HAVING count(DISTINCT ticket) >= 3 AND recency_days > 60
