-- The authorized e-mails of people who consent and whose last purchase was in 2025, from March on.
WITH last_words AS (
    SELECT * FROM consent_events WHERE consent_id = 'CP_2'
    QUALIFY consent_date = max(consent_date) OVER (PARTITION BY id, company_id)
), lapsed AS (
    SELECT id, max(transaction_date) AS last_purchase_date FROM ticket_lines GROUP BY id
    HAVING last_purchase_date BETWEEN DATE '2025-03-01' AND DATE '2025-12-31'
)
SELECT DISTINCT id, hash_email, last_purchase_date
FROM contact_points JOIN lapsed USING (id)
WHERE process_date = DATE '2026-02-01' AND hash_email IS NOT NULL
    AND flag_group_authorized AND flag_information_authorized
    AND id IN (SELECT id FROM last_words GROUP BY id, company_id HAVING bool_and(is_grant))
