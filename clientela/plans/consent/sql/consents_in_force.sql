-- A consent is in force if every event on its latest date grants it.
WITH last_words AS (
    SELECT * FROM consent_events
    WHERE id IS NOT NULL AND consent_id IS NOT NULL AND consent_date <= DATE '2026-03-14'
    QUALIFY consent_date = max(consent_date) OVER (PARTITION BY id, company_id, consent_id)
)
SELECT id, company_id, consent_id, consent_date AS granted_on
FROM last_words GROUP BY ALL HAVING bool_and(consent_type IS NOT DISTINCT FROM 'otorgado')
