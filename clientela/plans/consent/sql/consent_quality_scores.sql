-- The three event rules and the two grant rules, all with a threshold of 100.
WITH grants AS (
    SELECT * FROM consent_events WHERE is_grant
), counts(rule_id, total_records, invalid_records) AS (
    SELECT 'E1', count(*), count(*) - count(id) FROM consent_events
    UNION ALL SELECT 'E2', count(*), count(*) - count(consent_date) FROM consent_events
    UNION ALL SELECT 'E3', (SELECT count(*) FROM consent_events), count(*) FROM (
        SELECT 1 FROM consent_events GROUP BY company_id, consent_date, consent_transaction_id HAVING count(*) > 1
    )
    UNION ALL SELECT 'G1', count(*), count(*) FILTER (company_id NOT IN ('000', '1000')) FROM grants
    UNION ALL SELECT 'G2', (SELECT count(*) FROM grants), count(*) FROM (
        SELECT 1 FROM grants GROUP BY company_id, consent_date, id HAVING count(*) > 1
    )
)
SELECT *,
    coalesce((20001 * total_records - 20000 * invalid_records) // nullif(2 * total_records, 0) * 0.01, 100)
        ::DECIMAL(5, 2) AS pct_compliance,
    CASE WHEN pct_compliance >= 100 THEN 'pass' WHEN pct_compliance >= 95 THEN 'warn' ELSE 'fail' END AS dq_status
FROM counts
