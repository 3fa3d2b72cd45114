-- Five checks per run date; only a missing file stops the run.
WITH files AS (
    SELECT run_date, file_date, count(complete) AS row_count, count(*) FILTER (NOT complete) AS null_keys,
        count(*) FILTER (complete) - count(DISTINCT key) FILTER (complete) AS surplus
    FROM consent_runs LEFT JOIN (
        SELECT file_date, [party_id, consent_transaction_id] AS key,
            party_id IS NOT NULL AND consent_transaction_id IS NOT NULL AS complete
        FROM feed_rows
    ) USING (file_date)
    GROUP BY run_date, file_date
), identity_map AS (
    SELECT count(*) AS row_count, count(*) FILTER (NOT complete) AS null_keys,
        count(*) FILTER (complete) - count(DISTINCT [party_id, company_id]) FILTER (complete) AS surplus
    FROM (SELECT *, party_id IS NOT NULL AND company_id IS NOT NULL AS complete FROM party_identity)
), checks(run_date, rule_no, check_type, records_evaluated, records_affected) AS (
    SELECT run_date, 1, 'actualidad', row_count, 0 FROM files
    UNION ALL SELECT run_date, 2, 'duplicados', row_count, surplus FROM files
    UNION ALL SELECT run_date, 3, 'llave_nula', row_count, null_keys FROM files
    UNION ALL SELECT run_date, 4, 'duplicados', row_count, surplus FROM consent_runs, identity_map
    UNION ALL SELECT run_date, 5, 'llave_nula', row_count, null_keys FROM consent_runs, identity_map
)
SELECT *,
    CASE WHEN records_affected > 0 OR rule_no = 1 AND records_evaluated = 0 THEN 'FAILED' ELSE 'PASSED' END AS status,
    rule_no = 1 AND records_evaluated = 0 AS stop_process,
    CASE WHEN stop_process THEN 'no consent rows for ' || (run_date - 1) END AS stop_reason
FROM checks
