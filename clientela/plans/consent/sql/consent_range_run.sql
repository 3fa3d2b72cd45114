-- One run per date. A date without a file fails, and the next one begins a new attempt.
WITH files AS (
    SELECT file_date, count(*) AS row_count FROM consent_feed GROUP BY file_date
), loads AS (
    SELECT file_date, count(*) AS events, count(*) FILTER (is_grant) AS grants,
        count(DISTINCT (company_id, consent_date)) AS partitions
    FROM staged_consents GROUP BY file_date
)
SELECT run_date,
    (1 + count(*) FILTER (row_count IS NULL) OVER earlier)::INTEGER AS attempt,
    if(row_count IS NULL, 'FAILED', 'SUCCESS') AS status,
    coalesce(row_count, 0) AS rows_in_file, coalesce(events, 0) AS events_written,
    coalesce(grants, 0) AS grants_written, coalesce(partitions, 0) AS partitions_replaced
FROM consent_runs LEFT JOIN files USING (file_date) LEFT JOIN loads USING (file_date)
WINDOW earlier AS (ORDER BY run_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
