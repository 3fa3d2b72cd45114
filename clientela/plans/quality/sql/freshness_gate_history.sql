-- A run passes if the company has a row loaded that day or the day before.
WITH loads AS (
    SELECT 'ticket_lines' AS source_table, company_id, process_date FROM ticket_lines
    UNION SELECT 'ticket_payments', company_id, process_date FROM ticket_payments WHERE company_id IS NOT NULL
), gate_log AS (
    SELECT source_table, company_id, day::DATE AS run_date,
        if(bool_or(day::DATE - process_date IN (0, 1)), 'PASSED', 'FAILED') AS status
    FROM loads, generate_series(DATE '2024-01-01', DATE '2026-03-15', INTERVAL 1 DAY) AS days(day)
    GROUP BY 1, 2, 3
)
SELECT source_table, company_id, count(*) AS runs, count(*) FILTER (status = 'FAILED') AS failures,
    arg_max(status, run_date) AS last_status,
    min(run_date) FILTER (status = 'FAILED') AS first_failure_date,
    max(run_date) FILTER (status = 'FAILED') AS last_failure_date
FROM gate_log GROUP BY ALL
