-- February's buyers under their surrogate ids, with every value as text.
WITH surrogates AS (
    SELECT DISTINCT id, sandbox_id FROM person_snapshots
    WHERE process_date = (SELECT max(process_date) FROM person_snapshots)
)
SELECT coalesce(sandbox_id, '0') AS id_sandbox, '2026-02-01' AS process_date, sum(gross)::VARCHAR AS amount_1m,
    count(DISTINCT ticket)::VARCHAR AS tickets_1m, max(transaction_date)::VARCHAR AS last_purchase_date
FROM lines LEFT JOIN surrogates USING (id)
WHERE month_start = DATE '2026-02-01' GROUP BY id, sandbox_id
