-- Each table is accepted if it has rows, all dated, with a complete and unique key.
WITH keyed(table_name, key, process_date) AS (
    SELECT 'ticket_lines', [company_id, transaction_id, product_item_seq], process_date FROM ticket_lines
    UNION ALL SELECT 'ticket_payments', [payment_id], process_date FROM ticket_payments
    UNION ALL SELECT 'party_identity', [party_id, company_id], process_date FROM party_identity
    UNION ALL SELECT 'product_snapshots', [company_id, product_item_id, process_date::VARCHAR], process_date
    FROM product_snapshots
    UNION ALL SELECT 'contact_points', [id, company_id, process_date::VARCHAR], process_date FROM contact_points
), numbered AS (
    SELECT *, list_count(key) = len(key) AS complete, row_number() OVER (PARTITION BY table_name, key) AS copy
    FROM keyed
)
SELECT table_name, count(key) AS row_count, count(*) FILTER (NOT complete) AS null_key_rows,
    count(*) FILTER (complete AND copy = 2) AS duplicate_keys,
    count(*) FILTER (complete AND copy > 1) AS surplus_rows,
    count(key) - count(process_date) AS undated_rows, max(process_date) AS last_process_date,
    row_count > 0 AND null_key_rows + duplicate_keys + undated_rows = 0 AS accepted
FROM unnest(['ticket_lines', 'ticket_payments', 'party_identity', 'product_snapshots', 'contact_points'])
    AS names(table_name)
LEFT JOIN numbered USING (table_name)
GROUP BY table_name
