-- One row per payment, with its amount as first seen.
WITH sightings AS (
    SELECT *, min(snapshot_date) OVER (PARTITION BY transaction_date, transaction_ticket) AS first_snapshot_date
    FROM terminal_rows WHERE transaction_date IS NOT NULL AND transaction_ticket IS NOT NULL
)
SELECT transaction_date, transaction_ticket, first_snapshot_date, max(snapshot_date) AS last_snapshot_date,
    count(*) AS copies, max(read_amount) FILTER (snapshot_date = first_snapshot_date) AS amount,
    first_snapshot_date > transaction_date AS arrived_late
FROM sightings GROUP BY ALL
