-- Nulls and distinct values of every column of the ticket lines.
WITH counted AS (
    SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM ticket_lines
)
SELECT column_name, counts[1] AS total_rows, counts[1] - counts[2] AS null_rows,
    ((20000 * null_rows + total_rows) // nullif(2 * total_rows, 0) * 0.01)::DECIMAL(5, 2) AS null_pct,
    counts[3] AS distinct_values
FROM counted UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
