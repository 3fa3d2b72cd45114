-- For each of 13 months, whether the year ending with it was active, and of which channel type.
WITH flags AS (
    SELECT id, kind, date_diff('month', DATE '2025-01-01', as_of) AS month_no,
        kind = 'total' AND amount > 0 OR kind = lower(channel_segment[1:4]) AS raised
    FROM store_years, unnest(['total', 'omni', 'digi', 'pres']) AS kinds(kind)
    WHERE as_of >= DATE '2025-02-01'
), wide AS (
    PIVOT flags ON kind IN ('total', 'omni', 'digi', 'pres'), month_no IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13)
    USING bool_or(raised) GROUP BY id
)
SELECT id, if(COLUMNS(* EXCLUDE (id)), 1, 0) FROM wide
