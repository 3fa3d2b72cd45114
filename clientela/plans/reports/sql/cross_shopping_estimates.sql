-- The exact counts, which the estimates equal as long as the sketches hold everybody.
WITH in_window AS (
    SELECT DISTINCT last_month, window_months, id, company_group
    FROM (SELECT DISTINCT month_start, id, company_group FROM lines WHERE company_group IS NOT NULL),
        generate_series(DATE '2024-01-01', DATE '2026-02-01', INTERVAL 1 MONTH) AS ends(last_month),
        unnest([1, 3, 12]) AS lengths(window_months)
    WHERE date_diff('month', month_start, last_month) BETWEEN 0 AND window_months - 1
), used AS (
    SELECT last_month::DATE AS month_start, window_months, id, count(*)::INTEGER AS group_count,
        string_agg(company_group, '+' ORDER BY list_position(['pha', 'sup', 'dep', 'hom'], company_group))
            AS combination
    FROM in_window GROUP BY last_month, window_months, id
), labelled AS (
    SELECT used.*, unnest(['total', 'region', 'gender', 'age_band']) AS dimension,
        unnest(['TOTAL', upper(region), upper(gender),
            CASE WHEN age < 18 THEN NULL WHEN age <= 25 THEN '18-25' WHEN age <= 35 THEN '26-35'
                WHEN age <= 45 THEN '36-45' WHEN age <= 55 THEN '46-55' WHEN age <= 65 THEN '56-65'
                WHEN age <= 80 THEN '65+' END || ' años']) AS declared
    FROM used LEFT JOIN people USING (id)
)
SELECT month_start, window_months, dimension, coalesce(declared, 'NO DEFINIDO') AS label, combination, group_count,
    count(*) AS customers_est
FROM labelled GROUP BY ALL
