-- One row per valid customer, with contactability, debt now and a year before, and the businesses used.
WITH debts AS (
    SELECT id, sum(balance) FILTER (report_date = DATE '2026-01-01') AS now,
        sum(balance) FILTER (report_date = DATE '2025-01-01') AS earlier
    FROM contracts WHERE contract_kind = 'credit' GROUP BY id
), spend AS (
    PIVOT year_lines ON company_group IN ('sup', 'dep', 'hom', 'pha') USING sum(gross) GROUP BY id
)
SELECT id,
    if(coalesce(trim(gender, ' '), '') IN ('', '-'), 'NO DEFINIDO', upper(trim(gender, ' '))) AS gender,
    CASE WHEN 2026 - age >= 2013 THEN 'GENERACION Z' WHEN 2026 - age >= 1997 THEN 'MILLENNIALS'
        WHEN 2026 - age >= 1981 THEN 'GENERACION X' WHEN 2026 - age >= 1965 THEN 'BABY BOOMERS'
        WHEN 2026 - age >= 1946 THEN 'SILENT GENERATION' ELSE 'OTRA GENERACION' END AS birth_cohort,
    children > 0 AS has_children,
    EXISTS (
        SELECT 1 FROM contact_points AS contact
        WHERE contact.id = people.id AND process_date = DATE '2026-02-01'
            AND coalesce(hash_email, cell_phone) IS NOT NULL
    ) AS contactable,
    coalesce(now, 0)::DECIMAL(18, 2) AS debt, coalesce(earlier, 0)::DECIMAL(18, 2) AS debt_prior,
    coalesce(COLUMNS('^(sup|dep|hom|pha)$') > 0, false) AS 'buys_\1',
    coalesce(greatest(sup, dep, hom, pha) > 0, false) AS buys_any
FROM people LEFT JOIN debts USING (id) LEFT JOIN spend USING (id)
WHERE is_valid
