-- Every valid customer with the businesses in which they spent in the year, and their loans of January 2026.
WITH used AS (
    SELECT id, company_group FROM year_lines WHERE company_group IS NOT NULL GROUP BY ALL HAVING sum(gross) > 0
), combined AS (
    SELECT id, count(*)::INT AS groups,
        string_agg(company_group, '+' ORDER BY list_position(['pha', 'sup', 'dep', 'hom'], company_group)) AS combination
    FROM used GROUP BY id
), loans AS (
    FROM contracts WHERE contract_kind = 'credit' AND report_date = DATE '2026-01-01'
)
SELECT id, coalesce(groups, 0) AS group_count, combination,
    count(DISTINCT provider) FILTER (balance > 0) AS lenders,
    coalesce(sum(balance), 0)::DECIMAL(18, 2) AS debt_total,
    coalesce(sum(balance) FILTER (status = 'vigente'), 0)::DECIMAL(18, 2) AS debt_vigente,
    coalesce(sum(balance) FILTER (status = 'vencida'), 0)::DECIMAL(18, 2) AS debt_vencida,
    coalesce(sum(balance) FILTER (status = 'refinanciada'), 0)::DECIMAL(18, 2) AS debt_refinanciada,
    coalesce(sum(balance) FILTER (status = 'judicial'), 0)::DECIMAL(18, 2) AS debt_judicial,
    coalesce(sum(balance) FILTER (product_type = 'consumo'), 0)::DECIMAL(18, 2) AS debt_consumo,
    coalesce(sum(balance) FILTER (product_type = 'hipotecaria'), 0)::DECIMAL(18, 2) AS debt_hipotecaria,
    coalesce(sum(balance) FILTER (product_type = 'comercial'), 0)::DECIMAL(18, 2) AS debt_comercial,
    coalesce(sum(balance) FILTER (product_type = 'microempresa'), 0)::DECIMAL(18, 2) AS debt_microempresa,
    (bool_or(status = 'vencida' AND balance > 0 AND product_type = 'consumo') IS TRUE)::INT AS arrears_consumo,
    (bool_or(status = 'vencida' AND balance > 0 AND product_type = 'hipotecaria') IS TRUE)::INT AS arrears_hipotecaria
FROM people LEFT JOIN combined USING (id) LEFT JOIN loans USING (id)
WHERE is_valid GROUP BY id, groups, combination
