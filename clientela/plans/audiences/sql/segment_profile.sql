-- Size, spend, debt and product penetration by interest and income.
WITH spend AS (
    SELECT id, sum(net) AS spent FROM year_lines GROUP BY id
), held AS (
    SELECT id, sum(balance) FILTER (contract_kind = 'credit') AS owed,
        bool_or(contract_kind = 'credit' AND provider = 'ZELMORA') AS own_credit,
        bool_or(contract_kind = 'insurance' AND status = 'vigente') AS insured
    FROM contracts WHERE report_date = DATE '2026-01-01' GROUP BY id
)
SELECT
    coalesce(nullif(nullif(upper(trim(interest_segment, ' ')), ''), '-'), 'NO DEFINIDO') AS interest_segment,
    coalesce(nullif(nullif(upper(trim(income_level, ' ')), ''), '-'), 'NO DEFINIDO') AS income_level,
    count(*) AS customers, count(spent) AS buyers, avg(spent) AS avg_spend, count(owed) AS debtors,
    avg(owed) AS avg_debt, 100 * count(*) FILTER (own_credit) / count(*) AS own_credit_pct,
    100 * count(*) FILTER (insured) / count(*) AS insured_pct
FROM people LEFT JOIN spend USING (id) LEFT JOIN held USING (id) GROUP BY 1, 2
