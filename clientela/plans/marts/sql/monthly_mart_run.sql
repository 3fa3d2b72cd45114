-- The mart straight from the raw tables, with no stored attributes in between.
WITH spend AS (
    SELECT id, company_group,
        sum(gross) FILTER (month_start BETWEEN '2025-03-01' AND '2026-02-01') AS amount,
        sum(gross) FILTER (month_start BETWEEN '2025-02-01' AND '2026-01-01') AS prior
    FROM lines GROUP BY ALL
), retail AS (
    SELECT id, coalesce(region, 'NO DEFINIDO') AS region,
        coalesce(sum(amount) FILTER (company_group = 'sup'), 0)::DECIMAL(18, 2) AS sup_amount_12m,
        coalesce(sum(prior) FILTER (company_group = 'sup'), 0)::DECIMAL(18, 2) AS sup_amount_12m_prior,
        coalesce(sum(amount) FILTER (company_group = 'dep'), 0)::DECIMAL(18, 2) AS dep_amount_12m,
        coalesce(sum(prior) FILTER (company_group = 'dep'), 0)::DECIMAL(18, 2) AS dep_amount_12m_prior,
        coalesce(sum(amount) FILTER (company_group = 'hom'), 0)::DECIMAL(18, 2) AS hom_amount_12m,
        coalesce(sum(prior) FILTER (company_group = 'hom'), 0)::DECIMAL(18, 2) AS hom_amount_12m_prior,
        coalesce(sum(amount) FILTER (company_group = 'pha'), 0)::DECIMAL(18, 2) AS pha_amount_12m,
        coalesce(sum(prior) FILTER (company_group = 'pha'), 0)::DECIMAL(18, 2) AS pha_amount_12m_prior
    FROM valid_customers LEFT JOIN spend USING (id) GROUP BY id, region
), activity AS (
    SELECT id, list(as_of ORDER BY as_of) AS months
    FROM store_years WHERE amount > 0 AND as_of >= '2025-02-01' GROUP BY id
), debts AS (
    SELECT id, sum(balance) FILTER (report_date = '2026-01-01') AS owed,
        sum(balance) FILTER (report_date = '2025-01-01') AS owed_prior
    FROM contracts WHERE contract_kind = 'credit' GROUP BY id
)
SELECT retail.*, coalesce(months, []) AS active_months, tier,
    february.member_any, january.member_any AS member_any_prior, february.has_email, february.margin_trend,
    coalesce(owed, 0)::DECIMAL(18, 2) AS debt, coalesce(owed_prior, 0)::DECIMAL(18, 2) AS debt_prior
FROM retail JOIN valid_customers USING (id) LEFT JOIN activity USING (id) LEFT JOIN debts USING (id)
LEFT JOIN (FROM corporate_rows WHERE process_date = '2026-02-01') AS february USING (id)
LEFT JOIN (FROM corporate_rows WHERE process_date = '2026-01-01') AS january USING (id)
