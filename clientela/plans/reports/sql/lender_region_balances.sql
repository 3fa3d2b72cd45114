-- Every loan with its customer's home region, and whether the group's bank lends to them in that month.
WITH loans AS (
    SELECT *, bool_or(provider IS NOT DISTINCT FROM 'ZELMORA') OVER (PARTITION BY id, report_date) AS has_own_credit
    FROM contracts WHERE contract_kind = 'credit'
)
SELECT report_date, provider, product_type,
    coalesce(nullif(nullif(upper(trim(region, ' ')), ''), '-'), 'NO DEFINIDO') AS region, has_own_credit,
    count(DISTINCT id) AS customers, sum(loans.balance)::DECIMAL(18, 2) AS balance,
    sum(loans.balance) / customers AS avg_balance
FROM loans LEFT JOIN people USING (id) GROUP BY 1, 2, 3, 4, 5
