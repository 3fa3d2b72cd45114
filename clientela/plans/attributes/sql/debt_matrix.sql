-- Each person's balances by lender, credit type and status.
WITH loans AS (
    SELECT *, if(provider IN ('TORVALIA', 'ZELMORA', 'QUENDAL'), lower(provider), 'otros') AS owed_to,
        (sum(balance) OVER (PARTITION BY report_date, id))::DECIMAL(18, 2) AS total_debt
    FROM contracts WHERE contract_kind = 'credit'
), by_lender AS (
    SELECT report_date, id, total_debt, lender, product_type || '/' || status AS cell, status,
        if(lender = owed_to, balance, 0) AS owed
    FROM loans, unnest(['torvalia', 'zelmora', 'quendal', 'otros']) AS lenders(lender)
), sums AS (
    SELECT report_date, id, total_debt, lender, {
        consumo_vigente: sum(if(cell = 'consumo/vigente', owed, 0))::DECIMAL(18, 2),
        consumo_vencida: sum(if(cell = 'consumo/vencida', owed, 0))::DECIMAL(18, 2),
        hipotecaria_vigente: sum(if(cell = 'hipotecaria/vigente', owed, 0))::DECIMAL(18, 2),
        hipotecaria_vencida: sum(if(cell = 'hipotecaria/vencida', owed, 0))::DECIMAL(18, 2),
        comercial_vigente: sum(if(cell = 'comercial/vigente', owed, 0))::DECIMAL(18, 2),
        comercial_vencida: sum(if(cell = 'comercial/vencida', owed, 0))::DECIMAL(18, 2),
        microempresa_vigente: sum(if(cell = 'microempresa/vigente', owed, 0))::DECIMAL(18, 2),
        microempresa_vencida: sum(if(cell = 'microempresa/vencida', owed, 0))::DECIMAL(18, 2),
        total: sum(owed)::DECIMAL(18, 2),
        has_debt: if(sum(owed) > 0, 1, 0),
        arrears: if(bool_or(status = 'vencida' AND owed > 0), 1, 0),
        share: sum(owed) / nullif(total_debt, 0)
    } AS debt
    FROM by_lender GROUP BY report_date, id, total_debt, lender
)
PIVOT sums ON lender IN ('torvalia', 'zelmora', 'quendal', 'otros')
USING max(debt['consumo_vigente']) AS consumo_vigente, max(debt['consumo_vencida']) AS consumo_vencida,
    max(debt['hipotecaria_vigente']) AS hipotecaria_vigente, max(debt['hipotecaria_vencida']) AS hipotecaria_vencida,
    max(debt['comercial_vigente']) AS comercial_vigente, max(debt['comercial_vencida']) AS comercial_vencida,
    max(debt['microempresa_vigente']) AS microempresa_vigente,
    max(debt['microempresa_vencida']) AS microempresa_vencida,
    max(debt['total']) AS total, max(debt['has_debt']) AS has_debt, max(debt['arrears']) AS arrears,
    max(debt['share']) AS share
GROUP BY report_date, id, total_debt
