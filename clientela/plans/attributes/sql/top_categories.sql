-- Each window's departments in order of tickets and of amount, and the first three of both.
WITH measured AS (
    SELECT id, company_id, window_months,
        {name: jq2_value, tickets: count(DISTINCT ticket), amount: sum(gross)::DECIMAL(18, 2)} AS category
    FROM year_lines JOIN products USING (company_id, product_item_id)
    JOIN windows ON transaction_date >= window_start
    WHERE jq2_value IS NOT NULL GROUP BY id, company_id, window_months, jq2_value
), ranked AS (
    SELECT id, company_id, window_months,
        list(category ORDER BY category.tickets DESC, category.name) AS by_tickets,
        list(category ORDER BY category.amount DESC, category.name) AS by_amount
    FROM measured GROUP BY ALL
)
SELECT id, company_id, window_months,
    by_tickets[1].name AS top1_tickets_name, by_tickets[1].tickets AS top1_tickets,
    by_tickets[2].name AS top2_tickets_name, by_tickets[2].tickets AS top2_tickets,
    by_tickets[3].name AS top3_tickets_name, by_tickets[3].tickets AS top3_tickets,
    by_amount[1].name AS top1_amount_name, by_amount[1].amount AS top1_amount,
    by_amount[2].name AS top2_amount_name, by_amount[2].amount AS top2_amount,
    by_amount[3].name AS top3_amount_name, by_amount[3].amount AS top3_amount
FROM ranked
