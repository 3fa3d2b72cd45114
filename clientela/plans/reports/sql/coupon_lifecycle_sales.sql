-- Each coupon purchase looks up the last earlier month in which its customer bought the product line.
WITH bought AS (
    SELECT id, month_start, net, campaign_id, campaign_desc,
        coalesce(upper(jq1_value), 'NO DEFINIDO') AS division, upper(jq3_value) AS product_line
    FROM lines JOIN products USING (company_id, product_item_id)
    WHERE company_group = 'pha' AND transaction_type IN ('VENTA', 'VENTAS') AND jq3_value IS NOT NULL
), redeemed AS (
    SELECT *,
        date_diff('month', (
            SELECT max(earlier.month_start) FROM bought AS earlier
            WHERE earlier.id = this.id AND earlier.product_line = this.product_line
                AND earlier.month_start < this.month_start
        ), month_start) - 1 AS idle,
        (
            SELECT min(label) FROM code_lists
            WHERE list_name = 'coupon_label' AND upper(trim(code, ' ')) = upper(trim(campaign_desc, ' '))
        ) AS kind
    FROM bought AS this WHERE campaign_id IS NOT NULL
)
SELECT month_start, division, product_line, coalesce(kind, 'NO DEFINIDO') AS coupon_kind,
    CASE WHEN idle IS NULL THEN 'NUEVO' WHEN idle BETWEEN 3 AND 12 THEN 'REENGANCHE' ELSE 'OTRO' END AS customer_flag,
    count(DISTINCT id) AS customers, sum(net)::DECIMAL(18, 2) AS amount
FROM redeemed GROUP BY ALL
