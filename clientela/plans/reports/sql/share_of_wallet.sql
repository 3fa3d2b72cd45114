-- The months that have both own sales and card spend at merchants of a known trade.
WITH own AS (
    SELECT month_start, sum(net)::DECIMAL(18, 2) AS own_amount FROM lines GROUP BY ALL
), outside AS (
    SELECT month_start, sum(paid)::DECIMAL(18, 2) AS external_amount
    FROM terminal_payments JOIN merchants USING (commerce_id) WHERE segment IS NOT NULL GROUP BY ALL
)
SELECT *, 100 * own_amount / nullif(own_amount + external_amount, 0) AS own_share_pct
FROM own JOIN outside USING (month_start)
