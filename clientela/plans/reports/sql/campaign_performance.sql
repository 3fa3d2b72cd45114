-- Each campaign's month against the coupons issued for it.
WITH campaigns AS (
    SELECT month_start, campaign_id, strftime(month_start, '%Y%m') AS month_code,
        sum(net)::DECIMAL(18, 2) AS amount, sum(coalesce(read_profit, 0))::DECIMAL(18, 2) AS margin,
        count(*) - 2 * count(*) FILTER (net < 0) AS uses, count(DISTINCT id) AS customers
    FROM lines WHERE campaign_id IS NOT NULL GROUP BY month_start, campaign_id
)
SELECT month_start, campaign_id, amount, margin, uses, customers, amount / customers AS amount_per_customer,
    issues, 100 * uses / nullif(issues, 0) AS redemption_pct, margin < 0 AS loss_making
FROM campaigns LEFT JOIN coupon_issues USING (campaign_id, month_code)
