-- From January to February: more coupons issued and fewer used, the greatest fall first.
WITH facts AS (
    SELECT campaign_id, strftime(month_start, '%Y%m') AS month_code, if(net < 0, -1, 1) AS used, 0 AS issued
    FROM lines WHERE campaign_id IS NOT NULL
    UNION ALL SELECT campaign_id, month_code, 0, issues FROM coupon_issues
), changes AS (
    SELECT campaign_id,
        sum(if(month_code = '202602', used, 0))::BIGINT AS uses,
        sum(if(month_code = '202602', issued, 0))::BIGINT AS issues,
        uses - sum(if(month_code = '202601', used, 0))::BIGINT AS delta_uses,
        issues - sum(if(month_code = '202601', issued, 0))::BIGINT AS delta_issues
    FROM facts GROUP BY campaign_id
)
SELECT row_number() OVER (ORDER BY delta_uses, campaign_id)::INTEGER AS mover_rank, *
FROM changes WHERE delta_issues > 0 AND delta_uses < 0 QUALIFY mover_rank <= 30
