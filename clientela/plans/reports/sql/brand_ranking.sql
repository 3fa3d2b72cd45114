-- The ten leading brands of each month and company, ties included.
WITH brands AS (
    SELECT month_start, company_id,
        coalesce(nullif(nullif(upper(trim(brand_name, ' ')), ''), '-'), 'NO DEFINIDO') AS brand,
        sum(net)::DECIMAL(18, 2) AS amount, count(DISTINCT id) AS customers
    FROM lines LEFT JOIN products USING (company_id, product_item_id) GROUP BY ALL
)
SELECT *, rank() OVER (market ORDER BY amount DESC)::INTEGER AS sales_rank,
    dense_rank() OVER (market ORDER BY customers DESC)::INTEGER AS reach_rank,
    100 * amount / nullif(sum(amount) OVER market, 0) AS share_pct
FROM brands WINDOW market AS (PARTITION BY month_start, company_id) QUALIFY sales_rank <= 10
