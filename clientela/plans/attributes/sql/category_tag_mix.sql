-- Each line carries every tag of its category, and counts once.
WITH tagged AS (
    SELECT id, net, ARRAY(
        SELECT label FROM code_lists AS tag
        WHERE list_name = 'category_tag' AND tag.company_id = year_lines.company_id
            AND upper(code) = upper(jq1_value) AND upper(subcode) = upper(jq2_value)
    ) AS tags
    FROM year_lines LEFT JOIN products USING (company_id, product_item_id)
)
SELECT id, count(*) AS line_count, count(*) FILTER (list_contains(tags, 'SALUDABLE')) AS healthy_lines,
    count(*) FILTER (list_contains(tags, 'NO SALUDABLE')) AS unhealthy_lines,
    100 * healthy_lines / line_count AS healthy_pct,
    sum(if(list_contains(tags, 'ESENCIAL'), net, 0))::DECIMAL(18, 2) AS essential_amount,
    (sum(net) - essential_amount)::DECIMAL(18, 2) AS other_amount,
    100 * essential_amount / nullif(sum(net), 0) AS essential_pct
FROM tagged GROUP BY id
