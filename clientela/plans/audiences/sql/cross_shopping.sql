-- Each buyer counts once a month, under the combination of businesses that they used.
WITH used AS (
    SELECT month_start, id, count(*)::INTEGER AS group_count,
        string_agg(company_group, '+' ORDER BY list_position(['pha', 'sup', 'dep', 'hom'], company_group))
            AS combination
    FROM (SELECT DISTINCT month_start, id, company_group FROM lines WHERE company_group IS NOT NULL)
    GROUP BY month_start, id
)
SELECT month_start, coalesce(upper(region), 'NO DEFINIDO') AS region, combination, group_count, count(*) AS customers
FROM used LEFT JOIN people USING (id) GROUP BY ALL
