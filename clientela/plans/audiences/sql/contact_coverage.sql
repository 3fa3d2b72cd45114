-- Distinct people with each kind of contact, per company and over all of them.
SELECT process_date, grouping(company_id) = 1 AS is_total, company_id, count(DISTINCT id) AS customers,
    count(DISTINCT id) FILTER (hash_email IS NOT NULL) AS with_email,
    count(DISTINCT id) FILTER (cell_phone IS NOT NULL) AS with_phone,
    count(DISTINCT id) FILTER (flag_group_authorized) AS authorized,
    count(DISTINCT id) FILTER (
        flag_group_authorized AND flag_information_authorized AND coalesce(hash_email, cell_phone) IS NOT NULL
    ) AS reachable,
    100 * with_email / customers AS email_pct, 100 * reachable / customers AS reachable_pct
FROM contact_points WHERE id IS NOT NULL GROUP BY process_date, ROLLUP (company_id)
