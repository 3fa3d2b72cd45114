-- The 30 most frequent values of five columns in each company.
SELECT column_name, company_id,
    row_number() OVER (PARTITION BY column_name, company_id ORDER BY count(*) DESC, value)::INTEGER AS value_rank,
    value, count(*) AS frequency, 100 * count(*) / sum(count(*)) OVER (PARTITION BY column_name, company_id) AS pct
FROM ticket_lines
    UNPIVOT (value FOR column_name IN (transaction_type, channel, business_unit, place_id, campaign_desc))
GROUP BY column_name, company_id, value
QUALIFY value_rank <= 30
