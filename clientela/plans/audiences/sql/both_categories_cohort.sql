-- Positive spend on both medicine and baby products, and no identity at the bank.
SELECT id, (sum(gross) FILTER (upper(jq1_value) = 'MEDICINA'))::DECIMAL(18, 2) AS medicine_amount,
    (sum(gross) FILTER (upper(jq1_value) = 'BEBÉ'))::DECIMAL(18, 2) AS baby_amount,
    (medicine_amount + baby_amount)::DECIMAL(18, 2) AS total_amount
FROM lines JOIN products USING (company_id, product_item_id)
ANTI JOIN (SELECT id FROM party_identity WHERE company_id IN ('000', '1000')) USING (id)
GROUP BY id HAVING medicine_amount > 0 AND baby_amount > 0
