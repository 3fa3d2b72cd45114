-- Lines that are sales with a positive net amount, typed and with their product's categories.
SELECT company_id, transaction_id, product_item_seq, id, transaction_date, sold_at, channel_class, place_id,
    product_item_id, jq1_value, jq2_value, jq3_value, read_quantity AS quantity,
    read_gross_amount AS gross_amount, read_amount AS net_amount
FROM lines LEFT JOIN products USING (company_id, product_item_id)
WHERE is_sale AND read_amount > 0
