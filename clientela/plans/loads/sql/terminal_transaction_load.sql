-- Same-day terminal payments with their merchant, bank and card level.
SELECT transaction_date, transaction_ticket, id, commerce_id, transaction_type, read_amount AS amount, segment,
    district, bank,
    (SELECT min(subcode) FROM code_lists WHERE list_name = 'card_bin' AND code = bin_card_id) AS card_level
FROM terminal_payments LEFT JOIN merchants USING (commerce_id)
