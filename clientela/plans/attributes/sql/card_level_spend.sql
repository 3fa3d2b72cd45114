-- Card payments at the tills and at outside terminals, by what their prefix tells.
WITH card_payments AS (
    SELECT date_trunc('month', payment_date)::DATE AS month_start, id, bin_card_id, paid,
        if(company_id = '010', 'supermarket', 'retail') AS context, 'NO DEFINIDO' AS card_type
    FROM payments WHERE by_card AND id IS NOT NULL
    UNION ALL
    SELECT month_start, id, bin_card_id, paid, 'terminal', coalesce(payment_card_type, 'NO DEFINIDO')
    FROM terminal_payments
), prefixes AS (
    FROM code_lists WHERE list_name = 'card_bin'
), described AS (
    SELECT *,
        CASE WHEN bin_card_id IN (SELECT code FROM prefixes WHERE contains(upper(label), 'ZELMORA')) THEN 'OWN'
            WHEN bin_card_id IN (SELECT code FROM prefixes) THEN 'OTHER' ELSE 'UNKNOWN' END AS issuer,
        coalesce((SELECT min(subcode) FROM prefixes WHERE code = bin_card_id), 'NO DEFINIDO') AS card_level
    FROM card_payments
)
SELECT month_start, id, context, card_type, issuer, card_level,
    count(*) AS payments, sum(paid)::DECIMAL(18, 2) AS amount
FROM described GROUP BY ALL
