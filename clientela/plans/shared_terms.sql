-- The terms that the jobs' SQL definitions have in common, in DuckDB's dialect.
WITH
parsed_lines AS (
    SELECT *,
        CASE WHEN regexp_full_match(
            COLUMNS('product_item_(quantity|gross_amount|dsct_amount|amount|profit)'),
            ' *-?[0-9]{1,9}(\.[0-9]{1,2})? *'
        ) THEN TRY_CAST(
            COLUMNS('product_item_(quantity|gross_amount|dsct_amount|amount|profit)') AS DECIMAL(18, 2)
        ) END AS 'read_\1'
    FROM ticket_lines
),
lines AS (
    SELECT *,
        coalesce(read_gross_amount, 0) AS gross,
        coalesce(read_amount, 0) AS net,
        date_trunc('month', transaction_date)::DATE AS month_start,
        CASE WHEN transaction_id IS NOT NULL THEN [company_id, transaction_id] END AS ticket,
        CASE WHEN regexp_full_match(transaction_datetime, '\d\d/\d\d/\d{4} ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND transaction_datetime[7:10] <> '0000'
            THEN try_strptime(transaction_datetime, '%d/%m/%Y %H:%M:%S') END AS sold_at,
        transaction_type NOT IN ('DEVOLUCION', 'NOTA DE CREDITO', 'NOTA DE CRÉDITO') AS is_sale,
        CASE WHEN channel IN ('ONLINE', 'NO PRESENCIAL', 'VENTA EC -ONLINE') THEN 'DIGITAL'
            ELSE 'PRESENCIAL' END AS channel_class,
        CASE company_id WHEN '010' THEN 'sup' WHEN '011' THEN 'dep' WHEN '024' THEN 'hom'
            WHEN '025' THEN 'pha' WHEN '048' THEN 'pha' END AS company_group
    FROM parsed_lines
),
year_lines AS (
    SELECT * FROM lines WHERE transaction_date BETWEEN DATE '2025-03-01' AND DATE '2026-02-28'
),
windows AS (
    SELECT window_months, (DATE '2026-03-01' - to_months(window_months))::DATE AS window_start
    FROM unnest([1, 3, 6, 9, 12]) AS lengths(window_months)
),
products AS (
    SELECT DISTINCT * EXCLUDE (process_date) FROM product_snapshots
    WHERE process_date = (SELECT max(process_date) FROM product_snapshots)
),
places AS (
    SELECT DISTINCT * EXCLUDE (process_date) FROM place_snapshots
    WHERE process_date = (SELECT max(process_date) FROM place_snapshots)
),
merchants AS (
    SELECT place_id AS commerce_id, segment, district FROM places WHERE company_id = '086'
),
people AS (
    SELECT DISTINCT * EXCLUDE (process_date) FROM person_snapshots WHERE process_date = DATE '2026-02-01'
),
payments AS (
    SELECT *,
        coalesce(CASE WHEN abs(payment_amount) < 1e9
            THEN TRY_CAST(payment_amount::VARCHAR AS DECIMAL(18, 2)) END, 0) AS paid,
        payment_tender_class = 'CREDIT/DEBIT CARD' AS by_card,
        by_card AND EXISTS (
            SELECT 1 FROM code_lists
            WHERE list_name = 'card_bin' AND code = bin_card_id AND contains(upper(label), 'ZELMORA')
        ) AS by_own_card
    FROM ticket_payments
),
terminal_rows AS (
    SELECT *,
        CASE WHEN abs(product_item_gross_amount) < 1e9
            THEN TRY_CAST(product_item_gross_amount::VARCHAR AS DECIMAL(18, 2)) END AS read_amount
    FROM terminal_snapshots
),
terminal_payments AS (
    SELECT *,
        coalesce(read_amount, 0) AS paid,
        date_trunc('month', transaction_date)::DATE AS month_start,
        coalesce(
            (SELECT min(label) FROM code_lists WHERE list_name = 'bank_alias' AND code = payment_bank),
            payment_bank
        ) AS bank
    FROM terminal_rows WHERE transaction_date = snapshot_date
),
contracts AS (
    SELECT DISTINCT *,
        coalesce(CASE WHEN abs(amount) < 1e9 THEN TRY_CAST(amount::VARCHAR AS DECIMAL(18, 2)) END, 0) AS balance
    FROM contract_reports WHERE id IS NOT NULL
),
coupon_issues AS (
    SELECT code AS campaign_id, subcode AS month_code, max(TRY_CAST(label AS BIGINT)) AS issues
    FROM code_lists WHERE list_name = 'coupon_issues' AND regexp_full_match(label, '[0-9]{1,9}')
    GROUP BY ALL
),
ties AS (
    SELECT person_1 AS person_id, person_2 AS neighbour_id, relation_type, intensity, last_seen
    FROM customer_links WHERE person_1 <> person_2
    UNION ALL
    SELECT person_2, person_1, relation_type, intensity, last_seen
    FROM customer_links WHERE person_1 <> person_2
),
-- A department-store buyer's twelve months ending with each month.
store_years AS (
    SELECT months.as_of::DATE AS as_of, id, sum(gross)::DECIMAL(18, 2) AS amount,
        CASE WHEN sum(gross) <= 0 THEN NULL
            WHEN bool_and(channel IS NOT DISTINCT FROM 'ONLINE') THEN 'DIGITAL'
            WHEN bool_and(channel IS DISTINCT FROM 'ONLINE') THEN 'PRESENCIAL'
            ELSE 'OMNICANAL' END AS channel_segment
    FROM generate_series(DATE '2024-01-01', DATE '2026-02-01', INTERVAL 1 MONTH) AS months(as_of)
    JOIN lines ON company_id = '011' AND month_start BETWEEN months.as_of - INTERVAL 11 MONTH AND months.as_of
    GROUP BY 1, 2
),
store_tiers AS (
    WITH with_top AS (
        SELECT *,
            sum(amount) FILTER (amount < 10000) OVER (PARTITION BY as_of) AS top_sum,
            count(*) FILTER (amount < 10000) OVER (PARTITION BY as_of) AS top_count
        FROM store_years WHERE amount > 0
    ), with_vip AS (
        SELECT *,
            sum(amount) FILTER (amount < 10000 AND amount * top_count > top_sum) OVER month AS vip_sum,
            count(*) FILTER (amount < 10000 AND amount * top_count > top_sum) OVER month AS vip_count
        FROM with_top WINDOW month AS (PARTITION BY as_of)
    )
    SELECT as_of, id, amount, channel_segment,
        top_sum / top_count AS top_limit, vip_sum / vip_count AS vip_limit,
        CASE WHEN amount * vip_count >= vip_sum THEN 'CLIENTE VIP'
            WHEN amount * top_count >= top_sum THEN 'CLIENTE TOP'
            ELSE 'CLIENTE REGULAR' END AS tier
    FROM with_vip
),
valid_customers AS (
    SELECT people.*, tier, channel_segment, tier IS NOT NULL AS active
    FROM people LEFT JOIN store_tiers ON store_tiers.id = people.id AND as_of = DATE '2026-02-01'
    WHERE is_valid
),
corporate_rows AS (
    WITH persons AS (
        SELECT DISTINCT process_date, id FROM person_snapshots WHERE process_date IN ('2026-01-01', '2026-02-01')
    ), aged AS (
        SELECT persons.process_date, id, company_id, company_group, ticket, net, read_profit,
            date_diff('month', month_start, persons.process_date) AS age
        FROM persons JOIN lines USING (id) WHERE age BETWEEN 0 AND 5
    ), companies AS (
        SELECT process_date, id, list(DISTINCT company_id) AS used FROM aged WHERE age = 0 GROUP BY ALL
    ), quarters AS (
        SELECT process_date, id, count(read_profit) > 0 AS has_margin,
            coalesce(sum(read_profit) FILTER (age < 3), 0) AS profit,
            coalesce(sum(read_profit) FILTER (age >= 3), 0) AS profit_prior,
            [
                CASE WHEN 10 * abs(pair[1] - pair[2]) <= abs(pair[2]) THEN 'FLAT'
                    WHEN pair[1] > pair[2] THEN 'UP' ELSE 'DOWN' END
                FOR pair IN [
                    [profit, profit_prior],
                    [sum(if(age < 3, net, 0)), sum(if(age >= 3, net, 0))],
                    [count(DISTINCT ticket) FILTER (age < 3), count(DISTINCT ticket) FILTER (age >= 3)]
                ]
            ] AS trends
        FROM aged WHERE company_group = 'pha' GROUP BY process_date, id
    ), reach AS (
        SELECT process_date, id, count(hash_email) AS emails, count(cell_phone) AS phones
        FROM contact_points GROUP BY ALL
    ), wallets AS (
        SELECT date_trunc('month', payment_date)::DATE AS process_date, id, count(*) AS wallet_payments
        FROM ticket_payments WHERE payment_tender_class = 'WALLET' GROUP BY ALL
    ), borrowers AS (
        SELECT id, count(*) AS own_loans FROM contracts
        WHERE contract_kind = 'credit' AND provider = 'ZELMORA' AND report_date = '2026-01-01' GROUP BY id
    )
    SELECT process_date, id,
        if('010' IN used, 1, 0) AS member_010, if('011' IN used, 1, 0) AS member_011,
        if('024' IN used, 1, 0) AS member_024, if('025' IN used, 1, 0) AS member_025,
        if('048' IN used, 1, 0) AS member_048,
        if(wallet_payments > 0, 1, 0) AS member_wallet, if(own_loans > 0, 1, 0) AS member_bank,
        greatest(member_010, member_011, member_024, member_025, member_048, member_wallet, member_bank) AS member_any,
        if(emails > 0, 1, 0) AS has_email, if(phones > 0, 1, 0) AS has_phone,
        coalesce(profit, 0)::DECIMAL(18, 2) AS margin, coalesce(profit_prior, 0)::DECIMAL(18, 2) AS margin_prior,
        if(has_margin, trends[1], NULL) AS margin_trend, trends[2] AS amount_trend, trends[3] AS tickets_trend
    FROM persons LEFT JOIN companies USING (process_date, id) LEFT JOIN quarters USING (process_date, id)
    LEFT JOIN reach USING (process_date, id) LEFT JOIN wallets USING (process_date, id) LEFT JOIN borrowers USING (id)
),
feed_rows AS (
    SELECT file_date, nullif(COLUMNS(* EXCLUDE (file_date)), '') FROM consent_feed
),
newest_feed_rows AS (
    SELECT *,
        CASE WHEN regexp_full_match(COLUMNS('^(consent|process)_date$'), '\d{4}-\d\d-\d\d')
            AND COLUMNS('^(consent|process)_date$') >= '0001'
            THEN TRY_CAST(COLUMNS('^(consent|process)_date$') AS DATE) END AS '\1_day'
    FROM feed_rows WHERE party_id IS NOT NULL AND consent_transaction_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY file_date, party_id, consent_transaction_id
        ORDER BY consent_date_time DESC, process_date DESC, company_id DESC, company_name DESC,
            business_unit_id DESC, business_unit DESC, consent_id DESC, documento_legal_id DESC,
            approval_channel_id DESC, approval_channel_name DESC, employee_id DESC, place_id DESC,
            consent_type DESC, consent_date DESC, signed_document DESC, record_source DESC, load_date DESC,
            creation_user DESC
    )
),
identities AS (
    SELECT party_id, company_id, id FROM party_identity
    QUALIFY 1 = row_number() OVER (PARTITION BY party_id, company_id ORDER BY process_date DESC, id DESC)
),
staged_consents AS (
    SELECT * REPLACE (consent_day AS consent_date, process_day AS process_date),
        coalesce(consent_id = 'CP_2' AND consent_type = 'otorgado', false) AS is_grant
    FROM newest_feed_rows JOIN identities USING (party_id, company_id)
    WHERE company_id IN ('000', '1000') AND consent_day IS NOT NULL
),
consent_events AS (
    SELECT * FROM staged_consents QUALIFY file_date = max(file_date) OVER (PARTITION BY company_id, consent_date)
),
consent_runs AS (
    SELECT day::DATE AS file_date, day::DATE + 1 AS run_date
    FROM (SELECT unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY)) AS day FROM consent_feed)
)
