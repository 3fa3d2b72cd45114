-- Six rules on each day's load; a failure of R1 or R2 blocks it.
WITH checked AS (
    SELECT process_date, transaction_id IS NULL AS R1,
        row_number() OVER (PARTITION BY process_date, company_id, transaction_id, product_item_seq) = 2 AS R2,
        product_item_amount IS NOT NULL AND read_amount IS NULL AS R3,
        net < 0 AS R4,
        company_group IS NULL AS R5,
        NOT EXISTS (SELECT 1 FROM party_identity WHERE party_identity.id = lines.id) AS R6
    FROM lines
), scores AS (
    SELECT process_date, rule_id,
        CASE rule_id WHEN 'R3' THEN 99 WHEN 'R4' THEN 95 WHEN 'R5' THEN 85 WHEN 'R6' THEN 98
            ELSE 100 END AS threshold_pct,
        count(*) AS total_records, count(*) FILTER (broken) AS invalid_records,
        ((20001 * total_records - 20000 * invalid_records) // (2 * total_records) * 0.01)
            ::DECIMAL(5, 2) AS pct_compliance,
        CASE WHEN pct_compliance >= threshold_pct THEN 'pass'
            WHEN pct_compliance >= threshold_pct - 5 THEN 'warn' ELSE 'fail' END AS dq_status
    FROM checked UNPIVOT (broken FOR rule_id IN (R1, R2, R3, R4, R5, R6))
    GROUP BY process_date, rule_id
)
SELECT *, bool_or(rule_id IN ('R1', 'R2') AND dq_status = 'fail') OVER (PARTITION BY process_date) AS load_blocked
FROM scores
